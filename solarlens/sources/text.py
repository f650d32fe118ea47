"""Text helpers shared by the file and page readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes that matter in landed text files.
_BLANKS = " \t\f\u000b"


def decode_utf8(content: Column) -> Column:
    """Decode a binary column as UTF-8, dropping undecodable bytes and carriage returns.

    A bad byte becomes U+FFFD through ``make_valid_utf8`` and is then removed, so the
    result equals a lenient decode that ignores errors; CRLF line ends become LF.
    """
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "[\ufffd\r]", "")


def trimmed_lines(text: Column) -> Column:
    """Split text into lines, each trimmed of edge blanks and tabs."""
    return F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)))


def last_path_segment(path: Column) -> Column:
    """The file name part of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def path_segment_after(path: Column, marker: str) -> Column:
    """The path segment right after the first ``/<marker>/`` in ``path``, else null."""
    seg = F.regexp_extract(path, f"/{marker}/([^/]+)", 1)
    return F.when(seg != "", seg)
