"""Spreadsheet (xlsx) workbooks to rows of cell texts.

No Spark source reads xlsx, so the one Python step of the archive loaders is here:
``mapInPandas`` unzips each workbook on an executor and yields the cell texts of its
first sheet, one output row per sheet row.  Everything after that - choosing
columns, typing, fixing hour 24 - is done with native columns.
"""

from __future__ import annotations

import io
import re
import zipfile
from typing import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SHEET_ROWS_SCHEMA = "path string, modified_at timestamp_ntz, row_pos int, cells array<string>, header array<string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    """A numeric cell as text; whole numbers lose their fraction (``111121.0`` gives ``111121``)."""
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 1e18:
        return str(int(f))
    return v


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise KeyError("first sheet not found")


def sheet_rows(content: bytes) -> list[list]:
    """The first sheet of an xlsx workbook as rows of cell texts (None for empty cells)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        for si in sst.findall(f"{_MAIN}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
    sheet = ElementTree.fromstring(z.read(_first_sheet(z)))
    rows = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells: dict[int, str] = {}
        nxt = 0
        for c in row.findall(f"{_MAIN}c"):
            idx = _column_index(c.get("r"))
            idx = nxt if idx < 0 else idx
            nxt = idx + 1
            kind = c.get("t")
            v = c.find(f"{_MAIN}v")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind in ("str", "b", "e"):
                text = v.text
            else:
                text = _number_text(v.text)
            if text is not None and text != "":
                cells[idx] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"path": [], "modified_at": [], "row_pos": [], "cells": [], "header": []}
        for path, modified, content in zip(pdf["path"], pdf["modified_at"], pdf["content"]):
            header = None
            for pos, cells in enumerate(sheet_rows(bytes(content))):
                header = cells if header is None else header
                out["path"].append(path)
                out["modified_at"].append(modified)
                out["row_pos"].append(pos)
                out["cells"].append(cells)
                out["header"].append(header)
        yield pd.DataFrame(out)


def workbook_rows(files: DataFrame) -> DataFrame:
    """Workbook files (``path, modified_at, content``) to ``path, modified_at, row_pos, cells, header``.

    Each row carries its sheet's header row.  Workbooks are dealt over all cores by path, since
    decoding one costs far more than its bytes suggest.
    """
    slim = files.select("path", "modified_at", "content")
    cores = files.sparkSession.sparkContext.defaultParallelism
    return slim.repartition(cores, "path").mapInPandas(_decode_batches, SHEET_ROWS_SCHEMA)
