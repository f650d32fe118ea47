"""Find personal data in text by anchors that local parsers expand.

One pass of an Aho-Corasick automaton over a text finds its anchors: at-signs, plus signs, digits,
URL schemes and words that announce an identifier.  A parser then reads from each anchor to both
sides, as far as its kind of data can reach, and checks what it has found:

* email: an at-sign, with a local part before it and a domain of two or more labels behind it;
* ip: four numbers of at most 255 joined by dots;
* card: 12 to 19 digits, single spaces or hyphens between them allowed, with a valid check digit;
* phone: a plus sign and 9 to 15 digits;
* login: the user information of a URL;
* account: the number behind a word such as ``account``, ``passport`` or ``IBAN``.

The first four are found exactly where a search for their pattern from left to right finds them.
Each parser goes on behind its last find, so a text costs time in proportion to its length.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "login", "account")
#: Kinds of fixed shape.
BASE_KINDS = KINDS[:4]
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("kind", IntegerType()), StructField("end", LongType())]))
MASK = "<{}>"

#: Words that announce an identifier, in small letters.
CUES = ("account", "acct", "iban", "passport", "social security", "ssn", "tax id", "driver's license", "driving licence", "customer id", "patient id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++").match
_digits = re.compile("[0-9]++").match
_ip = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)").match
_card = re.compile("[0-9](?:[ -]?[0-9])++").match
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
_login = re.compile(r"[A-Za-z0-9._~%!$&'()*+,;=:-]++(?=@[A-Za-z0-9\[])").match
_account = re.compile(r"(?i:[ ](?:number|no\.?|nr\.?))?[ ]?[:=#]?[ ]?([A-Z]{0,4}[0-9](?:[ -]?[A-Z]{0,4}[ -]?[0-9]){5,33}+)(?![A-Za-z0-9])").match
_iban = re.compile("[A-Za-z]{2}[0-9]{2}").match
_no_digit = re.compile("[^0-9]+")


@cache
def anchors() -> ahocorasick.Automaton:
    """Automaton over all anchors: each leads to the letter of its parser, a word to its length."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "d")
    found.add_word("@", "@")
    found.add_word("+", "+")
    found.add_word("://", ":")
    for cue in CUES:
        for written in (cue, cue.upper(), cue.title(), cue.capitalize()):
            found.add_word(written, len(written))
    found.make_automaton()
    return found


def has_check_digit(digits: str) -> bool:
    """Luhn test: every second digit from the right doubled, the digit sum a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_account(written: str) -> bool:
    """Whether an identifier can be right: an international account number must pass its checksum."""
    plain = written.replace(" ", "").replace("-", "").upper()
    if not _iban(plain) or len(plain) < 15:
        return True
    return int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of everything found in a text, in this order."""
    spans = []
    after_email = after_ip = after_card = after_phone = after_account = 0
    for last, anchor in anchors().iter(text):
        if anchor == "d":
            if last >= after_ip:
                match = _ip(text, last)
                if match:
                    after_ip = match.end()
                    if all(len(x) <= 3 and int(x) <= 255 for x in (y.lstrip("0") or "0" for y in match.groups())):
                        spans.append((last, 1, after_ip))
                else:
                    after_ip = _digits(text, last).end()
            if last >= after_card:
                match = _card(text, last)
                after_card = match.end() if match else last + 1
                if after_card - last >= 12:
                    digits = _no_digit.sub("", match[0])
                    if 12 <= len(digits) <= 19 and has_check_digit(digits):
                        spans.append((last, 2, after_card))
        elif anchor == "@":
            match = _domain(text, last + 1)
            if match:
                start = last
                while start > after_email and text[start - 1] in _LOCAL:
                    start -= 1
                if start < last:
                    after_email = match.end()
                    spans.append((start, 0, after_email))
        elif anchor == "+":
            match = _phone(text, last) if last >= after_phone else None
            if match:
                after_phone = match.end()
                if 9 <= len(_no_digit.sub("", match[0])) <= 15:
                    spans.append((last, 3, after_phone))
        elif anchor == ":":
            match = _login(text, last + 1)
            if match:
                spans.append((last + 1, 4, match.end()))
        elif last >= after_account and not text[last - anchor : last - anchor + 1].isalnum():
            match = _account(text, last + 1)
            if match and is_account(match[1]):
                after_account = match.end()
                spans.append((match.start(1), 5, after_account))
    spans.sort()
    return spans


def spans_column(text: Column) -> Column:
    """Everything found in every whole text, as an array of start, kind and end; a null text has none."""
    def find(texts: pa.Array) -> pa.Array:
        names = ("start", "kind", "end")
        return pa.array(([dict(zip(names, x)) for x in find_spans(y.as_py() or "")] for y in texts),
                        pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])))

    return F.arrow_udf(find, SPANS)(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, an array of spans (start, kind, end) in the whole text, by start and kind.

    Positions count code points, ends are exclusive, and ``kind`` is the place in ``KINDS``.  Null and
    empty texts have no spans.  Rows are treated one by one, so repeated doc_ids stay; other columns
    are ignored.
    """
    return docs.select("doc_id", spans_column(F.col("text")).alias("found"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def report_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, the number of finds of each kind of fixed shape, a digest of their spans, and all spans."""
    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("found", lambda x: x["kind"] < len(BASE_KINDS))
    return find_personal_data(docs).select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def mask_text(text: str) -> str:
    """A text with everything found in it replaced by the name of its kind; overlapping finds count as one."""
    out, at = [], 0
    for start, kind, end in find_spans(text):
        if start >= at:
            out += text[at:start], MASK.format(KINDS[kind])
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced by masks, and ``n_chars`` brought up to date.

    Null texts stay null.
    """
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array((x.as_py() and mask_text(x.as_py()) for x in texts), pa.string())

    masked = docs.withColumn("text", F.arrow_udf(mask, StringType())("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked
