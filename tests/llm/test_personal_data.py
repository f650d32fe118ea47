"""Personal data found by anchors against plain searches from left to right."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from solarlens.llm.personal_data import BASE_KINDS, KINDS, find_spans, has_check_digit, mask_personal_data, report_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        total = sum(int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x)))) for i, x in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def searched(text: str) -> list[tuple[int, str, int]]:
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if passes(kind, m[0])]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def base_spans(text: str) -> list[tuple[int, str, int]]:
    return [(start, KINDS[kind], end) for start, kind, end in find_spans(text) if KINDS[kind] in BASE_KINDS]


# Contacts, numbers and accounts in these texts are made up for the test.
MADE_UP = [
    None, "", "no data", "a@b", "@b.c", "a@b.c@d.e_x@f.g", "é.ü@mail.example.com.", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4", "1..2.3.4.5",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (555) 555-0100. or +12 or +1 2", "+1+49 30 5550 1234 -", "١٢.1.1.1",
    "9" * 5000 + ".1.1.1", "x" * 3000 + "@example.com", "ftp://jo:word@host.example/ and http://host.example/a@b",
    "Account number: 0012-3456 7, IBAN GB82 WEST 1234 5698 7654 32, iban GB82 WEST 1234 5698 7654 33, lessn 123456",
]


def test_fixed_shapes_equal_a_plain_search():
    draw = random.Random(4)
    texts = [x for x in MADE_UP if x]
    for alphabet in ("a1.@+ -", "0123456789. -+", "ab.@%_-", "49 -()+."):
        texts += ["".join(draw.choices(alphabet, k=draw.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        if len(text) < 4000:
            assert base_spans(text) == searched(text), text
    assert base_spans("9" * 5000 + ".1.1.1") == []


def test_logins_and_accounts():
    def found(text):
        return [(KINDS[kind], text[start:end]) for start, kind, end in find_spans(text) if KINDS[kind] not in BASE_KINDS]

    assert found(MADE_UP[-2]) == [("login", "jo:word")]
    assert found(MADE_UP[-1]) == [("account", "0012-3456 7"), ("account", "GB82 WEST 1234 5698 7654 32")]
    assert found("on this account 12 of 345 people") == []


def test_check_digit():
    assert has_check_digit("4111111111111111") and not has_check_digit("4111111111111112")


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(i, x, "other") for i, x in enumerate(MADE_UP)] + [(None, "a@b.cd", None), (3, "a@b.cd", None), (3, "a@b.cd", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(3)


def test_report(made_up):
    got = sorted((tuple(r) for r in report_personal_data(made_up).collect()), key=repr)
    expected = []
    for doc_id, text, _ in made_up.collect():
        base = base_spans(text or "")
        counts = [sum(kind == x for _, kind, _ in base) for x in BASE_KINDS]
        digest = hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, kind, end in base).encode()).hexdigest()
        spans = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in find_spans(text or ""))
        expected.append((doc_id, *counts, digest, spans))
    assert got == sorted(expected, key=repr)
    assert report_personal_data(made_up.limit(0)).count() == 0


def test_masks(made_up):
    masked = mask_personal_data(made_up)
    assert masked.columns == made_up.columns
    texts = {r.doc_id: r.text for r in masked.where("doc_id not in (3)").collect()}
    assert texts[0] is None and texts[1] == "" and texts[2] == "no data"
    assert texts[9] == "<card> and 4111-1111-1111-1112"
    assert texts[15] == "ftp://<login>/ and http://host.example/a@b"
