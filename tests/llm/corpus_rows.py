"""Rows for corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, size int, counts string"


def prose(seed: int, n: int) -> str:
    """Invented words, a few to a line."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["an", "the", "or", "li", "tu", "ko"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]
    return "".join(w + draw.choice([" ", " ", " ", ", ", ".\n"]) for w in words).strip()


def table(spark, rows):
    """Documents of (doc_id, text, source), with extra columns named like ones that operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t) if t is not None else None, "x", 1, "y") for i, t, s in rows], SCHEMA)


#: Texts made up for the tests: null, empty, white space only, symbols, several scripts, special strings.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "a  b\n\n c", "x # $ %\nx # $ %\n\nx # $ %", "日本語 のテキスト 🎉 é",
    "<|endoftext|> end <|endoftext|>", "ends with a space ", "\x1c a\x1c b \x85 c \xa0d", "same line\nsame line\n same line",
    "a a a a a a a " * 40,
]
