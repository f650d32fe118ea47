"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from solarlens.llm.periodic_runs import LEAST_TIMES, LEAST_WORDS, collapse, report_runs
from solarlens.llm.suffix_tree import SuffixTree

WORD = re.compile("[^\x20\x09-\x0d]+")


def searched(words: list) -> list[list[int]]:
    """Every maximal stretch whose smallest period is ``p``, for each ``p``."""
    found, n = [], len(words)
    for p in range(1, n // LEAST_TIMES + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            end = i + p
            smaller = any(all(words[k] == words[k + q] for k in range(start, end - q)) for q in range(1, p)) if end - start >= max(LEAST_WORDS, LEAST_TIMES * p) else True
            if not smaller:
                found.append([start, end - start, p])
            i += 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def periodic(draw: random.Random, n: int, kinds: int) -> list[str]:
    """Words drawn at random, with stretches overwritten by repeats of their beginning."""
    words = [str(draw.randrange(kinds)) for _ in range(n)]
    for _ in range(draw.randint(0, 3) if n else 0):
        begin, period = draw.randrange(n), draw.randint(1, 12)
        for i in range(begin, min(n, begin + draw.randint(0, 80))):
            words[i] = words[begin + (i - begin) % period]
    return words


def test_suffix_tree_agrees_with_comparing():
    draw = random.Random(2)
    for _ in range(200):
        codes = [draw.randrange(3) for _ in range(draw.randint(1, 40))]
        tree, n = SuffixTree(codes), len(codes)
        assert sorted(range(n + 1), key=lambda i: codes[i:]) == np.argsort(tree.rank).tolist()
        assert sorted(range(n + 1), key=lambda i: codes[i:] + [9]) == np.argsort(tree.ranks_with_end_last()).tolist()
        pairs = [(i, j) for i in range(n + 1) for j in range(n + 1) if i != j]
        expected = [next((k for k, (a, b) in enumerate(zip(codes[i:], codes[j:])) if a != b), n - max(i, j)) for i, j in pairs]
        assert tree.common(*np.array(pairs).T).tolist() == expected


def test_runs_equal_a_search():
    draw = random.Random(1)
    for _ in range(800):
        words = periodic(draw, draw.randint(0, 120), draw.choice([1, 2, 3, 8]))
        assert collapse(" ".join(words))[0] == searched(words), words


def test_report(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "a " * 24, "a " * 23, "a\x0bb\x0cc " * 9 + "\xa0", "日本 語 \x1c " * 30, "x y " * 40_000]
    texts += ["\n".join(periodic(draw, 150, 4)) for _ in range(40)]
    rows = [(i, x, "other") for i, x in enumerate(texts)] + [(None, "b " * 30, None), (4, "b " * 30, None), (4, "b " * 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)

    def row(doc_id, text):
        words = WORD.findall(text or "")
        runs = [[0, len(words), 2]] if len(words) == 80_000 else searched(words)
        dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        lines = "".join(f"{start},{length},{p}\n" for start, length, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        numbers = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        return (doc_id, len(runs), *numbers, *[hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)])

    got = sorted((tuple(r) for r in report_runs(docs).collect()), key=repr)
    assert got == sorted((row(doc_id, text) for doc_id, text, _ in rows), key=repr)
    assert report_runs(docs.limit(0)).count() == 0
