"""Find passages of a text that repeat themselves word by word, and collapse them.

A run is a stretch of words with a smallest period ``p`` (words ``p`` apart are identical) that no
neighbouring word extends.  Every run contains a Lyndon word of length ``p``: one that is smaller
than all its proper suffixes, in the order of words or in the reverse order.  At each place the
longest Lyndon word ends where the next smaller suffix begins.  So these words, for both orders,
are all candidates.  How far each one's period reaches is read off the suffix trees of the words
and of their reversal: to the right the common length of the suffixes at both its ends, to the
left that of the reversed prefixes.

Runs of at least ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods count.  Inside such a run every
window of ``WINDOW`` words occurs again no further than a period away.  Trees are therefore built
only for stretches where all windows do; no run can lie elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from solarlens.llm.suffix_tree import SuffixTree

LEAST_WORDS, LEAST_TIMES = 24, 3
WINDOW = LEAST_WORDS // 3
FOUND = StructType([
    StructField("runs", ArrayType(StructType([StructField(x, LongType()) for x in ("start", "length", "period")]))),
    StructField("collapsed", StringType()),
])

_words = re.compile("[^\x20\x09-\x0d]+").findall


def next_smaller(rank: list[int]) -> np.ndarray:
    """For every position but the last, the next one with a smaller rank; the last has the smallest."""
    out = [0] * len(rank)
    for i in range(len(rank) - 2, -1, -1):
        j, own = i + 1, rank[i]
        while rank[j] > own:
            j = out[j]
        out[i] = j
    return np.array(out[:-1])


def runs_of(codes: np.ndarray) -> np.ndarray:
    """Start, length and period of all long runs in a sequence of codes, by start and period."""
    n, codes = len(codes), np.unique(codes, return_inverse=True)[1]
    ahead, back = SuffixTree(codes.tolist()), SuffixTree(codes[::-1].tolist())
    i = np.tile(np.arange(n), 2)
    j = np.concatenate([next_smaller(ahead.rank.tolist()), next_smaller((-ahead.ranks_with_end_last()).tolist())])
    start, end, period = i - back.common(n - i, n - j), j + ahead.common(i, j), j - i
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    found = np.stack([start, end - start, period], axis=1)[long]
    return np.unique(found, axis=0)[:, :3] if len(found) else found


def repeated_stretches(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of all stretches that may hold a long run."""
    if len(codes) < LEAST_WORDS:
        return
    count = len(codes) - WINDOW + 1
    windows = np.zeros(count, np.uint64)
    for k in range(WINDOW):
        # Equal windows have equal sums; a chance match of others only makes a stretch longer.
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count].astype(np.uint64)
    order = np.argsort(windows, kind="stable")
    gaps = np.where(np.diff(windows[order]) == 0, np.diff(order), len(codes))
    nearest = np.full(count, len(codes))
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    waiting = [(0, count)]
    while waiting:
        begin, end = waiting.pop()
        size = end - begin + WINDOW - 1
        if size < LEAST_WORDS:
            continue
        near = np.concatenate([[False], nearest[begin:end] * LEAST_TIMES <= size, [False]])
        if near[1:-1].all():
            yield begin, begin + size
        else:
            edges = np.flatnonzero(near[1:] != near[:-1]) + begin
            waiting += zip(edges[::2].tolist(), edges[1::2].tolist())


def collapse(text: str) -> tuple[list[list[int]], str]:
    """All long runs of a text, and its words without the repeats in them, joined by spaces.

    Of every run the first period stays, unless another run drops it.
    """
    words = _words(text)
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = [runs_of(codes[begin:end]) + [begin, 0, 0] for begin, end in repeated_stretches(codes)]
    if not sum(map(len, found)):
        return [], " ".join(words)
    runs = sorted(np.concatenate(found).tolist(), key=lambda x: (x[0], x[2]))
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return runs, " ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def collapse_column(text: Column) -> Column:
    """Runs and collapsed text of every whole text; a null text has no words."""
    names = ("start", "length", "period")

    def find(texts: pa.Array) -> pa.Array:
        found = [collapse(x.as_py() or "") for x in texts]
        runs = pa.array(([dict(zip(names, run)) for run in runs] for runs, _ in found), pa.list_(pa.struct([(x, pa.int64()) for x in names])))
        return pa.StructArray.from_arrays([runs, pa.array((x for _, x in found), pa.string())], names=["runs", "collapsed"])

    return F.arrow_udf(find, FOUND)(text)


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (an array of start, length and period, counted in words) and ``collapsed``, the text without repeats.

    Words are separated by white space of ASCII; in ``collapsed`` one space stands between them.  Null
    and empty texts have no runs and an empty collapsed text.  Rows are treated one by one, so repeated
    doc_ids stay; other columns are ignored.
    """
    return docs.select("doc_id", collapse_column(F.col("text")).alias("found")).select("doc_id", "found.*")


def report_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of several runs with as many periods the first counts, then the one with the smallest period.
    """
    strongest = F.aggregate("runs", F.get("runs", 0), lambda best, x: F.when(x["length"] * best["period"] > best["length"] * x["period"], x).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return find_runs(docs).withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
