"""Quality rules whose cutoffs keep the share of good documents they reject under control.

Fixed rules drop texts that are very short or mostly repeated.  Further rules look at rates
(symbols, capitals, repeated lines and words, word length).  Their cutoffs come from
labelled documents: per stratum of text length, a cutoff is admissible when an exact
binomial test shows that it rejects fewer good documents than allowed.  The cutoffs of a rate are
tested from the laxest to the strictest, up to the first that fails.  In such a fixed order every
test may use the whole level of its rate, so only rates and strata share the level
(Bonferroni).  Of the admissible cutoffs, the one that parts bad from good best is used; a
stratum with too few labels gets none and keeps its documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from solarlens.llm.text_arrays import SPACE, chunks, words
from solarlens.session import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Upper ends of the strata, in words.  Rates vary more in short texts, so these get their own cutoffs.
STRATA = (200, 1000)
#: Cutoffs tried for each rate; a text is rejected above the cutoff.
SHARES = tuple(i / 20 for i in range(1, 20))
CUTOFFS = {
    "symbols_per_word": SHARES,
    "capital_share": SHARES,
    "repeated_line_share": SHARES,
    "repeated_word_share": SHARES,
    "mean_word_length": tuple(range(7, 26)),
}
MAX_FALSE_REJECTION = 0.02
LEVEL = 0.05

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _CAPITAL = _flags(SYMBOLS), _flags(bytes(range(65, 91)))


def count_text(texts: pa.Array) -> pa.Array:
    """The counts named in ``COUNTS`` for every whole text."""
    parts = []
    for chunk in chunks(texts):
        found = words(chunk)
        solid = ~SPACE[chunk.data]
        at, keys = found.windows(3)
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = at[times[which] > 1] if len(at) else at
        covered = np.zeros(len(found.text), bool)
        for i in range(3):
            covered[again + i] = True
        breaks = np.flatnonzero(chunk.data == 10)
        starts = np.concatenate([chunk.offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(chunk)), np.searchsorted(chunk.offsets, breaks, "right") - 1])
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        ends = np.concatenate([starts[1:] - 1, chunk.offsets[-1:]])
        last = np.concatenate([text[1:] != text[:-1], [True]])
        ends[last] = chunk.offsets[1:][text[last]]
        running = np.concatenate([[0], np.cumsum(solid, dtype=np.int64)])
        full = running[ends] > running[starts]
        starts, ends, text = starts[full], ends[full], text[full]
        lines = found.key(text, chunk.hashes(starts, ends))
        distinct = np.bincount(found.text_of(np.unique(lines)), minlength=len(chunk))
        n_lines = np.bincount(text, minlength=len(chunk))
        parts.append(np.stack([
            found.counts(),
            chunk.total(solid & ((chunk.data & 0xC0) != 0x80)),
            chunk.total(_SYMBOL[chunk.data]),
            n_lines - distinct,
            np.bincount(found.text[covered], minlength=len(chunk)),
            chunk.total(_CAPITAL[chunk.data]),
            n_lines,
        ]))
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=list(COUNTS))


text_counts = F.arrow_udf(count_text, StructType([StructField(x, LongType()) for x in COUNTS]))


def base_failed(counts: Column) -> Column:
    """The fixed rules: fewer than 50 words, or over half of them in repeated three-word windows."""
    n = counts["n_words"]
    return (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)


def rates(counts: Column) -> dict[str, Column]:
    """The rates that have cutoffs; 0 for texts without words."""
    def share(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(counts[a], counts[b]), F.lit(0.0))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
    }


def stratum(counts: Column) -> Column:
    return sum((F.when(counts["n_words"] > top, 1).otherwise(0) for top in STRATA), F.lit(0))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact chance of at most ``k`` successes in ``n`` draws of chance ``p``, for ``k`` below ``n * p``.

    Terms fall geometrically from ``k`` downwards, so the sum ends after few of them.
    """
    if k >= n * p:
        return 1.0
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    term = total = math.exp(log)
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < total * 1e-15:
            break
    return min(total, 1.0)


def choose_cutoffs(tallies: dict[tuple[int, str, int], tuple[int, int]]) -> dict[tuple[int, str], float]:
    """Cutoffs by stratum and rate.

    ``tallies`` has, for a stratum, a rate and a number of cutoffs exceeded, how many good
    and bad documents there are.
    """
    n_strata = len(STRATA) + 1
    allowed = MAX_FALSE_REJECTION / len(CUTOFFS)
    level = LEVEL / (n_strata * len(CUTOFFS))
    chosen = {}
    for s in range(n_strata):
        for rate, cutoffs in CUTOFFS.items():
            steps = [tallies.get((s, rate, i), (0, 0)) for i in range(len(cutoffs) + 1)]
            good, bad = map(sum, zip(*steps))
            best = 0.0
            for i in reversed(range(len(cutoffs))):
                lost, caught = map(sum, zip(*steps[i + 1 :]))
                if not good or not bad or binomial_at_most(lost, good, allowed) > level:
                    break
                gain = caught / bad - lost / good
                if gain and gain >= best:
                    best, chosen[s, rate] = gain, cutoffs[i]
    return chosen


def fit_cutoffs(counted: DataFrame, labels: DataFrame) -> dict[tuple[int, str], float]:
    """Cutoffs from ``counted`` (doc_id, counts) and ``labels`` (doc_id, quality 1 good or 0 bad).

    All labelled documents that pass the fixed rules take part.  Null labels and documents
    labelled both ways are left out.  What reaches the driver is a histogram whose size the
    strata and cutoffs fix.
    """
    agreed = (
        labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other").select("doc_id", "quality")
    )
    counts = F.col("counts")
    steps = F.array(*[
        F.struct(F.lit(name).alias("rate"), sum((F.when(rate > c, 1).otherwise(0) for c in CUTOFFS[name]), F.lit(0)).alias("over"))
        for name, rate in rates(counts).items()
    ])
    tallied = (
        counted.where(~base_failed(counts)).select("doc_id", stratum(counts).alias("stratum"), steps.alias("steps"))
        .join(agreed, "doc_id").select("stratum", "quality", F.inline("steps"))
        .groupBy("stratum", "rate", "over")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    )
    return choose_cutoffs({(r.stratum, r.rate, r.over): (r.good, r.bad) for r in tallied.collect()})


def accepted(counts: Column, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a text passes the fixed rules and every cutoff of its stratum."""
    measured, passed = rates(counts), ~base_failed(counts)
    for (s, rate), cutoff in cutoffs.items():
        passed = passed & ~((stratum(counts) == s) & (measured[rate] > cutoff))
    return passed


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts of every whole text, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails.  Rows with the same doc_id are judged each by
    its own text.  Other columns are ignored.
    """
    counted = docs.select("doc_id", text_counts("text").alias("counts")).transform(stored)
    counts = F.col("counts")
    verdict = accepted(counts, fit_cutoffs(counted, labels))
    return counted.select("doc_id", "counts.*", base_failed(counts).alias("base_failed"), verdict.alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns as they are."""
    counted = docs.select("doc_id", text_counts("text").alias("counts")).transform(stored)
    return docs.where(accepted(text_counts(docs["text"]), fit_cutoffs(counted, labels)))
