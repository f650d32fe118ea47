"""Language identification by known words first, then ever shorter character n-grams.

The model holds, for every language, log frequencies of words and of character n-grams.  A word
that training has seen is scored by its own frequencies.  For another word the longest n-grams
are looked up; only if none of them is known do shorter ones count.  A text has the language
with the best sum over all its words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from solarlens.session import stored

#: About so many labelled texts of each language are read for training.
TRAINING_TEXTS = 2000
#: Words kept for each language, the most frequent first; a word must occur this often.
TRAINING_WORDS, LEAST_COUNT = 30_000, 2
LONGEST_GRAM = 5
UNKNOWN = "und"

_LETTERS = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams; one column for each language."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    most: int = 300_000
    rows: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def word_score(self, word: str) -> np.ndarray:
        """Log frequency of one lower-case word in each language, relative to their mean."""
        if word in self.words:
            return self.words[word]
        marked = f"<{word}>"
        for n in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            known = [self.grams[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in self.grams]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))

    def _row(self, piece: str) -> int:
        """Remember the score of a piece of text between white space."""
        score = np.zeros(len(self.languages) + 1)
        for word in _LETTERS.findall(piece.lower()):
            score[:-1] += self.word_score(word)
            score[-1] += 1
        self.rows[piece] = len(self.scores)
        self.scores.append(score)
        return self.rows[piece]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its posterior chance; ``und`` and 0 for a text without letters.

        Words of a text depend on each other, so the evidence counts as that of the square root of
        their number.
        """
        if len(self.rows) > self.most:
            self.rows.clear()
            self.scores.clear()
        rows = self.rows
        places = [rows[x] if x in rows else self._row(x) for x in (text or "").split()]
        total = np.zeros(len(self.languages) + 1)
        if places:
            which, times = np.unique(places, return_counts=True)
            total = times @ np.stack([self.scores[i] for i in which])
        if not total[-1] or not self.languages:
            return UNKNOWN, 0.0
        evidence = total[:-1] / math.sqrt(total[-1])
        best = int(evidence.argmax())
        return self.languages[best], float(1 / np.exp(evidence - evidence[best]).sum())


def build_model(counts: list[tuple[str, str, int]]) -> LanguageModel:
    """A model from (language, word, count) rows."""
    languages = sorted({language for language, _, _ in counts})
    column = {language: i for i, language in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for language, word, n in counts:
        words[word][column[language]] += n
        marked = f"<{word}>"
        for size in range(1, LONGEST_GRAM + 1):
            for i in range(len(marked) - size + 1):
                grams[marked[i : i + size]][column[language]] += n

    def log_share(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        total = sum(table.values(), np.zeros(len(languages)))
        out = {}
        for key, n in table.items():
            share = np.log((n + 0.5) / (total + 0.5 * len(table)))
            out[key] = share - share.mean()
        return out

    return LanguageModel(languages, log_share(words), log_share(grams))


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to ``labelled`` rows of ``doc_id``, ``text`` and ``lang``; null texts and labels are skipped.

    From each language about ``TRAINING_TEXTS`` whole texts are drawn by a hash of their doc_id,
    and their most frequent words are collected, so the model's size doesn't grow with the input.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAINING_TEXTS / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count().where(F.col("count") >= LEAST_COUNT).transform(stored)
    found = []
    for lang in sorted(sizes):
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("count"), "word").limit(TRAINING_WORDS)
        found += [(r.lang, r.word, r["count"]) for r in top.collect()]
    return build_model(found)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every whole text; only ``text`` decides.  Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["lang_pred", "score"])

    result = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select("doc_id", F.arrow_udf(predict, result)("text").alias("found")).select("doc_id", "found.*")
