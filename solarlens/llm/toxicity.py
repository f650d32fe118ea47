"""Toxicity scores by weak supervision.

Many weak voters look at a text: a lexicon of insults, patterns (shouting, insults addressed to
the reader), and words or word beginnings that stand out in texts marked as toxic.  A beginning
that ordinary words share by chance still tells when several different words of a text have it.  A generative
label model estimates, by expectation maximisation over all training texts, how often each
voter fires on toxic and on clean texts.  Voters that fire together more often than the labels
explain share their weight.  Its posterior labels then train a linear classifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from solarlens.session import stored

LEXICON = (
    "bastard", "clown", "cretin", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk", "loser",
    "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)
PATTERNS = (r"\byou(?:'re| are)? (?:an? |all )?(?:%s)\b" % "|".join(LEXICON), r"\bshut up\b", r"\bgo to hell\b", r"\bhate you\b")
#: Lengths of word beginnings that can become voters, beside whole words.
STEMS = (4, 5, 6)
#: A beginning votes once more for a second and third different word that has it.
MOST_STARS = 3
#: About so many texts of either label are read for training.
TRAINING_TEXTS = 8000
MOST_VOTERS = 400
THRESHOLD = 0.3

_WORDS = re.compile(r"[^\W\d_]+")
_PATTERNS = [re.compile(x) for x in PATTERNS]


def marks(word: str) -> tuple[str, ...]:
    """What a word can be recognised by: itself and, marked ``*``, its beginnings."""
    return word, *[word[:n] + "*" for n in STEMS if len(word) >= n]


def starred(found: Iterable[str]) -> Iterator[str]:
    """The marks of a text's different words, each once; a beginning met in two words also as ``**``, in three as ``***``."""
    for mark, times in Counter(found).items():
        for more in range(min(times, MOST_STARS)):
            yield mark + "*" * more


@dataclass
class ToxicityModel:
    """Voters and the weights of the linear classifier over their votes."""

    voters: list[str]
    weights: np.ndarray
    bias: float
    most: int = 300_000
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.place = {x: i for i, x in enumerate(self.voters)}
        self.useful = {x.rstrip("*") + "*" * x.endswith("*") for x in self.voters}

    def votes(self, text: str | None) -> np.ndarray:
        """1 for each voter that fires on a whole text: the marks, the patterns, then the lexicon as a whole."""
        out = np.zeros(len(self.voters) + len(_PATTERNS) + 1)
        low = (text or "").lower()
        if len(self.known) > self.most:
            self.known.clear()
        words, found = set(_WORDS.findall(low)), []
        for word in words:
            useful = self.known.get(word)
            if useful is None:
                useful = self.known[word] = tuple(m for m in marks(word) if m in self.useful)
            found += useful
        for mark in starred(found):
            if mark in self.place:
                out[self.place[mark]] = 1
        out[-1] = not _LEXICON.isdisjoint(words)
        if out[-1]:
            for i, pattern in enumerate(_PATTERNS[:1]):
                out[len(self.voters) + i] = pattern.search(low) is not None
        for i, pattern in enumerate(_PATTERNS[1:], 1):
            out[len(self.voters) + i] = pattern.search(low) is not None
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.votes(text) @ self.weights + self.bias))))


_LEXICON = frozenset(LEXICON)


def label_model(votes: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior chance that each text is toxic, from votes and noisy ``labels`` as one more voter.

    Each text counts as often as ``stands_for`` says.

    Each voter fires with one rate on toxic texts and another on clean ones.  ``share`` is the
    part of a voter's evidence that its correlations with others, given the label, leave it.
    """
    posterior = np.clip(labels.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        rates, residual = [], votes.copy()
        for weight in (stands_for * posterior, stands_for * (1 - posterior)):
            rates.append((weight @ votes + 0.1) / (weight.sum() + 1))
        residual -= posterior[:, None] * rates[0] + (1 - posterior)[:, None] * rates[1]
        residual *= np.sqrt(stands_for)[:, None]
        spread = np.sqrt((residual**2).sum(axis=0)) + 1e-9
        correlation = np.abs(residual.T @ residual) / np.outer(spread, spread)
        share = 1 / np.maximum(np.where(correlation > 0.2, correlation, 0).sum(axis=0), 1)
        fires, silent = np.log(rates[0] / rates[1]), np.log((1 - np.minimum(rates[0], 0.999)) / (1 - np.minimum(rates[1], 0.999)))
        prior = np.clip(np.average(posterior, weights=stands_for), 0.001, 0.999)
        evidence = votes @ (share * fires) + (1 - votes) @ (share * silent) + np.log(prior / (1 - prior))
        marked = np.where(labels == 1, 3.0, -3.0)
        updated = 1 / (1 + np.exp(-np.clip(evidence + marked, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-4:
            break
        posterior = updated
    return posterior


def linear_classifier(votes: np.ndarray, posterior: np.ndarray, stands_for: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton steps; texts count as in ``label_model``."""
    x = np.column_stack([votes, np.ones(len(votes))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (stands_for * (posterior - chance)) - ridge * weights
        curve = (x * (stands_for * (chance * (1 - chance) + 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def choose_voters(marked: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Marks that stand out in toxic texts, from ``marked`` (mark, toxic, clean: in how many texts)."""
    toxic, clean = (F.col("toxic") + 0.1) / (n_toxic + 1), (F.col("clean") + 0.1) / (n_clean + 1)
    gain = F.col("toxic") * F.log(toxic / clean)
    found = marked.where((F.col("toxic") >= 2) & (toxic > 8 * clean)).orderBy(gain.desc(), "mark").limit(MOST_VOTERS)
    return [r.mark for r in found.collect()]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 1 or 0).

    About ``TRAINING_TEXTS`` whole texts of either label are drawn by a hash of their doc_id.  Each
    counts for the texts of its label that were not drawn, so that scores do not depend on how many
    there are.  Null texts and labels are skipped.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    n = {x: max(sizes.get(x, 0), 1) for x in (0, 1)}
    share = F.when(F.col("toxic") == 1, TRAINING_TEXTS / n[1]).otherwise(TRAINING_TEXTS / n[0])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # What is broadcast are the drawn ids, about TRAINING_TEXTS of either label at any size, so that no text is shuffled.
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").transform(stored)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                seen[toxic].update(starred(m for word in set(_WORDS.findall(text.as_py().lower())) for m in marks(word)))
        for toxic, counts in seen.items():
            found = list(counts.items())
            for at in range(0, len(found), 50_000):
                names, times = zip(*found[at : at + 50_000])
                zero = [0] * len(names)
                yield pa.RecordBatch.from_pydict({"mark": names, "toxic": times if toxic else zero, "clean": zero if toxic else times})

    marked = texts.mapInArrow(count, "mark string, toxic long, clean long").groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    drawn_sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    voters = choose_voters(marked, drawn_sizes.get(1, 0), drawn_sizes.get(0, 0))
    model = ToxicityModel(voters, np.zeros(0), 0.0)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [np.flatnonzero(model.votes(x.as_py())).tolist() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int64())), batch["toxic"].cast(pa.int64())], names=["fired", "toxic"])

    rows = texts.mapInArrow(vote, "fired array<long>, toxic long").collect()
    votes = np.zeros((len(rows), len(voters) + len(_PATTERNS) + 1))
    for i, row in enumerate(rows):
        votes[i, row.fired] = 1
    if not len(rows):
        return ToxicityModel(voters, np.zeros(votes.shape[1]), -3.0)
    toxic = np.array([r.toxic for r in rows])
    stands_for = np.where(toxic == 1, max(n[1] / TRAINING_TEXTS, 1), max(n[0] / TRAINING_TEXTS, 1))
    stands_for = stands_for / stands_for.mean()
    posterior = label_model(votes, toxic, stands_for)
    model.weights, model.bias = linear_classifier(votes, posterior, stands_for)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted of every whole text.

    Null and empty texts have the score of a text on which no voter fires.  Other columns are ignored.
    """
    model.known.clear()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(x.as_py()) for x in texts], pa.float64())

    scored = docs.select("doc_id", F.arrow_udf(score, DoubleType())("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
