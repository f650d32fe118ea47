"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the tables ``documents`` and
``labels``, and returns the documents for the next one with their columns as they are.  The last
returns the encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarlens.llm import bpe, mixing, near_copies, quality, secret_scan
from solarlens.llm.queries import tokenizer_path
from solarlens.session import read_table, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs, read_table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the text by a mask."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and thin out documents so that sources have their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: doc_id, source, n_tokens and ids (packed 32-bit integers)."""
    return bpe.encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the table ``documents``; each stage's result is stored before the next reads it."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
