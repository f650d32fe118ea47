"""Corpus jobs: each takes ``(spark, root)``, reads the tables below ``root`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.llm import bpe, language, mixing, near_copies, personal_data, quality, secret_scan, token_files, toxicity, url_rules, vectors
from solarlens.session import read_table, run_dir

#: Folder of tokenizer files.
TOKENIZERS = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_path() -> str:
    return os.path.join(os.environ[TOKENIZERS], BYTE_BPE)


def held_out() -> Column:
    """A quarter of all documents, by doc_id, that no model learns from; false for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model of those that are not held out."""
    docs = read_table(spark, root, "documents")
    found = language.predict_languages(docs, language.train(docs.where(~held_out() & F.col("doc_id").isNotNull())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, by a model of labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out() & F.col("doc_id").isNotNull())
    found = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, spans and a digest of the spans of known shapes."""
    return secret_scan.report_secrets(read_table(spark, root, "documents"))


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest of the spans of fixed shapes."""
    return personal_data.report_personal_data(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    judged = quality.judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", *quality.COUNTS[:5], "base_failed", "kept")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and read them back: place, length and checksum of each document."""
    files = token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_path(), run_dir(spark, "tokens"), END_OF_DOCUMENT)
    return token_files.summarize_token_files(files)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which URL rule decides on every page, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages"), rules)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.measure_mix(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, root, "documents"), tokenizer_path())


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that every document is in, and whether it is the one to keep."""
    return near_copies.group_near_copies(read_table(spark, root, "documents"))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """How many near copies every embedding has, and the group of near copies that it is in."""
    return vectors.link_vectors(read_table(spark, root, "embeddings"))
