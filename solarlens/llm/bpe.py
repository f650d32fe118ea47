"""Encode documents to BPE token ids and decode them again, by the token automaton."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from solarlens.llm.bpe_automaton import TokenAutomaton, compile_tokenizer
from solarlens.llm.text_pieces import PieceEncoder, pack

#: About so many bytes of token ids are handed back at once.
PART_BYTES = 1 << 21
#: So many strings are remembered where encoding shares its Python workers, and their memory, with other steps of a job.
REMEMBERED = 100_000


@cache
def automaton(name: str) -> TokenAutomaton:
    return compile_tokenizer(SparkFiles.get(name))


@cache
def encoder(name: str, most: int = 400_000) -> PieceEncoder:
    found = automaton(name)
    return PieceEncoder(lambda word: pack(found.encode_word(word.encode())), lambda text: pack(found.encode(text)), found.special, most)


def send_file(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_batches(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Rows with the token ids of their whole ``text`` in its place, packed as little-endian unsigned 32-bit integers.

    Null texts have no ids.  A batch of long texts comes back in parts, so that its ids are never all in memory.
    """
    for batch in batches:
        texts, others = batch.column("text"), batch.drop_columns("text")
        ids, size, first = [], 0, 0
        for i, x in enumerate(encoder(name, REMEMBERED).packed(x.as_py() or "" for x in texts), 1):
            ids.append(x)
            size += len(x)
            if size >= PART_BYTES or i == len(texts):
                yield others.slice(first, i - first).append_column("ids", pa.array(ids, pa.binary()))
                ids, size, first = [], 0, i


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, source, n_tokens and packed ids of every whole text of ``docs``."""
    name, rows = send_file(docs.sparkSession, tokenizer), docs.select("doc_id", "source", "text")
    result = StructType([*rows.schema.fields[:2], StructField("ids", BinaryType())])
    encoded = rows.mapInArrow(lambda batches: encode_batches(batches, name), result)
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, and digests of the ids of every whole text and of the text decoded from them.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file.  Null and empty texts have no
    token.  Both digests are taken in the task that encodes, so no ids or texts are moved.
    """
    name = send_file(docs.sparkSession, tokenizer)

    def digest(texts: pa.Array) -> pa.Array:
        spell, rows = automaton(name).decode, []
        for ids in encoder(name).packed(x.as_py() or "" for x in texts):
            decoded = spell(np.frombuffer(ids, "<u4"))
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        n, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    result = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return docs.select("doc_id", F.arrow_udf(digest, result)("text").alias("found")).select("doc_id", "found.*")
