"""Token-id files: one zstandard frame for each document, found through a trailing seek table.

A file is a sequence of frames, so any zstandard tool can unpack it:

* for each document a frame with its ids as little-endian unsigned 32-bit integers;
* a skippable frame with the doc_ids: 64-bit integers, then a byte for each that is 1 for null;
* the seek table, a skippable frame in the layout of the zstandard seekable format: for each
  document the packed size, the plain size and a checksum (low 32 bits of XXH64), then the
  number of frames, a descriptor byte and a magic number.

A reader loads the last two frames and unpacks only the documents it is asked for.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarlens.llm.bpe import send_file
from solarlens.llm.bpe_automaton import byte_names
from solarlens.llm.text_pieces import PieceEncoder, pack
from solarlens.session import stored

DOC_IDS_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class TokenFileWriter:
    """Write documents one after the other to an open binary stream."""

    def __init__(self, stream):
        self.stream, self.entries, self.doc_ids = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def finish(self) -> None:
        names = np.array([x or 0 for x in self.doc_ids], "<i8").tobytes() + bytes(x is None for x in self.doc_ids)
        self.stream.write(struct.pack("<II", DOC_IDS_MAGIC, len(names)) + names)
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


class TokenFileReader:
    """Read chosen documents from an open, seekable binary stream of ``size`` bytes."""

    def __init__(self, stream, size: int):
        self.stream = stream
        stream.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table at its end")
        stream.seek(size - 9 - n * ENTRY.itemsize - 8 - n * 9)
        names = stream.read(n * 9)
        self.doc_ids = [None if null else x for x, null in zip(np.frombuffer(names[: n * 8], "<i8").tolist(), names[n * 8 :])]
        stream.seek(size - 9 - n * ENTRY.itemsize)
        self.entries = np.frombuffer(stream.read(n * ENTRY.itemsize), ENTRY)
        self.begins = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def ids(self, position: int) -> bytes:
        """Packed ids of the document at a position in the file; an error if they are damaged."""
        entry = self.entries[position]
        self.stream.seek(int(self.begins[position]))
        frame = self.stream.read(int(entry["packed"]))
        ids = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(entry["plain"]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {self.doc_ids[position]} is damaged")
        return ids


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def open_file(path: str) -> TokenFileReader:
    store, inner = file_store(path)
    return TokenFileReader(store.open_input_file(inner), store.get_file_info(inner).size)


def read_documents(path: str, doc_ids: Iterable[int | None]) -> Iterator[tuple[int | None, np.ndarray]]:
    """Token ids of the given documents of one file, unpacking no others."""
    reader, wanted = open_file(path), set(doc_ids)
    for i, doc_id in enumerate(reader.doc_ids):
        if doc_id in wanted:
            yield doc_id, np.frombuffer(reader.ids(i), "<u4")


@cache
def library_encoder(name: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The library's own word model is called for single words, under the names it has for bytes.
    tokenize, names = tokenizer.model.tokenize, {byte: char for char, byte in byte_names().items()}

    def encode_word(word: str) -> bytes:
        # Plain letters and digits bear their own names.
        plain = word.isascii() and word[:1] == " " and word[1:].isalnum()
        name = names[0x20] + word[1:] if plain else word.encode().decode("latin-1").translate(names)
        return pack([token.id for token in tokenize(name)])

    special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
    return PieceEncoder(encode_word, lambda text: pack(tokenizer.encode(text, add_special_tokens=False).ids), special)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode every whole text and write files below ``folder``, in ascending doc_id order.

    Null doc_ids come first; rows of one doc_id stand in the order of their text's hash.  Null
    and empty texts have the end id alone.  Returns a row for each file: ``part`` (their order),
    ``path``, ``n_docs`` and ``n_ids``.  Each attempt at a task writes a file of its own, and
    only files of finished tasks are returned, so a lost executor leaves no gap or repeat.
    ``folder`` is a path or URI that all executors can write to.
    """
    name = send_file(docs.sparkSession, tokenizer)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, inner = file_store(folder)
        store.create_dir(inner, recursive=True)
        file, writer, n_ids = f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst", None, 0
        packed = library_encoder(name).packed
        with store.open_output_stream(f"{inner}/{file}", compression=None) as stream:
            writer = TokenFileWriter(stream)
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), packed(x.as_py() or "" for x in batch["text"])):
                    ids += end
                    writer.add(doc_id, ids)
                    n_ids += len(ids) // 4
            writer.finish()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{file}"], "n_docs": [len(writer.doc_ids)], "n_ids": [n_ids]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.mapInArrow(write, "part long, path string, n_docs long, n_ids long").transform(stored)


def summarize_token_files(files: DataFrame) -> DataFrame:
    """Read files back: doc_id, start (ids in all documents before), n_tokens and ids_crc32 of each document.

    ``files`` is what ``write_token_files`` returns.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                reader = open_file(path)
                sizes = reader.entries["plain"].astype(np.int64) // 4
                for at in range(0, len(sizes), 10_000):
                    rows = range(at, min(at + 10_000, len(sizes)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(reader.doc_ids[at : rows.stop], pa.int64()),
                        pa.array(start + np.cumsum(sizes)[at : rows.stop] - sizes[at : rows.stop]),
                        pa.array(sizes[at : rows.stop]),
                        pa.array([zlib.crc32(reader.ids(i)) for i in rows], pa.int64()),
                    ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    return placed.repartition(max(files.count(), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
