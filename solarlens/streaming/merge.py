"""Exactly-once table maintenance for micro-batches.

Structured Streaming's ``foreachBatch`` is at-least-once: after a failure a batch is
replayed with the same input.  Every logger here therefore applies its batch as an
idempotent merge: the batch's best row per key is merged with the rows already
stored for the same partitions, the winner per key is chosen by a fixed ordering,
and the touched partitions are replaced (staged, then swapped in).  Replaying a batch,
or restarting from the checkpoint, yields the same table, and the result does not
depend on how the input was split into batches.

Per-batch sinks that cannot merge (CSV exports, quarantine folders) are written to a
folder named after the batch id in overwrite mode, so a replay overwrites rather
than repeats.
"""

from __future__ import annotations

import uuid
from typing import Callable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.operators.latest import pick_per_key
from solarlens.sinks.tables import finish_replacements, path_exists, replace_folder, replace_partitions


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """A stream over a landed Parquet table: a folder of files, or a single Parquet file.

    The schema is read once from the landed data; a single file is watched through
    its folder with a name filter, since file streams list folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


def merge_batch(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
    schema: str,
    keep_first: bool = True,
    on_new: Optional[Callable[[DataFrame], None]] = None,
) -> None:
    """Merge one batch into ``table``: one row per key, the least (or greatest) ``order`` winning.

    ``rows`` must hold every column of ``schema``.  Only partitions the batch touches
    are read and rewritten.  ``on_new`` receives the batch rows whose keys were not in
    the table yet, before the table changes, so exports see each key once.
    """
    columns = [f.split(" ")[0] for f in schema.split(", ")]
    payload = [c for c in columns if c not in keys]
    best = pick_per_key(rows.select(*columns), keys, order, payload, largest=not keep_first).select(*columns)
    best = best.persist()
    finish_replacements(spark, table)
    try:
        if best.isEmpty():
            return
        if path_exists(spark, table):
            touched = best.select(partition_col).distinct()
            existing = spark.read.schema(schema).parquet(table).join(touched, partition_col, "left_semi")
            if on_new is not None:
                on_new(best.join(existing.select(*keys), list(keys), "left_anti"))
            merged = pick_per_key(existing.unionByName(best), keys, order, payload,
                                  largest=not keep_first).select(*columns)
            replace_partitions(spark, table, merged, partition_col)
        else:
            if on_new is not None:
                on_new(best)
            replace_partitions(spark, table, best, partition_col)
    finally:
        best.unpersist()


def append_batch(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    partition_col: str,
    schema: str,
    batch_id: int,
) -> None:
    """Append one batch's new keys to ``table`` as the folder ``batch_id=<id>``.

    For append-only inputs such as landed files, where a key arrives once and is never
    revised.  Within the batch the least ``order`` wins per key; keys already stored by
    an earlier batch in the same ``partition_col`` values are left out (an anti-join
    that reads only the key columns of the touched partitions), so the cost of a batch
    follows the batch, not the table.  The rows are written below a hidden staging
    folder and moved into place, and a replayed batch moves its earlier attempt aside
    into a hidden folder, so readers never see half a batch or a batch twice.
    ``table`` is partitioned by ``batch_id`` and then ``partition_col``; read it with
    ``schema`` and, if wanted, ``batch_id bigint``.
    """
    columns = [f.split(" ")[0] for f in schema.split(", ")]
    payload = [c for c in columns if c not in keys]
    best = pick_per_key(rows.select(*columns), keys, order, payload, largest=False).select(*columns)
    earlier = earlier_rows(spark, table, best, partition_col, schema, batch_id)
    if earlier is not None:
        best = best.join(earlier.select(*keys), list(keys), "left_anti")
    # Written straight from the per-key aggregate, with no shuffle by partition value: a
    # batch of newly landed files covers few dates, so each task writes about one file.
    write_batch(spark, table, best, partition_col, batch_id)


def append_new_rows(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    partition_col: str,
    schema: str,
    batch_id: int,
    on_new: Optional[Callable[[DataFrame], None]] = None,
) -> None:
    """Append those rows of a batch that the table doesn't hold yet, as the folder ``batch_id=<id>``.

    For histories in which every distinct row stays, so that a revised value stands beside the one
    it revises.  Rows are compared in all columns of ``schema``, nulls being equal.  Only rows with
    the batch's values of ``partition_col`` are read for that.  The outcome doesn't depend on the
    order of batches, and a replayed batch replaces its earlier attempt.  ``on_new`` receives the
    new rows before they are stored; a replay sends the same ones again.
    """
    columns = [f.split(" ")[0] for f in schema.split(", ")]
    new = rows.select(*columns).distinct()
    earlier = earlier_rows(spark, table, new, partition_col, schema, batch_id)
    if earlier is not None:
        new = new.subtract(earlier.select(*columns))
    new = new.persist()
    try:
        if on_new is not None:
            on_new(new)
        write_batch(spark, table, new.hint("rebalance", partition_col), partition_col, batch_id)
    finally:
        new.unpersist()


def earlier_rows(spark: SparkSession, table: str, rows: DataFrame, partition_col: str, schema: str,
                 batch_id: int) -> Optional[DataFrame]:
    """Rows that other batches stored with the ``partition_col`` values of ``rows``; None without a table."""
    if not path_exists(spark, table):
        return None
    stored = spark.read.schema(f"{schema}, batch_id bigint").parquet(table.rstrip("/"))
    touched = rows.select(F.col(partition_col).alias("_touched")).distinct()
    return stored.where(F.col("batch_id") != batch_id).join(
        touched, stored[partition_col].eqNullSafe(touched["_touched"]), "left_semi")


def write_batch(spark: SparkSession, table: str, rows: DataFrame, partition_col: str, batch_id: int) -> None:
    """Store the rows of one batch as the folder ``batch_id=<id>``, in place of an earlier attempt at it."""
    root, run = table.rstrip("/"), uuid.uuid4().hex[:12]
    staged = f"{root}/_staging/batch_id={batch_id}-{run}"
    rows.write.partitionBy(partition_col).parquet(staged)
    replace_folder(spark, staged, f"{root}/batch_id={batch_id}", f"{root}/_replaced/batch_id={batch_id}-{run}")


def first_arrivals(stream: DataFrame, columns: Sequence[str], within: str = "2 days") -> DataFrame:
    """Drop rows of a stream that repeat, in ``columns``, one that arrived up to ``within`` before.

    Feeds land much twice within hours.  Dropped here, such repeats leave a batch empty, and no stored
    day is rewritten for them.  Arrival is the time of the micro-batch, not one from the data, so
    no row is ever too late for the watermark: what was measured long ago passes like anything
    else, and what repeats after a longer time is left to the merge.  The state holds a digest for
    each row of the last ``within``, however long the stream runs.
    """
    digest = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    seen = stream.withColumns({"_arrived": F.current_timestamp(), "_digest": digest})
    return seen.withWatermark("_arrived", within).dropDuplicatesWithinWatermark(["_digest"]).select(*stream.columns)


BatchFn = Callable[[DataFrame, int], None]


def run_stream(stream: DataFrame, handle: BatchFn, checkpoint: str, trigger: Optional[dict] = None,
               wait: bool = True):
    """Run ``handle`` on every micro-batch of ``stream`` with its progress in ``checkpoint``.

    ``trigger`` defaults to ``{"availableNow": True}``: process what has landed and
    stop.  Pass e.g. ``{"processingTime": "10 minutes"}`` for a standing logger.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        query.awaitTermination()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output below ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"
