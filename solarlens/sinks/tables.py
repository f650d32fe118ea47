"""Table writers and table maintenance.

Writers take a DataFrame and a destination and return whether anything was written.
An empty batch writes nothing in every mode, so an empty fetch never truncates a
table.  Rewrites go to a staging folder first and are swapped in only when complete,
so readers never see a half-written table.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SQL_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_parquet(df: DataFrame, path: str, mode: str = "append",
                  partition_by: Optional[Sequence[str]] = None) -> bool:
    """Append or overwrite a Parquet table; an empty batch writes nothing."""
    if df.isEmpty():
        return False
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def rewrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows``, also with none, and return the stored table.

    ``rows`` must not read that table.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sql(df: DataFrame, url: str, table: str, mode: str = "append",
              properties: Optional[dict] = None) -> bool:
    """Write to an SQL table over JDBC in ``append``, ``replace`` or ``fail`` mode.

    ``fail`` raises when the table already exists.  An empty batch writes nothing,
    even in ``replace`` mode.
    """
    if mode not in SQL_MODES:
        raise ValueError(f"unknown SQL write mode {mode!r}; expected one of {sorted(SQL_MODES)}")
    if df.isEmpty():
        return False
    df.write.mode(SQL_MODES[mode]).jdbc(url, table, properties=properties or {})
    return True


def write_csv(df: DataFrame, path: str, columns: Optional[Sequence[str]] = None, header: bool = True,
              mode: str = "append", single_file: bool = False) -> bool:
    """Write chosen columns as CSV with or without a header line.

    ``single_file`` gathers the rows into one file (one task writes it); use it only
    for small exports such as per-run summaries.
    """
    if df.isEmpty():
        return False
    out = df.select(*columns) if columns else df
    if single_file:
        # The rows are computed in parallel; only the finished ones meet in one task.
        out = out.repartition(1)
    out.write.mode(mode).option("header", str(header).lower()).csv(path)
    return True


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> bool:
    """Append nested rows as JSON lines to a document collection folder."""
    if df.isEmpty():
        return False
    df.write.mode(mode).json(path)
    return True


Sink = Callable[[DataFrame], bool]


def fan_out(df: DataFrame, sinks: Iterable[Sink]) -> list[bool]:
    """Send the same batch to every sink, computing it once.

    The batch is persisted for the duration of the writes (spilling to disk when it
    does not fit in memory) and released afterwards.
    """
    sinks = list(sinks)
    if len(sinks) <= 1:
        return [s(df) for s in sinks]
    kept = df.persist()
    try:
        return [s(kept) for s in sinks]
    finally:
        kept.unpersist()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise IOError(f"could not move {src} to {dst}")


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move the folder ``src`` to ``dst``, creating ``dst``'s parent when needed."""
    fs, jdst = _fs(spark, dst)
    fs.mkdirs(jdst.getParent())
    _rename(spark, src, dst)


class VersionedTable:
    """A Parquet table whose every state is a complete folder of its own, ``version-<name>``.

    Names sort in order of age.  A version is written to a staging folder and appears by one rename,
    so readers see it only when it is complete, and a job stopped at any point leaves the one before
    as the newest.  A published version never changes.

    The newest ``keep`` versions stay.  Older ones are removed once a newer one is published, but
    only those that this object has published itself: what earlier runs left is up to whoever looks
    after the storage.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self.published: set[str] = set()

    def versions(self) -> list[str]:
        """Names of all complete versions, oldest first."""
        if not path_exists(self.spark, self.path):
            return []
        fs, jpath = _fs(self.spark, self.path)
        names = [status.getPath().getName() for status in fs.listStatus(jpath)]
        return sorted(name.removeprefix("version-") for name in names if name.startswith("version-"))

    def newest(self) -> Optional[str]:
        return max(self.versions(), default=None)

    def folder(self, name: str) -> str:
        return f"{self.path}/version-{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(name))

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may read earlier versions, as a new version and return it as stored."""
        staged = f"{self.path}/_staging-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(staged)
        _rename(self.spark, staged, self.folder(name))
        self.published.add(name)
        for old in self.versions()[: -self.keep]:
            if old in self.published:
                remove_own_folder(self.spark, self.folder(old))
                self.published.remove(old)
        return self.read(name)


def latest_version(spark: SparkSession, table: str) -> Optional[str]:
    """Folder of the newest complete version of a versioned table; None when it has none."""
    versions = VersionedTable(spark, table)
    newest = versions.newest()
    return newest and versions.folder(newest)


def compact_table(spark: SparkSession, current: DataFrame, table: str,
                  sort_by: Sequence[str] = ("station", "datehour")) -> DataFrame:
    """Publish ``current`` without exact repeat rows, in the order of ``sort_by``, as the next version of ``table``.

    The rows are range-partitioned and sorted within each partition, so no task sorts the
    whole table.  Compacting the result again yields the same rows.
    """
    rows = current.distinct().repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    versions = VersionedTable(spark, table)
    return versions.publish(f"{int(versions.newest() or 0) + 1:08d}", rows)


#: Copies of a replaced folder that a running job keeps, of those it has written itself.
KEPT_COPIES = 2
_written: set[str] = set()
_set_aside: dict[str, list[str]] = {}


def replace_folder(spark: SparkSession, source: Optional[str], target: str, aside: str) -> None:
    """Move the folder ``source``, if any, to ``target``; what was there moves to ``aside`` first.

    A standing job would set aside a copy for every batch.  Of the copies that the running process
    has written itself, the newest ``KEPT_COPIES`` of each folder stay and older ones are removed.
    Folders written by others are never removed.
    """
    if path_exists(spark, target):
        move_folder(spark, target, aside)
        if target in _written:
            copies = _set_aside.setdefault(target, [])
            copies.append(aside)
            while len(copies) > KEPT_COPIES:
                remove_own_folder(spark, copies.pop(0))
        _written.discard(target)
    if source:
        move_folder(spark, source, target)
        _written.add(target)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def finish_replacements(spark: SparkSession, table: str) -> None:
    """Finish partition replacements of ``table`` that an earlier job completed writing but not moving.

    Every partition folder that still waits is moved into the table, after the one it replaces
    has been moved to the hidden folder ``_replaced``.  An empty folder stands for a partition
    that goes away.  Each step can be repeated, so a stop between any two loses nothing.  Between
    the two moves of a partition readers don't see its rows; after a stop there, until the next
    writer calls this.  Tables whose readers must never miss a row are kept as a ``VersionedTable``.
    """
    fs, jtable = _fs(spark, table)
    if not fs.exists(jtable.getParent()):
        return
    prefix = f"{jtable.getName()}.pending-"
    for waiting in fs.listStatus(jtable.getParent()):
        name = waiting.getPath().getName()
        if not name.startswith(prefix):
            continue
        for part in fs.listStatus(waiting.getPath()):
            if not part.isDirectory():
                continue
            value, filled = part.getPath().getName(), len(fs.listStatus(part.getPath())) > 0
            aside = f"{table.rstrip('/')}/_replaced/{name[len(prefix):]}-{uuid.uuid4().hex[:6]}/{value}"
            replace_folder(spark, part.getPath().toString() if filled else None, f"{table.rstrip('/')}/{value}", aside)
        # By now it holds nothing but markers.
        if name[len(prefix):] in _written:
            remove_own_folder(spark, waiting.getPath().toString())
        else:
            move_folder(spark, waiting.getPath().toString(), f"{table.rstrip('/')}/_replaced/{name}-{uuid.uuid4().hex[:6]}")


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_col: str,
                       listed: Optional[DataFrame] = None, dealt: bool = False) -> None:
    """Make the partitions ``rows`` covers (and any ``listed`` values) hold exactly ``rows``.

    ``rows`` may read ``table`` itself: it is written to a staging folder once, and its partition
    folders are then moved into the table, leaving all others untouched.  A listed partition
    left without rows is removed.  The table is created when absent.  After a stop midway,
    ``finish_replacements`` completes the move; every writer calls it first.  ``dealt`` says that
    ``rows`` are already spread by ``partition_col``, so they aren't shuffled again.
    """
    root, run = table.rstrip("/"), uuid.uuid4().hex[:12]
    staged = f"{root}.staging-{run}"
    # Few tasks write each partition value; adaptive execution splits a large value.
    spread = rows if dealt else rows.hint("rebalance", partition_col)
    spread.write.mode("errorifexists").partitionBy(partition_col).parquet(staged)
    if listed is not None:
        fs, _ = _fs(spark, staged)
        for (value,) in listed.select(F.col(partition_col).cast("string")).distinct().toLocalIterator():
            fs.mkdirs(_fs(spark, f"{staged}/{partition_col}={value}")[1])
    if not path_exists(spark, root) and listed is None:
        fs, jstaged = _fs(spark, staged)
        if any(part.isDirectory() for part in fs.listStatus(jstaged)):
            _rename(spark, staged, root)
        else:
            remove_own_folder(spark, staged)
        return
    _rename(spark, staged, f"{root}.pending-{run}")
    _written.add(run)
    finish_replacements(spark, root)
    _written.discard(run)
