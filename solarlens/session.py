"""Session-level helpers: reading tables, shared working storage and plan shaping for file rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Removes the shuffle files of each query as soon as it ends.  Otherwise they stay until the driver happens to
#: collect its garbage, so a job of many small steps fills the disks with files that nobody reads any more.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Hands whole texts to Python in small batches; of long texts, the usual 10,000 rows take much memory in each task.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, staging areas and output tables below it, so that
    any executor and a restarted driver can reach them.  When the session names no
    such folder, a folder below the session's warehouse directory (itself shared
    storage on a cluster) is registered as the checkpoint directory.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = f"{warehouse.rstrip('/')}/_solarlens_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    return found.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of job ``label`` under the shared folder."""
    return f"{shared_dir(spark)}/solarlens/{label}/{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold session settings at ``values`` for the queries that are run in this block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and written to the shared folder, so that no lost executor undoes them."""
    shared_dir(df.sparkSession)
    with settings(df.sparkSession, FREE_SHUFFLES):
        # A query of its own: other queries on ``df`` keep their shuffle files.
        return df.select("*").checkpoint()


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread a DataFrame of few partitions over every core of the cluster.

    Rows holding whole landed files cost far more CPU than their bytes suggest, and a
    small table stored in few row groups scans as few partitions, leaving most cores
    idle.  When the plan already has at least as many partitions as the cluster has
    cores (any table of real size) the DataFrame is returned unchanged, so large inputs
    are never shuffled; otherwise the rows are dealt round-robin over the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def keep_filters_above(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above this point of the plan.

    Catalyst moves a filter on a computed column below the projection that computes it
    by substituting the column's expression.  For columns that are the result of a
    whole-file parse or a pass over a spectrum, that would evaluate the parse again
    inside the filter, and possibly before a repartition, on fewer tasks.  Passing the
    row through ``inline`` of a one-element array makes the columns generator outputs,
    which filters cannot be pushed below; the cost is one struct per row.  Every column
    passed in is kept below this point, so select the columns a job needs first and
    place the fence right before its filter.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.array(row)))
