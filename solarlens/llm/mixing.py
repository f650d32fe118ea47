"""Mix sources to target weights by capped water-filling, in whole and fractional epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarlens.session import stored

MOST_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Each source's random order is cut into so many stretches, so that no task sorts a whole source.
STRETCH_BITS = 12


def count_words(text: Column) -> Column:
    """Words of a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight, but stop at ``MOST_EPOCHS`` times a source's
    size; what is cut off goes to the others by weight until none is above its cap.  A source
    is at its cap when the total would not be used up yet at the water level that fills it.
    There is one row for each source.
    """
    cap = MOST_EPOCHS * F.col("source_size")
    everything = Window.partitionBy()
    by_level = Window.orderBy("level")
    filled = (
        sources.withColumn("level", cap / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("below", F.sum(cap).over(by_level))
        .withColumn("above", F.sum("weight").over(everything) - F.sum("weight").over(by_level))
        .withColumn("full", F.col("below") + F.col("level") * F.col("above") <= F.col("total"))
        .withColumn("rest", F.col("total") - F.sum(F.when(F.col("full"), cap).otherwise(0)).over(everything))
        .withColumn("sharing", F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything))
    )
    target = F.when(F.col("full"), cap.cast("double")).otherwise(F.col("weight") * F.col("rest") / F.col("sharing"))
    return filled.select("source", "source_size", target.alias("target"))


def plan_mix(rows: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``rows``, which has ``doc_id``, ``source`` and ``size``.

    Adds ``source_size``, ``target`` and ``copies``.  Sources in code-point order, null last,
    weigh 1, 2, 3 and so on in turn.  A source's rows are put in an order that only the seed and
    doc_id decide.  All are taken as often as the target holds the source whole, and those at the
    front once more until the rest of the target is met; so the taken words miss the target by
    half a document at most, and reruns agree.
    """
    ticket = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = rows.withColumn("ticket", ticket).withColumn("stretch", F.shiftrightunsigned("ticket", 64 - STRETCH_BITS))
    stretches = rows.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size")).transform(stored)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = stretches.groupBy("source").agg(F.sum("stretch_size").alias("source_size")).withColumn("weight", turn % 3 + 1)
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begun = stretches.select("source", "stretch", F.coalesce(F.sum("stretch_size").over(before), F.lit(0)).alias("begin"))
    s, b = fill_targets(sources).alias("s"), begun.alias("b")
    plan = b.join(s, F.col("s.source").eqNullSafe(F.col("b.source"))).select(
        F.col("b.source").alias("of_source"), F.col("b.stretch").alias("of_stretch"), "begin", "source_size", "target").transform(stored)
    within = Window.partitionBy("source", "stretch").orderBy(F.shiftleft("ticket", STRETCH_BITS), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    middle = F.col("begin") + F.col("until") - F.col("size") / 2
    once_more = middle < F.col("target") - F.floor(epochs) * F.col("source_size")
    return (
        rows.withColumn("until", F.sum("size").over(within))
        .join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("stretch") == F.col("of_stretch")))
        .withColumn("copies", F.floor(epochs) + once_more.cast("long"))
        .drop("ticket", "stretch", "until", "begin", "of_source", "of_stretch")
    )


def measure_mix(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken words of every document.

    A null or empty text has size 0.  Rows with a null source form a source of their own; null
    and repeated doc_ids are mixed like others.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).transform(stored)
    return plan_mix(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns as they are."""
    rows = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct("*").alias("document"))
    return plan_mix(rows).select(F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document")).select("document.*")
