"""Runs of hours: gaps in an hourly series, and unbroken stretches of hours that fulfil a condition.

Both are found from neighbouring hours of one station, so no calendar of all hours is made.  A
station has at most one row for each hour of the series, which bounds what one task sorts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarlens.operators.requests import AIRQ_TERMS


def an_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def hours_between(first: Column, last: Column) -> Column:
    """Whole hours from one ``timestamp_ntz`` to a later one, free of any time zone."""
    return (last - first).cast("interval hour").cast("bigint")


def hourly_gaps(hours: DataFrame) -> DataFrame:
    """Missing hours of every station as one row for each gap: ``station, gap_start, gap_end, n_hours, last_hour``.

    ``hours`` has ``station`` and ``datehour``, one row for each hour.  A station's series begins with
    its own first hour and ends with ``last_hour``, the latest of all stations; so a station that
    fell silent has a gap up to there.
    """
    last = hours.agg(F.max("datehour")).scalar()
    following = F.lead("datehour").over(Window.partitionBy("station").orderBy("datehour"))
    found = hours.withColumn("last_hour", last).withColumn("next_hour", F.coalesce(following, F.col("last_hour") + an_hour()))
    missing = hours_between(F.col("datehour"), F.col("next_hour")) - 1
    return found.select(
        "station", (F.col("datehour") + an_hour()).alias("gap_start"), (F.col("next_hour") - an_hour()).alias("gap_end"),
        missing.alias("n_hours"), "last_hour",
    ).where(F.col("n_hours") > 0)


def filling_term(gap_start: Column, last_hour: Column) -> Column:
    """The shortest service term that, asked for at ``last_hour``, still reaches ``gap_start``; null when none does.

    Of terms that reach equally far back the later one in the request table is named.
    """
    reach = {hours: term for term, _, hours in AIRQ_TERMS}
    found = F.lit(None).cast("string")
    for hours, term in sorted(reach.items(), reverse=True):
        found = F.when(hours_between(gap_start, last_hour) < hours, F.lit(term)).otherwise(found)
    return found


def unbroken_runs(hours: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Stretches of adjoining hours of a station: ``station, started_at, ended_at, n_hours`` and aggregates of them.

    ``hours`` has ``station`` and ``datehour``, one row for each hour that counts.
    """
    by_hour = Window.partitionBy("station").orderBy("datehour")
    begins = F.coalesce(F.lag("datehour").over(by_hour) + an_hour() != F.col("datehour"), F.lit(True))
    begin = F.last(F.when(F.col("begins"), F.col("datehour")), ignorenulls=True).over(by_hour)
    runs = hours.withColumn("begins", begins).withColumn("started_at", begin)
    return runs.groupBy("station", "started_at").agg(
        F.max("datehour").alias("ended_at"), F.count(F.lit(1)).alias("n_hours"), *values)
