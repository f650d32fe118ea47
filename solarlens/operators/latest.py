"""Keyed "pick one row" operators built on aggregation rather than windows.

``max`` over a struct whose leading fields are the ordering keys picks the winning
row of each key with an aggregate.  Spark runs it as a sort-based aggregate (struct
buffers are not fixed-width): partial aggregation still runs before the shuffle, so
each task sends at most one row per key it holds, a hot key cannot pile up unbounded
rows in one task, and the sorts spill to disk instead of failing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    largest: bool = True,
    count_as: str | None = None,
    counted: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest (or least) ``order``.

    ``order`` is compared left to right with nulls lowest; use ``-x`` or a negated
    expression to reverse one component.  ``count_as`` adds the number of rows per key; with
    ``counted`` it adds the sum of that column, for rows that each stand for several.
    """
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("_p"),
    )
    agg = F.max(ordered) if largest else F.min(ordered)
    aggs = [agg.alias("_w")]
    if count_as:
        aggs.append((F.count(F.lit(1)) if counted is None else F.sum(counted)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return grouped.select(*keys, "_w._p.*", *extra)
