"""Plan shaping for rows that hold whole files: spreading over cores and filter fences."""

from __future__ import annotations

from pyspark.sql import functions as F

from solarlens.session import keep_filters_above, spread_over_cores


def _plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_spread_deals_few_partitions_over_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    small = spark.range(0, 100, 1, 1)
    spread = spread_over_cores(small)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    wide = spark.range(0, 100, 1, cores + 1)
    assert spread_over_cores(wide) is wide


def test_fence_keeps_filter_above_computed_column(spark):
    df = spark.createDataFrame([("a=1",), ("b",), (None,)], "text string")
    parsed = df.select(F.regexp_extract("text", r"^(\w+)=(\d+)$", 2).alias("value"))
    plain = parsed.where(F.col("value") != "")
    fenced = keep_filters_above(parsed).where(F.col("value") != "")
    # Without the fence the filter is evaluated on the input, with the expression inlined.
    plain_filter = next(line for line in _plan_lines(plain) if "Filter" in line)
    assert "regexp_extract" in plain_filter
    lines = _plan_lines(fenced)
    filter_at = next(i for i, line in enumerate(lines) if "Filter" in line)
    generate_at = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert filter_at < generate_at
    assert "regexp_extract" not in lines[filter_at]
    assert [r.value for r in fenced.collect()] == ["1"]
