"""Table maintenance: reruns change nothing, and a stop between any two steps loses nothing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from solarlens.plans import spectra
from solarlens.plans.entries import valid_entries_with_metrics
from solarlens.plans.spectra import update_light_metrics
from solarlens.sinks import cells, tables

SCHEMA = "k int, v string, date date"
DAY = dt.date(2020, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def rows(spark, items):
    return spark.createDataFrame([(k, v, day(n)) for k, v, n in items], SCHEMA)


def stored_rows(spark, path):
    return Counter((r.k, r.v, (r.date - DAY).days) for r in spark.read.schema(SCHEMA).parquet(path).collect())


@pytest.mark.parametrize("stop_at", range(1, 8))
def test_replacement_survives_a_stop_before_any_move(spark, scratch_dir, monkeypatch, stop_at):
    table = f"{scratch_dir}/t"
    tables.replace_partitions(spark, table, rows(spark, [(1, "a", 0), (2, "b", 1), (3, "c", 2)]), "date")
    moves, rename = [], tables._rename

    def stopping(*args):
        moves.append(args)
        if len(moves) == stop_at:
            raise KeyboardInterrupt
        rename(*args)

    monkeypatch.setattr(tables, "_rename", stopping)
    new = rows(spark, [(10, "x", 0), (11, "y", 0), (12, "z", 3)])
    try:
        tables.replace_partitions(spark, table, new, "date", listed=rows(spark, [(0, "", 0), (0, "", 1), (0, "", 3)]))
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(tables, "_rename", rename)
    assert sum(stored_rows(spark, table).values()) >= 1
    tables.finish_replacements(spark, table)
    if stop_at == 1:
        assert stored_rows(spark, table) == Counter([(1, "a", 0), (2, "b", 1), (3, "c", 2)])
        return
    assert stored_rows(spark, table) == Counter([(10, "x", 0), (11, "y", 0), (12, "z", 3), (3, "c", 2)])
    assert not os.path.exists(f"{table}/date={day(1)}")


def test_versions_stay_readable(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/log"
    log = spark.createDataFrame([("b", "2"), ("a", "2"), ("a", "1"), ("b", "2")], "station string, datehour string")
    first = tables.compact_table(spark, log, table)
    assert [tuple(r) for r in first.orderBy("station", "datehour").collect()] == [("a", "1"), ("a", "2"), ("b", "2")]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_rename", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.compact_table(spark, first, table)
    newest = tables.latest_version(spark, table)
    assert newest.endswith("version-00000001") and spark.read.parquet(newest).count() == 3
    assert tables.compact_table(spark, spark.read.parquet(newest), table).count() == 3
    assert tables.latest_version(spark, table).endswith("version-00000002")


def test_cell_store_reruns_and_purge(spark, sf0001, scratch_dir):
    entries, store = valid_entries_with_metrics(spark, sf0001), f"{scratch_dir}/cells"
    sizes = []
    for _ in range(3):
        cells.upsert_entries(spark, store, entries)
        found = cells.read_cells(spark, store)
        sizes.append((found.count(), found.select("row_key", "family", "qualifier").distinct().count()))
    assert sizes[0][0] and len(set(sizes)) == 1 and sizes[0][0] == sizes[0][1]

    # A date that holds nothing but an oversized spectrum, made up for the test.
    large = spark.range(6).selectExpr("'1999-05-05 1200' row_key", "'sp_ird' family", "string(id) qualifier", "'1' value",
                                      "timestamp_ntz'1999-05-05 12:00:00' version_at", "'p' version_path", "date'1999-05-05' date")
    tables.replace_partitions(spark, store, large, "date")
    assert os.path.exists(f"{store}/date=1999-05-05")
    dates = spark.createDataFrame([(dt.date(1999, 5, 5),)], "date date")
    cells.purge_oversized(spark, store, dates, limit=5)
    assert not os.path.exists(f"{store}/date=1999-05-05")
    assert cells.read_cells(spark, store).count() == sizes[0][0]


def test_light_metrics_take_only_new_paths(spark, sf0001, scratch_dir):
    files = spark.read.parquet(f"{sf0001}/spectra_files.parquet").select("file_id", "path", "content")
    # An invalid file, made up for the test.
    files = files.union(spark.createDataFrame([(-2, "/landing/spectra/a/x.ISD", bytearray(b"no header"))], files.schema))
    table, quarantine = f"{scratch_dir}/light", f"{scratch_dir}/bad"
    part = update_light_metrics(files.where("file_id % 2 = 0"), table, quarantine).count()
    whole = update_light_metrics(files, table, quarantine)
    isd = files.where("lower(path) like '%.isd'").count()
    assert 0 < part < isd and whole.count() == isd == whole.select("file_path").distinct().count()
    assert update_light_metrics(files, table, quarantine).count() == isd
    assert spark.read.parquet(quarantine).count() == whole.where("not valid").count() >= 1


def test_files_land_after_an_empty_or_stopped_first_load(spark, sf0001, scratch_dir, monkeypatch):
    files = spark.read.parquet(f"{sf0001}/spectra_files.parquet").select("file_id", "path", "content")
    isd = files.where("lower(path) like '%.isd'").count()
    assert update_light_metrics(files.limit(0), f"{scratch_dir}/a", f"{scratch_dir}/a_bad").count() == 0
    assert update_light_metrics(files, f"{scratch_dir}/a", f"{scratch_dir}/a_bad").count() == isd

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(spectra, "move_folder", stop)
        with pytest.raises(KeyboardInterrupt):
            update_light_metrics(files, f"{scratch_dir}/b", f"{scratch_dir}/b_bad")
    assert update_light_metrics(files, f"{scratch_dir}/b", f"{scratch_dir}/b_bad").count() == isd


def test_rows_dealt_out_before_are_not_shuffled_again(spark, scratch_dir):
    table = f"{scratch_dir}/dealt"
    tables.replace_partitions(spark, table, spark.range(0, 30, 1, 3).withColumn("day", F.lit("x")), "day", dealt=True)
    found = spark.read.parquet(table)
    assert len(found.inputFiles()) == 3 and sorted(r.id for r in found.collect()) == list(range(30))
