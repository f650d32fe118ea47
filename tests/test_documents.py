"""Document views of entries, from small made-up instrument files."""

from __future__ import annotations

import json

import pytest
from solarlens.operators.spectral import METRICS, with_light_metrics
from solarlens.plans.entries import document_filter, entry_documents, entry_json_views
from solarlens.sources.spectra import parse_isd
from test_isd_parse import BASE, files_df


@pytest.fixture(scope="module")
def made_up(spark):
    bad_date = BASE.replace("Date=2/7/2019", "Date=31/31/2019")
    no_samples = BASE.split("Data\n")[0] + "Data\n"
    return with_light_metrics(parse_isd(files_df(spark, [x.encode() for x in (BASE + "320\t0.5\n", bad_date, no_samples)]))).cache()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_document_filter_finds_what_the_documents_hold(spark, sf0001):
    expected = set()
    for r in entry_documents(spark, sf0001).collect():
        uvi, cct = r.data.uv["uvi"], r.data.results.get("CCT")
        if uvi is not None and cct is not None and uvi >= 3 and float(cct) > 6000:
            expected.add((r.file_id, r.datetime))
    assert {(r.file_id, r.datetime) for r in document_filter(spark, sf0001).collect()} == expected
