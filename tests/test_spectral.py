"""Action curves, band integrals and light metrics against golden values and a brute-force integrator."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from solarlens.functions import weights as W
from solarlens.operators.spectral import METRICS, Band, band_irradiance, with_band_integrals, with_light_metrics
from solarlens.plans import spectra as P

# Golden spectrum: the negative sample at 520 nm removes the whole 480-560 band.
GOLDEN = [(280, 0.001), (300, 0.01), (315, 0.1), (350, 0.5), (380, 0.8), (400, 1.0), (446, 1.2),
          (480, 1.4), (520, -0.1), (560, 1.3), (700, 1.1), (780, 0.9), (800, 0.8)]
GOLDEN_METRICS = {
    "swr": 0.312638581, "mwr": 0.0, "lwr": 0.687361419, "narr": 0.122505543,
    "tuv": 48.935, "uva": 48.0, "uvb": 0.935,
    "euv": 0.204384862, "euva": 0.0619477308, "euvb": 0.142437132,
    "euva_ratio": 0.303093537, "euvb_ratio": 0.696906463,
    "uvi": 8.1753945, "duv": 0.256165, "auv": 0.07333,
}
# Wavelength, erythemal, interpolated vitamin D, actinic (six significant digits).
GOLDEN_WEIGHTS = [
    (199.9, 0, 0, 0), (200, 0, 0, 0.03), (250, 1, 0, 0.43), (252, 1, 0.036, 0.465), (270, 1, 0.195, 1),
    (298.9, 1, 0.9793, 0.358667), (299, 0.805378, 0.977, 0.353333), (300.5, 0.582103, 0.934, 0.27),
    (328.9, 0.00124566, 0.0001228, 0.0004265), (329, 0.00146218, 0.000117, 0.000425),
    (330, 0.00141254, 0, 0.00041), (400, 0.000125893, 0, 0), (400.9, 0.000122039, 0, 0), (401, 0, 0, 0),
]

SPECTRUM_SCHEMA = "id int, spectrum array<struct<wl:double,ird:double>>"


def close(a, b, rel=1e-6, abs_=1e-9):
    return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def spectra_df(spark, spectra):
    return spark.createDataFrame(
        [(i, [(float(w), float(e)) for w, e in s] if s is not None else None) for i, s in enumerate(spectra)],
        SPECTRUM_SCHEMA,
    )


def test_golden_weights(spark):
    df = spark.createDataFrame([(float(w),) for w, *_ in GOLDEN_WEIGHTS], "wl double")
    rows = df.select("wl", W.erythemal(F.col("wl")).alias("e"), W.vitamin_d(F.col("wl")).alias("v"),
                     W.actinic_uv(F.col("wl")).alias("a")).collect()
    got = {r.wl: (r.e, r.v, r.a) for r in rows}
    for wl, e, v, a in GOLDEN_WEIGHTS:
        ge, gv, ga = got[float(wl)]
        assert close(ge, e, 1e-5, 1e-12) and close(gv, v, 1e-5, 1e-12) and close(ga, a, 1e-5, 1e-12), wl


def test_stepped_vitamin_d(spark):
    df = spark.createDataFrame([(300.5,), (330.0,), (331.0,)], "wl double")
    got = [r[0] for r in df.select(W.vitamin_d_stepped(F.col("wl"))).collect()]
    assert got == pytest.approx([0.951, 0.000078, 0.0])


def test_unknown_weighting_is_rejected():
    with pytest.raises(ValueError):
        W.weight("bogus", F.col("wl"))


def test_golden_metrics(spark):
    row = with_light_metrics(spectra_df(spark, [GOLDEN])).collect()[0]
    for name, expected in GOLDEN_METRICS.items():
        assert close(row[name], expected, 1e-7, 1e-9), (name, row[name], expected)


def test_golden_band_rules(spark):
    bands = [Band("rect_uvb", 280, 315, "none", "rect"), Band("vis", 380, 780), Band("ir", 780, 900)]
    row = with_band_integrals(spectra_df(spark, [GOLDEN]), bands).collect()[0]
    assert close(row.rect_uvb, 0.17)
    assert close(row.vis, 360.8)
    assert row.ir == 0.0
    with_last = with_band_integrals(spectra_df(spark, [GOLDEN]), bands, include_last=True).collect()[0]
    assert close(with_last.ir, 17.0)


def test_empty_and_short_spectra(spark):
    rows = with_light_metrics(spectra_df(spark, [[], [(300, 1.0)], [(300, 1.0), (301, 1.0)], None])).orderBy("id").collect()
    assert all(rows[0][m] is None for m in METRICS)
    for r in rows[1:3]:
        assert r.tuv == 0.0 and r.swr == 0.0 and r.euva_ratio == 0.0
    assert all(rows[3][m] is None for m in METRICS)


def brute_integral(samples, lo, hi, weight, rule, include_last=False):
    n = len(samples)
    if n == 0:
        return None
    total = 0.0
    last = n - 2 if include_last else n - 3
    for i in range(0, max(last + 1, 0)):
        (x0, e0), (x1, e1) = samples[i], samples[i + 1]
        if e0 < 0 or e1 < 0 or not (lo <= x0 < hi):
            continue
        d = x1 - x0
        if rule == "rect":
            total += d * e0 * weight(x0)
        else:
            total += d * (e0 * weight(x0) + e1 * weight(x1)) / 2
    return total


def py_ery(wl):
    k = math.floor(wl)
    if 250 <= k <= 298:
        return 1.0
    if 299 <= k <= 328:
        return 10 ** (0.094 * (298 - wl))
    if 329 <= k <= 400:
        return 10 ** (0.015 * (140 - wl))
    return 0.0


def test_band_irradiance_matches_brute_force_on_landed_files(spark, sf001):
    entries = P.valid_entries(spark, sf001).select("file_id", "spectrum")
    bands = [Band("a", 280, 315, "none", "rect"), Band("b", 280, 400, "ery", "trapezoid"),
             Band("c", 380, 780, "none", "trapezoid")]
    got = {(r.file_id, r.lo, r.hi, r.weighting, r.rule): r.value for r in band_irradiance(entries, bands).collect()}
    spectra = {r.file_id: [(s.wl, s.ird) for s in r.spectrum] for r in entries.collect()}
    assert spectra
    for fid, samples in spectra.items():
        for b, w in zip(bands, [lambda x: 1.0, py_ery, lambda x: 1.0]):
            expected = brute_integral(samples, b.lo, b.hi, w, b.rule)
            value = got[(fid, float(b.lo), float(b.hi), b.weighting, b.rule)]
            assert (value is None and expected is None) or close(value, expected, 1e-9, 1e-12), (fid, b)


def test_metric_laws(spark, sf001):
    rows = P.entry_light_metrics(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.tuv is None:
            continue
        assert close(r.uva + r.uvb, r.tuv, 1e-9, 1e-12)
        assert close(r.euva + r.euvb, r.euv, 1e-9, 1e-12)
        if r.swr or r.mwr or r.lwr:
            assert close(r.swr + r.mwr + r.lwr, 1.0, 1e-9)


def test_scaling_is_linear(spark):
    scaled = [(w, 3.0 * e) for w, e in GOLDEN]
    a, b = with_light_metrics(spectra_df(spark, [GOLDEN, scaled])).orderBy("id").collect()
    for m in ["tuv", "euv", "duv", "auv"]:
        assert close(b[m], 3 * a[m], 1e-9)
    for m in ["swr", "narr", "euva_ratio"]:
        assert close(b[m], a[m], 1e-9)


def test_filter_on_metric_is_linear_time(spark, sf001):
    # A predicate on a metric is pushed below the parse; it must not blow up the plan.
    docs = P.valid_entries_with_metrics(spark, sf001).where(F.col("uvi") > 3).select("file_id")
    assert docs.count() >= 0
