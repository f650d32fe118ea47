"""Band integrals and light metrics of spectra, as single-pass array expressions.

A spectrum is ``array<struct<wl:double, ird:double>>`` in file order.  Integrals
follow the instrument software's interval rules exactly:

* interval ``i`` joins samples ``i`` and ``i+1``; the last interval never counts
  unless ``include_last`` is set;
* an interval counts only when neither of its samples is negative (a negative
  sample drops both of its intervals);
* only the left edge is tested against the band, ``lo <= wl[i] < hi``; nothing is
  clipped.

Each sample is weighted once, the intervals are built once, and every band of a job
is summed in one ``aggregate`` pass with a struct accumulator, so adding bands adds
no extra pass over the spectrum and no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlens.functions.weights import WEIGHTINGS, weight

RULES = ("rect", "trapezoid")


class Band(NamedTuple):
    """One band integral: output name, ``[lo, hi)`` in nm, weighting and rule."""

    name: str
    lo: float
    hi: float
    weighting: str = "none"
    rule: str = "trapezoid"


def _check(bands: Sequence[Band]) -> None:
    for b in bands:
        if b.weighting not in WEIGHTINGS:
            raise ValueError(f"unknown weighting {b.weighting!r}; expected one of {WEIGHTINGS}")
        if b.rule not in RULES:
            raise ValueError(f"unknown rule {b.rule!r}; expected one of {RULES}")


def _weight_field(name: str) -> str:
    return f"w_{name}"


def with_band_integrals(
    df: DataFrame,
    bands: Sequence[Band],
    spectrum: str = "spectrum",
    include_last: bool = False,
) -> DataFrame:
    """Add one double column per band with its integral over ``spectrum``.

    An empty spectrum gives null; a spectrum with no counted interval gives 0.
    """
    _check(bands)
    curves = sorted({b.weighting for b in bands} - {"none"})
    spec = F.col(spectrum)
    weighted = F.transform(
        spec,
        lambda s: F.struct(
            s["wl"].alias("wl"),
            s["ird"].alias("ird"),
            *[weight(c, s["wl"]).alias(_weight_field(c)) for c in curves],
        ),
    )
    staged = df.withColumn("_ws", weighted)
    # The interval and band expressions below are written as one SQL text each: the
    # same arithmetic as Column code, but sent to Catalyst in a single call instead of
    # several hundred, which keeps planning time flat as bands are added.
    keep = 1 if include_last else 2
    intervals = (
        f"zip_with(slice(_ws, 1, greatest(size(_ws) - {keep}, 0)), slice(_ws, 2, greatest(size(_ws) - {keep}, 0)), "
        "(a, b) -> named_struct('x', a.wl, 'ok', a.ird >= 0 AND b.ird >= 0, 'd', b.wl - a.wl, 'l', a, 'r', b))"
    )
    staged = staged.withColumn("_iv", F.expr(intervals))

    def term(b: Band) -> str:
        if b.weighting == "none":
            left, right = "iv.l.ird", "iv.r.ird"
        else:
            f = _weight_field(b.weighting)
            left, right = f"(iv.l.ird * iv.l.{f})", f"(iv.r.ird * iv.r.{f})"
        area = f"iv.d * {left}" if b.rule == "rect" else f"iv.d * ({left} + {right}) / 2.0D"
        inside = f"iv.ok AND iv.x >= {float(b.lo)!r}D AND iv.x < {float(b.hi)!r}D"
        return f"CASE WHEN {inside} THEN {area} ELSE 0.0D END"

    names = [f"_b{i}" for i in range(len(bands))]
    zero = "named_struct(" + ", ".join(f"'{n}', 0.0D" for n in names) + ")"
    step = "named_struct(" + ", ".join(f"'{n}', acc.{n} + {term(b)}" for n, b in zip(names, bands)) + ")"
    sums = F.expr(f"aggregate(_iv, {zero}, (acc, iv) -> {step})")
    staged = staged.withColumn("_sums", F.when(F.size(spec) > 0, sums))
    out = staged.select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col("_sums")[n].alias(b.name) for n, b in zip(names, bands)]
    )
    return out


# Bands behind the 15 light metrics: the visible total and its four parts, then UV.
METRIC_BANDS = [
    Band("_vis", 380, 780),
    Band("_swr", 380, 480),
    Band("_mwr", 480, 560),
    Band("_lwr", 560, 780),
    Band("_narr", 446, 477),
    Band("tuv", 280, 400),
    Band("uva", 315, 400),
    Band("uvb", 280, 315),
    Band("euv", 280, 400, "ery"),
    Band("euva", 315, 400, "ery"),
    Band("euvb", 280, 315, "ery"),
    Band("duv", 280, 400, "vitd"),
    Band("auv", 200, 400, "actinic_uv"),
]

METRICS = [
    "swr", "mwr", "lwr", "narr", "tuv", "uva", "uvb", "euv", "euva", "euvb",
    "uvi", "duv", "auv", "euva_ratio", "euvb_ratio",
]


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole.isNull(), F.lit(None).cast("double")).when(whole == 0, F.lit(0.0)).otherwise(part / whole)


def with_light_metrics(df: DataFrame, spectrum: str = "spectrum") -> DataFrame:
    """Add the 15 light metrics of ``spectrum`` (trapezoid rule) as double columns.

    ``swr, mwr, lwr, narr`` are shares of the 380-780 nm total (0 when it is 0);
    ``tuv, uva, uvb`` and their erythemal ``euv, euva, euvb``; ``uvi = 40 euv``;
    ``duv`` vitamin-D weighted; ``auv`` actinic weighted; ``euva_ratio, euvb_ratio``
    shares of ``euv`` (0 when it is 0).  All 15 are null for an empty spectrum.
    """
    with_sums = with_band_integrals(df, METRIC_BANDS, spectrum=spectrum)
    vis = F.col("_vis")
    euv = F.col("euv")
    derived = {
        "swr": _share(F.col("_swr"), vis),
        "mwr": _share(F.col("_mwr"), vis),
        "lwr": _share(F.col("_lwr"), vis),
        "narr": _share(F.col("_narr"), vis),
        "uvi": euv * 40.0,
        "euva_ratio": _share(F.col("euva"), euv),
        "euvb_ratio": _share(F.col("euvb"), euv),
    }
    others = [F.col(f"`{c}`") for c in df.columns if c not in METRICS]
    return with_sums.select(*others, *[derived[m].alias(m) if m in derived else F.col(m) for m in METRICS])


TABLE_ENTRY_COLUMNS = [
    "file_id", "file_path", "valid", "error", "measured_at", "measured_date", "ccd_temp", "dc_ccd_temp",
]


def light_metrics_table(entries: DataFrame) -> DataFrame:
    """Entries (valid or not) to the light-metrics table layout; invalid rows get null metrics."""
    staged = entries.withColumn("measured_date", F.to_date("measured_at"))
    return with_light_metrics(staged).select(*TABLE_ENTRY_COLUMNS, *METRICS)


def band_irradiance(entries: DataFrame, bands: Sequence[Band], key: str = "file_id",
                    include_last: bool = False) -> DataFrame:
    """One row per entry and band: ``key, lo, hi, weighting, rule, value``."""
    named = [b._replace(name=f"_v{i}") for i, b in enumerate(bands)]
    sums = with_band_integrals(entries.select(key, "spectrum"), named, include_last=include_last)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(b.lo)).alias("lo"),
                F.lit(float(b.hi)).alias("hi"),
                F.lit(b.weighting).alias("weighting"),
                F.lit(b.rule).alias("rule"),
                F.col(b.name).alias("value"),
            )
            for b in named
        ]
    )
    return sums.select(key, F.inline(rows))


def _weigh_sample(curve: str):
    def weigh(s: Column, i: Column) -> Column:
        return F.struct(
            i.alias("pos"), s["wl"].alias("wl"), s["ird"].alias("ird"),
            (s["ird"] * weight(curve, s["wl"])).alias("weighted"),
        )

    return weigh


def weighted_spectrum(entries: DataFrame, weightings: Sequence[str], key: str = "file_id") -> DataFrame:
    """One row per entry, weighting and sample: ``key, weighting, pos, wl, ird, weighted``.

    Negative irradiance is kept and weighted.  Unknown weightings raise ``ValueError``.
    """
    for w in weightings:
        if w not in WEIGHTINGS:
            raise ValueError(f"unknown weighting {w!r}; expected one of {WEIGHTINGS}")
    per_curve = F.array(
        *[
            F.struct(
                F.lit(w).alias("weighting"),
                F.transform(F.col("spectrum"), _weigh_sample(w)).alias("samples"),
            )
            for w in weightings
        ]
    )
    curves = entries.select(key, F.inline(per_curve))
    return curves.select(key, "weighting", F.inline("samples"))
