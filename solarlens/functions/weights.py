"""Action spectra (weighting curves) as native Column expressions.

Every curve takes a wavelength column in nm and returns a double weight.  Branches
are chosen on ``k = floor(wl)``, so 298.9 nm still has erythemal weight 1.  All
curves are 0 outside their domain.  Tables are literal arrays, constant-folded by
Catalyst, and indexed with ``get`` so they stay inside generated code.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vitamin-D action spectrum: 79 weights at 1 nm steps from 252 nm to 330 nm.
VITD_TABLE = [
    0.036, 0.039, 0.043, 0.047, 0.051, 0.056, 0.061, 0.066, 0.075, 0.084,
    0.093, 0.102, 0.112, 0.122, 0.133, 0.146, 0.160, 0.177, 0.195, 0.216,
    0.238, 0.263, 0.289, 0.317, 0.346, 0.376, 0.408, 0.440, 0.474, 0.543,
    0.583, 0.617, 0.652, 0.689, 0.725, 0.763, 0.805, 0.842, 0.878, 0.903,
    0.928, 0.952, 0.976, 0.983, 0.990, 0.996, 1.000, 0.977, 0.951, 0.917,
    0.878, 0.771, 0.701, 0.634, 0.566, 0.488, 0.395, 0.306, 0.220, 0.156,
    0.119, 0.083, 0.049, 0.034, 0.020, 0.0141, 0.00976, 0.00652, 0.00436,
    0.00292, 0.00195, 0.00131, 0.000873, 0.000584, 0.000390, 0.000261,
    0.000175, 0.000117, 0.000078,
]
VITD_FIRST_NM = 252

# Actinic UV hazard curve (IEC 62471): 54 knot wavelengths in nm and their weights.
ACTINIC_KNOTS_NM = [
    200, 205, 210, 215, 220, 225, 230, 235, 240, 245, 250,
    254, 255, 260, 265, 270, 275, 280, 285, 290, 295, 297, 300,
    303, 305, 308, 310, 313, 315, 316, 317, 318, 319, 320,
    322, 323, 325, 328, 330, 333, 335, 340, 345, 350,
    355, 360, 365, 370, 375, 380, 385, 390, 395, 400,
]
ACTINIC_WEIGHTS = [
    0.030, 0.051, 0.075, 0.095, 0.120, 0.150, 0.190, 0.240, 0.300, 0.360, 0.430,
    0.500, 0.520, 0.650, 0.810, 1.000, 0.960, 0.880, 0.770, 0.640, 0.540, 0.460, 0.300,
    0.120, 0.060, 0.026, 0.015, 0.006, 0.003, 0.0024, 0.002, 0.0016, 0.0012, 0.001,
    0.00067, 0.00054, 0.0005, 0.00044, 0.00041, 0.00037, 0.00034, 0.00028, 0.00024, 0.0002,
    0.00016, 0.00013, 0.00011, 0.000093, 0.000077, 0.000064, 0.000053, 0.000044, 0.000036, 0.000030,
]

# Knots are whole nanometres, so the knot segment holding wl depends only on floor(wl):
# slot j (wavelength 200 + j) holds the index of the last knot not above it.
_ACTINIC_SEGMENT = [
    bisect.bisect_right(ACTINIC_KNOTS_NM, nm) - 1
    for nm in range(ACTINIC_KNOTS_NM[0], ACTINIC_KNOTS_NM[-1])
]

WEIGHTINGS = ("none", "ery", "vitd", "vitd_step", "actinic_uv")


def _lit_array(values) -> Column:
    """A literal ``array<double>``, built from one SQL text rather than one call per element."""
    return F.expr("array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")")


def _lit_int_array(values) -> Column:
    return F.expr("array(" + ", ".join(str(int(v)) for v in values) + ")")


def erythemal(wl: Column) -> Column:
    """Erythemal action spectrum: 1 up to 298 nm, then two exponential tails to 400 nm."""
    k = F.floor(wl)
    return (
        F.when(k.between(250, 298), F.lit(1.0))
        .when(k.between(299, 328), F.pow(F.lit(10.0), 0.094 * (F.lit(298.0) - wl)))
        .when(k.between(329, 400), F.pow(F.lit(10.0), 0.015 * (F.lit(140.0) - wl)))
        .otherwise(F.lit(0.0))
    )


def vitamin_d_stepped(wl: Column) -> Column:
    """Vitamin-D weight of the whole nanometre below wl, on [252, 331)."""
    k = F.floor(wl)
    table = _lit_array(VITD_TABLE)
    return F.when(
        k.between(VITD_FIRST_NM, VITD_FIRST_NM + len(VITD_TABLE) - 1),
        F.get(table, (k - VITD_FIRST_NM).cast("int")),
    ).otherwise(F.lit(0.0))


def vitamin_d(wl: Column) -> Column:
    """Vitamin-D weight, linearly interpolated between whole nanometres, on [252, 330)."""
    k = F.floor(wl)
    table = _lit_array(VITD_TABLE)
    idx = (k - VITD_FIRST_NM).cast("int")
    y1 = F.get(table, idx)
    y2 = F.get(table, idx + 1)
    return F.when(
        (k >= VITD_FIRST_NM) & (k < VITD_FIRST_NM + len(VITD_TABLE) - 1),
        y1 + (y2 - y1) * (wl - k),
    ).otherwise(F.lit(0.0))


def actinic_uv(wl: Column) -> Column:
    """Actinic UV hazard weight, linear between the 54 knots, on [200, 400)."""
    first = ACTINIC_KNOTS_NM[0]
    seg = F.get(_lit_int_array(_ACTINIC_SEGMENT), (F.floor(wl) - first).cast("int"))
    knots = _lit_array(ACTINIC_KNOTS_NM)
    weights = _lit_array(ACTINIC_WEIGHTS)
    a, b = F.get(knots, seg), F.get(knots, seg + 1)
    ya, yb = F.get(weights, seg), F.get(weights, seg + 1)
    return F.when(
        (wl >= first) & (wl < ACTINIC_KNOTS_NM[-1]),
        ya + (yb - ya) * (wl - a) / (b - a),
    ).otherwise(F.lit(0.0))


def weight(name: str, wl: Column) -> Column:
    """The weighting curve called ``name`` at ``wl``; ``none`` is a constant 1.

    Unknown names raise ``ValueError`` rather than silently meaning 1.
    """
    if name == "none":
        return F.lit(1.0)
    if name == "ery":
        return erythemal(wl)
    if name == "vitd":
        return vitamin_d(wl)
    if name == "vitd_step":
        return vitamin_d_stepped(wl)
    if name == "actinic_uv":
        return actinic_uv(wl)
    raise ValueError(f"unknown weighting {name!r}; expected one of {WEIGHTINGS}")


def wavelength_key(wl: Column) -> Column:
    """Document-safe wavelength key: the shortest decimal text with ``.`` as ``_``.

    280.5 gives ``280_5`` and 280 gives ``280_0``.
    """
    return F.translate(wl.cast("double").cast("string"), ".", "_")


def wavelength_from_key(key: Column) -> Column:
    """Inverse of :func:`wavelength_key`: ``280_5`` gives 280.5."""
    return F.translate(key, "_", ".").try_cast("double")
