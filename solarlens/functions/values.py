"""Value functions: safe numeric casts, particulate grades, row-wise statistics, angles.

All functions return null for null input rather than raising.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  nan, inf, dashes and suffixes such as 1d are not numbers.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"

# Inclusive upper bounds of particulate grades 1, 2 and 3; anything above is grade 4.
PM10_BOUNDS = (30.0, 80.0, 150.0)
PM25_BOUNDS = (15.0, 35.0, 75.0)


def _stripped(text: Column) -> Column:
    return F.btrim(text.cast("string"), F.lit(" \t\n\r\f\u000b"))


def is_number(text: Column) -> Column:
    """True when the text is a decimal number (blanks around ignored); false otherwise, null for null."""
    return _stripped(text).rlike(DECIMAL_PATTERN)


def to_double(text: Column) -> Column:
    """Text to double when it is a decimal number, else null."""
    s = _stripped(text)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def to_int(text: Column) -> Column:
    """Text to int when it is an integer text (``3.7`` gives null), else null."""
    s = _stripped(text)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def double_to_int(x: Column) -> Column:
    """A number truncated toward zero to int; out of range or NaN gives null."""
    return F.when(~F.isnan(x), x.try_cast("int"))


def to_text(x: Column) -> Column:
    """Any value as text; null stays null."""
    return x.cast("string")


def _grade(value: Column, bounds: Sequence[float], compat: bool) -> Column:
    b1, b2, b3 = bounds
    worst = F.lit(0) if compat else F.lit(4)
    graded = (
        F.when(value <= b1, F.lit(1))
        .when(value <= b2, F.lit(2))
        .when(value <= b3, F.lit(3))
        .otherwise(worst)
    )
    if compat:
        return F.when(value.isNull(), F.lit(None).cast("int")).when(F.isnan(value), F.lit(0)).otherwise(graded)
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("int")).otherwise(graded)


def pm10_grade(pm10: Column, compat: bool = False) -> Column:
    """PM10 grade 1-4 with inclusive upper bounds 30, 80 and 150; null or NaN gives null.

    ``compat=True`` reproduces the legacy scale, where the worst air and NaN give 0.
    """
    return _grade(pm10.cast("double"), PM10_BOUNDS, compat)


def pm25_grade(pm25: Column, compat: bool = False) -> Column:
    """PM2.5 grade 1-4 with inclusive upper bounds 15, 35 and 75; null or NaN gives null."""
    return _grade(pm25.cast("double"), PM25_BOUNDS, compat)


def row_sum(cols: Sequence[Column]) -> Column:
    """Sum across columns of one row; null if any is null."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def _any_null(cols: Sequence[Column]) -> Column:
    cond = cols[0].isNull()
    for c in cols[1:]:
        cond = cond | c.isNull()
    return cond


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean across columns of one row; null if any is null."""
    return row_sum(cols) / F.lit(float(len(cols)))


def row_max(cols: Sequence[Column]) -> Column:
    """Maximum across columns of one row; null if any is null (``greatest`` alone would skip nulls)."""
    return F.when(~_any_null(cols), F.greatest(*cols))


def row_min(cols: Sequence[Column]) -> Column:
    """Minimum across columns of one row; null if any is null."""
    return F.when(~_any_null(cols), F.least(*cols))


def power_to_minute_energy(power: Column) -> Column:
    """Power held for one minute as energy: W/m2 times 60 s gives J/m2."""
    return power * 60.0


def dms_to_degrees(text: Column, compat: bool = False) -> Column:
    """``D M S`` angle text to decimal degrees.

    The sign is taken from the text, so ``-10 30 00.0`` is -10.5 and ``-0 30 00.0``
    is -0.5.  ``compat=True`` applies the sign to the degrees only (-9.5).
    """
    parts = F.split(F.trim(text), r"\s+")
    d = F.get(parts, 0).try_cast("double")
    m = F.get(parts, 1).try_cast("double")
    s = F.get(parts, 2).try_cast("double")
    if compat:
        return d + m / 60.0 + s / 3600.0
    sign = F.when(F.trim(text).startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return sign * (F.abs(d) + m / 60.0 + s / 3600.0)


def zenith_from_altitude(altitude: Column) -> Column:
    """Solar zenith angle from altitude, in degrees."""
    return F.lit(90.0) - altitude


def join_names(region: Column, name: Column) -> Column:
    """Region and station name joined by one space."""
    return F.concat(region, F.lit(" "), name)
