"""Unit conversions and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def f_to_c(f) -> Column:
    """Fahrenheit to Celsius."""
    return (_c(f) - 32) * 5 / 9


def c_to_f(c) -> Column:
    """Celsius to Fahrenheit."""
    return _c(c) * 9 / 5 + 32


def hpa_from_any(p) -> Column:
    """Pressure in hPa from a value in hPa or kPa: values under 200 are kPa."""
    p = _c(p)
    return F.when(p < 200, p * 10).otherwise(p)


def round_half_up(x, digits: int = 0) -> Column:
    """Round half up on the binary value, as ``Math.round(x * 10^d) / 10^d`` does."""
    scale = 10.0 ** digits
    return F.floor(_c(x) * scale + 0.5) / scale
