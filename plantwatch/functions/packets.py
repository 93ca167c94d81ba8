"""Derived metrics of raw device packets (bridge-side conversions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.functions.units import _c, round_half_up

STANDARD_PRESSURE_HPA = 1013.25
DEFAULT_PRESSURE_HPA = 101.325
DEW_POINT_C = 12.0
MISSING_CLEAR_CHANNEL = 15000.0


def _magnus(t: Column) -> Column:
    return F.exp(17.625 * t / (243.04 + t))


def estimate_humidity(temp_c, pressure_hpa) -> Column:
    """Relative humidity from temperature at a 12 C dew point, pressure-scaled, 10..90 %."""
    t, p = _c(temp_c), _c(pressure_hpa)
    rh = 100 * _magnus(F.lit(DEW_POINT_C)) / _magnus(t) * p / STANDARD_PRESSURE_HPA
    return round_half_up(F.greatest(F.lit(10.0), F.least(F.lit(90.0), rh)), 1)


def estimate_co2(mic_rms) -> Column:
    """CO2 proxy in ppm from microphone RMS: 450 when quiet or missing, else 400..1200."""
    r = _c(mic_rms)
    est = F.greatest(F.lit(400.0), F.least(F.lit(1200.0), 450 + 250 * F.log10(r + 1)))
    return F.when(r.isNull() | (r < 0.5), F.lit(450.0)).otherwise(round_half_up(est, 0))


def mic_rms_to_dba(mic_rms) -> Column:
    """Sound level in dBA from microphone RMS (null counts as 0), piecewise, at most 95."""
    r = F.coalesce(_c(mic_rms), F.lit(0.0))
    return (F.when(r <= 180, F.lit(45.0))
            .when(r <= 250, 45 + (r - 180) / 70 * 5)
            .when(r <= 500, 50 + (r - 250) / 250 * 15)
            .when(r <= 800, 65 + (r - 500) / 300 * 10)
            .otherwise(F.least(F.lit(95.0), 75 + 12 * F.log10(r - 800 + 1))))


def light_from_clear(clear) -> Column:
    """Illuminance proxy in lux from the colour sensor's clear channel, 0..500."""
    c = _c(clear)
    c = F.when(c.isNotNull() & (c >= 0), c).otherwise(F.lit(MISSING_CLEAR_CHANNEL))
    return F.greatest(F.lit(0.0), F.least(F.lit(500.0), round_half_up(c / 65535 * 500, 1)))


def magnitude(x, y, z) -> Column:
    """Vector length; missing components count as 0."""
    parts = [F.coalesce(_c(v), F.lit(0.0)) for v in (x, y, z)]
    return F.sqrt(parts[0] * parts[0] + parts[1] * parts[1] + parts[2] * parts[2])


def pressure_hpa(p) -> Column:
    """Pressure in hPa, default standard pressure; values under 200 are taken as kPa."""
    v = F.coalesce(_c(p), F.lit(DEFAULT_PRESSURE_HPA))
    return F.when(v < 200, v * 10).otherwise(v)
