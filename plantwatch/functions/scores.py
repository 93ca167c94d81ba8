"""Compliance, risk, reward and health scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.functions.units import _c, round_half_up

# Risk level cut-offs on a 0-100 compliance score: (lowest score, label).
RISK_LEVELS = [(80, "LOW"), (50, "MEDIUM"), (20, "HIGH")]

# Reward eligibility by average score: (lowest score, status label).
REWARD_STATUS = [
    (95, "CERTIFICATION ELIGIBLE"),
    (85, "INSURANCE DISCOUNT ELIGIBLE"),
    (75, "STABLECOIN REWARD ELIGIBLE"),
]

# US EPA PM2.5 breakpoints in mg/m3: (c_low, c_high, index_low, index_high).
AQI_PM25_SEGMENTS = [
    (0.0, 0.0121, 0, 50),
    (0.0121, 0.0354, 51, 100),
    (0.0354, 0.0554, 101, 150),
    (0.0554, 0.1504, 151, 200),
    (0.1504, 0.2504, 201, 300),
    (0.2504, 0.3504, 301, 400),
    (0.3504, 0.5004, 401, 500),
]

# Rothfusz heat-index regression coefficients (F, relative humidity in %).
HEAT_INDEX_COEFFS = {
    "c": -42.379, "f": 2.04901523, "r": 10.14333127, "fr": -0.22475541,
    "ff": -0.00683783, "rr": -0.05481717, "ffr": 0.00122874, "frr": 0.00085282,
    "ffrr": -0.00000199,
}


def risk_level(score) -> Column:
    """LOW / MEDIUM / HIGH / CRITICAL from a 0-100 score; null is CRITICAL."""
    s = _c(score)
    expr = F.when(s >= RISK_LEVELS[0][0], F.lit(RISK_LEVELS[0][1]))
    for low, label in RISK_LEVELS[1:]:
        expr = expr.when(s >= low, F.lit(label))
    return expr.otherwise(F.lit("CRITICAL"))


def reward_status(avg_score) -> Column:
    """Reward eligibility label from an average score; null is not eligible."""
    s = _c(avg_score)
    expr = F.when(s >= REWARD_STATUS[0][0], F.lit(REWARD_STATUS[0][1]))
    for low, label in REWARD_STATUS[1:]:
        expr = expr.when(s >= low, F.lit(label))
    return expr.otherwise(F.lit("NOT ELIGIBLE"))


def _penalty(cond: Column, points: float) -> Column:
    return F.when(cond, F.lit(float(points))).otherwise(F.lit(0.0))


def compliance_score_vector(temp_c, humidity, noise, light, vibration) -> Column:
    """Tiered per-vector compliance score, clamped to 0..100.

    Temperature outside 20..24.4 C costs 15, humidity outside 20..60 % 10,
    noise 25 above 90 dBA (15 above 85), light 15 under 110 lux (8 under 300),
    vibration 20 above 5 m/s2 (12 above 2.5). A null value costs nothing.
    """
    t, h, n, l, v = (_c(x) for x in (temp_c, humidity, noise, light, vibration))
    penalty = (
        _penalty((t < 20) | (t > 24.4), 15)
        + _penalty((h < 20) | (h > 60), 10)
        + F.when(n > 90, 25.0).when(n > 85, 15.0).otherwise(0.0)
        + F.when(l < 110, 15.0).when(l < 300, 8.0).otherwise(0.0)
        + F.when(v > 5, 20.0).when(v > 2.5, 12.0).otherwise(0.0)
    )
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), 100.0 - penalty))


def heat_index(temp_f, rh) -> Column:
    """Full heat index in F: the temperature itself below 80 F, else the regression."""
    f, r = _c(temp_f), _c(rh)
    k = HEAT_INDEX_COEFFS
    poly = (k["c"] + k["f"] * f + k["r"] * r + k["fr"] * f * r + k["ff"] * f * f
            + k["rr"] * r * r + k["ffr"] * f * f * r + k["frr"] * f * r * r
            + k["ffrr"] * f * f * r * r)
    return F.when(f < 80, f).otherwise(poly)


def heat_index_short(temp_c, rh) -> Column:
    """Four-term heat index used by the feature store (no low-temperature branch)."""
    f = _c(temp_c) * 9 / 5 + 32
    r = _c(rh)
    k = HEAT_INDEX_COEFFS
    return k["c"] + k["f"] * f + k["r"] * r + k["fr"] * f * r


def max_noise_hours(dba) -> Column:
    """Permissible daily exposure hours at a noise level (null under 85 dBA)."""
    d = _c(dba)
    return (F.when(d < 85, F.lit(None).cast("double"))
            .when(d >= 115, F.lit(0.25))
            .otherwise(8.0 / F.pow(F.lit(2.0), (d - 90) / 5)))


def aqi_pm25(pm25) -> Column:
    """PM2.5 air-quality index from mg/m3; first matching segment wins, 500 beyond."""
    x = _c(pm25)
    expr = F.when(x.isNull() | (x < 0), F.lit(None).cast("double"))
    for c_lo, c_hi, i_lo, i_hi in AQI_PM25_SEGMENTS:
        expr = expr.when((x >= c_lo) & (x <= c_hi),
                         i_lo + (i_hi - i_lo) * (x - c_lo) / (c_hi - c_lo))
    return expr.otherwise(F.lit(500.0))


def fallback_risk(temp_f, humidity, co2, noise, light) -> Column:
    """Rule-based risk in 0..1 (4 decimals) used when no model score is available."""
    t, h, c, n, l = (_c(x) for x in (temp_f, humidity, co2, noise, light))
    risk = (
        _penalty((t < 68) | (t > 76), 0.1)
        + _penalty((t < 65) | (t > 80), 0.15)
        + _penalty((h < 20) | (h > 60), 0.1)
        + F.when(c > 1000, F.least(F.lit(0.3), (c - 1000) / 10000)).otherwise(0.0)
        + F.when(n > 85, (n - 85) / 500).otherwise(0.0)
        + F.when(l < 300, (300 - l) / 3000).otherwise(0.0)
    )
    return round_half_up(F.greatest(F.lit(0.0), F.least(F.lit(1.0), risk)), 4)


def noise_score(dba) -> Column:
    """Dashboard noise score 22..100 from dBA (50 when missing), integer."""
    d = F.greatest(F.lit(45.0), F.least(F.lit(95.0), F.coalesce(_c(dba), F.lit(50.0))))
    g = F.when(d <= 70, 22 + (d - 45) / 25 * 36).otherwise(58 + (d - 70) / 25 * 42)
    return F.floor(g + 0.5).cast("int")


def week_label(date_col, padded: bool = True) -> Column:
    """ISO week-based year and week as 'YYYY-Www' (the server's form 'YYYY-Wn' with
    ``padded=False``)."""
    d = _c(date_col)
    week = F.weekofyear(d).cast("string")
    return F.concat(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), F.lit("-W"),
                    F.lpad(week, 2, "0") if padded else week)


def completeness(*cols) -> Column:
    """Share of the given metric columns that are present, 0..1."""
    present = [F.when(_c(c).isNotNull(), 1.0).otherwise(0.0) for c in cols]
    return sum(present) / len(present)
