"""Column expressions used by the jobs. Every function takes and returns
``pyspark.sql.Column`` so it stays inside whole-stage code generation."""

from plantwatch.functions.scores import (
    aqi_pm25, completeness, compliance_score_vector, fallback_risk, heat_index, heat_index_short,
    max_noise_hours, noise_score, reward_status, risk_level, week_label,
)
from plantwatch.functions.units import c_to_f, f_to_c, hpa_from_any, round_half_up

__all__ = [
    "aqi_pm25", "c_to_f", "completeness", "compliance_score_vector", "f_to_c", "fallback_risk",
    "heat_index", "heat_index_short", "hpa_from_any", "max_noise_hours", "noise_score",
    "reward_status", "risk_level", "round_half_up", "week_label",
]
