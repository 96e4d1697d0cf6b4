"""Column expressions shared by the credit jobs."""

from riskweave.functions.columns import (
    age_in_years,
    clip_lower,
    col,
    difference,
    safe_ratio,
    sentinel_to_null,
    smoothed_ratio,
    stand_in_score,
)

__all__ = [
    "age_in_years",
    "clip_lower",
    "col",
    "difference",
    "safe_ratio",
    "sentinel_to_null",
    "smoothed_ratio",
    "stand_in_score",
]
