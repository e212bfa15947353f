"""Column expressions: every function here returns a `Column` built from Spark's own functions."""

from rallypoint.functions.columns import (
    flag_greater,
    flag_threshold,
    lenient_int,
    mean_difference,
    pct_diff_half_left,
    pct_diff_half_right,
    pct_diff_symmetric,
    ratio_percent,
    safe_ratio,
    year_prefix,
)

__all__ = [
    "flag_greater",
    "flag_threshold",
    "lenient_int",
    "mean_difference",
    "pct_diff_half_left",
    "pct_diff_half_right",
    "pct_diff_symmetric",
    "ratio_percent",
    "safe_ratio",
    "year_prefix",
]
