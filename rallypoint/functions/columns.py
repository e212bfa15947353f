"""Scalar column expressions shared by the cleaning steps and the reports.

All of them compile to built-in Catalyst expressions, so they stay inside whole-stage
code generation and behave the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional white space, optional sign, digits, an optional decimal part
# (dropped, which truncates toward zero), optional white space.
_INT_TEXT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Text to int the forgiving way: `" 18.9"` is 18, `"-3.7"` is -3, `"NA"` or `""` is NULL.

    Text of one to nine plain digits, the common case, is cast directly: it cannot fail or
    overflow, and no regular expression runs. Anything else takes the slow path: the integer
    part is cut out with a regular expression and `try_cast`, so decimals are truncated toward
    zero and an out-of-range value gives NULL instead of failing the job under ANSI mode.
    """
    text = _col(c).cast("string")
    plain_digits = F.length(text).between(1, 9) & (F.length(F.translate(text, "0123456789", "")) == 0)
    return F.when(plain_digits, text.cast("int")).otherwise(
        F.regexp_extract(text, _INT_TEXT, 1).try_cast("int"))


def year_prefix(c: str | Column) -> Column:
    """Text before the first hyphen (the whole text without one): the season year of an id."""
    return F.substring_index(_col(c), "-", 1)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """`num / den` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_percent(won: str | Column, total: str | Column) -> Column:
    """`won / total * 100` rounded half up to two places; NULL for a zero or NULL total."""
    return F.round(safe_ratio(won, total) * F.lit(100.0), 2)


def flag_greater(a: str | Column, b: str | Column) -> Column:
    """1 when `a > b`, else 0 (ties and NULL comparisons give 0)."""
    return F.when(_col(a) > _col(b), F.lit(1)).otherwise(F.lit(0))


def flag_threshold(c: str | Column, limit: int = 5) -> Column:
    """1 when `c > limit`, else 0."""
    return F.when(_col(c) > F.lit(limit), F.lit(1)).otherwise(F.lit(0))


def pct_diff_symmetric(a: str | Column, b: str | Column) -> Column:
    """`100 * (a - b) / ((a + b) / 2)`: the percentage difference against the midpoint."""
    a, b = _col(a), _col(b)
    return F.lit(100.0) * F.try_divide(a - b, (a + b) / F.lit(2.0))


def pct_diff_half_left(a: str | Column, b: str | Column) -> Column:
    """`100 * (a - b) / (b + a / 2)`: the one-sided difference used for a player against a group."""
    a, b = _col(a), _col(b)
    return F.lit(100.0) * F.try_divide(a - b, b + a / F.lit(2.0))


def pct_diff_half_right(a: str | Column, b: str | Column) -> Column:
    """`100 * (a - b) / (a + b / 2)`: the one-sided difference used for top against bottom groups."""
    a, b = _col(a), _col(b)
    return F.lit(100.0) * F.try_divide(a - b, a + b / F.lit(2.0))


def mean_difference(a: str | Column, b: str | Column) -> Column:
    """Signed difference `a - b`."""
    return _col(a) - _col(b)
