"""Row and column cleaning operators.

Each takes a DataFrame and returns a lazy DataFrame; none triggers a job. They keep column
positions unless stated, so a cleaning chain produces a predictable layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append `suffix` to every column name (before a join that would repeat names)."""
    return df.toDF(*[c + suffix for c in df.columns])


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop a row when any of `columns` (default: all) is NULL; empty text is kept."""
    cols = columns or df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_sentinel(df: DataFrame, columns: list[str], token: str = "U") -> DataFrame:
    """Drop rows where any of `columns` contains `token` (case-sensitive substring)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.col(c).contains(token)
    return df.filter(cond)


def in_range(column: str | Column, lo: float = 0, hi: float = 100) -> Column:
    """`lo <= column <= hi`; NULL is neither in nor out of range."""
    c = F.col(column) if isinstance(column, str) else column
    return c.between(lo, hi)


def out_of_range(column: str | Column, lo: float = 0, hi: float = 100) -> Column:
    """`column < lo or column > hi`; NULL is neither in nor out of range."""
    c = F.col(column) if isinstance(column, str) else column
    return (c < lo) | (c > hi)


def keep_in_range(df: DataFrame, column: str, lo: float = 0, hi: float = 100) -> DataFrame:
    """Keep rows whose `column` lies in `[lo, hi]`."""
    return df.filter(in_range(column, lo, hi))


def rows_out_of_range(df: DataFrame, column: str, lo: float = 0, hi: float = 100) -> DataFrame:
    """The rows whose `column` lies outside `[lo, hi]`."""
    return df.filter(out_of_range(column, lo, hi))


def fill_null(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL in numeric columns by `value`."""
    return df.na.fill(value)
