"""Column profiles returned as long-form DataFrames (one row per column).

A naive profile runs one or more actions per column. Here every profile is one lazy plan:
wide single-pass aggregates for per-column statistics, and an unpivot to
`(column_name, value)` followed by grouped counts for anything that needs value
frequencies. Grouped counts aggregate partially before the shuffle, so a value that fills a
third of a column costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallypoint.functions import lenient_int


def _rows_per_column(one_row: DataFrame, columns: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns `<col>__<stat>` into one row per column.

    `fields` maps each output field name to the stat suffix it comes from.
    """
    items = [
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"`{c}__{suffix}`").alias(name) for name, suffix in fields.items()])
        for c in columns
    ]
    return one_row.select(F.inline(F.array(*items)))


def _row_for_every_column(found: DataFrame, columns: list[str]) -> DataFrame:
    """`found` with a row for each of `columns`, also where an empty table gave none; it has at most one row each."""
    names = found.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(F.broadcast(found), "column_name", "left")


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """`(column_name, value)` rows for every cell of `columns`, values as text."""
    return (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot([], columns, "column_name", "value"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row, `rows`: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column, rows whose value is NULL or exactly the empty string: `column_name, missing`."""
    cols = columns or df.columns
    types = dict(df.dtypes)
    aggs = []
    for c in cols:
        cond = F.col(c).isNull()
        if types[c] == "string":
            cond = cond | (F.col(c) == F.lit(""))
        aggs.append(F.count_if(cond).alias(f"{c}__missing"))
    return _rows_per_column(df.agg(*aggs), cols, {"missing": "missing"})


def duplicate_check(df: DataFrame) -> DataFrame:
    """One row: `total_rows`, `distinct_rows` (whole-row, NULL equal to NULL), `has_duplicates`."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("has_duplicates", F.col("total_rows") != F.col("distinct_rows")))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct values per column, NULL counted as one value: `column_name, distinct_values`."""
    pairs = unpivot_text(df, columns).distinct()
    found = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return _row_for_every_column(found, columns).fillna(0, ["distinct_values"])


def approx_distinct_counts(df: DataFrame, columns: list[str], log_size: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column, in one pass: `column_name, approx_distinct`.

    Cells are unpivoted to `(column_name, value)` and each column gets one sketch, built
    partially in every task and merged after the shuffle. The sketch keeps small sets whole, so
    small counts are exact; `log_size=14` gives a standard error below 1%. It passes over empty
    text, so every value goes in behind a constant character.
    """
    pairs = unpivot_text(df, columns)
    found = pairs.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col("value")), log_size)).alias("approx_distinct"))
    return _row_for_every_column(found, columns).fillna(0, ["approx_distinct"])


def distinct_values(df: DataFrame, columns: list[str], limit: int = 20) -> DataFrame:
    """Up to `limit` distinct values of each column, NULL included: `column_name, value`.

    The per-column limit is applied as a window group limit, so each task keeps at most
    `limit` values per column before the final shuffle.
    """
    pairs = unpivot_text(df, columns).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_first())
    return (pairs.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= limit).drop("_rn"))


def min_max(df: DataFrame, columns: list[str]) -> DataFrame:
    """Extremes per column as raw text (code-point order) and after the lenient int cast.

    Columns: `column_name, text_min, text_max, int_min, int_max`; NULL is ignored.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__tmin"), F.max(c).alias(f"{c}__tmax"),
                 F.min(lenient_int(c)).alias(f"{c}__imin"), F.max(lenient_int(c)).alias(f"{c}__imax")]
    return _rows_per_column(df.agg(*aggs), columns,
                            {"text_min": "tmin", "text_max": "tmax", "int_min": "imin", "int_max": "imax"})


def column_modes(df: DataFrame, columns: list[str], null_counts: bool = True) -> DataFrame:
    """Most frequent value per column; ties go to the smallest value, NULL before any number.

    Columns: `column_name, mode` with `mode` typed like the input columns. With
    `null_counts=False` NULL cells are ignored.
    """
    pairs = df.select(*columns).unpivot([], columns, "column_name", "value")
    if not null_counts:
        pairs = pairs.filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("column_name").orderBy(F.col("_n").desc(), F.col("value").asc_nulls_first())
    found = (counts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
             .select("column_name", F.col("value").alias("mode")))
    return _row_for_every_column(found, columns)


def numeric_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean, exact lower median, and sample standard deviation per column, in one pass.

    The median is the value at position ceil(n/2) of the sorted non-NULL values
    (`percentile_disc(0.5)`); it keeps a count per distinct value, which suits the small
    integer domains of match statistics. Columns: `column_name, mean, median, stddev`.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"),
                 F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").alias(f"{c}__median"),
                 F.stddev_samp(c).alias(f"{c}__stddev")]
    return _rows_per_column(df.agg(*aggs), columns,
                            {"mean": "mean", "median": "median", "stddev": "stddev"})


def approx_medians(df: DataFrame, columns: list[str], relative_error: float = 0.001) -> DataFrame:
    """Approximate median per column within a relative rank error, in one pass.

    Uses Spark's Greenwald-Khanna summary through `percentile_approx` with accuracy
    `1 / relative_error`. Columns: `column_name, median`.
    """
    accuracy = int(round(1.0 / relative_error))
    one = df.agg(*[F.percentile_approx(F.col(c), 0.5, accuracy).alias(f"{c}__median") for c in columns])
    return _rows_per_column(one, columns, {"median": "median"})


def string_length_extremes(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Shortest and longest non-NULL text per labelled column, ties to the smallest text.

    `columns` maps a label to a column name. Columns: `side, shortest_name,
    shortest_length, longest_name, longest_length`.
    """
    aggs = []
    for label, c in columns.items():
        v = F.col(c)
        keyed = F.when(v.isNotNull(), F.struct(F.length(v).alias("l"), v.alias("v")))
        keyed_long = F.when(v.isNotNull(), F.struct((-F.length(v)).alias("l"), v.alias("v")))
        aggs += [F.min(keyed).alias(f"{label}__short"), F.min(keyed_long).alias(f"{label}__long")]
    one = df.agg(*aggs)
    items = [
        F.struct(F.lit(label).alias("side"),
                 F.col(f"{label}__short.v").alias("shortest_name"),
                 F.col(f"{label}__short.l").alias("shortest_length"),
                 F.col(f"{label}__long.v").alias("longest_name"),
                 (-F.col(f"{label}__long.l")).alias("longest_length"))
        for label in columns
    ]
    return one.select(F.inline(F.array(*items)))


def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows meeting each named condition (NULL does not count): `rule, violations`."""
    one = df.agg(*[F.count_if(cond).alias(f"{name}__n") for name, cond in rules.items()])
    items = [F.struct(F.lit(name).alias("rule"), F.col(f"{name}__n").alias("violations")) for name in rules]
    return one.select(F.inline(F.array(*items)))


def funnel_counts(df: DataFrame, steps: list[tuple[str, Column]]) -> DataFrame:
    """Row counts after each cumulative filter in one pass: `stage, rows`.

    `steps` lists `(stage, condition)`; the first stage should use `F.lit(True)`. A row
    counts at a stage when it passes that condition and all earlier ones.
    """
    aggs = []
    cond = F.lit(True)
    for name, step in steps:
        cond = cond & F.coalesce(step, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"{name}__rows"))
    one = df.agg(*aggs)
    items = [F.struct(F.lit(name).alias("stage"), F.col(f"{name}__rows").alias("rows")) for name, _ in steps]
    return one.select(F.inline(F.array(*items)))
