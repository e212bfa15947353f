"""Exploratory cleaning and profiling of single raw feeds.

These plans answer "what is in this feed?" before it enters the build: how many rows each
cleaning rule removes, extremes as text and as numbers, distinct values, and numeric
profiles. Each profile is one lazy plan whatever the number of columns (a naive loop would
run one or more jobs per column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint import schemas
from rallypoint.functions import flag_greater, flag_threshold, lenient_int, year_prefix
from rallypoint.operators.cleaning import drop_null_rows, drop_sentinel
from rallypoint.operators.profiling import (
    approx_distinct_counts,
    approx_medians,
    column_modes,
    count_violations,
    distinct_counts,
    distinct_values,
    funnel_counts,
    min_max,
    numeric_summary,
    string_length_extremes,
    unpivot_text,
)

HANDS = ["winner_hand", "loser_hand"]
UNKNOWN_HAND = "U"
# Columns profiled numerically (the exploratory int columns without best_of, which only gets a mode).
BIO_PROFILED = [c for c in schemas.BIO_NUMERIC_COLUMNS if c != "best_of"]


def explore_bio_filtered(raw_bio: DataFrame) -> DataFrame:
    """Exploratory bio rows after the NULL-row and unknown-hand filters, still raw text (33 columns)."""
    df = drop_null_rows(raw_bio.select(*schemas.EXPLORE_BIO_COLUMNS))
    return drop_sentinel(df, HANDS, UNKNOWN_HAND)


def explore_clean_bio(raw_bio: DataFrame) -> DataFrame:
    """Exploratory bio cleaning: event and unused columns dropped, complete known-hand rows,
    lenient int casts and `l_bpSaved >= 0`; no upper-casing, no flags."""
    df = explore_bio_filtered(raw_bio)
    ints = set(schemas.EXPLORE_BIO_INT)
    typed = df.select(*[lenient_int(c).alias(c) if c in ints else F.col(c) for c in df.columns])
    return typed.filter(F.col("l_bpSaved") >= 0)


def bio_cleaning_funnel(raw_bio: DataFrame) -> DataFrame:
    """Rows left after each exploratory cleaning rule, in one pass: `stage, rows`."""
    df = raw_bio.select(*schemas.EXPLORE_BIO_COLUMNS)
    complete = F.lit(True)
    for c in schemas.EXPLORE_BIO_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    known_hand = ~F.col("winner_hand").contains(UNKNOWN_HAND) & ~F.col("loser_hand").contains(UNKNOWN_HAND)
    return funnel_counts(df, [("start", F.lit(True)), ("after_null_drop", complete),
                              ("after_hand_filter", known_hand),
                              ("after_bp_filter", lenient_int("l_bpSaved") >= 0)])


def bio_rule_violations(raw_bio: DataFrame) -> DataFrame:
    """Rows where break points saved exceed break points faced, per side; reported, not removed."""
    df = explore_clean_bio(raw_bio)
    return count_violations(df, {
        "winner_saved_exceeds_faced": F.col("w_bpSaved") > F.col("w_bpFaced"),
        "loser_saved_exceeds_faced": F.col("l_bpSaved") > F.col("l_bpFaced"),
    })


def bio_min_max(raw_bio: DataFrame) -> DataFrame:
    """Extremes of the 26 numeric bio columns as text and as ints, after the NULL and hand filters."""
    return min_max(explore_bio_filtered(raw_bio), schemas.BIO_NUMERIC_COLUMNS)


def name_length_extremes(raw_bio: DataFrame) -> DataFrame:
    """Shortest and longest winner and loser names of the explored bio rows."""
    return string_length_extremes(explore_clean_bio(raw_bio), {"winner": "winner_name", "loser": "loser_name"})


def bio_distinct_values(raw_bio: DataFrame, limit: int = 20) -> DataFrame:
    """Up to `limit` distinct values (NULL included) of each of the 44 profiled raw bio columns."""
    return distinct_values(raw_bio, schemas.BIO_PROFILE_COLUMNS, limit)


def bio_distinct_counts(raw_bio: DataFrame) -> DataFrame:
    """Exact distinct values of the 44 profiled raw bio columns, NULL counted as a value."""
    return distinct_counts(raw_bio, schemas.BIO_PROFILE_COLUMNS)


def stats_distinct_values(raw_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Up to `limit` distinct values (NULL included) of every raw stats column."""
    return distinct_values(raw_stats, schemas.STATS_COLUMNS, limit)


def approx_distinct_profile(raw_bio: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL values of every raw bio column, exact for small counts."""
    return approx_distinct_counts(raw_bio, schemas.BIO_COLUMNS)


def bio_numeric_profile(raw_bio: DataFrame) -> DataFrame:
    """Mean, exact lower median, mode (NULL counted) and sample stddev of 25 explored bio columns,
    plus the mode of `best_of` alone: `column_name, mean, median, mode, stddev`."""
    df = explore_clean_bio(raw_bio)
    summary = numeric_summary(df, BIO_PROFILED)
    modes = column_modes(df, BIO_PROFILED + ["best_of"])
    best_of = modes.filter(F.col("column_name") == "best_of").select(
        "column_name", F.lit(None).cast("double").alias("mean"), F.lit(None).cast("int").alias("median"),
        F.col("mode"), F.lit(None).cast("double").alias("stddev"))
    numeric = summary.join(modes, "column_name", "left").select(
        "column_name", "mean", F.col("median").cast("int").alias("median"), "mode", "stddev")
    return numeric.unionByName(best_of)


def explore_clean_stats(raw_stats: DataFrame) -> DataFrame:
    """Exploratory stats cleaning: two text columns dropped first, then incomplete rows; the
    match id keeps only its year; everything stays text."""
    df = drop_null_rows(raw_stats.select(*schemas.EXPLORE_STATS_COLUMNS))
    return df.withColumn("match_id", year_prefix("match_id"))


def stats_zero_filled(raw_stats: DataFrame) -> DataFrame:
    """Explored stats rows with every column as a lenient int and NULL replaced by 0."""
    df = explore_clean_stats(raw_stats)
    return df.select(*[F.coalesce(lenient_int(c), F.lit(0)).alias(c) for c in df.columns])


def stats_numeric_profile(raw_stats: DataFrame, stddev_column: str = "loser_total_points_total") -> DataFrame:
    """Mean and mode of every zero-filled explored stats column, and the stddev of one column
    before the fill: `column_name, mean, mode, stddev`."""
    explored = explore_clean_stats(raw_stats)
    filled = explored.select(*[F.coalesce(lenient_int(c), F.lit(0)).alias(c) for c in explored.columns])
    cols = filled.columns
    means = filled.agg(*[F.avg(c).alias(c) for c in cols]).unpivot([], cols, "column_name", "mean")
    modes = column_modes(filled, cols)
    spread = explored.agg(F.stddev_samp(lenient_int(stddev_column)).alias("_sd")).select(
        F.lit(stddev_column).alias("column_name"), F.col("_sd").alias("stddev"))
    return (means.join(modes, "column_name", "inner").join(F.broadcast(spread), "column_name", "left")
            .select("column_name", "mean", "mode", "stddev"))


def stats_median_approx(raw_stats: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate median of every zero-filled explored stats column within a relative rank error."""
    filled = stats_zero_filled(raw_stats)
    return approx_medians(filled, filled.columns, relative_error).select(
        "column_name", F.col("median").cast("int").alias("median"))


def bio_flagged_copy(raw_bio: DataFrame) -> DataFrame:
    """Explored bio rows with surface and names upper-cased and two comparison flags."""
    df = explore_clean_bio(raw_bio)
    upper = {"surface", "winner_name", "loser_name"}
    return df.select(*[F.upper(c).alias(c) if c in upper else F.col(c) for c in df.columns],
                     flag_greater("w_ace", "l_ace").alias("winner_more_aces"),
                     flag_greater("l_df", "w_df").alias("loser_more_doublefault"))


def stats_flagged_copy(raw_stats: DataFrame, aces_column: str = "winner_aces", limit: int = 5) -> DataFrame:
    """Zero-filled int copy of the explored stats rows with `high_aces` (aces above `limit`)."""
    filled = stats_zero_filled(raw_stats)
    return filled.withColumn("high_aces", flag_threshold(aces_column, limit))


def raw_row_counts(raw_stats: DataFrame, raw_scores: DataFrame, raw_bio: DataFrame,
                   bio_lines: DataFrame) -> DataFrame:
    """Rows and distinct rows of each raw feed; lines and distinct data-line texts of landed bio files.

    Distinct rows are counted by grouping on every column, which aggregates partially before
    the shuffle, so heavily repeated rows cost little. Columns: `table_name, rows, distinct_rows`.
    """
    def counts(name: str, df: DataFrame) -> DataFrame:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                           F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows")

    lines = bio_lines.agg(F.count(F.lit(1)).alias("rows"))
    data_lines = (bio_lines.filter(F.col("line_no") > 1).groupBy("line").agg(F.count(F.lit(1)).alias("_n"))
                  .agg(F.count(F.lit(1)).alias("distinct_rows")))
    tagged = (lines.select(F.lit(1).alias("_k"), "rows")
              .join(data_lines.select(F.lit(1).alias("_k"), "distinct_rows"), "_k")
              .select(F.lit("bio_lines").alias("table_name"), "rows", "distinct_rows"))
    return (counts("match_stats", raw_stats).unionByName(counts("match_scores", raw_scores))
            .unionByName(counts("match_bio", raw_bio)).unionByName(tagged))
