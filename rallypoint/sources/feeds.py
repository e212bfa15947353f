"""Read the three raw match feeds with their declared layouts.

Feeds land as Parquet tables named `match_stats`, `match_scores` and `match_bio` in one folder
(or as CSV, see `rallypoint.sources.csv`). Columns are bound by name and projected to the declared
all-string layout, so a feed with extra or reordered columns still yields the documented table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint import schemas


def read_feed(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table `name` from `tables_dir`, bound by column name to `columns` as strings."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return df


def read_raw_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw stats feed: 59 string columns."""
    return read_feed(spark, tables_dir, "match_stats", schemas.STATS_COLUMNS)


def read_raw_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw results feed: 36 string columns."""
    return read_feed(spark, tables_dir, "match_scores", schemas.SCORES_COLUMNS)


def read_raw_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw player-facts feed: 49 string columns, bound by header name."""
    return read_feed(spark, tables_dir, "match_bio", schemas.BIO_COLUMNS)


def read_bio_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bio CSV text, one row per physical line: `path, line_no, line`."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/bio_lines.parquet").select(
        F.col("path").cast("string"), F.col("line_no").cast("bigint"), F.col("line").cast("string"))
    return df
