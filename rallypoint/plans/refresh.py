"""A matches table that is kept by season, so that one season can be delivered again.

Both merges compare seasons, so a season's matches follow from that season's rows alone. The first build writes
all seasons in one run, one folder each. A refresh writes a run of the one season; readers take it instead of
the older rows of that season. Files of other seasons are never touched, and a stopped refresh is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint import schemas, storage
from rallypoint.functions import lenient_int, year_prefix
from rallypoint.plans import build

SEASON_ID = {"stats": "match_id", "scores": "tourney_year_id", "bio": "tourney_id"}


def of_season(feed: DataFrame, name: str, season: int) -> DataFrame:
    """Rows of a raw feed ('stats', 'scores' or 'bio') that belong to a season."""
    return feed.where(lenient_int(year_prefix(SEASON_ID[name])) == season)


def write_seasons(matches: DataFrame, target: str) -> None:
    """Write a whole matches table under `target`, one folder per season."""
    storage.publish(matches.withColumn("season", F.col("match_id")), f"{target}/all", partition_by=["season"])


def read_seasons(spark: SparkSession, target: str) -> DataFrame:
    """The current matches table under `target`: of every season its newest finished run."""
    whole = storage.latest_run(spark, f"{target}/all")
    if whole is None:
        raise FileNotFoundError(f"no matches table under {target}")
    run = lambda path: path.rsplit("/run=", 1)[1]
    newer = {}
    for folder in storage.folders(spark, target):
        found = storage.latest_run(spark, f"{target}/{folder}") if folder.startswith("season=") else None
        if found and run(found) > run(whole):
            newer[int(folder.removeprefix("season="))] = found
    rows = spark.read.parquet(whole).where(~F.col("season").isin(*newer)).select(*schemas.MATCHES_COLUMNS)
    return rows.unionByName(spark.read.parquet(*newer.values())) if newer else rows


def refresh_season(spark: SparkSession, target: str, season: int, stats: DataFrame, scores: DataFrame, bio: DataFrame) -> DataFrame:
    """Replace one season of the matches table under `target` by what the delivered raw rows of that season give.

    Returns `season, rows_before, rows_after, rewritten` for every season that has or had matches.
    """
    before = read_seasons(spark, target)
    matches = build.stages_from_raw(*(of_season(feed, name, season) for feed, name in ((stats, "stats"), (scores, "scores"), (bio, "bio")))).matches
    storage.publish(matches, f"{target}/season={season}")
    count = lambda rows, name: rows.groupBy(F.col("match_id").alias("season")).agg(F.count("*").alias(name))
    both = count(before, "rows_before").join(count(read_seasons(spark, target), "rows_after"), "season", "full")
    return both.select("season", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")], (F.col("season") == season).alias("rewritten"))
