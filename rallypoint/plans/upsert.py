"""Bring newly landed player-facts rows into the feed: new matches are added, known ones replaced.

A match is known by its event, number and both player ids. Of several landed rows for one match the last counts, by
file path and line number. The feed's own rows are only compared by key; repeated rows and rows without a full
key stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint import schemas

MATCH_KEY = ["tourney_id", "match_num", "winner_id", "loser_id"]


def _has_key() -> Column:
    return F.concat(*MATCH_KEY).isNotNull()


def rejected_rows(landed: DataFrame) -> DataFrame:
    """Landed rows (`path, line_no` and the feed's columns) in which a part of the key is missing."""
    return landed.where(~_has_key())


def newest_rows(landed: DataFrame) -> DataFrame:
    """The last landed row of every match."""
    newest = landed.where(_has_key()).groupBy(*MATCH_KEY).agg(F.max_by(F.struct(*schemas.BIO_COLUMNS), F.struct("path", "line_no")).alias("row"))
    return newest.select("row.*")


def upsert(feed: DataFrame, landed: DataFrame) -> DataFrame:
    """Every row of the resulting feed with `origin`, 'landed' or 'feed'."""
    new = newest_rows(landed)
    kept = feed.select(*schemas.BIO_COLUMNS).join(new.select(*MATCH_KEY), MATCH_KEY, "left_anti").select(*schemas.BIO_COLUMNS)
    return kept.withColumn("origin", F.lit("feed")).unionByName(new.withColumn("origin", F.lit("landed")))
