"""Each player's record as it stood before an event.

History is summed per player, opponent and date first; running totals then walk over dates, not matches. However
often somebody plays, a window holds at most one row per date (or opponent and date), so no busy player fills a
task. Matches of the same date never count, whatever their round: only strictly earlier dates do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallypoint.functions import safe_ratio


def calendar_date(c: str, pattern: str, separator: str) -> Column:
    """Text that fits `pattern` as a date; NULL for any other text and for days that don't exist."""
    digits = F.regexp_replace(c, separator, "") if separator else F.col(c)
    text = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return F.when(F.col(c).rlike(pattern), text.try_cast("date"))


def _checked(scores: DataFrame) -> DataFrame:
    """Distinct results rows with `date`, both player codes, and `usable`."""
    code = lambda side: F.upper(F.trim(f"{side}_player_id"))
    rows = scores.dropDuplicates().withColumns({"date": calendar_date("start_date", r"\A[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z", r"\."), "w": code("winner"), "l": code("loser")})
    return rows.withColumn("usable", F.coalesce(F.col("date").isNotNull() & (F.col("w") != "") & (F.col("l") != "") & (F.col("w") != F.col("l")), F.lit(False)))


def rejected_results(scores: DataFrame) -> DataFrame:
    """Distinct results rows without a calendar date or without two different players."""
    return _checked(scores).where("not usable").select(*scores.columns)


def pre_event_form(scores: DataFrame) -> DataFrame:
    """Two rows per usable match, one per player, with the player's record before the match's start date.

    Columns: `match_id, start_date, player_id, opponent_id, won, prior_matches, prior_wins, prior_win_rate,
    days_since_last, prior_meetings, prior_meeting_wins`. Rates and days are NULL without earlier matches.
    """
    side = lambda a, b, won: F.struct(F.col("match_id"), F.col("date").alias("start_date"), F.col(a).alias("player_id"), F.col(b).alias("opponent_id"), F.lit(won).alias("won"))
    seen = _checked(scores).where("usable").select(F.inline(F.array(side("w", "l", True), side("l", "w", False))))

    wins = F.count_if("won").alias("wins")
    pairs = seen.groupBy("player_id", "opponent_id", "start_date").agg(F.count("*").alias("matches"), wins)
    days = pairs.groupBy("player_id", "start_date").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    player, pair = earlier("player_id"), earlier("player_id", "opponent_id")
    days = days.select("player_id", "start_date", before("matches", player).alias("prior_matches"), before("wins", player).alias("prior_wins"),
                       F.date_diff("start_date", F.max("start_date").over(player)).alias("days_since_last"))
    pairs = pairs.select("player_id", "opponent_id", "start_date", before("matches", pair).alias("prior_meetings"), before("wins", pair).alias("prior_meeting_wins"))
    history = pairs.join(days, ["player_id", "start_date"])
    return seen.join(history, ["player_id", "opponent_id", "start_date"]).select(
        "match_id", "start_date", "player_id", "opponent_id", "won", "prior_matches", "prior_wins", safe_ratio("prior_wins", "prior_matches").alias("prior_win_rate"),
        "days_since_last", "prior_meetings", "prior_meeting_wins")
