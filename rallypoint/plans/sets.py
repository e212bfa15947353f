"""Match scores set by set, and how players do when a match is close.

A score such as `6-4 3-6 7-6(5)` lists the sets in order: games of the match winner, games of the loser, and in
brackets the points of the tiebreak's loser. Anything else (retirements, walkovers, level sets) is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint import schemas
from rallypoint.functions import lenient_int
from rallypoint.plans.cohorts import cohort_of

_SET = r"[0-9]+-[0-9]+(?:\([0-9]+\))?"
MATCH_COLUMNS = ["tourney_id", "match_num", "round", "best_of", "winner_name", "loser_name"]


def parsed_scores(bio: DataFrame) -> DataFrame:
    """Distinct player-facts rows with `sets` (won, lost, tiebreak), typed facts, and `usable`.

    Write the result before it is used: the reports below refer to the parsed sets many times.
    """
    score = F.trim("score")
    part = lambda text, i: F.regexp_extract(text, r"([0-9]+)-([0-9]+)(?:\(([0-9]+)\))?", i).try_cast("int")
    sets = F.when(score.rlike(rf"\A{_SET}(?: +{_SET})*\z"), F.transform(
        F.split(score, " +"), lambda x: F.struct(part(x, 1).alias("won"), part(x, 2).alias("lost"), part(x, 3).alias("tiebreak"), x.contains("(").alias("has_tiebreak"))))
    rows = bio.dropDuplicates().withColumns({
        "sets": sets, "of": lenient_int("best_of"), "w_age": lenient_int("winner_age"), "l_age": lenient_int("loser_age"),
        "w": F.upper(F.trim("winner_name")), "l": F.upper(F.trim("loser_name"))})
    known = F.col("of").isNotNull() & F.col("w_age").isNotNull() & F.col("l_age").isNotNull()
    usable = F.forall("sets", lambda x: x["won"] != x["lost"]) & known & (F.col("w") != F.col("l"))
    return rows.withColumn("usable", F.coalesce(usable, F.lit(False)))


def rejected_scores(parsed: DataFrame) -> DataFrame:
    """Distinct player-facts rows whose score, names, ages or number of sets can't be used."""
    return parsed.where("not usable").select(*schemas.BIO_COLUMNS)


def match_sets(parsed: DataFrame) -> DataFrame:
    """One row per usable match and set: the match's columns, `set_no`, `winner_games`, `loser_games`, `tiebreak_points`."""
    rows = parsed.where("usable").select(*MATCH_COLUMNS, F.posexplode("sets").alias("i", "s"))
    return rows.select(*MATCH_COLUMNS, (F.col("i") + 1).alias("set_no"), F.col("s.won").alias("winner_games"), F.col("s.lost").alias("loser_games"), F.col("s.tiebreak").alias("tiebreak_points"))


def close_match_record(parsed: DataFrame) -> DataFrame:
    """Per age cohort and player: matches, tiebreaks, deciding sets and comebacks, and how many were won.

    A match that lasts all its sets has a deciding set; a comeback is a match won after losing the first set.
    """
    tiebreaks = F.filter("sets", lambda x: x["has_tiebreak"])
    taken = F.size(F.filter(tiebreaks, lambda x: x["won"] > x["lost"]))
    last, behind = (F.size("sets") == F.col("of")).cast("int"), (F.col("sets")[0]["won"] < F.col("sets")[0]["lost"]).cast("int")
    nothing = F.lit(0)
    row = lambda name, age, won, decided, back: F.struct(cohort_of(age).alias("cohort"), F.col(name).alias("player_name"), F.size(tiebreaks).alias("tiebreaks"),
                                                         won.alias("tiebreaks_won"), last.alias("deciding_sets"), decided.alias("deciding_sets_won"), back.alias("comebacks"))
    sides = parsed.where("usable").select(F.inline(F.array(
        row("w", "w_age", taken, last, behind), row("l", "l_age", F.size(tiebreaks) - taken, nothing, nothing))))
    return sides.groupBy("cohort", "player_name").agg(F.count("*").alias("matches"), *[
        F.sum(c).alias(c) for c in ("tiebreaks", "tiebreaks_won", "deciding_sets", "deciding_sets_won", "comebacks")])
