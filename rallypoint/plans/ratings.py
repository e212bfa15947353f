"""Player ratings from head-to-head results: Bradley-Terry strengths and seasonal Elo.

Both are iterative. Each round is a handful of joins and grouped sums over the match or
opponent-pair table, so the work of a round is spread over the cluster; only a convergence
number or the list of seasons reaches the driver. Every round cuts the lineage through
`storage.cut_lineage`, so neither the plans nor recovery grow with the number of rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint import storage
from rallypoint.plans.cohorts import cohort_of

ELO_START = 1500.0
DEVIATION = 150.0
_Q = math.log(10) / 400


def _results(matches: DataFrame) -> DataFrame:
    """One row per match: winner and loser as (cohort, name) entities."""
    return matches.select(cohort_of("winner_age_3").alias("w_cohort"), F.col("winner_name_2").alias("w_name"),
                          cohort_of("loser_age_3").alias("l_cohort"), F.col("loser_name_2").alias("l_name"))


def _mm_step(meetings: DataFrame, strength: DataFrame) -> DataFrame:
    """One minorize-maximize update of every strength `p`; the last ones are kept as `p1` and `p2`.

    Strengths are sent along the `meetings`, which lie dealt by opponent. No table goes through the driver.
    """
    sent = meetings.join(strength.select(F.col("id").alias("opponent"), F.col("p").alias("o_p")).hint("merge"), "opponent").select("id", "n", "o_p")
    terms = sent.join(strength.hint("merge"), "id").groupBy("id").agg(
        F.sum(F.col("n") / (F.col("p") + F.col("o_p"))).alias("denom"), *[F.first(c).alias(c) for c in ("wins", "p", "p1")])
    return terms.select("id", "wins", ((F.col("wins") + 1.0) / (F.col("denom") + 2.0 / (F.col("p") + 1.0))).alias("p"), F.col("p").alias("p1"), F.col("p1").alias("p2"))


def strength_ratings(matches: DataFrame, tolerance: float = 1e-4, most_rounds: int = 300) -> DataFrame:
    """Bradley-Terry strength of every player in every age cohort, fitted by MM iterations.

    A player at a junior age and the same player at a senior age are separate entities, so
    their strengths can be compared directly. Each entity also gets one win and one loss
    against a reference opponent of strength 1, which keeps unbeaten and winless players
    finite and fixes the scale. The minorize-maximize update
    `p_i <- (W_i + 1) / (sum_j n_ij / (p_i + p_j) + 2 / (p_i + 1))` starts from `(W_i + 1) / (L_i + 1)`
    and runs until it changes no `log p` by `tolerance` or more. Every round makes two updates,
    extrapolates along them and updates again, which takes far fewer rounds than plain updates.
    A fit that has not converged after `most_rounds` raises an error.

    Columns: `cohort, player_name, matches, wins, strength, rating, rounds`, where `rating`
    puts the strength on the familiar Elo scale (`1500 + 400 log10 p`).
    """
    res = _results(matches).filter(F.col("w_cohort").isNotNull() & F.col("l_cohort").isNotNull())
    directed = res.groupBy("w_cohort", "w_name", "l_cohort", "l_name").agg(F.count(F.lit(1)).alias("n"))
    # Both directions of every pair, keyed by the first entity: (cohort, player_name, o_cohort, o_name, n).
    pairs = (directed.select(F.col("w_cohort").alias("cohort"), F.col("w_name").alias("player_name"),
                             F.col("l_cohort").alias("o_cohort"), F.col("l_name").alias("o_name"), "n")
             .unionByName(directed.select(F.col("l_cohort").alias("cohort"), F.col("l_name").alias("player_name"),
                                          F.col("w_cohort").alias("o_cohort"), F.col("w_name").alias("o_name"), "n")))
    totals = (pairs.groupBy("cohort", "player_name").agg(F.sum("n").alias("matches"))
              .join(directed.groupBy(F.col("w_cohort").alias("cohort"), F.col("w_name").alias("player_name"))
                    .agg(F.sum("n").alias("wins")), ["cohort", "player_name"], "left")
              .withColumn("wins", F.coalesce("wins", F.lit(0)).cast("bigint")))
    totals = storage.cut_lineage(totals.withColumn("id", F.monotonically_increasing_id()))
    ids, key = totals.select("cohort", "player_name", "id"), ["cohort", "player_name"]
    opponents = ids.withColumnsRenamed({"cohort": "o_cohort", "player_name": "o_name", "id": "opponent"})
    meetings = pairs.join(ids.hint("merge"), key).join(opponents.hint("merge"), ["o_cohort", "o_name"]).select("opponent", "id", F.col("n").cast("int").alias("n"))
    # Kept as it is dealt, so that a round shuffles each meeting once.
    meetings = meetings.repartition(meetings.sparkSession.sparkContext.defaultParallelism, "opponent").sortWithinPartitions("opponent").persist()
    unknown = F.lit(None).cast("double")
    strength = totals.select("id", "wins", ((F.col("wins") + 1.0) / (F.col("matches") - F.col("wins") + 1.0)).alias("p"), unknown.alias("p1"), unknown.alias("p2"))
    try:
        for rounds in range(1, most_rounds + 1):
            once = storage.cut_lineage(_mm_step(meetings, strength))
            path = storage.cut_lineage(_mm_step(meetings, once).select(
                "id", "wins", F.log("p2").alias("x"), (F.log("p1") - F.log("p2")).alias("r"), (F.log("p") - 2 * F.log("p1") + F.log("p2")).alias("v")))
            change, r2, v2 = path.agg(F.max(F.abs("r")), F.sum(F.col("r") ** 2), F.sum(F.col("v") ** 2)).first()
            if change is None or change < tolerance:
                strength = once
                break
            step = max(1.0, (r2 / v2) ** 0.5) if v2 else 1.0
            ahead = path.select("id", "wins", F.exp(F.col("x") + 2 * step * F.col("r") + step**2 * F.col("v")).alias("p"), unknown.alias("p1"), unknown.alias("p2"))
            strength = storage.cut_lineage(_mm_step(meetings, ahead))
        else:
            raise RuntimeError(f"strengths have not converged after {most_rounds} rounds")
    finally:
        meetings.unpersist()
    return (totals.join(strength.select("id", "p").hint("merge"), "id")
            .select("cohort", "player_name", "matches", "wins", F.col("p").alias("strength"),
                    (F.lit(1500.0) + F.lit(400.0) * F.log10(F.col("p"))).alias("rating"),
                    F.lit(rounds).alias("rounds")))


def elo_ratings(matches: DataFrame, deviation: float = DEVIATION, start: float = ELO_START) -> DataFrame:
    """Elo ratings updated season by season, with each player's final rating per age cohort.

    Seasons are rating periods: matches carry only their season, not their order within
    it, so every match of a season is scored with the ratings at the start of the season. At
    its end a player's rating moves by `q * S / (1 / deviation^2 + q^2 * I)`, with `q = ln(10) / 400`,
    `S` the sum of `result - expected` and `I` that of `expected * (1 - expected)`: the update of
    rating periods, which stays stable however many matches a season has. A
    player's final rating in a cohort is their rating after the last season in which they
    played at that cohort's age.

    The results are written once, partitioned by season, so each round reads only its own
    season; the rating table (one row per player) is the only state carried between rounds.

    Columns: `cohort, player_name, matches, last_season, final_rating`.
    """
    spark = matches.sparkSession
    res = matches.select(F.col("match_id").alias("season"),
                         cohort_of("winner_age_3").alias("w_cohort"), F.col("winner_name_2").alias("w_name"),
                         cohort_of("loser_age_3").alias("l_cohort"), F.col("loser_name_2").alias("l_name"))
    res = spark.read.parquet(storage.publish(res, f"{storage.table_root(spark)}/rallypoint/elo-results",
                                             partition_by=["season"]))
    seasons = [r[0] for r in res.select("season").distinct().orderBy("season").collect()]
    state_schema = ("player_name string, rating double, "
                    + ", ".join(f"{c}_matches bigint, {c}_season int, {c}_rating double" for c in ("junior", "senior")))
    state = spark.createDataFrame([], state_schema)
    for season in seasons:
        games = res.filter(F.col("season") == season)
        rw = state.select(F.col("player_name").alias("w_name"), F.col("rating").alias("rw"))
        rl = state.select(F.col("player_name").alias("l_name"), F.col("rating").alias("rl"))
        scored = (games.join(rw, "w_name", "left").join(rl, "l_name", "left")
                  .withColumn("rw", F.coalesce("rw", F.lit(start))).withColumn("rl", F.coalesce("rl", F.lit(start))))
        expected = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("rl") - F.col("rw")) / 400.0))
        gain, info = 1.0 - expected, expected * (1.0 - expected)
        changes = scored.select(F.inline(F.array(
            F.struct(F.col("w_name").alias("player_name"), F.col("w_cohort").alias("cohort"), gain.alias("gain"), info.alias("info")),
            F.struct(F.col("l_name").alias("player_name"), F.col("l_cohort").alias("cohort"), (-gain).alias("gain"), info.alias("info")))))
        per_player = changes.groupBy("player_name").agg(
            (_Q * F.sum("gain") / (deviation**-2 + _Q**2 * F.sum("info"))).alias("delta"),
            F.count_if(F.col("cohort") == "junior").alias("jn"), F.count_if(F.col("cohort") == "senior").alias("sn"))
        joined = state.join(per_player, "player_name", "full_outer")
        rating = F.coalesce("rating", F.lit(start)) + F.coalesce("delta", F.lit(0.0))
        cols = [F.col("player_name"), rating.alias("rating")]
        for c, n in (("junior", "jn"), ("senior", "sn")):
            played = F.coalesce(F.col(n), F.lit(0)) > 0
            cols += [(F.coalesce(F.col(f"{c}_matches"), F.lit(0)) + F.coalesce(F.col(n), F.lit(0))).alias(f"{c}_matches"),
                     F.when(played, F.lit(season)).otherwise(F.col(f"{c}_season")).alias(f"{c}_season"),
                     F.when(played, rating).otherwise(F.col(f"{c}_rating")).alias(f"{c}_rating")]
        state = storage.cut_lineage(joined.select(*cols))
    per_cohort = state.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("cohort"), F.col("player_name"), F.col(f"{c}_matches").alias("matches"),
                 F.col(f"{c}_season").alias("last_season"), F.col(f"{c}_rating").alias("final_rating"))
        for c in ("junior", "senior")])))
    return per_cohort.filter(F.col("matches") > 0)
