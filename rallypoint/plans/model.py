"""Predict match winners from rank, age and height, trained on earlier seasons.

Each match becomes a pair of players ordered by name (player_a has the smaller name), so
the label "a won" carries no information about which side won. Features are differences
between the two players in log rank, age and height, known before the match. A logistic
regression (Spark ML, trained on the executors) is fitted on seasons up to a cut-off and
scores every later match.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_rank_diff", "age_diff", "height_diff"]


def match_pairs(matches: DataFrame) -> DataFrame:
    """Matches as name-ordered pairs with pre-match features and the label `a_won`."""
    a_is_winner = F.col("winner_name_2") <= F.col("loser_name_2")

    def pick(w: str, lo: str, first: bool):
        return F.when(a_is_winner if first else ~a_is_winner, F.col(w)).otherwise(F.col(lo))

    pairs = matches.select(
        F.col("match_id").alias("season"),
        pick("winner_name_2", "loser_name_2", True).alias("player_a"),
        pick("winner_name_2", "loser_name_2", False).alias("player_b"),
        pick("winner_rank_3", "loser_rank_3", True).alias("a_rank"),
        pick("winner_rank_3", "loser_rank_3", False).alias("b_rank"),
        pick("winner_age_3", "loser_age_3", True).alias("a_age"),
        pick("winner_age_3", "loser_age_3", False).alias("b_age"),
        pick("winner_ht_3", "loser_ht_3", True).alias("a_ht"),
        pick("winner_ht_3", "loser_ht_3", False).alias("b_ht"),
        a_is_winner.cast("double").alias("a_won"))
    return pairs.select(
        "*",
        (F.log(F.greatest(F.col("a_rank"), F.lit(1)).cast("double"))
         - F.log(F.greatest(F.col("b_rank"), F.lit(1)).cast("double"))).alias("log_rank_diff"),
        (F.col("a_age") - F.col("b_age")).cast("double").alias("age_diff"),
        (F.col("a_ht") - F.col("b_ht")).cast("double").alias("height_diff"))


def _scored(matches: DataFrame, last_training_season: int) -> DataFrame:
    pairs = match_pairs(matches).na.fill(0.0, FEATURES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(pairs.filter(F.col("season") <= last_training_season))
    test = assembler.transform(pairs.filter(F.col("season") > last_training_season))
    fitted = LogisticRegression(featuresCol="features", labelCol="a_won", maxIter=50, regParam=0.001).fit(train)
    return fitted.transform(test).withColumn("prob_a_wins", vector_to_array("probability")[1])


def predict_outcomes(matches: DataFrame, last_training_season: int = 2018) -> DataFrame:
    """Probability that player_a wins, for every match after `last_training_season`.

    Columns: `season, player_a, player_b, a_rank, b_rank, prob_a_wins`.
    """
    return _scored(matches, last_training_season).select(
        "season", "player_a", "player_b", "a_rank", "b_rank", "prob_a_wins")


def accuracy_against_rank_rule(scored: DataFrame) -> DataFrame:
    """Accuracy of `prob_a_wins > 0.5` and of "the better-ranked player wins" (ties half right).

    `scored` holds `a_rank, b_rank, a_won, prob_a_wins`. One row: `model_accuracy, rank_accuracy, n`.
    """
    model_hit = ((F.col("prob_a_wins") > 0.5).cast("double") == F.col("a_won")).cast("double")
    rank_hit = (F.when(F.col("a_rank") < F.col("b_rank"), F.col("a_won"))
                .when(F.col("a_rank") > F.col("b_rank"), 1.0 - F.col("a_won")).otherwise(F.lit(0.5)))
    return scored.agg(F.avg(model_hit).alias("model_accuracy"), F.avg(rank_hit).alias("rank_accuracy"),
                      F.count(F.lit(1)).alias("n"))


def predict_outcomes_with_labels(matches: DataFrame, last_training_season: int = 2018) -> DataFrame:
    """Held-out accuracy of the model and of the rank rule on the seasons after the cut-off."""
    return accuracy_against_rank_rule(_scored(matches, last_training_season))
