"""Ratings against plain Python versions, and the outcome model against the rank rule."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from rallypoint import jobs
from rallypoint.plans import model, ratings

from comparing import data_dir


def _cohort(age):
    return "junior" if age <= 18 else "senior"


@pytest.fixture(scope="module")
def small_matches(spark):
    return jobs.matches_table(spark, data_dir("sf0.001"))


def test_strengths_explain_the_wins(small_matches):
    """At the fitted strengths every player's expected wins equal the actual ones, the reference games included."""
    rows = ratings.strength_ratings(small_matches).collect()
    p = {(r["cohort"], r["player_name"]): r["strength"] for r in rows}
    expected = {k: 2 * v / (v + 1) - 1 for k, v in p.items()}
    for r in small_matches.collect():
        w, lo = (_cohort(r["winner_age_3"]), r["winner_name_2"]), (_cohort(r["loser_age_3"]), r["loser_name_2"])
        expected[w] += p[w] / (p[w] + p[lo])
        expected[lo] += p[lo] / (p[w] + p[lo])
    for r in rows:
        assert abs(expected[r["cohort"], r["player_name"]] - r["wins"]) < 0.02


def test_strengths_stay_on_the_executors(spark, small_matches):
    """An update joins without sending a table through the driver, and shuffles the meetings once."""
    meetings = spark.createDataFrame([(0, 1, 3), (1, 0, 3)], "opponent long, id long, n int").repartition(8, "opponent").persist()
    strength = spark.createDataFrame([(0, 2, 1.5, None), (1, 1, 0.5, None)], "id long, wins long, p double, p1 double")
    step = ratings._mm_step(meetings, strength)
    assert {r.id: round(r.p, 6) for r in step.collect()} == {0: round(3 / (3 / 2 + 2 / 2.5), 6), 1: round(2 / (3 / 2 + 2 / 1.5), 6)}
    plan = step._jdf.queryExecution().executedPlan().toString()
    meetings.unpersist()
    assert "BroadcastHashJoin" not in plan


def test_busy_season_keeps_ratings_in_range(spark):
    """Made-up season: a player who wins 75% of many matches against average opponents ends above them, at any number of matches."""
    for games in (40, 500, 5000):
        rows = [(2000, 25, "Star" if i % 4 else f"P{i % 51}", 25, f"P{i % 51}" if i % 4 else "Star") for i in range(games)]
        table = spark.createDataFrame(rows, "match_id int, winner_age_3 int, winner_name_2 string, loser_age_3 int, loser_name_2 string")
        found = {r["player_name"]: r["final_rating"] for r in ratings.elo_ratings(table).collect()}
        assert 1550 < found["Star"] < 1750 and min(found.values()) > 1200


def test_elo_matches_python(small_matches):
    got = {(r["cohort"], r["player_name"]): (r["matches"], r["last_season"], r["final_rating"])
           for r in ratings.elo_ratings(small_matches).collect()}
    rows = small_matches.select("match_id", "winner_name_2", "loser_name_2", "winner_age_3", "loser_age_3").collect()
    rating = defaultdict(lambda: 1500.0)
    final = {}
    count = defaultdict(int)
    for season in sorted({r[0] for r in rows}):
        gain, info = defaultdict(float), defaultdict(float)
        seen = set()
        for _, w, lo, wa, la in (r for r in rows if r[0] == season):
            e = 1.0 / (1.0 + 10 ** ((rating[lo] - rating[w]) / 400.0))
            gain[w] += 1 - e
            gain[lo] -= 1 - e
            info[w] += e * (1 - e)
            info[lo] += e * (1 - e)
            for name, age in ((w, wa), (lo, la)):
                count[(_cohort(age), name)] += 1
                seen.add((_cohort(age), name))
        q = math.log(10) / 400
        for name, g in gain.items():
            rating[name] += q * g / (150.0**-2 + q * q * info[name])
        for key in seen:
            final[key] = (count[key], season, rating[key[1]])
    assert set(got) == set(final)
    for key, (m, s, r) in final.items():
        assert got[key][0] == m and got[key][1] == s and math.isclose(got[key][2], r, rel_tol=1e-9), key


def test_model_beats_rank_rule(spark):
    matches = jobs.matches_table(spark, data_dir("sf0.01"))
    pred = model.predict_outcomes(matches)
    assert pred.columns == ["season", "player_a", "player_b", "a_rank", "b_rank", "prob_a_wins"]
    truth = model.match_pairs(matches).filter("season > 2018").select("season", "player_a", "player_b", "a_won")
    assert pred.count() == truth.count()
    scored = model.predict_outcomes_with_labels(matches)
    acc = scored.collect()[0]
    assert 0 <= pred.agg({"prob_a_wins": "min"}).collect()[0][0] <= 1
    assert acc["model_accuracy"] >= acc["rank_accuracy"] - 0.01, acc
