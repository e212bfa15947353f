"""Hand-computed cases for the column expressions, operators and report rules, in ANSI and legacy mode."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rallypoint import schemas
from rallypoint.functions import (
    flag_greater,
    lenient_int,
    pct_diff_half_left,
    pct_diff_half_right,
    pct_diff_symmetric,
    ratio_percent,
    year_prefix,
)
from rallypoint.operators import cleaning, profiling
from rallypoint.plans import cohorts


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_lenient_int(spark, ansi):
    cases = {" 18.9": 18, "19.0": 19, "-3.7": -3, "x": None, "": None, "NA": None, "-": None, " 12": 12,
             "+5": 5, "007": 7, "5.": 5, "99999999999": None, "1e3": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", lenient_int("v")).collect()}
    assert got == cases


def test_year_prefix_and_flags(spark, ansi):
    df = spark.createDataFrame([("2004-4489-ms", 5, 4), ("2004", 5, 5), (None, None, 4)], "v string, a int, b int")
    got = df.select(year_prefix("v"), flag_greater("a", "b")).collect()
    assert [tuple(r) for r in got] == [("2004", 1), ("2004", 0), (None, 0)]


def test_ratio_percent(spark, ansi):
    df = spark.createDataFrame([(1, 3), (23, 160), (3, 0), (5, None)], "w int, t int")
    assert [r[0] for r in df.select(ratio_percent("w", "t")).collect()] == [33.33, 14.37, None, None]


def test_percentage_differences(spark, ansi):
    df = spark.createDataFrame([(6.0, 2.0), (0.0, 0.0)], "a double, b double")
    rows = df.select(pct_diff_symmetric("a", "b"), pct_diff_half_left("a", "b"), pct_diff_half_right("a", "b")).collect()
    assert rows[0][0] == pytest.approx(100.0)
    assert rows[0][1] == pytest.approx(80.0)
    assert rows[0][2] == pytest.approx(400.0 / 7)
    assert tuple(rows[1]) == (None, None, None)


def test_range_filters_split_rows(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (100.0,), (101.0,), (None,)], "p double")
    assert sorted(r[0] for r in cleaning.keep_in_range(df, "p").collect()) == [0.0, 100.0]
    assert sorted(r[0] for r in cleaning.rows_out_of_range(df, "p").collect()) == [-1.0, 101.0]


def test_unknown_hand_is_case_sensitive(spark):
    df = spark.createDataFrame([("R",), ("U",), ("u",), ("RU",)], "h string")
    assert sorted(r[0] for r in cleaning.drop_sentinel(df, ["h"], "U").collect()) == ["R", "u"]


def test_profiles_median_mode_distinct(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, None)], "a int, b int")
    summary = {r["column_name"]: r for r in profiling.numeric_summary(df, ["a", "b"]).collect()}
    assert summary["a"]["median"] == 2 and summary["a"]["mean"] == 2.5
    assert summary["b"]["mean"] == 1.5
    modes = {r["column_name"]: r["mode"] for r in profiling.column_modes(df, ["a", "b"]).collect()}
    assert modes == {"a": 1, "b": None}
    counts = dict(profiling.distinct_counts(df, ["b"]).collect())
    assert counts == {"b": 3}
    filled = cleaning.fill_null(df, 0)
    assert filled.agg(F.avg("b")).collect()[0][0] == 0.75


def test_missing_counts_and_duplicates(spark):
    df = spark.createDataFrame([("a", 1), ("", 1), (None, None), ("a", 1)], "s string, n int")
    assert dict(profiling.missing_counts(df).collect()) == {"s": 2, "n": 1}
    row = profiling.duplicate_check(df).collect()[0]
    assert (row["total_rows"], row["distinct_rows"], row["has_duplicates"]) == (4, 3, True)


def test_min_max_text_and_int(spark):
    df = spark.createDataFrame([("99",), ("120",), (" 7",)], "minutes string")
    row = profiling.min_max(df, ["minutes"]).collect()[0]
    assert (row["text_min"], row["text_max"], row["int_min"], row["int_max"]) == (" 7", "99", 7, 120)


def test_name_length_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("Bo",), ("Al",), ("Christina",), ("Christine",), (None,)], "n string")
    row = profiling.string_length_extremes(df, {"winner": "n"}).collect()[0]
    assert (row["shortest_name"], row["shortest_length"], row["longest_name"], row["longest_length"]) == (
        "Al", 2, "Christina", 9)


def _match(w, lo, wage=25, lage=25, wrank=10, lrank=20, wpts=90, lpts=80):
    row = {c: 0 for c in schemas.MATCHES_COLUMNS}
    row.update({"match_id": 2000, "tourney_slug": "T", "surface_3": "HARD", "winner_name_2": w, "loser_name_2": lo,
                "winner_age_3": wage, "loser_age_3": lage, "winner_rank_3": wrank, "loser_rank_3": lrank,
                "winner_total_points_won": wpts, "loser_total_points_won": lpts, "winner_ht_3": 180, "loser_ht_3": 185})
    for c in schemas.PERCENT_COLUMNS:
        row[c] = 50.0
    return row


def _matches(spark, rows):
    schema = ", ".join(f"{c} {'string' if c in ('tourney_slug', 'winner_name_2', 'loser_name_2', 'surface_3') else ('double' if c in schemas.PERCENT_COLUMNS else 'int')}"
                       for c in schemas.MATCHES_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in schemas.MATCHES_COLUMNS) for r in rows], schema)


def test_leaderboard_needs_a_win_and_a_loss(spark):
    # Made-up seniors: A beats B twice, B beats A, C beats A.
    m = _matches(spark, [_match("A", "B"), _match("A", "B"), _match("B", "A"), _match("C", "A")])
    board = {r["player_name"]: r["win_percentage"] for r in cohorts.leaderboard_top(m).collect()}
    assert board == {"A": 0.5, "B": pytest.approx(1 / 3)}


def test_age_is_truncated_before_the_cohort(spark):
    m = _matches(spark, [_match("A", "B", wage=18, lage=19)])
    view = {r["player_name"]: r["cohort"] for r in cohorts.player_match_view(m).collect()}
    assert view == {"A": "junior", "B": "senior"}


def test_best_rank_per_side(spark):
    m = _matches(spark, [_match("A", "B", wrank=30), _match("A", "C", wrank=12), _match("D", "A", lrank=5)])
    got = {(r["side"], r["player_name"]): r["best_rank"] for r in cohorts.player_best_rank(m).collect()}
    assert got[("winner", "A")] == 12 and got[("loser", "A")] == 5


def test_fewer_points_is_strict(spark):
    m = _matches(spark, [_match("A", "B", wpts=90, lpts=95), _match("A", "B", wpts=95, lpts=95)])
    assert [tuple(r) for r in cohorts.fewer_points_wins(m).collect()] == [("A", 1)]


def test_group_mean_is_per_match(spark):
    # Made-up seniors: A wins three times with 0 aces, B once with 8, Z and Y once with 0.
    # The top ten are all four: per match the mean is 8 / 6; per player it would be 2.
    rows = [dict(_match("A", "Z"), winner_aces=0) for _ in range(3)] + [_match("Z", "A")]
    rows += [dict(_match("B", "Y"), winner_aces=8), _match("Y", "B")]
    summaries = cohorts.group_summaries(_matches(spark, rows))
    means = {(r["group_name"], r["metric"]): r["mean"] for r in summaries.collect()}
    assert means[("top10", "aces")] == pytest.approx(8 / 6)
    assert math.isclose(means[("best", "aces")], 0.0)


def test_join_keys_fan_out(spark):
    from rallypoint.plans import build
    st = spark.createDataFrame([(2000, "S", "W", "L")] * 2, "match_id int, tourney_slug string, winner_slug string, loser_slug string")
    sc = spark.createDataFrame([(2000, "S", "W", "L")] * 2,
                               "tourney_year_id int, tourney_slug string, winner_player_id string, loser_player_id string")
    assert build.merge_stats_scores(st, sc).count() == 4


def test_positions_equal_row_number(spark):
    from pyspark.sql import Window

    from rallypoint.operators.ranking import positions
    # Made-up scores with many ties and a hot group holding most rows.
    rows = [("g1" if i % 5 else "g2", i % 7 / 7.0, f"p{i:04d}") for i in range(500)] + [(None, 0.5, "z")]
    df = spark.createDataFrame(rows, "g string, score double, name string")
    order = [F.col("score").desc(), F.col("name").asc()]
    got = {(r["g"], r["name"]): r["position"] for r in positions(df, ["g"], order, slices=7).collect()}
    want = {(r["g"], r["name"]): r["rn"] for r in
            df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_group_stddev_null_for_one_row(spark):
    # Made-up seniors: the best player won once, so its group has one row per metric.
    rows = [dict(_match("A", "B"), winner_aces=3), _match("B", "A"), dict(_match("B", "C"), winner_aces=5),
            _match("C", "B")]
    summaries = cohorts.group_summaries(_matches(spark, rows)).collect()
    best = [r for r in summaries if r["group_name"] == "best" and r["metric"] == "aces"]
    assert best and best[0]["n"] == 1 and best[0]["stddev"] is None
    multi = [r for r in summaries if r["n"] > 1 and r["metric"] == "aces"]
    assert all(r["stddev"] is not None and r["stddev"] >= 0 for r in multi)
