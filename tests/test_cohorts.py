"""Cohort reports agree with the reference SQL."""

from __future__ import annotations

import pytest

from rallypoint import jobs
from rallypoint.plans import cohorts_sql

from comparing import assert_same, data_dir

NAMES = [
    "leaderboard_top", "leaderboard_bottom", "extreme_players", "cohort_group_members", "group_summaries",
    "best_vs_worst", "best_vs_next9", "worst_vs_next9", "top10_vs_bottom10", "cohort_gap_top",
    "cohort_gap_bottom", "rank_vs_win_pct_top", "rank_vs_win_pct_bottom", "rank_win_correlation",
    "player_best_rank", "cohort_stats_top", "cohort_stats_bottom", "wins_by_surface", "fewer_points_wins",
    "fewer_points_wins_by_cohort", "fewer_points_vs_win_pct", "fewer_points_rate", "junior_vs_senior_meetings",
    "player_form_by_season", "surface_cohort_win_rates",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_cohort_report_reference(spark, name, scale):
    assert_same(getattr(jobs, name)(spark, data_dir(scale)), getattr(cohorts_sql, name.upper() + "_SQL"), scale)


def test_analysis_report_agrees_with_single_reports(spark):
    d = data_dir("sf0.01")
    report = jobs.cohort_analysis_report(spark, d)
    top = {(r["cohort"], r["player_name"]): r["value"] for r in
           report.filter("report = 'leaderboard_top' AND metric = 'position'").collect()}
    want = {(r["cohort"], r["player_name"]): float(r["position"]) for r in jobs.leaderboard_top(spark, d).collect()}
    assert top == want
    gap = {r["metric"]: r["value"] for r in report.filter("report = 'cohort_gap_bottom'").collect()}
    row = jobs.cohort_gap_bottom(spark, d).collect()[0]
    assert gap["difference"] == pytest.approx(row["difference"])


def test_approx_quartiles_rank_bound(spark):
    import math

    from rallypoint import schemas
    from rallypoint.plans import cohorts as plans

    matches = jobs.matches_table(spark, data_dir("sf0.01"))
    got = {(r["cohort"], r["metric"]): r for r in jobs.approx_metric_quantiles(spark, data_dir("sf0.01")).collect()}
    view = plans.player_match_view(matches).filter("cohort IS NOT NULL").collect()
    for cohort in ("junior", "senior"):
        for metric in schemas.GROUP_METRICS_WITH_HEIGHT:
            values = sorted(r[metric] for r in view if r["cohort"] == cohort)
            row = got[(cohort, metric)]
            n = len(values)
            assert row["n"] == n
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                v = row[name]
                first = values.index(v) + 1
                last = n - values[::-1].index(v)
                target = math.ceil(q * n)
                assert first - 0.01 * n <= target <= last + 0.01 * n, (cohort, metric, name)


def test_player_matches_drill_down(spark):
    from rallypoint.plans import cohorts as plans

    matches = jobs.matches_table(spark, data_dir("odd"))
    name = matches.select("winner_name_2").orderBy("winner_name_2").first()[0]
    rows = plans.player_matches(matches, name.lower() if name.isascii() else name).collect()
    wins = matches.filter(matches.winner_name_2 == name).count()
    losses = matches.filter(matches.loser_name_2 == name).count()
    assert len(rows) == wins + losses
    assert {r["role"] for r in rows} <= {"winner", "loser"}
    assert plans.player_matches(matches, "no such player").count() == 0
