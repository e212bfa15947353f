"""Reports on players' careers against plain Python over the same matches."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import correlation, mean, stdev

import numpy as np
import pyarrow as pa
import pytest

from rallypoint import jobs, schemas
from rallypoint.plans import players
from rallypoint.sources.feeds import read_raw_bio

from comparing import data_dir
from test_linkage import norm, to_int

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def seen(spark):
    """Appearances as (player, junior, age, won, metrics)."""
    rows = []
    for m in jobs.matches_table(spark, data_dir(SCALE)).collect():
        for side in ("winner", "loser"):
            metrics = [float(m[schemas.metric_column(side, x)]) for x in schemas.GROUP_METRICS_WITH_HEIGHT]
            rows.append((m[f"{side}_name_2"], m[f"{side}_age_3"] <= 18, m[f"{side}_age_3"], side == "winner", [*metrics, float(side == "winner")]))
    return rows


def means(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r[4])
    return {k: np.mean(v, axis=0) for k, v in groups.items()}


def test_head_to_head(spark):
    want = defaultdict(lambda: [0] * 6)
    for m in jobs.matches_table(spark, data_dir(SCALE)).collect():
        w, l, juniors = m.winner_name_2, m.loser_name_2, (m.winner_age_3 <= 18) + (m.loser_age_3 <= 18)
        for pair, won in (((w, l), 1), ((l, w), 0)) if w != l else ():
            want[pair] = [a + b for a, b in zip(want[pair], [1, won, 1 - won, juniors == 2, juniors == 0, juniors == 1], strict=True)]
    assert {tuple(r)[:2]: list(r)[2:] for r in jobs.player_head_to_head(spark, data_dir(SCALE)).collect()} == want


def test_signs_of_success(spark, seen):
    profile = means(seen, lambda r: (r[0], r[1]))
    both = [p for p, junior in profile if junior and (p, False) in profile]
    success = [profile[p, False][-1] for p in both]
    found = {r.metric: r for r in jobs.junior_signs_of_success(spark, data_dir(SCALE)).collect()}
    assert len(found) == 11 and {r.players for r in found.values()} == {len(both)}
    for i, metric in enumerate(players.METRICS):
        assert found[metric].correlation == pytest.approx(correlation([profile[p, True][i] for p in both], success))


def test_development(spark, seen):
    at = means(seen, lambda r: (r[0], r[2]))
    want = defaultdict(list)
    for (p, age), now in at.items():
        if (p, age + 1) in at:
            want[age].append((now, at[p, age + 1]))
    found = jobs.development_by_age(spark, data_dir(SCALE)).collect()
    assert len(found) == 10 * len(want) and want
    for r in found:
        i = players.METRICS.index(r.metric)
        assert (r.players, r.mean_at_age, r.mean_year_later) == (len(want[r.age]), pytest.approx(mean(a[i] for a, _ in want[r.age])), pytest.approx(mean(b[i] for _, b in want[r.age])))


def test_gap_intervals(spark, seen):
    names = sorted({r[0] for r in seen})
    place = {n: i for i, n in enumerate(names)}
    total = np.zeros((len(names), 2, 12))
    for name, junior, _, _, metrics in seen:
        total[place[name], int(junior)] += [*metrics, 1]
    gap = lambda sums: sums[..., 0, :11] / sums[..., 0, 11:] - sums[..., 1, :11] / sums[..., 1, 11:]
    drawn = np.random.default_rng(1).multinomial(len(names), np.full(len(names), 1 / len(names)), 20_000)
    low, high = np.quantile(gap(np.tensordot(drawn, total, 1)), [0.025, 0.975], axis=0)
    found = {r.metric: r for r in jobs.cohort_gap_intervals(spark, data_dir(SCALE)).collect()}
    assert len(found) == 11
    for i, metric in enumerate(players.METRICS):
        r = found[metric]
        assert r.difference == pytest.approx(gap(total.sum(axis=0))[i]) and r.senior_mean - r.junior_mean == pytest.approx(r.difference)
        assert abs(r.low - low[i]) < 0.1 * (high[i] - low[i]) and abs(r.high - high[i]) < 0.1 * (high[i] - low[i])


@pytest.mark.parametrize("cell_size", [players.CELL_SIZE, 15])
def test_lookalikes(spark, seen, monkeypatch, cell_size):
    monkeypatch.setattr(players, "CELL_SIZE", cell_size)
    profile = {k: v[:10] for k, v in means(seen, lambda r: (r[0], r[1])).items()}
    every = np.array(list(profile.values()))
    spread = [stdev(c) for c in every.T]
    scaled = {k: (v - every.mean(axis=0)) / spread for k, v in profile.items()}
    found = defaultdict(list)
    for r in sorted(jobs.senior_lookalikes(spark, data_dir(SCALE)).collect(), key=lambda r: r.position):
        found[r.junior_name].append((r.position, r.senior_name, r.distance))
    assert set(found) == {p for p, junior in profile if junior}
    for junior, rows in found.items():
        exact = sorted(math.dist(scaled[junior, True], v) for (p, is_junior), v in scaled.items() if not is_junior and p != junior)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5] and len({r[1] for r in rows}) == 5
        for (_, senior, distance), best in zip(rows, exact, strict=False):
            assert distance == pytest.approx(math.dist(scaled[junior, True], scaled[senior, False])) and distance <= players.SLACK * best + 1e-9


def test_lookalikes_without_pairs_in_a_shuffle(spark):
    """Players are compared where they meet, so no join lists pairs of them."""
    plan = jobs.senior_lookalikes(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_closest_among_copies():
    """Made-up profiles: equal ones are told apart by name, and a junior is not compared with the senior of the same name."""
    table = lambda names, rows: pa.table({"player_name": names, "profile": pa.array(rows, pa.list_(pa.float64()))})
    seniors = table(["D", "C", "A", "B", "E"], [[1.0, 1.0]] * 4 + [[9.0, 9.0]])
    found = players._closest(table(["A", "Z"], [[1.0, 1.0], [9.0, 9.0]]), seniors, 2).to_pydict()
    assert list(zip(found["junior_name"], found["senior_name"], strict=True)) == [("A", "B"), ("A", "C"), ("Z", "E"), ("Z", "A")]
    assert found["distance"] == pytest.approx([0, 0, 0, math.sqrt(128)])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_milestones(spark, scale):
    reached = defaultdict(list)
    for r in read_raw_bio(spark, data_dir(scale)).collect():
        try:
            day = date.fromisoformat(f"{r.tourney_date[:4]}-{r.tourney_date[4:6]}-{r.tourney_date[6:]}") if len(r.tourney_date or "") == 8 else None
        except ValueError:
            day = None
        for side in ("winner", "loser"):
            player, won, final, rank = (r[f"{side}_id"] or "").strip(" "), side == "winner", norm(r["round"]) == "F", to_int(r[f"{side}_rank"])
            for name, holds in (("match", True), ("win", won), ("final", final), ("title", final and won), ("top 100", rank is not None and 1 <= rank <= 100)):
                if holds and player and day:
                    reached[player, name].append((day, to_int(r[f"{side}_age"])))
    want = Counter((p, m, min(d for d, _ in rows), min((a for d, a in rows if d == min(x for x, _ in rows) and a is not None), default=None)) for (p, m), rows in reached.items())
    assert Counter(map(tuple, jobs.career_milestones(spark, data_dir(scale)).collect())) == want


def test_reports_on_no_matches(spark):
    nothing = jobs.matches_table(spark, data_dir("sf0.001")).limit(0)
    for report in (players.player_head_to_head, players.development_by_age, players.cohort_gap_intervals, players.senior_lookalikes):
        assert report(nothing).count() == 0
    assert {(r.players, r.correlation) for r in players.junior_signs_of_success(nothing).collect()} == {(0, None)}
