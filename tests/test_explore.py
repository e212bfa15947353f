"""Exploratory cleaning and profiles: exact ones against reference SQL, open ones by their guarantees."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rallypoint import jobs, schemas
from rallypoint.plans import explore_sql

from comparing import assert_same, data_dir, duck

EXACT = [
    "explore_clean_bio", "explore_clean_stats", "bio_cleaning_funnel", "bio_rule_violations", "bio_min_max",
    "name_length_extremes", "bio_distinct_counts", "bio_numeric_profile", "stats_numeric_profile",
    "bio_flagged_copy", "stats_flagged_copy", "raw_row_counts",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_profile_reference(spark, name, scale):
    assert_same(getattr(jobs, name)(spark, data_dir(scale)), getattr(explore_sql, name.upper() + "_SQL"), scale)


@pytest.mark.parametrize("name,columns,limit,table", [
    ("bio_distinct_values", schemas.BIO_PROFILE_COLUMNS, 20, "match_bio"),
    ("stats_distinct_values", schemas.STATS_COLUMNS, 10, "match_stats"),
])
def test_distinct_values_shape(spark, name, columns, limit, table):
    got = jobs.__dict__[name](spark, data_dir("odd")).collect()
    con = duck("odd")
    for c in columns:
        values = {r[0] for r in con.sql(f'SELECT DISTINCT "{c}" FROM {table}').fetchall()}
        shown = [r["value"] for r in got if r["column_name"] == c]
        assert len(shown) == min(limit, len(values)), c
        assert len(set(shown)) == len(shown)
        assert set(shown) <= values


def test_approx_distinct_within_bounds(spark):
    got = dict(jobs.approx_distinct_profile(spark, data_dir("sf0.01")).collect())
    con = duck("sf0.01")
    assert set(got) == set(schemas.BIO_COLUMNS)
    for c in schemas.BIO_COLUMNS:
        exact = con.sql(f'SELECT count(DISTINCT "{c}") FROM match_bio').fetchall()[0][0]
        if exact <= 10:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


def test_stats_median_approx_rank_bound(spark):
    got = dict(jobs.stats_median_approx(spark, data_dir("sf0.01")).collect())
    filled = jobs.explore.stats_zero_filled(jobs.read_raw_stats(spark, data_dir("sf0.01")))
    n = filled.count()
    target = math.ceil(n / 2)
    for c in filled.columns[:12]:
        below = filled.filter(F.col(c) < got[c]).count()
        at_most = filled.filter(F.col(c) <= got[c]).count()
        # Some position of the value among the sorted values lies within 0.001 n of ceil(n/2).
        assert below + 1 - 0.001 * n <= target <= at_most + 0.001 * n, c


def test_empty_feeds_give_a_row_for_every_column(spark):
    bio = jobs.read_raw_bio(spark, data_dir("odd")).limit(0)
    stats = jobs.read_raw_stats(spark, data_dir("odd")).limit(0)
    assert [r["distinct_values"] for r in jobs.explore.bio_distinct_counts(bio).collect()] == [0] * 44
    assert [r["approx_distinct"] for r in jobs.explore.approx_distinct_profile(bio).collect()] == [0] * 49
    for profile, number in ((jobs.explore.bio_numeric_profile(bio), 26), (jobs.explore.stats_numeric_profile(stats), 57)):
        rows = profile.collect()
        assert len({r["column_name"] for r in rows}) == len(rows) == number
        assert all(r["mean"] is None and r["mode"] is None and r["stddev"] is None for r in rows)
