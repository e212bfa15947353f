"""The matches build and its audits agree with the reference SQL on real and odd feeds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rallypoint import jobs, schemas, storage
from rallypoint.plans import build, build_sql, export

from comparing import assert_same, data_dir

CASES = [
    ("clean_stats", build_sql.CLEAN_STATS_SQL),
    ("clean_scores", build_sql.CLEAN_SCORES_SQL),
    ("clean_bio", build_sql.CLEAN_BIO_SQL),
    ("merge_stats_scores", build_sql.MERGE_STATS_SCORES_SQL),
    ("merge_all_sources", build_sql.MERGE_ALL_SOURCES_SQL),
    ("finalize_matches", build_sql.FINALIZE_MATCHES_SQL),
    ("stage_row_counts", build_sql.STAGE_ROW_COUNTS_SQL),
    ("merge_join_audit", build_sql.MERGE_JOIN_AUDIT_SQL),
    ("merge_unmatched_counts", build_sql.MERGE_UNMATCHED_COUNTS_SQL),
    ("percentage_range_audit", build_sql.PERCENTAGE_RANGE_AUDIT_SQL),
    ("percentage_out_of_range_rows", build_sql.PERCENTAGE_OUT_OF_RANGE_ROWS_SQL),
    ("matches_missing_counts", build_sql.MATCHES_MISSING_COUNTS_SQL),
    ("matches_duplicate_check", build_sql.MATCHES_DUPLICATE_CHECK_SQL),
    ("scores_missing_counts", build_sql.SCORES_MISSING_COUNTS_SQL),
    ("scores_duplicate_check", build_sql.SCORES_DUPLICATE_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_build_matches_reference(spark, name, sql, scale):
    assert_same(getattr(jobs, name)(spark, data_dir(scale)), sql, scale)


def test_build_job_writes_and_reruns(spark):
    first = sorted(map(tuple, jobs.build_matches(spark, data_dir("sf0.001")).collect()))
    second = sorted(map(tuple, jobs.build_matches(spark, data_dir("sf0.001")).collect()))
    assert first == second
    assert first == sorted(map(tuple, jobs.finalize_matches(spark, data_dir("sf0.001")).collect()))


def test_stage_count_laws(spark):
    counts = dict(jobs.stage_row_counts(spark, data_dir("odd")).collect())
    assert counts["clean_stats"] <= counts["raw_stats"]
    assert counts["clean_scores"] <= counts["raw_scores"]
    assert counts["clean_bio"] <= counts["raw_bio"]
    assert counts["matches"] <= counts["merge_all_sources"]


def test_export_round_trip_and_refusal(spark, scratch_dir):
    target = f"{scratch_dir}/export"
    back = jobs.export_matches_csv(spark, data_dir("odd"), target)
    want = jobs.finalize_matches(spark, data_dir("odd"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    with pytest.raises(FileExistsError):
        jobs.export_matches_csv(spark, data_dir("odd"), target)
    parts = jobs.export_matches_csv(spark, data_dir("sf0.001"), f"{scratch_dir}/parts", one_file=False)
    assert parts.count() == jobs.finalize_matches(spark, data_dir("sf0.001")).count()


def test_cleaning_needs_its_own_feed_only(spark, tmp_path):
    for name in ("stats", "scores", "bio"):
        folder = str(tmp_path / name)
        spark.read.parquet(f"{data_dir('odd')}/match_{name}.parquet").write.parquet(f"{folder}/match_{name}.parquet")
        clean = getattr(jobs, f"clean_{name}")
        assert clean(spark, folder).count() == clean(spark, data_dir("odd")).count()


def test_reports_read_the_newest_build(spark, tmp_path):
    folder = str(tmp_path)
    for name in ("stats", "scores", "bio"):
        spark.read.parquet(f"{data_dir('sf0.001')}/match_{name}.parquet").write.parquet(f"{folder}/match_{name}.parquet")
    assert jobs.leaderboard_top(spark, folder).count() > 0
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/match_stats.parquet")
    raw.limit(0).write.mode("overwrite").parquet(f"{folder}/match_stats.parquet")
    assert jobs.build_matches(spark, folder).count() == 0
    assert jobs.leaderboard_top(spark, folder).count() == 0


def test_changed_feed_starts_a_new_build(spark, tmp_path):
    folder = str(tmp_path)
    for name in ("stats", "scores", "bio"):
        spark.read.parquet(f"{data_dir('sf0.001')}/match_{name}.parquet").write.parquet(f"{folder}/match_{name}.parquet")
    assert jobs.leaderboard_top(spark, folder).count() > 0
    spark.read.parquet(f"{data_dir('sf0.001')}/match_stats.parquet").limit(0).write.mode("overwrite").parquet(f"{folder}/match_stats.parquet")
    assert jobs.leaderboard_top(spark, folder).count() == 0


def test_merged_tables_are_written_whole(spark):
    paths = jobs.built_tables(spark, data_dir("sf0.001"))
    assert len(spark.read.parquet(paths["merge_stats_scores"]).columns) == 59 + 22
    assert len(spark.read.parquet(paths["merge_all_sources"]).columns) == 59 + 22 + 37


def test_build_from_csv_equals_build_from_tables(spark, tmp_path):
    for name in ("stats", "scores", "bio"):
        spark.read.parquet(f"{data_dir('sf0.001')}/match_{name}.parquet").write.option("header", name == "bio").option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""').csv(str(tmp_path / name))
    built = jobs.build_matches_from_csv(spark, *(str(tmp_path / name) for name in ("stats", "scores", "bio")))
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, jobs.finalize_matches(spark, data_dir("sf0.001")).collect()))


def test_export_keeps_line_ends(spark, scratch_dir):
    rows = spark.createDataFrame([("one\ntwo", 1), ("a, \"b\"", 2), (None, 3)], "name string, n int")
    back = export.export_matches(rows, f"{scratch_dir}/lines")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [("one\ntwo", 1), ("a, \"b\"", 2), (None, 3)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_result_has_one_fate(spark, scale):
    folder = data_dir(scale)
    raw = build.stages_from_tables(spark, folder)
    found = Counter(map(tuple, jobs.trace_match_losses(spark, folder).collect()))
    scores, stats, bio = (df.collect() for df in (raw.raw_scores, raw.clean_stats, raw.clean_bio))
    lists = lambda rows, keys: {k for r in rows if None not in (k := tuple(r[c] for c in keys))}
    every_stats, every_bio = (lists(f(df).collect(), keys) for f, df, keys in (
        (build.typed_stats, raw.raw_stats, ["match_id", "tourney_slug", "winner_slug", "loser_slug"]), (build.typed_bio, raw.raw_bio, ["tourney_id", "tourney_name", "winner_name", "loser_name"])))
    in_stats, in_bio = lists(stats, ["match_id", "tourney_slug", "winner_slug", "loser_slug"]), lists(bio, ["tourney_id", "tourney_name", "winner_name", "loser_name"])
    # The whole merge with the final rules says which results rows are kept.
    merged = raw.merge_all_sources.select("*", *build.percentages())
    usable = merged.where(" and ".join(f"`{c}` is not null" for c in schemas.MATCHES_COLUMNS)).where(f"{schemas.RANGE_FILTERED_PERCENT} between 0 and 100")
    columns = [f"{c}_2" for c in schemas.SCORES_KEPT]
    usable = {tuple(r) for r in usable.select(*columns).distinct().collect()}
    want = Counter()
    for r, t in zip(scores, build.typed_scores(raw.raw_scores.select(*schemas.SCORES_KEPT)).collect(), strict=True):
        a = (t.tourney_year_id, t.tourney_slug, t.winner_player_id, t.loser_player_id)
        b = (t.tourney_year_id, t.tourney_name, t.winner_name, t.loser_name)
        fate = ("scores dropped" if None in [r[c] for c in schemas.SCORES_KEPT] else "no stats" if a not in every_stats else "stats dropped" if a not in in_stats
                else "no bio" if b not in every_bio else "bio dropped" if b not in in_bio else "kept" if tuple(t) in usable else "unusable figures")
        want[r.match_id, r.tourney_year_id, r.tourney_round_name, r.winner_name, r.loser_name, fate] += 1
    assert found == want


def test_tracing_losses_carries_only_what_it_states(spark):
    """Past the joins come eight columns to decide on and one with all that the result states, not every results column."""
    plan = jobs.trace_match_losses(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan()
    assert plan.references().size() < 12


def test_large_feeds_are_merged_in_partitions_of_bounded_size(spark, tmp_path, monkeypatch):
    ids = spark.range(400).unionByName(spark.range(40))

    def feed(columns, **texts):
        return ids.select(*[F.concat(F.lit(texts.get(c, "1")), F.col("id").cast("string") if texts.get(c, "").endswith(" ") else F.lit("")).alias(c) for c in columns])

    names = {"tourney_name": "open", "winner_name": "ann ", "loser_name": "bea "}
    raw = build.stages_from_raw(
        feed(schemas.STATS_COLUMNS, match_id="2001-1", tourney_slug="open", winner_slug="a ", loser_slug="b "),
        feed(schemas.SCORES_COLUMNS, tourney_year_id="2001-1", tourney_slug="open", winner_player_id="a ", loser_player_id="b ", **names),
        feed(schemas.BIO_COLUMNS, tourney_id="2001-1", winner_hand="R", loser_hand="R", **names))
    monkeypatch.setattr(storage, "PART_BYTES", 1024)
    paths = build.build_matches(raw, str(tmp_path))
    tables = {name: spark.read.parquet(paths[name]) for name in ("merge_stats_scores", "merge_all_sources", "matches")}
    assert {name: df.count() for name, df in tables.items()} == {"merge_stats_scores": 360 + 40 * 4, "merge_all_sources": 360 + 40 * 8, "matches": 400}
    assert all(len(df.inputFiles()) > 8 for df in tables.values())


def test_partitions_follow_the_size_of_the_feeds(spark):
    parts = [storage.merge_parts(spark, n * storage.PART_BYTES) for n in (1, 100, 200, 700, 4000)]
    assert parts == [None, 100, 200, 200, 1000]
