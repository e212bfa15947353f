"""Runnable jobs: each takes a SparkSession and the folder holding the raw feed tables.

These are the entry points a scheduler calls. Each reads `match_stats`, `match_scores`,
`match_bio` and/or `bio_lines` from the folder, composes the plan from `rallypoint.plans`
and returns a lazy DataFrame; the caller's action runs it.

The first job of a Spark application that needs the build runs it once: the clean tables, both
merged tables and the `matches` table are written as Parquet under the shared folder the cluster
names in `spark.checkpoint.dir` (else under the session's warehouse folder). Later jobs read those
tables, so cleaning, joins and deduplication run once per application and state of the feeds, and
every audit describes exactly the published data. A feed that has changed since starts a new build.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint import schemas, storage
from rallypoint.plans import build, cohorts, explore, export, form, linkage, losses, model, players, ratings, sets, upsert
from rallypoint.sources import landed
from rallypoint.sources.feeds import read_bio_lines, read_raw_bio, read_raw_scores, read_raw_stats

_BUILD_LOCK = threading.Lock()
_BUILDS: dict[tuple, dict[str, str]] = {}


def _feeds_key(spark: SparkSession, tables_dir: str) -> tuple:
    """The application, the folder and the state of its three feeds."""
    folder = tables_dir.rstrip("/")
    return (spark.sparkContext.applicationId, folder,
            *(storage.version(spark, f"{folder}/{name}.parquet") for name in ("match_stats", "match_scores", "match_bio")))


def _parts(key: tuple) -> int | None:
    """Partitions for the feeds whose state is `key`."""
    return storage.shuffle_parts(SparkSession.active(), sum(size for _, size in key[-3:]))


def _build_target(spark: SparkSession, *sources: str) -> str:
    tag = hashlib.sha1("|".join(s.rstrip("/") for s in sources).encode()).hexdigest()[:16]
    return f"{storage.table_root(spark)}/rallypoint/build-{tag}"


def built_tables(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Paths of the tables built from `tables_dir`: one build per application and state of the feeds."""
    with _BUILD_LOCK:
        key = _feeds_key(spark, tables_dir)
        if key not in _BUILDS:
            _BUILDS[key] = build.build_matches(build.stages_from_tables(spark, tables_dir), _build_target(spark, tables_dir))
        return _BUILDS[key]


def built_stages(spark: SparkSession, tables_dir: str) -> build.Stages:
    """Every stage of the build, read from the written tables of this application."""
    return build.written_stages(build.stages_from_tables(spark, tables_dir), built_tables(spark, tables_dir))


def matches_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 67-column `matches` table built from the feeds in `tables_dir` (see `built_tables`)."""
    return spark.read.parquet(built_tables(spark, tables_dir)["matches"])


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as the newest run of table `name` under the table root and read it back."""
    spark = df.sparkSession
    return spark.read.parquet(storage.publish(df, f"{storage.table_root(spark)}/rallypoint/{name}"))


# --- the matches build -------------------------------------------------------------------

def clean_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, complete stats rows (59 columns), written as table `clean-stats`."""
    return _written(build.clean_stats(read_raw_stats(spark, tables_dir)), "clean-stats")


def clean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, complete results rows (22 columns), written as table `clean-scores`.

    The audits of the cleaning go to tables `scores-missing-counts` and `scores-duplicate-check`.
    """
    _written(scores_missing_counts(spark, tables_dir), "scores-missing-counts")
    _written(scores_duplicate_check(spark, tables_dir), "scores-duplicate-check")
    return _written(build.clean_scores(read_raw_scores(spark, tables_dir)), "clean-scores")


def clean_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed player-facts rows with two comparison flags (37 columns), written as table `clean-bio`."""
    return _written(build.clean_bio(read_raw_bio(spark, tables_dir)), "clean-bio")


_MERGE1_COLUMNS = [
    "match_id", "tourney_slug", "match_stats_url_suffix", "match_time", "winner_slug", "winner_aces",
    "winner_total_points_won", "loser_slug", "loser_aces", "loser_total_points_won",
    "tourney_year_id_2", "tourney_name_2", "tourney_slug_2", "match_index_2", "tourney_round_name_2",
    "winner_name_2", "winner_player_id_2", "loser_name_2", "loser_player_id_2",
    "match_score_tiebreaks_2", "winner_games_won_2", "loser_games_won_2",
]
_MERGE2_COLUMNS = [
    "match_id", "tourney_slug", "match_stats_url_suffix", "winner_slug", "loser_slug", "tourney_name_2",
    "match_index_2", "winner_name_2", "loser_name_2", "score_3", "round_3", "tourney_id_3",
    "winner_rank_3", "loser_rank_3", "tourney_name_3", "surface_3", "winner_name_3", "loser_name_3",
    "winner_more_aces_3", "loser_more_doublefault_3",
]


def merge_stats_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stats joined to results on year, event slug and player codes (key columns shown)."""
    return built_stages(spark, tables_dir).merge_stats_scores.select(*_MERGE1_COLUMNS)


def merge_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first merge joined to player facts on year, event name and player names (key columns shown)."""
    return built_stages(spark, tables_dir).merge_all_sources.select(*_MERGE2_COLUMNS)


def finalize_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished matches rows (report projection)."""
    return build.project_matches(built_stages(spark, tables_dir).matches)


def build_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole build and its audits now, write every table and read the matches table back.

    Every call is a fresh run into new run folders. The reports and audits of this application
    read this run's tables from then on.
    """
    key, target = _feeds_key(spark, tables_dir), _build_target(spark, tables_dir)
    raw = build.stages_from_tables(spark, tables_dir)
    paths = build.build_matches(raw, target)
    build.write_audits(build.written_stages(raw, paths), target)
    with _BUILD_LOCK:
        _BUILDS[key] = paths
    return build.project_matches(spark.read.parquet(paths["matches"]))


def build_matches_from_csv(spark: SparkSession, stats_path: str, scores_path: str, bio_path: str) -> DataFrame:
    """The same build and audits over feeds landed as CSV: stats and results without a header line,
    player facts with one."""
    target = _build_target(spark, stats_path, scores_path, bio_path)
    raw = build.stages_from_csv(spark, stats_path, scores_path, bio_path)
    paths = build.build_matches(raw, target)
    build.write_audits(build.written_stages(raw, paths), target)
    return build.project_matches(spark.read.parquet(paths["matches"]))


def trace_match_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every results row, whether it reaches the matches table and, if not, what stopped it."""
    return losses.trace_match_losses(read_raw_stats(spark, tables_dir), read_raw_scores(spark, tables_dir), read_raw_bio(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows out of every stage of the build."""
    return build.stage_row_counts(built_stages(spark, tables_dir))


def merge_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input and output row counts of both merges."""
    return build.merge_join_audit(built_stages(spark, tables_dir))


def merge_unmatched_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each merge input without a partner."""
    return build.merge_unmatched_counts(built_stages(spark, tables_dir))


def percentage_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range percentage counts before and after the range filter."""
    return build.percentage_range_audit(built_stages(spark, tables_dir).with_percentages)


def percentage_out_of_range_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows rejected by the percentage range filter."""
    rejected = build.range_rejected(built_stages(spark, tables_dir).with_percentages)
    return build.project_matches(rejected)


def matches_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per matches column before the NULL-row drop."""
    return build.matches_missing_counts(built_stages(spark, tables_dir))


def matches_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical complete matches rows before deduplication."""
    return build.matches_duplicate_check(built_stages(spark, tables_dir))


def scores_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per kept results column."""
    return build.scores_missing_counts(read_raw_scores(spark, tables_dir))


def scores_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical rows among the kept, complete results rows."""
    return build.scores_duplicate_check(read_raw_scores(spark, tables_dir))


# --- links between the feeds --------------------------------------------------------------

def linked_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The tables that linking the three feeds gives: one run per application and state of the feeds."""
    with _BUILD_LOCK:
        key = ("links", *_feeds_key(spark, tables_dir))
        if key not in _BUILDS:
            feeds = read_raw_stats(spark, tables_dir), read_raw_scores(spark, tables_dir), read_raw_bio(spark, tables_dir)
            _BUILDS[key] = {"rows": linkage.write_links(*feeds, f"{_build_target(spark, tables_dir)}/linkage", _parts(key))}
        return linkage.read_links(spark.read.parquet(_BUILDS[key]["rows"]))


def _linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_tables(spark, tables_dir)["wide"].where("status = 'linked'")


def link_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct results row with its partners in the other feeds; also writes the linked and the unlinked rows."""
    return linked_tables(spark, tables_dir)["links"].select(*linkage.LINK_COLUMNS)


def feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures on which two feeds disagree about the same match; counts per figure go to table `feed-conflict-summary`."""
    linked = _linked(spark, tables_dir)
    _written(linkage.conflict_summary(linked), "feed-conflict-summary")
    return linkage.feed_conflicts(linked)


def player_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per player, written as table `players`; ids that several players claim go to table `claimed-ids`."""
    linked = _linked(spark, tables_dir)
    _written(linkage.claimed_ids(linked), "claimed-ids")
    return _written(linkage.player_directory(linked_tables(spark, tables_dir)["links"], linked), "players")


def repair_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match table in which one feed's gaps are filled from the other, written as table `repaired-matches`;
    ambiguous matches go to table `ambiguous-matches`."""
    tables = linked_tables(spark, tables_dir)
    _written(tables["links"].where("status = 'ambiguous'").select(*linkage.LINK_COLUMNS), "ambiguous-matches")
    return _written(linkage.repair_matches(tables["wide"]), "repaired-matches")


# --- cohort reports ----------------------------------------------------------------------

def leaderboard_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, players ranked best first."""
    return cohorts.leaderboard_top(matches_table(spark, tables_dir))


def leaderboard_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, players ranked worst first."""
    return cohorts.leaderboard_bottom(matches_table(spark, tables_dir))


def extreme_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst player per cohort."""
    return cohorts.extreme_players(matches_table(spark, tables_dir))


def cohort_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the six comparison groups per cohort."""
    return cohorts.cohort_group_members(matches_table(spark, tables_dir))


def group_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric summaries per cohort group."""
    return cohorts.group_summaries(matches_table(spark, tables_dir))


def best_vs_worst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best against worst player per cohort."""
    return cohorts.best_vs_worst(matches_table(spark, tables_dir))


def best_vs_next9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best player against the next nine per cohort."""
    return cohorts.best_vs_next9(matches_table(spark, tables_dir))


def worst_vs_next9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst player against the next nine from the bottom per cohort."""
    return cohorts.worst_vs_next9(matches_table(spark, tables_dir))


def top10_vs_bottom10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten against bottom ten per cohort, height included."""
    return cohorts.top10_vs_bottom10(matches_table(spark, tables_dir))


def cohort_gap_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten mean win fraction, seniors against juniors."""
    return cohorts.cohort_gap_top(matches_table(spark, tables_dir))


def cohort_gap_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-ten mean win fraction, seniors against juniors."""
    return cohorts.cohort_gap_bottom(matches_table(spark, tables_dir))


def rank_vs_win_pct_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win fraction beside best rank in wins, best players first."""
    return cohorts.rank_vs_win_pct_top(matches_table(spark, tables_dir))


def rank_vs_win_pct_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win fraction beside best rank in losses, worst players first."""
    return cohorts.rank_vs_win_pct_bottom(matches_table(spark, tables_dir))


def rank_win_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of win fraction and best winning rank per cohort."""
    return cohorts.rank_win_correlation(matches_table(spark, tables_dir))


def player_best_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best rank per player in wins and in losses."""
    return cohorts.player_best_rank(matches_table(spark, tables_dir))


def cohort_stats_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten metric means, seniors minus juniors."""
    return cohorts.cohort_stats_top(matches_table(spark, tables_dir))


def cohort_stats_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom-ten metric means, seniors minus juniors."""
    return cohorts.cohort_stats_bottom(matches_table(spark, tables_dir))


def wins_by_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard players' wins per surface."""
    return cohorts.wins_by_surface(matches_table(spark, tables_dir))


def fewer_points_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches won with fewer points, per player."""
    return cohorts.fewer_points_wins(matches_table(spark, tables_dir))


def fewer_points_wins_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches won with fewer points, per cohort and player."""
    return cohorts.fewer_points_wins_by_cohort(matches_table(spark, tables_dir))


def fewer_points_vs_win_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard players' win fraction beside fewer-points wins."""
    return cohorts.fewer_points_vs_win_pct(matches_table(spark, tables_dir))


def fewer_points_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of matches won with fewer points, overall and per cohort."""
    return cohorts.fewer_points_rate(matches_table(spark, tables_dir))


def junior_vs_senior_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junior-against-senior results per season."""
    return cohorts.junior_vs_senior_meetings(matches_table(spark, tables_dir))


def player_matches(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """All matches of one player; without `name`, of the best senior on the leaderboard."""
    matches = matches_table(spark, tables_dir)
    if name is not None:
        return cohorts.player_matches(matches, name)
    board = cohorts.ranked_leaderboard(cohorts.leaderboard(cohorts.player_match_view(matches)), "top", 1)
    pick = board.filter(F.col("cohort") == "senior").select("player_name")
    return cohorts.player_matches(matches, pick)


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate metric quartiles per cohort."""
    return cohorts.approx_metric_quantiles(matches_table(spark, tables_dir))


def matches_columns() -> list[str]:
    """The 67 columns of the matches table, in order."""
    return list(schemas.MATCHES_COLUMNS)


# --- exploration and profiling -----------------------------------------------------------

def explore_clean_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory bio cleaning (33 columns, no upper case, no flags), written as table `explored-bio`."""
    return _written(explore.explore_clean_bio(read_raw_bio(spark, tables_dir)), "explored-bio")


def explore_clean_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploratory stats cleaning (57 text columns)."""
    return explore.explore_clean_stats(read_raw_stats(spark, tables_dir))


def bio_cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each exploratory bio cleaning rule."""
    return explore.bio_cleaning_funnel(read_raw_bio(spark, tables_dir))


def bio_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break points saved above faced, per side."""
    return explore.bio_rule_violations(read_raw_bio(spark, tables_dir))


def bio_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes of the numeric bio columns as text and as ints."""
    return explore.bio_min_max(read_raw_bio(spark, tables_dir))


def name_length_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest and longest player names in the explored bio rows."""
    return explore.name_length_extremes(read_raw_bio(spark, tables_dir))


def bio_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 20 distinct values of each profiled raw bio column."""
    return explore.bio_distinct_values(read_raw_bio(spark, tables_dir))


def bio_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of each profiled raw bio column."""
    return explore.bio_distinct_counts(read_raw_bio(spark, tables_dir))


def stats_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 10 distinct values of every raw stats column."""
    return explore.stats_distinct_values(read_raw_stats(spark, tables_dir))


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every raw bio column."""
    return explore.approx_distinct_profile(read_raw_bio(spark, tables_dir))


def bio_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, mode and stddev of the explored bio columns."""
    return explore.bio_numeric_profile(read_raw_bio(spark, tables_dir))


def stats_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and mode of the zero-filled explored stats columns."""
    return explore.stats_numeric_profile(read_raw_stats(spark, tables_dir))


def stats_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of the zero-filled explored stats columns."""
    return explore.stats_median_approx(read_raw_stats(spark, tables_dir))


def bio_flagged_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explored bio rows with upper-cased names and two flags, written as table `flagged-bio`."""
    return _written(explore.bio_flagged_copy(read_raw_bio(spark, tables_dir)), "flagged-bio")


def stats_flagged_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled int stats rows with a high-aces flag."""
    return explore.stats_flagged_copy(read_raw_stats(spark, tables_dir))


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows of every raw feed, and lines of the landed bio files."""
    return explore.raw_row_counts(read_raw_stats(spark, tables_dir), read_raw_scores(spark, tables_dir),
                                  read_raw_bio(spark, tables_dir), read_bio_lines(spark, tables_dir))


# --- landed bio lines --------------------------------------------------------------------

def ingest_bio_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bio lines parsed into the 49-column feed layout, written as table `landed-bio`.

    Lines that do not parse go to table `landed-bio-quarantine`.
    """
    _written(bio_lines_quarantine(spark, tables_dir), "landed-bio-quarantine")
    return _written(landed.parse_bio_lines(read_bio_lines(spark, tables_dir)), "landed-bio")


def bio_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bio lines that do not parse."""
    return landed.quarantine_bio_lines(read_bio_lines(spark, tables_dir))


def upsert_landed_bio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player-facts feed after the landed lines are brought in, written as table `bio-feed`.

    Landed rows without a full match key go to table `landed-bio-rejected`, lines that do not parse to quarantine.
    """
    rows = ingest_bio_lines(spark, tables_dir)
    _written(upsert.rejected_rows(rows), "landed-bio-rejected")
    return _written(upsert.upsert(read_raw_bio(spark, tables_dir), rows), "bio-feed")


# --- match histories ---------------------------------------------------------------------

def pre_event_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's record before the event of every match; unusable results go to table `rejected-results`."""
    scores = read_raw_scores(spark, tables_dir)
    _written(form.rejected_results(scores), "rejected-results")
    return form.pre_event_form(scores)


def close_match_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiebreaks, deciding sets and comebacks per cohort and player.

    The sets of every match go to table `match-sets`, unusable rows to table `rejected-scores`.
    """
    parsed = storage.cut_lineage(sets.parsed_scores(read_raw_bio(spark, tables_dir)))
    _written(sets.match_sets(parsed), "match-sets")
    _written(sets.rejected_scores(parsed), "rejected-scores")
    return sets.close_match_record(parsed)


def career_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and how young each player reached each milestone."""
    return players.career_milestones(read_raw_bio(spark, tables_dir))


# --- players over their careers ----------------------------------------------------------

def player_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings and wins of every two players who met."""
    return players.player_head_to_head(matches_table(spark, tables_dir))


def junior_signs_of_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which junior figures go along with winning later."""
    return players.junior_signs_of_success(matches_table(spark, tables_dir))


def development_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each figure changes from one year of age to the next."""
    return players.development_by_age(matches_table(spark, tables_dir))


def cohort_gap_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap between seniors and juniors per figure, with its interval."""
    return players.cohort_gap_intervals(matches_table(spark, tables_dir))


def senior_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each junior, the five seniors who play most alike."""
    return players.senior_lookalikes(matches_table(spark, tables_dir))


# --- export ------------------------------------------------------------------------------

def export_matches_csv(spark: SparkSession, tables_dir: str, target: str | None = None,
                       one_file: bool = True) -> DataFrame:
    """Write the matches table as CSV with a header and return the export read back, typed.

    `target` must not exist; without it a fresh folder under the table root is used.
    """
    path = target or storage.fresh_path(f"{storage.table_root(spark)}/rallypoint/export-matches")
    return build.project_matches(export.export_matches(matches_table(spark, tables_dir), path, one_file))


def cohort_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaderboard, group summary and comparison of the cohort analysis, as one long table."""
    return cohorts.analysis_report(matches_table(spark, tables_dir))


# --- ratings and prediction --------------------------------------------------------------

def player_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bradley-Terry strength per player and cohort."""
    return ratings.strength_ratings(matches_table(spark, tables_dir))


def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal Elo ratings, final rating per player and cohort."""
    return ratings.elo_ratings(matches_table(spark, tables_dir))


def match_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner probabilities for later seasons from a model trained on earlier ones."""
    return model.predict_outcomes(matches_table(spark, tables_dir))


def player_form_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, season and cohort: matches, wins and win fraction."""
    return cohorts.player_form_by_season(matches_table(spark, tables_dir))


def surface_cohort_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per surface, how often juniors beat seniors when they meet."""
    return cohorts.surface_cohort_win_rates(matches_table(spark, tables_dir))
