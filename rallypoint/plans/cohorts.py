"""Junior-versus-senior cohort analysis over the `matches` table.

The analysis compares players aged 18 or less at a match (juniors) with older ones
(seniors). Its central structure is the *player-match view*: every match becomes two rows,
one for the winner and one for the loser, each carrying the player's cohort at that match,
whether the row is a win, the player's rank, the surface, both point totals and the side's
serve and return metrics. Junior/senior and winner/loser then become grouping keys, so one
aggregation yields both leaderboards and one small membership table yields all twelve group
summaries.

Ranking ties are broken by player name in code-point order, so every position is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallypoint import schemas, storage
from rallypoint.functions import pct_diff_half_left, pct_diff_half_right, pct_diff_symmetric, safe_ratio
from rallypoint.operators.ranking import positions

JUNIOR_MAX_AGE = 18
TOP_K = 10

# Comparison groups: name -> (leaderboard end, first position, last position).
GROUPS = {
    "best": ("top", 1, 1),
    "next9_top": ("top", 2, TOP_K),
    "top10": ("top", 1, TOP_K),
    "worst": ("bottom", 1, 1),
    "next9_bottom": ("bottom", 2, TOP_K),
    "bottom10": ("bottom", 1, TOP_K),
}
# Groups summarised with height as an extra metric.
HEIGHT_GROUPS = ("top10", "bottom10")


def cohort_of(age_col: str, cutoff: int = JUNIOR_MAX_AGE):
    """'junior' when the (integer) age is at most `cutoff`, 'senior' above it, NULL without an age."""
    age = F.col(age_col)
    return F.when(age <= cutoff, F.lit("junior")).when(age > cutoff, F.lit("senior"))


def player_match_view(matches: DataFrame, cutoff: int = JUNIOR_MAX_AGE) -> DataFrame:
    """Two rows per match, one per player.

    Columns: `match_id, cohort, player_name, won, rank, surface, points, opponent_points`
    and the ten group metrics (`aces` ... `ht`) of the player's side.
    """
    def side(s: str, o: str, won: bool):
        fields = [
            F.col("match_id").alias("match_id"),
            cohort_of(f"{s}_age_3", cutoff).alias("cohort"),
            F.col(f"{s}_name_2").alias("player_name"),
            F.lit(won).alias("won"),
            F.col(f"{s}_rank_3").alias("rank"),
            F.col("surface_3").alias("surface"),
            F.col(f"{s}_total_points_won").alias("points"),
            F.col(f"{o}_total_points_won").alias("opponent_points"),
        ]
        fields += [F.col(schemas.metric_column(s, m)).cast("double").alias(m)
                   for m in schemas.GROUP_METRICS_WITH_HEIGHT]
        return F.struct(*fields)

    return matches.select(F.inline(F.array(side("winner", "loser", True), side("loser", "winner", False))))


def win_loss_counts(view: DataFrame) -> DataFrame:
    """Wins and losses per cohort and player (all players): `cohort, player_name, wins, losses`."""
    return (view.filter(F.col("cohort").isNotNull())
            .groupBy("cohort", "player_name")
            .agg(F.count_if(F.col("won")).alias("wins"), F.count_if(~F.col("won")).alias("losses")))


def leaderboard(view: DataFrame) -> DataFrame:
    """Players with at least one win and one loss in a cohort, with their win fraction.

    Columns: `cohort, player_name, wins, losses, win_percentage` (unranked).
    """
    return with_win_fraction(win_loss_counts(view))


def with_win_fraction(counts: DataFrame) -> DataFrame:
    """`counts` (cohort, player_name, wins, losses) of players with a win and a loss, with `win_percentage`."""
    both = counts.filter((F.col("wins") > 0) & (F.col("losses") > 0))
    return both.withColumn("win_percentage", safe_ratio("wins", F.col("wins") + F.col("losses")))


def _order(end: str):
    pct = F.col("win_percentage")
    return [pct.desc() if end == "top" else pct.asc(), F.col("player_name").asc()]


def ranked_leaderboard(board: DataFrame, end: str = "top", limit: int | None = None) -> DataFrame:
    """Number each cohort's players from 1, best first (`end='top'`) or worst first.

    With `limit`, only positions up to it are kept: a window with a group limit, which keeps
    at most `limit` rows per cohort in each task before the shuffle. The full ranking uses
    `operators.ranking.positions`, which never sorts a whole cohort in one task.
    Columns: `cohort, position, player_name, wins, losses, win_percentage`.
    """
    if limit is not None:
        w = Window.partitionBy("cohort").orderBy(*_order(end))
        ranked = board.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= limit)
    else:
        ranked = positions(board, ["cohort"], _order(end))
    return ranked.select("cohort", "position", "player_name", "wins", "losses", "win_percentage")


def leaderboard_top(matches: DataFrame) -> DataFrame:
    """Per cohort, every leaderboard player ranked best first."""
    return ranked_leaderboard(leaderboard(player_match_view(matches)), "top")


def leaderboard_bottom(matches: DataFrame) -> DataFrame:
    """Per cohort, every leaderboard player ranked worst first."""
    return ranked_leaderboard(leaderboard(player_match_view(matches)), "bottom")


def extreme_players(matches: DataFrame) -> DataFrame:
    """Best and worst player per cohort: `cohort, end, player_name, win_percentage`."""
    board = leaderboard(player_match_view(matches))
    best = ranked_leaderboard(board, "top", 1).select("cohort", F.lit("best").alias("end"),
                                                      "player_name", "win_percentage")
    worst = ranked_leaderboard(board, "bottom", 1).select("cohort", F.lit("worst").alias("end"),
                                                          "player_name", "win_percentage")
    return best.unionByName(worst)


def group_members(board: DataFrame) -> DataFrame:
    """Membership of the six comparison groups per cohort: `cohort, group_name, player_name`.

    At most `TOP_K` players per cohort and end are taken from the leaderboard, so the table
    has at most 2 x 6 x `TOP_K` rows whatever the data size.
    """
    parts = []
    for end in ("top", "bottom"):
        ranked = ranked_leaderboard(board, end, TOP_K)
        pos = F.col("position")
        names = F.array(*[F.when(pos.between(lo, hi), F.lit(group))
                          for group, (g_end, lo, hi) in GROUPS.items() if g_end == end])
        parts.append(ranked.select("cohort", F.explode(F.filter(names, lambda g: g.isNotNull())).alias("group_name"),
                                   "player_name"))
    return parts[0].unionByName(parts[1])


def cohort_group_members(matches: DataFrame) -> DataFrame:
    """Membership of the six comparison groups of each cohort."""
    return group_members(leaderboard(player_match_view(matches)))


def group_summaries_from(view: DataFrame, members: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each metric per cohort group.

    Top groups use the rows their members won, bottom groups the rows they lost. The
    membership table is bounded (see `group_members`), so it is broadcast and the large
    view is never shuffled for the join; the grouped statistics aggregate partially.
    """
    mem = members.withColumn(
        "won", F.col("group_name").isin([g for g, (e, _, _) in GROUPS.items() if e == "top"]))
    rows = view.join(F.broadcast(mem), ["cohort", "player_name", "won"], "inner")
    metrics = schemas.GROUP_METRICS_WITH_HEIGHT
    long = rows.select("cohort", "group_name", *metrics).unpivot(
        ["cohort", "group_name"], metrics, "metric", "value")
    long = long.filter((F.col("metric") != "ht") | F.col("group_name").isin(list(HEIGHT_GROUPS)))
    # Metrics are counts or two-decimal percentages, so their sums and sums of squares are
    # exact as decimals; mean and sample stddev computed once from them do not depend on how
    # rows are split over tasks.
    v = F.col("value").cast("decimal(18,2)")
    sums = (long.groupBy("cohort", "group_name", "metric")
            .agg(F.count("value").alias("n"), F.sum(v).cast("double").alias("_s1"),
                 F.sum(v * v).cast("double").alias("_s2"), F.min("value").alias("min"),
                 F.max("value").alias("max")))
    n = F.col("n").cast("double")
    var = (F.col("_s2") - (F.col("_s1") * F.col("_s1")) / n) / (n - F.lit(1.0))
    stddev = F.when(F.col("n") > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    return sums.select("cohort", "group_name", "metric", "n", (F.col("_s1") / n).alias("mean"),
                       stddev.alias("stddev"), "min", "max")


def group_summaries(matches: DataFrame) -> DataFrame:
    """Summaries of the serve and return metrics for each cohort group."""
    view = player_match_view(matches)
    return group_summaries_from(view, group_members(leaderboard(view)))


_FORMULAS = {"half_left": pct_diff_half_left, "half_right": pct_diff_half_right,
             "symmetric": pct_diff_symmetric}


def compare_groups(summaries: DataFrame, a: str, b: str, as_written: str, with_height: bool) -> DataFrame:
    """Per cohort and metric, group `a`'s mean against group `b`'s.

    Columns: `cohort, metric, a_mean, b_mean, pct_diff, pct_diff_as_written`; `pct_diff` is
    the midpoint form and `pct_diff_as_written` the one-sided form of earlier reports.
    """
    metrics = schemas.GROUP_METRICS_WITH_HEIGHT if with_height else schemas.GROUP_METRICS
    sa = summaries.filter((F.col("group_name") == a) & F.col("metric").isin(metrics)).select(
        "cohort", "metric", F.col("mean").alias("a_mean"))
    sb = summaries.filter((F.col("group_name") == b) & F.col("metric").isin(metrics)).select(
        "cohort", "metric", F.col("mean").alias("b_mean"))
    both = sa.join(sb, ["cohort", "metric"], "inner")
    return both.select("cohort", "metric", "a_mean", "b_mean",
                       pct_diff_symmetric("a_mean", "b_mean").alias("pct_diff"),
                       _FORMULAS[as_written]("a_mean", "b_mean").alias("pct_diff_as_written"))


def best_vs_worst(matches: DataFrame) -> DataFrame:
    """Best against worst player per cohort, nine metrics."""
    return compare_groups(group_summaries(matches), "best", "worst", "symmetric", False)


def best_vs_next9(matches: DataFrame) -> DataFrame:
    """Best player against the next nine per cohort, nine metrics."""
    return compare_groups(group_summaries(matches), "best", "next9_top", "half_left", False)


def worst_vs_next9(matches: DataFrame) -> DataFrame:
    """Worst player against the next nine from the bottom per cohort, nine metrics."""
    return compare_groups(group_summaries(matches), "worst", "next9_bottom", "half_left", False)


def top10_vs_bottom10(matches: DataFrame) -> DataFrame:
    """Top ten against bottom ten per cohort, ten metrics including height."""
    return compare_groups(group_summaries(matches), "top10", "bottom10", "half_right", True)


def cohort_gap(board: DataFrame, end: str) -> DataFrame:
    """Mean win fraction of the ten best (or worst) seniors and juniors, and their difference."""
    ranked = ranked_leaderboard(board, end, TOP_K)
    pct = F.col("win_percentage")
    row = ranked.agg(F.avg(F.when(F.col("cohort") == "senior", pct)).alias("senior_mean"),
                     F.avg(F.when(F.col("cohort") == "junior", pct)).alias("junior_mean"))
    return row.withColumn("difference", F.col("senior_mean") - F.col("junior_mean"))


def cohort_gap_top(matches: DataFrame) -> DataFrame:
    """Top-ten mean win fraction, seniors against juniors."""
    return cohort_gap(leaderboard(player_match_view(matches)), "top")


def cohort_gap_bottom(matches: DataFrame) -> DataFrame:
    """Bottom-ten mean win fraction, seniors against juniors."""
    return cohort_gap(leaderboard(player_match_view(matches)), "bottom")


def best_rank_by_cohort(view: DataFrame, won: bool) -> DataFrame:
    """Smallest rank per cohort and player over their wins (or losses): `cohort, player_name, best_rank`."""
    return (view.filter(F.col("won") == F.lit(won)).groupBy("cohort", "player_name")
            .agg(F.min("rank").alias("best_rank")))


def rank_vs_win_pct(matches: DataFrame, end: str) -> DataFrame:
    """Leaderboard rows beside the best rank held in won (top) or lost (bottom) matches."""
    view = player_match_view(matches)
    board = ranked_leaderboard(leaderboard(view), end)
    won = end == "top"
    name = "winners_highest_rank" if won else "losers_highest_rank"
    ranks = best_rank_by_cohort(view, won).withColumnRenamed("best_rank", name)
    return board.join(ranks, ["cohort", "player_name"], "inner").select(
        "cohort", "position", "player_name", "win_percentage", name)


def rank_vs_win_pct_top(matches: DataFrame) -> DataFrame:
    """Per cohort, win fraction beside the best rank in won matches, best players first."""
    return rank_vs_win_pct(matches, "top")


def rank_vs_win_pct_bottom(matches: DataFrame) -> DataFrame:
    """Per cohort, win fraction beside the best rank in lost matches, worst players first."""
    return rank_vs_win_pct(matches, "bottom")


def rank_win_correlation(matches: DataFrame) -> DataFrame:
    """Pearson correlation of win fraction and best winning rank across each cohort's players.

    NULL with fewer than two players or when either value is constant.
    """
    view = player_match_view(matches)
    ranks = best_rank_by_cohort(view, True).withColumnRenamed("best_rank", "winners_highest_rank")
    rows = leaderboard(view).join(ranks, ["cohort", "player_name"])
    x, y = F.col("win_percentage"), F.col("winners_highest_rank").cast("double")
    agg = rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("players"), F.corr(x, y).alias("_r"),
        F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    ok = (F.col("players") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select("cohort", "players", F.when(ok, F.col("_r")).alias("correlation"))


def player_best_rank(matches: DataFrame) -> DataFrame:
    """Best rank per player in won and in lost matches, over all ages: `side, player_name, best_rank`."""
    w = matches.groupBy(F.col("winner_name_2").alias("player_name")).agg(
        F.min("winner_rank_3").alias("best_rank")).select(F.lit("winner").alias("side"), "player_name", "best_rank")
    lo = matches.groupBy(F.col("loser_name_2").alias("player_name")).agg(
        F.min("loser_rank_3").alias("best_rank")).select(F.lit("loser").alias("side"), "player_name", "best_rank")
    return w.unionByName(lo)


def cohort_stats(summaries: DataFrame, group: str) -> DataFrame:
    """Per metric (height included), the senior group mean minus the junior group mean.

    Every one of the ten metrics gets a row; a missing group gives NULL means.
    """
    spark = summaries.sparkSession
    metrics = spark.createDataFrame([(m,) for m in schemas.GROUP_METRICS_WITH_HEIGHT], "metric string")
    g = summaries.filter(F.col("group_name") == group)
    means = g.groupBy("metric").agg(
        F.max(F.when(F.col("cohort") == "senior", F.col("mean"))).alias("senior_mean"),
        F.max(F.when(F.col("cohort") == "junior", F.col("mean"))).alias("junior_mean"))
    return (metrics.join(F.broadcast(means), "metric", "left")
            .withColumn("difference", F.col("senior_mean") - F.col("junior_mean")))


def cohort_stats_top(matches: DataFrame) -> DataFrame:
    """Top-ten seniors' metric means minus top-ten juniors'."""
    return cohort_stats(group_summaries(matches), "top10")


def cohort_stats_bottom(matches: DataFrame) -> DataFrame:
    """Bottom-ten seniors' metric means minus bottom-ten juniors'."""
    return cohort_stats(group_summaries(matches), "bottom10")


def wins_by_surface(matches: DataFrame) -> DataFrame:
    """Per cohort, leaderboard players' wins per surface beside their overall win fraction."""
    view = player_match_view(matches)
    board = leaderboard(view).select("cohort", "player_name", "win_percentage")
    wins = (view.filter(F.col("won") & F.col("cohort").isNotNull())
            .groupBy("cohort", "player_name", "surface").agg(F.count(F.lit(1)).alias("wins_on_surface")))
    return wins.join(board, ["cohort", "player_name"], "inner").select(
        "cohort", "player_name", "surface", "wins_on_surface", "win_percentage")


def _fewer_points(matches: DataFrame):
    return F.col("winner_total_points_won") < F.col("loser_total_points_won")


def fewer_points_wins(matches: DataFrame) -> DataFrame:
    """Per player, matches won with fewer total points than the opponent, over all ages."""
    return (matches.filter(_fewer_points(matches))
            .groupBy(F.col("winner_name_2").alias("player_name"))
            .agg(F.count(F.lit(1)).alias("matches_won_with_less_points")))


def fewer_points_wins_by_cohort(matches: DataFrame) -> DataFrame:
    """Per winner cohort and player, matches won with fewer total points."""
    return (matches.filter(_fewer_points(matches))
            .select(cohort_of("winner_age_3").alias("cohort"), F.col("winner_name_2").alias("player_name"))
            .filter(F.col("cohort").isNotNull())
            .groupBy("cohort", "player_name").agg(F.count(F.lit(1)).alias("matches_won_with_less_points")))


def fewer_points_vs_win_pct(matches: DataFrame) -> DataFrame:
    """Leaderboard players' position and win fraction beside their fewer-points wins."""
    board = leaderboard_top(matches)
    return board.join(fewer_points_wins_by_cohort(matches), ["cohort", "player_name"], "inner").select(
        "cohort", "position", "player_name", "win_percentage", "matches_won_with_less_points")


def fewer_points_rate(matches: DataFrame) -> DataFrame:
    """Share of matches won with fewer points: overall and by the winner's cohort (three rows)."""
    cohort = cohort_of("winner_age_3")
    fewer = _fewer_points(matches)
    one = matches.agg(
        F.count(F.lit(1)).alias("all__m"), F.count_if(fewer).alias("all__f"),
        F.count_if(cohort == "junior").alias("junior__m"), F.count_if(fewer & (cohort == "junior")).alias("junior__f"),
        F.count_if(cohort == "senior").alias("senior__m"), F.count_if(fewer & (cohort == "senior")).alias("senior__f"))
    items = [F.struct(F.lit(c).alias("cohort"), F.col(f"{c}__m").alias("matches"),
                      F.col(f"{c}__f").alias("fewer_points_matches"),
                      safe_ratio(f"{c}__f", f"{c}__m").alias("rate"))
             for c in ("junior", "senior", "all")]
    return one.select(F.inline(F.array(*items)))


def junior_vs_senior_meetings(matches: DataFrame) -> DataFrame:
    """Per season, juniors' wins and seniors' wins in junior-against-senior matches."""
    wc, lc = cohort_of("winner_age_3"), cohort_of("loser_age_3")
    junior_won = (wc == "junior") & (lc == "senior")
    senior_won = (wc == "senior") & (lc == "junior")
    out = (matches.filter(junior_won | senior_won)
           .groupBy(F.col("match_id").alias("season"))
           .agg(F.count_if(junior_won).alias("junior_wins"), F.count_if(senior_won).alias("senior_wins")))
    out = out.withColumn("meetings", F.col("junior_wins") + F.col("senior_wins"))
    return out.withColumn("junior_win_rate", safe_ratio("junior_wins", "meetings"))


def player_matches(matches: DataFrame, name) -> DataFrame:
    """Every matches row of one player, as winner or loser, with `role`.

    `name` is a player name (upper-cased here, not trimmed) or a one-row DataFrame with a
    `player_name` column, for a name chosen by another query.
    """
    cols = schemas.MATCHES_REPORT_COLUMNS
    if isinstance(name, DataFrame):
        pick = F.broadcast(name.select(F.upper(F.col("player_name")).alias("_pick")).limit(1))
        w = matches.join(pick, matches["winner_name_2"] == F.col("_pick"), "left_semi")
        lo = matches.join(pick, matches["loser_name_2"] == F.col("_pick"), "left_semi")
    else:
        w = matches.filter(F.col("winner_name_2") == F.upper(F.lit(name)))
        lo = matches.filter(F.col("loser_name_2") == F.upper(F.lit(name)))
    return (w.select(F.lit("winner").alias("role"), *cols)
            .unionByName(lo.select(F.lit("loser").alias("role"), *cols)))


def approx_metric_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each metric per cohort over every player appearance.

    Greenwald-Khanna summaries (`percentile_approx`) merge partially per task, so no group
    is gathered in one place; `accuracy=10000` bounds the rank error by n/10000.
    """
    view = player_match_view(matches).filter(F.col("cohort").isNotNull())
    metrics = schemas.GROUP_METRICS_WITH_HEIGHT
    long = view.select("cohort", *metrics).unpivot(["cohort"], metrics, "metric", "value")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = long.groupBy("cohort", "metric").agg(F.count("value").alias("n"), q.alias("_q"))
    return out.select("cohort", "metric", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def analysis_report(matches: DataFrame) -> DataFrame:
    """The whole junior-versus-senior analysis as one long table, computed by one job.

    Columns: `report, cohort, group_name, player_name, metric, value`. Leaderboards give one
    row per player and measure (position, wins, losses, win_percentage); group summaries one
    row per group, metric and statistic (`metric:stat`); comparisons, cohort gaps and metric
    differences one row per measure; rank, surface and fewer-points sections one row per player and
    measure, with the surface as `group_name`. All branches derive from the same player-match view;
    the per-player leaderboard and the group summaries are written once (`cut_lineage`), so
    the many branches of the final union read those small tables instead of each re-reading
    and re-aggregating the matches.
    """
    view = player_match_view(matches)
    board = storage.cut_lineage(leaderboard(view))
    members = group_members(board)
    summaries = storage.cut_lineage(group_summaries_from(view, members))
    null_s = F.lit(None).cast("string")

    def measures(df: DataFrame, report: str, cohort, group, player, names: list[str], prefix=None) -> DataFrame:
        items = [F.struct((F.lit(m) if prefix is None else F.concat_ws(":", prefix, F.lit(m))).alias("metric"),
                          F.col(m).cast("double").alias("value")) for m in names]
        return df.select(F.lit(report).alias("report"), cohort.alias("cohort"), group.alias("group_name"),
                         player.alias("player_name"), F.inline(F.array(*items)))

    parts = []
    for end in ("top", "bottom"):
        parts.append(measures(ranked_leaderboard(board, end), f"leaderboard_{end}", F.col("cohort"), null_s,
                              F.col("player_name"), ["position", "wins", "losses", "win_percentage"]))
    parts.append(members.select(F.lit("group_members").alias("report"), "cohort", "group_name", "player_name",
                                null_s.alias("metric"), F.lit(None).cast("double").alias("value")))
    parts.append(measures(summaries, "group_summaries", F.col("cohort"), F.col("group_name"), null_s,
                          ["n", "mean", "stddev", "min", "max"], F.col("metric")))
    for name, (a, b, form, height) in {
        "best_vs_worst": ("best", "worst", "symmetric", False),
        "best_vs_next9": ("best", "next9_top", "half_left", False),
        "worst_vs_next9": ("worst", "next9_bottom", "half_left", False),
        "top10_vs_bottom10": ("top10", "bottom10", "half_right", True),
    }.items():
        parts.append(measures(compare_groups(summaries, a, b, form, height), name, F.col("cohort"),
                              F.lit(f"{a}|{b}"), null_s, ["a_mean", "b_mean", "pct_diff", "pct_diff_as_written"],
                              F.col("metric")))
    for end in ("top", "bottom"):
        parts.append(measures(cohort_gap(board, end), f"cohort_gap_{end}", null_s, null_s, null_s,
                              ["senior_mean", "junior_mean", "difference"]))
    for group in ("top10", "bottom10"):
        parts.append(measures(cohort_stats(summaries, group), f"cohort_stats_{group}", null_s, F.lit(group), null_s,
                              ["senior_mean", "junior_mean", "difference"], F.col("metric")))
    # The per-player sections join the written leaderboard with small per-player counts.
    player, keys = F.col("player_name"), ["cohort", "player_name"]
    for won, name in ((True, "rank_vs_win_pct_top"), (False, "rank_vs_win_pct_bottom")):
        parts.append(measures(board.join(best_rank_by_cohort(view, won), keys), name, F.col("cohort"), null_s, player,
                              ["win_percentage", "best_rank"]))
    parts.append(measures(wins_by_surface(matches), "wins_by_surface", F.col("cohort"), F.col("surface"), player,
                          ["wins_on_surface", "win_percentage"]))
    fewer = fewer_points_wins_by_cohort(matches)
    parts.append(measures(fewer, "fewer_points_wins_by_cohort", F.col("cohort"), null_s, player, ["matches_won_with_less_points"]))
    parts.append(measures(fewer_points_wins(matches), "fewer_points_wins", null_s, null_s, player, ["matches_won_with_less_points"]))
    parts.append(measures(board.join(fewer, keys), "fewer_points_vs_win_pct", F.col("cohort"), null_s, player,
                          ["win_percentage", "matches_won_with_less_points"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def player_form_by_season(matches: DataFrame) -> DataFrame:
    """Per player, season and age cohort: matches, wins and win fraction.

    Follows a player from junior to senior seasons. Columns:
    `player_name, season, cohort, matches, wins, win_percentage`.
    """
    view = player_match_view(matches).filter(F.col("cohort").isNotNull())
    out = (view.groupBy("player_name", F.col("match_id").alias("season"), "cohort")
           .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("won")).alias("wins")))
    return out.withColumn("win_percentage", safe_ratio("wins", "matches"))


def surface_cohort_win_rates(matches: DataFrame) -> DataFrame:
    """Per surface, junior-against-senior matches and the share the junior won.

    Columns: `surface, meetings, junior_wins, junior_win_rate`.
    """
    wc, lc = cohort_of("winner_age_3"), cohort_of("loser_age_3")
    junior_won = (wc == "junior") & (lc == "senior")
    senior_won = (wc == "senior") & (lc == "junior")
    out = (matches.filter(junior_won | senior_won).groupBy(F.col("surface_3").alias("surface"))
           .agg(F.count(F.lit(1)).alias("meetings"), F.count_if(junior_won).alias("junior_wins")))
    return out.withColumn("junior_win_rate", safe_ratio("junior_wins", "meetings"))
