"""Column layouts of the three match feeds and of the tables built from them.

Every raw feed column is a nullable string exactly as it arrives from CSV text.
The lists below are the feed layouts in their published order; the cleaned and
merged layouts are derived from them by rule so that a change to a feed layout
is made in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Per-side statistics of the stats feed, in feed order (prefixed winner_ / loser_).
STATS_SIDE_FIELDS = [
    "slug", "serve_rating", "aces", "double_faults", "first_serves_in", "first_serves_total",
    "first_serve_points_won", "first_serve_points_total", "second_serve_points_won",
    "second_serve_points_total", "break_points_saved", "break_points_serve_total",
    "service_games_played", "return_rating", "first_serve_return_won", "first_serve_return_total",
    "second_serve_return_won", "second_serve_return_total", "break_points_converted",
    "break_points_return_total", "return_games_played", "service_points_won",
    "service_points_total", "return_points_won", "return_points_total", "total_points_won",
    "total_points_total",
]

# The stats feed: five match columns, then the 27 winner and 27 loser columns (59).
STATS_COLUMNS = (
    ["match_id", "tourney_slug", "match_stats_url_suffix", "match_time", "match_duration"]
    + [f"winner_{f}" for f in STATS_SIDE_FIELDS]
    + [f"loser_{f}" for f in STATS_SIDE_FIELDS]
)

# Stats columns that stay text after cleaning; all others become integers.
STATS_TEXT_COLUMNS = ["tourney_slug", "match_stats_url_suffix", "match_time", "winner_slug", "loser_slug"]

# The results feed (36 columns), in feed order.
SCORES_COLUMNS = [
    "tourney_year_id", "tourney_order", "tourney_name", "tourney_slug", "tourney_url_suffix",
    "start_date", "start_year", "start_month", "start_day", "end_date", "end_year", "end_month",
    "end_day", "currency", "prize_money", "match_index", "tourney_round_name", "round_order",
    "match_order", "winner_name", "winner_player_id", "winner_slug", "loser_name",
    "loser_player_id", "loser_slug", "winner_seed", "loser_seed", "match_score_tiebreaks",
    "winner_sets_won", "loser_sets_won", "winner_games_won", "loser_games_won",
    "winner_tiebreaks_won", "loser_tiebreaks_won", "match_id", "match_stats_url_suffix",
]

# Results columns the cleaning drops before anything else.
SCORES_DROPPED = [
    "start_date", "start_year", "start_month", "start_day", "end_date", "end_year", "end_month",
    "end_day", "currency", "prize_money", "winner_seed", "loser_seed", "match_id",
    "match_stats_url_suffix",
]

# Results columns cast to integers (besides the year key tourney_year_id).
SCORES_INT_COLUMNS = [
    "tourney_order", "round_order", "match_order", "winner_sets_won", "loser_sets_won",
    "winner_games_won", "loser_games_won", "winner_tiebreaks_won", "loser_tiebreaks_won",
]

SCORES_KEPT = [c for c in SCORES_COLUMNS if c not in SCORES_DROPPED]

# Per-side serve counts of the player-facts feed, in feed order (prefixed w_ / l_).
BIO_COUNT_FIELDS = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]

# The player-facts feed (49 columns), in its header order.
BIO_COLUMNS = (
    ["tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "match_num"]
    + [f"winner_{f}" for f in ["id", "seed", "entry", "name", "hand", "ht", "ioc", "age"]]
    + [f"loser_{f}" for f in ["id", "seed", "entry", "name", "hand", "ht", "ioc", "age"]]
    + ["score", "best_of", "round", "minutes"]
    + [f"w_{f}" for f in BIO_COUNT_FIELDS]
    + [f"l_{f}" for f in BIO_COUNT_FIELDS]
    + ["winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points"]
)

# Player-facts columns the cleaning drops.
BIO_DROPPED = [
    "draw_size", "tourney_level", "tourney_date", "match_num", "winner_id", "winner_entry",
    "winner_ioc", "loser_id", "loser_entry", "loser_ioc", "winner_seed", "loser_seed",
    "winner_rank_points", "loser_rank_points",
]

# Numeric player-facts columns (26), in feed order.
BIO_NUMERIC_COLUMNS = (
    ["winner_ht", "loser_ht", "winner_age", "loser_age", "best_of", "minutes"]
    + [f"w_{f}" for f in BIO_COUNT_FIELDS]
    + [f"l_{f}" for f in BIO_COUNT_FIELDS]
    + ["winner_rank", "loser_rank"]
)

# Layout of the cleaned player-facts table (37 columns).
CLEAN_BIO_COLUMNS = (
    ["winner_hand", "loser_hand", "score", "round", "tourney_id", "winner_ht", "loser_ht",
     "winner_age", "loser_age", "best_of", "minutes"]
    + [f"w_{f}" for f in BIO_COUNT_FIELDS]
    + [f"l_{f}" for f in BIO_COUNT_FIELDS]
    + ["winner_rank", "loser_rank", "tourney_name", "surface", "winner_name", "loser_name",
       "winner_more_aces", "loser_more_doublefault"]
)
CLEAN_BIO_TEXT = ["winner_hand", "loser_hand", "score", "round", "tourney_name", "surface",
                  "winner_name", "loser_name"]

# Columns dropped by the exploratory bio cleaning: the event columns and the unused ones.
EXPLORE_BIO_DROPPED = ["tourney_id", "tourney_name"] + BIO_DROPPED
EXPLORE_BIO_COLUMNS = [c for c in BIO_COLUMNS if c not in EXPLORE_BIO_DROPPED]
EXPLORE_BIO_INT = [c for c in EXPLORE_BIO_COLUMNS if c in BIO_NUMERIC_COLUMNS]

# Raw bio columns shown by the distinct-value profiles (44): all but the ids, date and match number.
BIO_PROFILE_COLUMNS = [c for c in BIO_COLUMNS
                       if c not in ("tourney_id", "tourney_date", "match_num", "winner_id", "loser_id")]

# Exploratory stats cleaning drops these two text columns before the NULL-row drop.
EXPLORE_STATS_DROPPED = ["match_stats_url_suffix", "match_time"]
EXPLORE_STATS_COLUMNS = [c for c in STATS_COLUMNS if c not in EXPLORE_STATS_DROPPED]

# Stats columns left out of the finished matches table.
_MATCHES_DROPPED_SIDE = ["slug", "serve_rating", "first_serves_in", "first_serves_total",
                         "return_rating", "total_points_total"]
MATCHES_STATS_COLUMNS = [
    c for c in STATS_COLUMNS
    if c not in ("match_stats_url_suffix", "match_time", "match_duration")
    and not any(c == f"{s}_{f}" for s in ("winner", "loser") for f in _MATCHES_DROPPED_SIDE)
]
MATCHES_SCORES_COLUMNS = ["winner_name_2", "loser_name_2", "winner_games_won_2", "loser_games_won_2",
                          "winner_tiebreaks_won_2", "loser_tiebreaks_won_2"]
MATCHES_BIO_COLUMNS = ["winner_ht_3", "loser_ht_3", "winner_age_3", "loser_age_3", "winner_rank_3",
                       "loser_rank_3", "surface_3", "winner_more_aces_3", "loser_more_doublefault_3"]

# The eight serve and return percentages: (name, won column, total column) per side.
PERCENT_FIELDS = [
    ("first_serve_return_won_percentage", "first_serve_return_won", "first_serve_return_total"),
    ("second_serve_return_won_percentage", "second_serve_return_won", "second_serve_return_total"),
    ("service_points_won_percentage", "service_points_won", "service_points_total"),
    ("return_points_won_percentage", "return_points_won", "return_points_total"),
]
PERCENT_COLUMNS = [f"{s}_{name}" for s in ("winner", "loser") for name, _, _ in PERCENT_FIELDS]

MATCHES_COLUMNS = MATCHES_STATS_COLUMNS + MATCHES_SCORES_COLUMNS + MATCHES_BIO_COLUMNS + PERCENT_COLUMNS

# The percentage that the finishing step range-filters.
RANGE_FILTERED_PERCENT = "loser_second_serve_return_won_percentage"

# Columns reports read from matches (the returned projection of the matches table).
MATCHES_REPORT_COLUMNS = (
    ["match_id", "tourney_slug"]
    + [f"{s}_{f}" for s in ("winner", "loser") for f in [
        "aces", "double_faults", "first_serve_return_won", "first_serve_return_total",
        "second_serve_return_won", "second_serve_return_total", "service_points_won",
        "service_points_total", "return_points_won", "return_points_total", "total_points_won"]]
    + ["winner_name_2", "loser_name_2", "winner_age_3", "loser_age_3", "winner_rank_3",
       "loser_rank_3", "surface_3"]
    + PERCENT_COLUMNS
)

# Serve and return metrics compared between player groups (side prefix dropped), and the
# source column of each for a side S.
GROUP_METRICS = [
    "aces", "double_faults", "first_serve_return_won_percentage",
    "second_serve_return_won_percentage", "service_points_won_percentage",
    "return_points_won_percentage", "break_points_saved", "break_points_converted", "tiebreaks_won",
]
GROUP_METRICS_WITH_HEIGHT = GROUP_METRICS + ["ht"]


def metric_column(side: str, metric: str) -> str:
    """Name of the matches column holding `metric` for side 'winner' or 'loser'."""
    if metric == "tiebreaks_won":
        return f"{side}_tiebreaks_won_2"
    if metric == "ht":
        return f"{side}_ht_3"
    return f"{side}_{metric}"


def string_schema(columns: list[str]) -> T.StructType:
    """An all-string schema, the declared layout of a raw CSV feed."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


STATS_SCHEMA = string_schema(STATS_COLUMNS)
SCORES_SCHEMA = string_schema(SCORES_COLUMNS)
BIO_SCHEMA = string_schema(BIO_COLUMNS)
