"""Reference SQL (DuckDB dialect) for the matches build and its audits.

Each constant is one query over views named after the raw feed tables (`match_stats`,
`match_scores`, `match_bio`, `bio_lines`). The test suite runs them in DuckDB and compares
the results with the Spark plans, which catches a misreading of a cleaning rule in either.
The text is assembled from the feed layouts in `rallypoint.schemas`, so it follows them.
"""

from __future__ import annotations

from rallypoint import schemas

_INT_RE = r"'^\s*([+-]?\d+)(\.\d*)?\s*$'"


def _int(expr: str) -> str:
    """Lenient text-to-int: sign, digits, optional decimals truncated; anything else NULL."""
    return f"TRY_CAST(regexp_extract({expr}, {_INT_RE}, 1) AS INTEGER)"


def _upper(expr: str) -> str:
    # Full Unicode upper case as Spark does it: sharp s becomes SS.
    return f"upper(replace({expr}, 'ß', 'SS'))"


def _year(expr: str) -> str:
    return f"split_part({expr}, '-', 1)"


def _q(c: str) -> str:
    return f'"{c}"'


def _not_null(cols: list[str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " AND ".join(f"{p}{_q(c)} IS NOT NULL" for c in cols)


_STATS_EXPRS = []
for _c in schemas.STATS_COLUMNS:
    if _c == "match_id":
        _STATS_EXPRS.append(f"{_int(_year(_upper(_q(_c))))} AS {_q(_c)}")
    elif _c in schemas.STATS_TEXT_COLUMNS:
        _STATS_EXPRS.append(f"{_upper(_q(_c))} AS {_q(_c)}")
    else:
        _STATS_EXPRS.append(f"{_int(_upper(_q(_c)))} AS {_q(_c)}")

_SCORES_EXPRS = []
for _c in schemas.SCORES_KEPT:
    if _c == "tourney_year_id":
        _SCORES_EXPRS.append(f"{_int(_year(_upper(_q(_c))))} AS {_q(_c)}")
    elif _c in schemas.SCORES_INT_COLUMNS:
        _SCORES_EXPRS.append(f"{_int(_upper(_q(_c)))} AS {_q(_c)}")
    else:
        _SCORES_EXPRS.append(f"{_upper(_q(_c))} AS {_q(_c)}")

_BIO_KEPT = [c for c in schemas.BIO_COLUMNS if c not in schemas.BIO_DROPPED]
_BIO_EXPRS = {}
for _c in _BIO_KEPT:
    if _c == "tourney_id":
        _BIO_EXPRS[_c] = _int(_year(_q(_c)))
    elif _c in ("tourney_name", "surface", "winner_name", "loser_name"):
        _BIO_EXPRS[_c] = _upper(_q(_c))
    elif _c in schemas.CLEAN_BIO_TEXT:
        _BIO_EXPRS[_c] = _q(_c)
    else:
        _BIO_EXPRS[_c] = _int(_q(_c))
_BIO_EXPRS["winner_more_aces"] = f"CASE WHEN {_BIO_EXPRS['w_ace']} > {_BIO_EXPRS['l_ace']} THEN 1 ELSE 0 END"
_BIO_EXPRS["loser_more_doublefault"] = f"CASE WHEN {_BIO_EXPRS['l_df']} > {_BIO_EXPRS['w_df']} THEN 1 ELSE 0 END"

_PCTS = [
    f"round(CAST({_q(s + '_' + won)} AS DOUBLE) / NULLIF(CAST({_q(s + '_' + total)} AS DOUBLE), 0) * 100, 2)"
    f" AS {_q(s + '_' + name)}"
    for s in ("winner", "loser") for name, won, total in schemas.PERCENT_FIELDS
]
_KEPT_MATCH_COLS = schemas.MATCHES_STATS_COLUMNS + schemas.MATCHES_SCORES_COLUMNS + schemas.MATCHES_BIO_COLUMNS
_RANGE = _q(schemas.RANGE_FILTERED_PERCENT)

# The CTE chain from raw feeds to matches; every build query starts with it.
BUILD_CTES = f"""
stats_clean AS (
  SELECT {', '.join(_STATS_EXPRS)}
  FROM match_stats WHERE {_not_null(schemas.STATS_COLUMNS)}),
scores_kept AS (SELECT {', '.join(_q(c) for c in schemas.SCORES_KEPT)} FROM match_scores),
scores_complete AS (SELECT * FROM scores_kept WHERE {_not_null(schemas.SCORES_KEPT)}),
scores_clean AS (SELECT {', '.join(_SCORES_EXPRS)} FROM scores_complete),
bio_clean AS (
  SELECT * FROM (
    SELECT {', '.join(f'{_BIO_EXPRS[c]} AS {_q(c)}' for c in schemas.CLEAN_BIO_COLUMNS)}
    FROM match_bio
    WHERE {_not_null(_BIO_KEPT)}
      AND NOT contains(winner_hand, 'U') AND NOT contains(loser_hand, 'U'))
  WHERE l_bpSaved >= 0),
merge1 AS (
  SELECT s.*, {', '.join(f'c.{_q(c)} AS {_q(c + "_2")}' for c in schemas.SCORES_KEPT)}
  FROM stats_clean s JOIN scores_clean c
    ON s.match_id = c.tourney_year_id AND s.tourney_slug = c.tourney_slug
   AND s.winner_slug = c.winner_player_id AND s.loser_slug = c.loser_player_id),
merge2 AS (
  SELECT m.*, {', '.join(f'b.{_q(c)} AS {_q(c + "_3")}' for c in schemas.CLEAN_BIO_COLUMNS)}
  FROM merge1 m JOIN bio_clean b
    ON m.match_id = b.tourney_id AND m.tourney_name_2 = b.tourney_name
   AND m.winner_name_2 = b.winner_name AND m.loser_name_2 = b.loser_name),
with_pct AS (SELECT {', '.join(_q(c) for c in _KEPT_MATCH_COLS)}, {', '.join(_PCTS)} FROM merge2),
range_kept AS (SELECT * FROM with_pct WHERE {_RANGE} BETWEEN 0 AND 100),
complete AS (SELECT * FROM range_kept WHERE {_not_null(schemas.MATCHES_COLUMNS)}),
matches AS (SELECT DISTINCT * FROM complete)
"""

_REPORT_COLS = ", ".join(_q(c) for c in schemas.MATCHES_REPORT_COLUMNS)

CLEAN_STATS_SQL = f"WITH {BUILD_CTES} SELECT * FROM stats_clean"
CLEAN_SCORES_SQL = f"WITH {BUILD_CTES} SELECT * FROM scores_clean"
CLEAN_BIO_SQL = f"WITH {BUILD_CTES} SELECT * FROM bio_clean"

MERGE_STATS_SCORES_SQL = f"""WITH {BUILD_CTES}
SELECT match_id, tourney_slug, match_stats_url_suffix, match_time, winner_slug, winner_aces,
       winner_total_points_won, loser_slug, loser_aces, loser_total_points_won, tourney_year_id_2,
       tourney_name_2, tourney_slug_2, match_index_2, tourney_round_name_2, winner_name_2,
       winner_player_id_2, loser_name_2, loser_player_id_2, match_score_tiebreaks_2,
       winner_games_won_2, loser_games_won_2
FROM merge1"""

MERGE_ALL_SOURCES_SQL = f"""WITH {BUILD_CTES}
SELECT match_id, tourney_slug, match_stats_url_suffix, winner_slug, loser_slug, tourney_name_2,
       match_index_2, winner_name_2, loser_name_2, score_3, round_3, tourney_id_3, winner_rank_3,
       loser_rank_3, tourney_name_3, surface_3, winner_name_3, loser_name_3, winner_more_aces_3,
       loser_more_doublefault_3
FROM merge2"""

FINALIZE_MATCHES_SQL = f"WITH {BUILD_CTES} SELECT {_REPORT_COLS} FROM matches"

PERCENTAGE_OUT_OF_RANGE_ROWS_SQL = (
    f"WITH {BUILD_CTES} SELECT {_REPORT_COLS} FROM with_pct WHERE {_RANGE} < 0 OR {_RANGE} > 100")

STAGE_ROW_COUNTS_SQL = f"""WITH {BUILD_CTES}
SELECT 'raw_stats' AS stage, count(*)::BIGINT AS rows FROM match_stats
UNION ALL SELECT 'raw_scores', count(*) FROM match_scores
UNION ALL SELECT 'raw_bio', count(*) FROM match_bio
UNION ALL SELECT 'clean_stats', count(*) FROM stats_clean
UNION ALL SELECT 'clean_scores', count(*) FROM scores_clean
UNION ALL SELECT 'clean_bio', count(*) FROM bio_clean
UNION ALL SELECT 'merge_stats_scores', count(*) FROM merge1
UNION ALL SELECT 'merge_all_sources', count(*) FROM merge2
UNION ALL SELECT 'matches', count(*) FROM matches"""

MERGE_JOIN_AUDIT_SQL = f"""WITH {BUILD_CTES}
SELECT 'merge_stats_scores' AS merge, (SELECT count(*) FROM stats_clean)::BIGINT AS left_rows,
       (SELECT count(*) FROM scores_clean)::BIGINT AS right_rows, (SELECT count(*) FROM merge1)::BIGINT AS output_rows
UNION ALL
SELECT 'merge_all_sources', (SELECT count(*) FROM merge1), (SELECT count(*) FROM bio_clean),
       (SELECT count(*) FROM merge2)"""

MERGE_UNMATCHED_COUNTS_SQL = f"""WITH {BUILD_CTES}
SELECT 'merge_stats_scores' AS merge,
  (SELECT count(*) FROM stats_clean s WHERE NOT EXISTS (SELECT 1 FROM scores_clean c
     WHERE s.match_id = c.tourney_year_id AND s.tourney_slug = c.tourney_slug
       AND s.winner_slug = c.winner_player_id AND s.loser_slug = c.loser_player_id))::BIGINT AS left_unmatched,
  (SELECT count(*) FROM scores_clean c WHERE NOT EXISTS (SELECT 1 FROM stats_clean s
     WHERE s.match_id = c.tourney_year_id AND s.tourney_slug = c.tourney_slug
       AND s.winner_slug = c.winner_player_id AND s.loser_slug = c.loser_player_id))::BIGINT AS right_unmatched
UNION ALL
SELECT 'merge_all_sources',
  (SELECT count(*) FROM merge1 m WHERE NOT EXISTS (SELECT 1 FROM bio_clean b
     WHERE m.match_id = b.tourney_id AND m.tourney_name_2 = b.tourney_name
       AND m.winner_name_2 = b.winner_name AND m.loser_name_2 = b.loser_name)),
  (SELECT count(*) FROM bio_clean b WHERE NOT EXISTS (SELECT 1 FROM merge1 m
     WHERE m.match_id = b.tourney_id AND m.tourney_name_2 = b.tourney_name
       AND m.winner_name_2 = b.winner_name AND m.loser_name_2 = b.loser_name))"""

PERCENTAGE_RANGE_AUDIT_SQL = f"WITH {BUILD_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_q(c)} < 0 OR {_q(c)} > 100)::BIGINT AS out_of_range_before, "
    f"count(*) FILTER (WHERE ({_q(c)} < 0 OR {_q(c)} > 100) AND {_RANGE} BETWEEN 0 AND 100)::BIGINT "
    f"AS out_of_range_after FROM with_pct"
    for c in schemas.PERCENT_COLUMNS)


def _missing_sql(source: str, cols: list[str], text_cols: set[str]) -> str:
    parts = []
    for c in cols:
        cond = f"{_q(c)} IS NULL" + (f" OR {_q(c)} = ''" if c in text_cols else "")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond})::BIGINT AS missing FROM {source}")
    return " UNION ALL ".join(parts)


_MATCHES_TEXT = {"tourney_slug", "winner_name_2", "loser_name_2", "surface_3"}
MATCHES_MISSING_COUNTS_SQL = f"WITH {BUILD_CTES} " + _missing_sql("range_kept", schemas.MATCHES_COLUMNS, _MATCHES_TEXT)
SCORES_MISSING_COUNTS_SQL = f"WITH {BUILD_CTES} " + _missing_sql(
    "scores_kept", schemas.SCORES_KEPT, set(schemas.SCORES_KEPT))

MATCHES_DUPLICATE_CHECK_SQL = f"""WITH {BUILD_CTES}
SELECT t AS total_rows, d AS distinct_rows, t <> d AS has_duplicates FROM (
  SELECT (SELECT count(*) FROM complete)::BIGINT AS t,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM complete))::BIGINT AS d)"""

SCORES_DUPLICATE_CHECK_SQL = f"""WITH {BUILD_CTES}
SELECT t AS total_rows, d AS distinct_rows, t <> d AS has_duplicates FROM (
  SELECT (SELECT count(*) FROM scores_complete)::BIGINT AS t,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM scores_complete))::BIGINT AS d)"""
