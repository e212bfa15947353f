"""Reference SQL (DuckDB dialect) for the exploratory cleaning and the exact profiles.

Profiles whose result is open (which distinct values are shown, approximate medians and
distinct counts) have no reference query; the tests check their stated guarantees instead.
"""

from __future__ import annotations

from rallypoint import schemas
from rallypoint.plans.build_sql import _int, _not_null, _q, _upper

_EX_INT = set(schemas.EXPLORE_BIO_INT)
_EX_COLS = schemas.EXPLORE_BIO_COLUMNS

EXPLORE_CTES = f"""
bio_filtered AS (
  SELECT {', '.join(_q(c) for c in _EX_COLS)} FROM match_bio
  WHERE {_not_null(_EX_COLS)} AND NOT contains(winner_hand, 'U') AND NOT contains(loser_hand, 'U')),
bio_explored AS (
  SELECT * FROM (SELECT {', '.join((_int(_q(c)) if c in _EX_INT else _q(c)) + ' AS ' + _q(c) for c in _EX_COLS)}
                 FROM bio_filtered) WHERE l_bpSaved >= 0),
stats_explored AS (
  SELECT {', '.join(("split_part(match_id, '-', 1) AS match_id" if c == 'match_id' else _q(c))
                    for c in schemas.EXPLORE_STATS_COLUMNS)}
  FROM match_stats WHERE {_not_null(schemas.EXPLORE_STATS_COLUMNS)}),
stats_filled AS (
  SELECT {', '.join(f'coalesce({_int(_q(c))}, 0) AS {_q(c)}' for c in schemas.EXPLORE_STATS_COLUMNS)}
  FROM stats_explored)
"""

EXPLORE_CLEAN_BIO_SQL = f"WITH {EXPLORE_CTES} SELECT * FROM bio_explored"
EXPLORE_CLEAN_STATS_SQL = f"WITH {EXPLORE_CTES} SELECT * FROM stats_explored"

BIO_CLEANING_FUNNEL_SQL = f"""WITH {EXPLORE_CTES}
SELECT 'start' AS stage, count(*)::BIGINT AS rows FROM match_bio
UNION ALL SELECT 'after_null_drop', count(*) FROM match_bio WHERE {_not_null(_EX_COLS)}
UNION ALL SELECT 'after_hand_filter', count(*) FROM bio_filtered
UNION ALL SELECT 'after_bp_filter', count(*) FROM bio_filtered WHERE {_int('l_bpSaved')} >= 0"""

BIO_RULE_VIOLATIONS_SQL = f"""WITH {EXPLORE_CTES}
SELECT 'winner_saved_exceeds_faced' AS rule, count(*) FILTER (WHERE w_bpSaved > w_bpFaced)::BIGINT AS violations
FROM bio_explored
UNION ALL SELECT 'loser_saved_exceeds_faced', count(*) FILTER (WHERE l_bpSaved > l_bpFaced) FROM bio_explored"""

BIO_MIN_MAX_SQL = f"WITH {EXPLORE_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({_q(c)}) AS text_min, max({_q(c)}) AS text_max, "
    f"min({_int(_q(c))}) AS int_min, max({_int(_q(c))}) AS int_max FROM bio_filtered"
    for c in schemas.BIO_NUMERIC_COLUMNS)

NAME_LENGTH_EXTREMES_SQL = f"WITH {EXPLORE_CTES} " + " UNION ALL ".join(f"""
SELECT '{side}' AS side,
  (SELECT {side}_name FROM bio_explored WHERE {side}_name IS NOT NULL
   ORDER BY length({side}_name), {side}_name LIMIT 1) AS shortest_name,
  (SELECT min(length({side}_name)) FROM bio_explored)::INTEGER AS shortest_length,
  (SELECT {side}_name FROM bio_explored WHERE {side}_name IS NOT NULL
   ORDER BY length({side}_name) DESC, {side}_name LIMIT 1) AS longest_name,
  (SELECT max(length({side}_name)) FROM bio_explored)::INTEGER AS longest_length""" for side in ("winner", "loser"))

BIO_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(DISTINCT {_q(c)}) + max(CASE WHEN {_q(c)} IS NULL THEN 1 ELSE 0 END))"
    f"::BIGINT AS distinct_values FROM match_bio" for c in schemas.BIO_PROFILE_COLUMNS)


def _mode(source: str, c: str) -> str:
    return (f"(SELECT v FROM (SELECT {_q(c)} AS v, count(*) AS n FROM {source} GROUP BY 1) "
            f"ORDER BY n DESC, v ASC NULLS FIRST LIMIT 1)")


_PROFILED = [c for c in schemas.BIO_NUMERIC_COLUMNS if c != "best_of"]
BIO_NUMERIC_PROFILE_SQL = f"WITH {EXPLORE_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({_q(c)}) AS mean, quantile_disc({_q(c)}, 0.5)::INTEGER AS median, "
    f"{_mode('bio_explored', c)}::INTEGER AS mode, stddev_samp({_q(c)}) AS stddev FROM bio_explored"
    for c in _PROFILED) + (
    f" UNION ALL SELECT 'best_of', NULL::DOUBLE, NULL::INTEGER, {_mode('bio_explored', 'best_of')}::INTEGER, "
    f"NULL::DOUBLE")

STATS_NUMERIC_PROFILE_SQL = f"WITH {EXPLORE_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({_q(c)}) AS mean, {_mode('stats_filled', c)}::INTEGER AS mode, "
    + ("(SELECT stddev_samp(" + _int(_q(c)) + ") FROM stats_explored)" if c == "loser_total_points_total"
       else "NULL::DOUBLE")
    + " AS stddev FROM stats_filled"
    for c in schemas.EXPLORE_STATS_COLUMNS)

BIO_FLAGGED_COPY_SQL = f"""WITH {EXPLORE_CTES}
SELECT {', '.join((_upper(_q(c)) if c in ('surface', 'winner_name', 'loser_name') else _q(c)) + ' AS ' + _q(c)
                  for c in _EX_COLS)},
       CASE WHEN w_ace > l_ace THEN 1 ELSE 0 END AS winner_more_aces,
       CASE WHEN l_df > w_df THEN 1 ELSE 0 END AS loser_more_doublefault
FROM bio_explored"""

STATS_FLAGGED_COPY_SQL = f"""WITH {EXPLORE_CTES}
SELECT *, CASE WHEN winner_aces > 5 THEN 1 ELSE 0 END AS high_aces FROM stats_filled"""

RAW_ROW_COUNTS_SQL = """
SELECT 'match_stats' AS table_name, (SELECT count(*) FROM match_stats)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM match_stats))::BIGINT AS distinct_rows
UNION ALL SELECT 'match_scores', (SELECT count(*) FROM match_scores),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM match_scores))
UNION ALL SELECT 'match_bio', (SELECT count(*) FROM match_bio),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM match_bio))
UNION ALL SELECT 'bio_lines', (SELECT count(*) FROM bio_lines),
       (SELECT count(DISTINCT line) FROM bio_lines WHERE line_no > 1)"""
