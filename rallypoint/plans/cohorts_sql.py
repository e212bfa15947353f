"""Reference SQL (DuckDB dialect) for the cohort reports, built on the matches CTE chain.

Like `build_sql`, these queries run over views of the raw feed tables and state each report
independently of the Spark plan, for the test suite to compare against.
"""

from __future__ import annotations

from rallypoint import schemas
from rallypoint.plans.build_sql import BUILD_CTES


def _side(s: str, o: str, won: bool) -> str:
    metrics = ", ".join(f"CAST({schemas.metric_column(s, m)} AS DOUBLE) AS {m}"
                        for m in schemas.GROUP_METRICS_WITH_HEIGHT)
    return (f"SELECT match_id, CASE WHEN {s}_age_3 <= 18 THEN 'junior' WHEN {s}_age_3 > 18 THEN 'senior' END"
            f" AS cohort, {s}_name_2 AS player_name, {'TRUE' if won else 'FALSE'} AS won, {s}_rank_3 AS rank,"
            f" surface_3 AS surface, {s}_total_points_won AS points, {o}_total_points_won AS opponent_points,"
            f" {metrics} FROM matches")


_LONG = " UNION ALL ".join(
    f"SELECT cohort, group_name, '{m}' AS metric, {m} AS value FROM member_rows"
    + ("" if m != "ht" else " WHERE group_name IN ('top10', 'bottom10')")
    for m in schemas.GROUP_METRICS_WITH_HEIGHT)

COHORT_CTES = BUILD_CTES + f""",
pview AS ({_side('winner', 'loser', True)} UNION ALL {_side('loser', 'winner', False)}),
counts AS (
  SELECT cohort, player_name, count(*) FILTER (WHERE won)::BIGINT AS wins,
         count(*) FILTER (WHERE NOT won)::BIGINT AS losses
  FROM pview WHERE cohort IS NOT NULL GROUP BY cohort, player_name),
board AS (SELECT *, CAST(wins AS DOUBLE) / (wins + losses) AS win_percentage
          FROM counts WHERE wins > 0 AND losses > 0),
lb_top AS (
  SELECT cohort, CAST(row_number() OVER (PARTITION BY cohort ORDER BY win_percentage DESC, player_name) AS INTEGER)
         AS position, player_name, wins, losses, win_percentage FROM board),
lb_bottom AS (
  SELECT cohort, CAST(row_number() OVER (PARTITION BY cohort ORDER BY win_percentage ASC, player_name) AS INTEGER)
         AS position, player_name, wins, losses, win_percentage FROM board),
members AS (
  SELECT cohort, 'best' AS group_name, player_name FROM lb_top WHERE position = 1
  UNION ALL SELECT cohort, 'next9_top', player_name FROM lb_top WHERE position BETWEEN 2 AND 10
  UNION ALL SELECT cohort, 'top10', player_name FROM lb_top WHERE position <= 10
  UNION ALL SELECT cohort, 'worst', player_name FROM lb_bottom WHERE position = 1
  UNION ALL SELECT cohort, 'next9_bottom', player_name FROM lb_bottom WHERE position BETWEEN 2 AND 10
  UNION ALL SELECT cohort, 'bottom10', player_name FROM lb_bottom WHERE position <= 10),
member_rows AS (
  SELECT m.group_name, v.* FROM members m JOIN pview v
    ON v.cohort = m.cohort AND v.player_name = m.player_name
   AND v.won = (m.group_name IN ('best', 'next9_top', 'top10'))),
summaries AS (
  SELECT cohort, group_name, metric, n, s1 / n AS mean,
         CASE WHEN n > 1 THEN sqrt(greatest((s2 - (s1 * s1) / n) / (n - 1.0), 0.0)) END AS stddev, min, max
  FROM (
    SELECT cohort, group_name, metric, count(value)::BIGINT AS n,
           CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS s1,
           CAST(sum(CAST(value AS DECIMAL(18, 2)) * CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS s2,
           min(value) AS min, max(value) AS max
    FROM ({_LONG}) GROUP BY cohort, group_name, metric))
"""

LEADERBOARD_TOP_SQL = f"WITH {COHORT_CTES} SELECT * FROM lb_top"
LEADERBOARD_BOTTOM_SQL = f"WITH {COHORT_CTES} SELECT * FROM lb_bottom"

EXTREME_PLAYERS_SQL = f"""WITH {COHORT_CTES}
SELECT cohort, 'best' AS "end", player_name, win_percentage FROM lb_top WHERE position = 1
UNION ALL SELECT cohort, 'worst', player_name, win_percentage FROM lb_bottom WHERE position = 1"""

COHORT_GROUP_MEMBERS_SQL = f"WITH {COHORT_CTES} SELECT * FROM members"
GROUP_SUMMARIES_SQL = f"WITH {COHORT_CTES} SELECT * FROM summaries"


def _compare(a: str, b: str, as_written: str, with_height: bool) -> str:
    metrics = schemas.GROUP_METRICS_WITH_HEIGHT if with_height else schemas.GROUP_METRICS
    forms = {
        "symmetric": "100 * ((a.mean - b.mean) / NULLIF((a.mean + b.mean) / 2, 0))",
        "half_left": "100 * ((a.mean - b.mean) / NULLIF(b.mean + a.mean / 2, 0))",
        "half_right": "100 * ((a.mean - b.mean) / NULLIF(a.mean + b.mean / 2, 0))",
    }
    listed = ", ".join(f"'{m}'" for m in metrics)
    return f"""WITH {COHORT_CTES}
SELECT a.cohort, a.metric, a.mean AS a_mean, b.mean AS b_mean, {forms['symmetric']} AS pct_diff,
       {forms[as_written]} AS pct_diff_as_written
FROM summaries a JOIN summaries b ON a.cohort = b.cohort AND a.metric = b.metric
WHERE a.group_name = '{a}' AND b.group_name = '{b}' AND a.metric IN ({listed})"""


BEST_VS_WORST_SQL = _compare("best", "worst", "symmetric", False)
BEST_VS_NEXT9_SQL = _compare("best", "next9_top", "half_left", False)
WORST_VS_NEXT9_SQL = _compare("worst", "next9_bottom", "half_left", False)
TOP10_VS_BOTTOM10_SQL = _compare("top10", "bottom10", "half_right", True)


def _gap(board: str) -> str:
    return f"""WITH {COHORT_CTES}
SELECT s AS senior_mean, j AS junior_mean, s - j AS difference FROM (
  SELECT avg(win_percentage) FILTER (WHERE cohort = 'senior') AS s,
         avg(win_percentage) FILTER (WHERE cohort = 'junior') AS j
  FROM {board} WHERE position <= 10)"""


COHORT_GAP_TOP_SQL = _gap("lb_top")
COHORT_GAP_BOTTOM_SQL = _gap("lb_bottom")

RANK_VS_WIN_PCT_TOP_SQL = f"""WITH {COHORT_CTES}
SELECT t.cohort, t.position, t.player_name, t.win_percentage, r.best AS winners_highest_rank
FROM lb_top t JOIN (SELECT cohort, player_name, min(rank) AS best FROM pview WHERE won GROUP BY 1, 2) r
  ON r.cohort = t.cohort AND r.player_name = t.player_name"""

RANK_VS_WIN_PCT_BOTTOM_SQL = f"""WITH {COHORT_CTES}
SELECT t.cohort, t.position, t.player_name, t.win_percentage, r.best AS losers_highest_rank
FROM lb_bottom t JOIN (SELECT cohort, player_name, min(rank) AS best FROM pview WHERE NOT won GROUP BY 1, 2) r
  ON r.cohort = t.cohort AND r.player_name = t.player_name"""

RANK_WIN_CORRELATION_SQL = f"""WITH {COHORT_CTES},
rv AS (
  SELECT t.cohort, t.win_percentage AS x, CAST(r.best AS DOUBLE) AS y
  FROM lb_top t JOIN (SELECT cohort, player_name, min(rank) AS best FROM pview WHERE won GROUP BY 1, 2) r
    ON r.cohort = t.cohort AND r.player_name = t.player_name)
SELECT cohort, count(*)::BIGINT AS players,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM rv GROUP BY cohort"""

PLAYER_BEST_RANK_SQL = f"""WITH {COHORT_CTES}
SELECT 'winner' AS side, winner_name_2 AS player_name, min(winner_rank_3) AS best_rank FROM matches GROUP BY 2
UNION ALL SELECT 'loser', loser_name_2, min(loser_rank_3) FROM matches GROUP BY 2"""


def _cohort_stats(group: str) -> str:
    metrics = " UNION ALL ".join(f"SELECT '{m}' AS metric" for m in schemas.GROUP_METRICS_WITH_HEIGHT)
    return f"""WITH {COHORT_CTES}
SELECT m.metric, s.mean AS senior_mean, j.mean AS junior_mean, s.mean - j.mean AS difference
FROM ({metrics}) m
LEFT JOIN summaries s ON s.metric = m.metric AND s.cohort = 'senior' AND s.group_name = '{group}'
LEFT JOIN summaries j ON j.metric = m.metric AND j.cohort = 'junior' AND j.group_name = '{group}'"""


COHORT_STATS_TOP_SQL = _cohort_stats("top10")
COHORT_STATS_BOTTOM_SQL = _cohort_stats("bottom10")

WINS_BY_SURFACE_SQL = f"""WITH {COHORT_CTES}
SELECT v.cohort, v.player_name, v.surface, count(*)::BIGINT AS wins_on_surface, b.win_percentage
FROM pview v JOIN board b ON b.cohort = v.cohort AND b.player_name = v.player_name
WHERE v.won GROUP BY v.cohort, v.player_name, v.surface, b.win_percentage"""

FEWER_POINTS_WINS_SQL = f"""WITH {COHORT_CTES}
SELECT winner_name_2 AS player_name, count(*)::BIGINT AS matches_won_with_less_points
FROM matches WHERE winner_total_points_won < loser_total_points_won GROUP BY 1"""

_FEWER_BY_COHORT = """
  SELECT CASE WHEN winner_age_3 <= 18 THEN 'junior' ELSE 'senior' END AS cohort, winner_name_2 AS player_name,
         count(*)::BIGINT AS matches_won_with_less_points
  FROM matches WHERE winner_total_points_won < loser_total_points_won AND winner_age_3 IS NOT NULL
  GROUP BY 1, 2"""

FEWER_POINTS_WINS_BY_COHORT_SQL = f"WITH {COHORT_CTES} {_FEWER_BY_COHORT}"

FEWER_POINTS_VS_WIN_PCT_SQL = f"""WITH {COHORT_CTES}
SELECT t.cohort, t.position, t.player_name, t.win_percentage, f.matches_won_with_less_points
FROM lb_top t JOIN ({_FEWER_BY_COHORT}) f ON f.cohort = t.cohort AND f.player_name = t.player_name"""

FEWER_POINTS_RATE_SQL = f"""WITH {COHORT_CTES},
tagged AS (SELECT CASE WHEN winner_age_3 <= 18 THEN 'junior' WHEN winner_age_3 > 18 THEN 'senior' END AS cohort,
                  winner_total_points_won < loser_total_points_won AS fewer FROM matches),
per AS (
  SELECT c.cohort, count(t.fewer)::BIGINT AS matches, count(*) FILTER (WHERE t.fewer)::BIGINT AS fewer_points_matches
  FROM (SELECT 'junior' AS cohort UNION ALL SELECT 'senior') c LEFT JOIN tagged t ON t.cohort = c.cohort
  GROUP BY c.cohort
  UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE fewer) FROM tagged)
SELECT cohort, matches, fewer_points_matches,
       CAST(fewer_points_matches AS DOUBLE) / NULLIF(matches, 0) AS rate FROM per"""

JUNIOR_VS_SENIOR_MEETINGS_SQL = f"""WITH {COHORT_CTES},
meet AS (
  SELECT match_id AS season, winner_age_3 <= 18 AND loser_age_3 > 18 AS jw, winner_age_3 > 18 AND loser_age_3 <= 18 AS sw
  FROM matches)
SELECT season, count(*) FILTER (WHERE jw)::BIGINT AS junior_wins, count(*) FILTER (WHERE sw)::BIGINT AS senior_wins,
       count(*)::BIGINT AS meetings, CAST(count(*) FILTER (WHERE jw) AS DOUBLE) / count(*) AS junior_win_rate
FROM meet WHERE jw OR sw GROUP BY season"""

PLAYER_FORM_BY_SEASON_SQL = f"""WITH {COHORT_CTES}
SELECT player_name, match_id AS season, cohort, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE won)::BIGINT AS wins, CAST(count(*) FILTER (WHERE won) AS DOUBLE) / count(*) AS win_percentage
FROM pview WHERE cohort IS NOT NULL GROUP BY player_name, match_id, cohort"""

SURFACE_COHORT_WIN_RATES_SQL = f"""WITH {COHORT_CTES},
meet AS (
  SELECT surface_3 AS surface, winner_age_3 <= 18 AND loser_age_3 > 18 AS jw,
         winner_age_3 > 18 AND loser_age_3 <= 18 AS sw FROM matches)
SELECT surface, count(*)::BIGINT AS meetings, count(*) FILTER (WHERE jw)::BIGINT AS junior_wins,
       CAST(count(*) FILTER (WHERE jw) AS DOUBLE) / count(*) AS junior_win_rate
FROM meet WHERE jw OR sw GROUP BY surface"""
