"""Independent SQL of the game jobs."""

from __future__ import annotations

from splitstat.plans.common_sql import ENRICHED_CTE, GAME_RESULTS_CTE, NUMBERS_CTE, team_results_cte
from splitstat.plans.games import PROBE_SEASON, PROBE_TEAM

GAME_RESULTS_SQL = f"""WITH {GAME_RESULTS_CTE}
SELECT * FROM game_results"""

TEAM_GAME_RESULTS_SQL = f"""WITH {GAME_RESULTS_CTE}, {team_results_cte()}
SELECT game_id, season, week, team, win, point_diff, game_num FROM team_results"""

GAME_NUMBERS_SQL = f"""WITH {ENRICHED_CTE}, {NUMBERS_CTE}
SELECT side, season, team, week, game_id, game_num FROM numbers"""

TEAM_SEASON_GAME_COUNTS_SQL = f"""WITH {ENRICHED_CTE}, {NUMBERS_CTE}
SELECT side, season, team, count(DISTINCT game_id) AS games, count(DISTINCT game_num) AS game_numbers,
  max(game_num) AS max_game_num, count(DISTINCT game_id) - count(DISTINCT game_num) AS same_week_games,
  max(game_num) >= 16 AS full_late_window
FROM numbers GROUP BY side, season, team"""

ENTITY_SEASON_PROBE_SQL = f"""WITH {GAME_RESULTS_CTE}, {team_results_cte()}
SELECT game_id, week, game_num, win, point_diff FROM team_results
WHERE season = {PROBE_SEASON} AND team = '{PROBE_TEAM}'
ORDER BY game_num, week, game_id"""

APPLY_TEAM_ALIASES_SQL = f"""WITH {ENRICHED_CTE},
sides AS (
  SELECT season, 'off' AS side, posteam AS source_code FROM enriched
  UNION ALL SELECT season, 'def', defteam FROM enriched
),
mapped AS (
  SELECT s.season, s.side, s.source_code, coalesce(a.team, s.source_code) AS team_code
  FROM sides s LEFT JOIN team_aliases a ON a.alias = s.source_code
)
SELECT season, team_code, side, count(*) AS plays, count(DISTINCT source_code) AS source_codes
FROM mapped GROUP BY season, team_code, side"""

WIN_PROBABILITY_CALIBRATION_SQL = f"""WITH {ENRICHED_CTE}, {GAME_RESULTS_CTE}, {team_results_cte()},
stated AS (
  SELECT 'wp' AS model, game_id, posteam, wp AS value FROM enriched
  UNION ALL SELECT 'vegas_wp', game_id, posteam, vegas_wp FROM enriched
),
binned AS (
  SELECT s.model, s.game_id, s.value, r.win,
    (SELECT count(*) FROM (VALUES (0.1::DOUBLE), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9)) AS b(border) WHERE s.value >= b.border) AS bin
  FROM stated s JOIN team_results r ON r.game_id = s.game_id AND r.team = s.posteam
  WHERE s.value BETWEEN 0 AND 1
)
SELECT model, CAST(bin AS INTEGER) AS bin, count(*) AS plays, count(DISTINCT game_id) AS games, avg(value) AS mean_stated,
  avg(win) AS win_rate, avg(win) - avg(value) AS gap, avg((value - win) * (value - win)) AS brier
FROM binned GROUP BY model, bin"""
