"""SQL building blocks shared by the independent SQL statements of the jobs.

The statements are written for any engine with standard window functions
over views named ``plays``, ``team_aliases`` and ``metric_labels``; they
restate each job's definition independently of the DataFrame code.
"""

from __future__ import annotations


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('', 'NA'))"


def as_int(c: str) -> str:
    return f"(CASE WHEN {present(c)} THEN TRY_CAST({c} AS INTEGER) END)"


def as_double(c: str) -> str:
    return f"(CASE WHEN {present(c)} THEN TRY_CAST({c} AS DOUBLE) END)"


CLEAN_CTE = f"""clean AS (
  SELECT game_id, season, week, posteam, defteam,
    {as_int('pass')} AS pass, {as_int('rush')} AS rush, {as_double('epa')} AS epa,
    {as_int('success')} AS success, {as_int('interception')} AS interception,
    {as_int('fumble_lost')} AS fumble_lost, {as_int('qb_dropback')} AS qb_dropback,
    {as_double('vegas_wp')} AS vegas_wp, {as_double('wp')} AS wp, {as_double('wpa')} AS wpa
  FROM plays
  WHERE season_type = 'REG'
    AND {present('posteam')} AND {present('defteam')} AND {present('epa')}
    AND ({as_int('pass')} = 1 OR {as_int('rush')} = 1)
    AND week <= 16
    AND {as_double('epa')} IS NOT NULL
)"""

ENRICHED_CTE = f"""{CLEAN_CTE},
enriched AS (
  SELECT game_id, season, week, upper(trim(posteam)) AS posteam, upper(trim(defteam)) AS defteam,
    pass, rush, epa, success, interception, fumble_lost, qb_dropback, vegas_wp, wp, wpa,
    CASE WHEN epa > 0 THEN 1 ELSE 0 END AS positive_epa
  FROM clean
)"""

NUMBERS_CTE = """sides AS (
  SELECT DISTINCT 'off' AS side, season, posteam AS team, week, game_id FROM enriched
  UNION ALL
  SELECT DISTINCT 'def' AS side, season, defteam AS team, week, game_id FROM enriched
),
numbers AS (
  SELECT side, season, team, week, game_id,
    dense_rank() OVER (PARTITION BY side, season, team ORDER BY week) AS game_num
  FROM sides
)"""

METRIC_ROWS_CTE = """metric_rows AS (
  SELECT 'off_pass_epa' AS metric, 'off' AS side, season, posteam AS team, week, game_id,
    CASE WHEN pass = 1 THEN epa END AS v FROM enriched
  UNION ALL SELECT 'off_rush_epa', 'off', season, posteam, week, game_id, CASE WHEN rush = 1 THEN epa END FROM enriched
  UNION ALL SELECT 'def_pass_epa', 'def', season, defteam, week, game_id, CASE WHEN pass = 1 THEN epa END FROM enriched
  UNION ALL SELECT 'def_rush_epa', 'def', season, defteam, week, game_id, CASE WHEN rush = 1 THEN epa END FROM enriched
  UNION ALL SELECT 'off_success', 'off', season, posteam, week, game_id, CAST(success AS DOUBLE) FROM enriched
  UNION ALL SELECT 'def_success', 'def', season, defteam, week, game_id, CAST(success AS DOUBLE) FROM enriched
  UNION ALL SELECT 'turnover_rate', 'off', season, posteam, week, game_id,
    CAST(interception + fumble_lost AS DOUBLE) FROM enriched
)"""

SERIES_CTE = f"""{NUMBERS_CTE},
{METRIC_ROWS_CTE},
series AS (
  SELECT r.metric, r.season, r.team, n.game_num, avg(r.v) AS metric_value, count(r.v) AS plays,
    sum(r.v) AS total
  FROM metric_rows r
  JOIN numbers n ON n.side = r.side AND n.season = r.season AND n.team = r.team
    AND n.week = r.week AND n.game_id = r.game_id
  GROUP BY r.metric, r.season, r.team, n.game_num
  HAVING count(r.v) > 0
)"""

METRIC_NAMES_CTE = """metric_names AS (
  SELECT * FROM (VALUES ('off_pass_epa'), ('off_rush_epa'), ('def_pass_epa'), ('def_rush_epa'),
    ('off_success'), ('def_success'), ('turnover_rate')) AS t(metric)
)"""


def windows_cte(first: int, last: int) -> str:
    """Window sizes first..last as a relation ``ns(n_games)``."""
    return f"ns AS (SELECT CAST(n AS INTEGER) AS n_games FROM range({first}, {last + 1}) AS t(n))"


def pairs_cte(name: str = "pairs", series: str = "series", value: str = "metric_value") -> str:
    return f"""{name} AS (
  SELECT s.metric, ns.n_games, s.season, s.team,
    avg(CASE WHEN s.game_num <= ns.n_games THEN s.{value} END) AS early,
    avg(CASE WHEN s.game_num > ns.n_games AND s.game_num <= 16 THEN s.{value} END) AS late,
    count(CASE WHEN s.game_num <= ns.n_games THEN s.{value} END) AS n_early,
    count(CASE WHEN s.game_num > ns.n_games AND s.game_num <= 16 THEN s.{value} END) AS n_late
  FROM {series} s CROSS JOIN ns
  WHERE s.game_num <= 16
  GROUP BY s.metric, ns.n_games, s.season, s.team
  HAVING avg(CASE WHEN s.game_num <= ns.n_games THEN s.{value} END) IS NOT NULL
    AND avg(CASE WHEN s.game_num > ns.n_games AND s.game_num <= 16 THEN s.{value} END) IS NOT NULL
)"""


def pearson(x: str, y: str) -> str:
    """Pearson r, null below three pairs or for a zero standard deviation."""
    return (
        f"CASE WHEN count(*) >= 3 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 "
        f"THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"
    )


def split_r_select(pairs: str = "pairs", names: str = "metric_names") -> str:
    return f"""SELECT m.metric, ns.n_games, coalesce(r.pairs, 0) AS pairs, r.r
FROM {names} m CROSS JOIN ns
LEFT JOIN (SELECT metric, n_games, count(*) AS pairs, {pearson('early', 'late')} AS r
           FROM {pairs} GROUP BY metric, n_games) r
  ON r.metric = m.metric AND r.n_games = ns.n_games"""


GAME_RESULTS_CTE = """last_rows AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY play_id DESC) AS rn
  FROM plays WHERE season_type = 'REG'
),
game_results AS (
  SELECT game_id, season, week, home_team, away_team, total_home_score, total_away_score,
    total_home_score - total_away_score AS home_point_diff,
    total_away_score - total_home_score AS away_point_diff,
    CASE WHEN total_home_score > total_away_score THEN 1 ELSE 0 END AS home_win,
    CASE WHEN total_away_score > total_home_score THEN 1 ELSE 0 END AS away_win
  FROM last_rows WHERE rn = 1
)"""


def team_results_cte(max_week: int | None = None) -> str:
    cap = f"WHERE week <= {max_week}" if max_week is not None else ""
    return f"""team_rows AS (
  SELECT game_id, season, week, upper(trim(home_team)) AS team, home_win AS win, home_point_diff AS point_diff
  FROM game_results {cap}
  UNION ALL
  SELECT game_id, season, week, upper(trim(away_team)), away_win, away_point_diff FROM game_results {cap}
),
team_results AS (
  SELECT *, dense_rank() OVER (PARTITION BY season, team ORDER BY week) AS game_num FROM team_rows
)"""
