"""Independent SQL of the cleaning jobs."""

from __future__ import annotations

from splitstat.plans.common_sql import CLEAN_CTE, ENRICHED_CTE, as_double, as_int, present

CLEAN_PLAYS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

ENRICH_PLAYS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

CLEAN_VERIFICATION_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS total_rows, 15 AS column_count, min(season) AS min_season, max(season) AS max_season,
  min(week) AS min_week, max(week) AS max_week,
  count(*) FILTER (WHERE epa IS NULL) AS null_epa,
  count(*) FILTER (WHERE posteam IS NULL OR posteam = 'NA') AS bad_posteam,
  count(*) FILTER (WHERE pass = 0 AND rush = 0) AS neither_pass_nor_rush
FROM clean"""

_S1 = "season_type = 'REG'"
_S2 = f"{_S1} AND {present('posteam')} AND {present('defteam')} AND {present('epa')}"
_S3 = f"{_S2} AND ({as_int('pass')} = 1 OR {as_int('rush')} = 1)"
_S4 = f"{_S3} AND week <= 16"

CLEAN_FUNNEL_SQL = f"""WITH c AS (
  SELECT count(*) AS c0, count(*) FILTER (WHERE {_S1}) AS c1, count(*) FILTER (WHERE {_S2}) AS c2,
    count(*) FILTER (WHERE {_S3}) AS c3, count(*) FILTER (WHERE {_S4}) AS c4
  FROM plays
)
SELECT 1 AS step, 'raw' AS step_name, c0 AS rows, 0 AS dropped FROM c
UNION ALL SELECT 2, 'regular_season', c1, c0 - c1 FROM c
UNION ALL SELECT 3, 'present_keys', c2, c1 - c2 FROM c
UNION ALL SELECT 4, 'pass_or_rush', c3, c2 - c3 FROM c
UNION ALL SELECT 5, 'week_cap', c4, c3 - c4 FROM c"""

QUARANTINE_REJECTED_PLAYS_SQL = f"""SELECT game_id, play_id, season, week, posteam, defteam, epa,
  CASE WHEN NOT coalesce({_S1}, false) THEN 'not_regular_season'
       WHEN NOT coalesce({present('posteam')} AND {present('defteam')} AND {present('epa')}, false) THEN 'missing_key'
       WHEN NOT coalesce({as_int('pass')} = 1 OR {as_int('rush')} = 1, false) THEN 'not_pass_or_rush'
       WHEN NOT coalesce(week <= 16, false) THEN 'after_week_16'
       WHEN {as_double('epa')} IS NULL THEN 'bad_epa' END AS reason
FROM plays
WHERE NOT coalesce({_S4} AND {as_double('epa')} IS NOT NULL, false)"""

TYPED_RAW_PLAYS_SQL = f"""SELECT
  CASE WHEN {present('game_id')} THEN game_id END AS game_id, play_id, season, week,
  CASE WHEN {present('season_type')} THEN season_type END AS season_type,
  CASE WHEN {present('home_team')} THEN home_team END AS home_team,
  CASE WHEN {present('away_team')} THEN away_team END AS away_team,
  CASE WHEN {present('posteam')} THEN posteam END AS posteam,
  CASE WHEN {present('defteam')} THEN defteam END AS defteam,
  CASE WHEN {present('play_type')} THEN play_type END AS play_type,
  CASE WHEN {present('"desc"')} THEN "desc" END AS "desc",
  {as_int('pass')} AS pass, {as_int('rush')} AS rush, {as_double('epa')} AS epa,
  {as_int('success')} AS success, {as_int('interception')} AS interception,
  {as_int('fumble_lost')} AS fumble_lost, {as_int('qb_dropback')} AS qb_dropback,
  {as_double('vegas_wp')} AS vegas_wp, {as_double('wp')} AS wp, {as_double('wpa')} AS wpa,
  total_home_score, total_away_score, ingest_ts
FROM plays"""

REGISTER_CLEAN_TABLE_SQL = f"WITH {CLEAN_CTE} SELECT 'clean_plays' AS table_name, count(*) AS total_rows FROM clean"

DESCRIBE_CLEAN_SCHEMA_SQL = """SELECT * FROM (VALUES
  (1, 'game_id', 'string'), (2, 'season', 'int'), (3, 'week', 'int'), (4, 'posteam', 'string'),
  (5, 'defteam', 'string'), (6, 'pass', 'int'), (7, 'rush', 'int'), (8, 'epa', 'double'),
  (9, 'success', 'int'), (10, 'interception', 'int'), (11, 'fumble_lost', 'int'),
  (12, 'qb_dropback', 'int'), (13, 'vegas_wp', 'double'), (14, 'wp', 'double'), (15, 'wpa', 'double')
) AS t(position, column_name, data_type)"""

REPAIR_TEAM_CODES_SQL = f"""WITH {ENRICHED_CTE},
games AS (SELECT DISTINCT game_id, upper(trim(home_team)) AS home, upper(trim(away_team)) AS away FROM plays),
teams AS (
  SELECT *, posteam IN (home, away) AS off_known, defteam IN (home, away) AS def_known FROM enriched JOIN games USING (game_id)
)
SELECT game_id, season, week,
  CASE WHEN home <> away AND def_known AND NOT off_known THEN CASE WHEN defteam = home THEN away ELSE home END ELSE posteam END AS posteam,
  CASE WHEN home <> away AND off_known AND NOT def_known THEN CASE WHEN posteam = home THEN away ELSE home END ELSE defteam END AS defteam,
  pass, rush, epa, success, interception, fumble_lost, qb_dropback, vegas_wp, wp, wpa, positive_epa,
  CASE WHEN home = away THEN 'unresolved' WHEN off_known AND def_known AND posteam <> defteam THEN 'none'
    WHEN def_known AND NOT off_known THEN 'posteam' WHEN off_known AND NOT def_known THEN 'defteam' ELSE 'unresolved' END AS repair
FROM teams"""
