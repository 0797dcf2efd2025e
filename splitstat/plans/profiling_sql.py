"""Independent SQL of the profiling jobs."""

from __future__ import annotations

from splitstat.plans.common_sql import CLEAN_CTE, ENRICHED_CTE, as_double, as_int, present

_PROFILED = ["game_id", "season", "week", "season_type", "posteam", "defteam", "play_type", "pass", "rush",
             "epa", "success", "interception", "fumble_lost", "qb_dropback", "vegas_wp", "wp", "wpa"]


def _profile_row(c: str) -> str:
    v = f"CAST({c} AS VARCHAR)"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {v} = '') AS empty_count, count(*) FILTER (WHERE {v} = 'NA') AS na_count, "
        f"count(*) FILTER (WHERE NOT {present(v)}) AS missing_count, "
        f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM plays"
    )


RAW_PROFILE_SQL = "\nUNION ALL ".join(_profile_row(c) for c in _PROFILED)

DISTINCT_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM plays GROUP BY 2"
    for c in ["season", "week", "season_type", "posteam", "defteam", "play_type"]
)


def _distinct(stage: str, table: str, c: str) -> str:
    return (
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, "
        f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM {table}"
    )


DISTINCT_COUNTS_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL ".join(
    _distinct(stage, table, c)
    for stage, table in (("raw", "plays"), ("clean", "clean"))
    for c in ["season", "week", "posteam", "defteam", "game_id"]
)

_FLAGS = ["pass", "rush", "success", "interception", "fumble_lost", "qb_dropback"]

VALUE_DISTRIBUTION_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, count(*) / (SELECT count(*) FROM clean) AS share "
    f"FROM clean GROUP BY {c}"
    for c in _FLAGS
)

_CLEAN_COLS = ["game_id", "season", "week", "posteam", "defteam", "pass", "rush", "epa", "success",
               "interception", "fumble_lost", "qb_dropback", "vegas_wp", "wp", "wpa"]

MISSING_COUNTS_SQL = f"WITH {CLEAN_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS share FROM clean"
    for c in _CLEAN_COLS
)


def _moments(c: str, table: str, expr: str | None = None) -> str:
    x = expr or f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS measure, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
        f"min({x}) AS min, max({x}) AS max FROM {table}"
    )


RAW_SUMMARY_STATS_SQL = "\nUNION ALL ".join(
    [_moments(c, "plays", as_double(c)) for c in ["epa", "wp", "wpa", "vegas_wp"]]
    + [_moments(c, "plays") for c in ["total_home_score", "total_away_score"]]
)

SEASON_COUNTS_SQL = f"WITH {CLEAN_CTE} SELECT season, count(*) AS plays FROM clean GROUP BY season ORDER BY season"

RANGE_STATS_SQL = f"""WITH {CLEAN_CTE}
SELECT 'raw' AS stage, min(season) AS min_season, max(season) AS max_season, min(week) AS min_week,
  max(week) AS max_week FROM plays
UNION ALL SELECT 'clean', min(season), max(season), min(week), max(week) FROM clean"""

_DESCRIBED = ["epa", "wpa", "vegas_wp", "success"]

MEAN_STDDEV_SQL = f"WITH {ENRICHED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT season, '{c}' AS measure, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev FROM enriched GROUP BY season"
    for c in _DESCRIBED
)

MEDIAN_EXACT_SQL = f"WITH {ENRICHED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS measure, count({c}) AS n, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75 "
    f"FROM enriched"
    for c in _DESCRIBED
)

DESCRIPTIVE_STATS_SQL = f"WITH {ENRICHED_CTE}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS measure, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median "
    f"FROM enriched"
    for c in _DESCRIBED
)

MODE_VALUES_SQL = f"""WITH {ENRICHED_CTE},
vals AS (
  SELECT 'success' AS measure, CAST(success AS DOUBLE) AS value FROM enriched
  UNION ALL SELECT 'positive_epa', CAST(positive_epa AS DOUBLE) FROM enriched
  UNION ALL SELECT 'epa_rounded', round(epa, 1) FROM enriched
),
counts AS (SELECT measure, value, count(*) AS n FROM vals WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY n DESC, value ASC) AS rk FROM counts)
SELECT measure, value AS mode, n FROM ranked WHERE rk = 1"""

EPA_HISTOGRAM_SQL = f"""WITH {ENRICHED_CTE}
SELECT round(epa, 1) AS epa_rounded, count(*) AS n, count(*) / (SELECT count(*) FROM enriched) AS share
FROM enriched GROUP BY 1"""

POSITIVE_EPA_DISTRIBUTION_SQL = f"""WITH {ENRICHED_CTE}
SELECT positive_epa, count(*) AS n FROM enriched GROUP BY 1 ORDER BY 1"""

TEAM_SEASON_STATS_SQL = f"""WITH {ENRICHED_CTE}
SELECT season, posteam, count(*) AS plays, avg(epa) AS mean_epa, avg(success) AS success_rate,
  avg(positive_epa) AS positive_epa_rate, avg(interception) AS int_rate, avg(fumble_lost) AS fumble_rate,
  avg(interception) + avg(fumble_lost) AS turnover_rate
FROM enriched GROUP BY season, posteam"""

KEYED_RECORD_COUNT_SQL = f"""WITH {CLEAN_CTE}
SELECT 'raw' AS source, 'record' AS key, count(*) AS records FROM plays
UNION ALL SELECT 'clean', 'record', count(*) FROM clean"""

TEAM_CODE_NORMALIZATION_SQL = f"""WITH {CLEAN_CTE},
codes AS (SELECT posteam AS raw_code FROM clean UNION ALL SELECT defteam FROM clean)
SELECT raw_code, upper(trim(raw_code)) AS normalized, count(*) AS rows,
  upper(trim(raw_code)) <> raw_code AS changed
FROM codes GROUP BY raw_code"""

TURNOVER_RATE_TWO_WAYS_SQL = f"""WITH {ENRICHED_CTE},
t AS (
  SELECT season, posteam, avg(interception) + avg(fumble_lost) AS rate_sum_of_means,
    avg(CASE WHEN interception IS NOT NULL AND fumble_lost IS NOT NULL THEN interception + fumble_lost END)
      AS rate_mean_of_sum,
    count(*) FILTER (WHERE interception IS NOT NULL AND fumble_lost IS NOT NULL) AS n_both
  FROM enriched GROUP BY season, posteam
)
SELECT *, CASE WHEN rate_sum_of_means IS NULL AND rate_mean_of_sum IS NULL THEN false
  WHEN rate_sum_of_means IS NULL OR rate_mean_of_sum IS NULL THEN true
  ELSE abs(rate_sum_of_means - rate_mean_of_sum) > 1e-12 END AS differs
FROM t"""

DUPLICATE_PLAY_AUDIT_SQL = f"""WITH {CLEAN_CTE},
per_play AS (SELECT season, game_id, play_id, count(*) AS copies FROM plays GROUP BY ALL),
feed AS (
  SELECT season, sum(copies) AS rows, count(*) AS distinct_plays,
    count(*) FILTER (WHERE copies > 1) AS repeated_groups
  FROM per_play GROUP BY season
),
clean_groups AS (
  SELECT season, count(*) AS copies FROM clean
  GROUP BY game_id, season, week, posteam, defteam, pass, rush, epa, success, interception, fumble_lost,
    qb_dropback, vegas_wp, wp, wpa
),
clean_extra AS (SELECT season, sum(copies) - count(*) AS clean_extra_rows FROM clean_groups GROUP BY season)
SELECT f.season, f.rows, f.distinct_plays, f.repeated_groups, f.rows - f.distinct_plays AS extra_rows,
  coalesce(c.clean_extra_rows, 0) AS clean_extra_rows
FROM feed f LEFT JOIN clean_extra c ON c.season = f.season"""
