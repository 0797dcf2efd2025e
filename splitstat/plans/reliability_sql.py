"""Independent SQL of the split-half reliability jobs (exact statistics)."""

from __future__ import annotations

from splitstat.plans.common_sql import (
    ENRICHED_CTE,
    METRIC_NAMES_CTE,
    METRIC_ROWS_CTE,
    SERIES_CTE,
    pairs_cte,
    pearson,
    split_r_select,
    windows_cte,
)

TEAM_GAME_METRICS_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}
SELECT metric, season, team, game_num, metric_value, plays FROM series"""

SPLIT_HALF_PAIRS_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}, {windows_cte(1, 8)}, {pairs_cte()}
SELECT metric, n_games, season, team, early, late, n_early, n_late FROM pairs"""

SPLIT_HALF_R_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}, {windows_cte(1, 8)}, {pairs_cte()}, {METRIC_NAMES_CTE}
{split_r_select()}"""

STABILITY_LONG_HORIZON_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}, {windows_cte(1, 13)}, {pairs_cte()},
{METRIC_NAMES_CTE}
SELECT m.metric, ns.n_games, coalesce(r.pairs, 0) AS pairs, r.r, r.n_late_mean
FROM metric_names m CROSS JOIN ns
LEFT JOIN (SELECT metric, n_games, count(*) AS pairs, {pearson('early', 'late')} AS r,
             avg(n_late) AS n_late_mean
           FROM pairs GROUP BY metric, n_games) r
  ON r.metric = m.metric AND r.n_games = ns.n_games"""

STABILITY_ROW_WEIGHTED_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}, {windows_cte(1, 8)},
weighted AS (
  SELECT s.metric, ns.n_games, s.season, s.team,
    sum(CASE WHEN s.game_num <= ns.n_games THEN s.total END)
      / sum(CASE WHEN s.game_num <= ns.n_games THEN s.plays END) AS early,
    sum(CASE WHEN s.game_num > ns.n_games AND s.game_num <= 16 THEN s.total END)
      / sum(CASE WHEN s.game_num > ns.n_games AND s.game_num <= 16 THEN s.plays END) AS late
  FROM series s CROSS JOIN ns WHERE s.game_num <= 16
  GROUP BY s.metric, ns.n_games, s.season, s.team
),
pairs AS (SELECT * FROM weighted WHERE early IS NOT NULL AND late IS NOT NULL),
{METRIC_NAMES_CTE}
{split_r_select()}"""

_MERGED_ENRICHED = """merged AS (
  SELECT e.game_id, e.season, e.week, coalesce(ap.team, e.posteam) AS posteam,
    coalesce(ad.team, e.defteam) AS defteam, e.pass, e.rush, e.epa, e.success, e.interception, e.fumble_lost
  FROM enriched e
  LEFT JOIN team_aliases ap ON ap.alias = e.posteam
  LEFT JOIN team_aliases ad ON ad.alias = e.defteam
)"""

ALIAS_MERGED_SPLIT_HALF_R_SQL = (
    f"WITH {ENRICHED_CTE}, {_MERGED_ENRICHED}, "
    + SERIES_CTE.replace("FROM enriched", "FROM merged")
    + f", {windows_cte(1, 8)}, {pairs_cte()}, {METRIC_NAMES_CTE}\n{split_r_select()}"
)

STABILIZATION_POINT_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}, {windows_cte(1, 8)}, {pairs_cte()},
{METRIC_NAMES_CTE},
split_r AS ({split_r_select()})
SELECT metric, 0.5 AS threshold, min(n_games) FILTER (WHERE r >= 0.5) AS stabilizes_at,
  arg_min(r, n_games) FILTER (WHERE r >= 0.5) AS r_at, max(r) AS max_r
FROM split_r GROUP BY metric"""

__all__ = [
    "ALIAS_MERGED_SPLIT_HALF_R_SQL",
    "METRIC_ROWS_CTE",
    "SPLIT_HALF_PAIRS_SQL",
    "SPLIT_HALF_R_SQL",
    "STABILITY_LONG_HORIZON_SQL",
    "STABILITY_ROW_WEIGHTED_SQL",
    "STABILIZATION_POINT_SQL",
    "TEAM_GAME_METRICS_SQL",
]

METRIC_INTERCORRELATION_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}, {windows_cte(1, 8)}, {pairs_cte()},
{METRIC_NAMES_CTE},
metric_pairs AS (
  SELECT a.metric AS metric_a, b.metric AS metric_b FROM metric_names a JOIN metric_names b ON a.metric < b.metric
),
both_values AS (
  SELECT p.n_games, p.metric AS metric_a, q.metric AS metric_b, p.early AS x, q.early AS y
  FROM pairs p JOIN pairs q
    ON p.n_games = q.n_games AND p.season = q.season AND p.team = q.team AND p.metric < q.metric
)
SELECT ns.n_games, mp.metric_a, mp.metric_b, coalesce(r.pairs, 0) AS pairs, r.r
FROM ns CROSS JOIN metric_pairs mp
LEFT JOIN (SELECT n_games, metric_a, metric_b, count(*) AS pairs, {pearson('x', 'y')} AS r
           FROM both_values GROUP BY n_games, metric_a, metric_b) r
  ON r.n_games = ns.n_games AND r.metric_a = mp.metric_a AND r.metric_b = mp.metric_b"""

STABILITY_BY_ERA_SQL = f"""WITH {ENRICHED_CTE}, {SERIES_CTE}, {windows_cte(1, 8)}, {pairs_cte()}
SELECT metric, n_games, CAST(floor(season / 5) * 5 AS INTEGER) AS era_start,
  CAST(floor(season / 5) * 5 + 4 AS INTEGER) AS era_end, count(*) AS pairs, {pearson('early', 'late')} AS r
FROM pairs GROUP BY metric, n_games, floor(season / 5)"""
