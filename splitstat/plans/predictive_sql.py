"""Independent SQL of the predictive-validity jobs (exact statistics)."""

from __future__ import annotations

from splitstat.plans.common_sql import (
    ENRICHED_CTE,
    GAME_RESULTS_CTE,
    METRIC_NAMES_CTE,
    SERIES_CTE,
    pairs_cte,
    pearson,
    split_r_select,
    team_results_cte,
    windows_cte,
)


def _outcome_pairs(max_week: int | None = None) -> str:
    return f"""{ENRICHED_CTE}, {SERIES_CTE}, {GAME_RESULTS_CTE}, {team_results_cte(max_week)},
ns AS (SELECT * FROM (VALUES (6), (8)) AS t(n_games)),
early_values AS (
  SELECT s.metric, ns.n_games, s.season, s.team,
    avg(CASE WHEN s.game_num <= ns.n_games THEN s.metric_value END) AS early_value
  FROM series s CROSS JOIN ns WHERE s.game_num <= 16
  GROUP BY s.metric, ns.n_games, s.season, s.team
  HAVING avg(CASE WHEN s.game_num <= ns.n_games THEN s.metric_value END) IS NOT NULL
),
outcomes AS (
  SELECT t.season, t.team, ns.n_games,
    sum(CASE WHEN t.game_num <= ns.n_games THEN t.point_diff END) AS early_point_diff,
    sum(CASE WHEN t.game_num > ns.n_games THEN t.win END) AS late_wins,
    sum(CASE WHEN t.game_num > ns.n_games THEN t.point_diff END) AS late_point_diff
  FROM team_results t CROSS JOIN ns WHERE t.game_num <= 16
  GROUP BY t.season, t.team, ns.n_games
),
outcome_pairs AS (
  SELECT e.metric, e.n_games, e.season, e.team, e.early_value, o.late_wins, o.late_point_diff
  FROM early_values e JOIN outcomes o ON o.season = e.season AND o.team = e.team AND o.n_games = e.n_games
  WHERE o.late_wins IS NOT NULL
  UNION ALL
  SELECT 'point_diff_baseline', n_games, season, team, CAST(early_point_diff AS DOUBLE), late_wins,
    late_point_diff
  FROM outcomes WHERE late_wins IS NOT NULL AND early_point_diff IS NOT NULL
),
all_metrics AS (
  SELECT * FROM (VALUES ('off_pass_epa'), ('off_rush_epa'), ('def_pass_epa'), ('def_rush_epa'),
    ('off_success'), ('def_success'), ('turnover_rate'), ('point_diff_baseline')) AS t(metric)
),
pred_r AS (
  SELECT m.metric, ns.n_games, coalesce(r.team_seasons, 0) AS team_seasons, r.r_wins, r.r_point_diff
  FROM all_metrics m CROSS JOIN ns
  LEFT JOIN (SELECT metric, n_games, count(*) AS team_seasons,
               {pearson('early_value', 'late_wins')} AS r_wins,
               {pearson('early_value', 'late_point_diff')} AS r_point_diff
             FROM outcome_pairs GROUP BY metric, n_games) r
    ON r.metric = m.metric AND r.n_games = ns.n_games
)"""


EARLY_OUTCOME_PAIRS_SQL = f"WITH {_outcome_pairs()} SELECT * FROM outcome_pairs"

PREDICTIVE_R_SQL = f"WITH {_outcome_pairs()} SELECT * FROM pred_r"

PREDICTIVE_ALIGNED_WINDOWS_SQL = f"WITH {_outcome_pairs(16)} SELECT * FROM pred_r"

VS_BASELINE_SQL = f"""WITH {_outcome_pairs()},
base AS (SELECT n_games, r_wins AS baseline_r_wins, r_point_diff AS baseline_r_pd FROM pred_r
         WHERE metric = 'point_diff_baseline')
SELECT p.metric, p.n_games, p.r_wins, p.r_point_diff, b.baseline_r_wins, b.baseline_r_pd,
  abs(p.r_wins) - b.baseline_r_wins AS delta_wins, abs(p.r_point_diff) - b.baseline_r_pd AS delta_pd,
  coalesce(abs(p.r_point_diff) - b.baseline_r_pd > 0, false) AS beats_baseline
FROM pred_r p LEFT JOIN base b ON b.n_games = p.n_games
WHERE p.metric <> 'point_diff_baseline'"""

PREDICTIVE_CURVES_LABELLED_SQL = f"""WITH {_outcome_pairs()},
base AS (SELECT n_games, r_point_diff AS baseline_r_pd FROM pred_r WHERE metric = 'point_diff_baseline'),
rows AS (
  SELECT p.metric, p.n_games, p.r_wins, p.r_point_diff, b.baseline_r_pd,
    coalesce(abs(p.r_point_diff) - b.baseline_r_pd > 0, false) AS beats_baseline
  FROM pred_r p LEFT JOIN base b ON b.n_games = p.n_games WHERE p.metric <> 'point_diff_baseline'
  UNION ALL
  SELECT metric, n_games, r_wins, r_point_diff, r_point_diff, false FROM pred_r
  WHERE metric = 'point_diff_baseline'
)
SELECT r.metric, coalesce(l.label, r.metric) AS label, r.n_games, r.r_wins, r.r_point_diff, r.baseline_r_pd,
  r.beats_baseline
FROM rows r LEFT JOIN metric_labels l ON l.metric = r.metric"""

RANK_METRICS_AT_N_SQL = f"""WITH {_outcome_pairs()}, {windows_cte(1, 8).replace('ns AS', 'ns8 AS')},
split_pairs AS (
  SELECT s.metric, ns8.n_games, s.season, s.team,
    avg(CASE WHEN s.game_num <= ns8.n_games THEN s.metric_value END) AS early,
    avg(CASE WHEN s.game_num > ns8.n_games AND s.game_num <= 16 THEN s.metric_value END) AS late
  FROM series s CROSS JOIN ns8 WHERE s.game_num <= 16 GROUP BY s.metric, ns8.n_games, s.season, s.team
),
stab AS (
  SELECT metric, {pearson('early', 'late')} AS stability_r FROM split_pairs
  WHERE n_games = 6 AND early IS NOT NULL AND late IS NOT NULL GROUP BY metric
),
{METRIC_NAMES_CTE},
both_r AS (
  SELECT m.metric, s.stability_r, abs(p.r_point_diff) AS pd_r
  FROM metric_names m LEFT JOIN stab s ON s.metric = m.metric
  LEFT JOIN pred_r p ON p.metric = m.metric AND p.n_games = 6
)
SELECT metric, 6 AS n_games, stability_r, rank() OVER (ORDER BY stability_r DESC NULLS LAST) AS stability_rank,
  pd_r, rank() OVER (ORDER BY pd_r DESC NULLS LAST) AS predictive_rank
FROM both_r"""

__all__ = [
    "EARLY_OUTCOME_PAIRS_SQL",
    "PREDICTIVE_ALIGNED_WINDOWS_SQL",
    "PREDICTIVE_CURVES_LABELLED_SQL",
    "PREDICTIVE_R_SQL",
    "RANK_METRICS_AT_N_SQL",
    "VS_BASELINE_SQL",
    "pairs_cte",
    "split_r_select",
]
