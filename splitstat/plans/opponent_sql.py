"""Independent SQL of the opponent-adjustment jobs, computed at play level."""

from __future__ import annotations

from splitstat.plans.common_sql import ENRICHED_CTE, NUMBERS_CTE, pearson, windows_cte

LOO_CTE = """q_rows AS (
  SELECT 'def_pass_epa' AS quality, season, defteam AS team, game_id, epa AS v FROM enriched WHERE pass = 1
  UNION ALL SELECT 'def_rush_epa', season, defteam, game_id, epa FROM enriched WHERE rush = 1
  UNION ALL SELECT 'def_success', season, defteam, game_id, CAST(success AS DOUBLE) FROM enriched
  UNION ALL SELECT 'off_pass_epa', season, posteam, game_id, epa FROM enriched WHERE pass = 1
  UNION ALL SELECT 'off_rush_epa', season, posteam, game_id, epa FROM enriched WHERE rush = 1
  UNION ALL SELECT 'off_success', season, posteam, game_id, CAST(success AS DOUBLE) FROM enriched
),
per_game AS (
  SELECT quality, season, team, game_id, sum(v) AS game_sum, count(v) AS game_count
  FROM q_rows GROUP BY quality, season, team, game_id
),
loo AS (
  SELECT *, (sum(game_sum) OVER w - game_sum) / nullif(sum(game_count) OVER w - game_count, 0) AS loo_avg
  FROM per_game WINDOW w AS (PARTITION BY quality, season, team)
)"""


def _adj(metric: str, side: str, team: str, opp: str, quality: str, value: str, where: str) -> str:
    return (
        f"SELECT '{metric}' AS metric, '{side}' AS side, e.season, e.{team} AS team, e.week, e.game_id, "
        f"{value} AS raw, {value} - q.loo_avg AS adj FROM enriched e "
        f"LEFT JOIN loo q ON q.quality = '{quality}' AND q.season = e.season AND q.team = e.{opp} "
        f"AND q.game_id = e.game_id {where}"
    )


ADJ_SERIES_CTE = f"""{NUMBERS_CTE},
adj_rows AS (
  {_adj('off_pass_epa', 'off', 'posteam', 'defteam', 'def_pass_epa', 'e.epa', 'WHERE e.pass = 1')}
  UNION ALL {_adj('off_rush_epa', 'off', 'posteam', 'defteam', 'def_rush_epa', 'e.epa', 'WHERE e.rush = 1')}
  UNION ALL {_adj('def_pass_epa', 'def', 'defteam', 'posteam', 'off_pass_epa', 'e.epa', 'WHERE e.pass = 1')}
  UNION ALL {_adj('def_rush_epa', 'def', 'defteam', 'posteam', 'off_rush_epa', 'e.epa', 'WHERE e.rush = 1')}
  UNION ALL {_adj('off_success', 'off', 'posteam', 'defteam', 'def_success', 'CAST(e.success AS DOUBLE)', '')}
  UNION ALL {_adj('def_success', 'def', 'defteam', 'posteam', 'off_success', 'CAST(e.success AS DOUBLE)', '')}
),
adj_series AS (
  SELECT r.metric, r.season, r.team, n.game_num, avg(r.raw) AS raw_value, avg(r.adj) AS adj_value
  FROM adj_rows r JOIN numbers n ON n.side = r.side AND n.season = r.season AND n.team = r.team
    AND n.week = r.week AND n.game_id = r.game_id
  GROUP BY r.metric, r.season, r.team, n.game_num
  HAVING count(r.raw) > 0
)"""


def _variant_pairs(value: str) -> str:
    return f"""SELECT s.metric, ns.n_games, s.season, s.team,
    avg(CASE WHEN s.game_num <= ns.n_games THEN s.{value} END) AS early,
    avg(CASE WHEN s.game_num > ns.n_games AND s.game_num <= 16 THEN s.{value} END) AS late
  FROM adj_series s CROSS JOIN ns WHERE s.game_num <= 16 GROUP BY s.metric, ns.n_games, s.season, s.team"""


LOO_OPPONENT_QUALITY_SQL = f"""WITH {ENRICHED_CTE}, {LOO_CTE}
SELECT quality, season, team, game_id, game_sum, game_count, loo_avg FROM loo"""

ADJUSTED_TEAM_GAME_METRICS_SQL = f"""WITH {ENRICHED_CTE}, {LOO_CTE}, {ADJ_SERIES_CTE}
SELECT metric, season, team, game_num, raw_value, adj_value FROM adj_series"""

ADJUSTED_SPLIT_HALF_R_SQL = f"""WITH {ENRICHED_CTE}, {LOO_CTE}, {ADJ_SERIES_CTE}, {windows_cte(1, 8)},
raw_pairs AS ({_variant_pairs('raw_value')}),
adj_pairs AS ({_variant_pairs('adj_value')}),
raw_r AS (SELECT metric, n_games, count(*) AS pairs, {pearson('early', 'late')} AS r FROM raw_pairs
          WHERE early IS NOT NULL AND late IS NOT NULL GROUP BY metric, n_games),
adj_r AS (SELECT metric, n_games, count(*) AS pairs, {pearson('early', 'late')} AS r FROM adj_pairs
          WHERE early IS NOT NULL AND late IS NOT NULL GROUP BY metric, n_games),
names AS (SELECT * FROM (VALUES ('off_pass_epa'), ('off_rush_epa'), ('def_pass_epa'), ('def_rush_epa'),
  ('off_success'), ('def_success')) AS t(metric))
SELECT m.metric, ns.n_games, coalesce(a.pairs, 0) AS pairs_raw, a.r AS r_raw, coalesce(b.pairs, 0) AS pairs_adj,
  b.r AS r_adj, b.r - a.r AS diff
FROM names m CROSS JOIN ns
LEFT JOIN raw_r a ON a.metric = m.metric AND a.n_games = ns.n_games
LEFT JOIN adj_r b ON b.metric = m.metric AND b.n_games = ns.n_games"""

ADJUST_EFFECT_SUMMARY_SQL = f"""WITH r AS ({ADJUSTED_SPLIT_HALF_R_SQL})
SELECT metric, count(diff) AS n, avg(diff) AS mean_diff, min(diff) AS min_diff, max(diff) AS max_diff,
  count(*) FILTER (WHERE diff > 0) AS n_helps, count(*) FILTER (WHERE diff < -0.03) AS n_big_loss
FROM r GROUP BY metric"""


def _q(quality: str, team: str) -> str:
    return (
        f"LEFT JOIN loo q_{quality} ON q_{quality}.quality = '{quality}' AND q_{quality}.season = e.season "
        f"AND q_{quality}.team = e.{team} AND q_{quality}.game_id = e.game_id"
    )


ADJUSTED_PLAYS_SQL = f"""WITH {ENRICHED_CTE}, {LOO_CTE}
SELECT e.game_id, e.season, e.posteam, e.defteam, e.pass, e.rush, e.epa, e.success,
  e.epa - q_def_pass_epa.loo_avg AS adj_off_pass_epa,
  e.epa - q_def_rush_epa.loo_avg AS adj_off_rush_epa,
  e.success - q_def_success.loo_avg AS adj_off_success,
  e.epa - q_off_pass_epa.loo_avg AS adj_def_pass_epa,
  e.epa - q_off_rush_epa.loo_avg AS adj_def_rush_epa,
  e.success - q_off_success.loo_avg AS adj_def_success
FROM enriched e
{_q('def_pass_epa', 'defteam')}
{_q('def_rush_epa', 'defteam')}
{_q('def_success', 'defteam')}
{_q('off_pass_epa', 'posteam')}
{_q('off_rush_epa', 'posteam')}
{_q('off_success', 'posteam')}"""
