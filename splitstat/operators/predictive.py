"""Predictive validity: early-season metric values against later results.

Outcomes come from game results: each team's wins and point margin over
games N < game_num <= 16.  The naive baseline is the team's own early point
margin (sum over game_num <= N), treated as one more metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitstat.metrics import BASELINE_METRIC, LAST_GAME
from splitstat.operators.bootstrap import LOWER_Q, UPPER_Q, bootstrap_pearson, order_statistic, replicate_correlations
from splitstat.operators.series import metric_grid, pearson_by_group, window_values

PAIR_KEYS = ["metric", "n_games", "season", "team"]


def early_values(series: DataFrame, ns: Sequence[int], last_game: int = LAST_GAME) -> DataFrame:
    """(metric, n_games, season, team, early_value): unweighted mean of the
    game values with game_num <= N, whatever the late window holds."""
    w = window_values(series, ["metric", "season", "team"], ["metric_value"], ns, last_game)
    return w.where(F.col("metric_value_early").isNotNull()).select(
        "metric", "n_games", "season", "team", F.col("metric_value_early").alias("early_value")
    )


def outcome_windows(team_results: DataFrame, ns: Sequence[int], last_game: int = LAST_GAME) -> DataFrame:
    """Per (season, team, n_games): early point-margin sum and late wins and
    point margin over N < game_num <= last_game (null without late games)."""
    rows = team_results.where(F.col("game_num") <= last_game).withColumn(
        "n_games", F.explode(F.array(*[F.lit(int(n)) for n in ns]))
    )
    early = F.col("game_num") <= F.col("n_games")
    return rows.groupBy("season", "team", "n_games").agg(
        F.sum(F.when(early, F.col("point_diff"))).cast("long").alias("early_point_diff"),
        F.sum(F.when(~early, F.col("win"))).cast("long").alias("late_wins"),
        F.sum(F.when(~early, F.col("point_diff"))).cast("long").alias("late_point_diff"),
    )


def early_outcome_pairs(series: DataFrame, team_results: DataFrame, ns: Sequence[int],
                        last_game: int = LAST_GAME) -> DataFrame:
    """Early metric (and baseline) values paired with late outcomes."""
    outcomes = outcome_windows(team_results, ns, last_game).where(F.col("late_wins").isNotNull())
    # Both sides have a row per team-season, too many to broadcast.
    metrics = early_values(series, ns, last_game).join(outcomes.hint("merge"), ["season", "team", "n_games"]).select(
        *PAIR_KEYS, "early_value", "late_wins", "late_point_diff"
    )
    baseline = outcomes.where(F.col("early_point_diff").isNotNull()).select(
        F.lit(BASELINE_METRIC).alias("metric"),
        "n_games",
        "season",
        "team",
        F.col("early_point_diff").cast("double").alias("early_value"),
        "late_wins",
        "late_point_diff",
    )
    return metrics.unionByName(baseline).withColumn("n_games", F.col("n_games").cast("int"))


def predictive_r(pairs: DataFrame, metric_names: Sequence[str], ns: Sequence[int]) -> DataFrame:
    """Exact Pearson r of early values with late wins and late margin."""
    wins = pearson_by_group(pairs, ["metric", "n_games"], "early_value", "late_wins", "team_seasons", "r_wins")
    pd = pearson_by_group(pairs, ["metric", "n_games"], "early_value", "late_point_diff", "_n", "r_point_diff")
    grid = metric_grid(pairs.sparkSession, list(metric_names) + [BASELINE_METRIC], ns)
    return (
        grid.join(wins, ["metric", "n_games"], "left")
        .join(pd.drop("_n"), ["metric", "n_games"], "left")
        .select(
            "metric",
            "n_games",
            F.coalesce(F.col("team_seasons"), F.lit(0)).cast("long").alias("team_seasons"),
            "r_wins",
            "r_point_diff",
        )
    )


def difference_from_baseline(pairs: DataFrame, metric_names: Sequence[str], ns: Sequence[int],
                             replicates: int, seed: int) -> DataFrame:
    """How much better than the baseline each metric foretells the late margin.

    Both correlations are taken over the team-seasons that have both early values
    and from the same resamples of them, so what moves both cancels out.  The
    metric's correlation counts without its sign.
    """
    early = pairs.select("n_games", "season", "team", "late_point_diff", "metric", "early_value")
    baseline = early.where(F.col("metric") == BASELINE_METRIC).select("n_games", "season", "team", F.col("early_value").alias("baseline"))
    both = early.where(F.col("metric") != BASELINE_METRIC).join(baseline, ["n_games", "season", "team"])
    exact, drawn = replicate_correlations(both, ["metric", "n_games"], "late_point_diff", ["early_value", "baseline"],
                                          ["season", "team"], replicates, seed)
    diff = F.abs("_r0") - F.col("_r1")
    spread = drawn.groupBy("_g").agg(F.array_sort(F.collect_list(diff)).alias("_diffs"), F.avg((diff > 0).cast("double")).alias("share_better"))
    grid = metric_grid(pairs.sparkSession, metric_names, ns)
    known = F.col("_r0").isNotNull() & F.col("_r1").isNotNull()
    return grid.join(exact.join(spread, "_g", "left"), ["metric", "n_games"], "left").select(
        "metric", "n_games", F.coalesce("_m", F.lit(0)).cast("long").alias("team_seasons"),
        F.when(known, F.abs("_r0")).alias("r_metric"), F.when(known, F.col("_r1")).alias("r_baseline"), diff.alias("diff"),
        *[F.when(known, v).alias(name) for name, v in (
            ("ci_lower", order_statistic(F.col("_diffs"), LOWER_Q)), ("ci_upper", order_statistic(F.col("_diffs"), UPPER_Q)),
            ("share_better", F.col("share_better")))])


def predictive_report(pairs: DataFrame, metric_names: Sequence[str], ns: Sequence[int],
                      replicates: int, seed: int, draws: str = "hash") -> DataFrame:
    """Bootstrap means and intervals of both predictive correlations."""
    boot = bootstrap_pearson(
        pairs, ["metric", "n_games"], "early_value", ["late_wins", "late_point_diff"],
        ["season", "team"], replicates, seed, draws,
    )
    grid = metric_grid(pairs.sparkSession, list(metric_names) + [BASELINE_METRIC], ns)
    return grid.join(boot, ["metric", "n_games"], "left").select(
        "metric",
        "n_games",
        F.col("late_wins_boot_mean").alias("r_wins"),
        F.col("late_wins_ci_lower").alias("ci_lower_wins"),
        F.col("late_wins_ci_upper").alias("ci_upper_wins"),
        F.col("late_point_diff_boot_mean").alias("r_point_diff"),
        F.col("late_point_diff_ci_lower").alias("ci_lower_pd"),
        F.col("late_point_diff_ci_upper").alias("ci_upper_pd"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("team_seasons"),
    )
