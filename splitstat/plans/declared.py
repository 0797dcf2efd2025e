"""Judging metrics that a user declares over the play columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.metrics import DECLARED_METRICS, PREDICTIVE_WINDOWS, MetricSpec, check_metrics
from splitstat.operators import adjust, predictive
from splitstat.operators.sequence import game_results, team_game_results
from splitstat.plans.io import enriched_from, read_plays
from splitstat.plans.opponent import adjusted_split_half
from splitstat.session import materialize


def custom_metric_report(spark: SparkSession, data_dir: str, metrics: Sequence[MetricSpec] = DECLARED_METRICS) -> DataFrame:
    """Query: reliability of declared metrics, as they are and adjusted for the
    opponent, and their correlation with later results.

    One pass over the plays sums up every (condition, column) of the metrics.
    ``team_seasons``, ``r_wins`` and ``r_point_diff`` are null for window sizes
    that leave too few later games.
    """
    enriched = enriched_from(spark, data_dir)
    check_metrics(metrics, enriched)
    names = [m.name for m in metrics]
    series = materialize(adjust.adjusted_series(enriched, metrics), "declared-metrics")
    half = adjusted_split_half(series, names).withColumnsRenamed({"pairs_raw": "pairs", "r_raw": "r"})
    outcomes = predictive.early_outcome_pairs(series.withColumnRenamed("raw_value", "metric_value"),
                                              team_game_results(game_results(read_plays(spark, data_dir))), PREDICTIVE_WINDOWS)
    later = predictive.predictive_r(outcomes, names, PREDICTIVE_WINDOWS)
    return half.join(later, ["metric", "n_games"], "left").select(
        "metric", "n_games", "pairs", "r", "pairs_adj", "r_adj", "team_seasons", "r_wins", "r_point_diff")
