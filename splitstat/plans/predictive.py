"""Predictive-validity jobs and the reports built on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.metrics import BASELINE_METRIC, LAST_GAME, PREDICTIVE_WINDOWS, STABILITY_WINDOWS
from splitstat.operators import predictive as ops
from splitstat.operators import reports
from splitstat.operators.bootstrap import DEFAULT_REPLICATES, DEFAULT_SEED
from splitstat.operators.forecast import leave_one_out, root_mean_squared_errors
from splitstat.operators.sequence import game_results, team_game_results
from splitstat.operators.series import split_half_r
from splitstat.plans.io import job_output, read_metric_labels, read_plays, write_table
from splitstat.plans.reliability import METRIC_NAMES, series_from, stability_table
from splitstat.session import materialize

log = logging.getLogger(__name__)

WEEK_CAP = 16


def results_from(spark: SparkSession, data_dir: str, max_week: int | None = None) -> DataFrame:
    """Numbered team results; the games are written once, as numbering reads them twice."""
    return team_game_results(materialize(game_results(read_plays(spark, data_dir)), "game-results"), max_week)


def outcome_pairs_from(spark: SparkSession, data_dir: str, align_windows: bool = False,
                       series: DataFrame | None = None) -> DataFrame:
    """Early values paired with late outcomes for N in {6, 8}.

    With ``align_windows`` the outcomes obey the metrics' week cap before
    game numbering, so both windows cover the same games.  ``series`` is the
    metric series, if the caller has it.
    """
    results = results_from(spark, data_dir, WEEK_CAP if align_windows else None)
    series = series_from(spark, data_dir) if series is None else series
    return materialize(ops.early_outcome_pairs(series, results, PREDICTIVE_WINDOWS, LAST_GAME), "outcome-pairs")


def early_outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_pairs_from(spark, data_dir)


def predictive_r(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.predictive_r(outcome_pairs_from(spark, data_dir), METRIC_NAMES, PREDICTIVE_WINDOWS)


def predictive_aligned_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.predictive_r(outcome_pairs_from(spark, data_dir, align_windows=True), METRIC_NAMES,
                            PREDICTIVE_WINDOWS)


def predictive_table(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES,
                     seed: int = DEFAULT_SEED, draws: str = "hash") -> DataFrame:
    return ops.predictive_report(outcome_pairs_from(spark, data_dir), METRIC_NAMES, PREDICTIVE_WINDOWS,
                                 replicates, seed, draws)


def predictive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the predictive result table, written and read back."""
    return write_table(predictive_table(spark, data_dir), job_output(spark, "predictive_report", "predictive"),
                       publish_as="predictive_results")


def replayed_draw_predictive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the predictive table with bootstrap picks replayed from a
    ``java.util.Random`` seeded with 42 per (metric, N), over team-seasons in
    (season, team) order; wins and point margin share the picks, as two
    loops over the same pairs with the same seed would."""
    return predictive_table(spark, data_dir, draws="sequence")


def baseline_validity(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    pairs = outcome_pairs_from(spark, data_dir).where(F.col("metric") == BASELINE_METRIC)
    exact = ops.predictive_r(pairs, [], PREDICTIVE_WINDOWS).select(
        "n_games", "team_seasons", F.col("r_wins").alias("r_point_wins"), F.col("r_point_diff").alias("r_point_pd")
    )
    boot = ops.predictive_report(pairs, [], PREDICTIVE_WINDOWS, replicates, seed).drop("metric", "team_seasons")
    return exact.join(boot, "n_games", "left").select(
        "n_games", "team_seasons", "r_point_wins", "r_point_pd", "r_wins", "ci_lower_wins", "ci_upper_wins",
        "r_point_diff", "ci_lower_pd", "ci_upper_pd",
    )


def vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vs_baseline(predictive_r(spark, data_dir))


def rank_metrics_at_n(spark: SparkSession, data_dir: str, n_games: int = 6) -> DataFrame:
    series = materialize(series_from(spark, data_dir), "series")
    later = ops.predictive_r(outcome_pairs_from(spark, data_dir, series=series), METRIC_NAMES, PREDICTIVE_WINDOWS)
    return reports.rank_metrics(split_half_r(series, METRIC_NAMES, STABILITY_WINDOWS), later, n_games)


def baseline_difference_test(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Query: whether any metric foretells the later margin better than the early
    margin does, with an interval for the difference."""
    return ops.difference_from_baseline(outcome_pairs_from(spark, data_dir), METRIC_NAMES, PREDICTIVE_WINDOWS, replicates, seed)


def rest_of_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: each team's remaining margin as forecast from its early metrics and
    early margin, and from the early margin alone, by models that never saw the
    season.  The errors of both are logged."""
    predictors = [*METRIC_NAMES, BASELINE_METRIC]
    wide = outcome_pairs_from(spark, data_dir).groupBy("n_games", "season", "team", "late_point_diff").pivot("metric", predictors).agg(F.max("early_value"))
    models = {"predicted": predictors, "base_predicted": [BASELINE_METRIC]}
    found = materialize(leave_one_out(wide, "n_games", "season", predictors, "late_point_diff", models).select(
        "n_games", "season", "team", F.col("late_point_diff").alias("actual"), *models, "train_rows"), "forecasts")
    for row in root_mean_squared_errors(found, "n_games", "actual", list(models)).orderBy("n_games").collect():
        log.info("after %d games, root mean squared error: %s with all metrics, %s with the margin alone", *row)
    return found


QUADRANT_WINDOW = 6


def quadrant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: metrics placed by stability and predictive power at N=6.

    Only that window size is bootstrapped.  A group's draws depend on the
    seed and its size alone, so the values equal those of the full
    stability and predictive tables at N=6.
    """
    ns = (QUADRANT_WINDOW,)
    series = materialize(series_from(spark, data_dir), "series")
    stability = stability_table(series, ns=ns)
    pairs = outcome_pairs_from(spark, data_dir, series=series).where(F.col("n_games") == QUADRANT_WINDOW)
    predictive = ops.predictive_report(pairs, METRIC_NAMES, ns, DEFAULT_REPLICATES, DEFAULT_SEED)
    return reports.quadrant_table(stability, predictive, QUADRANT_WINDOW)


def predictive_curves_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = predictive_r(spark, data_dir)
    return reports.predictive_curves(reports.vs_baseline(pred), pred, read_metric_labels(spark, data_dir))
