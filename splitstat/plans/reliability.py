"""Split-half reliability jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.metrics import (
    LAST_GAME,
    LONG_HORIZON_WINDOWS,
    STABILITY_WINDOWS,
    STANDARD_METRICS,
)
from splitstat.operators import reports
from splitstat.operators.aliases import merge_matchups
from splitstat.operators.bootstrap import (
    DEFAULT_REPLICATES,
    DEFAULT_SEED,
    bootstrap_pearson,
    poisson_bootstrap_pearson,
)
from splitstat.operators.sequence import matchup_totals, number_games, team_game_totals, team_games
from splitstat.operators.series import (
    consecutive_seasons,
    early_value_correlations,
    metric_grid,
    metric_series,
    pearson_by_group,
    row_weighted_window_values,
    split_half_pairs as pairs_of,
    split_half_r as split_r_of,
    split_half_r_by_era,
    window_values,
)
from splitstat.plans.io import enriched_from, job_output, read_metric_labels, read_team_aliases, write_table
from splitstat.session import materialize
from splitstat.sources.results_csv import merge_text_parts, read_results_csv, write_results_csv

METRIC_NAMES = [m.name for m in STANDARD_METRICS]


def series_from(spark: SparkSession, data_dir: str, metrics=STANDARD_METRICS) -> DataFrame:
    """The metric series.  Numbering reads the team games twice, so they are
    written once and the plays scanned once."""
    games = materialize(team_game_totals(enriched_from(spark, data_dir), metrics), "team-games")
    return metric_series(number_games(games), metrics)


def team_game_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_from(spark, data_dir).select(
        "metric", "season", "team", "game_num", "metric_value", "plays"
    )


def split_half_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_of(series_from(spark, data_dir), STABILITY_WINDOWS)


def split_half_r(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_r_of(series_from(spark, data_dir), METRIC_NAMES, STABILITY_WINDOWS)


def bootstrap_ci(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Query: bootstrap means and 95% intervals of the split-half pairs."""
    pairs = pairs_of(series_from(spark, data_dir), STABILITY_WINDOWS)
    return bootstrap_pearson(pairs, ["metric", "n_games"], "early", "late", ["season", "team"],
                             replicates, seed).select(
        "metric", "n_games", "pairs", "boot_mean", "ci_lower", "ci_upper", "replicates"
    )


def stability_table(series: DataFrame, replicates: int = DEFAULT_REPLICATES,
                    seed: int = DEFAULT_SEED, ns=STABILITY_WINDOWS,
                    metric_names=METRIC_NAMES, draws: str = "hash") -> DataFrame:
    """Split-half reliability per metric and N: exact r and bootstrap."""
    pairs = pairs_of(series, ns)
    boot = bootstrap_pearson(pairs, ["metric", "n_games"], "early", "late", ["season", "team"],
                             replicates, seed, draws)
    grid = metric_grid(series.sparkSession, metric_names, ns)
    return (
        grid.join(boot, ["metric", "n_games"], "left")
        .select(
            "metric",
            "n_games",
            F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
            "r_point",
            F.col("boot_mean").alias("correlation"),
            "ci_lower",
            "ci_upper",
        )
    )


def stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the stability result table, written and read back."""
    table = stability_table(series_from(spark, data_dir))
    return write_table(table, job_output(spark, "stability_report", "stability"), publish_as="stability_results")


def replayed_draw_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the stability table with bootstrap picks replayed from a
    ``java.util.Random`` seeded with 42 for every (metric, N), drawing
    ``nextInt(m)`` m times per replicate over the team-seasons in
    (season, team) order, 1000 replicates.  This reproduces, pick for pick,
    intervals computed by such a loop over the same ordered pairs."""
    return stability_table(series_from(spark, data_dir), draws="sequence")


def stability_row_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    w = row_weighted_window_values(series_from(spark, data_dir), ["metric", "season", "team"], STABILITY_WINDOWS)
    pairs = w.where(F.col("early").isNotNull() & F.col("late").isNotNull())
    r = pearson_by_group(pairs, ["metric", "n_games"], "early", "late")
    grid = metric_grid(spark, METRIC_NAMES, STABILITY_WINDOWS)
    return grid.join(r, ["metric", "n_games"], "left").select(
        "metric", "n_games", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "r"
    )


def stability_long_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = pairs_of(series_from(spark, data_dir), LONG_HORIZON_WINDOWS, LAST_GAME)
    r = pairs.groupBy("metric", "n_games").agg(F.avg("n_late").alias("n_late_mean")).join(
        pearson_by_group(pairs, ["metric", "n_games"], "early", "late"), ["metric", "n_games"]
    )
    grid = metric_grid(spark, METRIC_NAMES, LONG_HORIZON_WINDOWS)
    return grid.join(r, ["metric", "n_games"], "left").select(
        "metric", "n_games", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "r",
        "n_late_mean",
    )


def stability_poisson_bootstrap(spark: SparkSession, data_dir: str,
                                replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED) -> DataFrame:
    pairs = pairs_of(series_from(spark, data_dir), STABILITY_WINDOWS)
    boot = poisson_bootstrap_pearson(pairs, ["metric", "n_games"], "early", "late", ["season", "team"],
                                     replicates, seed)
    grid = metric_grid(spark, METRIC_NAMES, STABILITY_WINDOWS)
    return grid.join(boot, ["metric", "n_games"], "left").select(
        "metric", "n_games", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        "boot_mean", "ci_lower", "ci_upper",
    )


def franchise_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric series with historical team codes merged into current ones
    before games are numbered."""
    enriched = enriched_from(spark, data_dir)
    matchups = merge_matchups(matchup_totals(enriched, STANDARD_METRICS), read_team_aliases(spark, data_dir))
    return metric_series(number_games(materialize(team_games(matchups), "team-games")), STANDARD_METRICS)


def alias_merged_split_half_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: exact split-half r after merging historical team codes."""
    return split_r_of(franchise_series(spark, data_dir), METRIC_NAMES, STABILITY_WINDOWS)


def year_to_year_reliability(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Query: how well each metric carries over to the same franchise's next season."""
    pairs = consecutive_seasons(franchise_series(spark, data_dir))
    boot = bootstrap_pearson(pairs, ["metric"], "first", "second", ["season", "team"], replicates, seed)
    every = spark.createDataFrame([(m,) for m in METRIC_NAMES], "metric string")
    return every.join(boot, "metric", "left").select(
        "metric", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "r_point", F.col("boot_mean").alias("correlation"), "ci_lower", "ci_upper")


def metric_intercorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: how strongly two metrics' early-window values move together
    across team-seasons, per N.  Highly correlated metrics carry the same
    information, so their reliabilities should not be read as independent
    evidence."""
    pairs = pairs_of(series_from(spark, data_dir), STABILITY_WINDOWS)
    return early_value_correlations(pairs, METRIC_NAMES)


def stability_by_era(spark: SparkSession, data_dir: str, era_years: int = 5) -> DataFrame:
    """Query: exact split-half reliability per metric and N within each era
    of ``era_years`` seasons, to see whether metric stability has changed
    over time."""
    return split_half_r_by_era(pairs_of(series_from(spark, data_dir), STABILITY_WINDOWS), era_years)


def stabilization_point(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return reports.stabilization_point(split_half_r(spark, data_dir), threshold)


def stability_curves_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    table = stability_table(series_from(spark, data_dir))
    return reports.with_labels(table, read_metric_labels(spark, data_dir)).select(
        "metric", "label", "n_games", "r_point", "correlation", "ci_lower", "ci_upper"
    )


RESULT_CSV_COLUMNS = [
    ("metric", "string"),
    ("n_games", "int"),
    ("correlation", "double"),
    ("ci_lower", "double"),
    ("ci_upper", "double"),
]


def results_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: stability results through header-bearing CSV parts, merged into
    one text and read back typed."""
    table = stability_table(series_from(spark, data_dir)).select(*[c for c, _ in RESULT_CSV_COLUMNS])
    folder = job_output(spark, "results_csv_roundtrip", "stability_csv")
    merged = job_output(spark, "results_csv_roundtrip", "stability_merged")
    write_results_csv(table, folder, parts=4)
    merge_text_parts(spark, folder, merged)
    return read_results_csv(spark, merged, RESULT_CSV_COLUMNS)
