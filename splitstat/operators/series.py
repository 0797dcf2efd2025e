"""Per-team-game metric series, early/late windows and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.functions.stats import safe_pearson_agg
from splitstat.metrics import LAST_GAME, MetricSpec
from splitstat.operators.sequence import combo_key, number_games, team_game_totals

SERIES_KEYS = ["metric", "season", "team", "game_num"]


def numbered_team_games(enriched: DataFrame, metrics: Sequence[MetricSpec]) -> DataFrame:
    return number_games(team_game_totals(enriched, metrics))


def metric_series(numbered: DataFrame, metrics: Sequence[MetricSpec]) -> DataFrame:
    """Long series (metric, season, team, game_num, metric_value, total, plays).

    Games of one team sharing a game number fall in one row; a team game
    without any non-null measure value has no row.  ``side`` stays among the
    grouping keys (a metric has one side) so that the aggregation reuses the
    partitioning of the numbering window instead of shuffling again.
    """
    per_metric = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("metric"),
                F.lit(m.side).alias("metric_side"),
                F.col(f"{combo_key(m)}__sum").alias("total"),
                F.col(f"{combo_key(m)}__cnt").alias("plays"),
            )
            for m in metrics
        ]
    )
    rows = numbered.select("side", "season", "team", "game_num", F.inline(per_metric)).where(
        F.col("metric_side") == F.col("side")
    )
    return (
        rows.groupBy("side", "season", "team", "game_num", "metric")
        .agg(F.sum("total").alias("total"), F.sum("plays").alias("plays"))
        .where(F.col("plays") > 0)
        .select(*SERIES_KEYS, (F.col("total") / F.col("plays")).alias("metric_value"), "total", "plays",
                "side")
    )


def team_game_metrics(enriched: DataFrame, metrics: Sequence[MetricSpec]) -> DataFrame:
    """The long metric series without its helper columns."""
    return metric_series(numbered_team_games(enriched, metrics), metrics).select(
        *SERIES_KEYS, "metric_value", "plays"
    )


def _windows_exploded(series: DataFrame, ns: Sequence[int], last_game: int) -> DataFrame:
    """Each series row once per window size N it can belong to.

    A game up to ``last_game`` is early for N >= game_num and late otherwise;
    generating the N values per row avoids any join with a table of sizes.
    """
    sizes = F.array(*[F.lit(int(n)) for n in ns])
    return series.where(F.col("game_num") <= last_game).withColumn("n_games", F.explode(sizes))


def window_values(
    series: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    ns: Sequence[int],
    last_game: int = LAST_GAME,
) -> DataFrame:
    """Unweighted early and late means of each value column per key and N.

    ``<v>_early``/``<v>_late`` are means of the non-null game values with
    game_num <= N, respectively N < game_num <= last_game; ``<v>_n_early`` and
    ``<v>_n_late`` count the game numbers used.
    """
    rows = _windows_exploded(series, ns, last_game)
    early = F.col("game_num") <= F.col("n_games")
    lead = ["side"] if "side" in series.columns and "side" not in keys else []
    aggs = []
    for v in value_cols:
        aggs += [
            F.avg(F.when(early, F.col(v))).alias(f"{v}_early"),
            F.avg(F.when(~early, F.col(v))).alias(f"{v}_late"),
            F.count(F.when(early, F.col(v))).alias(f"{v}_n_early"),
            F.count(F.when(~early, F.col(v))).alias(f"{v}_n_late"),
        ]
    out = rows.groupBy(*lead, *keys, "n_games").agg(*aggs)
    return out.drop(*lead)


def consecutive_seasons(series: DataFrame, last_game: int = LAST_GAME) -> DataFrame:
    """(metric, team, season, first, second): a team's mean game values in a
    season and the next one.  A season without the next gives no row."""
    own = series.where(F.col("game_num") <= last_game).groupBy("metric", "team", "season").agg(F.avg("metric_value").alias("value"))
    # Each value is a first and a second one, so the pairs need no join.
    none = F.lit(None).cast("double")
    ends = F.array(F.struct("season", F.col("value").alias("first"), none.alias("second")),
                   F.struct((F.col("season") - 1).alias("season"), none.alias("first"), F.col("value").alias("second")))
    return own.select("metric", "team", F.inline(ends)).groupBy("metric", "team", "season").agg(
        F.max("first").alias("first"), F.max("second").alias("second")).dropna()


def row_weighted_window_values(
    series: DataFrame, keys: Sequence[str], ns: Sequence[int], last_game: int = LAST_GAME
) -> DataFrame:
    """Early and late values weighted by plays: window sum over window count."""
    rows = _windows_exploded(series, ns, last_game)
    early = F.col("game_num") <= F.col("n_games")
    lead = ["side"] if "side" in series.columns and "side" not in keys else []
    return rows.groupBy(*lead, *keys, "n_games").agg(
        F.try_divide(F.sum(F.when(early, F.col("total"))), F.sum(F.when(early, F.col("plays")))).alias("early"),
        F.try_divide(F.sum(F.when(~early, F.col("total"))), F.sum(F.when(~early, F.col("plays")))).alias("late"),
        F.count(F.when(early, 1)).alias("n_early"),
        F.count(F.when(~early, 1)).alias("n_late"),
    ).drop(*lead)


def split_half_pairs(series: DataFrame, ns: Sequence[int], last_game: int = LAST_GAME) -> DataFrame:
    """(metric, n_games, season, team, early, late, n_early, n_late) for
    team-seasons having both windows."""
    w = window_values(series, ["metric", "season", "team"], ["metric_value"], ns, last_game)
    return w.where(F.col("metric_value_early").isNotNull() & F.col("metric_value_late").isNotNull()).select(
        "metric",
        F.col("n_games").cast("int").alias("n_games"),
        "season",
        "team",
        F.col("metric_value_early").alias("early"),
        F.col("metric_value_late").alias("late"),
        F.col("metric_value_n_early").alias("n_early"),
        F.col("metric_value_n_late").alias("n_late"),
    )


def metric_grid(spark: SparkSession, metric_names: Sequence[str], ns: Sequence[int]) -> DataFrame:
    """Every (metric, n_games) of a report, so empty groups still get a row."""
    return spark.createDataFrame(
        [(m, int(n)) for m in metric_names for n in ns], "metric string, n_games int"
    )


def pearson_by_group(pairs: DataFrame, keys: Sequence[str], x: str, y: str, count_name: str = "pairs",
                     r_name: str = "r") -> DataFrame:
    """Pair count and Pearson r per group (null below three pairs or for a
    zero standard deviation)."""
    pairs = pairs.withColumns({c: F.nullif(F.col(c).cast("double"), F.lit(float("nan"))) for c in (x, y)})
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    n = F.count(F.when(both, 1))
    return pairs.groupBy(*keys).agg(n.alias(count_name), safe_pearson_agg(x, y, n).alias(r_name))


def split_half_r(series: DataFrame, metric_names: Sequence[str], ns: Sequence[int],
                 last_game: int = LAST_GAME) -> DataFrame:
    """Exact split-half r and pair count for every metric and N."""
    pairs = split_half_pairs(series, ns, last_game)
    r = pearson_by_group(pairs, ["metric", "n_games"], "early", "late")
    grid = metric_grid(series.sparkSession, metric_names, ns)
    return grid.join(r, ["metric", "n_games"], "left").select(
        "metric", "n_games", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "r"
    )


def early_value_correlations(pairs: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Pearson r between the early values of every two metrics, per N.

    Early values are pivoted to one column per metric, one row per
    (N, team-season), so each metric pair is a column pair of the same
    row: one aggregation per N computes every pair, with no self-join.
    Pairs are named in alphabetical order (``metric_a < metric_b``).
    Returns n_games, metric_a, metric_b, pairs (team-seasons with both
    values) and r.
    """
    names = sorted(metric_names)
    wide = pairs.groupBy("n_games", "season", "team").pivot("metric", names).agg(F.max("early"))
    combos = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(combos):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        n = F.count(F.when(both, 1))
        aggs += [n.alias(f"_n{k}"), safe_pearson_agg(a, b, n).alias(f"_r{k}")]
    per_n = wide.groupBy("n_games").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
            F.col(f"_n{k}").alias("pairs"), F.col(f"_r{k}").alias("r"),
        )
        for k, (a, b) in enumerate(combos)
    ])
    return per_n.select("n_games", F.inline(rows))


def split_half_r_by_era(pairs: DataFrame, era_years: int) -> DataFrame:
    """Exact split-half r per metric, N and era of ``era_years`` seasons.

    Eras are aligned to multiples of ``era_years`` (with 5: 2000-2004,
    2005-2009, ...), so adding seasons never moves earlier eras.
    """
    start = (F.floor(F.col("season") / F.lit(era_years)) * F.lit(era_years)).cast("int")
    r = pearson_by_group(pairs.withColumn("era_start", start), ["metric", "n_games", "era_start"],
                         "early", "late")
    return r.select(
        "metric", "n_games", "era_start", (F.col("era_start") + F.lit(era_years - 1)).alias("era_end"),
        F.col("pairs").cast("long").alias("pairs"), "r",
    )
