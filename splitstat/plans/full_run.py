"""The whole analysis, from raw feed to the three result tables, in one job.

Every intermediate table is written and the next step reads the written
table, so each stage starts from stored data (short lineage, restartable
stages) rather than recomputing from the feed.  The feed's schema and the
catalog names are checked before anything is written, so a wrong input
leaves no partial output.  Each run writes into its own new folder, and its six
tables are published together once all are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.metrics import ADJUSTABLE_METRICS, LAST_GAME, PREDICTIVE_WINDOWS, STANDARD_METRICS
from splitstat.operators import adjust, predictive, profile
from splitstat.operators.clean import clean_plays, enrich_plays
from splitstat.operators.sequence import game_results, number_games, team_game_results, team_game_totals
from splitstat.operators.series import metric_series
from splitstat.plans.cleaning import check_raw_schema, verify_clean
from splitstat.plans.io import job_output
from splitstat.plans.opponent import opponent_adjust_table
from splitstat.plans.publication import Tables, publish_run
from splitstat.plans.reliability import METRIC_NAMES, stability_table
from splitstat.session import materialize
from splitstat.sources.plays import read_feed, table_path
from splitstat.schema import RAW_PLAYS

# Catalog table serving each output once a run has finished.
PUBLISHED_NAMES = {
    "clean": "clean_plays",
    "enriched": "enriched_plays",
    "team_season": "team_season_stats",
    "stability": "stability_results",
    "predictive": "predictive_results",
    "opponent_adjust": "opponent_adjust_results",
}


#: Catalog table that holds the served run.
RUN_TABLE = "reliability_run"


def analysis_tables(raw: DataFrame) -> Tables:
    """The six tables, each made from those written before it."""
    clean = yield "clean", clean_plays(raw)
    verify_clean(clean)
    enriched = yield "enriched", enrich_plays(clean)
    yield "team_season", profile.team_season_stats(enriched)

    # Numbering reads its games twice, and both reports read the series.
    games = materialize(team_game_totals(enriched, STANDARD_METRICS), "team-games")
    series = materialize(metric_series(number_games(games), STANDARD_METRICS), "series")
    yield "stability", stability_table(series)

    results = team_game_results(game_results(raw))
    pairs = predictive.early_outcome_pairs(series, results, PREDICTIVE_WINDOWS, LAST_GAME)
    yield "predictive", predictive.predictive_report(pairs, METRIC_NAMES, PREDICTIVE_WINDOWS, 1000, 42)

    yield "opponent_adjust", opponent_adjust_table(adjust.adjusted_series(enriched, ADJUSTABLE_METRICS))


def run_all(spark: SparkSession, plays_path: str, out_dir: str) -> DataFrame:
    """Run every stage over the feed at ``plays_path`` into a new run folder
    under ``out_dir``, and publish the six tables together.

    Returns (output_name, rows) for the six written tables.
    """
    raw = read_feed(spark, plays_path)
    check_raw_schema(raw)
    written = publish_run(spark, analysis_tables(raw.select(*RAW_PLAYS.fieldNames())), out_dir, RUN_TABLE, PUBLISHED_NAMES)
    return row_counts(written)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(output_name, rows) of each table."""
    return reduce(DataFrame.unionByName, [t.agg(F.lit(name).alias("output_name"), F.count("*").alias("rows")) for name, t in tables.items()])


def full_reliability_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_all(spark, table_path(data_dir, "plays"), job_output(spark, "full_reliability_run", "tables"))
