"""Streaming jobs: the clean table, game results and team-game metric sums,
each kept current as feed files arrive and surviving restarts.

Progress lives in each query's checkpoint folder: a restarted query resumes
after the last committed batch.  The clean table uses the file sink, whose
commit log makes every input row land exactly once.  Aggregates keep their
state in the checkpointed state store and are written as an upsert log (see
``feed.write_upsert_batch``); no watermark is set, so rows arriving late,
whatever their delay, still update their game.  State holds one entry per
game (results) or per metric and team game (sums), which grows with the
number of games, not with the number of plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from splitstat.metrics import STANDARD_METRICS, MetricSpec, measure_column, play_filter
from splitstat.operators.clean import clean_plays, enrich_plays
from splitstat.schema import CLEAN_COLUMNS
from splitstat.streaming.feed import read_feed, read_upserts, run_until_caught_up, write_upsert_batch

__all__ = ["run_until_caught_up"]

GAME_RESULT_COLUMNS = [
    "game_id", "season", "week", "home_team", "away_team", "total_home_score", "total_away_score",
    "home_point_diff", "away_point_diff", "home_win", "away_win",
]
TEAM_GAME_KEYS = ["metric", "season", "team", "game_id"]


def start_clean_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Clean each arriving row by the batch cleaning rules and append it to
    the clean table; runs until the landing folder is caught up."""
    clean = clean_plays(read_feed(spark, landing_dir, files_per_batch))
    return (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*CLEAN_COLUMNS)


def latest_score_stream(feed: DataFrame) -> DataFrame:
    """Per game, the regular-season row with the highest play_id seen so far."""
    last = F.max(
        F.struct("play_id", "season", "week", "home_team", "away_team", "total_home_score", "total_away_score")
    )
    return feed.where(F.col("season_type") == "REG").groupBy("game_id").agg(last.alias("r")).select(
        "game_id",
        F.col("r.play_id").alias("play_id"),
        F.col("r.season").alias("season"),
        F.col("r.week").alias("week"),
        F.col("r.home_team").alias("home_team"),
        F.col("r.away_team").alias("away_team"),
        F.col("r.total_home_score").alias("total_home_score"),
        F.col("r.total_away_score").alias("total_away_score"),
    )


def start_game_results_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                              files_per_batch: int | None = None) -> StreamingQuery:
    scores = latest_score_stream(read_feed(spark, landing_dir, files_per_batch))
    return (
        scores.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_upsert_batch(batch, batch_id, table_path))
        .trigger(availableNow=True)
        .start()
    )


def read_game_results(spark: SparkSession, table_path: str) -> DataFrame:
    """Current result of every game from the upsert log."""
    current = read_upserts(spark, table_path, ["game_id"])
    home, away = F.col("total_home_score"), F.col("total_away_score")
    return current.select(
        "game_id", "season", "week", "home_team", "away_team", "total_home_score", "total_away_score",
        (home - away).alias("home_point_diff"),
        (away - home).alias("away_point_diff"),
        F.when(home > away, 1).otherwise(0).alias("home_win"),
        F.when(away > home, 1).otherwise(0).alias("away_win"),
    )


def team_game_sums_stream(feed: DataFrame, metrics: Sequence[MetricSpec] = STANDARD_METRICS) -> DataFrame:
    """Running sum and count of each metric's measure per team game."""
    enriched = enrich_plays(clean_plays(feed))
    rows = enriched.select(
        "season",
        "game_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m.name).alias("metric"),
                        F.col(m.team_column).alias("team"),
                        F.when(play_filter(m.plays), measure_column(m.measure)).alias("value"),
                    )
                    for m in metrics
                ]
            )
        ),
    )
    return rows.groupBy(*TEAM_GAME_KEYS).agg(F.sum("value").alias("total"), F.count("value").alias("plays"))


def start_team_game_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                           files_per_batch: int | None = None) -> StreamingQuery:
    sums = team_game_sums_stream(read_feed(spark, landing_dir, files_per_batch))
    return (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_upsert_batch(batch, batch_id, table_path))
        .trigger(availableNow=True)
        .start()
    )


def read_team_game_sums(spark: SparkSession, table_path: str) -> DataFrame:
    current = read_upserts(spark, table_path, TEAM_GAME_KEYS)
    return current.where(F.col("plays") > 0).select(
        *TEAM_GAME_KEYS, "total", "plays", (F.col("total") / F.col("plays")).alias("metric_value")
    )
