"""Reading the raw play feed and its lookup tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.functions.missing import as_double, as_int, present
from splitstat.schema import (
    DECIMAL_COLUMNS,
    FLAG_COLUMNS,
    METRIC_LABELS,
    RAW_PLAYS,
    TEAM_ALIASES,
    TEXT_COLUMNS,
)
from splitstat.sources.plays_csv import read_plays_csv


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plays from ``<data_dir>/plays.parquet`` under the declared schema.

    Declaring the schema keeps every job independent of what a file happens
    to contain and lets Parquet prune columns the plan does not use.
    """
    return spark.read.schema(RAW_PLAYS).parquet(table_path(data_dir, "plays"))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw plays from a CSV or Parquet path, told apart by its ending."""
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
        return read_plays_csv(spark, path)
    return spark.read.parquet(path)


def read_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TEAM_ALIASES).parquet(table_path(data_dir, "team_aliases"))


def read_metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(METRIC_LABELS).parquet(table_path(data_dir, "metric_labels"))


def typed_plays(raw: DataFrame) -> DataFrame:
    """Every raw row with sentinels turned into null and numeric text into
    numbers.  No row is dropped and no other value changes."""
    text = {c: F.when(present(c), F.col(c)) for c in TEXT_COLUMNS}
    flags = {c: as_int(c) for c in FLAG_COLUMNS}
    decimals = {c: as_double(c) for c in DECIMAL_COLUMNS}
    return raw.select(
        text["game_id"].alias("game_id"),
        "play_id",
        "season",
        "week",
        text["season_type"].alias("season_type"),
        text["home_team"].alias("home_team"),
        text["away_team"].alias("away_team"),
        text["posteam"].alias("posteam"),
        text["defteam"].alias("defteam"),
        text["play_type"].alias("play_type"),
        text["desc"].alias("desc"),
        *[flags[c].alias(c) for c in ["pass", "rush"]],
        decimals["epa"].alias("epa"),
        *[flags[c].alias(c) for c in ["success", "interception", "fumble_lost", "qb_dropback"]],
        *[decimals[c].alias(c) for c in ["vegas_wp", "wp", "wpa"]],
        "total_home_score",
        "total_away_score",
        "ingest_ts",
    )


def typed_raw_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the raw feed read with a declared schema and typed."""
    return typed_plays(read_plays(spark, data_dir))
