"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw play feed.  Flags and decimal measures arrive as text because the feed
# marks missing values with "" or "NA" as well as with null.
RAW_PLAYS = StructType(
    [
        StructField("game_id", StringType()),
        StructField("play_id", IntegerType()),
        StructField("old_game_id", LongType()),
        StructField("season", IntegerType()),
        StructField("week", IntegerType()),
        StructField("season_type", StringType()),
        StructField("game_date", TimestampType()),
        StructField("home_team", StringType()),
        StructField("away_team", StringType()),
        StructField("posteam", StringType()),
        StructField("defteam", StringType()),
        StructField("play_type", StringType()),
        StructField("desc", StringType()),
        StructField("pass", StringType()),
        StructField("rush", StringType()),
        StructField("epa", StringType()),
        StructField("success", StringType()),
        StructField("interception", StringType()),
        StructField("fumble_lost", StringType()),
        StructField("qb_dropback", StringType()),
        StructField("vegas_wp", StringType()),
        StructField("wp", StringType()),
        StructField("wpa", StringType()),
        StructField("total_home_score", IntegerType()),
        StructField("total_away_score", IntegerType()),
        StructField("ingest_ts", TimestampType()),
    ]
)

FLAG_COLUMNS = ["pass", "rush", "success", "interception", "fumble_lost", "qb_dropback"]
DECIMAL_COLUMNS = ["epa", "vegas_wp", "wp", "wpa"]
TEXT_COLUMNS = [
    "game_id",
    "season_type",
    "home_team",
    "away_team",
    "posteam",
    "defteam",
    "play_type",
    "desc",
]

# Clean play table: regular-season pass and run plays through week 16.
CLEAN_PLAYS = StructType(
    [
        StructField("game_id", StringType()),
        StructField("season", IntegerType()),
        StructField("week", IntegerType()),
        StructField("posteam", StringType()),
        StructField("defteam", StringType()),
        StructField("pass", IntegerType()),
        StructField("rush", IntegerType()),
        StructField("epa", DoubleType()),
        StructField("success", IntegerType()),
        StructField("interception", IntegerType()),
        StructField("fumble_lost", IntegerType()),
        StructField("qb_dropback", IntegerType()),
        StructField("vegas_wp", DoubleType()),
        StructField("wp", DoubleType()),
        StructField("wpa", DoubleType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_PLAYS.fields]

TEAM_ALIASES = StructType(
    [
        StructField("alias", StringType()),
        StructField("team", StringType()),
        StructField("last_season", IntegerType()),
    ]
)

METRIC_LABELS = StructType(
    [StructField("metric", StringType()), StructField("label", StringType())]
)
