"""Jobs about games: results, team-game rows, game numbers and aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.functions.missing import normalize_code
from splitstat.operators import aliases as alias_ops
from splitstat.operators import sequence as ops
from splitstat.operators.calibration import calibration
from splitstat.plans.io import enriched_from, read_plays, read_team_aliases

# Team-season shown by the spot check when no other is asked for.
PROBE_SEASON = 2024
PROBE_TEAM = "QRX"


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.game_results(read_plays(spark, data_dir))


def team_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.team_game_results(ops.game_results(read_plays(spark, data_dir)))


def game_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.game_numbers(enriched_from(spark, data_dir))


def team_season_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.team_season_game_counts(ops.game_numbers(enriched_from(spark, data_dir)))


def entity_season_probe(spark: SparkSession, data_dir: str, season: int = PROBE_SEASON,
                        team: str = PROBE_TEAM) -> DataFrame:
    """Query: one team-season's numbered games.  Only its plays are read on."""
    own = (F.col("season") == season) & F.lit(team.strip().upper()).isin(normalize_code("home_team"), normalize_code("away_team"))
    results = ops.team_game_results(ops.game_results(read_plays(spark, data_dir).where(own)))
    return ops.entity_season_probe(results, season, team)


def win_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: how often the team with the ball won, for each level of the chance
    that the feed's two columns gave it."""
    results = ops.team_game_results(ops.game_results(read_plays(spark, data_dir)))
    return calibration(enriched_from(spark, data_dir), results, ["wp", "vegas_wp"])


def apply_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return alias_ops.apply_team_aliases(enriched_from(spark, data_dir), read_team_aliases(spark, data_dir))
