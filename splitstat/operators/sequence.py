"""Team games and their sequence numbers.

All play-level work of the reliability jobs is one aggregation of enriched
plays to the *matchup* grain (season, game, week, offence, defence), holding
for every declared (qualifying plays, measure) combination the sum and count
of non-null measure values and the count of qualifying rows.  Partial
aggregation runs before the shuffle, so a team holding a large share of all
rows costs no more than any other.  Team games, game numbers, metric series
and opponent qualities are all derived from this small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitstat.functions.joins import with_group_values
from splitstat.functions.missing import normalize_code
from splitstat.metrics import DEFENCE, OFFENCE, MetricSpec, measure_column, play_filter

MATCHUP_KEYS = ["season", "game_id", "week", "posteam", "defteam"]
TEAM_GAME_KEYS = ["side", "season", "team", "game_id", "week"]


def combo_key(m: MetricSpec) -> str:
    """Name of the (qualifying plays, measure) combination of a metric.  An SQL
    condition is named by its digest, so that the name can be used for columns."""
    plays = m.plays if m.plays.isidentifier() else md5(m.plays.encode()).hexdigest()
    return f"{plays}_{m.measure}"


def combos(metrics: Sequence[MetricSpec]) -> list[tuple[str, str, str]]:
    seen: dict[str, tuple[str, str, str]] = {}
    for m in metrics:
        seen.setdefault(combo_key(m), (combo_key(m), m.plays, m.measure))
    return list(seen.values())


def combo_columns(metrics: Sequence[MetricSpec]) -> list[str]:
    return [f"{k}__{part}" for k, _, _ in combos(metrics) for part in ("sum", "cnt", "rows")]


def matchup_totals(enriched: DataFrame, metrics: Sequence[MetricSpec]) -> DataFrame:
    """Per matchup: sum and count of non-null measure values and count of
    qualifying rows, for every combination the metrics need."""
    aggs = []
    for key, plays, measure in combos(metrics):
        keep = play_filter(plays)
        value = F.when(keep, measure_column(measure))
        aggs += [
            F.sum(value).alias(f"{key}__sum"),
            F.count(value).alias(f"{key}__cnt"),
            F.count(F.when(keep, 1)).alias(f"{key}__rows"),
        ]
    return enriched.groupBy(*MATCHUP_KEYS).agg(*aggs)


def side_rows(matchups: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Each matchup seen from both sides: ``team`` is the offence for side
    'off' and the defence for side 'def'; ``opponent`` is the other team."""
    carried = [c for c in matchups.columns if c not in MATCHUP_KEYS]
    sides = F.array(
        F.struct(F.lit(OFFENCE).alias("side"), F.col("posteam").alias("team"), F.col("defteam").alias("opponent")),
        F.struct(F.lit(DEFENCE).alias("side"), F.col("defteam").alias("team"), F.col("posteam").alias("opponent")),
    )
    return matchups.select("season", "game_id", "week", F.inline(sides), *carried, *extra)


def team_games(matchups: DataFrame) -> DataFrame:
    """One row per (side, season, team, game_id, week) with summed totals."""
    rows = side_rows(matchups)
    value_cols = [c for c in rows.columns if "__" in c]
    return rows.groupBy(*TEAM_GAME_KEYS).agg(*[F.sum(c).alias(c) for c in value_cols])


def team_game_totals(enriched: DataFrame, metrics: Sequence[MetricSpec]) -> DataFrame:
    """Team games straight from plays, for jobs that need no opponent: each
    play counts once for its offence and once for its defence, and one
    partial-then-final aggregation produces the same rows as
    ``team_games(matchup_totals(...))``."""
    sides = enriched.select(
        "season",
        "game_id",
        "week",
        F.inline(
            F.array(
                F.struct(F.lit(OFFENCE).alias("side"), F.col("posteam").alias("team")),
                F.struct(F.lit(DEFENCE).alias("side"), F.col("defteam").alias("team")),
            )
        ),
        *[c for c in enriched.columns if c not in MATCHUP_KEYS],
    )
    aggs = []
    for key, plays, measure in combos(metrics):
        keep = play_filter(plays)
        value = F.when(keep, measure_column(measure))
        aggs += [
            F.sum(value).alias(f"{key}__sum"),
            F.count(value).alias(f"{key}__cnt"),
            F.count(F.when(keep, 1)).alias(f"{key}__rows"),
        ]
    return sides.groupBy(*TEAM_GAME_KEYS).agg(*aggs)


def number_games(games: DataFrame, partition: Sequence[str] = ("side", "season", "team")) -> DataFrame:
    """Add ``game_num``: dense rank of week within a team's season.

    Bye weeks leave no gap and games of one team in the same week share a
    number.  The window runs over a season's distinct weeks, so it stays small
    however many games a team plays.
    """
    weeks = games.select(*partition, "week").distinct()
    order = Window.partitionBy(*partition).orderBy("week")
    numbers = weeks.withColumn("game_num", F.row_number().over(order))
    # About as many weeks as games: too many to broadcast, whatever Spark estimates.
    return with_group_values(games, numbers.hint("merge"), [*partition, "week"])


def game_numbers(enriched: DataFrame) -> DataFrame:
    """(side, season, team, week, game_id, game_num) for offence and defence."""
    sides = enriched.select(
        "season",
        "week",
        "game_id",
        F.inline(
            F.array(
                F.struct(F.lit(OFFENCE).alias("side"), F.col("posteam").alias("team")),
                F.struct(F.lit(DEFENCE).alias("side"), F.col("defteam").alias("team")),
            )
        ),
    ).distinct()
    return number_games(sides).select("side", "season", "team", "week", "game_id", "game_num")


def team_season_game_counts(numbers: DataFrame) -> DataFrame:
    """Games, game numbers and the largest number per side and team-season."""
    return (
        numbers.groupBy("side", "season", "team")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.count_distinct("game_num").alias("game_numbers"),
            F.max("game_num").alias("max_game_num"),
        )
        .withColumn("same_week_games", F.col("games") - F.col("game_numbers"))
        .withColumn("full_late_window", F.col("max_game_num") >= 16)
    )


# ---------------------------------------------------------------- results

def game_results(raw: DataFrame) -> DataFrame:
    """Final score and winner of each regular-season game, from the feed row
    with the highest play_id (a single partial-then-final aggregation)."""
    last = F.max_by(
        F.struct("season", "week", "home_team", "away_team", "total_home_score", "total_away_score"),
        "play_id",
    )
    games = raw.where(F.col("season_type") == "REG").groupBy("game_id").agg(last.alias("r"))
    home, away = F.col("r.total_home_score"), F.col("r.total_away_score")
    return games.select(
        "game_id",
        F.col("r.season").alias("season"),
        F.col("r.week").alias("week"),
        F.col("r.home_team").alias("home_team"),
        F.col("r.away_team").alias("away_team"),
        home.alias("total_home_score"),
        away.alias("total_away_score"),
        (home - away).alias("home_point_diff"),
        (away - home).alias("away_point_diff"),
        F.when(home > away, 1).otherwise(0).alias("home_win"),
        F.when(away > home, 1).otherwise(0).alias("away_win"),
    )


def team_game_results(results: DataFrame, max_week: int | None = None) -> DataFrame:
    """One row per team and game with win, point margin and game number.

    ``max_week`` optionally drops later weeks before numbering, so outcome
    windows line up with the week cap of the metrics.
    """
    if max_week is not None:
        results = results.where(F.col("week") <= max_week)
    rows = results.select(
        "game_id",
        "season",
        "week",
        F.inline(
            F.array(
                F.struct(
                    normalize_code("home_team").alias("team"),
                    F.col("home_win").alias("win"),
                    F.col("home_point_diff").alias("point_diff"),
                ),
                F.struct(
                    normalize_code("away_team").alias("team"),
                    F.col("away_win").alias("win"),
                    F.col("away_point_diff").alias("point_diff"),
                ),
            )
        ),
    )
    return number_games(rows, ("season", "team"))


def entity_season_probe(team_results: DataFrame, season: int, team: str) -> DataFrame:
    """One team-season's numbered games, ordered by game number."""
    return (
        team_results.where((F.col("season") == season) & (F.col("team") == team.strip().upper()))
        .select("game_id", "week", "game_num", "win", "point_diff")
        .orderBy("game_num", "week", "game_id")
    )
