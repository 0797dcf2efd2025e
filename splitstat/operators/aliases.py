"""Historical team codes: mapping relocated franchises to their current code.

Aliases are applied to the matchup table rather than to plays: the mapping
commutes with summing, so re-aggregating the (much smaller) matchup table
after mapping gives the same totals as mapping every play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitstat.metrics import DEFENCE, OFFENCE
from splitstat.operators.sequence import MATCHUP_KEYS


def map_codes(df: DataFrame, aliases: DataFrame, columns: list[str]) -> DataFrame:
    """Replace every code equal to an alias by that alias's current team.

    The alias table has one row per alias; the join is an ordinary equi-join
    that the optimizer broadcasts when the table is small at run time.
    """
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("team").alias("_team"))
    out = df
    for c in columns:
        out = (
            out.join(lookup, out[c] == lookup["_alias"], "left")
            .withColumn(c, F.coalesce(F.col("_team"), F.col(c)))
            .drop("_alias", "_team")
        )
    return out


def merge_matchups(matchups: DataFrame, aliases: DataFrame) -> DataFrame:
    """Matchup totals with historical codes merged into current ones."""
    mapped = map_codes(matchups, aliases, ["posteam", "defteam"])
    values = [c for c in matchups.columns if c not in MATCHUP_KEYS]
    return mapped.groupBy(*MATCHUP_KEYS).agg(*[F.sum(c).alias(c) for c in values])


def apply_team_aliases(enriched: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows per (season, mapped team code, side) and how many source codes
    were merged into it."""
    sides = enriched.select(
        "season",
        F.inline(
            F.array(
                F.struct(F.lit(OFFENCE).alias("side"), F.col("posteam").alias("source_code")),
                F.struct(F.lit(DEFENCE).alias("side"), F.col("defteam").alias("source_code")),
            )
        ),
    )
    per_code = sides.groupBy("season", "side", "source_code").agg(F.count(F.lit(1)).alias("plays"))
    mapped = map_codes(per_code.withColumn("team_code", F.col("source_code")), aliases, ["team_code"])
    return mapped.groupBy("season", "team_code", "side").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("source_codes")
    )
