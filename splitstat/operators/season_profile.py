"""Profiles of any span of seasons from one stored summary per season.

A summary holds exact counts and two sketches per column, one of its distinct
values and one of its quantiles.  Sketches of several seasons merge into one of
all their rows, so no span needs the plays again, and reloading a season replaces
its summary only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches.  Distinct counts are then off by 0.8 % as a standard
#: deviation, and ranks of quantiles by about 0.3 %.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000
SUMMARIES = "summary array<struct<column_name: string, present: long, distinct: binary, quantiles: binary>>, season int"
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def summarise_seasons(plays: DataFrame, columns: Sequence[str], measures: Sequence[str], seasons: Sequence[int] | None = None) -> DataFrame:
    """``season`` and ``summary``, an array with one entry per column: name,
    ``present`` values and the sketches (of quantiles for ``measures`` only).

    ``seasons`` asks for those seasons only; one without plays has an empty array.
    """
    def entry(c: str):
        text = F.col(c).cast("string")
        quantiles = F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(QUANTILE_SIZE)) if c in measures else F.lit(None).cast("binary")
        return F.struct(F.lit(c).alias("column_name"), F.count(c).alias("present"), F.hll_sketch_agg(text, F.lit(DISTINCT_BITS)).alias("distinct"), quantiles.alias("quantiles"))

    if seasons is not None:
        plays = plays.where(F.col("season").isin([int(s) for s in seasons]))
    found = plays.groupBy("season").agg(F.array(*map(entry, columns)).alias("summary"))
    if seasons is None:
        return found
    asked = plays.sparkSession.createDataFrame([(int(s),) for s in seasons], "season int")
    return asked.join(found, "season", "left").select("season", F.coalesce("summary", F.array().cast(SUMMARIES.removeprefix("summary ").removesuffix(", season int"))).alias("summary"))


def span_profiles(summaries: DataFrame) -> DataFrame:
    """Every span between two seasons with plays, from the summaries alone:
    ``first_season, last_season, column_name, present, distinct_values`` and the
    quartiles, each of which is a value that occurs.

    The seasons, a number each, are read first; every summary then goes into the
    spans around its season.
    """
    rows = summaries.select("season", F.inline("summary"))
    seasons = F.array(*[F.lit(r.season) for r in rows.select("season").distinct().orderBy("season").collect()]).cast("array<int>")
    spans = rows.withColumn("first_season", F.explode(F.filter(seasons, lambda s: s <= F.col("season")))).withColumn(
        "last_season", F.explode(F.filter(seasons, lambda s: s >= F.col("season"))))
    merged = spans.groupBy("first_season", "last_season", "column_name").agg(
        F.sum("present").alias("present"), F.hll_union_agg("distinct").alias("distinct"), F.max(F.col("quantiles").isNotNull()).alias("ranked"),
        F.kll_merge_agg_double("quantiles", F.lit(QUANTILE_SIZE)).alias("quantiles"))
    return merged.select(
        "first_season", "last_season", "column_name", "present", F.hll_sketch_estimate("distinct").alias("distinct_values"),
        *[F.when(F.col("ranked") & (F.col("present") > 0), F.kll_sketch_get_quantile_double("quantiles", F.lit(p))).alias(name) for name, p in QUARTILES.items()])
