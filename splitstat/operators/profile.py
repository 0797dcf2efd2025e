"""Profiling of raw and clean plays: counts, distinct values, missing values,
summary statistics, quantiles and modes.

Each profile is one aggregation pass followed by an unpivot into tidy
(long) rows; nothing is collected to the driver.  Exact quantiles and modes
work on per-value counts, whose size is bounded by the number of distinct
values of a measure (the feed's decimal precision), not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitstat.functions.missing import MISSING_MARKERS
from splitstat.session import materialize
from splitstat.operators.clean import keep_predicate

# Raw columns the record-count profile looks at.
PROFILED_RAW_COLUMNS = [
    "game_id",
    "season",
    "week",
    "season_type",
    "posteam",
    "defteam",
    "play_type",
    "pass",
    "rush",
    "epa",
    "success",
    "interception",
    "fumble_lost",
    "qb_dropback",
    "vegas_wp",
    "wp",
    "wpa",
]
CATEGORICAL_RAW_COLUMNS = ["season", "week", "season_type", "posteam", "defteam", "play_type"]
KEY_COLUMNS = ["season", "week", "posteam", "defteam", "game_id"]
FLAG_COLUMNS = ["pass", "rush", "success", "interception", "fumble_lost", "qb_dropback"]
DESCRIBED_MEASURES = ["epa", "wpa", "vegas_wp", "success"]
RAW_SUMMARY_MEASURES = ["epa", "wp", "wpa", "vegas_wp", "total_home_score", "total_away_score"]


def _long(df: DataFrame, columns: Sequence[str], value_type: str, name: str = "column_name") -> DataFrame:
    """One row per (input row, column): the column's name and its value."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias("value"))
                    for c in columns
                ]
            )
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """(column_name, value, n): rows per distinct value of each column, null
    kept as its own value.  Partial aggregation runs before the shuffle."""
    return _long(df, columns, value_type).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Missing values under each sentinel and distinct counts per raw column."""
    counts = value_counts(raw, PROFILED_RAW_COLUMNS)
    v = F.col("value")
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(v == MISSING_MARKERS[0], F.col("n"))), F.lit(0)).alias("empty_count"),
        F.coalesce(F.sum(F.when(v == MISSING_MARKERS[1], F.col("n"))), F.lit(0)).alias("na_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    ).select(
        "column_name",
        "total_rows",
        "null_count",
        "empty_count",
        "na_count",
        (F.col("null_count") + F.col("empty_count") + F.col("na_count")).alias("missing_count"),
        "distinct_count",
    )


def distinct_values(raw: DataFrame) -> DataFrame:
    """Distinct values of the categorical raw columns with their row counts."""
    return value_counts(raw, CATEGORICAL_RAW_COLUMNS).orderBy("column_name", "value")


def distinct_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct key values (null counted once) before and after cleaning."""

    def per_stage(df: DataFrame, stage: str) -> DataFrame:
        return (
            value_counts(df, KEY_COLUMNS)
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_values"))
            .select(F.lit(stage).alias("stage"), "column_name", "distinct_values")
        )

    return per_stage(raw, "raw").unionByName(per_stage(clean, "clean"))


def value_distribution(clean: DataFrame) -> DataFrame:
    """Row counts and shares of each value of the 0/1 flags in clean plays."""
    counts = value_counts(clean, FLAG_COLUMNS, "int")
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "n", (F.col("n") / total).alias("share"))


def missing_counts(clean: DataFrame) -> DataFrame:
    """Nulls per clean column and their share of the rows."""
    cols = clean.columns
    agg = clean.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("missing"),
                        F.try_divide(F.col(c), F.col("__rows")).alias("share"),
                    )
                    for c in cols
                ]
            )
        )
    )


def _moments(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [
        F.count(x).alias(f"{c}__n"),
        F.avg(x).alias(f"{c}__mean"),
        F.stddev_samp(x).alias(f"{c}__sd"),
        F.min(x).alias(f"{c}__min"),
        F.max(x).alias(f"{c}__max"),
    ]


def summary_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per measure, in one pass."""
    agg = df.agg(*[m for c in measures for m in _moments(c)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("measure"),
                        F.col(f"{c}__n").alias("count"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__sd").alias("stddev"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                    )
                    for c in measures
                ]
            )
        )
    )


def raw_summary_stats(typed_raw: DataFrame) -> DataFrame:
    return summary_stats(typed_raw, RAW_SUMMARY_MEASURES)


def mean_stddev_by_season(enriched: DataFrame, measures: Sequence[str] = DESCRIBED_MEASURES) -> DataFrame:
    """n, mean and sample stddev per (season, measure)."""
    agg = enriched.groupBy("season").agg(
        *[
            a
            for c in measures
            for a in (
                F.count(F.col(c)).alias(f"{c}__n"),
                F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__sd"),
            )
        ]
    )
    return agg.select(
        "season",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("measure"),
                        F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__sd").alias("stddev"),
                    )
                    for c in measures
                ]
            )
        ),
    )


def _running_counts(counts: DataFrame) -> DataFrame:
    """(measure, value, cnt, cum, n): running count of values up to and
    including each distinct value of a measure, and the measure's total.

    Computed in two levels so that no task holds all values of a measure:
    the per-value counts are range-partitioned by (measure, value), so each
    partition holds a contiguous run of values of similar size; partition
    totals give running offsets over the small (measure, partition) table,
    and each partition's own running count is added to its offset.  The
    number of ranges follows ``spark.sql.shuffle.partitions``, which a
    cluster sizes for its data.  The ranges are written once, because a
    second range partitioning could draw other borders.
    """
    spark = counts.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = materialize(counts.repartitionByRange(ranges, "measure", "value").withColumn(
        "_range", F.spark_partition_id()
    ), "ranged-counts")
    totals = ranged.groupBy("measure", "_range").agg(F.sum("cnt").alias("_total"))
    before = Window.partitionBy("measure").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "measure", "_range",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy("measure")).alias("n"),
    )
    within = Window.partitionBy("measure", "_range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return ranged.join(offsets, ["measure", "_range"]).select(
        "measure", "value", "cnt", (F.col("_offset") + F.sum("cnt").over(within)).alias("cum"), "n"
    )


def exact_quantiles(df: DataFrame, measures: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position 1 + p(n-1).

    Values are first counted per distinct value (a partial aggregation),
    then a running count per measure (see ``_running_counts``) locates the
    order statistics.
    """
    counts = (
        _long(df, measures, "double", name="measure")
        .where(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    cum = _running_counts(counts)
    aggs = [F.max("n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("cum") >= lo, F.col("value"))).alias(f"{name}__lo"),
            F.min(F.when(F.col("cum") >= hi, F.col("value"))).alias(f"{name}__hi"),
            F.max(pos - lo).alias(f"{name}__frac"),
        ]
    picked = cum.groupBy("measure").agg(*aggs)
    out = picked.select(
        "measure",
        "n",
        *[
            (
                F.col(f"{name}__lo")
                + F.col(f"{name}__frac") * (F.col(f"{name}__hi") - F.col(f"{name}__lo"))
            ).alias(name)
            for name in probs
        ],
    )
    # Measures without any non-null value still get a row, with n = 0.
    every = df.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return every.join(out, "measure", "left").select(
        "measure",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        *[F.col(name) for name in probs],
    )


def median_exact(enriched: DataFrame) -> DataFrame:
    return exact_quantiles(enriched, DESCRIBED_MEASURES, {"q25": 0.25, "median": 0.5, "q75": 0.75})


# Accuracy of the approximate quantile sketch: relative rank error 1/10000.
APPROX_ACCURACY = 10000


def median_approx(enriched: DataFrame, measures: Sequence[str] = DESCRIBED_MEASURES) -> DataFrame:
    """Median from a mergeable quantile sketch: bounded memory at any size."""
    agg = enriched.agg(
        *[
            a
            for c in measures
            for a in (
                F.count(F.col(c)).alias(f"{c}__n"),
                F.percentile_approx(F.col(c).cast("double"), 0.5, APPROX_ACCURACY).alias(f"{c}__med"),
            )
        ]
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("measure"),
                        F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__med").alias("median"),
                    )
                    for c in measures
                ]
            )
        )
    )


def summary_quartiles(enriched: DataFrame, measures: Sequence[str] = DESCRIBED_MEASURES) -> DataFrame:
    """Eight-statistic summary; quartiles from the quantile sketch."""
    aggs = []
    for c in measures:
        x = F.col(c).cast("double")
        aggs += _moments(c)
        aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], APPROX_ACCURACY).alias(f"{c}__q"))
    agg = enriched.agg(*aggs)
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("measure"),
                        F.col(f"{c}__n").alias("count"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__sd").alias("stddev"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__q")[0].alias("q25"),
                        F.col(f"{c}__q")[1].alias("q50"),
                        F.col(f"{c}__q")[2].alias("q75"),
                        F.col(f"{c}__max").alias("max"),
                    )
                    for c in measures
                ]
            )
        )
    )


def descriptive_stats(enriched: DataFrame) -> DataFrame:
    """n, mean, sample stddev and exact median of the described measures."""
    moments = summary_stats(enriched, DESCRIBED_MEASURES).select(
        "measure", F.col("count").alias("n"), "mean", "stddev"
    )
    medians = exact_quantiles(enriched, DESCRIBED_MEASURES, {"median": 0.5}).select(
        "measure", "median"
    )
    return moments.join(medians, "measure", "left")


def epa_rounded(c: str = "epa") -> Column:
    """EPA rounded half away from zero to one decimal."""
    return F.round(F.col(c), 1)


def mode_values(enriched: DataFrame) -> DataFrame:
    """Most frequent value of success, positive_epa and rounded EPA; ties go
    to the smallest value."""
    measures = enriched.select(
        F.col("success").cast("double").alias("success"),
        F.col("positive_epa").cast("double").alias("positive_epa"),
        epa_rounded().alias("epa_rounded"),
    )
    counts = (
        _long(measures, ["success", "positive_epa", "epa_rounded"], "double", name="measure")
        .where(F.col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("value")))
    return counts.groupBy("measure").agg(best.alias("b")).select(
        "measure", F.col("b.value").alias("mode"), F.col("b.n").alias("n")
    )


def epa_histogram(enriched: DataFrame) -> DataFrame:
    """Rows per rounded EPA value and their share of all rows.

    The grand total is a window over the aggregated histogram, whose size is
    bounded by the EPA range at one decimal.
    """
    counts = enriched.groupBy(epa_rounded().alias("epa_rounded")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "epa_rounded", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share")
    )


def positive_epa_distribution(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("positive_epa").agg(F.count(F.lit(1)).alias("n")).orderBy("positive_epa")


def season_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("season").agg(F.count(F.lit(1)).alias("plays")).orderBy("season")


def range_stats(raw: DataFrame, clean: DataFrame) -> DataFrame:
    def one(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(
            F.lit(stage).alias("stage"),
            F.min("season").alias("min_season"),
            F.max("season").alias("max_season"),
            F.min("week").alias("min_week"),
            F.max("week").alias("max_week"),
        )

    return one(raw, "raw").unionByName(one(clean, "clean"))


def keyed_record_count(raw: DataFrame) -> DataFrame:
    """Raw and clean row totals, each keyed by the constant 'record', from a
    single scan of the feed."""
    tagged = raw.select(
        F.inline(
            F.array(
                F.struct(F.lit("raw").alias("source")),
                F.struct(F.when(keep_predicate(), F.lit("clean")).alias("source")),
            )
        )
    ).where(F.col("source").isNotNull())
    return tagged.groupBy("source", F.lit("record").alias("key")).agg(
        F.count(F.lit(1)).alias("records")
    )


def duplicate_play_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Feed rows delivered more than once, per season."""
    per_play = raw.groupBy("season", "game_id", "play_id").agg(F.count(F.lit(1)).alias("copies"))
    feed = per_play.groupBy("season").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_plays"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_groups"),
    )
    clean_extra = (
        clean.groupBy(*clean.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("season")
        .agg((F.sum("copies") - F.count(F.lit(1))).alias("clean_extra_rows"))
    )
    return feed.join(clean_extra, "season", "left").select(
        "season",
        "rows",
        "distinct_plays",
        "repeated_groups",
        (F.col("rows") - F.col("distinct_plays")).alias("extra_rows"),
        F.coalesce(F.col("clean_extra_rows"), F.lit(0)).cast("long").alias("clean_extra_rows"),
    )


def team_code_normalization(clean: DataFrame) -> DataFrame:
    """Each raw team spelling in clean plays, its normalised code and rows."""
    codes = clean.select(F.explode(F.array("posteam", "defteam")).alias("raw_code"))
    counts = codes.groupBy("raw_code").agg(F.count(F.lit(1)).alias("rows"))
    norm = F.upper(F.trim(F.col("raw_code")))
    return counts.select(
        "raw_code", norm.alias("normalized"), "rows", (norm != F.col("raw_code")).alias("changed")
    )


def team_season_stats(enriched: DataFrame) -> DataFrame:
    """Per offence and season: plays and mean EPA, success, positive-EPA,
    interception, lost-fumble and turnover rates."""
    return (
        enriched.groupBy("season", "posteam")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.avg("epa").alias("mean_epa"),
            F.avg("success").alias("success_rate"),
            F.avg("positive_epa").alias("positive_epa_rate"),
            F.avg("interception").alias("int_rate"),
            F.avg("fumble_lost").alias("fumble_rate"),
        )
        .withColumn("turnover_rate", F.col("int_rate") + F.col("fumble_rate"))
    )


def turnover_rate_two_ways(enriched: DataFrame) -> DataFrame:
    """Turnover rate as a sum of two means and as a mean of the sum."""
    both = F.col("interception").isNotNull() & F.col("fumble_lost").isNotNull()
    agg = enriched.groupBy("season", "posteam").agg(
        (F.avg("interception") + F.avg("fumble_lost")).alias("rate_sum_of_means"),
        F.avg(F.when(both, F.col("interception") + F.col("fumble_lost"))).alias("rate_mean_of_sum"),
        F.count(F.when(both, 1)).alias("n_both"),
    )
    a, b = F.col("rate_sum_of_means"), F.col("rate_mean_of_sum")
    differs = F.when(a.isNull() & b.isNull(), False).when(a.isNull() | b.isNull(), True).otherwise(
        F.abs(a - b) > 1e-12
    )
    return agg.withColumn("differs", differs)
