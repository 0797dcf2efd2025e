"""Profiling jobs over the raw, clean and enriched plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.operators import profile as ops
from splitstat.operators.season_profile import SUMMARIES, span_profiles, summarise_seasons
from splitstat.plans.io import clean_from, enriched_from, job_output, read_plays, typed_plays, write_table


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.raw_profile(read_plays(spark, data_dir))


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.descriptive_stats(enriched_from(spark, data_dir))


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the team-season table, written as files and read back."""
    stats = ops.team_season_stats(enriched_from(spark, data_dir))
    return write_table(stats, job_output(spark, "team_season_stats", "team_season"), publish_as="team_season_stats")


def keyed_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keyed_record_count(read_plays(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_values(read_plays(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_counts(read_plays(spark, data_dir), clean_from(spark, data_dir))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.value_distribution(clean_from(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.missing_counts(clean_from(spark, data_dir))


def raw_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.raw_summary_stats(typed_plays(read_plays(spark, data_dir)))


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.season_counts(clean_from(spark, data_dir))


def range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.range_stats(read_plays(spark, data_dir), clean_from(spark, data_dir))


def mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mean_stddev_by_season(enriched_from(spark, data_dir))


def median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.median_approx(enriched_from(spark, data_dir))


def median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.median_exact(enriched_from(spark, data_dir))


def mode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mode_values(enriched_from(spark, data_dir))


def epa_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.epa_histogram(enriched_from(spark, data_dir))


def summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.summary_quartiles(enriched_from(spark, data_dir))


def team_code_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.team_code_normalization(clean_from(spark, data_dir))


def positive_epa_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.positive_epa_distribution(enriched_from(spark, data_dir))


def duplicate_play_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_play_audit(read_plays(spark, data_dir), clean_from(spark, data_dir))


def turnover_rate_two_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.turnover_rate_two_ways(enriched_from(spark, data_dir))


SPAN_COLUMNS = ["game_id", "posteam", "defteam", *ops.DESCRIBED_MEASURES]


def store_season_summaries(plays: DataFrame, path: str, seasons: list[int] | None = None) -> None:
    """Write one summary per season under ``path``; those of other seasons stay."""
    summaries = summarise_seasons(plays, SPAN_COLUMNS, ops.DESCRIBED_MEASURES, seasons)
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)


def read_season_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def season_span_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: every span of seasons profiled from stored summaries.  The latest
    season is reloaded on the way, as happens during a season."""
    plays, path = enriched_from(spark, data_dir), job_output(spark, "season_span_profile", "summaries")
    store_season_summaries(plays, path)
    latest = read_season_summaries(spark, path).agg(F.max("season")).first()[0]
    if latest is not None:
        store_season_summaries(plays, path, [latest])
    return span_profiles(read_season_summaries(spark, path))
