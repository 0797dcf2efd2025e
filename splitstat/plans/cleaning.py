"""Jobs that clean the feed and maintain the clean play table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.operators import clean as ops
from splitstat.plans.io import enriched_from, job_output, publish, read_plays, write_table
from splitstat.functions.missing import present
from splitstat.schema import CLEAN_COLUMNS, RAW_PLAYS
from splitstat.session import fresh_dir
from splitstat.sources.plays_csv import read_plays_csv

log = logging.getLogger(__name__)


class CleanTableError(RuntimeError):
    """Raised when a written clean table fails its verification counts."""


def verify_clean(clean: DataFrame) -> dict:
    """Check the written clean table: no missing EPA, offence or defence, and
    every row a pass or a run.  Returns the verification counts."""
    play = F.coalesce((F.col("pass") == 1) | (F.col("rush") == 1), F.lit(False))
    row = ops.clean_verification(clean, F.count_if(~F.coalesce(present("defteam"), F.lit(False))).alias("bad_defteam"),
                                 F.count_if(~play).alias("no_play")).first().asDict()
    bad = {k: row[k] for k in ("null_epa", "bad_posteam", "bad_defteam", "neither_pass_nor_rush", "no_play") if row[k]}
    if bad:
        raise CleanTableError(f"clean table fails verification: {bad}")
    return row


def write_clean_table(raw: DataFrame, path: str, publish_as: str | None = None) -> DataFrame:
    """Clean the feed into the new folder ``path``, verify it and return the
    written table; with ``publish_as``, the catalog table of that name then
    serves the new files."""
    written = write_table(ops.clean_plays(raw), path)
    verify_clean(written)
    if publish_as:
        publish(raw.sparkSession, publish_as, path)
    return written


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the clean play table, written as files and read back.  The rows
    left after each filter step are logged."""
    raw = read_plays(spark, data_dir)
    for step in ops.clean_funnel(raw).collect():
        log.info("%s: %d rows, %d dropped", step["step_name"], step["rows"], step["dropped"])
    return write_clean_table(raw, job_output(spark, "clean_plays", "clean"), publish_as="clean_plays")


def clean_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """The clean play table from headed CSV files at ``path``, written as files and
    read back.  A file that lacks a needed column stops the job before it writes
    anything, and the catalog table keeps serving the earlier output."""
    raw = read_plays_csv(spark, path, [*CLEAN_COLUMNS, "season_type"])
    return write_clean_table(raw, job_output(spark, "clean_csv_feed", "clean"), publish_as="clean_plays")


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the enriched play table, written as files and read back."""
    return write_table(enriched_from(spark, data_dir), job_output(spark, "enrich_plays", "enriched"),
                       publish_as="enriched_plays")


def repair_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the enriched plays with mis-keyed team codes put right, written as
    files and read back, so that no phantom team enters the reliability results."""
    return write_table(ops.repair_team_codes(read_plays(spark, data_dir)), job_output(spark, "repair_team_codes", "repaired"),
                       publish_as="repaired_plays")


def clean_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_verification(ops.clean_plays(read_plays(spark, data_dir)))


def clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_funnel(read_plays(spark, data_dir))


def quarantine_rejected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: rejected feed rows with their reason, written as a table next to
    the clean table."""
    raw = read_plays(spark, data_dir)
    run = fresh_dir(spark, "quarantine_rejected_plays")
    write_clean_table(raw, f"{run}/clean")
    return write_table(ops.rejected_plays(raw), f"{run}/rejected")


def describe_clean_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: the columns of the clean table as it was written."""
    return ops.describe_columns(write_clean_table(read_plays(spark, data_dir), job_output(spark, "describe_clean_schema", "clean")))


def register_clean(spark: SparkSession, data_dir: str, job: str, name: str = "clean_plays") -> str:
    """Write the clean table and declare a catalog table over the files."""
    path = job_output(spark, job, "clean")
    write_clean_table(read_plays(spark, data_dir), path)
    return publish(spark, name, path)


def register_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: catalog table over the clean files and its SQL row count."""
    name = register_clean(spark, data_dir, "register_clean_table")
    spark.sql(f"DESCRIBE TABLE {name}").collect()
    return spark.sql(f"SELECT '{name}' AS table_name, COUNT(*) AS total_rows FROM {name}")


def load_seasons(raw: DataFrame, path: str, seasons: list[int] | None = None) -> None:
    """Replace the given seasons (all seasons present when None) of the clean
    table stored by season at ``path``; other seasons stay untouched.

    Dynamic partition overwrite replaces exactly the partitions written, so
    loading a season twice leaves the same table as loading it once.  A season
    that has no clean row (any more) gets one row of nulls, which replaces its
    old rows; ``read_seasonal_table`` leaves it out.
    """
    clean = ops.clean_plays(raw)
    if seasons is None:
        loaded = raw.select("season").distinct()
    else:
        loaded = raw.sparkSession.createDataFrame([(int(s),) for s in seasons], "season int")
        clean = clean.where(F.col("season").isin([int(s) for s in seasons]))
    empty = loaded.join(clean.select("season").distinct(), "season", "left_anti")
    (
        clean.unionByName(empty, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )


def read_seasonal_table(spark: SparkSession, path: str) -> DataFrame:
    """The plays stored by ``load_seasons``; every clean play has an epa."""
    return spark.read.parquet(path).where("epa is not null").select(*CLEAN_COLUMNS)


def incremental_season_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query: load every season once, reload the two latest, read the table."""
    raw = read_plays(spark, data_dir)
    path = job_output(spark, "incremental_season_load", "clean_by_season")
    load_seasons(raw, path)
    latest = [
        r["season"]
        for r in ops.clean_plays(raw).select("season").distinct().orderBy(F.desc("season")).limit(2).collect()
    ]
    load_seasons(raw, path, latest)
    return read_seasonal_table(spark, path)


def check_raw_schema(raw: DataFrame) -> None:
    """Fail before any output when the feed lacks a column or a column has
    another type than declared."""
    have = {f.name: f.dataType for f in raw.schema.fields}
    problems = [
        f"{f.name}: expected {f.dataType.simpleString()}, found "
        + (have[f.name].simpleString() if f.name in have else "nothing")
        for f in RAW_PLAYS.fields
        if have.get(f.name) != f.dataType
    ]
    if problems:
        raise ValueError("play feed schema mismatch: " + "; ".join(problems))
