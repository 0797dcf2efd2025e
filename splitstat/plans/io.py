"""Shared reading and writing for the jobs.

Every run writes into a folder no earlier run has used and never deletes
or overwrites stored files, so a failed or repeated run cannot damage
another run's output.  "Replacing earlier output" is done by the catalog:
``publish`` points a table name at the newest run's files, which leaves the
old files alone (the tables are declared with a location, so the catalog does
not own their data), and refuses names that belong to other tables.  Old run folders are
left for the owner of the storage to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitstat.operators.clean import clean_plays, enrich_plays
from splitstat.session import fresh_dir
from splitstat.sources.plays import read_metric_labels, read_plays, read_team_aliases, typed_plays

#: Marks the catalog tables that ``publish`` made.
PUBLISHED = "splitstat.published"

__all__ = [
    "clean_from",
    "enriched_from",
    "read_metric_labels",
    "read_plays",
    "read_team_aliases",
    "typed_plays",
    "check_publishable",
    "publish",
    "write_table",
]


def clean_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_plays(read_plays(spark, data_dir))


def enriched_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_plays(clean_from(spark, data_dir))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                publish_as: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at the new folder ``path`` and return the
    written table read back (which also cuts the lineage).

    The write fails if ``path`` already exists.  With ``publish_as`` the
    catalog table of that name is pointed at the written files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if publish_as:
        publish(df.sparkSession, publish_as, path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, name: str, path: str) -> str:
    """Point catalog table ``name`` at the Parquet files under ``path``.

    Only a table that this library published is replaced; it is declared with
    a location, so it takes none of its files with it.  With the same columns
    as before it is moved in one step and is never absent.
    """
    check_publishable(spark, [name])
    schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        view = spark.catalog.getTable(name).tableType == "VIEW"
        if not view and spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP {'VIEW' if view else 'TABLE'} {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}' TBLPROPERTIES ('{PUBLISHED}' = 'true')")
    return name


def check_publishable(spark: SparkSession, names: list[str]) -> None:
    """Fail if a table of one of these names exists that was not published here."""
    for name in names:
        if spark.catalog.tableExists(name) and PUBLISHED not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
            raise ValueError(f"table {name} exists and was not published by this library; it is left as it is")


def job_output(spark: SparkSession, job: str, table: str) -> str:
    """Path for ``table`` inside a fresh run folder of ``job``."""
    return f"{fresh_dir(spark, job)}/{table}"
