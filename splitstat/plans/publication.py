"""Publishing all tables of an analysis run in one switch.

The tables of a run are written under one folder, each as a column of records
that has the table's name.  One catalog table serves that folder, and a view per
table takes its records out of it.  Pointing the catalog table at the folder of a
later run therefore moves all views at once: readers never see tables of
different runs together, and a run that fails is never served.
"""

from __future__ import annotations

import uuid
from collections.abc import Generator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from splitstat.plans.io import PUBLISHED, check_publishable

#: A generator of (name, table) pairs that is sent each table as it was written.
Tables = Generator[tuple[str, DataFrame], DataFrame, None]


def write_run(spark: SparkSession, tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Write the tables one after another under the new ``folder``."""
    written: dict[str, DataFrame] = {}
    try:
        name, table = next(tables)
        while True:
            path = f"{folder}/{name}"
            table.select(F.lit(name).alias("output_name"), F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias(name)).write.parquet(path)
            written[name] = spark.read.parquet(path).select(f"{name}.*")
            name, table = tables.send(written[name])
    except StopIteration:
        return written


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def switch(spark: SparkSession, run_table: str, folder: str, written: dict[str, DataFrame], names: dict[str, str]) -> None:
    """Serve the run in ``folder``: ``names`` gives each table's name in the catalog.

    Only the first run, or one whose tables have other columns than before,
    declares the catalog table and its views; later ones move its location, which
    is a single change.
    """
    schema = StructType([StructField("output_name", StringType()), *[StructField(n, t.schema) for n, t in written.items()]])
    fits = spark.catalog.tableExists(run_table) and spark.table(run_table).schema.simpleString() == schema.simpleString()
    if fits:
        spark.sql(f"ALTER TABLE {run_table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(run_table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {run_table}")
        spark.catalog.createTable(run_table, path=folder, source="parquet", schema=schema, recursiveFileLookup="true")
        spark.sql(f"ALTER TABLE {run_table} SET TBLPROPERTIES ('{PUBLISHED}' = 'true')")
    for output, name in names.items():
        if fits and _is_view(spark, name):
            continue
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP {'VIEW' if _is_view(spark, name) else 'TABLE'} {name}")
        spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ('{PUBLISHED}' = 'true') AS SELECT {output}.* FROM {run_table} WHERE output_name = '{output}'")


def publish_run(spark: SparkSession, tables: Tables, out_dir: str, run_table: str, names: dict[str, str]) -> dict[str, DataFrame]:
    """Write all tables of a run into a new folder under ``out_dir``, then serve
    them together.  Returns the written tables.  If a table can't be made or
    written, the names keep serving the run before."""
    check_publishable(spark, [run_table, *names.values()])
    folder = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    written = write_run(spark, tables, folder)
    if missing := [name for name in names if name not in written]:
        raise ValueError(f"the run made no table {missing}")
    switch(spark, run_table, folder, written, names)
    return written


def served_run(spark: SparkSession, run_table: str) -> str:
    """The folder name of the run that is served."""
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {run_table}").where("col_name = 'Location'").first()
    return place["data_type"].rstrip("/").rsplit("/", 1)[-1]
