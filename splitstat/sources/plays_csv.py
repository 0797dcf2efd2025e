"""The play feed as headed CSV files, the form in which it is downloaded.

Files may differ in the order and number of their columns, so columns are found
by each file's own header.  Spark splits a CSV file into many tasks only if no
quoted text in it holds a line break; one pass over the lines finds the headers
and the files that do.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from splitstat.schema import RAW_PLAYS


def _layouts(spark: SparkSession, path: str) -> Iterator[tuple[list[str], bool, list[str]]]:
    """Column names, whether quoted text holds line breaks, and the files that
    have this in common.  What reaches the driver is a line per file."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    odd = F.pmod(F.length("value") - F.length(F.replace("value", F.lit('"'))), F.lit(2)) == 1
    files = lines.groupBy("file").agg(
        F.min_by("value", "place").alias("header"), F.max(odd).alias("broken"))
    for row in files.groupBy("header", "broken").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header", "broken").collect():
        yield next(csv.reader([row["header"].removeprefix("﻿")])), row["broken"], [unquote(file) for file in row["files"]]


def read_plays_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw plays from the CSV file or folder at ``path``, under the declared schema.

    ``columns`` names those that the caller needs (all by default); others are
    ignored.  A file that lacks one is an error that names it.  Flags and decimals
    stay text, so that ``NA`` can be told apart from a number before casting.
    Text keeps its spaces, and a doubled quote stands for one quote.
    """
    needed = [f for f in RAW_PLAYS.fields if columns is None or f.name in columns]
    parts = []
    for names, broken, files in _layouts(spark, path):
        missing = [f.name for f in needed if f.name not in names]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {missing}")
        # Further columns may share a name; they get one by their place.
        own = {f.name: names.index(f.name) for f in needed}
        schema = StructType([StructField(name if own.get(name) == k else f"_column {k}", StringType()) for k, name in enumerate(names)])
        lines = spark.read.schema(schema).option("header", True).option("multiLine", broken).option("escape", '"').csv(files)
        parts.append(lines.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in needed]))
    if not parts:
        raise ValueError(f"{path} holds no CSV file with a header")
    return reduce(DataFrame.unionByName, parts)
