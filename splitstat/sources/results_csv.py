"""Result tables as header-bearing CSV, and reading merged CSV back.

When the part files of a CSV folder are concatenated into one text, each
part's header line lands inside the data.  The reader treats every line as
data, drops lines whose first field is the literal header name, and parses
the remaining fields with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_results_csv(df: DataFrame, path: str, parts: int | None = None) -> None:
    """Write a result table as CSV with a header line in every part file."""
    out = df.repartition(parts) if parts else df
    out.write.mode("errorifexists").option("header", True).csv(path)


def merge_text_parts(spark: SparkSession, src: str, dst: str) -> None:
    """Concatenate the lines of every part file of ``src`` into one text file in
    ``dst``, the way a file-system merge does: header lines are carried along
    as text.  Meant for result tables of a few hundred rows."""
    spark.read.text(src).coalesce(1).write.mode("errorifexists").text(dst)


def read_results_csv(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Read merged result CSV: every line is data, stray header lines (first
    field equal to the first column's name) are dropped, and fields are
    parsed to the given types (unparseable text becomes null)."""
    first = columns[0][0]
    text_schema = StructType([StructField(name, StringType()) for name, _ in columns])
    lines = spark.read.schema(text_schema).option("header", False).csv(path)
    return lines.where(F.col(first).isNotNull() & (F.col(first) != first)).select(
        *[
            (F.col(name) if typ == "string" else F.col(name).try_cast(typ)).alias(name)
            for name, typ in columns
        ]
    )
