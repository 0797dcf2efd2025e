"""The play feed as a stream of Parquet files in a landing folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from splitstat.schema import RAW_PLAYS


def read_feed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw play rows from Parquet files dropped into ``landing_dir``.

    Files are taken oldest first, so rows arrive in the order the feed
    delivered them; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(RAW_PLAYS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has
    processed everything in the landing folder, then stop it."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def write_upsert_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Append one micro-batch of updated rows to an upsert log.

    Each attempt at a batch goes to its own new
    ``batch_id=<n>/attempt=<id>`` folder.  A batch replayed after a failure
    carries the same rows as its earlier attempt, so readers, which keep one
    row per key from the latest batch, see it once; nothing is deleted or
    overwritten.
    """
    attempt = "a" + uuid.uuid4().hex
    batch.write.mode("errorifexists").parquet(f"{table_path}/batch_id={batch_id}/attempt={attempt}")


def read_upserts(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """Current table of an upsert log: for each key, the row of its latest
    batch.  One aggregation, no window, so a hot key costs one group row."""
    log = spark.read.parquet(table_path)
    values = [c for c in log.columns if c not in keys and c not in ("batch_id", "attempt")]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
