"""Session helpers: the shared folder for written tables and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "splitstat.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach,
    and a session without it is refused.  Only a local session (as in tests)
    with the setting unset gets a fresh local folder registered as its
    checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on storage every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="splitstat-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder under which a job writes its tables.

    ``splitstat.output.dir`` wins when set; otherwise the tables go under the
    shared checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/splitstat-tables"
    return f"{base.rstrip('/')}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for scratch state of a single run."""
    return output_dir(spark, f"{name}/run-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "intermediate"):
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and return a DataFrame reading it back.

    Used where a small intermediate feeds several branches of a plan: the
    upstream work then runs once (a single write, unlike an eager RDD
    checkpoint, which computes its input twice), and lost executors recover
    the data from the written files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/splitstat-intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
