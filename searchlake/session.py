"""Session-level helpers: the shared work folder and reliable lineage cuts.

Iterative jobs (hierarchy resolution) and multi-stage loads cut their lineage
by writing to the cluster's shared checkpoint folder, so that a lost executor
never forces a recomputation from the raw input. The folder is read from the
session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); it
must be on storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's reliable checkpoint folder, or None if none is set."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder.

    When none is set and Spark runs in local mode (one machine, as in tests),
    a fresh local folder is created and set; on a cluster a missing setting
    is an error, since a machine-local folder is not visible to executors.
    """
    folder = checkpoint_dir(spark)
    if folder is None and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="searchlake-"))
        folder = checkpoint_dir(spark)
    if folder is None:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (shared storage on a cluster) "
            "or call SparkContext.setCheckpointDir before running this job."
        )
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below the checkpoint folder for one run's outputs."""
    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/searchlake-{label}-{uuid.uuid4().hex[:12]}"


# Spark's usual size of one input split.
SPLIT_BYTES = 128 << 20


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy row work over all cores when the input has fewer splits than cores.

    Small inputs (a single Parquet file, a handful of text files) arrive as
    one or two splits; a round-robin repartition lets every core work. Large
    inputs already have at least as many splits as cores and pass through
    without a shuffle.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # The planner's estimate costs nothing; counting partitions can run parts of the plan.
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(cores) if size < cores * SPLIT_BYTES else df
