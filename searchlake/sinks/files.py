"""Writers for the clean, enriched and normalised datasets.

Every writer lets Spark's own write modes decide what is replaced, and every
failure propagates to the caller. Output files are sized by adaptive query
execution: ``rebalance`` hints split a dominant partition value (one country
holding a third of all rows) over several files instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist); one listing call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hpath)}


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as unpartitioned Parquet, in evenly sized files."""
    df.hint("rebalance").write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, column: str = "country") -> None:
    """Overwrite ``path`` with one folder per ``column`` value; all old partitions are removed.

    NULL values go to Spark's default partition folder and read back as NULL.
    The overwrite is static whatever the session default, so partitions
    absent from ``df`` disappear too.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(column)
        .parquet(path)
    )


def write_json_lines(
    lines: DataFrame,
    out_root: str,
    file_col: str = "file",
    line_col: str = "lineNo",
    value_col: str = "value",
) -> None:
    """Write text lines as one folder per source file (``<out_root>/file=<name>/``), never overwriting.

    Lines are written in ``line_col`` order, range-partitioned so that a very
    large file is split over several ordered part files rather than one task.
    The write fails before touching anything when any target folder exists.
    """
    spark = lines.sparkSession
    present = child_names(spark, out_root)
    existing = []
    if present:
        # One row per log file name: bounded by the number of log files.
        names = [r[0] for r in lines.select(file_col).distinct().collect()]
        existing = [n for n in names if f"{file_col}={n}" in present]
    if existing:
        raise FileExistsError(f"output folders already exist for {sorted(existing)[:10]}")
    (
        lines.repartitionByRange(file_col, line_col)
        .sortWithinPartitions(file_col, line_col)
        .select(F.col(value_col).alias("value"), F.col(file_col))
        .write.mode("append")
        .partitionBy(file_col)
        .text(out_root)
    )
