"""Writers for snapshots, partitioned reports and append-once tables.

Parquet files cannot be updated in place, so every job writes the next
snapshot of a table to a new location; a partitioned report replaces only
its own ``as_of`` partition; an append-once table drops rows whose key is
already stored, which makes reruns harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new snapshot; refuses to overwrite an existing one.

    Rows of one partition are brought together first, large ones in several
    tasks, so that not every task writes a file for every partition.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def overwrite_partition(df: DataFrame, path: str, partition_col: str) -> str:
    """Replace only the partitions present in ``df`` (e.g. one ``as_of``)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition_col).parquet(path)
    return path


def append_once(df: DataFrame, path: str, keys: list[str]) -> int:
    """Append rows whose key is not stored yet; returns the number appended.

    The new rows are checkpointed before the write so the count and the
    write see the same rows even though the target folder changes.
    """
    spark = df.sparkSession
    new = df
    if path_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path).select(*keys)
        new = df.join(stored, keys, "left_anti")
    new = new.checkpoint()
    n = new.count()
    if n:
        new.write.mode("append").parquet(path)
    return n


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return it as read from there, free of its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_attempt(spark: SparkSession, step_dir: str) -> str | None:
    """The output folder of a finished attempt of a step, if any."""
    marker = f"{step_dir}/done"
    if not path_exists(spark, f"{marker}/_SUCCESS"):
        return None
    return spark.read.parquet(marker).first()[0]


def finish_attempt(spark: SparkSession, step_dir: str, attempt: str) -> None:
    """Name the finished attempt of a step; written last, so a broken attempt is never read."""
    spark.createDataFrame([(attempt,)], "attempt string").write.mode("errorifexists") \
        .parquet(f"{step_dir}/done")


def once(spark: SparkSession, step_dir: str, work: Callable[[str], None] | None = None) -> str:
    """The finished attempt of a step; without one, ``work`` makes it in the folder it is given."""
    attempt = finished_attempt(spark, step_dir)
    if attempt is None:
        if work is None:
            raise FileNotFoundError(f"no finished attempt in {step_dir}")
        attempt = f"{step_dir}/attempt={uuid.uuid4().hex}"
        work(attempt)
        finish_attempt(spark, step_dir, attempt)
    return attempt
