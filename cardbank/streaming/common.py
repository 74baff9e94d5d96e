"""Shared pieces of the streaming jobs: sources, event time, sinks and runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardbank.session import scratch_dir
from cardbank.sources.tables import SCHEMAS


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Files that one micro-batch reads, unless a job is told otherwise.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` in arrival order.

    The table may be one file, several (``<table>*.parquet``) or a folder of
    files. Files are taken oldest first, ``max_files_per_trigger`` at a time.
    """
    return spark.readStream.schema(SCHEMAS[table]) \
        .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH)) \
        .parquet(f"{folder}/{table}*.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all files available now, then stop (restartable).

    State is kept in RocksDB, on local disk and in ``checkpoint``, so it may
    outgrow the memory of the executors.
    """
    spark = SparkSession.active()
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_PROVIDER, before) if before else spark.conf.unset(STATE_PROVIDER)
    query.awaitTermination()


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Pass all micro-batches available now to ``process``, then stop (restartable)."""
    run_available(stream.writeStream.foreachBatch(process).outputMode(output_mode), checkpoint)


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote to a :func:`versioned_sink` folder."""
    if batch_id == 0:
        return spark.createDataFrame([], f"{schema}, _batch long")
    return spark.read.schema(f"{schema}, _batch long").parquet(path).filter(F.col("_batch") < batch_id)


def versioned_sink(path: str):
    """A foreachBatch function writing each micro-batch to its own folder.

    A replayed batch overwrites its own folder, so a restart never
    duplicates output; the current value of a key is its row from the
    highest batch (:func:`latest_versions`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")
    return write


def store_by_date(rows: DataFrame, path: str) -> None:
    """Write one micro-batch by ``event_date``, replacing what a broken attempt left in ``path``.

    Rows of one date are brought together first, busy dates in several tasks,
    so that the number of files follows the dates and not dates times tasks.
    """
    rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def latest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row from the highest batch for each key of a :func:`versioned_sink` folder."""
    cols = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def read_versions(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current view of a :func:`versioned_sink` folder; a missing folder is an error."""
    return latest_versions(spark.read.schema(f"{schema}, _batch long").parquet(path), keys)


def job_dirs(spark: SparkSession, name: str, out_dir: str | None,
             checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: given ones, else fresh ones under the shared folder."""
    base = scratch_dir(spark, name) if out_dir is None or checkpoint is None else None
    return (out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint")


def compact_versions(spark: SparkSession, path: str, keys: list[str], schema: str,
                     out_path: str) -> DataFrame:
    """Write the current view of a :func:`versioned_sink` folder to ``out_path``.

    Readers can then start from the compacted table instead of scanning
    every micro-batch folder; the source folder is left as it is.
    """
    current = read_versions(spark, path, keys, schema)
    current.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
