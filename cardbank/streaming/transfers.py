"""Streaming transfer ingestion and the statement feed.

A transfer may be delivered again under a new transfer_id, at any later time.
Its reference and event time stay the same, so each micro-batch is compared
with the stored references of the same event dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.plans.transfers import ingest_transfers, statement_lines
from cardbank.sources.tables import Tables
from cardbank.streaming.common import (earlier_batches, job_dirs, run_batches, store_by_date,
                                       table_stream, versioned_sink)

TRANSFER_SCHEMA = ("reference string, transfer_id long, source_account_id long, "
                   "dest_account_id long, amount decimal(18,2), currency string, "
                   "ts timestamp_ntz, ingested_at timestamp_ntz")
LINE_SCHEMA = "reference string, account_id long, ts timestamp_ntz, amount decimal(18,2), balance decimal(18,2)"


def _store_first(t: Tables, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store and return the first delivery of each reference not seen in earlier batches."""
    dated = f"{TRANSFER_SCHEMA}, event_date date"
    known = earlier_batches(t.spark, path, dated, batch_id).select("event_date", "reference")
    own = f"{path}/_batch={batch_id}"
    store_by_date(ingest_transfers(t.replace(transfers=batch)).withColumn("event_date", F.to_date("ts"))
                  .join(known, ["event_date", "reference"], "left_anti"), own)
    return t.spark.read.schema(dated).parquet(own).drop("event_date")


def stream_ingest_transfers(spark: SparkSession, folder: str, out_dir: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Write de-duplicated transfers by event date; return what has been written."""
    out, ck = job_dirs(spark, "ingest_transfers", out_dir, checkpoint)
    t = Tables(spark, folder)
    run_batches(table_stream(spark, folder, "transfers", max_files_per_trigger),
                lambda batch, batch_id: _store_first(t, batch, out, batch_id) and None, ck)
    return spark.read.schema(TRANSFER_SCHEMA).parquet(out).drop("_batch", "event_date")


def stream_statement_feed(spark: SparkSession, folder: str, out_dir: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Statement lines for arriving transfers, each reference once.

    ``accounts`` is read as a static table; each line shows the source
    account's stored balance. Returns the lines written so far.
    """
    out, ck = job_dirs(spark, "statement_feed", out_dir, checkpoint)
    t = Tables(spark, folder)

    def feed(batch: DataFrame, batch_id: int) -> None:
        fresh = _store_first(t, batch, f"{out}/transfers", batch_id)
        versioned_sink(f"{out}/lines")(statement_lines(t, fresh), batch_id)
    run_batches(table_stream(spark, folder, "transfers", max_files_per_trigger), feed, ck)
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines").drop("_batch")
