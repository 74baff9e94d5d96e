"""Streaming account feed: the accounts snapshot kept current from the change feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.plans.accounts import last_changes, merge_last_changes, rejected_account_changes
from cardbank.sources.files import finish_attempt, finished_attempt, write_snapshot
from cardbank.sources.tables import SCHEMAS, Tables
from cardbank.streaming.common import job_dirs, run_available, table_stream

#: The state of one account, by position: its last change and its last change with a balance.
REGISTER = ("struct<l: struct<changed_at: timestamp_ntz, change_id: bigint, status: string, closed_on: date>, "
            "b: struct<changed_at: timestamp_ntz, change_id: bigint, balance: decimal(18,2)>>")


def stream_account_feed(spark: SparkSession, folder: str, out_dir: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving account changes into the accounts and return the current snapshot.

    The stream's state is a register with two clocks per account: one for
    status and closing date, one for the last known balance. So a change loses
    to newer ones however late it comes, and its balance still counts if no
    newer change has one. A micro-batch reads its own files and the registers of
    the accounts in them.

    Every call ends with the current snapshot under ``out/accounts``, one folder
    per last micro-batch. Changes of unknown accounts go to ``out/rejected``,
    once each. ``accounts`` is read as a static table.
    """
    out, ck = job_dirs(spark, "account_feed", out_dir, checkpoint)
    t = Tables(spark, folder)
    changes = table_stream(spark, folder, "account_changes", max_files_per_trigger)
    run_available(last_changes(changes).writeStream.format("noop").outputMode("update"), f"{ck}/register")
    rejected = rejected_account_changes(t.replace(account_changes=changes))
    run_available(rejected.writeStream.format("parquet").option("path", f"{out}/rejected"), f"{ck}/rejected")

    last = spark.read.format("state-metadata").load(f"{ck}/register").agg(F.max("maxBatchId")).first()[0]
    step = f"{out}/accounts/batch={last}"
    snapshot = finished_attempt(spark, step)
    if snapshot is None:
        register = spark.read.format("statestore").load(f"{ck}/register") \
            .select("key.account_id", F.col("value").cast(REGISTER).alias("r")).select("account_id", "r.*")
        snapshot = write_snapshot(merge_last_changes(t.accounts, register), f"{step}/{uuid.uuid4().hex}")
        finish_attempt(spark, step, snapshot)
    return spark.read.schema(SCHEMAS["accounts"]).parquet(snapshot)
