"""Streaming fee settlement: fees are settled as their payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.plans.fees import settle_fees
from cardbank.sources.tables import Tables
from cardbank.streaming.common import job_dirs, read_versions, run_batches, table_stream, versioned_sink

SETTLEMENT_SCHEMA = "fee_id long, payment_id long, settled_at timestamp_ntz, paid_total decimal(18,2)"


def stream_fee_settlement(spark: SparkSession, folder: str, out_dir: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle unpaid fees from the payment stream; every payment status counts.

    The state holds the distinct payments of each fee. Fees paid in a
    micro-batch are settled again from all of theirs, so a late payment corrects
    the moment and a repeated one changes nothing. ``fees`` is a static table.
    Returns the current settlements, which equal the batch job on the rows read.
    """
    out, ck = job_dirs(spark, "fee_settlement", out_dir, checkpoint)
    t = Tables(spark, folder)
    paid = table_stream(spark, folder, "payments", max_files_per_trigger) \
        .filter(F.col("fee_id").isNotNull()).groupBy("fee_id") \
        .agg(F.collect_set(F.struct("payment_id", "paid_at", "amount")).alias("payments"))

    def settle(touched: DataFrame, batch_id: int) -> None:
        touched = touched.persist()
        settled = settle_fees(t, payments=touched.select("fee_id", F.inline("payments")))
        versioned_sink(f"{out}/settled")(touched.select("fee_id").join(settled, "fee_id", "left"), batch_id)
        touched.unpersist()
    run_batches(paid, settle, ck, output_mode="update")
    return read_versions(spark, f"{out}/settled", ["fee_id"], SETTLEMENT_SCHEMA) \
        .filter(F.col("payment_id").isNotNull())
