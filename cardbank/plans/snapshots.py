"""Customer snapshots kept up to date by changes, without reading all fees and payments again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date
from cardbank.session import scratch_dir
from cardbank.sources.files import finished_attempt, once, write_and_read
from cardbank.sources.tables import Tables, table_job

#: Sums and the number of rows behind them; a sum over no rows is null.
TOTALS = {"pending": "decimal(18,2)", "pending_count": "long", "paid": "decimal(18,2)", "paid_count": "long"}


def _entries(rows: DataFrame, amount: str, kind: str, sign: int = 1) -> DataFrame:
    """What each row adds to the totals of its card, or takes from them."""
    values = {kind: F.col(amount) * sign, f"{kind}_count": F.lit(sign)}
    return rows.select("card_id", *[values.get(n, F.lit(0)).cast(t).alias(n) for n, t in TOTALS.items()])


def _per_customer(t: Tables, entries: DataFrame) -> DataFrame:
    """Totals per card, then per holder, so a busy card is one row when it meets its holder."""
    sums = [F.sum(n).cast(kind).alias(n) for n, kind in TOTALS.items()]
    return entries.groupBy("card_id").agg(*sums).join(t.cards.select("card_id", "customer_id"), "card_id") \
        .groupBy("customer_id").agg(*sums)


def _first_totals(t: Tables) -> DataFrame:
    entries = _entries(t.fees.filter(F.col("status") == "PENDING"), "final_amount", "pending") \
        .unionByName(_entries(t.payments.filter(F.col("status") == "COMPLETED"), "amount", "paid"))
    holders = t.customers.select("customer_id").join(t.cards.select("customer_id"), "customer_id", "left_semi")
    return holders.join(_per_customer(t, entries), "customer_id", "left").fillna(0)


def _sum(kind: str, side: str = "") -> Column:
    return F.when(F.col(f"{side}{kind}_count") > 0, F.col(f"{side}{kind}"))


def _last_version(spark: SparkSession, folder: str) -> int:
    """Number of the last finished version; -1 if there is none."""
    version = 0
    while finished_attempt(spark, f"{folder}/version={version}"):
        version += 1
    return version - 1


def stored_snapshots(spark: SparkSession, folder: str, as_of: str | dt.date = "2025-01-01") -> DataFrame:
    """The snapshots of ``as_of`` as the last refresh left them, in the columns of ``customer_snapshots``."""
    store = f"{folder}/as_of={as_date(as_of)}"
    totals = spark.read.parquet(f"{once(spark, f'{store}/version={_last_version(spark, store)}')}/totals")
    return totals.select(F.lit(as_date(as_of)).alias("as_of"), "customer_id", _sum("pending").alias("pending_fees"),
                         _sum("paid").alias("paid_total"))


@table_job
def refresh_snapshots(t: Tables, settled: DataFrame, payments: DataFrame, as_of: str | dt.date = "2025-01-01",
                      folder: str | None = None) -> DataFrame:
    """Bring the stored snapshots of ``as_of`` up to date and return the customers whose totals moved.

    ``settled`` (fee_id) lists fees that became PAID; ``payments`` (request_id,
    fee_id, amount, reject_reason) are payments recorded on fees, which makes
    these PAID too. Fees and payments are added to the stored totals, or taken from
    them, once: the store remembers which changes it has seen. The first refresh
    computes the totals from the tables; later ones read only the changes, the
    fees and cards they name, and the stored totals.
    """
    spark = t.spark
    store = f"{folder or scratch_dir(spark, 'customer_snapshots')}/as_of={as_date(as_of)}"
    last = _last_version(spark, store)
    if last < 0:
        once(spark, f"{store}/version=0", lambda out: (
            _first_totals(t).write.parquet(f"{out}/totals"),
            spark.createDataFrame([], "kind string, id long").write.parquet(f"{out}/seen")))
        last = 0
    before = once(spark, f"{store}/version={last}")

    def refresh(out: str) -> None:
        accepted = payments.filter(F.col("reject_reason").isNull())
        asked = settled.select(F.lit("fee").alias("kind"), F.col("fee_id").alias("id")) \
            .unionByName(accepted.select(F.lit("fee").alias("kind"), F.col("fee_id").alias("id"))) \
            .unionByName(accepted.select(F.lit("payment").alias("kind"), F.col("request_id").alias("id"))).distinct()
        seen = spark.read.parquet(f"{before}/seen")
        new = write_and_read(asked.join(seen, ["kind", "id"], "left_anti"), f"{out}/new")
        fees = t.fees.select("fee_id", "card_id", "status", "final_amount")
        paid_off = fees.filter(F.col("status") == "PENDING").join(
            new.filter("kind = 'fee'").select(F.col("id").alias("fee_id")), "fee_id", "left_semi")
        recorded = accepted.join(new.filter("kind = 'payment'").select(F.col("id").alias("request_id")),
                                 "request_id", "left_semi").join(fees.select("fee_id", "card_id"), "fee_id")
        moved = _per_customer(t, _entries(paid_off, "final_amount", "pending", -1)
                              .unionByName(_entries(recorded, "amount", "paid")))
        old = spark.read.parquet(f"{before}/totals").select("customer_id", *[F.col(n).alias(f"old_{n}") for n in TOTALS])
        both = write_and_read(old.join(moved, "customer_id", "left").select("customer_id", *old.columns[1:], *[
            (F.col(f"old_{n}") + F.coalesce(n, F.lit(0))).cast(kind).alias(n) for n, kind in TOTALS.items()]), f"{out}/both")
        both.select("customer_id", *TOTALS).write.parquet(f"{out}/totals")
        seen.unionByName(new).write.parquet(f"{out}/seen")
        both.select("customer_id", _sum("pending", "old_").alias("pending_before"), _sum("pending").alias("pending_after"),
                    _sum("paid", "old_").alias("paid_before"), _sum("paid").alias("paid_after")) \
            .filter(~F.col("pending_before").eqNullSafe(F.col("pending_after"))
                    | ~F.col("paid_before").eqNullSafe(F.col("paid_after"))).write.parquet(f"{out}/moved")
    return spark.read.parquet(f"{once(spark, f'{store}/version={last + 1}', refresh)}/moved")
