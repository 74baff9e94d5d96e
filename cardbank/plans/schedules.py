"""Daily and monthly schedules: the status jobs run in a fixed order on one as_of.

Each step reads the snapshot the previous step wrote (a written table cuts
the lineage, so a lost executor recomputes one step, not the whole chain)
and writes its own next snapshot and change rows.

The daily run stages every snapshot under a private folder and publishes
them together with one rename, so readers see either all of the day's
snapshots or none. The monthly run writes each step under its own folder
with Spark's success marker; a rerun after a failure skips the steps that
finished and continues from their output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date
from cardbank.plans import accounts, cards, customers, fees, loans, payments
from cardbank.session import scratch_dir
from cardbank.sources.files import (append_once, finish_attempt, finished_attempt,
                                    overwrite_partition, path_exists, write_and_read)
from cardbank.sources.tables import SCHEMAS, Tables, table_job

SUMMARY_SCHEMA = "step string, table_name string, changed_rows long, location string"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _apply_status(t: Tables, table: str, key: str, changes: DataFrame) -> DataFrame:
    ch = changes.select(key, F.col("new_status").alias("_new"))
    base = t.get(table)
    return base.join(ch, key, "left").withColumn("status", F.coalesce("_new", "status")) \
        .select(*base.columns)


@table_job
def daily_batch_run(t: Tables, as_of: str = "2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Run the daily jobs in order on ``as_of`` and publish all next snapshots together.

    Order: expire cards (expiry before as_of), block ACTIVE cards with a
    negative balance, block cards with more than 3 overdue fees, block
    accounts with a negative balance, close paid-off loans, age year-old
    pending payments, put unpaid fees back to PENDING (after cards were judged
    by their overdue fees), purge year-old history entries leaving INITIAL.
    Returns one summary row per step; the snapshots are under
    ``out_dir/as_of=<as_of>``.
    """
    spark = t.spark
    out = out_dir or scratch_dir(spark, "daily_batch_run")
    final = f"{out}/as_of={as_date(as_of).isoformat()}"
    if path_exists(spark, final):
        raise FileExistsError(f"{final} is already published")
    stage = f"{out}/_staging_{uuid.uuid4().hex}"
    summary = []

    def step(name: str, table: str, changes: DataFrame, snapshot: DataFrame) -> Tables:
        ch = write_and_read(changes, f"{stage}/changes/{name}")
        snap = write_and_read(snapshot, f"{stage}/work/{name}/{table}")
        summary.append((name, table, ch.count(), f"{final}/changes/{name}"))
        return t_now[0].replace(**{table: snap})

    t_now = [t]
    steps = [
        ("expire_cards", "cards", "card_id", lambda x: cards.expire_cards(x, as_of, False)),
        ("block_negative_cards", "cards", "card_id", cards.block_negative_cards),
        ("block_delinquent_cards", "cards", "card_id",
         lambda x: cards.block_delinquent_cards(x, 3)),
        ("block_negative_accounts", "accounts", "account_id", accounts.block_negative_accounts),
        ("close_paid_loans", "loans", "loan_id", loans.close_paid_loans),
    ]
    for name, table, key, job in steps:
        ch = job(t_now[0])
        t_now[0] = step(name, table, ch, _apply_status(t_now[0], table, key, ch))
    aged = payments.age_pending_payments(t_now[0], as_of)
    t_now[0] = step("age_pending_payments", "payments", aged,
                    payments.apply_payment_status(t_now[0], aged, as_of))
    t_now[0] = step("mark_unpaid_fees", "fees", fees.unpaid_fee_changes(t_now[0], as_of),
                    fees.next_fees_unpaid(t_now[0], as_of))
    purged = payments.purge_initial_history(t_now[0], as_of)
    t_now[0] = step("purge_initial_history", "payments", purged,
                    _purge_history(t_now[0], as_of))
    for table in ("cards", "accounts", "loans", "fees", "payments"):
        write_and_read(t_now[0].get(table), f"{stage}/snapshots/{table}")
    src, fs = _fs(spark, stage)
    dst, _ = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {stage} as {final}")
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def _purge_history(t: Tables, as_of: str) -> DataFrame:
    cutoff = F.to_timestamp_ntz(F.date_format(F.add_months(F.lit(as_date(as_of)), -12),
                                              "yyyy-MM-dd"))
    keep = F.filter("status_changes", lambda c: ~(
        (c["old_status"] == "INITIAL") & (c["changed_at"] < cutoff)).eqNullSafe(True))
    return t.payments.withColumn("status_changes", keep)


@table_job
def monthly_batch_run(t: Tables, as_of: str = "2025-01-01",
                      out_dir: str | None = None) -> DataFrame:
    """Run the monthly jobs on ``as_of``; a rerun resumes after the last finished step.

    Steps: expire cards (expiry on or before as_of), renew cards expiring
    within 3 months, issue one bill per active fee (append-once by fee and
    as_of), dormant-card deactivation and reactivation on the same snapshot,
    customer snapshots and the fee total snapshot (each replacing its as_of
    partition).
    """
    spark = t.spark
    out = out_dir or scratch_dir(spark, "monthly_batch_run")
    d = as_date(as_of).isoformat()
    run = f"{out}/runs/as_of={d}"
    summary = []

    def once(name: str, table: str, make_changes, make_snapshot=None) -> DataFrame | None:
        """Run a step unless a finished attempt exists; return its snapshot.

        Every attempt writes to a fresh folder, and a marker naming the
        folder is written last, so an interrupted attempt is never read and
        never needs removing.
        """
        step_dir = f"{run}/{name}"
        attempt = finished_attempt(spark, step_dir)
        if attempt is None:
            attempt = f"{step_dir}/attempt={uuid.uuid4().hex}"
            ch = write_and_read(make_changes(), f"{attempt}/changes")
            if make_snapshot:
                write_and_read(make_snapshot(ch), f"{attempt}/{table}")
            finish_attempt(spark, step_dir, attempt)
        ch = spark.read.parquet(f"{attempt}/changes")
        summary.append((name, table, ch.count(), f"{attempt}/changes"))
        return spark.read.schema(SCHEMAS[table]).parquet(f"{attempt}/{table}") \
            if make_snapshot else None

    cur = t
    c1 = once("expire_cards", "cards", lambda: cards.expire_cards(cur, as_of, True),
              lambda ch: _apply_status(cur, "cards", "card_id", ch))
    cur = cur.replace(cards=c1)
    c2 = once("renew_cards", "cards", lambda: cards.renew_cards(cur, as_of),
              lambda ch: cards.next_cards_snapshot(cur, expiry_changes=ch))
    cur = cur.replace(cards=c2)
    bills_path = f"{out}/bills"
    if finished_attempt(spark, f"{run}/generate_bills") is None:
        append_once(fees.generate_bills(cur, as_of), bills_path, ["fee_id", "cutoff_on"])
        finish_attempt(spark, f"{run}/generate_bills", bills_path)
    billed = spark.read.parquet(bills_path).filter(F.col("cutoff_on") == F.lit(as_date(as_of)))
    summary.append(("generate_bills", "bills", billed.count(), bills_path))

    def dormancy() -> DataFrame:
        return cards.deactivate_dormant_cards(cur, as_of).unionByName(
            cards.reactivate_cards(cur, as_of))
    c3 = once("dormant_cards", "cards", dormancy,
              lambda ch: _apply_status(cur, "cards", "card_id", ch))
    cur = cur.replace(cards=c3)
    for name, job in (("customer_snapshots", customers.customer_snapshots),
                      ("fee_total_snapshot", fees.fee_total_snapshot)):
        target = f"{out}/{name}"
        if finished_attempt(spark, f"{run}/{name}") is None:
            overwrite_partition(job(cur, as_of), target, "as_of")
            finish_attempt(spark, f"{run}/{name}", target)
        rows = spark.read.parquet(target).filter(F.col("as_of") == F.lit(as_date(as_of))).count()
        summary.append((name, name, rows, target))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
