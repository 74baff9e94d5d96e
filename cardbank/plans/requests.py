"""Carry out batches of customer requests and write the tables as they are afterwards.

Every operation decides on the tables as given. Its receipts are written first; new rows, with ids
and numbers that nothing else uses, are made from the accepted ones, and rejected requests are kept
with their reason. A batch has a folder of its own: once it is finished, running it again adds
nothing and reports the same.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, midnight
from cardbank.operators.ids import assign_ids, unique_codes
from cardbank.plans import accounts, operations
from cardbank.session import scratch_dir
from cardbank.sources.files import finish_attempt, finished_attempt, write_and_read
from cardbank.sources.tables import SCHEMAS, Tables, table_job

#: Values of new rows for columns that a request does not name.
NEW_CUSTOMER = {"customer_type": "REGULAR"}
NEW_ACCOUNT = {"currency": "COP", "balance": 0, "status": "ACTIVE"}
NEW_CARD = {"card_type_id": 1, "category": "DEBIT", "level": 1, "brand": "VISA", "opening_amount": 0,
            "balance": 0, "branch_id": 1}
NEW_FEE = {"fee_type": "MONTHLY", "instalment_count": 1, "status": "PENDING", "active": True}
CARD_YEARS = 3
DAYS_TO_PAY = 15


def table_rows(rows: DataFrame, table: str, defaults: Mapping, **values: Column) -> DataFrame:
    """``rows`` in the columns of ``table``: given values, else their own, else the default or null."""
    def value(name: str) -> Column:
        if name in values:
            return values[name]
        return F.col(name) if name in rows.columns else F.lit(defaults.get(name))
    return rows.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


def _next_number(existing: DataFrame, key: str, column: str, digits: int) -> Column:
    """Numbers in text form that go on after the largest in use, as the new ids in ``key`` do."""
    number, last = existing.agg(F.max(F.expr(f"try_cast({column} as bigint)")), F.max(key)).first()
    return F.format_string(f"%0{digits}d", F.lit(number or 0) + F.col(key) - F.lit(last or 0))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _accepted(receipts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted receipts with the further columns of their requests."""
    more = [c for c in requests.columns if c not in receipts.columns]
    return receipts.filter(F.col("reject_reason").isNull()) \
        .join(requests.select("request_id", *more), "request_id")


def _new_cards(t: Tables, ok: Mapping[str, DataFrame], day: dt.date) -> list[DataFrame]:
    taken, rows = t.cards.select("card_id"), []
    if "onboard_customers" in ok:
        rows.append(ok["onboard_customers"].withColumn("status", F.lit("ACTIVE")))
        taken = taken.unionByName(rows[0].select("card_id"))
    if "admit_cards" in ok:
        rows.append(assign_ids(ok["admit_cards"], ["request_id"], taken, "card_id", "card_id").withColumn(
            "status", F.when(F.col("active"), "ACTIVE").otherwise("INACTIVE")))
    number = _next_number(t.cards, "card_id", "card_number", 16) if rows else None
    return [table_rows(r, "cards", NEW_CARD, card_number=number, issued_on=F.lit(day),
                        expires_on=F.add_months(F.lit(day), 12 * CARD_YEARS),
                        discount_periods=F.array()) for r in rows]


def _new_fees(t: Tables, receipts: Mapping[str, DataFrame], day: dt.date, valid_on: dt.date) -> list[DataFrame]:
    rows = []
    if "issue_fees_by_validity" in receipts:
        rows.append(receipts["issue_fees_by_validity"].select(
            "card_id", "base_amount", "discount_id", "final_amount", F.lit(valid_on).alias("issued_on"), "due_on"))
    if "issue_fees_by_tier" in receipts:
        rows.append(receipts["issue_fees_by_tier"].select(
            "card_id", F.col("amount").alias("base_amount"), "discount_id", "final_amount",
            F.lit(day).alias("issued_on"), F.lit(day + dt.timedelta(days=DAYS_TO_PAY)).alias("due_on")))
    if not rows:
        return []
    issued = _union(rows)
    return [table_rows(assign_ids(issued, issued.columns, t.fees, "fee_id", "fee_id"), "fees", NEW_FEE)]


def _new_payments(t: Tables, ok: Mapping[str, DataFrame], as_of: str) -> list[DataFrame]:
    """Completed payments with their history; a cash payment names the account's first card."""
    taken, rows = t.payments.select("payment_id", "reference"), []
    if "record_cash_payments" in ok:
        first = t.cards.groupBy("account_id").agg(F.min("card_id").alias("card_id"))
        cash = ok["record_cash_payments"].join(first, "account_id", "left").withColumns(
            {"method": F.lit("CASH"), "payment_type": F.lit("CASH")})
        rows.append(cash)
        taken = taken.unionByName(cash.select("payment_id", "reference"))
    if "process_payments" in ok:
        fees = t.fees.select("fee_id", "card_id").join(t.cards.select("card_id", "account_id"), "card_id", "left")
        paid = ok["process_payments"].join(fees, "fee_id").withColumn("payment_type", F.lit("FEE"))
        paid = assign_ids(paid, ["request_id"], taken, "payment_id", "payment_id")
        rows.append(unique_codes(paid, "payment_id", taken, "reference", "reference"))
    at = midnight(as_of)
    steps = F.array(*[F.struct(F.lit(old).alias("old_status"), F.lit(new).alias("new_status"), at.alias("changed_at"))
                      for old, new in (("INITIAL", "PENDING"), ("PENDING", "COMPLETED"))])
    return [table_rows(r, "payments", {}, paid_at=at, status=F.lit("COMPLETED"), status_changes=steps)
            for r in rows]


def _fee_changes(ok: Mapping[str, DataFrame]) -> DataFrame | None:
    """Amount and status that discounts and payments give to existing fees, one row per fee."""
    changes = []
    if "apply_fixed_discounts" in ok:
        changes.append(ok["apply_fixed_discounts"].select("fee_id", "new_final", F.lit(None).cast("string").alias("new_status")))
    if "process_payments" in ok:
        changes.append(ok["process_payments"].select("fee_id", F.lit(None).cast("decimal(18,2)").alias("new_final"), "new_status"))
    return _union(changes).groupBy("fee_id").agg(
        F.min("new_final").alias("new_final"), F.max("new_status").alias("new_status")) if changes else None


def batch_tables(spark: SparkSession, folder: str) -> Tables:
    """The tables that the finished batch in ``folder`` wrote."""
    return Tables(spark, f"{finished_attempt(spark, folder)}/tables")


@table_job
def carry_out_requests(t: Tables, requests: Mapping[str, DataFrame], as_of: str = "2025-01-01",
                       fees_valid_on: str = "2024-06-30", folder: str | None = None) -> DataFrame:
    """Carry out ``requests``, batches by name of their operation, and write the next tables.

    Returns a row per table that the operations can touch: its rows before,
    those added and changed, and its rows after. ``folder`` belongs to this
    batch and holds ``receipts``, ``rejects``, ``new`` rows and ``tables``.
    """
    spark, folder = t.spark, folder or scratch_dir(t.spark, "requests")
    done = finished_attempt(spark, folder)
    if done is None:
        done = f"{folder}/attempt={uuid.uuid4().hex}"
        _carry_out(t, requests, as_of, fees_valid_on, done)
        finish_attempt(spark, folder, done)
    return spark.read.parquet(f"{done}/summary")


def _carry_out(t: Tables, requests: Mapping[str, DataFrame], as_of: str, fees_valid_on: str, out: str) -> None:
    jobs = {
        "onboard_customers": lambda r: operations.onboard_customers(t, r, as_of),
        "admit_accounts": lambda r: accounts.admit_accounts(t, r),
        "admit_cards": lambda r: operations.admit_cards(t, r),
        "issue_fees_by_validity": lambda r: operations.issue_fees_by_validity(t, r, fees_valid_on),
        "issue_fees_by_tier": lambda r: operations.issue_fees_by_tier(t, r),
        "apply_fixed_discounts": lambda r: operations.apply_fixed_discounts(t, r, as_of),
        "process_payments": lambda r: operations.process_payments(t, r),
        "record_cash_payments": lambda r: operations.record_cash_payments(t, r, as_of),
    }
    receipts = {name: write_and_read(jobs[name](batch), f"{out}/receipts/{name}")
                for name, batch in requests.items()}
    judged = {name: r for name, r in receipts.items() if "reject_reason" in r.columns}
    rejects = {name: r.filter(F.col("reject_reason").isNotNull()) for name, r in judged.items()}
    if "issue_fees_by_tier" in requests:
        rejects["issue_fees_by_tier"] = operations.issue_fees_by_tier_rejects(t, requests["issue_fees_by_tier"])
    if rejects:
        _union([r.select(F.lit(name).alias("operation"), "reject_reason", F.to_json(F.struct("*")).alias("request"))
                for name, r in rejects.items()]).write.parquet(f"{out}/rejects")

    ok = {name: _accepted(r, requests[name]) for name, r in judged.items()}
    day = as_date(as_of)
    new = {"customers": [], "accounts": [], "cards": _new_cards(t, ok, day),
           "fees": _new_fees(t, receipts, day, as_date(fees_valid_on)), "payments": _new_payments(t, ok, as_of)}
    if "onboard_customers" in ok:
        new["customers"].append(table_rows(ok["onboard_customers"], "customers", NEW_CUSTOMER, registered_on=F.lit(day)))
    if "admit_accounts" in ok:
        opened = assign_ids(ok["admit_accounts"], ["request_id"], t.accounts, "account_id", "account_id")
        new["accounts"].append(table_rows(
            opened, "accounts", NEW_ACCOUNT, opened_on=F.lit(day),
            account_number=_next_number(t.accounts, "account_id", "account_number", 10)))

    summary, changes = [], _fee_changes(ok)
    for table, rows in new.items():
        if not rows and (table != "fees" or changes is None):
            continue
        current, added, changed = t.get(table), 0, 0
        after = current
        if table == "fees" and changes is not None:
            joined = current.join(changes, "fee_id", "left")
            differs = (F.col("new_final") != F.col("final_amount")) | ~F.col("new_status").eqNullSafe(F.col("status")) \
                & F.col("new_status").isNotNull()
            changed = joined.filter(differs).count()
            after = joined.withColumns({"final_amount": F.coalesce("new_final", "final_amount"),
                                        "status": F.coalesce("new_status", "status")}).select(*current.columns)
        if rows:
            fresh = write_and_read(_union(rows), f"{out}/new/{table}")
            added, after = fresh.count(), after.unionByName(fresh)
        after.write.parquet(f"{out}/tables/{table}.parquet")
        before = current.count()
        summary.append((table, before, added, changed, before + added))
    t.spark.createDataFrame(summary, "table_name string, rows_before long, rows_added long, rows_changed long, "
                                     "rows_after long").coalesce(1).write.parquet(f"{out}/summary")
