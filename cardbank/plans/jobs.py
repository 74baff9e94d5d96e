"""Runnable jobs: compute the changes and write every table a change touches.

Each job writes under a fresh folder of ``out_dir`` (nothing is overwritten
or removed). Those named ``..._job`` return one summary row per output: what
was written, how many rows, and where; the others return the rows that they
are about, as written. Follow-on rules fire inside the job, as change
triggers would: a balance change reprices the account's card fees, an
account status change cascades to its cards, and so on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date
from cardbank.operators.ids import assign_ids
from cardbank.plans import accounts, cards, fees, integrity, movements, operations, payments, rules, transfers
from cardbank.plans.requests import DAYS_TO_PAY, NEW_FEE, table_rows
from cardbank.session import scratch_dir
from cardbank.sources.files import append_once, write_snapshot
from cardbank.sources.tables import Tables, table_job

SUMMARY_SCHEMA = "output string, rows long, location string"


class _Outputs:
    """Collects written outputs of one job run under a fresh folder."""

    def __init__(self, t: Tables, name: str, out_dir: str | None):
        self.spark = t.spark
        base = out_dir or scratch_dir(t.spark, name)
        self.root = f"{base}/{name}/run={uuid.uuid4().hex}"
        self.rows: list[tuple[str, int, str]] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = write_snapshot(df, f"{self.root}/{name}")
        written = self.spark.read.schema(df.schema).parquet(path)
        self.rows.append((name, written.count(), path))
        return written

    def rows_of(self, name: str) -> DataFrame:
        return self.spark.read.parquet(next(path for output, _, path in self.rows if output == name))

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, SUMMARY_SCHEMA)


def _balance_change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.select("account_id", F.col("balance").alias("balance_before"))
    a = after.select("account_id", F.col("balance").alias("balance_after"))
    return b.join(a, "account_id").filter(~F.col("balance_before").eqNullSafe(F.col("balance_after"))) \
        .withColumn("changed", F.array(F.lit("balance")))


def _reprice_and_write(t: Tables, out: _Outputs, before: DataFrame, after: DataFrame) -> None:
    repriced = accounts.reprice_fees_on_balance(t, _balance_change_set(before, after))
    repriced = out.write("repriced_fees", repriced)
    out.write("fees", accounts.next_fees_snapshot(t, repriced, "new_amount"))


def _status_update(df: DataFrame, key: str, changes: DataFrame, **fixed) -> DataFrame:
    ch = changes.select(key).withColumn("_hit", F.lit(True))
    j = df.join(ch, key, "left")
    for c, v in fixed.items():
        j = j.withColumn(c, F.when(F.col("_hit"), F.lit(v).cast(dict(df.dtypes)[c]))
                         .otherwise(F.col(c)))
    return j.select(*df.columns)


def _reset_negative_accounts(t: Tables, out: _Outputs) -> None:
    changes = out.write("changes", accounts.reset_negative_accounts(t))
    after = out.write("accounts", _status_update(t.accounts, "account_id", changes,
                                                 balance=0, status="BLOCKED"))
    card_ch = t.cards.filter(F.col("account_id").isNotNull()
                             & ~F.col("status").eqNullSafe(F.lit("BLOCKED"))) \
        .join(changes.select("account_id"), "account_id", "left_semi") \
        .select("card_id", F.col("status").alias("old_status"), F.lit("BLOCKED").alias("new_status"))
    card_ch = out.write("card_changes", card_ch)
    out.write("cards", cards.next_cards_snapshot(t, status_changes=card_ch))
    _reprice_and_write(t, out, t.accounts, after)


@table_job
def reset_negative_accounts_job(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Weekly: negative balances to 0.00 and BLOCKED, their cards BLOCKED, fees repriced."""
    out = _Outputs(t, "reset_negative_accounts", out_dir)
    _reset_negative_accounts(t, out)
    return out.summary()


@table_job
def reset_negative_accounts(t: Tables, out_dir: str | None = None) -> DataFrame:
    """The same as :func:`reset_negative_accounts_job`, returning the accounts it reset."""
    out = _Outputs(t, "reset_negative_accounts", out_dir)
    _reset_negative_accounts(t, out)
    return out.rows_of("changes")


@table_job
def apply_investment_interest(t: Tables, rate: float = 0.02, out_dir: str | None = None) -> DataFrame:
    """Credit interest to active investment accounts, reprice their cards' fees and return the accounts."""
    out = _Outputs(t, "investment_interest", out_dir)
    credited = out.write("changes", accounts.apply_investment_interest(t, rate))
    new_bal = credited.select("account_id", F.col("new_balance").alias("_nb"))
    after = t.accounts.join(new_bal, "account_id", "left").withColumn(
        "balance", F.coalesce("_nb", "balance")).select(*t.accounts.columns)
    after = out.write("accounts", after)
    _reprice_and_write(t, out, t.accounts, after)
    return credited


@table_job
def close_accounts(t: Tables, requests: DataFrame, as_of: str = "2025-01-01",
                   out_dir: str | None = None) -> DataFrame:
    """Close requested accounts and their cards; write receipts, rejects and snapshots, and return the receipts."""
    out = _Outputs(t, "close_accounts", out_dir)
    result = out.write("results", accounts.close_accounts(t, requests, as_of))
    closed = result.filter(F.col("reject_reason").isNull())
    out.write("rejected", result.filter(F.col("reject_reason").isNotNull()))
    out.write("accounts", _status_update(t.accounts, "account_id", closed, status="CLOSED",
                                         balance=0, closed_on=as_date(as_of)))
    card_ch = t.cards.filter(~F.col("status").eqNullSafe(F.lit("CLOSED"))) \
        .join(closed.select("account_id"), "account_id", "left_semi") \
        .select("card_id", F.col("status").alias("old_status"), F.lit("CLOSED").alias("new_status"))
    out.write("cards", cards.next_cards_snapshot(t, status_changes=card_ch))
    return result


@table_job
def account_feed_job(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Merge the account change feed and fire its rules.

    Writes the next accounts snapshot, rejected changes (unknown accounts),
    the status audit, the card status cascade with the next cards snapshot,
    and the fee repricing for changed balances.
    """
    out = _Outputs(t, "account_feed", out_dir)
    after = out.write("accounts", accounts.account_snapshot_upsert(t))
    out.write("rejected_changes", accounts.rejected_account_changes(t))
    out.write("audit", accounts.audit_account_status(t))
    cascade = out.write("card_changes", accounts.cascade_account_status(t, after))
    out.write("cards", cards.next_cards_snapshot(t, status_changes=cascade))
    repriced = out.write("repriced_fees",
                         accounts.reprice_fees_on_balance(t, accounts.account_change_set(t, after)))
    out.write("fees", accounts.next_fees_snapshot(t, repriced, "new_amount"))
    return out.summary()


@table_job
def card_movements_job(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Ingest movements, apply them to card balances and block rapid withdrawals.

    Writes clean movements by event date, quarantined rows, per-movement
    outcomes, rejected debits, the next cards snapshot (balances and blocks)
    and the blocks themselves.
    """
    out = _Outputs(t, "card_movements", out_dir)
    clean = write_snapshot(movements.clean_movements(t), f"{out.root}/clean", ["event_date"])
    out.rows.append(("clean", t.spark.read.parquet(clean).count(), clean))
    out.write("quarantine", movements.quarantined_movements(t))
    applied = out.write("outcomes", movements.apply_card_movements(t))
    out.write("rejected", movements.rejected_movements(applied))
    blocks = out.write("blocks", movements.rapid_withdrawal_blocks(t))
    balances = movements.card_balance_snapshot(t, applied).select("card_id", "balance")
    nxt = t.cards.drop("balance").join(balances, "card_id").join(
        blocks.select("card_id").withColumn("_blocked", F.lit(True)), "card_id", "left") \
        .withColumn("status", F.when(F.col("_blocked"), F.lit("BLOCKED")).otherwise(F.col("status")))
    out.write("cards", nxt.select(*t.cards.columns))
    return out.summary()


@table_job
def fee_settlement_job(t: Tables, completed_only: bool = False,
                       out_dir: str | None = None) -> DataFrame:
    """Settle fees whose payments reach their final amount; write the next fees snapshot."""
    out = _Outputs(t, "fee_settlement", out_dir)
    settled = out.write("settlements", fees.settle_fees(t, completed_only))
    out.write("fees", fees.mark_fees_paid(t, settled))
    return out.summary()


@table_job
def billing_job(t: Tables, bills_path: str | None = None, notices_path: str | None = None,
                as_of: str = "2025-01-01") -> DataFrame:
    """Monthly bills and expiry notices, appended once per key and as_of (rerun-safe)."""
    spark = t.spark
    bills_path, notices_path = bills_path or scratch_dir(spark, "bills"), notices_path or scratch_dir(spark, "notices")
    bills = append_once(fees.generate_bills(t, as_of), bills_path, ["fee_id", "cutoff_on"])
    notices = append_once(cards.expiry_notices(t, as_of), notices_path, ["card_id", "notice_on"])
    return spark.createDataFrame([("bills", bills, bills_path), ("notices", notices, notices_path)],
                                 SUMMARY_SCHEMA)


@table_job
def reprice_fees_on_discount(t: Tables, changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Reprice the fees that changed discounts apply to; write them and the next fees snapshot."""
    out = _Outputs(t, "reprice_fees_on_discount", out_dir)
    repriced = out.write("repriced_fees", rules.reprice_fees_on_discount(t, changes))
    out.write("fees", accounts.next_fees_snapshot(t, repriced, "new_final"))
    return repriced


@table_job
def reprice_fees_on_card_type(t: Tables, changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Reprice the fees on cards of changed types; write them and the next fees snapshot."""
    out = _Outputs(t, "reprice_fees_on_card_type", out_dir)
    repriced = out.write("repriced_fees", rules.reprice_fees_on_card_type(t, changes))
    out.write("fees", accounts.next_fees_snapshot(t, repriced, "new_final"))
    return repriced


@table_job
def issue_fees_by_tier(t: Tables, requests: DataFrame, as_of: str = "2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Issue requested fees with their tier discount and return the receipts.

    Writes the new fees, which keep the amount before discount, an applied
    discount for each fee that got one, and the rejected requests.
    """
    out = _Outputs(t, "issue_fees_by_tier", out_dir)
    receipts = out.write("receipts", operations.issue_fees_by_tier(t, requests))
    day = as_date(as_of)
    issued = out.write("issued", assign_ids(receipts, receipts.columns, t.fees, "fee_id", "fee_id"))
    out.write("new_fees", table_rows(issued, "fees", NEW_FEE, base_amount=F.col("amount"), issued_on=F.lit(day),
                                     due_on=F.date_add(F.lit(day), DAYS_TO_PAY)))
    out.write("applied_discounts", issued.filter(F.col("discount_amount") > 0).select(
        "fee_id", "card_id", "discount_id", "discount_amount", F.lit(day).alias("applied_on")))
    out.write("rejected", operations.issue_fees_by_tier_rejects(t, requests))
    return receipts


def _append(t: Tables, name: str, rows: DataFrame, path: str | None, keys: list[str]) -> DataFrame:
    """Append rows whose key ``path`` does not hold yet, and return all it holds."""
    path = path or scratch_dir(t.spark, name)
    append_once(rows, path, keys)
    return t.spark.read.schema(rows.schema).parquet(path)


@table_job
def log_paid_payments(t: Tables, log: str | None = None) -> DataFrame:
    """Append an entry to the payment history ``log`` for each payment that became completed, once."""
    return _append(t, "paid_payments", payments.log_paid_payments(t), log, ["payment_id", "seq", "fee_id"])


@table_job
def statement_lines(t: Tables, statements: str | None = None) -> DataFrame:
    """Append the statement line of each transfer to ``statements``, once per reference."""
    return _append(t, "statement_lines", transfers.statement_lines(t), statements, ["reference", "account_id"])


@table_job
def payment_history_rows(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Write the payment history table, one row per status change, and return it."""
    return _Outputs(t, "payment_history", out_dir).write("history", payments.payment_history_rows(t))


@table_job
def row_rule_violations(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Write the failed rules, and the rows that fail any in full to a quarantine area; return the former."""
    out = _Outputs(t, "row_rules", out_dir)
    failed = out.write("violations", integrity.row_rule_violations(t))
    for table in dict.fromkeys(table for table, _, _ in integrity.ROW_RULES):
        out.write(f"quarantine/{table}", integrity.rows_failing_rules(t, table))
    return failed
