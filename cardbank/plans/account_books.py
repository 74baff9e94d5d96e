"""Accounts as they were: books at a date, statements with past balances, and daily totals.

All jobs take an account's state at a moment to be what its changes up to then leave, in the order of
their time and id, and before the first change what the accounts table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, midnight
from cardbank.operators.changes import snapshot_difference
from cardbank.operators.windows import latest_values
from cardbank.plans.accounts import last_changes, merge_last_changes
from cardbank.plans.histories import ACCOUNT_HISTORY_SQL
from cardbank.plans.transfers import INGEST_TRANSFERS_SQL, ingest_transfers
from cardbank.session import scratch_dir
from cardbank.sources.files import write_snapshot
from cardbank.sources.tables import Tables, table_job


@table_job
def open_accounts(t: Tables, day: str | dt.date) -> DataFrame:
    """The book of ``day``: accounts opened by then and not closed at its end, as they were then."""
    day = as_date(day)
    changes = t.account_changes.filter(F.col("changed_at") < midnight(day + dt.timedelta(days=1)))
    return merge_last_changes(t.accounts.filter(F.col("opened_on") <= F.lit(day)), last_changes(changes)) \
        .filter(F.col("status") != "CLOSED")


@table_job
def account_book_changes(t: Tables, from_date: str = "2023-12-31", to_date: str = "2024-12-31") -> DataFrame:
    """Accounts that joined or left the book of open accounts between two dates, or changed in it.

    Reopened accounts join again. ``changed`` names what differs of balance and
    status for accounts in both books.
    """
    return snapshot_difference(open_accounts(t, from_date), open_accounts(t, to_date), "account_id",
                               ["balance", "status"])


ACCOUNT_BOOK_CHANGES_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SQL}),
s AS (SELECT h.*, a.opened_on, COALESCE(h.valid_from, TIMESTAMP '0001-01-01') AS since,
             COALESCE(h.valid_to, TIMESTAMP '9999-01-01') AS until FROM h JOIN accounts a ON a.account_id = h.account_id),
b AS (SELECT * FROM s WHERE since < TIMESTAMP '2024-01-01' AND until >= TIMESTAMP '2024-01-01'
                        AND opened_on <= DATE '2023-12-31' AND status <> 'CLOSED'),
e AS (SELECT * FROM s WHERE since < TIMESTAMP '2025-01-01' AND until >= TIMESTAMP '2025-01-01'
                        AND opened_on <= DATE '2024-12-31' AND status <> 'CLOSED')
SELECT COALESCE(b.account_id, e.account_id) AS account_id,
       CASE WHEN b.account_id IS NULL THEN 'INSERTED' WHEN e.account_id IS NULL THEN 'DELETED' ELSE 'CHANGED' END AS op,
       CASE WHEN b.account_id IS NULL OR e.account_id IS NULL THEN []
            ELSE list_filter([CASE WHEN b.balance <> e.balance THEN 'balance' END,
                              CASE WHEN b.status <> e.status THEN 'status' END], lambda x: x IS NOT NULL) END AS changed,
       b.balance AS balance_before, e.balance AS balance_after, b.status AS status_before, e.status AS status_after
FROM b FULL JOIN e ON e.account_id = b.account_id
WHERE b.account_id IS NULL OR e.account_id IS NULL OR b.balance <> e.balance OR b.status <> e.status
"""


def _sides(transfers: DataFrame) -> DataFrame:
    """Each transfer as an entry of its source account and one of its destination."""
    def side(direction: str, own: str, other: str):
        return F.struct(F.lit(direction).alias("direction"), F.col(own).alias("account_id"),
                        F.col(other).alias("counterparty_id"))
    return transfers.select("reference", "ts", "amount", F.inline(F.array(
        side("OUT", "source_account_id", "dest_account_id"), side("IN", "dest_account_id", "source_account_id"))))


@table_job
def account_statement_entries(t: Tables) -> DataFrame:
    """Entries for both sides of every transfer, with the account's balance and status at that moment.

    Accounts that are not on file get no entry. A change at the very moment of a
    transfer counts for it.
    """
    stored = t.accounts.select("account_id", F.col("balance").alias("_balance"), F.col("status").alias("_status"))
    entries = _sides(ingest_transfers(t)).join(stored, "account_id")
    dated = latest_values(entries, "account_id", "ts", t.account_changes, "changed_at", "change_id",
                          ["balance", "status"])
    return dated.select("reference", "direction", "account_id", "counterparty_id", "ts", "amount",
                        F.coalesce("balance", "_balance").alias("balance"),
                        F.coalesce("status", "_status").alias("status"))


ACCOUNT_STATEMENT_ENTRIES_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SQL}), d AS ({INGEST_TRANSFERS_SQL}),
e AS (SELECT reference, 'OUT' AS direction, source_account_id AS account_id, dest_account_id AS counterparty_id, ts, amount FROM d
      UNION ALL SELECT reference, 'IN', dest_account_id, source_account_id, ts, amount FROM d)
SELECT e.*, h.balance, h.status FROM e JOIN h ON h.account_id = e.account_id
  AND COALESCE(h.valid_from, TIMESTAMP '0001-01-01') <= e.ts AND e.ts < COALESCE(h.valid_to, TIMESTAMP '9999-01-01')
"""


@table_job
def monthly_account_statements(t: Tables, folder: str | None = None) -> DataFrame:
    """Write the monthly statements of all accounts, by month, and return them.

    An account has one for each month with a transfer or an account change.
    ``other_change`` is the part of the balance's change that transfers do not
    explain.
    """
    changed = t.account_changes.groupBy("account_id", F.trunc("changed_at", "month").alias("month")).agg(
        F.max(F.when(F.col("balance").isNotNull(), F.struct("changed_at", "change_id", "balance"))).alias("last")) \
        .select("account_id", "month", F.col("last.balance").alias("closing"))
    moved = _sides(ingest_transfers(t)).groupBy("account_id", F.trunc("ts", "month").alias("month")).agg(
        F.sum(F.when(F.col("direction") == "OUT", F.col("amount"))).alias("sent"),
        F.sum(F.when(F.col("direction") == "IN", F.col("amount"))).alias("received"))
    months = changed.unionByName(moved, allowMissingColumns=True).groupBy("account_id", "month").agg(
        F.max("closing").alias("closing"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("sent", "received")]) \
        .join(t.accounts.select("account_id", "balance"), "account_id")
    account = Window.partitionBy("account_id").orderBy("month")

    def balance_at(last_row: int) -> F.Column:
        return F.coalesce(F.last("closing", ignorenulls=True).over(
            account.rowsBetween(Window.unboundedPreceding, last_row)), F.col("balance"))

    statements = months.withColumns({"opening_balance": balance_at(-1), "closing_balance": balance_at(0)}).select(
        "account_id", "month", "opening_balance", "sent", "received",
        (F.col("closing_balance") - F.col("opening_balance") + F.col("sent") - F.col("received"))
        .cast("decimal(18,2)").alias("other_change"), "closing_balance")
    path = write_snapshot(statements, folder or scratch_dir(t.spark, "account_statements"), ["month"])
    return t.spark.read.schema(statements.schema).parquet(path).select(*statements.columns)


MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SQL}), d AS ({INGEST_TRANSFERS_SQL}),
e AS (SELECT source_account_id AS account_id, date_trunc('month', ts) AS month, amount AS sent, 0 AS received FROM d
      UNION ALL SELECT dest_account_id, date_trunc('month', ts), 0, amount FROM d
      UNION ALL SELECT account_id, date_trunc('month', changed_at), 0, 0 FROM account_changes),
m AS (SELECT account_id, month, SUM(sent) AS sent, SUM(received) AS received FROM e
      WHERE account_id IN (SELECT account_id FROM accounts) GROUP BY 1, 2),
b AS (SELECT m.*, o.balance AS opening, c.balance AS closing FROM m
      JOIN h o ON o.account_id = m.account_id AND COALESCE(o.valid_from, TIMESTAMP '0001-01-01') < m.month
              AND COALESCE(o.valid_to, TIMESTAMP '9999-01-01') >= m.month
      JOIN h c ON c.account_id = m.account_id AND COALESCE(c.valid_from, TIMESTAMP '0001-01-01') < m.month + INTERVAL 1 MONTH
              AND COALESCE(c.valid_to, TIMESTAMP '9999-01-01') >= m.month + INTERVAL 1 MONTH)
SELECT account_id, CAST(month AS DATE) AS month, opening AS opening_balance, CAST(sent AS DECIMAL(18,2)) AS sent,
       CAST(received AS DECIMAL(18,2)) AS received, CAST(closing - opening + sent - received AS DECIMAL(18,2)) AS other_change,
       closing AS closing_balance FROM b
"""


@table_job
def daily_account_totals(t: Tables, first_day: str = "2023-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """Open accounts and their balances per day and currency, with overdrawn ones apart.

    Each day's change of an account adds the difference it makes to the totals
    from that day on. So accounts are read once, however long the period, and
    only the totals are added up day by day.
    """
    first, last = as_date(first_day), as_date(last_day)
    order = ("changed_at", "change_id")
    changed = t.account_changes.groupBy("account_id", F.to_date("changed_at").alias("day")).agg(
        F.max(F.struct(*order, "status")).alias("s"),
        F.max(F.when(F.col("balance").isNotNull(), F.struct(*order, "balance"))).alias("b")) \
        .select("account_id", "day", "s.status", "b.balance")
    accounts = t.accounts.select("account_id", "currency", "opened_on")
    stored = t.accounts.select("account_id", F.lit(None).cast("date").alias("day"), "status", "balance")
    by_day = Window.partitionBy("account_id").orderBy("day")
    states = changed.unionByName(stored).join(accounts, "account_id").withColumn(
        "balance", F.last("balance", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    is_open, overdrawn = F.col("status") != "CLOSED", F.col("balance") < 0
    sums = {"account_count": F.when(is_open, 1).otherwise(0),
            "balance_total": F.when(is_open, F.col("balance")).otherwise(0),
            "overdrawn_count": F.when(is_open & overdrawn, 1).otherwise(0),
            "overdrawn_total": F.when(is_open & overdrawn, F.col("balance")).otherwise(0)}
    # A state from before the account was opened, or before the first day, counts from then on.
    steps = states.withColumns(sums) \
        .withColumns({name: F.col(name) - F.coalesce(F.lag(name).over(by_day), F.lit(0)) for name in sums}) \
        .groupBy(F.greatest("day", "opened_on", F.lit(first)).alias("day"), "currency") \
        .agg(*[F.sum(name).alias(name) for name in sums]).filter(F.col("day") <= F.lit(last))
    days = steps.select("currency").distinct().select(
        "currency", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(steps, ["day", "currency"], "left").select("day", "currency", *[
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long" if name.endswith("count") else "decimal(18,2)")
        .alias(name) for name in sums])
    return totals.filter(F.col("account_count") > 0)


DAILY_ACCOUNT_TOTALS_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SQL}),
d AS (SELECT CAST(UNNEST(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, a.currency, COUNT(*) AS account_count, CAST(SUM(h.balance) AS DECIMAL(18,2)) AS balance_total,
       COUNT(*) FILTER (h.balance < 0) AS overdrawn_count,
       CAST(COALESCE(SUM(h.balance) FILTER (h.balance < 0), 0) AS DECIMAL(18,2)) AS overdrawn_total
FROM d JOIN h ON COALESCE(h.valid_from, TIMESTAMP '0001-01-01') < d.day + INTERVAL 1 DAY
             AND COALESCE(h.valid_to, TIMESTAMP '9999-01-01') >= d.day + INTERVAL 1 DAY
JOIN accounts a ON a.account_id = h.account_id
WHERE h.status <> 'CLOSED' AND a.opened_on <= d.day GROUP BY 1, 2
"""
