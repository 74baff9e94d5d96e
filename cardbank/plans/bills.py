"""Bills of handling fees: issuing, crediting payments, rebilling and bill reports.

A bill is one fee's charge for one cut-off date. ``monthly_bills`` issues
them the way the monthly billing job does (one PENDING bill per active fee
per month, due 15 days after the cut-off), so every bill report here works
from bills derived from the fees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, money, money_sum
from cardbank.operators.joins import sized_broadcast
from cardbank.plans.accounts import REPRICE_FEES_ON_BALANCE_SQL, reprice_fees_on_balance
from cardbank.plans.fees import SETTLE_FEES_SQL, mark_fees_paid, settle_fees
from cardbank.sources.tables import Tables, table_job


@table_job
def monthly_bills(t: Tables, year: int = 2024) -> DataFrame:
    """One PENDING bill per active fee for each first of the month of ``year``, once it is issued.

    Each fee fans out to twelve bills at most, a fixed bound.
    """
    months = F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1)),
                        F.expr("INTERVAL 1 MONTH"))
    return t.fees.filter(F.col("active").eqNullSafe(True)).select(
        "fee_id", "base_amount", "issued_on", F.explode(months).alias("cutoff_on")) \
        .filter(F.col("issued_on") <= F.col("cutoff_on")).select(
        "fee_id", "cutoff_on", F.date_add("cutoff_on", 15).alias("due_on"),
        F.col("base_amount").alias("billed"), F.col("base_amount").alias("amount_due"),
        F.lit(0).cast("decimal(18,2)").alias("credited"), F.lit("PENDING").alias("status"))


MONTHLY_BILLS_SQL = """
SELECT f.fee_id, CAST(m.cutoff_on AS DATE) AS cutoff_on, CAST(m.cutoff_on + INTERVAL 15 DAY AS DATE) AS due_on,
       f.base_amount AS billed, f.base_amount AS amount_due, CAST(0 AS DECIMAL(18,2)) AS credited,
       'PENDING' AS status
FROM fees f, (SELECT UNNEST(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS cutoff_on) m
WHERE f.active AND f.issued_on <= m.cutoff_on
"""


def credit_bills(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Credit payments to bills: each adds its amount to every bill of its fee that exists by then.

    A bill with any payment becomes PAID, whatever the amount, by the billing
    rule. Payments are summed per fee and day first and joined as one row per
    fee, so no bill is multiplied.
    """
    per_fee = payments.filter(F.col("fee_id").isNotNull()) \
        .groupBy("fee_id", F.to_date("paid_at").alias("paid_on")).agg(F.sum("amount").alias("amount")) \
        .groupBy("fee_id").agg(F.collect_list(F.struct("paid_on", "amount")).alias("_all"))
    own = F.filter("_all", lambda p: p["paid_on"] >= F.col("cutoff_on"))
    none = F.lit(0).cast("decimal(28,2)")
    return bills.join(per_fee, "fee_id", "left").withColumn("_paid", own).select(
        "fee_id", "cutoff_on", "due_on", "billed", "amount_due",
        (F.col("credited") + F.coalesce(F.aggregate(
            "_paid", none, lambda n, p: (n + p["amount"]).cast("decimal(28,2)")), none))
        .cast("decimal(18,2)").alias("credited"),
        F.when(F.size("_paid") > 0, F.lit("PAID")).otherwise(F.col("status")).alias("status"))


@table_job
def credited_bills(t: Tables, year: int = 2024) -> DataFrame:
    """The year's monthly bills with every payment of their fee credited."""
    return credit_bills(monthly_bills(t, year), t.payments)


CREDITED_BILLS_SQL = f"""
WITH b AS ({MONTHLY_BILLS_SQL})
SELECT b.fee_id, b.cutoff_on, b.due_on, b.billed, b.amount_due,
       CAST(b.credited + COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) AS credited,
       CASE WHEN COUNT(p.payment_id) > 0 THEN 'PAID' ELSE b.status END AS status
FROM b LEFT JOIN payments p ON p.fee_id = b.fee_id AND CAST(p.paid_at AS DATE) >= b.cutoff_on
GROUP BY b.fee_id, b.cutoff_on, b.due_on, b.billed, b.amount_due, b.credited, b.status
"""


@table_job
def credited_per_fee(t: Tables, year: int = 2024) -> DataFrame:
    """Per fee: the sum credited on its bills (NULL when the fee has no bill)."""
    bills = credited_bills(t, year).groupBy("fee_id").agg(money_sum("credited").alias("credited"))
    return t.fees.select("fee_id").join(bills, "fee_id", "left")


CREDITED_PER_FEE_SQL = f"""
WITH c AS ({CREDITED_BILLS_SQL})
SELECT f.fee_id, CAST(SUM(c.credited) AS DECIMAL(18,2)) AS credited
FROM fees f LEFT JOIN c ON c.fee_id = f.fee_id GROUP BY f.fee_id
"""


@table_job
def billed_in_month(t: Tables, year: int = 2024, month: int = 12) -> DataFrame:
    """Total billed on bills whose cut-off falls in ``year``-``month`` (0.00 when none)."""
    lo = dt.date(year, month, 1)
    hi = dt.date(year + (month == 12), month % 12 + 1, 1)
    b = monthly_bills(t, year).filter((F.col("cutoff_on") >= F.lit(lo)) & (F.col("cutoff_on") < F.lit(hi)))
    return b.agg(F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(18,2)").alias("billed_total"),
                 F.count(F.lit(1)).cast("long").alias("bill_count")) \
        .select(F.lit(year).alias("year"), F.lit(month).alias("month"), "bill_count", "billed_total")


BILLED_IN_MONTH_SQL = f"""
WITH b AS ({MONTHLY_BILLS_SQL})
SELECT 2024 AS year, 12 AS month, COUNT(*) AS bill_count,
       CAST(COALESCE(SUM(billed), 0) AS DECIMAL(18,2)) AS billed_total
FROM b WHERE cutoff_on >= DATE '2024-12-01' AND cutoff_on < DATE '2025-01-01'
"""


@table_job
def cards_billed_this_month(t: Tables, as_of: str = "2024-12-15") -> DataFrame:
    """Bills cut in ``as_of``'s month with their card, card type and holder, any status.

    Sorted by card type name and card number; the sort is a range-partitioned
    sort, not a single task.
    """
    d = as_date(as_of)
    bills = credited_bills(t, d.year).filter(
        F.trunc("cutoff_on", "month") == F.lit(dt.date(d.year, d.month, 1)))
    types = sized_broadcast(t.card_types.select("card_type_id", "type_name"))
    return bills.join(t.fees.select("fee_id", "card_id"), "fee_id") \
        .join(t.cards.select("card_id", "card_number", "card_type_id", "customer_id"), "card_id") \
        .join(types, "card_type_id", "left") \
        .select("type_name", "card_number", "card_id", "customer_id", "fee_id", "cutoff_on",
                "due_on", "billed", "credited", "status") \
        .orderBy("type_name", "card_number", "fee_id")


CARDS_BILLED_THIS_MONTH_SQL = f"""
WITH c AS ({CREDITED_BILLS_SQL})
SELECT t.type_name, k.card_number, k.card_id, k.customer_id, c.fee_id, c.cutoff_on, c.due_on, c.billed,
       c.credited, c.status
FROM c JOIN fees f ON f.fee_id = c.fee_id JOIN cards k ON k.card_id = f.card_id
LEFT JOIN card_types t ON t.card_type_id = k.card_type_id
WHERE c.cutoff_on >= DATE '2024-12-01' AND c.cutoff_on < DATE '2025-01-01'
"""


def rebill_on_amount(bills: DataFrame, fee_changes: DataFrame) -> DataFrame:
    """Rebill fees whose amount changed: billed becomes 1% of the new amount.

    ``fee_changes``: fee_id, new_amount (NULL means no new amount). The
    amount due is left as it was.
    """
    ch = fee_changes.filter(F.col("new_amount").isNotNull()).select("fee_id", "new_amount")
    return bills.join(ch, "fee_id").select(
        "fee_id", "cutoff_on", F.col("billed").alias("old_billed"),
        money(F.col("new_amount") * F.lit("0.01").cast("decimal(3,2)")).alias("new_billed"),
        "amount_due")


@table_job
def rebill_on_repricing(t: Tables, year: int = 2024) -> DataFrame:
    """Rebill the fees that balance changes reprice (the repricing feeds the rebilling)."""
    return rebill_on_amount(monthly_bills(t, year), reprice_fees_on_balance(t))


def status_audit(before: DataFrame, after: DataFrame, key: str, as_of: str) -> DataFrame:
    """One audit row per key whose status differs between two snapshots (JSON old/new)."""
    b = before.select(key, F.col("status").alias("old_status"))
    a = after.select(key, F.col("status").alias("new_status"))
    at = F.lit(dt.datetime.combine(as_date(as_of), dt.time())).cast("timestamp_ntz")
    return b.join(a, key).filter(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        key, at.alias("changed_at"), F.lit("STATUS_CHANGE").alias("action"),
        F.to_json(F.struct("old_status", "new_status"), {"ignoreNullFields": "false"})
        .alias("details"))


@table_job
def audit_fee_status(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Audit rows for fees whose status the settlement of payments changes."""
    return status_audit(t.fees, mark_fees_paid(t, settle_fees(t)), "fee_id", as_of)


REBILL_ON_REPRICING_SQL = f"""
WITH b AS ({MONTHLY_BILLS_SQL}), r AS ({REPRICE_FEES_ON_BALANCE_SQL})
SELECT b.fee_id, b.cutoff_on, b.billed AS old_billed,
       CAST(ROUND(r.new_amount * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS new_billed, b.amount_due
FROM b JOIN r ON r.fee_id = b.fee_id WHERE r.new_amount IS NOT NULL
"""

AUDIT_FEE_STATUS_SQL = f"""
WITH s AS ({SETTLE_FEES_SQL})
SELECT f.fee_id, TIMESTAMP '2025-01-01 00:00:00' AS changed_at, 'STATUS_CHANGE' AS action,
       CAST(json_object('old_status', f.status, 'new_status', 'PAID') AS VARCHAR) AS details
FROM fees f JOIN s ON s.fee_id = f.fee_id WHERE f.status IS DISTINCT FROM 'PAID'
"""
