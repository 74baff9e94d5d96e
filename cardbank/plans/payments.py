"""Payment reports, payment history and payment jobs.

Payments are the second largest fact table. Every report reduces them to one
row per card (or per fee) with a partial aggregate before joining the card or
fee dimension, so the join and the shuffle carry card-level rows; the hot
card is absorbed by the map-side combine instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import (as_date, divide_money, in_year_ts, midnight,
                                        money, money_sum, normalised, percent)
from cardbank.operators.joins import sized_broadcast
from cardbank.sources.tables import Tables, table_job


def _count_total(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("payment_count"),
                                 money_sum("amount").alias("total"))


@table_job
def payments_by_status(t: Tables) -> DataFrame:
    """Payment count and total per status."""
    return _count_total(t.payments, ["status"])


PAYMENTS_BY_STATUS_SQL = """
SELECT status, COUNT(*) AS payment_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM payments GROUP BY status
"""


@table_job
def payments_by_method_status(t: Tables) -> DataFrame:
    """Payment count and total per normalised method and status."""
    return _count_total(t.payments.withColumn("method", normalised("method")),
                        ["method", "status"])


PAYMENTS_BY_METHOD_STATUS_SQL = """
SELECT UPPER(TRIM(method)) AS method, status, COUNT(*) AS payment_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM payments GROUP BY 1, 2
"""


@table_job
def payments_by_currency(t: Tables) -> DataFrame:
    """Payment total per currency of the paying account, amounts added as they are."""
    per_account = t.payments.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    return (per_account.join(t.accounts.select("account_id", "currency"), "account_id")
            .groupBy("currency").agg(F.sum("n").cast("long").alias("payment_count"),
                                     money_sum("amt").alias("total")))


PAYMENTS_BY_CURRENCY_SQL = """
SELECT a.currency, COUNT(*) AS payment_count, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total
FROM payments p JOIN accounts a ON a.account_id = p.account_id GROUP BY a.currency
"""


def _per_card(payments: DataFrame, extra: list | None = None) -> DataFrame:
    keys = ["card_id"] + (extra or [])
    return payments.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("amount").alias("amt"))


def _rollup(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").cast("long").alias("payment_count"),
                                 money_sum("amt").alias("total"))


@table_job
def payments_by_branch(t: Tables) -> DataFrame:
    """Payment count and total per branch that issued the paying card."""
    return _rollup(_per_card(t.payments).join(t.cards.select("card_id", "branch_id"), "card_id"),
                   ["branch_id"])


PAYMENTS_BY_BRANCH_SQL = """
SELECT c.branch_id, COUNT(*) AS payment_count, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total
FROM payments p JOIN cards c ON c.card_id = p.card_id GROUP BY c.branch_id
"""


@table_job
def payments_by_customer_method(t: Tables) -> DataFrame:
    """Payment total per holder and normalised method."""
    per_card = _per_card(t.payments.withColumn("method", normalised("method")), ["method"])
    return _rollup(per_card.join(t.cards.select("card_id", "customer_id"), "card_id"),
                   ["customer_id", "method"]).select("customer_id", "method",
                                                     "payment_count", "total")


PAYMENTS_BY_CUSTOMER_METHOD_SQL = """
SELECT c.customer_id, UPPER(TRIM(p.method)) AS method, COUNT(*) AS payment_count,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total
FROM payments p JOIN cards c ON c.card_id = p.card_id GROUP BY 1, 2
"""


@table_job
def completed_payments_by_month(t: Tables) -> DataFrame:
    """Completed payments per calendar month of paid_at."""
    p = t.payments.filter(F.col("status") == "COMPLETED") \
        .withColumn("year", F.year("paid_at")).withColumn("month", F.month("paid_at"))
    return _count_total(p, ["year", "month"])


COMPLETED_PAYMENTS_BY_MONTH_SQL = """
SELECT CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
       COUNT(*) AS payment_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM payments WHERE status = 'COMPLETED' GROUP BY 1, 2
"""


@table_job
def payment_history_rows(t: Tables) -> DataFrame:
    """Flatten each payment's status changes into history rows (seq is 1-based)."""
    return t.payments.select("payment_id", F.posexplode("status_changes").alias("pos", "c")) \
        .select("payment_id", (F.col("pos") + 1).cast("int").alias("seq"),
                F.col("c.old_status").alias("old_status"),
                F.col("c.new_status").alias("new_status"),
                F.col("c.changed_at").alias("changed_at"))


PAYMENT_HISTORY_ROWS_SQL = """
SELECT payment_id, CAST(seq AS INTEGER) AS seq, c.old_status AS old_status,
       c.new_status AS new_status, c.changed_at AS changed_at
FROM (SELECT payment_id, UNNEST(status_changes) AS c,
             generate_subscripts(status_changes, 1) AS seq FROM payments)
"""


@table_job
def payment_history_by_quarter(t: Tables) -> DataFrame:
    """Status changes per year and quarter, and the distinct payments among them."""
    h = payment_history_rows(t)
    return h.groupBy(F.year("changed_at").alias("year"), F.quarter("changed_at").alias("quarter")) \
        .agg(F.count(F.lit(1)).cast("long").alias("change_count"),
             F.count_distinct("payment_id").cast("long").alias("payments"))


@table_job
def quarterly_payments(t: Tables, year: int = 2024) -> DataFrame:
    """Per holder and quarter of ``year``: total of payments of any status."""
    p = t.payments.filter(in_year_ts("paid_at", year)) \
        .withColumn("quarter", F.quarter("paid_at").cast("int"))
    per_card = _per_card(p, ["quarter"])
    return per_card.join(t.cards.select("card_id", "customer_id"), "card_id") \
        .groupBy("customer_id", "quarter").agg(money_sum("amt").alias("total"))


QUARTERLY_PAYMENTS_SQL = """
SELECT c.customer_id, CAST(quarter(p.paid_at) AS INTEGER) AS quarter,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total
FROM payments p JOIN cards c ON c.card_id = p.card_id
WHERE year(p.paid_at) = 2024 GROUP BY 1, 2
"""


@table_job
def weekend_payments(t: Tables) -> DataFrame:
    """Payments made on a Saturday or Sunday, with the holder and the day name."""
    p = t.payments.filter(F.dayofweek("paid_at").isin(1, 7)) \
        .select("payment_id", "card_id", "paid_at", "amount")
    return p.join(t.cards.select("card_id", "customer_id"), "card_id", "left") \
        .select("payment_id", "customer_id", "paid_at", "amount",
                F.date_format("paid_at", "EEEE").alias("day_name"))


WEEKEND_PAYMENTS_SQL = """
SELECT p.payment_id, c.customer_id, p.paid_at, p.amount, dayname(p.paid_at) AS day_name
FROM payments p LEFT JOIN cards c ON c.card_id = p.card_id
WHERE dayofweek(p.paid_at) IN (0, 6)
"""


@table_job
def recent_payments_by_fee_status(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Per holder: recent payments by fee status, and last-year payments by card type.

    'recent' covers paid_at from ``as_of`` - 3 calendar months on; 'last_year'
    the calendar year before ``as_of``'s year. Payments join their fee and the
    fee's card; payments without a known fee are left out.
    """
    d = as_date(as_of)
    recent = F.col("paid_at") >= F.to_timestamp_ntz(
        F.date_format(F.add_months(F.lit(d), -3), "yyyy-MM-dd"))
    last_year = in_year_ts("paid_at", d.year - 1)
    per_fee = t.payments.filter(F.col("fee_id").isNotNull() & (recent | last_year)).groupBy(
        "fee_id").agg(F.sum(F.when(recent, F.col("amount"))).alias("recent_amt"),
                      F.count_if(recent).alias("recent_n"),
                      F.sum(F.when(last_year, F.col("amount"))).alias("ly_amt"),
                      F.count_if(last_year).alias("ly_n"))
    fee_card = per_fee.join(t.fees.select("fee_id", "card_id", "status"), "fee_id") \
        .join(t.cards.select("card_id", "customer_id", "card_type_id"), "card_id")
    rec = fee_card.filter(F.col("recent_n") > 0).groupBy(
        "customer_id", F.col("status").alias("group_value")).agg(
        money_sum("recent_amt").alias("total")).withColumn("kind", F.lit("recent"))
    ly = fee_card.filter(F.col("ly_n") > 0).groupBy(
        "customer_id", F.col("card_type_id").cast("string").alias("group_value")).agg(
        money_sum("ly_amt").alias("total")).withColumn("kind", F.lit("last_year"))
    return rec.unionByName(ly).select("kind", "customer_id", "group_value", "total")


@table_job
def card_payments_in_range(t: Tables, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Per card: completed fee payments within optional inclusive dates (0 when none).

    A payment counts for the card of its fee; the date bounds compare the
    date of paid_at, so the whole last day is included.
    """
    p = t.payments.filter((F.col("status") == "COMPLETED") & (F.col("payment_type") == "FEE")
                          & F.col("fee_id").isNotNull())
    if start is not None:
        p = p.filter(F.col("paid_at") >= midnight(start))
    if end is not None:
        p = p.filter(F.col("paid_at") < midnight(as_date(end) + dt.timedelta(days=1)))
    per_fee = p.groupBy("fee_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    per_card = per_fee.join(t.fees.select("fee_id", "card_id"), "fee_id").groupBy("card_id").agg(
        F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    return t.cards.select("card_id").join(per_card, "card_id", "left").select(
        "card_id", F.coalesce("n", F.lit(0)).cast("long").alias("payment_count"),
        F.coalesce("amt", F.lit(0)).cast("decimal(18,2)").alias("total"))


CARD_PAYMENTS_IN_RANGE_SQL = """
SELECT c.card_id, COUNT(p.payment_id) AS payment_count,
       CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) AS total
FROM cards c
LEFT JOIN fees f ON f.card_id = c.card_id
LEFT JOIN payments p ON p.fee_id = f.fee_id AND p.status = 'COMPLETED' AND p.payment_type = 'FEE'
GROUP BY c.card_id
"""


@table_job
def payment_detail_report(t: Tables, start: str = "2024-01-01",
                          end: str = "2024-12-31") -> DataFrame:
    """Count and total per holder, recording branch and normalised method, in a date range."""
    lo = midnight(start)
    hi = midnight(as_date(end) + dt.timedelta(days=1))
    p = t.payments.filter(F.col("employee_id").isNotNull() & (F.col("paid_at") >= lo)
                          & (F.col("paid_at") < hi)).withColumn("method", normalised("method"))
    per_card = _per_card(p, ["branch_id", "method"])
    return _rollup(per_card.join(t.cards.select("card_id", "customer_id"), "card_id"),
                   ["customer_id", "branch_id", "method"])


PAYMENT_DETAIL_REPORT_SQL = """
SELECT c.customer_id, p.branch_id, UPPER(TRIM(p.method)) AS method,
       COUNT(*) AS payment_count, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total
FROM payments p JOIN cards c ON c.card_id = p.card_id
WHERE p.employee_id IS NOT NULL AND CAST(p.paid_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3
"""


@table_job
def customer_payment_history(t: Tables, customer_id: int | None = None) -> DataFrame:
    """Each payment of a holder with every status change it went through."""
    cards = t.cards.select("card_id", "customer_id")
    if customer_id is not None:
        cards = cards.filter(F.col("customer_id") == customer_id)
    p = t.payments.select("payment_id", "card_id", "amount", "paid_at", "status", "status_changes")
    held = p.join(cards, "card_id").select("*", F.posexplode("status_changes").alias("pos", "c"))
    return held.select(
        "customer_id", "payment_id", "amount", "paid_at", "status",
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("c.old_status").alias("old_status"), F.col("c.new_status").alias("new_status"),
        F.col("c.changed_at").alias("changed_at"))


def _by_card_type(t: Tables, per_card: DataFrame) -> DataFrame:
    return per_card.join(t.cards.select("card_id", "card_type_id"), "card_id")


@table_job
def avg_payment_by_card_type(t: Tables) -> DataFrame:
    """Count, total and mean (half up, 2 places) of completed payments per card type."""
    per_card = _per_card(t.payments.filter(F.col("status") == "COMPLETED"))
    per_type = _rollup(_by_card_type(t, per_card), ["card_type_id"])
    return per_type.join(sized_broadcast(t.card_types.select("card_type_id", "type_name")),
                         "card_type_id", "left") \
        .select("card_type_id", "type_name", "payment_count", "total",
                divide_money("total", "payment_count").alias("avg_amount"))


AVG_PAYMENT_BY_CARD_TYPE_SQL = """
SELECT c.card_type_id, t.type_name, COUNT(*) AS payment_count,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total,
       CAST(CAST(sign(SUM(p.amount)) * ((2 * abs(CAST(SUM(p.amount) * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*)))
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount
FROM payments p JOIN cards c ON c.card_id = p.card_id
LEFT JOIN card_types t ON t.card_type_id = c.card_type_id
WHERE p.status = 'COMPLETED' GROUP BY c.card_type_id, t.type_name
"""


@table_job
def delinquency_by_card_type(t: Tables) -> DataFrame:
    """Per card type: payments, overdue payments and their share (half up, 2 places)."""
    per_card = t.payments.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "OVERDUE").alias("od"))
    per_type = _by_card_type(t, per_card).groupBy("card_type_id").agg(
        F.sum("n").cast("long").alias("payment_count"),
        F.sum("od").cast("long").alias("overdue_count"))
    return per_type.join(sized_broadcast(t.card_types.select("card_type_id", "type_name")),
                         "card_type_id", "left") \
        .select("card_type_id", "type_name", "payment_count", "overdue_count",
                percent("overdue_count", "payment_count").alias("overdue_pct"))


DELINQUENCY_BY_CARD_TYPE_SQL = """
SELECT c.card_type_id, t.type_name, COUNT(*) AS payment_count,
       COUNT(*) FILTER (WHERE p.status = 'OVERDUE') AS overdue_count,
       CAST(CAST((20000 * COUNT(*) FILTER (WHERE p.status = 'OVERDUE') + COUNT(*)) // (2 * COUNT(*))
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS overdue_pct
FROM payments p JOIN cards c ON c.card_id = p.card_id
LEFT JOIN card_types t ON t.card_type_id = c.card_type_id
GROUP BY c.card_type_id, t.type_name
"""


@table_job
def payment_summary_by_card_type(t: Tables) -> DataFrame:
    """Per active card type: fee and credit payment counts, total, payers, first and last date.

    Completed payments are reduced per card first; distinct payers are then
    counted over card-level rows, and every active type is kept even without
    payments.
    """
    per_card = t.payments.filter(F.col("status") == "COMPLETED").groupBy("card_id").agg(
        F.count_if(F.col("payment_type") == "FEE").alias("fee_n"),
        F.count_if(F.col("payment_type") == "CREDIT").alias("credit_n"),
        F.sum("amount").alias("amt"),
        F.min("paid_at").alias("first"), F.max("paid_at").alias("last"))
    per_type = per_card.join(t.cards.select("card_id", "card_type_id", "customer_id"), "card_id") \
        .groupBy("card_type_id").agg(
            F.sum("fee_n").alias("fee_payments"), F.sum("credit_n").alias("credit_payments"),
            F.sum("amt").alias("total"), F.count_distinct("customer_id").alias("customers"),
            F.min("first").alias("first"), F.max("last").alias("last"))
    types = t.card_types.filter(F.col("active")).select("card_type_id", "type_name")
    return types.join(per_type, "card_type_id", "left").select(
        "card_type_id", "type_name",
        F.coalesce("fee_payments", F.lit(0)).cast("long").alias("fee_payments"),
        F.coalesce("credit_payments", F.lit(0)).cast("long").alias("credit_payments"),
        F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("total"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.to_date("first").alias("first_paid"), F.to_date("last").alias("last_paid"))


PAYMENT_SUMMARY_BY_CARD_TYPE_SQL = """
WITH p AS (
  SELECT c.card_type_id, c.customer_id, p.payment_type, p.amount, p.paid_at
  FROM payments p JOIN cards c ON c.card_id = p.card_id WHERE p.status = 'COMPLETED')
SELECT t.card_type_id, t.type_name,
       COUNT(*) FILTER (WHERE p.payment_type = 'FEE') AS fee_payments,
       COUNT(*) FILTER (WHERE p.payment_type = 'CREDIT') AS credit_payments,
       CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) AS total,
       COUNT(DISTINCT p.customer_id) AS customers,
       CAST(MIN(p.paid_at) AS DATE) AS first_paid, CAST(MAX(p.paid_at) AS DATE) AS last_paid
FROM card_types t LEFT JOIN p ON p.card_type_id = t.card_type_id
WHERE t.active GROUP BY t.card_type_id, t.type_name
"""


@table_job
def approx_distinct_payers_by_card_type(t: Tables) -> DataFrame:
    """Distinct paying holders and cards per card type and month, with the payment count.

    A sketch (HyperLogLog) cannot keep a small group within a fixed relative
    error, so the counts are exact: payments are first reduced to one row per
    (card, month), which makes the distinct cards a plain count and the
    distinct holders a distinct over card-month rows, never over payments.
    """
    per_card = t.payments.groupBy("card_id", F.trunc("paid_at", "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"))
    rows = per_card.join(t.cards.select("card_id", "card_type_id", "customer_id"), "card_id")
    counts = rows.groupBy("card_type_id", "month").agg(
        F.sum("n").cast("long").alias("payment_count"),
        F.count(F.lit(1)).cast("long").alias("approx_cards"))
    holders = rows.select("card_type_id", "month", "customer_id").distinct() \
        .groupBy("card_type_id", "month").agg(F.count(F.lit(1)).cast("long")
                                              .alias("approx_customers"))
    return counts.join(holders, ["card_type_id", "month"]).select(
        "card_type_id", "month", "payment_count", "approx_customers", "approx_cards")


@table_job
def log_paid_payments(t: Tables) -> DataFrame:
    """History entries for each change to COMPLETED, valued at amount x instalments."""
    h = t.payments.filter(F.col("fee_id").isNotNull()).select(
        "payment_id", "fee_id", "amount", F.posexplode("status_changes").alias("pos", "c")) \
        .filter((F.col("c.new_status") == "COMPLETED")
                & ~F.col("c.old_status").eqNullSafe(F.lit("COMPLETED")))
    return h.join(t.fees.select("fee_id", "instalment_count"), "fee_id").select(
        "payment_id", (F.col("pos") + 1).cast("int").alias("seq"), "fee_id",
        money(F.col("amount") * F.col("instalment_count")).alias("logged_amount"),
        F.col("c.changed_at").alias("logged_at"))


def _year_ago(as_of: str) -> "F.Column":
    return F.to_timestamp_ntz(F.date_format(F.add_months(F.lit(as_date(as_of)), -12),
                                            "yyyy-MM-dd"))


@table_job
def purge_initial_history(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """History entries leaving INITIAL that are more than a year old (to delete)."""
    h = payment_history_rows(t)
    return h.filter((F.col("old_status") == "INITIAL") & (F.col("changed_at") < _year_ago(as_of))) \
        .select("payment_id", "seq", "changed_at")


@table_job
def purged_history(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """The payment history without the entries :func:`purge_initial_history` removes."""
    h = payment_history_rows(t)
    return h.filter(~((F.col("old_status") == "INITIAL")
                      & (F.col("changed_at") < _year_ago(as_of))).eqNullSafe(True))


@table_job
def age_pending_payments(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Daily job: payments pending for more than a year become OVERDUE."""
    return t.payments.filter((F.col("status") == "PENDING") & (F.col("paid_at") < _year_ago(as_of))) \
        .select("payment_id", "paid_at", F.col("status").alias("old_status"),
                F.lit("OVERDUE").alias("new_status"))


@table_job
def apply_payment_status(t: Tables, changes: DataFrame, as_of: str) -> DataFrame:
    """Next payments snapshot: new status set and a change appended to the history."""
    ch = changes.select("payment_id", F.col("new_status").alias("_new"))
    at = midnight(as_of)
    change = F.struct(F.col("status").alias("old_status"), F.col("_new").alias("new_status"),
                      at.alias("changed_at"))
    return t.payments.join(ch, "payment_id", "left").select(
        *[c for c in t.payments.columns if c not in ("status", "status_changes")],
        F.coalesce("_new", "status").alias("status"),
        F.when(F.col("_new").isNotNull(),
               F.concat("status_changes", F.array(change))).otherwise(F.col("status_changes"))
        .alias("status_changes")).select(*t.payments.columns)


_HISTORY = """(SELECT payment_id, fee_id, card_id, amount, paid_at, status, UNNEST(status_changes) AS ch,
          generate_subscripts(status_changes, 1) AS seq FROM payments)"""

PAYMENT_HISTORY_BY_QUARTER_SQL = f"""
SELECT CAST(year(h.ch.changed_at) AS INTEGER) AS year, CAST(quarter(h.ch.changed_at) AS INTEGER) AS quarter,
       COUNT(*) AS change_count, COUNT(DISTINCT h.payment_id) AS payments
FROM {_HISTORY} h GROUP BY 1, 2
"""

RECENT_PAYMENTS_BY_FEE_STATUS_SQL = """
WITH p AS (SELECT p.amount, p.paid_at, f.status AS fs, c.customer_id, c.card_type_id
           FROM payments p JOIN fees f ON f.fee_id = p.fee_id JOIN cards c ON c.card_id = f.card_id)
SELECT 'recent' AS kind, customer_id, fs AS group_value, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM p WHERE paid_at >= TIMESTAMP '2024-10-01 00:00:00' GROUP BY 2, 3
UNION ALL
SELECT 'last_year', customer_id, CAST(card_type_id AS VARCHAR), CAST(SUM(amount) AS DECIMAL(18,2))
FROM p WHERE year(paid_at) = 2024 GROUP BY 2, 3
"""

CUSTOMER_PAYMENT_HISTORY_SQL = f"""
SELECT c.customer_id, h.payment_id, h.amount, h.paid_at, h.status, CAST(h.seq AS INTEGER) AS seq,
       h.ch.old_status AS old_status, h.ch.new_status AS new_status, h.ch.changed_at AS changed_at
FROM {_HISTORY} h JOIN cards c ON c.card_id = h.card_id
"""

LOG_PAID_PAYMENTS_SQL = f"""
SELECT h.payment_id, CAST(h.seq AS INTEGER) AS seq, h.fee_id,
       CAST(ROUND(h.amount * f.instalment_count, 2) AS DECIMAL(18,2)) AS logged_amount,
       h.ch.changed_at AS logged_at
FROM {_HISTORY} h JOIN fees f ON f.fee_id = h.fee_id
WHERE h.ch.new_status = 'COMPLETED' AND h.ch.old_status IS DISTINCT FROM 'COMPLETED'
"""

PURGE_INITIAL_HISTORY_SQL = f"""
SELECT h.payment_id, CAST(h.seq AS INTEGER) AS seq, h.ch.changed_at AS changed_at FROM {_HISTORY} h
WHERE h.ch.old_status = 'INITIAL' AND h.ch.changed_at < TIMESTAMP '2024-01-01 00:00:00'
"""

AGE_PENDING_PAYMENTS_SQL = """
SELECT payment_id, paid_at, status AS old_status, 'OVERDUE' AS new_status FROM payments
WHERE status = 'PENDING' AND paid_at < TIMESTAMP '2024-01-01 00:00:00'
"""


APPROX_DISTINCT_PAYERS_BY_CARD_TYPE_SQL = """
SELECT c.card_type_id, CAST(date_trunc('month', p.paid_at) AS DATE) AS month, COUNT(*) AS payment_count,
       COUNT(DISTINCT c.customer_id) AS approx_customers, COUNT(DISTINCT p.card_id) AS approx_cards
FROM payments p JOIN cards c ON c.card_id = p.card_id GROUP BY 1, 2
"""
