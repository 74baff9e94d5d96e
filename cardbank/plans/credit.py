"""Card credit: interest charged, and instalments of credit purchases with their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, divide_money, in_year_date, money_sum
from cardbank.sources.tables import Tables, table_job


@table_job
def interest_by_customer(t: Tables, as_of: str = "2024-12-31") -> DataFrame:
    """Interest charged to the cards of each customer in the calendar year of ``as_of``.

    Reversed charges count with their negative amount; customers without a
    charge have no row.
    """
    per_card = t.interest_charges.filter(in_year_date("charged_on", as_date(as_of).year)) \
        .groupBy("card_id").agg(F.sum("amount").alias("amount"))
    per_holder = per_card.join(t.cards.select("card_id", "customer_id"), "card_id") \
        .groupBy("customer_id").agg(money_sum("amount").alias("total_interest"))
    return t.customers.select("customer_id", "full_name").join(per_holder, "customer_id")


INTEREST_BY_CUSTOMER_SQL = """
SELECT u.customer_id, u.full_name, CAST(SUM(i.amount) AS DECIMAL(18,2)) AS total_interest
FROM interest_charges i JOIN cards c ON c.card_id = i.card_id JOIN customers u ON u.customer_id = c.customer_id
WHERE year(i.charged_on) = 2024 GROUP BY 1, 2
"""


@table_job
def interest_by_card_type(t: Tables, year: int | None = None) -> DataFrame:
    """Interest per card type and month, with the mean charge of the type over all time."""
    per_card = t.interest_charges.groupBy("card_id", F.trunc("charged_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    months = per_card.join(t.cards.select("card_id", "card_type_id"), "card_id") \
        .groupBy("card_type_id", "month").agg(F.sum("n").alias("charge_count"),
                                              money_sum("amount").alias("total_interest"))
    means = months.groupBy("card_type_id").agg(
        divide_money(F.sum("total_interest"), F.sum("charge_count")).alias("type_mean"))
    shown = months if year is None else months.filter(in_year_date("month", year))
    return shown.join(t.card_types.select("card_type_id", "type_name"), "card_type_id") \
        .join(means, "card_type_id") \
        .select("card_type_id", "month", "type_name", "charge_count", "total_interest", "type_mean")


INTEREST_BY_CARD_TYPE_SQL = """
WITH i AS (SELECT t.card_type_id, t.type_name, CAST(date_trunc('month', i.charged_on) AS DATE) AS month, i.amount
           FROM interest_charges i JOIN cards c ON c.card_id = i.card_id
           JOIN card_types t ON t.card_type_id = c.card_type_id),
m AS (SELECT card_type_id, SUM(amount) AS total, COUNT(*) AS n FROM i GROUP BY 1)
SELECT i.card_type_id, i.month, i.type_name, COUNT(*) AS charge_count,
       CAST(SUM(i.amount) AS DECIMAL(18,2)) AS total_interest,
       CAST(ROUND(CAST(MIN(m.total) AS DOUBLE) / MIN(m.n), 2) AS DECIMAL(18,2)) AS type_mean
FROM i JOIN m ON m.card_type_id = i.card_type_id GROUP BY 1, 2, 3
"""


@table_job
def outstanding_credit(t: Tables) -> DataFrame:
    """Per customer: pending instalments, what was paid on them, and what is still owed.

    Payments are summed per instalment before the join, so several payments
    do not repeat an instalment. What is owed never falls below zero.
    """
    paid = t.instalment_payments.groupBy("instalment_id").agg(F.sum("amount").alias("paid"))
    per_card = t.credit_instalments.filter(F.col("status") == "PENDING") \
        .select("instalment_id", "card_id", "amount").join(paid, "instalment_id", "left") \
        .groupBy("card_id").agg(F.sum("amount").alias("pending"), F.sum("paid").alias("paid"))
    per_holder = per_card.join(t.cards.select("card_id", "customer_id"), "card_id") \
        .groupBy("customer_id").agg(F.sum("pending").alias("pending"), F.sum("paid").alias("paid"))
    zero = F.lit(0).cast("decimal(18,2)")
    pending, paid_on = F.coalesce("pending", zero), F.coalesce("paid", zero)
    return t.customers.select("customer_id").join(per_holder, "customer_id", "left").select(
        "customer_id", pending.cast("decimal(18,2)").alias("pending_total"),
        paid_on.cast("decimal(18,2)").alias("paid_on_pending"),
        F.greatest(pending - paid_on, zero).cast("decimal(18,2)").alias("outstanding"))


OUTSTANDING_CREDIT_SQL = """
WITH i AS (SELECT i.*, c.customer_id FROM credit_instalments i JOIN cards c ON c.card_id = i.card_id
           WHERE i.status = 'PENDING'),
a AS (SELECT customer_id, SUM(amount) AS pending FROM i GROUP BY 1),
p AS (SELECT i.customer_id, SUM(p.amount) AS paid FROM i JOIN instalment_payments p
      ON p.instalment_id = i.instalment_id GROUP BY 1)
SELECT u.customer_id, CAST(COALESCE(a.pending, 0) AS DECIMAL(18,2)) AS pending_total,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS paid_on_pending,
       CAST(GREATEST(COALESCE(a.pending, 0) - COALESCE(p.paid, 0), 0) AS DECIMAL(18,2)) AS outstanding
FROM customers u LEFT JOIN a ON a.customer_id = u.customer_id LEFT JOIN p ON p.customer_id = u.customer_id
"""


@table_job
def instalment_payments_by_card_type(t: Tables, start: str = "2020-01-01",
                                     end: str = "2026-01-01") -> DataFrame:
    """Total paid on credit instalments per card type from ``start`` to ``end``, both included."""
    per_card = t.instalment_payments.filter(F.col("paid_on").between(F.lit(as_date(start)), F.lit(as_date(end)))) \
        .groupBy("instalment_id").agg(F.sum("amount").alias("amount")) \
        .join(t.credit_instalments.select("instalment_id", "card_id"), "instalment_id") \
        .groupBy("card_id").agg(F.sum("amount").alias("amount"))
    per_type = per_card.join(t.cards.select("card_id", "card_type_id"), "card_id") \
        .groupBy("card_type_id").agg(F.sum("amount").alias("amount"))
    return t.card_types.select("card_type_id", "type_name").join(per_type, "card_type_id", "left").select(
        "card_type_id", "type_name", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("paid_total"))


INSTALMENT_PAYMENTS_BY_CARD_TYPE_SQL = """
WITH p AS (SELECT c.card_type_id, SUM(p.amount) AS paid FROM instalment_payments p
           JOIN credit_instalments i ON i.instalment_id = p.instalment_id JOIN cards c ON c.card_id = i.card_id
           WHERE p.paid_on BETWEEN DATE '2020-01-01' AND DATE '2026-01-01' GROUP BY 1)
SELECT t.card_type_id, t.type_name, CAST(COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS paid_total
FROM card_types t LEFT JOIN p ON p.card_type_id = t.card_type_id
"""
