"""Loan reports, credit risk and loan jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, money, money_sum, percent
from cardbank.sources.tables import Tables, table_job


def _instalment_counts_per_account(t: Tables) -> DataFrame:
    """Per account: loan instalments in total and in arrears.

    Counted from the embedded instalment arrays with higher-order functions,
    so no instalment row is materialised.
    """
    arrears = F.size(F.filter("instalments", lambda x: x["status"] == "ARREARS"))
    return t.loans.groupBy("account_id").agg(
        F.sum(F.size("instalments")).alias("inst"), F.sum(arrears).alias("arr"))


@table_job
def credit_risk(t: Tables) -> DataFrame:
    """Risk level per customer from the share of loan instalments in arrears.

    arrears_pct is rounded half up to 2 places before the thresholds apply:
    HIGH at 30 or more, MEDIUM at 15 or more, else LOW (also with no loans).
    """
    per_customer = (_instalment_counts_per_account(t)
                    .join(t.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id")
                    .agg(F.sum("inst").alias("inst"), F.sum("arr").alias("arr")))
    out = t.customers.select("customer_id").join(per_customer, "customer_id", "left") \
        .select("customer_id",
                F.coalesce("inst", F.lit(0)).cast("long").alias("instalment_count"),
                F.coalesce("arr", F.lit(0)).cast("long").alias("arrears_count"))
    pct = F.when(F.col("instalment_count") > 0,
                 percent("arrears_count", "instalment_count"))
    return out.withColumn("arrears_pct", pct).withColumn(
        "risk", F.when(F.col("arrears_pct") >= 30, "HIGH")
        .when(F.col("arrears_pct") >= 15, "MEDIUM").otherwise("LOW"))


@table_job
def loan_portfolio_by_customer(t: Tables) -> DataFrame:
    """Per borrowing customer: loans, open loans, amount owed, arrears."""
    arrears = F.size(F.filter("instalments", lambda x: x["status"] == "ARREARS"))
    per_account = t.loans.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("remaining") > 0).alias("open"),
        F.sum("remaining").alias("rem"),
        F.sum(arrears).alias("arr"), F.sum(F.size("instalments")).alias("inst"))
    return (per_account.join(t.accounts.select("account_id", "customer_id"), "account_id")
            .groupBy("customer_id")
            .agg(F.sum("loans").cast("long").alias("loan_count"),
                 F.sum("open").cast("long").alias("open_loans"),
                 money_sum("rem").alias("remaining_total"),
                 F.sum("arr").cast("long").alias("arrears_count"),
                 F.sum("inst").cast("long").alias("instalment_count")))


@table_job
def accrued_loan_interest(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Simple interest accrued per loan since disbursement, with its age in days.

    accrued = principal x annual_rate x days / 365, half up to cents; 0.00
    when not disbursed or when days <= 0.
    """
    days = F.datediff(F.lit(as_date(as_of)), F.col("disbursed_on"))
    # The exact product fits DECIMAL(29,8); dividing that keeps 17 places, so
    # the final half-up rounding to cents is exact.
    product = (F.col("principal") * F.col("annual_rate") * F.col("days").cast("decimal(10,0)")) \
        .cast("decimal(29,8)")
    accrued = product / F.lit(365)
    return t.loans.select("loan_id", "principal", "annual_rate", days.cast("int").alias("days")) \
        .withColumn("accrued", F.when(F.col("days") > 0, money(accrued))
                    .otherwise(F.lit(0).cast("decimal(18,2)")))


@table_job
def close_paid_loans(t: Tables) -> DataFrame:
    """Daily job: loans with nothing left to pay become PAID_OFF."""
    return t.loans.filter((F.col("remaining") == 0) & (F.col("status") != "PAID_OFF")) \
        .select("loan_id", F.col("status").alias("old_status"),
                F.lit("PAID_OFF").alias("new_status"))


@table_job
def next_loans_snapshot(t: Tables, changes: DataFrame) -> DataFrame:
    """Apply status changes (loan_id, new_status) to the loans table."""
    ch = changes.select("loan_id", "new_status")
    return t.loans.join(ch, "loan_id", "left").withColumn(
        "status", F.coalesce("new_status", "status")).drop("new_status") \
        .select(*t.loans.columns)


CREDIT_RISK_SQL = """
WITH i AS (SELECT a.customer_id, SUM(len(l.instalments)) n,
                  SUM(len(list_filter(l.instalments, lambda x: x.status = 'ARREARS'))) arr
           FROM loans l JOIN accounts a ON a.account_id = l.account_id GROUP BY 1),
r AS (SELECT u.customer_id, COALESCE(i.n, 0) AS ic, COALESCE(i.arr, 0) AS ac
      FROM customers u LEFT JOIN i ON i.customer_id = u.customer_id),
q AS (SELECT *, CASE WHEN ic > 0 THEN CAST(CAST((20000 * ac + ic) // (2 * ic) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS pct FROM r)
SELECT customer_id, CAST(ic AS BIGINT) AS instalment_count, CAST(ac AS BIGINT) AS arrears_count,
       pct AS arrears_pct,
       CASE WHEN pct >= 30 THEN 'HIGH' WHEN pct >= 15 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM q
"""

LOAN_PORTFOLIO_BY_CUSTOMER_SQL = """
SELECT a.customer_id, COUNT(*) AS loan_count, COUNT(*) FILTER (WHERE l.remaining > 0) AS open_loans,
       CAST(SUM(l.remaining) AS DECIMAL(18,2)) AS remaining_total,
       CAST(SUM(len(list_filter(l.instalments, lambda x: x.status = 'ARREARS'))) AS BIGINT) AS arrears_count,
       CAST(SUM(len(l.instalments)) AS BIGINT) AS instalment_count
FROM loans l JOIN accounts a ON a.account_id = l.account_id GROUP BY 1
"""

ACCRUED_LOAN_INTEREST_SQL = """
SELECT loan_id, principal, annual_rate, CAST(DATE '2025-01-01' - disbursed_on AS INTEGER) AS days,
       CASE WHEN DATE '2025-01-01' - disbursed_on > 0
            THEN CAST(CAST(sign(principal * annual_rate) * ((2 * abs(CAST(principal * annual_rate * (DATE '2025-01-01' - disbursed_on) * 100000000 AS HUGEINT)) + 365000000)
                           // 730000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS accrued
FROM loans
"""

CLOSE_PAID_LOANS_SQL = """
SELECT loan_id, status AS old_status, 'PAID_OFF' AS new_status FROM loans
WHERE remaining = 0 AND status <> 'PAID_OFF'
"""
