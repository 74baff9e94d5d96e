"""What customers owe and whether fees add up, and the monthly closing that publishes such reports."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, money, money_sum
from cardbank.operators.joins import sized_broadcast
from cardbank.plans.account_books import monthly_account_statements
from cardbank.plans.histories import monthly_card_statements
from cardbank.session import scratch_dir
from cardbank.sources.files import path_exists
from cardbank.sources.tables import Tables, table_job


def _open_amount(due: Column | str, paid: str) -> Column:
    return (F.col(due) if isinstance(due, str) else due) - F.coalesce(paid, F.lit(0))


def _open_items(t: Tables, day: dt.date) -> DataFrame:
    """(customer_id, product, due_on, open) of every fee and instalment past due on ``day``."""
    past = F.col("due_on") < F.lit(day)
    completed = t.payments.filter((F.col("status") == "COMPLETED") & F.col("fee_id").isNotNull()) \
        .groupBy("fee_id").agg(F.sum("amount").alias("paid"))
    fees = t.fees.filter(past & F.col("status").isin("PENDING", "OVERDUE")).join(completed, "fee_id", "left") \
        .select("card_id", F.lit("FEE").alias("product"), "due_on", _open_amount("final_amount", "paid").alias("open"))
    paid = t.instalment_payments.groupBy("instalment_id").agg(F.sum("amount").alias("paid"))
    credit = t.credit_instalments.filter(past & (F.col("status") == "PENDING")).join(paid, "instalment_id", "left") \
        .select("card_id", F.lit("CREDIT").alias("product"), "due_on", _open_amount("amount", "paid").alias("open"))
    loans = t.loans.select("account_id", F.inline("instalments")).filter(past & (F.col("status") != "PAID")) \
        .select("account_id", F.lit("LOAN").alias("product"), "due_on", _open_amount("amount", "paid_amount").alias("open"))
    return fees.unionByName(credit).filter("open > 0").join(t.cards.select("card_id", "customer_id"), "card_id") \
        .drop("card_id").unionByName(
            loans.filter("open > 0").join(t.accounts.select("account_id", "customer_id"), "account_id").drop("account_id"))


@table_job
def receivables_ageing(t: Tables, as_of: str | dt.date = "2025-01-01") -> DataFrame:
    """Money past due per customer and product, split by how long it has been due.

    An item overpaid does not lower what is open on another one.
    """
    day = as_date(as_of)
    overdue = F.date_diff(F.lit(day), F.col("due_on"))

    def part(lowest: int, highest: int | None, name: str) -> Column:
        within = overdue >= lowest if highest is None else overdue.between(lowest, highest)
        return F.coalesce(F.sum(F.when(within, F.col("open"))), F.lit(0)).cast("decimal(18,2)").alias(name)
    return _open_items(t, day).groupBy("customer_id", "product").agg(
        F.count(F.lit(1)).alias("item_count"), F.min("due_on").alias("oldest_due_on"),
        part(1, 30, "days_1_30"), part(31, 60, "days_31_60"), part(61, 90, "days_61_90"), part(91, None, "days_over_90"),
        money_sum("open").alias("total"))


RECEIVABLES_AGEING_SQL = """
WITH p AS (SELECT fee_id, SUM(amount) AS paid FROM payments WHERE status = 'COMPLETED' GROUP BY 1),
q AS (SELECT instalment_id, SUM(amount) AS paid FROM instalment_payments GROUP BY 1),
l AS (SELECT account_id, UNNEST(instalments) AS i FROM loans),
o AS (SELECT c.customer_id, 'FEE' AS product, f.due_on, f.final_amount - COALESCE(p.paid, 0) AS due
      FROM fees f JOIN cards c ON c.card_id = f.card_id LEFT JOIN p ON p.fee_id = f.fee_id WHERE f.status IN ('PENDING', 'OVERDUE')
      UNION ALL
      SELECT c.customer_id, 'CREDIT', s.due_on, s.amount - COALESCE(q.paid, 0)
      FROM credit_instalments s JOIN cards c ON c.card_id = s.card_id LEFT JOIN q ON q.instalment_id = s.instalment_id
      WHERE s.status = 'PENDING'
      UNION ALL
      SELECT a.customer_id, 'LOAN', i.due_on, i.amount - COALESCE(i.paid_amount, 0)
      FROM l JOIN accounts a ON a.account_id = l.account_id WHERE i.status <> 'PAID'),
d AS (SELECT *, DATE '2025-01-01' - due_on AS days FROM o WHERE due > 0 AND due_on < DATE '2025-01-01')
SELECT customer_id, product, COUNT(*) AS item_count, MIN(due_on) AS oldest_due_on,
       CAST(COALESCE(SUM(due) FILTER (days <= 30), 0) AS DECIMAL(18,2)) AS days_1_30,
       CAST(COALESCE(SUM(due) FILTER (days BETWEEN 31 AND 60), 0) AS DECIMAL(18,2)) AS days_31_60,
       CAST(COALESCE(SUM(due) FILTER (days BETWEEN 61 AND 90), 0) AS DECIMAL(18,2)) AS days_61_90,
       CAST(COALESCE(SUM(due) FILTER (days > 90), 0) AS DECIMAL(18,2)) AS days_over_90,
       CAST(SUM(due) AS DECIMAL(18,2)) AS total
FROM d GROUP BY 1, 2
"""


@table_job
def fee_reconciliation(t: Tables) -> DataFrame:
    """Fees whose final amount does not follow from their discount, or whose status does not fit what was paid."""
    discounts = t.discounts.select("discount_id", "kind", "rate", F.col("amount").alias("taken"))
    completed = t.payments.filter((F.col("status") == "COMPLETED") & F.col("fee_id").isNotNull()) \
        .groupBy("fee_id").agg(money_sum("amount").alias("paid_total"))
    base, final = F.col("base_amount"), F.col("final_amount")
    expected = F.when(F.col("discount_id").isNull(), base) \
        .when(F.col("kind") == "PERCENT", money(base * (1 - F.col("rate")))) \
        .when((F.col("kind") == "FIXED") & F.col("taken").isNotNull(), F.greatest(base - F.col("taken"), F.lit(0)))
    fees = t.fees.select("fee_id", "status", "discount_id", "base_amount", "final_amount") \
        .join(sized_broadcast(discounts), "discount_id", "left").join(completed, "fee_id", "left") \
        .withColumns({"expected_final": expected.cast("decimal(18,2)"),
                      "paid_total": F.coalesce("paid_total", F.lit(0)).cast("decimal(18,2)")})
    paid, covered = F.col("status") == "PAID", F.col("paid_total") >= final
    findings = F.array_compact(F.array(F.when(final != F.col("expected_final"), F.lit("amount")),
                                       F.when(paid & ~covered, F.lit("unpaid")), F.when(~paid & covered, F.lit("covered"))))
    return fees.select("fee_id", "status", "final_amount", "expected_final", "paid_total", findings.alias("findings")) \
        .filter(F.size("findings") > 0)


FEE_RECONCILIATION_SQL = """
WITH p AS (SELECT fee_id, SUM(amount) AS paid FROM payments WHERE status = 'COMPLETED' GROUP BY 1),
e AS (SELECT f.fee_id, f.status, f.final_amount, CAST(COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS paid_total,
             CAST(CASE WHEN f.discount_id IS NULL THEN base_amount
                  WHEN d.kind = 'PERCENT' THEN ROUND(base_amount * (1 - d.rate), 2)
                  WHEN d.kind = 'FIXED' AND d.amount IS NOT NULL THEN GREATEST(base_amount - d.amount, 0) END
                  AS DECIMAL(18,2)) AS expected_final
      FROM fees f LEFT JOIN discounts d ON d.discount_id = f.discount_id LEFT JOIN p ON p.fee_id = f.fee_id),
r AS (SELECT fee_id, status, final_amount, expected_final, paid_total, list_filter([
        CASE WHEN final_amount <> expected_final THEN 'amount' END,
        CASE WHEN status = 'PAID' AND paid_total < final_amount THEN 'unpaid' END,
        CASE WHEN status <> 'PAID' AND paid_total >= final_amount THEN 'covered' END], lambda x: x IS NOT NULL) AS findings FROM e)
SELECT * FROM r WHERE len(findings) > 0
"""

#: Reports of a month's closing, with the amount that each is checked by.
CONTROLS = {"card_statements": "closing_balance", "account_statements": "closing_balance",
            "receivables": "total", "fee_findings": "final_amount"}


def closed_month(spark: SparkSession, folder: str, month: str | dt.date) -> dict[str, DataFrame]:
    """The reports that ``month`` was last closed with; none if it never was."""
    if not path_exists(spark, f"{folder}/published"):
        return {}
    run = spark.read.parquet(f"{folder}/published").filter(F.col("month") == F.lit(as_date(month))) \
        .agg(F.max_by("run", "number")).first()[0]
    return {name: spark.read.parquet(f"{folder}/{run}/{name}") for name in CONTROLS} if run else {}


@table_job
def month_end_close(t: Tables, month: str | dt.date = "2024-12-01", folder: str | None = None) -> DataFrame:
    """Close a month: write its statements, receivables and fee findings, and publish them together.

    The reports are written to a folder of their own. Then one row in
    ``folder/published`` names them as the month's reports, so readers see all of
    a run or nothing (:func:`closed_month`). A failed run is never named, and
    closing the month again names a later run. Returns rows and a control total
    per report, computed from what was written.
    """
    spark, day = t.spark, as_date(month)
    following = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    folder = folder or scratch_dir(spark, "month_end_close")
    run = f"month={day}/run={uuid.uuid4().hex}"
    own_month = F.col("month") == F.lit(day)
    reports = {
        "card_statements": monthly_card_statements(t).filter(own_month),
        "account_statements": monthly_account_statements(t).filter(own_month),
        "receivables": receivables_ageing(t, following),
        "fee_findings": fee_reconciliation(t),
    }
    totals = []
    for name, rows in reports.items():
        rows.write.parquet(f"{folder}/{run}/{name}")
        totals.append(spark.read.schema(rows.schema).parquet(f"{folder}/{run}/{name}").agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(CONTROLS[name]), F.lit(0)).cast("decimal(18,2)").alias("control_total")))
    number = spark.read.parquet(f"{folder}/published").count() if path_exists(spark, f"{folder}/published") else 0
    spark.createDataFrame([(day, run, number)], "month date, run string, number long").coalesce(1) \
        .write.mode("append").parquet(f"{folder}/published")
    return reduce(DataFrame.unionByName, totals)
