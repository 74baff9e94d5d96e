"""Handling-fee reports, pricing, settlement and billing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.functions.columns import (as_date, divide_money, in_year_date, in_year_ts, money,
                                        money_sum)
from cardbank.operators.joins import range_lookup, sized_broadcast
from cardbank.operators.ranking import top_k
from cardbank.session import scratch_dir
from cardbank.sources.files import write_snapshot
from cardbank.sources.tables import Tables, table_job


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c)


@table_job
def fees_by_month(t: Tables) -> DataFrame:
    """Fees due per calendar month: count and total, split into paid and pending."""
    f = t.fees
    return f.groupBy(F.year("due_on").alias("year"), F.month("due_on").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("fee_count"),
        money_sum("final_amount").alias("fee_total"),
        money_sum(F.when(F.col("status") == "PAID", F.col("final_amount"))).alias("paid_total"),
        money_sum(F.when(F.col("status") == "PENDING", F.col("final_amount")))
        .alias("pending_total")) \
        .select("year", "month", "fee_count", "fee_total", _zero("paid_total"),
                _zero("pending_total"))


FEES_BY_MONTH_SQL = """
SELECT CAST(year(due_on) AS INTEGER) AS year, CAST(month(due_on) AS INTEGER) AS month,
       COUNT(*) AS fee_count, CAST(SUM(final_amount) AS DECIMAL(18,2)) AS fee_total,
       CAST(COALESCE(SUM(final_amount) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(18,2)) AS paid_total,
       CAST(COALESCE(SUM(final_amount) FILTER (WHERE status = 'PENDING'), 0) AS DECIMAL(18,2)) AS pending_total
FROM fees GROUP BY 1, 2
"""


@table_job
def fee_counts_by_month_number(t: Tables) -> DataFrame:
    """Fees per month number of issued_on (years pooled), with how many are paid."""
    return t.fees.groupBy(F.month("issued_on").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("fee_count"),
        F.count_if(F.col("status") == "PAID").cast("long").alias("paid_count"))


FEE_COUNTS_BY_MONTH_NUMBER_SQL = """
SELECT CAST(month(issued_on) AS INTEGER) AS month, COUNT(*) AS fee_count,
       COUNT(*) FILTER (WHERE status = 'PAID') AS paid_count
FROM fees GROUP BY 1
"""


@table_job
def projected_vs_realised(t: Tables, as_of: str = "2024-01-01") -> DataFrame:
    """Per month number of due_on, pending versus paid fee totals, for fees due from as_of."""
    f = t.fees.filter(F.col("due_on") >= F.lit(as_date(as_of)))
    return f.groupBy(F.month("due_on").alias("month")).agg(
        money_sum(F.when(F.col("status") == "PENDING", F.col("final_amount"))).alias("projected"),
        money_sum(F.when(F.col("status") == "PAID", F.col("final_amount"))).alias("realised")) \
        .select("month", _zero("projected"), _zero("realised"))


PROJECTED_VS_REALISED_SQL = """
SELECT CAST(month(due_on) AS INTEGER) AS month,
       CAST(COALESCE(SUM(final_amount) FILTER (WHERE status = 'PENDING'), 0) AS DECIMAL(18,2)) AS projected,
       CAST(COALESCE(SUM(final_amount) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(18,2)) AS realised
FROM fees WHERE due_on >= DATE '2024-01-01' GROUP BY 1
"""


@table_job
def cards_by_fee_count(t: Tables) -> DataFrame:
    """Fees and overdue fees per card id found in fees."""
    return t.fees.groupBy("card_id").agg(
        F.count(F.lit(1)).cast("long").alias("fee_count"),
        F.count_if(F.col("status") == "OVERDUE").cast("long").alias("overdue_count"))


CARDS_BY_FEE_COUNT_SQL = """
SELECT card_id, COUNT(*) AS fee_count, COUNT(*) FILTER (WHERE status = 'OVERDUE') AS overdue_count
FROM fees GROUP BY card_id
"""


@table_job
def overdue_fees_by_branch(t: Tables) -> DataFrame:
    """Overdue fees per issuing branch and holder: count and total."""
    per_card = t.fees.filter(F.col("status") == "OVERDUE").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("final_amount").alias("amt"))
    return per_card.join(t.cards.select("card_id", "branch_id", "customer_id"), "card_id") \
        .groupBy("branch_id", "customer_id").agg(
            F.sum("n").cast("long").alias("overdue_count"), money_sum("amt").alias("overdue_total"))


OVERDUE_FEES_BY_BRANCH_SQL = """
SELECT c.branch_id, c.customer_id, COUNT(*) AS overdue_count,
       CAST(SUM(f.final_amount) AS DECIMAL(18,2)) AS overdue_total
FROM fees f JOIN cards c ON c.card_id = f.card_id WHERE f.status = 'OVERDUE' GROUP BY 1, 2
"""


@table_job
def discount_by_card_type(t: Tables, year: int = 2024) -> DataFrame:
    """Per card type: paid fees due in ``year`` and the discount granted on them."""
    per_card = t.fees.filter((F.col("status") == "PAID") & in_year_date("due_on", year)) \
        .groupBy("card_id").agg(F.count(F.lit(1)).alias("n"),
                                F.sum(F.col("base_amount") - F.col("final_amount")).alias("d"))
    return per_card.join(t.cards.select("card_id", "card_type_id"), "card_id") \
        .groupBy("card_type_id").agg(F.sum("n").cast("long").alias("fee_count"),
                                     money_sum("d").alias("discount_total"))


DISCOUNT_BY_CARD_TYPE_SQL = """
SELECT c.card_type_id, COUNT(*) AS fee_count,
       CAST(SUM(f.base_amount - f.final_amount) AS DECIMAL(18,2)) AS discount_total
FROM fees f JOIN cards c ON c.card_id = f.card_id
WHERE f.status = 'PAID' AND year(f.due_on) = 2024 GROUP BY 1
"""


@table_job
def discount_cost(t: Tables) -> DataFrame:
    """Per discount: its fees, their base total, the rate's cost and the actual cost.

    PERCENT discounts cost base x rate (half up to cents per fee); FIXED ones
    min(amount, base). The actual cost is base - final as stored.
    """
    d = sized_broadcast(t.discounts.select("discount_id", "discount_name", "kind",
                                           F.col("rate").alias("d_rate"),
                                           F.col("amount").alias("d_amount")))
    f = t.fees.filter(F.col("discount_id").isNotNull()).join(d, "discount_id")
    cost = F.when(F.col("kind") == "PERCENT", money(F.col("base_amount") * F.col("d_rate"))) \
        .when(F.col("kind") == "FIXED", F.least(F.col("d_amount"), F.col("base_amount")))
    return f.groupBy("discount_id", "discount_name").agg(
        F.count(F.lit(1)).cast("long").alias("fee_count"),
        money_sum("base_amount").alias("base_total"),
        money_sum(cost).alias("rate_cost"),
        money_sum(F.col("base_amount") - F.col("final_amount")).alias("actual_cost"))


DISCOUNT_COST_SQL = """
SELECT d.discount_id, d.discount_name, COUNT(*) AS fee_count,
       CAST(SUM(f.base_amount) AS DECIMAL(18,2)) AS base_total,
       CAST(SUM(CASE WHEN d.kind = 'PERCENT' THEN ROUND(f.base_amount * d.rate, 2)
                     WHEN d.kind = 'FIXED' THEN LEAST(d.amount, f.base_amount) END) AS DECIMAL(18,2)) AS rate_cost,
       CAST(SUM(f.base_amount - f.final_amount) AS DECIMAL(18,2)) AS actual_cost
FROM fees f JOIN discounts d ON d.discount_id = f.discount_id
GROUP BY d.discount_id, d.discount_name
"""


@table_job
def discounts_by_card_category(t: Tables) -> DataFrame:
    """Discount granted per holder and card category (fees with a discount only)."""
    per_card = t.fees.filter(F.col("discount_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("base_amount") - F.col("final_amount")).alias("d"))
    return per_card.join(t.cards.select("card_id", "customer_id", "category"), "card_id") \
        .groupBy("customer_id", "category").agg(F.sum("n").cast("long").alias("fee_count"),
                                                money_sum("d").alias("discount_total"))


DISCOUNTS_BY_CARD_CATEGORY_SQL = """
SELECT c.customer_id, c.category, COUNT(*) AS fee_count,
       CAST(SUM(f.base_amount - f.final_amount) AS DECIMAL(18,2)) AS discount_total
FROM fees f JOIN cards c ON c.card_id = f.card_id
WHERE f.discount_id IS NOT NULL GROUP BY 1, 2
"""


@table_job
def yearly_discount_report(t: Tables, year: int = 2024) -> DataFrame:
    """Each active discount with its uses and amount on fees issued in ``year``."""
    used = t.fees.filter(F.col("discount_id").isNotNull() & in_year_date("issued_on", year)) \
        .groupBy("discount_id").agg(F.count(F.lit(1)).alias("uses"),
                                    F.sum(F.col("base_amount") - F.col("final_amount"))
                                    .alias("discounted"))
    return t.discounts.filter(F.col("active")).select("discount_id", "discount_name") \
        .join(used, "discount_id", "left").select(
            "discount_id", "discount_name",
            F.coalesce("uses", F.lit(0)).cast("long").alias("uses"), _zero("discounted"))


YEARLY_DISCOUNT_REPORT_SQL = """
SELECT d.discount_id, d.discount_name, COUNT(f.fee_id) AS uses,
       CAST(COALESCE(SUM(f.base_amount - f.final_amount), 0) AS DECIMAL(18,2)) AS discounted
FROM discounts d LEFT JOIN fees f ON f.discount_id = d.discount_id AND year(f.issued_on) = 2024
WHERE d.active GROUP BY d.discount_id, d.discount_name
"""


@table_job
def fee_discount_detail(t: Tables) -> DataFrame:
    """Each fee with its holder, its card type's discount rate and its amounts."""
    types = sized_broadcast(t.card_types.select("card_type_id",
                                                F.col("discount_rate").alias("type_discount_rate")))
    return t.fees.select("fee_id", "card_id", "base_amount", "final_amount") \
        .join(t.cards.select("card_id", "customer_id", "card_type_id"), "card_id") \
        .join(types, "card_type_id") \
        .select("fee_id", "customer_id", "card_type_id", "type_discount_rate",
                "base_amount", "final_amount")


FEE_DISCOUNT_DETAIL_SQL = """
SELECT f.fee_id, c.customer_id, c.card_type_id, t.discount_rate AS type_discount_rate,
       f.base_amount, f.final_amount
FROM fees f JOIN cards c ON c.card_id = f.card_id JOIN card_types t ON t.card_type_id = c.card_type_id
"""


@table_job
def fee_revenue_by_card_type(t: Tables, start: str | None = None,
                             end: str | None = None) -> DataFrame:
    """Fee count and revenue per card type, optionally for issue dates in [start, end]."""
    f = t.fees
    if start is not None:
        f = f.filter(F.col("issued_on") >= F.lit(as_date(start)))
    if end is not None:
        f = f.filter(F.col("issued_on") <= F.lit(as_date(end)))
    per_card = f.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("final_amount").alias("amt"))
    per_type = per_card.join(t.cards.select("card_id", "card_type_id"), "card_id") \
        .groupBy("card_type_id").agg(F.sum("n").cast("long").alias("fee_count"),
                                     money_sum("amt").alias("fee_total"))
    return per_type.join(sized_broadcast(t.card_types.select("card_type_id", "type_name")),
                         "card_type_id", "left") \
        .select("card_type_id", "type_name", "fee_count", "fee_total")


FEE_REVENUE_BY_CARD_TYPE_SQL = """
SELECT c.card_type_id, t.type_name, COUNT(*) AS fee_count,
       CAST(SUM(f.final_amount) AS DECIMAL(18,2)) AS fee_total
FROM fees f JOIN cards c ON c.card_id = f.card_id
LEFT JOIN card_types t ON t.card_type_id = c.card_type_id
GROUP BY c.card_type_id, t.type_name
"""


@table_job
def product_profitability(t: Tables) -> DataFrame:
    """Per card type with active cards: how many, and the mean and largest fees on them."""
    active = t.cards.filter(F.col("status") == "ACTIVE").select("card_id", "card_type_id")
    per_card = t.fees.groupBy("card_id").agg(
        F.sum("final_amount").alias("amt"), F.count(F.lit(1)).alias("n"),
        F.max("base_amount").alias("mb"), F.max("final_amount").alias("mf"))
    per_type = active.join(per_card, "card_id", "left").groupBy("card_type_id").agg(
        F.count(F.lit(1)).cast("long").alias("active_cards"),
        F.sum("amt").alias("amt"), F.sum("n").alias("n"),
        F.max("mb").cast("decimal(18,2)").alias("max_base"),
        F.max("mf").cast("decimal(18,2)").alias("max_final"))
    return per_type.join(sized_broadcast(t.card_types.select("card_type_id", "type_name")),
                         "card_type_id", "left").select(
        "card_type_id", "type_name", "active_cards",
        divide_money("amt", "n").alias("avg_fee"), "max_base", "max_final")


PRODUCT_PROFITABILITY_SQL = """
WITH a AS (SELECT card_id, card_type_id FROM cards WHERE status = 'ACTIVE'),
n AS (SELECT card_type_id, COUNT(*) AS active_cards FROM a GROUP BY 1),
f AS (SELECT a.card_type_id,
             CAST(CAST(sign(SUM(f.final_amount)) * ((2 * abs(CAST(SUM(f.final_amount) * 100 AS HUGEINT)) + COUNT(*))
                  // (2 * COUNT(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_fee,
             MAX(f.base_amount) AS max_base, MAX(f.final_amount) AS max_final
      FROM a JOIN fees f ON f.card_id = a.card_id GROUP BY 1)
SELECT n.card_type_id, t.type_name, n.active_cards, f.avg_fee,
       CAST(f.max_base AS DECIMAL(18,2)) AS max_base, CAST(f.max_final AS DECIMAL(18,2)) AS max_final
FROM n LEFT JOIN f ON f.card_type_id = n.card_type_id
LEFT JOIN card_types t ON t.card_type_id = n.card_type_id
"""


@table_job
def past_due_fees(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Pending fees past due, flagging recent ones and those no payment names."""
    d = as_date(as_of)
    f = t.fees.filter((F.col("status") == "PENDING") & (F.col("due_on") < F.lit(d))) \
        .select("fee_id", "card_id", "due_on", "final_amount")
    named = t.payments.filter(F.col("fee_id").isNotNull()).select("fee_id").distinct() \
        .withColumn("_paid", F.lit(True))
    return f.join(named, "fee_id", "left").select(
        "fee_id", "card_id", "due_on", "final_amount",
        F.datediff(F.lit(d), F.col("due_on")).cast("int").alias("days_overdue"),
        (F.col("due_on") >= F.add_months(F.lit(d), -3)).alias("recent"),
        F.col("_paid").isNull().alias("untouched"))


PAST_DUE_FEES_SQL = """
SELECT f.fee_id, f.card_id, f.due_on, f.final_amount,
       CAST(DATE '2025-01-01' - f.due_on AS INTEGER) AS days_overdue,
       f.due_on >= DATE '2024-10-01' AS recent,
       NOT EXISTS (SELECT 1 FROM payments p WHERE p.fee_id = f.fee_id) AS untouched
FROM fees f WHERE f.status = 'PENDING' AND f.due_on < DATE '2025-01-01'
"""


@table_job
def card_fee_summary(t: Tables) -> DataFrame:
    """Per card, 'Total cuotas: n, Monto total: $x' from its fees alone (NULL with none)."""
    per_card = t.fees.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("fee_count"), F.sum("instalment_count").alias("n"),
        F.sum("final_amount").cast("decimal(18,2)").alias("x"))
    text = F.concat(F.lit("Total cuotas: "), F.col("n").cast("string"),
                    F.lit(", Monto total: $"), F.col("x").cast("string"))
    return t.cards.select("card_id").join(per_card, "card_id", "left").select(
        "card_id", F.coalesce("fee_count", F.lit(0)).cast("long").alias("fee_count"),
        F.when(F.col("fee_count").isNotNull(), text).alias("summary"))


CARD_FEE_SUMMARY_SQL = """
SELECT c.card_id, COUNT(f.fee_id) AS fee_count,
       CASE WHEN COUNT(f.fee_id) > 0 THEN 'Total cuotas: ' || CAST(SUM(f.instalment_count) AS VARCHAR)
            || ', Monto total: $' || CAST(CAST(SUM(f.final_amount) AS DECIMAL(18,2)) AS VARCHAR) END AS summary
FROM cards c LEFT JOIN fees f ON f.card_id = c.card_id GROUP BY c.card_id
"""


def _bands(t: Tables) -> DataFrame:
    return t.rate_bands.select("band_id", "min_amount", "max_amount",
                               F.col("rate").alias("band_rate"))


@table_job
def fee_interest(t: Tables) -> DataFrame:
    """Interest per fee: its card's account balance x the band rate of the fee amount.

    NULL unless the card, the account and a band exist and the account is ACTIVE.
    """
    f = t.fees.select("fee_id", "card_id", "base_amount") \
        .join(t.cards.select("card_id", "account_id"), "card_id", "left") \
        .join(t.accounts.select("account_id", "balance", F.col("status").alias("a_status")),
              "account_id", "left")
    banded = range_lookup(f, "base_amount", _bands(t), "min_amount", "max_amount")
    interest = F.when(F.col("a_status") == "ACTIVE", money(F.col("balance") * F.col("band_rate")))
    return banded.select("fee_id", "account_id", F.col("band_rate").alias("rate"),
                         interest.alias("interest"))


FEE_INTEREST_SQL = """
SELECT f.fee_id, c.account_id, b.rate,
       CASE WHEN a.status = 'ACTIVE' THEN CAST(ROUND(a.balance * b.rate, 2) AS DECIMAL(18,2)) END AS interest
FROM fees f LEFT JOIN cards c ON c.card_id = f.card_id
LEFT JOIN accounts a ON a.account_id = c.account_id
LEFT JOIN rate_bands b ON f.base_amount BETWEEN b.min_amount AND b.max_amount
"""


@table_job
def quote_fee(t: Tables) -> DataFrame:
    """Price each fee: base x (1 + band rate - card type discount), half up to cents.

    Rejects, in order: ``unknown_card_type`` (card or type missing), then
    ``no_band`` (amount in no rate band).
    """
    types = sized_broadcast(t.card_types.select("card_type_id", "discount_rate"))
    f = t.fees.select("fee_id", "card_id", "base_amount") \
        .join(t.cards.select("card_id", "card_type_id"), "card_id", "left") \
        .join(types, "card_type_id", "left")
    banded = range_lookup(f, "base_amount", _bands(t), "min_amount", "max_amount")
    reason = F.when(F.col("discount_rate").isNull(), F.lit("unknown_card_type")) \
        .when(F.col("band_id").isNull(), F.lit("no_band"))
    quote = money(F.col("base_amount") * (F.lit(1) + F.col("band_rate") - F.col("discount_rate")))
    return banded.select("fee_id", "card_type_id", "band_id",
                         F.when(reason.isNull(), quote).alias("quote"),
                         reason.alias("reject_reason"))


QUOTE_FEE_SQL = """
SELECT f.fee_id, c.card_type_id, b.band_id,
       CASE WHEN t.discount_rate IS NOT NULL AND b.band_id IS NOT NULL
            THEN CAST(ROUND(f.base_amount * (1 + b.rate - t.discount_rate), 2) AS DECIMAL(18,2)) END AS quote,
       CASE WHEN t.discount_rate IS NULL THEN 'unknown_card_type'
            WHEN b.band_id IS NULL THEN 'no_band' END AS reject_reason
FROM fees f LEFT JOIN cards c ON c.card_id = f.card_id
LEFT JOIN card_types t ON t.card_type_id = c.card_type_id
LEFT JOIN rate_bands b ON f.base_amount BETWEEN b.min_amount AND b.max_amount
"""


@table_job
def rate_checks(t: Tables) -> DataFrame:
    """Fees whose amount lies in no rate band, and bands with a rate <= 0 or > 1."""
    f = range_lookup(t.fees.select("fee_id", "base_amount"), "base_amount", _bands(t),
                     "min_amount", "max_amount", how="left_anti")
    no_band = f.select(F.lit("fee_without_band").alias("kind"), F.col("fee_id").alias("id"),
                       F.col("base_amount").cast("decimal(18,6)").alias("value"))
    bad = t.rate_bands.filter((F.col("rate") <= 0) | (F.col("rate") > 1)).select(
        F.lit("invalid_rate").alias("kind"), F.col("band_id").alias("id"),
        F.col("rate").cast("decimal(18,6)").alias("value"))
    return no_band.unionByName(bad)


RATE_CHECKS_SQL = """
SELECT 'fee_without_band' AS kind, f.fee_id AS id, CAST(f.base_amount AS DECIMAL(18,6)) AS value
FROM fees f WHERE NOT EXISTS (SELECT 1 FROM rate_bands b WHERE f.base_amount BETWEEN b.min_amount AND b.max_amount)
UNION ALL
SELECT 'invalid_rate', band_id, CAST(rate AS DECIMAL(18,6)) FROM rate_bands WHERE rate <= 0 OR rate > 1
"""


@table_job
def settle_fees(t: Tables, completed_only: bool = False,
                payments: DataFrame | None = None) -> DataFrame:
    """The payment at which each unpaid fee's running payments reach its final amount.

    Payments of a fee are taken in (paid_at, payment_id) order; every status
    counts unless ``completed_only``. Fees never reached have no row.
    """
    p = t.payments if payments is None else payments
    p = p.filter(F.col("fee_id").isNotNull())
    if completed_only:
        p = p.filter(F.col("status") == "COMPLETED")
    fees = t.fees.filter(~F.col("status").eqNullSafe(F.lit("PAID"))) \
        .select("fee_id", "final_amount")
    w = Window.partitionBy("fee_id").orderBy("paid_at", "payment_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = p.select("fee_id", "payment_id", "paid_at", "amount").join(fees, "fee_id") \
        .withColumn("running", F.sum("amount").over(w)) \
        .filter(F.col("running") >= F.col("final_amount"))
    first = run.groupBy("fee_id").agg(
        F.min(F.struct("paid_at", "payment_id", "running")).alias("s"))
    return first.select("fee_id", F.col("s.payment_id").alias("payment_id"),
                        F.col("s.paid_at").alias("settled_at"),
                        F.col("s.running").cast("decimal(18,2)").alias("paid_total"))


SETTLE_FEES_SQL = """
WITH r AS (
  SELECT p.fee_id, p.payment_id, p.paid_at, f.final_amount,
         SUM(p.amount) OVER (PARTITION BY p.fee_id ORDER BY p.paid_at, p.payment_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM payments p JOIN fees f ON f.fee_id = p.fee_id WHERE f.status IS DISTINCT FROM 'PAID'),
h AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY fee_id ORDER BY paid_at, payment_id) AS rn
      FROM r WHERE running >= final_amount)
SELECT fee_id, payment_id, paid_at AS settled_at, CAST(running AS DECIMAL(18,2)) AS paid_total
FROM h WHERE rn = 1
"""


@table_job
def mark_fees_paid(t: Tables, settled: DataFrame) -> DataFrame:
    """Next fees snapshot: settled fees get status PAID."""
    s = settled.select("fee_id").withColumn("_settled", F.lit(True))
    return t.fees.join(s, "fee_id", "left").withColumn(
        "status", F.when(F.col("_settled"), F.lit("PAID")).otherwise(F.col("status"))) \
        .select(*t.fees.columns)


@table_job
def generate_bills(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Monthly job: one PENDING bill per active fee for its full amount, due in 15 days."""
    d = as_date(as_of)
    return t.fees.filter(F.col("active").eqNullSafe(True)).select(
        "fee_id", F.lit(d).alias("cutoff_on"), F.lit(d + dt.timedelta(days=15)).alias("due_on"),
        F.col("base_amount").alias("billed"), F.col("base_amount").alias("amount_due"),
        F.lit("PENDING").alias("status"))


GENERATE_BILLS_SQL = """
SELECT fee_id, DATE '2025-01-01' AS cutoff_on, DATE '2025-01-16' AS due_on,
       base_amount AS billed, base_amount AS amount_due, 'PENDING' AS status
FROM fees WHERE active
"""


@table_job
def fee_total_snapshot(t: Tables, as_of: str = "2024-12-01") -> DataFrame:
    """Monthly job: all-time fee total and this month's (by due_on) in one row."""
    d = as_date(as_of)
    lo = dt.date(d.year, d.month, 1)
    hi = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    in_month = (F.col("due_on") >= F.lit(lo)) & (F.col("due_on") < F.lit(hi))
    return t.fees.agg(
        F.count(F.lit(1)).cast("long").alias("fee_count"),
        F.coalesce(F.sum("final_amount"), F.lit(0)).cast("decimal(18,2)").alias("all_time_total"),
        F.coalesce(F.sum(F.when(in_month, F.col("final_amount"))), F.lit(0))
        .cast("decimal(18,2)").alias("month_total")) \
        .select(F.lit(d).alias("as_of"), "fee_count", "all_time_total", "month_total")


FEE_TOTAL_SNAPSHOT_SQL = """
SELECT DATE '2024-12-01' AS as_of, COUNT(*) AS fee_count,
       CAST(COALESCE(SUM(final_amount), 0) AS DECIMAL(18,2)) AS all_time_total,
       CAST(COALESCE(SUM(final_amount) FILTER (WHERE year(due_on) = 2024 AND month(due_on) = 12), 0) AS DECIMAL(18,2)) AS month_total
FROM fees
"""


@table_job
def latest_fees_with_discounts(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` latest fees with card, holder type and the card's later discount periods.

    Fees count only when their card and its holder exist; latest means the
    largest issued_on, then the larger fee_id. Each fee gives one row per
    discount period of its card starting on or after the fee's issue date
    (period_no is the period's 1-based position), or one row with period_no
    0 and NULL period columns when there is none.
    """
    f = t.fees.select("fee_id", "card_id", "issued_on", "base_amount") \
        .join(t.cards.select("card_id", "customer_id", "level", "card_type_id",
                             "discount_periods"), "card_id") \
        .join(t.customers.select("customer_id", "customer_type"), "customer_id")
    latest = top_k(f, [F.col("issued_on").desc(), F.col("fee_id").desc()], k)
    numbered = F.transform("discount_periods", lambda p, i: F.struct(
        (i + 1).alias("period_no"), p["discount_id"].alias("discount_id"),
        p["valid_from"].alias("valid_from")))
    later = F.filter(numbered, lambda p: p["valid_from"] >= F.col("issued_on"))
    rows = latest.select("*", F.explode_outer(later).alias("p"))
    names = sized_broadcast(t.discounts.select("discount_id", "discount_name"))
    return rows.select("fee_id", F.coalesce(F.col("p.period_no"), F.lit(0)).cast("int")
                       .alias("period_no"), "issued_on", "card_id", "level", "card_type_id",
                       "customer_type", "base_amount", F.col("p.discount_id").alias("discount_id"),
                       F.col("p.valid_from").alias("valid_from")) \
        .join(names, "discount_id", "left") \
        .select("fee_id", "period_no", "issued_on", "card_id", "level", "card_type_id",
                "customer_type", "base_amount", "discount_id", "discount_name", "valid_from")


LATEST_FEES_WITH_DISCOUNTS_SQL = """
WITH f AS (
  SELECT f.fee_id, f.card_id, f.issued_on, f.base_amount, c.level, c.card_type_id,
         u.customer_type, c.discount_periods
  FROM fees f JOIN cards c ON c.card_id = f.card_id JOIN customers u ON u.customer_id = c.customer_id
  ORDER BY f.issued_on DESC, f.fee_id DESC LIMIT 10),
p AS (
  SELECT f.fee_id, CAST(g.i AS INTEGER) AS period_no, f.discount_periods[g.i].discount_id AS discount_id,
         f.discount_periods[g.i].valid_from AS valid_from
  FROM f, LATERAL (SELECT UNNEST(generate_series(1, len(f.discount_periods))) AS i) g
  WHERE f.discount_periods[g.i].valid_from >= f.issued_on)
SELECT f.fee_id, COALESCE(p.period_no, 0) AS period_no, f.issued_on, f.card_id, f.level,
       f.card_type_id, f.customer_type, f.base_amount, p.discount_id, d.discount_name, p.valid_from
FROM f LEFT JOIN p ON p.fee_id = f.fee_id LEFT JOIN discounts d ON d.discount_id = p.discount_id
"""


@table_job
def overdue_and_paid_report(t: Tables, year: int = 2024, as_of: str = "2025-01-01") -> DataFrame:
    """Per ACTIVE card: fees due before ``as_of`` that got a payment in ``year``.

    Payments are reduced to one row per fee first, so each fee's amount is
    counted once however many payments it had; payment counts and totals
    cover those fees' payments in ``year``, any status.
    """
    paid = t.payments.filter(F.col("fee_id").isNotNull() & in_year_ts("paid_at", year)) \
        .groupBy("fee_id").agg(F.count(F.lit(1)).alias("pn"), F.sum("amount").alias("pa"))
    f = t.fees.filter(F.col("due_on") < F.lit(as_date(as_of))) \
        .select("fee_id", "card_id", "final_amount").join(paid, "fee_id")
    active = t.cards.filter(F.col("status") == "ACTIVE").select("card_id")
    return f.join(active, "card_id").groupBy("card_id").agg(
        F.count(F.lit(1)).cast("long").alias("fee_count"),
        money_sum("final_amount").alias("fee_total"),
        F.sum("pn").cast("long").alias("payment_count"),
        money_sum("pa").alias("payment_total"))


OVERDUE_AND_PAID_REPORT_SQL = """
WITH p AS (SELECT fee_id, COUNT(*) AS pn, SUM(amount) AS pa FROM payments
           WHERE fee_id IS NOT NULL AND year(paid_at) = 2024 GROUP BY fee_id)
SELECT f.card_id, COUNT(*) AS fee_count, CAST(SUM(f.final_amount) AS DECIMAL(18,2)) AS fee_total,
       CAST(SUM(p.pn) AS BIGINT) AS payment_count, CAST(SUM(p.pa) AS DECIMAL(18,2)) AS payment_total
FROM fees f JOIN p ON p.fee_id = f.fee_id JOIN cards c ON c.card_id = f.card_id
WHERE c.status = 'ACTIVE' AND f.due_on < DATE '2025-01-01' GROUP BY f.card_id
"""


@table_job
def max_fee_by_card_type(t: Tables) -> DataFrame:
    """Largest fee per card type before and after discount, over all cards and fees."""
    per_card = t.fees.groupBy("card_id").agg(F.max("base_amount").alias("max_base"),
                                             F.max("final_amount").alias("max_final"))
    return per_card.join(t.cards.select("card_id", "card_type_id"), "card_id").groupBy("card_type_id") \
        .agg(F.max("max_base").alias("max_base"), F.max("max_final").alias("max_final")) \
        .join(t.card_types.select("card_type_id", "type_name"), "card_type_id") \
        .select("card_type_id", "type_name", "max_base", "max_final")


MAX_FEE_BY_CARD_TYPE_SQL = """
SELECT t.card_type_id, t.type_name, MAX(f.base_amount) AS max_base, MAX(f.final_amount) AS max_final
FROM fees f JOIN cards c ON c.card_id = f.card_id JOIN card_types t ON t.card_type_id = c.card_type_id
GROUP BY 1, 2
"""


def _unpaid(as_of: str):
    return (F.col("due_on") < F.lit(as_date(as_of))) & ~F.coalesce("status", F.lit("")).isin("PAID", "PENDING")


@table_job
def next_fees_unpaid(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """The next fees snapshot: overdue fees that are not paid are pending again."""
    return t.fees.withColumn("status", F.when(_unpaid(as_of), F.lit("PENDING")).otherwise(F.col("status")))


@table_job
def unpaid_fee_changes(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Fees past their due date and not paid that go back to PENDING."""
    return t.fees.filter(_unpaid(as_of)).select(
        "fee_id", "due_on", F.col("status").alias("old_status"), F.lit("PENDING").alias("new_status"))


@table_job
def mark_unpaid_fees(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Write the next fees snapshot to a fresh folder and return its changes (:func:`unpaid_fee_changes`).

    Running again on that snapshot changes nothing.
    """
    write_snapshot(next_fees_unpaid(t, as_of), scratch_dir(t.spark, "unpaid_fees") + "/fees")
    return unpaid_fee_changes(t, as_of)


MARK_UNPAID_FEES_SQL = """
SELECT fee_id, due_on, status AS old_status, 'PENDING' AS new_status
FROM fees WHERE due_on < DATE '2025-01-01' AND status IS DISTINCT FROM 'PAID' AND status IS DISTINCT FROM 'PENDING'
"""
