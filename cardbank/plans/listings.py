"""Smaller listings and per-key figures over cards, fees, payments and customers.

Each covers every key by default; an optional id narrows it to one
customer, card, account or fee for callers that look at a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, divide_money, money, money_sum
from cardbank.operators.joins import sized_broadcast
from cardbank.operators.ranking import top_k
from cardbank.sources.tables import Tables, table_job


def _holder(t: Tables) -> DataFrame:
    return t.cards.select("card_id", "customer_id")


@table_job
def avg_fee_by_customer(t: Tables) -> DataFrame:
    """Per holder: number of fees and their mean final amount (half up, 2 places)."""
    per_card = t.fees.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("final_amount").alias("s"))
    per_customer = per_card.join(_holder(t), "card_id").groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("fee_count"), F.sum("s").alias("s"))
    return per_customer.join(t.customers.select("customer_id", "full_name"), "customer_id") \
        .select("customer_id", "full_name", "fee_count",
                divide_money("s", "fee_count").alias("avg_fee"))


AVG_FEE_BY_CUSTOMER_SQL = """
SELECT u.customer_id, u.full_name, COUNT(*) AS fee_count,
       CAST(CAST(sign(SUM(f.final_amount)) * ((2 * abs(CAST(SUM(f.final_amount) * 100 AS HUGEINT)) + COUNT(*))
            // (2 * COUNT(*))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_fee
FROM fees f JOIN cards c ON c.card_id = f.card_id JOIN customers u ON u.customer_id = c.customer_id
GROUP BY u.customer_id, u.full_name
"""


@table_job
def recent_pending_payments(t: Tables, as_of: str = "2025-01-01", months: int = 3) -> DataFrame:
    """PENDING payments made since ``as_of`` - ``months`` (no upper bound), with the holder."""
    since = F.to_timestamp_ntz(F.date_format(F.add_months(F.lit(as_date(as_of)), -months),
                                             "yyyy-MM-dd"))
    p = t.payments.filter((F.col("status") == "PENDING") & (F.col("paid_at") >= since)) \
        .select("payment_id", "card_id", "amount", "paid_at")
    return p.join(_holder(t), "card_id").select("payment_id", "customer_id", "amount", "paid_at")


RECENT_PENDING_PAYMENTS_SQL = """
SELECT p.payment_id, c.customer_id, p.amount, p.paid_at FROM payments p JOIN cards c ON c.card_id = p.card_id
WHERE p.status = 'PENDING' AND p.paid_at >= TIMESTAMP '2024-10-01 00:00:00'
"""


@table_job
def card_profile(t: Tables, card_id: int | None = None) -> DataFrame:
    """Card type, level and the holder's customer type per card."""
    c = t.cards if card_id is None else t.cards.filter(F.col("card_id") == card_id)
    types = sized_broadcast(t.card_types.select("card_type_id", "type_name"))
    return c.select("card_id", "card_type_id", "level", "customer_id") \
        .join(types, "card_type_id", "left") \
        .join(t.customers.select("customer_id", "customer_type"), "customer_id", "left") \
        .select("card_id", "card_type_id", "type_name", "level", "customer_id", "customer_type")


CARD_PROFILE_SQL = """
SELECT k.card_id, k.card_type_id, t.type_name, k.level, k.customer_id, u.customer_type
FROM cards k LEFT JOIN card_types t ON t.card_type_id = k.card_type_id
LEFT JOIN customers u ON u.customer_id = k.customer_id
"""


@table_job
def latest_fees(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` latest fees (issue date, then fee id) with fee type, card and holder name."""
    f = t.fees.select("fee_id", "fee_type", "card_id", "issued_on") \
        .join(_holder(t), "card_id").join(t.customers.select("customer_id", "full_name"),
                                          "customer_id")
    return top_k(f, [F.col("issued_on").desc(), F.col("fee_id").desc()], k) \
        .select("position", "fee_id", "fee_type", "issued_on", "card_id", "customer_id",
                "full_name")


LATEST_FEES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f.issued_on DESC, f.fee_id DESC) AS INTEGER) AS position,
       f.fee_id, f.fee_type, f.issued_on, f.card_id, c.customer_id, u.full_name
FROM fees f JOIN cards c ON c.card_id = f.card_id JOIN customers u ON u.customer_id = c.customer_id
ORDER BY f.issued_on DESC, f.fee_id DESC LIMIT 5
"""


@table_job
def latest_applied_discounts(t: Tables, discount_id: int = 1, k: int = 5) -> DataFrame:
    """The ``k`` latest fees carrying ``discount_id``: amounts before and after, card, holder."""
    f = t.fees.filter(F.col("discount_id") == discount_id) \
        .select("fee_id", "card_id", "issued_on", F.col("base_amount").alias("amount_before"),
                F.col("final_amount").alias("amount_after")) \
        .join(_holder(t), "card_id") \
        .join(t.customers.select("customer_id", "full_name"), "customer_id", "left")
    return top_k(f, [F.col("issued_on").desc(), F.col("fee_id").desc()], k).select(
        "position", "fee_id", "issued_on", "card_id", "customer_id", "full_name",
        "amount_before", "amount_after")


@table_job
def paid_per_fee(t: Tables, fee_id: int | None = None) -> DataFrame:
    """Per fee: the sum of the payments allocated to it (0.00 when none)."""
    f = t.fees.select("fee_id")
    if fee_id is not None:
        f = f.filter(F.col("fee_id") == fee_id)
    paid = t.payments.filter(F.col("fee_id").isNotNull()).groupBy("fee_id").agg(
        F.sum("amount").alias("s"))
    return f.join(paid, "fee_id", "left").select(
        "fee_id", F.coalesce("s", F.lit(0)).cast("decimal(18,2)").alias("paid_total"))


PAID_PER_FEE_SQL = """
SELECT f.fee_id, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) AS paid_total
FROM fees f LEFT JOIN payments p ON p.fee_id = f.fee_id GROUP BY f.fee_id
"""


@table_job
def percentage_discounts(t: Tables) -> DataFrame:
    """Discounts that take a percentage of the fee."""
    return t.discounts.filter(F.col("kind") == "PERCENT")


@table_job
def payment_share(t: Tables, share: float = 0.20) -> DataFrame:
    """Per customer: ``share`` of their completed payments (half up to cents; 0.00 when none)."""
    per_card = t.payments.filter(F.col("status") == "COMPLETED").groupBy("card_id").agg(
        F.sum("amount").alias("s"))
    per_customer = per_card.join(_holder(t), "card_id").groupBy("customer_id").agg(
        F.sum("s").alias("s"))
    total = F.coalesce("s", F.lit(0)).cast("decimal(18,2)")
    return t.customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", total.alias("completed_total"),
        money(total * F.lit(str(share)).cast("decimal(8,6)")).alias("share_amount"))


PAYMENT_SHARE_SQL = """
WITH s AS (SELECT c.customer_id, SUM(p.amount) s FROM payments p JOIN cards c ON c.card_id = p.card_id
           WHERE p.status = 'COMPLETED' GROUP BY 1)
SELECT u.customer_id, CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) AS completed_total,
       CAST(ROUND(CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) * CAST(0.2 AS DECIMAL(8,6)), 2) AS DECIMAL(18,2)) AS share_amount
FROM customers u LEFT JOIN s ON s.customer_id = u.customer_id
"""


@table_job
def cards_with_fees(t: Tables) -> DataFrame:
    """Each fee with its card, the card's account and the holder."""
    return t.fees.select("fee_id", "card_id", "final_amount", "status") \
        .join(t.cards.select("card_id", "card_number", "account_id", "customer_id"), "card_id") \
        .join(t.accounts.select("account_id", "account_number"), "account_id", "left") \
        .join(t.customers.select("customer_id", "full_name"), "customer_id", "left") \
        .select("fee_id", "card_id", "card_number", "account_id", "account_number",
                "customer_id", "full_name", "final_amount", "status")


CARDS_WITH_FEES_SQL = """
SELECT f.fee_id, f.card_id, k.card_number, k.account_id, a.account_number, k.customer_id, u.full_name,
       f.final_amount, f.status
FROM fees f JOIN cards k ON k.card_id = f.card_id LEFT JOIN accounts a ON a.account_id = k.account_id
LEFT JOIN customers u ON u.customer_id = k.customer_id
"""


@table_job
def account_payment_history(t: Tables, account_id: int | None = None) -> DataFrame:
    """Payments booked on an account (all accounts by default) with every status change."""
    p = t.payments.filter(F.col("account_id").isNotNull())
    if account_id is not None:
        p = p.filter(F.col("account_id") == account_id)
    return p.select("account_id", "payment_id", "amount", "paid_at", "status",
                    F.posexplode("status_changes").alias("pos", "c")) \
        .select("account_id", "payment_id", "amount", "paid_at", "status",
                (F.col("pos") + 1).cast("int").alias("seq"),
                F.col("c.old_status").alias("old_status"),
                F.col("c.new_status").alias("new_status"),
                F.col("c.changed_at").alias("changed_at"))


@table_job
def fees_with_applied_discounts(t: Tables) -> DataFrame:
    """Every fee paired with every discount period of its card, with the holder.

    The pairs come from the card's own (short) array of periods, so the
    fan-out per fee is bounded by that array, not by other fees.
    """
    return t.fees.select("fee_id", "card_id", "base_amount", "final_amount") \
        .join(t.cards.select("card_id", "customer_id", "discount_periods"), "card_id") \
        .select("fee_id", "card_id", "customer_id", "base_amount", "final_amount",
                F.posexplode("discount_periods").alias("pos", "p")) \
        .select("fee_id", (F.col("pos") + 1).cast("int").alias("period_no"), "card_id",
                "customer_id", F.col("p.discount_id").alias("discount_id"),
                F.col("p.valid_from").alias("valid_from"), F.col("p.valid_to").alias("valid_to"),
                "base_amount", "final_amount")


FEES_WITH_APPLIED_DISCOUNTS_SQL = """
SELECT f.fee_id, CAST(g.i AS INTEGER) AS period_no, f.card_id, k.customer_id,
       k.discount_periods[g.i].discount_id AS discount_id, k.discount_periods[g.i].valid_from AS valid_from,
       k.discount_periods[g.i].valid_to AS valid_to, f.base_amount, f.final_amount
FROM fees f JOIN cards k ON k.card_id = f.card_id,
     LATERAL (SELECT UNNEST(generate_series(1, len(k.discount_periods))) AS i) g
"""


@table_job
def customer_count(t: Tables) -> DataFrame:
    """Number of customers."""
    return t.customers.agg(F.count(F.lit(1)).cast("long").alias("customer_count"))


@table_job
def paid_fees(t: Tables) -> DataFrame:
    """Fees with status PAID."""
    return t.fees.filter(F.col("status") == "PAID")


@table_job
def fee_count_by_card_category(t: Tables) -> DataFrame:
    """Fees per card category (credit or debit) of their card."""
    per_card = t.fees.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))
    return per_card.join(t.cards.select("card_id", "category"), "card_id") \
        .groupBy("category").agg(F.sum("n").cast("long").alias("fee_count"))


FEE_COUNT_BY_CARD_CATEGORY_SQL = """
SELECT c.category, COUNT(*) AS fee_count FROM fees f JOIN cards c ON c.card_id = f.card_id GROUP BY 1
"""


@table_job
def recently_overdue_customers(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Holders of OVERDUE fees due from ``as_of`` - 1 month on, with how many."""
    since = F.add_months(F.lit(as_date(as_of)), -1)
    per_card = t.fees.filter((F.col("status") == "OVERDUE") & (F.col("due_on") >= since)) \
        .groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))
    per_customer = per_card.join(_holder(t), "card_id").groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("overdue_count"))
    return per_customer.join(t.customers.select("customer_id", "full_name"), "customer_id") \
        .select("customer_id", "full_name", "overdue_count")


RECENTLY_OVERDUE_CUSTOMERS_SQL = """
SELECT u.customer_id, u.full_name, COUNT(*) AS overdue_count
FROM fees f JOIN cards c ON c.card_id = f.card_id JOIN customers u ON u.customer_id = c.customer_id
WHERE f.status = 'OVERDUE' AND f.due_on >= DATE '2024-12-01' GROUP BY 1, 2
"""


@table_job
def fees_by_card_due_date(t: Tables) -> DataFrame:
    """Fee count and total per card and due date."""
    return t.fees.groupBy("card_id", "due_on").agg(
        F.count(F.lit(1)).cast("long").alias("fee_count"), money_sum("final_amount").alias("total"))


FEES_BY_CARD_DUE_DATE_SQL = """
SELECT card_id, due_on, COUNT(*) AS fee_count, CAST(SUM(final_amount) AS DECIMAL(18,2)) AS total
FROM fees GROUP BY 1, 2
"""


@table_job
def active_card_balances(t: Tables) -> DataFrame:
    """ACTIVE cards with their type name and balance."""
    types = sized_broadcast(t.card_types.select("card_type_id", "type_name"))
    return t.cards.filter(F.col("status") == "ACTIVE") \
        .select("card_id", "card_type_id", "balance").join(types, "card_type_id", "left") \
        .select("card_id", "card_type_id", "type_name", "balance")


ACTIVE_CARD_BALANCES_SQL = """
SELECT k.card_id, k.card_type_id, t.type_name, k.balance FROM cards k
LEFT JOIN card_types t ON t.card_type_id = k.card_type_id WHERE k.status = 'ACTIVE'
"""


@table_job
def fees_of_pending_payers(t: Tables, customer_id: int | None = None) -> DataFrame:
    """Fees, newest first, of holders with at least one PENDING payment.

    With ``customer_id`` only that customer; an unknown id yields one row
    with reject_reason ``unknown_customer``. The ordering is a range-
    partitioned sort, so no single task sorts everything.
    """
    payers = t.payments.filter(F.col("status") == "PENDING").select("card_id").distinct() \
        .join(_holder(t), "card_id").select("customer_id").distinct()
    holders = _holder(t)
    if customer_id is not None:
        payers = payers.filter(F.col("customer_id") == customer_id)
        holders = holders.filter(F.col("customer_id") == customer_id)
    f = t.fees.select("fee_id", "card_id", "issued_on", "due_on", "final_amount", "status") \
        .join(holders, "card_id").join(payers, "customer_id", "left_semi") \
        .withColumn("reject_reason", F.lit(None).cast("string"))
    if customer_id is not None:
        missing = t.spark.createDataFrame([(customer_id,)], "customer_id bigint") \
            .join(t.customers.select("customer_id"), "customer_id", "left_anti") \
            .select("customer_id", *[F.lit(None).cast(ty).alias(c) for c, ty in (
                ("fee_id", "bigint"), ("card_id", "bigint"), ("issued_on", "date"),
                ("due_on", "date"), ("final_amount", "decimal(18,2)"), ("status", "string"))],
                F.lit("unknown_customer").alias("reject_reason"))
        f = f.unionByName(missing)
    return f.orderBy(F.col("issued_on").desc_nulls_last(), F.col("fee_id").desc()).select(
        "customer_id", "fee_id", "card_id", "issued_on", "due_on", "final_amount", "status",
        "reject_reason")


FEES_OF_PENDING_PAYERS_SQL = """
SELECT c.customer_id, f.fee_id, f.card_id, f.issued_on, f.due_on, f.final_amount, f.status,
       CAST(NULL AS VARCHAR) AS reject_reason
FROM fees f JOIN cards c ON c.card_id = f.card_id
WHERE c.customer_id IN (SELECT k.customer_id FROM payments p JOIN cards k ON k.card_id = p.card_id
                        WHERE p.status = 'PENDING')
"""


@table_job
def backfill_card_security(t: Tables, as_of: str = "2025-01-01",
                           security: DataFrame | None = None) -> DataFrame:
    """A card-security row for every card that has none, marking that a PIN must be set.

    No PIN or password value is ever stored; the row only records that the
    card needs one. ``security`` is the existing table (card_id, ...), if any.
    """
    cards = t.cards.select("card_id")
    if security is not None:
        cards = cards.join(security.select("card_id"), "card_id", "left_anti")
    return cards.select("card_id", F.lit(True).alias("pin_required"),
                        F.lit(as_date(as_of)).alias("created_on"))


def register_sql_functions(spark) -> None:
    """Register the pure fee formulas as SQL functions for ad-hoc queries.

    ``discounted(base, rate)`` = base x (1 - rate), half up to cents, and
    ``fee_discount(base, final)`` = base - final.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION discounted(base DECIMAL(18,2), rate DECIMAL(8,6)) "
              "RETURNS DECIMAL(18,2) RETURN CAST(round(base * (1 - rate), 2) AS DECIMAL(18,2))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION fee_discount(base DECIMAL(18,2), final DECIMAL(18,2)) "
              "RETURNS DECIMAL(18,2) RETURN CAST(base - final AS DECIMAL(18,2))")
