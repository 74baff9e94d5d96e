"""Customer-level reports and metrics.

Every figure that comes from a different fact table (fees, payments,
accounts, loans) is aggregated on its own first and joined to the customer
afterwards, so no figure is multiplied by a one-to-many join and each join
meets at most one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, divide_money, money_sum
from cardbank.operators.ranking import rank_desc, top_k
from cardbank.plans.loans import credit_risk
from cardbank.plans.movements import rapid_withdrawal_blocks
from cardbank.sources.tables import Tables, table_job

CUSTOMER_PAYMENT_RANKING_SQL = """
SELECT c.customer_id, c.full_name,
       CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_paid,
       COUNT(*) AS payment_count,
       CAST(RANK() OVER (ORDER BY SUM(p.amount) DESC) AS BIGINT) AS rank
FROM payments p
JOIN fees f ON f.fee_id = p.fee_id
JOIN cards k ON k.card_id = f.card_id
JOIN customers c ON c.customer_id = k.customer_id
WHERE p.status = 'COMPLETED'
GROUP BY c.customer_id, c.full_name
"""


@table_job
def holder_of_card(t: Tables) -> DataFrame:
    """card_id -> customer_id of the holder (one row per card)."""
    return t.cards.select("card_id", "customer_id")


@table_job
def customer_payment_ranking(t: Tables) -> DataFrame:
    """Customers ranked by the total of their completed payments.

    A payment belongs to the holder of its fee's card. The payments are
    reduced to one row per fee before any join, then to one row per
    customer; the rank is computed without a single-partition window.
    """
    per_fee = (t.payments.filter(F.col("status") == "COMPLETED")
               .filter(F.col("fee_id").isNotNull())
               .groupBy("fee_id")
               .agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("n")))
    per_card = (per_fee.join(t.fees.select("fee_id", "card_id"), "fee_id")
                .groupBy("card_id").agg(F.sum("amt").alias("amt"), F.sum("n").alias("n")))
    per_customer = (per_card.join(holder_of_card(t), "card_id")
                    .groupBy("customer_id")
                    .agg(money_sum("amt").alias("total_paid"),
                         F.sum("n").cast("long").alias("payment_count")))
    named = per_customer.join(t.customers.select("customer_id", "full_name"), "customer_id")
    ranked = rank_desc(named, "total_paid")
    return ranked.select("customer_id", "full_name", "total_paid", "payment_count", "rank")


def _per_holder(t: Tables, per_card: DataFrame, aggs: list) -> DataFrame:
    """Roll a per-card aggregate up to the card holder (unknown cards drop)."""
    return per_card.join(holder_of_card(t), "card_id").groupBy("customer_id").agg(*aggs)


def _payments_per_card(t: Tables, payments: DataFrame | None = None) -> DataFrame:
    p = t.payments if payments is None else payments
    return p.groupBy("card_id").agg(F.sum("amount").alias("amt"),
                                    F.count(F.lit(1)).alias("n"))


def _fees_per_card(t: Tables, fees: DataFrame | None = None) -> DataFrame:
    f = t.fees if fees is None else fees
    return f.groupBy("card_id").agg(F.sum("final_amount").alias("amt"),
                                    F.count(F.lit(1)).alias("n"))


@table_job
def financial_summary(t: Tables, customer_id: int | None = None) -> DataFrame:
    """Per customer: account balance, pending payments and fees, each summed alone.

    With ``customer_id`` the report covers that customer only; an unknown id
    yields one row with reject_reason ``unknown_customer``.
    """
    customers = t.customers.select("customer_id")
    accounts, cards = t.accounts, t.cards
    payments = t.payments.filter(F.col("status") == "PENDING")
    fees = t.fees
    if customer_id is not None:
        customers = customers.filter(F.col("customer_id") == customer_id)
        accounts = accounts.filter(F.col("customer_id") == customer_id)
        cards = cards.filter(F.col("customer_id") == customer_id)
    scoped = t.replace(cards=cards)
    bal = accounts.groupBy("customer_id").agg(F.sum("balance").alias("balance_total"))
    pend = _per_holder(scoped, _payments_per_card(scoped, payments),
                       [F.sum("amt").alias("pending_total"), F.sum("n").alias("pending_count")])
    fee = _per_holder(scoped, _fees_per_card(scoped, fees),
                      [F.sum("amt").alias("fee_total"), F.sum("n").alias("fee_count")])
    out = (customers.join(bal, "customer_id", "left")
           .join(pend, "customer_id", "left").join(fee, "customer_id", "left")
           .select("customer_id",
                   money_sum0_col("balance_total"), money_sum0_col("pending_total"),
                   F.coalesce("pending_count", F.lit(0)).cast("long").alias("pending_count"),
                   money_sum0_col("fee_total"),
                   F.coalesce("fee_count", F.lit(0)).cast("long").alias("fee_count"),
                   F.lit(None).cast("string").alias("reject_reason")))
    if customer_id is None:
        return out
    spark = t.spark
    missing = spark.createDataFrame([(customer_id,)], "customer_id bigint") \
        .join(t.customers.select("customer_id"), "customer_id", "left_anti") \
        .select("customer_id",
                *[F.lit(None).cast(ty).alias(c) for c, ty in (
                    ("balance_total", "decimal(18,2)"), ("pending_total", "decimal(18,2)"),
                    ("pending_count", "bigint"), ("fee_total", "decimal(18,2)"),
                    ("fee_count", "bigint"))],
                F.lit("unknown_customer").alias("reject_reason"))
    return out.unionByName(missing)


def money_sum0_col(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("decimal(18,2)").alias(name)


@table_job
def active_customer_report(t: Tables) -> DataFrame:
    """Active cards with their holder's name and phone and the account balance."""
    cards = t.cards.filter(F.col("status") == "ACTIVE") \
        .select("card_id", "customer_id", "card_number", "account_id")
    return (cards.join(t.customers.select("customer_id", "full_name", "phone"), "customer_id")
            .join(t.accounts.select("account_id", F.col("balance").alias("account_balance")),
                  "account_id")
            .select("card_id", "customer_id", "full_name", "phone", "card_number",
                    "account_id", "account_balance"))


@table_job
def customers_without_payments(t: Tables) -> DataFrame:
    """Contact details of customers with no payment of any status on any card."""
    payers = t.payments.select("card_id").distinct().join(holder_of_card(t), "card_id") \
        .select("customer_id")
    return t.customers.join(payers, "customer_id", "left_anti") \
        .select("customer_id", "full_name", "email", "phone")


@table_job
def customers_without_cards(t: Tables) -> DataFrame:
    """Customers who hold no card at all, whatever their accounts."""
    return t.customers.join(t.cards.select("customer_id"), "customer_id", "left_anti") \
        .select("customer_id", "full_name", "registered_on")


@table_job
def multi_card_customers(t: Tables) -> DataFrame:
    """Holders of two or more cards, with active count and credit/debit flags."""
    return (t.cards.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("card_count"),
                 F.count_if(F.col("status") == "ACTIVE").alias("active_cards"),
                 F.bool_or(F.col("category") == "CREDIT").alias("has_credit"),
                 F.bool_or(F.col("category") == "DEBIT").alias("has_debit"))
            .filter(F.col("card_count") >= 2)
            .select("customer_id", F.col("card_count").cast("long"),
                    F.col("active_cards").cast("long"), "has_credit", "has_debit"))


@table_job
def top_customers(t: Tables, k: int = 10) -> DataFrame:
    """Top ``k`` holders by fees charged, by payments made and by rejected payments.

    Each measure is ranked on its own; ties go to the smaller customer_id and
    holders whose value is 0 (or who have none) are not ranked.
    """
    fees = _per_holder(t, _fees_per_card(t), [F.sum("amt").alias("value")])
    pays = _per_holder(t, _payments_per_card(t), [F.sum("amt").alias("value")])
    rej = _per_holder(t, _payments_per_card(t, t.payments.filter(F.col("status") == "REJECTED")),
                      [F.sum("n").alias("value")])
    parts = []
    for measure, df in (("fees", fees), ("payments", pays), ("rejected", rej)):
        ranked = top_k(df.filter(F.col("value") != 0)
                       .select("customer_id", F.col("value").cast("decimal(18,2)").alias("value")),
                       [F.col("value").desc(), F.col("customer_id").asc()], k)
        parts.append(ranked.select(F.lit(measure).alias("measure"), "position",
                                   "customer_id", "value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@table_job
def customers_with_recent_debt(t: Tables, as_of: str = "2025-01-01", months: int = 3) -> DataFrame:
    """Holders of unpaid fees due since ``as_of`` - ``months`` on which payments fall short."""
    since = F.add_months(F.lit(as_date(as_of)), -months)
    fees = t.fees.filter(F.col("status").isin("PENDING", "OVERDUE") & (F.col("due_on") >= since)) \
        .select("fee_id", "card_id", "final_amount")
    paid = t.payments.filter((F.col("status") == "COMPLETED") & F.col("fee_id").isNotNull()) \
        .groupBy("fee_id").agg(F.sum("amount").alias("paid"))
    short = fees.join(paid, "fee_id", "left") \
        .withColumn("owed", F.col("final_amount") - F.coalesce("paid", F.lit(0))) \
        .filter(F.col("owed") > 0)
    per_card = short.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("owed").alias("owed"))
    return _per_holder(t, per_card, [F.sum("n").cast("long").alias("fee_count"),
                                     money_sum("owed").alias("owed_total")])


@table_job
def inactive_customer_count(t: Tables, as_of: str = "2025-01-01", days: int = 90) -> DataFrame:
    """Holders whose latest payment is before ``as_of`` - ``days``; never-payers excluded."""
    cutoff = F.date_sub(F.lit(as_date(as_of)), days)
    per_card = t.payments.groupBy("card_id").agg(F.max("paid_at").alias("last"))
    latest = _per_holder(t, per_card, [F.max("last").alias("last")])
    cutoff_ts = F.to_timestamp_ntz(F.date_format(cutoff, "yyyy-MM-dd"))
    return latest.agg(F.count_if(F.col("last") < cutoff_ts).cast("long")
                      .alias("inactive_customers"))


@table_job
def customer_snapshots(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Monthly snapshot per card-holding customer of pending fees and completed payments."""
    pend = _per_holder(t, _fees_per_card(t, t.fees.filter(F.col("status") == "PENDING")),
                       [money_sum("amt").alias("pending_fees")])
    paid = _per_holder(t, _payments_per_card(t, t.payments.filter(F.col("status") == "COMPLETED")),
                       [money_sum("amt").alias("paid_total")])
    holders = t.customers.select("customer_id") \
        .join(t.cards.select("customer_id"), "customer_id", "left_semi")
    return (holders.join(pend, "customer_id", "left").join(paid, "customer_id", "left")
            .select(F.lit(as_date(as_of)).alias("as_of"), "customer_id",
                    "pending_fees", "paid_total"))


@table_job
def commonest_customer_type(t: Tables) -> DataFrame:
    """The customer type held by most customers (ties: alphabetically first)."""
    counts = t.customers.groupBy("customer_type").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"))
    return counts.orderBy(F.col("customer_count").desc(), F.col("customer_type").asc()).limit(1)


@table_job
def customer_roi(t: Tables) -> DataFrame:
    """Per paying holder: fees charged divided by the number of payments made."""
    fees = _per_holder(t, _fees_per_card(t), [F.sum("amt").alias("fee_total")])
    pays = _per_holder(t, _payments_per_card(t), [F.sum("n").alias("payment_count")])
    return (pays.filter(F.col("payment_count") > 0).join(fees, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("fee_total", F.lit(0)).cast("decimal(18,2)").alias("fee_total"),
                    F.col("payment_count").cast("long"))
            .withColumn("roi", divide_money("fee_total", "payment_count")))


@table_job
def newest_customers(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` customers whose latest card was issued most recently."""
    latest = t.cards.groupBy("customer_id").agg(F.max("issued_on").alias("latest_issue"))
    named = latest.join(t.customers.select("customer_id", "full_name"), "customer_id")
    return top_k(named, [F.col("latest_issue").desc(), F.col("customer_id").desc()], k) \
        .select("position", "customer_id", "full_name", "latest_issue")


@table_job
def payment_alerts_by_customer(t: Tables) -> DataFrame:
    """Per customer, overdue payments (payment alerts): count, amount, latest."""
    per_card = t.payments.filter(F.col("status") == "OVERDUE").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"),
        F.max("paid_at").alias("last"))
    return _per_holder(t, per_card, [F.sum("n").cast("long").alias("alert_count"),
                                     money_sum("amt").alias("alert_total"),
                                     F.max("last").alias("last_alert_at")])


@table_job
def card_count_by_customer(t: Tables) -> DataFrame:
    """Per holder: cards, active cards, blocked cards and rank by active cards."""
    counts = t.cards.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("card_count"),
        F.count_if(F.col("status") == "ACTIVE").cast("long").alias("active_cards"),
        F.count_if(F.col("status") == "BLOCKED").cast("long").alias("blocked_cards"))
    return rank_desc(counts, "active_cards", "rank_by_active") \
        .select("customer_id", "card_count", "active_cards", "blocked_cards", "rank_by_active")


@table_job
def outstanding_fees(t: Tables) -> DataFrame:
    """Per customer: fees owed minus everything paid on their cards, floored at 0.

    Every payment status counts as paid, by the rule's definition.
    Customers whose fees total 0 (or who have none) are rejected ``no_fees``.
    """
    fees = _per_holder(t, _fees_per_card(t), [F.sum("amt").alias("fee_total")])
    pays = _per_holder(t, _payments_per_card(t), [F.sum("amt").alias("paid_total")])
    joined = (t.customers.select("customer_id").join(fees, "customer_id", "left")
              .join(pays, "customer_id", "left")
              .select("customer_id",
                      F.coalesce("fee_total", F.lit(0)).cast("decimal(18,2)").alias("fee_total"),
                      F.coalesce("paid_total", F.lit(0)).cast("decimal(18,2)").alias("paid_total")))
    no_fees = F.col("fee_total") == 0
    return joined.select(
        "customer_id", "fee_total", "paid_total",
        F.when(no_fees, F.lit(None)).otherwise(
            F.greatest(F.col("fee_total") - F.col("paid_total"), F.lit(0)))
        .cast("decimal(18,2)").alias("outstanding"),
        F.when(no_fees, F.lit("no_fees")).alias("reject_reason"))


@table_job
def customer_risk_features(t: Tables) -> DataFrame:
    """One feature row per customer for risk review.

    Balances, overdue fees, rejected payments, cards caught by the rapid
    withdrawal rule, loan arrears and outstanding fees are each reduced to
    one row per customer on their own and then joined, so no figure is
    multiplied by another's rows.
    """
    bal = t.accounts.groupBy("customer_id").agg(F.sum("balance").alias("balance_total"))
    od = _per_holder(t, t.fees.filter(F.col("status") == "OVERDUE").groupBy("card_id")
                     .agg(F.count(F.lit(1)).alias("n")), [F.sum("n").alias("overdue_fees")])
    rej = _per_holder(t, t.payments.filter(F.col("status") == "REJECTED").groupBy("card_id")
                      .agg(F.count(F.lit(1)).alias("n")), [F.sum("n").alias("rejected_payments")])
    blocked = _per_holder(t, rapid_withdrawal_blocks(t).select("card_id"),
                          [F.count(F.lit(1)).alias("blocked_cards")])
    risk = credit_risk(t).select("customer_id", "arrears_pct", "risk")
    owed = outstanding_fees(t).select("customer_id", "outstanding")
    out = (t.customers.select("customer_id")
           .join(bal, "customer_id", "left").join(od, "customer_id", "left")
           .join(rej, "customer_id", "left").join(blocked, "customer_id", "left")
           .join(risk, "customer_id", "left").join(owed, "customer_id", "left"))
    return out.select(
        "customer_id", money_sum0_col("balance_total"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("overdue_fees", "rejected_payments", "blocked_cards")],
        "arrears_pct", "risk", "outstanding")


FINANCIAL_SUMMARY_SQL = """
WITH b AS (SELECT customer_id, SUM(balance) s FROM accounts GROUP BY 1),
p AS (SELECT c.customer_id, SUM(p.amount) s, COUNT(*) n FROM payments p JOIN cards c ON c.card_id = p.card_id
      WHERE p.status = 'PENDING' GROUP BY 1),
f AS (SELECT c.customer_id, SUM(f.final_amount) s, COUNT(*) n FROM fees f JOIN cards c ON c.card_id = f.card_id GROUP BY 1)
SELECT u.customer_id, CAST(COALESCE(b.s, 0) AS DECIMAL(18,2)) AS balance_total,
       CAST(COALESCE(p.s, 0) AS DECIMAL(18,2)) AS pending_total, COALESCE(p.n, 0) AS pending_count,
       CAST(COALESCE(f.s, 0) AS DECIMAL(18,2)) AS fee_total, COALESCE(f.n, 0) AS fee_count,
       CAST(NULL AS VARCHAR) AS reject_reason
FROM customers u LEFT JOIN b ON b.customer_id = u.customer_id LEFT JOIN p ON p.customer_id = u.customer_id
LEFT JOIN f ON f.customer_id = u.customer_id
"""

ACTIVE_CUSTOMER_REPORT_SQL = """
SELECT k.card_id, k.customer_id, u.full_name, u.phone, k.card_number, k.account_id, a.balance AS account_balance
FROM cards k JOIN customers u ON u.customer_id = k.customer_id JOIN accounts a ON a.account_id = k.account_id
WHERE k.status = 'ACTIVE'
"""

CUSTOMERS_WITHOUT_PAYMENTS_SQL = """
SELECT customer_id, full_name, email, phone FROM customers u
WHERE NOT EXISTS (SELECT 1 FROM payments p JOIN cards c ON c.card_id = p.card_id WHERE c.customer_id = u.customer_id)
"""

CUSTOMERS_WITHOUT_CARDS_SQL = """
SELECT customer_id, full_name, registered_on FROM customers u
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.customer_id = u.customer_id)
"""

MULTI_CARD_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS card_count, COUNT(*) FILTER (WHERE status = 'ACTIVE') AS active_cards,
       bool_or(category = 'CREDIT') AS has_credit, bool_or(category = 'DEBIT') AS has_debit
FROM cards GROUP BY customer_id HAVING COUNT(*) >= 2
"""

TOP_CUSTOMERS_SQL = """
WITH f AS (SELECT c.customer_id, SUM(f.final_amount) v FROM fees f JOIN cards c ON c.card_id = f.card_id GROUP BY 1),
p AS (SELECT c.customer_id, SUM(p.amount) v FROM payments p JOIN cards c ON c.card_id = p.card_id GROUP BY 1),
r AS (SELECT c.customer_id, COUNT(*) v FROM payments p JOIN cards c ON c.card_id = p.card_id
      WHERE p.status = 'REJECTED' GROUP BY 1),
m AS (SELECT 'fees' AS measure, customer_id, CAST(v AS DECIMAL(18,2)) v FROM f
      UNION ALL SELECT 'payments', customer_id, CAST(v AS DECIMAL(18,2)) FROM p
      UNION ALL SELECT 'rejected', customer_id, CAST(v AS DECIMAL(18,2)) FROM r),
k AS (SELECT measure, CAST(ROW_NUMBER() OVER (PARTITION BY measure ORDER BY v DESC, customer_id) AS INTEGER) AS position,
             customer_id, v AS value FROM m WHERE v <> 0)
SELECT * FROM k WHERE position <= 10
"""

CUSTOMERS_WITH_RECENT_DEBT_SQL = """
WITH pd AS (SELECT fee_id, SUM(amount) s FROM payments WHERE status = 'COMPLETED' AND fee_id IS NOT NULL GROUP BY 1),
s AS (SELECT f.fee_id, f.card_id, f.final_amount - COALESCE(pd.s, 0) AS owed
      FROM fees f LEFT JOIN pd ON pd.fee_id = f.fee_id
      WHERE f.status IN ('PENDING', 'OVERDUE') AND f.due_on >= DATE '2024-10-01')
SELECT c.customer_id, COUNT(*) AS fee_count, CAST(SUM(s.owed) AS DECIMAL(18,2)) AS owed_total
FROM s JOIN cards c ON c.card_id = s.card_id WHERE s.owed > 0 GROUP BY 1
"""

INACTIVE_CUSTOMER_COUNT_SQL = """
SELECT COUNT(*) AS inactive_customers FROM (
  SELECT c.customer_id, MAX(p.paid_at) AS last FROM payments p JOIN cards c ON c.card_id = p.card_id GROUP BY 1)
WHERE last < TIMESTAMP '2024-10-03 00:00:00'
"""

CUSTOMER_SNAPSHOTS_SQL = """
WITH pf AS (SELECT c.customer_id, SUM(f.final_amount) s FROM fees f JOIN cards c ON c.card_id = f.card_id
            WHERE f.status = 'PENDING' GROUP BY 1),
pp AS (SELECT c.customer_id, SUM(p.amount) s FROM payments p JOIN cards c ON c.card_id = p.card_id
       WHERE p.status = 'COMPLETED' GROUP BY 1)
SELECT DATE '2025-01-01' AS as_of, u.customer_id, CAST(pf.s AS DECIMAL(18,2)) AS pending_fees,
       CAST(pp.s AS DECIMAL(18,2)) AS paid_total
FROM customers u LEFT JOIN pf ON pf.customer_id = u.customer_id LEFT JOIN pp ON pp.customer_id = u.customer_id
WHERE EXISTS (SELECT 1 FROM cards c WHERE c.customer_id = u.customer_id)
"""

COMMONEST_CUSTOMER_TYPE_SQL = """
SELECT customer_type, COUNT(*) AS customer_count FROM customers GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""

CUSTOMER_ROI_SQL = """
WITH f AS (SELECT c.customer_id, SUM(f.final_amount) s FROM fees f JOIN cards c ON c.card_id = f.card_id GROUP BY 1),
p AS (SELECT c.customer_id, COUNT(*) n FROM payments p JOIN cards c ON c.card_id = p.card_id GROUP BY 1)
SELECT p.customer_id, CAST(COALESCE(f.s, 0) AS DECIMAL(18,2)) AS fee_total, p.n AS payment_count,
       CAST(sign(COALESCE(f.s, 0)) * ((2 * abs(CAST(COALESCE(f.s, 0) * 100 AS HUGEINT)) + p.n) // (2 * p.n))
            AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS roi
FROM p LEFT JOIN f ON f.customer_id = p.customer_id
"""

NEWEST_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY latest_issue DESC, customer_id DESC) AS INTEGER) AS position,
       customer_id, full_name, latest_issue
FROM (SELECT u.customer_id, u.full_name, MAX(c.issued_on) AS latest_issue
      FROM customers u JOIN cards c ON c.customer_id = u.customer_id GROUP BY 1, 2)
ORDER BY latest_issue DESC, customer_id DESC LIMIT 3
"""

PAYMENT_ALERTS_BY_CUSTOMER_SQL = """
SELECT c.customer_id, COUNT(*) AS alert_count, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS alert_total,
       MAX(p.paid_at) AS last_alert_at
FROM payments p JOIN cards c ON c.card_id = p.card_id WHERE p.status = 'OVERDUE' GROUP BY 1
"""

CARD_COUNT_BY_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS card_count, COUNT(*) FILTER (WHERE status = 'ACTIVE') AS active_cards,
       COUNT(*) FILTER (WHERE status = 'BLOCKED') AS blocked_cards,
       CAST(RANK() OVER (ORDER BY COUNT(*) FILTER (WHERE status = 'ACTIVE') DESC) AS BIGINT) AS rank_by_active
FROM cards GROUP BY customer_id
"""

OUTSTANDING_FEES_SQL = """
WITH f AS (SELECT c.customer_id, SUM(f.final_amount) s FROM fees f JOIN cards c ON c.card_id = f.card_id GROUP BY 1),
p AS (SELECT c.customer_id, SUM(p.amount) s FROM payments p JOIN cards c ON c.card_id = p.card_id GROUP BY 1)
SELECT u.customer_id, CAST(COALESCE(f.s, 0) AS DECIMAL(18,2)) AS fee_total,
       CAST(COALESCE(p.s, 0) AS DECIMAL(18,2)) AS paid_total,
       CASE WHEN COALESCE(f.s, 0) = 0 THEN NULL
            ELSE CAST(GREATEST(f.s - COALESCE(p.s, 0), 0) AS DECIMAL(18,2)) END AS outstanding,
       CASE WHEN COALESCE(f.s, 0) = 0 THEN 'no_fees' END AS reject_reason
FROM customers u LEFT JOIN f ON f.customer_id = u.customer_id LEFT JOIN p ON p.customer_id = u.customer_id
"""
