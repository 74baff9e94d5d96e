"""Card reports and scheduled card jobs (expiry, renewal, dormancy, blocking).

Each job returns its change rows (card, old value, new value); the next
cards snapshot is the cards table with those changes applied
(:func:`next_cards_snapshot`), written to a new location by the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date
from cardbank.operators.ranking import top_k
from cardbank.sources.tables import Tables, table_job


@table_job
def expire_cards(t: Tables, as_of: str = "2025-01-01", inclusive: bool = True) -> DataFrame:
    """Cards whose expiry has been reached become EXPIRED (idempotent)."""
    d = F.lit(as_date(as_of))
    due = F.col("expires_on") <= d if inclusive else F.col("expires_on") < d
    return t.cards.filter(due & ~F.col("status").eqNullSafe(F.lit("EXPIRED"))).select(
        "card_id", "expires_on", F.col("status").alias("old_status"),
        F.lit("EXPIRED").alias("new_status"))


EXPIRE_CARDS_SQL = """
SELECT card_id, expires_on, status AS old_status, 'EXPIRED' AS new_status
FROM cards WHERE expires_on <= DATE '2025-01-01' AND status <> 'EXPIRED'
"""


@table_job
def renew_cards(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Cards expiring within 3 calendar months move 36 months on (month-end clamped)."""
    limit = F.add_months(F.lit(as_date(as_of)), 3)
    return t.cards.filter(F.col("expires_on") <= limit).select(
        "card_id", F.col("expires_on").alias("old_expires_on"),
        F.add_months("expires_on", 36).alias("new_expires_on"), "status")


@table_job
def expiry_notices(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """One notice per card expiring within 90 days of ``as_of`` (or already expired)."""
    d = as_date(as_of)
    c = t.cards.filter(F.col("expires_on") <= F.lit(d + dt.timedelta(days=90))) \
        .select("card_id", "customer_id", "expires_on")
    return c.join(t.customers.select("customer_id", "email"), "customer_id", "left").select(
        "card_id", F.lit(d).alias("notice_on"), "customer_id", "email", "expires_on",
        F.datediff("expires_on", F.lit(d)).cast("int").alias("days_left"))


EXPIRY_NOTICES_SQL = """
SELECT k.card_id, DATE '2025-01-01' AS notice_on, k.customer_id, c.email, k.expires_on,
       CAST(k.expires_on - DATE '2025-01-01' AS INTEGER) AS days_left
FROM cards k LEFT JOIN customers c ON c.customer_id = k.customer_id
WHERE k.expires_on <= DATE '2025-01-01' + INTERVAL 90 DAY
"""


def _recent_payers(t: Tables, as_of: str) -> DataFrame:
    since = F.to_timestamp_ntz(F.date_format(F.add_months(F.lit(as_date(as_of)), -6),
                                             "yyyy-MM-dd"))
    return t.payments.filter(F.col("paid_at") > since).select("card_id").distinct()


@table_job
def deactivate_dormant_cards(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """ACTIVE cards with no payment in the last 6 months become INACTIVE."""
    return t.cards.filter(F.col("status") == "ACTIVE") \
        .join(_recent_payers(t, as_of), "card_id", "left_anti") \
        .select("card_id", F.col("status").alias("old_status"),
                F.lit("INACTIVE").alias("new_status"))


DEACTIVATE_DORMANT_CARDS_SQL = """
SELECT card_id, status AS old_status, 'INACTIVE' AS new_status FROM cards k
WHERE status = 'ACTIVE' AND NOT EXISTS (
  SELECT 1 FROM payments p WHERE p.card_id = k.card_id AND p.paid_at > TIMESTAMP '2024-07-01 00:00:00')
"""


@table_job
def reactivate_cards(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """INACTIVE cards with a payment in the last 6 months become ACTIVE."""
    return t.cards.filter(F.col("status") == "INACTIVE") \
        .join(_recent_payers(t, as_of), "card_id", "left_semi") \
        .select("card_id", F.col("status").alias("old_status"),
                F.lit("ACTIVE").alias("new_status"))


REACTIVATE_CARDS_SQL = """
SELECT card_id, status AS old_status, 'ACTIVE' AS new_status FROM cards k
WHERE status = 'INACTIVE' AND EXISTS (
  SELECT 1 FROM payments p WHERE p.card_id = k.card_id AND p.paid_at > TIMESTAMP '2024-07-01 00:00:00')
"""


@table_job
def block_delinquent_cards(t: Tables, threshold: int = 3) -> DataFrame:
    """Cards with more than ``threshold`` OVERDUE fees become BLOCKED."""
    od = t.fees.filter(F.col("status") == "OVERDUE").groupBy("card_id").agg(
        F.count(F.lit(1)).cast("long").alias("overdue_count"))
    return t.cards.filter(~F.col("status").eqNullSafe(F.lit("BLOCKED"))) \
        .select("card_id", "status").join(od, "card_id") \
        .filter(F.col("overdue_count") > threshold) \
        .select("card_id", "overdue_count", F.col("status").alias("old_status"),
                F.lit("BLOCKED").alias("new_status"))


BLOCK_DELINQUENT_CARDS_SQL = """
SELECT k.card_id, COUNT(*) AS overdue_count, k.status AS old_status, 'BLOCKED' AS new_status
FROM cards k JOIN fees f ON f.card_id = k.card_id AND f.status = 'OVERDUE'
WHERE k.status <> 'BLOCKED' GROUP BY k.card_id, k.status HAVING COUNT(*) > 3
"""


@table_job
def block_negative_cards(t: Tables) -> DataFrame:
    """ACTIVE cards with a negative balance become BLOCKED; the balance is kept."""
    return t.cards.filter((F.col("status") == "ACTIVE") & (F.col("balance") < 0)).select(
        "card_id", "balance", F.col("status").alias("old_status"),
        F.lit("BLOCKED").alias("new_status"))


BLOCK_NEGATIVE_CARDS_SQL = """
SELECT card_id, balance, status AS old_status, 'BLOCKED' AS new_status
FROM cards WHERE status = 'ACTIVE' AND balance < 0
"""


@table_job
def cards_expiring(t: Tables, as_of: str = "2025-01-01", days: int = 30) -> DataFrame:
    """Cards expiring within [as_of, as_of + days], any status, with the holder's name."""
    d = as_date(as_of)
    c = t.cards.filter(F.col("expires_on").between(F.lit(d), F.lit(d + dt.timedelta(days=days)))) \
        .select("card_id", "card_number", "expires_on", "customer_id")
    return c.join(t.customers.select("customer_id", "full_name"), "customer_id", "left") \
        .select("card_id", "card_number", "expires_on", "customer_id", "full_name")


CARDS_EXPIRING_SQL = """
SELECT k.card_id, k.card_number, k.expires_on, k.customer_id, c.full_name
FROM cards k LEFT JOIN customers c ON c.customer_id = k.customer_id
WHERE k.expires_on BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
"""


@table_job
def expired_active_cards(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """ACTIVE cards already past expiry, with days past."""
    d = F.lit(as_date(as_of))
    return t.cards.filter((F.col("status") == "ACTIVE") & (F.col("expires_on") < d)).select(
        "card_id", "customer_id", "expires_on",
        F.datediff(d, F.col("expires_on")).cast("int").alias("days_past"))


EXPIRED_ACTIVE_CARDS_SQL = """
SELECT card_id, customer_id, expires_on, CAST(DATE '2025-01-01' - expires_on AS INTEGER) AS days_past
FROM cards WHERE status = 'ACTIVE' AND expires_on < DATE '2025-01-01'
"""


@table_job
def list_active_cards(t: Tables, customer_id: int | None = None) -> DataFrame:
    """ACTIVE cards with their owning account (NULL account columns when none)."""
    c = t.cards.filter(F.col("status") == "ACTIVE")
    if customer_id is not None:
        c = c.filter(F.col("customer_id") == customer_id)
    a = t.accounts.select("account_id", "account_number",
                          F.col("balance").alias("account_balance"),
                          F.col("status").alias("account_status"))
    return c.select("card_id", "customer_id", "card_number", "account_id") \
        .join(a, "account_id", "left").select(
            "card_id", "customer_id", "card_number",
            F.when(F.col("account_number").isNotNull(), F.col("account_id")).alias("account_id"),
            "account_number", "account_balance", "account_status")


@table_job
def top_cards_by_opening_amount(t: Tables, start: str = "2018-01-01", end: str = "2024-12-31",
                                k: int = 5) -> DataFrame:
    """The ``k`` largest opening amounts among cards issued in [start, end]."""
    c = t.cards.filter(F.col("issued_on").between(F.lit(as_date(start)), F.lit(as_date(end))))
    n = c.agg(F.count(F.lit(1)).cast("long").alias("issued_in_range"))
    top = top_k(c.select("card_id", "opening_amount", "issued_on"),
                [F.col("opening_amount").desc(), F.col("card_id").asc()], k)
    # The count is a scalar subquery evaluated once, not a join.
    return top.withColumn("issued_in_range", n.scalar()) \
        .select("position", "card_id", "opening_amount", "issued_on", "issued_in_range")


TOP_CARDS_BY_OPENING_AMOUNT_SQL = """
WITH c AS (SELECT * FROM cards WHERE issued_on BETWEEN DATE '2018-01-01' AND DATE '2024-12-31')
SELECT CAST(ROW_NUMBER() OVER (ORDER BY opening_amount DESC, card_id) AS INTEGER) AS position,
       card_id, opening_amount, issued_on, (SELECT COUNT(*) FROM c) AS issued_in_range
FROM c ORDER BY opening_amount DESC, card_id LIMIT 5
"""


@table_job
def next_cards_snapshot(t: Tables, status_changes: DataFrame | None = None,
                        expiry_changes: DataFrame | None = None) -> DataFrame:
    """Cards with status changes (card_id, new_status) and expiry changes applied."""
    cards = t.cards
    if status_changes is not None:
        ch = status_changes.select("card_id", F.col("new_status").alias("_s"))
        cards = cards.join(ch, "card_id", "left") \
            .withColumn("status", F.coalesce("_s", "status")).drop("_s")
    if expiry_changes is not None:
        ch = expiry_changes.select("card_id", F.col("new_expires_on").alias("_e"))
        cards = cards.join(ch, "card_id", "left") \
            .withColumn("expires_on", F.coalesce("_e", "expires_on")).drop("_e")
    return cards.select(*t.cards.columns)


@table_job
def cards_issued(t: Tables, start: str | None = None, end: str | None = None,
                 as_of: str = "2025-01-01") -> DataFrame:
    """Cards issued from ``start`` to ``end``, both inclusive and optional, with the days left."""
    cards = t.cards
    if start:
        cards = cards.filter(F.col("issued_on") >= F.lit(as_date(start)))
    if end:
        cards = cards.filter(F.col("issued_on") <= F.lit(as_date(end)))
    return cards.select("card_id", "card_number", "customer_id", "status", "issued_on", "expires_on",
                        F.datediff("expires_on", F.lit(as_date(as_of))).alias("days_to_expiry"))


CARDS_ISSUED_SQL = """
SELECT card_id, card_number, customer_id, status, issued_on, expires_on,
       CAST(expires_on - DATE '2025-01-01' AS INTEGER) AS days_to_expiry FROM cards
"""


RENEW_CARDS_SQL = """
SELECT card_id, expires_on AS old_expires_on, CAST(expires_on + INTERVAL 36 MONTH AS DATE) AS new_expires_on, status
FROM cards WHERE expires_on <= DATE '2025-04-01'
"""

LIST_ACTIVE_CARDS_SQL = """
SELECT k.card_id, k.customer_id, k.card_number, a.account_id, a.account_number,
       a.balance AS account_balance, a.status AS account_status
FROM cards k LEFT JOIN accounts a ON a.account_id = k.account_id WHERE k.status = 'ACTIVE'
"""
