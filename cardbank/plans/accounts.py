"""Account reports, the account change feed and account rules.

The change feed (``account_changes``) is merged into the next accounts
snapshot with one aggregate per account (latest change wins); change sets,
audit rows, status cascades to cards and fee repricing are all derived from
the before and after snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.functions.columns import money
from cardbank.operators.joins import range_lookup, sized_broadcast
from cardbank.operators.windows import previous_value
from cardbank.sources.tables import Tables, table_job

ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_number", "account_type", "currency",
                   "balance", "status", "opened_on", "closed_on", "interest_rate"]


@table_job
def account_balances_by_customer(t: Tables, customer_id: int | None = None) -> DataFrame:
    """Each account's balance with its customer's total across all accounts."""
    a = t.accounts
    if customer_id is not None:
        a = a.filter(F.col("customer_id") == customer_id)
    totals = a.groupBy("customer_id").agg(F.sum("balance").cast("decimal(18,2)")
                                          .alias("customer_total"))
    return a.select("customer_id", "account_id", "account_type", "balance", "status") \
        .join(totals, "customer_id")


ACCOUNT_BALANCES_BY_CUSTOMER_SQL = """
SELECT customer_id, account_id, account_type, balance, status,
       CAST(SUM(balance) OVER (PARTITION BY customer_id) AS DECIMAL(18,2)) AS customer_total
FROM accounts
"""


@table_job
def accounts_without_cards(t: Tables) -> DataFrame:
    """Accounts that no card belongs to."""
    owned = t.cards.filter(F.col("account_id").isNotNull()).select("account_id")
    return t.accounts.join(owned, "account_id", "left_anti") \
        .select("account_id", "account_number", "customer_id")


ACCOUNTS_WITHOUT_CARDS_SQL = """
SELECT account_id, account_number, customer_id FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.account_id = a.account_id)
"""


@table_job
def block_negative_accounts(t: Tables) -> DataFrame:
    """Daily job: accounts with a negative balance become BLOCKED, balance kept."""
    return t.accounts.filter((F.col("balance") < 0)
                             & ~F.col("status").eqNullSafe(F.lit("BLOCKED"))).select(
        "account_id", "balance", F.col("status").alias("old_status"),
        F.lit("BLOCKED").alias("new_status"))


BLOCK_NEGATIVE_ACCOUNTS_SQL = """
SELECT account_id, balance, status AS old_status, 'BLOCKED' AS new_status
FROM accounts WHERE balance < 0 AND status <> 'BLOCKED'
"""


def _cards_to_change(t: Tables, accounts: DataFrame, new_status: str) -> DataFrame:
    """Per account, the number of its cards not already in ``new_status``."""
    return t.cards.filter(F.col("account_id").isNotNull()
                          & ~F.col("status").eqNullSafe(F.lit(new_status))) \
        .join(accounts.select("account_id"), "account_id", "left_semi") \
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))


@table_job
def reset_negative_accounts(t: Tables) -> DataFrame:
    """Weekly job: negative balances go to 0.00 and BLOCKED; their cards are blocked."""
    neg = t.accounts.filter(F.col("balance") < 0)
    cards = _cards_to_change(t, neg, "BLOCKED")
    return neg.join(cards, "account_id", "left").select(
        "account_id", F.col("balance").alias("old_balance"), F.col("status").alias("old_status"),
        F.lit(0).cast("decimal(18,2)").alias("new_balance"), F.lit("BLOCKED").alias("new_status"),
        F.coalesce("n", F.lit(0)).cast("long").alias("cards_blocked"))


RESET_NEGATIVE_ACCOUNTS_SQL = """
SELECT a.account_id, a.balance AS old_balance, a.status AS old_status,
       CAST(0 AS DECIMAL(18,2)) AS new_balance, 'BLOCKED' AS new_status,
       (SELECT COUNT(*) FROM cards c WHERE c.account_id = a.account_id AND c.status <> 'BLOCKED') AS cards_blocked
FROM accounts a WHERE a.balance < 0
"""


@table_job
def apply_investment_interest(t: Tables, rate: float = 0.02) -> DataFrame:
    """Credit ``rate`` to every ACTIVE INVESTMENT account; a negative rate changes nothing."""
    a = t.accounts.filter((F.col("account_type") == "INVESTMENT") & (F.col("status") == "ACTIVE"))
    if rate < 0:
        a = a.limit(0)
    factor = F.lit(1) + F.lit(str(rate)).cast("decimal(12,8)")
    return a.select("account_id", F.col("balance").alias("old_balance"),
                    money(F.col("balance") * factor).alias("new_balance")) \
        .withColumn("interest", (F.col("new_balance") - F.col("old_balance"))
                    .cast("decimal(18,2)"))


APPLY_INVESTMENT_INTEREST_SQL = """
SELECT account_id, balance AS old_balance,
       CAST(ROUND(balance * 1.02, 2) AS DECIMAL(18,2)) AS new_balance,
       CAST(ROUND(balance * 1.02, 2) - balance AS DECIMAL(18,2)) AS interest
FROM accounts WHERE account_type = 'INVESTMENT' AND status = 'ACTIVE'
"""


@table_job
def close_accounts(t: Tables, requests: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Close requested accounts by exact number; unknown numbers are rejected.

    ``requests`` has a column account_number. A known account gets status
    CLOSED, balance 0.00 and closed_on ``as_of``; its cards not yet CLOSED
    are closed and counted.
    """
    acc = t.accounts.select("account_number", "account_id", F.col("balance").alias("old_balance"))
    found = requests.select("account_number").join(acc, "account_number", "left")
    cards = _cards_to_change(t, found.filter(F.col("account_id").isNotNull()), "CLOSED")
    return found.join(cards, "account_id", "left").select(
        "account_number", "account_id", "old_balance",
        F.when(F.col("account_id").isNotNull(), F.coalesce("n", F.lit(0))).cast("long")
        .alias("cards_closed"),
        F.when(F.col("account_id").isNull(), F.lit("unknown_account")).alias("reject_reason"))


def _distinct_changes(t: Tables) -> DataFrame:
    """The change feed with exact redeliveries counted once."""
    return t.account_changes.dropDuplicates(["change_id"])


def last_changes(changes: DataFrame) -> DataFrame:
    """Per account its last change, and its last change that captured a balance.

    Changes are ordered by (changed_at, change_id), whatever order they arrive
    in, and a repeated one changes nothing. Works on a stream as well.
    """
    return changes.groupBy("account_id").agg(
        F.max(F.struct("changed_at", "change_id", "status", "closed_on")).alias("l"),
        F.max(F.when(F.col("balance").isNotNull(),
                     F.struct("changed_at", "change_id", "balance"))).alias("b"))


def merge_last_changes(accounts: DataFrame, last: DataFrame) -> DataFrame:
    """``accounts`` with status, closing date and balance as :func:`last_changes` has them."""
    has = F.col("l").isNotNull()
    return accounts.join(last, "account_id", "left").select(
        "account_id", "customer_id", "account_number", "account_type", "currency",
        F.coalesce(F.col("b.balance"), F.col("balance")).alias("balance"),
        F.when(has, F.col("l.status")).otherwise(F.col("status")).alias("status"),
        "opened_on",
        F.when(has, F.col("l.closed_on")).otherwise(F.col("closed_on")).alias("closed_on"),
        "interest_rate")


@table_job
def account_snapshot_upsert(t: Tables) -> DataFrame:
    """Next accounts snapshot: the latest change per account wins.

    status and closed_on come from the last change in (changed_at, change_id)
    order, balance from the last change that captured one. The merge is one
    aggregate per account (map-side combined), then a join to accounts, so a
    frequently changing account costs no more than a rarely changing one.
    Rerunning on the output with the same feed gives the same snapshot.
    """
    return merge_last_changes(t.accounts, last_changes(t.account_changes))


ACCOUNT_SNAPSHOT_UPSERT_SQL = """
WITH ch AS (SELECT DISTINCT * FROM account_changes),
l AS (SELECT account_id, status, closed_on FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM ch) WHERE rn = 1),
b AS (SELECT account_id, balance FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM ch WHERE balance IS NOT NULL) WHERE rn = 1)
SELECT a.account_id, a.customer_id, a.account_number, a.account_type, a.currency,
       COALESCE(b.balance, a.balance) AS balance,
       CASE WHEN l.account_id IS NOT NULL THEN l.status ELSE a.status END AS status,
       a.opened_on,
       CASE WHEN l.account_id IS NOT NULL THEN l.closed_on ELSE a.closed_on END AS closed_on,
       a.interest_rate
FROM accounts a LEFT JOIN l ON l.account_id = a.account_id LEFT JOIN b ON b.account_id = a.account_id
"""


@table_job
def rejected_account_changes(t: Tables) -> DataFrame:
    """Changes naming an account that does not exist (not merged)."""
    return t.account_changes.join(t.accounts.select("account_id"), "account_id", "left_anti") \
        .dropDuplicates(["change_id"]).withColumn("reject_reason", F.lit("unknown_account"))


@table_job
def account_change_set(t: Tables, after: DataFrame | None = None) -> DataFrame:
    """Accounts whose balance, status or closed_on differ between before and after."""
    after = account_snapshot_upsert(t) if after is None else after
    b = t.accounts.select("account_id", F.col("balance").alias("balance_before"),
                          F.col("status").alias("status_before"),
                          F.col("closed_on").alias("closed_on_before"))
    a = after.select("account_id", F.col("balance").alias("balance_after"),
                     F.col("status").alias("status_after"),
                     F.col("closed_on").alias("closed_on_after"))
    j = b.join(a, "account_id")
    diffs = [F.when(~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")), F.lit(c))
             for c in ("balance", "status", "closed_on")]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return j.withColumn("changed", changed).filter(F.size("changed") > 0).select(
        "account_id", "changed", "balance_before", "balance_after", "status_before",
        "status_after", "closed_on_before", "closed_on_after")


@table_job
def audit_account_status(t: Tables) -> DataFrame:
    """One audit row per change that alters its account's status (old/new as JSON).

    The old status of a change is the previous change's status, or the
    account's stored status for the first one.
    """
    ch = _distinct_changes(t).join(
        t.accounts.select("account_id", F.col("status").alias("_initial")), "account_id")
    ch = previous_value(ch, "account_id", ["changed_at", "change_id"], "status",
                        F.to_date("changed_at"), "_previous") \
        .withColumn("old_status", F.coalesce(F.col("_previous"), F.col("_initial")))
    return ch.filter(~F.col("status").eqNullSafe(F.col("old_status"))).select(
        "change_id", "account_id", "changed_at", F.lit("STATUS_CHANGE").alias("action"),
        F.to_json(F.struct("old_status", F.col("status").alias("new_status")),
                  {"ignoreNullFields": "false"}).alias("details"))


CASCADE = {"BLOCKED": "BLOCKED", "CLOSED": "CLOSED", "INACTIVE": "INACTIVE"}


@table_job
def cascade_account_status(t: Tables, after: DataFrame | None = None) -> DataFrame:
    """Cards follow their account's new status: BLOCKED, CLOSED or INACTIVE.

    The rule tests the new status, not a transition; an account whose
    closed_on goes from NULL to a date counts as CLOSED.
    """
    after = account_snapshot_upsert(t) if after is None else after
    before = t.accounts.select("account_id", F.col("closed_on").alias("_was_closed_on"))
    eff = after.join(before, "account_id").select(
        "account_id",
        F.when(F.col("_was_closed_on").isNull() & F.col("closed_on").isNotNull(), F.lit("CLOSED"))
        .otherwise(F.col("status")).alias("acc_status"))
    mapping = F.create_map(*[F.lit(x) for kv in CASCADE.items() for x in kv])
    eff = eff.withColumn("new_status", mapping[F.col("acc_status")]) \
        .filter(F.col("new_status").isNotNull()).select("account_id", "new_status")
    return t.cards.filter(F.col("account_id").isNotNull()) \
        .select("card_id", "account_id", F.col("status").alias("old_status")) \
        .join(eff, "account_id") \
        .filter(~F.col("old_status").eqNullSafe(F.col("new_status"))) \
        .select("card_id", "account_id", "old_status", "new_status")


@table_job
def reprice_fees_on_balance(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    """Reprice the fees of cards on accounts whose balance changed.

    new_amount = new balance x (1 + band rate of the new balance - d), half up
    to cents, where d is the fee's PERCENT discount rate (0 otherwise). With
    no band for the new balance the amount is NULL and reason ``no_band``.
    """
    cs = account_change_set(t) if changes is None else changes
    moved = cs.filter(F.array_contains("changed", "balance")) \
        .select("account_id", F.col("balance_after").alias("new_balance"))
    cards = t.cards.filter(F.col("account_id").isNotNull()).select("card_id", "account_id") \
        .join(moved, "account_id")
    disc = sized_broadcast(t.discounts.select(
        "discount_id", F.when(F.col("kind") == "PERCENT", F.col("rate")).alias("d_rate")))
    fees = t.fees.select("fee_id", "card_id", "discount_id",
                         F.col("final_amount").alias("old_amount")) \
        .join(cards, "card_id").join(disc, "discount_id", "left")
    bands = t.rate_bands.select("band_id", "min_amount", "max_amount",
                                F.col("rate").alias("band_rate"))
    banded = range_lookup(fees, "new_balance", bands, "min_amount", "max_amount")
    d = F.coalesce(F.col("d_rate"), F.lit(0))
    return banded.select(
        "fee_id", "account_id", "new_balance", "old_amount",
        money(F.col("new_balance") * (F.lit(1) + F.col("band_rate") - d)).alias("new_amount"),
        F.when(F.col("band_id").isNull(), F.lit("no_band")).alias("reason"))


@table_job
def next_fees_snapshot(t: Tables, repriced: DataFrame, amount_col: str,
                       target: str = "final_amount") -> DataFrame:
    """Fees with ``target`` replaced by ``amount_col`` of ``repriced`` where not NULL."""
    r = repriced.select("fee_id", F.col(amount_col).alias("_new"))
    return t.fees.join(r, "fee_id", "left").withColumn(
        target, F.coalesce("_new", target)).select(*t.fees.columns)


@table_job
def admit_accounts(t: Tables, requests: DataFrame) -> DataFrame:
    """Admit account-opening requests; a second account of one type is ``type_exists``.

    ``requests`` has request_id, customer_id, account_type. Within the batch
    only the first request (by request_id) for a customer and type can be
    accepted, and only when the customer holds no such account yet.
    """
    held = t.accounts.select("customer_id", "account_type").distinct() \
        .withColumn("_held", F.lit(True))
    w = Window.partitionBy("customer_id", "account_type").orderBy("request_id")
    r = requests.join(held, ["customer_id", "account_type"], "left") \
        .withColumn("_first", F.row_number().over(w) == 1)
    ok = F.col("_held").isNull() & F.col("_first")
    return r.select("request_id", "customer_id", "account_type", ok.alias("accepted"),
                    F.when(~ok, F.lit("type_exists")).alias("reject_reason"))


ACCOUNT_CHANGE_SET_SQL = f"""
WITH s AS ({ACCOUNT_SNAPSHOT_UPSERT_SQL}),
j AS (SELECT b.account_id, b.balance AS balance_before, s.balance AS balance_after, b.status AS status_before,
             s.status AS status_after, b.closed_on AS closed_on_before, s.closed_on AS closed_on_after
      FROM accounts b JOIN s ON s.account_id = b.account_id),
c AS (SELECT *, list_filter([CASE WHEN balance_before IS DISTINCT FROM balance_after THEN 'balance' END,
                             CASE WHEN status_before IS DISTINCT FROM status_after THEN 'status' END,
                             CASE WHEN closed_on_before IS DISTINCT FROM closed_on_after THEN 'closed_on' END],
                            lambda x: x IS NOT NULL) AS changed FROM j)
SELECT account_id, changed, balance_before, balance_after, status_before, status_after, closed_on_before,
       closed_on_after FROM c WHERE len(changed) > 0
"""

AUDIT_ACCOUNT_STATUS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM account_changes),
o AS (SELECT ch.*, COALESCE(LAG(ch.status) OVER (PARTITION BY ch.account_id ORDER BY ch.changed_at, ch.change_id),
                            a.status) AS old_status
      FROM ch JOIN accounts a ON a.account_id = ch.account_id)
SELECT change_id, account_id, changed_at, 'STATUS_CHANGE' AS action,
       CAST(json_object('old_status', old_status, 'new_status', status) AS VARCHAR) AS details
FROM o WHERE status IS DISTINCT FROM old_status
"""

CASCADE_ACCOUNT_STATUS_SQL = f"""
WITH s AS ({ACCOUNT_SNAPSHOT_UPSERT_SQL}),
e AS (SELECT s.account_id,
             CASE WHEN b.closed_on IS NULL AND s.closed_on IS NOT NULL THEN 'CLOSED' ELSE s.status END AS st
      FROM s JOIN accounts b ON b.account_id = s.account_id)
SELECT k.card_id, k.account_id, k.status AS old_status, e.st AS new_status
FROM cards k JOIN e ON e.account_id = k.account_id
WHERE e.st IN ('BLOCKED', 'CLOSED', 'INACTIVE') AND k.status IS DISTINCT FROM e.st
"""

REPRICE_FEES_ON_BALANCE_SQL = f"""
WITH cs AS ({ACCOUNT_CHANGE_SET_SQL}),
m AS (SELECT account_id, balance_after AS new_balance FROM cs WHERE list_contains(changed, 'balance'))
SELECT f.fee_id, m.account_id, m.new_balance, f.final_amount AS old_amount,
       CAST(ROUND(m.new_balance * (1 + b.rate - COALESCE(CASE WHEN d.kind = 'PERCENT' THEN d.rate END, 0)), 2)
            AS DECIMAL(18,2)) AS new_amount,
       CASE WHEN b.band_id IS NULL THEN 'no_band' END AS reason
FROM fees f JOIN cards k ON k.card_id = f.card_id JOIN m ON m.account_id = k.account_id
LEFT JOIN discounts d ON d.discount_id = f.discount_id
LEFT JOIN rate_bands b ON m.new_balance BETWEEN b.min_amount AND b.max_amount
"""
