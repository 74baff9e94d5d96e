"""Histories and audit logs: what accounts and cards looked like, and which rule changed them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date
from cardbank.plans import accounts, cards
from cardbank.plans.movements import APPLY_CARD_MOVEMENTS_SQL, apply_card_movements
from cardbank.session import scratch_dir
from cardbank.sources.files import append_once, write_snapshot
from cardbank.sources.tables import Tables, table_job


@table_job
def audit_card_status(t: Tables, as_of: str = "2025-01-01", log: str | None = None) -> DataFrame:
    """Append the status changes of all scheduled card rules to the audit log and return the day's rows.

    Every rule looks at the cards as given. The log in folder ``log`` holds a
    row per card, rule and day, so a rerun adds none.
    """
    changes = {
        "expire_cards": cards.expire_cards(t, as_of),
        "deactivate_dormant_cards": cards.deactivate_dormant_cards(t, as_of),
        "reactivate_cards": cards.reactivate_cards(t, as_of),
        "block_negative_cards": cards.block_negative_cards(t),
        "block_delinquent_cards": cards.block_delinquent_cards(t, 3),
        "cascade_account_status": accounts.cascade_account_status(t),
    }
    day = F.lit(as_date(as_of))
    rows = reduce(DataFrame.unionByName, [c.filter(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        "card_id", F.lit(rule).alias("rule"), day.alias("as_of"), F.lit("STATUS_CHANGE").alias("action"),
        F.to_json(F.struct("old_status", "new_status"), {"ignoreNullFields": "false"}).alias("details"))
        for rule, c in changes.items()])
    log = log or scratch_dir(t.spark, "card_status_audit")
    append_once(rows, log, ["card_id", "rule", "as_of"])
    return t.spark.read.schema(rows.schema).parquet(log).filter(F.col("as_of") == day).drop("as_of")


@table_job
def account_history(t: Tables) -> DataFrame:
    """Balance, status and closing date of every account, by period.

    The first period is the account as stored. Changes apply in the order of
    their time and id; a change without a balance keeps the one before. Of
    changes at one moment only the last state counts, and equal neighbouring
    states form one period.
    """
    stored = t.accounts.select(
        "account_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
        "balance", "status", "closed_on")
    changes = t.account_changes.distinct().join(t.accounts.select("account_id"), "account_id", "left_semi")
    account = Window.partitionBy("account_id")
    in_order = account.orderBy("changed_at", "change_id")
    state = F.struct("balance", "status", "closed_on")
    states = stored.unionByName(changes.select(*stored.columns)) \
        .withColumn("balance", F.last("balance", ignorenulls=True).over(
            in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_last", F.row_number().over(
            Window.partitionBy("account_id", "changed_at").orderBy(F.desc("change_id"))) == 1) \
        .filter("_last").withColumn("_state", state)
    by_time = account.orderBy("changed_at")
    begun = states.withColumn("_before", F.lag("_state").over(by_time)) \
        .filter(F.col("changed_at").isNull() | ~F.col("_state").eqNullSafe(F.col("_before")))
    return begun.select("account_id", F.row_number().over(by_time).alias("period"),
                        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(by_time).alias("valid_to"),
                        "balance", "status", "closed_on")


ACCOUNT_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM account_changes WHERE account_id IN (SELECT account_id FROM accounts)),
s AS (SELECT account_id, NULL AS changed_at, NULL AS change_id, balance, status, closed_on FROM accounts
      UNION ALL SELECT account_id, changed_at, change_id, balance, status, closed_on FROM ch),
f AS (SELECT account_id, changed_at, status, closed_on, change_id,
             LAST_VALUE(balance IGNORE NULLS) OVER (PARTITION BY account_id
               ORDER BY changed_at NULLS FIRST, change_id ROWS UNBOUNDED PRECEDING) AS balance FROM s),
d AS (SELECT * FROM f QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1),
p AS (SELECT *, LAG(balance) OVER w AS b, LAG(status) OVER w AS s, LAG(closed_on) OVER w AS c
      FROM d WINDOW w AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)),
k AS (SELECT * FROM p WHERE changed_at IS NULL OR balance IS DISTINCT FROM b OR status IS DISTINCT FROM s
                         OR closed_on IS DISTINCT FROM c)
SELECT account_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS period, changed_at AS valid_from,
       LEAD(changed_at) OVER w AS valid_to, balance, status, closed_on
FROM k WINDOW w AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
"""


@table_job
def card_balance_history(t: Tables, applied: DataFrame | None = None) -> DataFrame:
    """Closing balance and accepted and refused debits of every card and day with movements."""
    applied = apply_card_movements(t) if applied is None else applied
    debit = F.col("kind").isin("PURCHASE", "WITHDRAWAL")
    return applied.groupBy("card_id", F.to_date("ts").alias("day")).agg(
        F.max_by("balance_after", F.struct("ts", "movement_id")).alias("closing_balance"),
        F.count_if(debit & F.col("accepted")).alias("accepted_debits"),
        F.count_if(debit & ~F.col("accepted")).alias("refused_debits"))


CARD_BALANCE_HISTORY_SQL = f"""
SELECT card_id, CAST(ts AS DATE) AS day, arg_max(balance_after, (ts, movement_id)) AS closing_balance,
       COUNT(*) FILTER (kind IN ('PURCHASE', 'WITHDRAWAL') AND accepted) AS accepted_debits,
       COUNT(*) FILTER (kind IN ('PURCHASE', 'WITHDRAWAL') AND NOT accepted) AS refused_debits
FROM ({APPLY_CARD_MOVEMENTS_SQL}) GROUP BY 1, 2
"""


@table_job
def monthly_card_statements(t: Tables, applied: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Write the monthly statements of all cards, by month, and return them.

    A card has one for each month with a movement, or with a fee, interest or
    credit instalment falling due. Balances carry over from month to month;
    only accepted movements change them.
    """
    applied = apply_card_movements(t) if applied is None else applied
    debit = F.col("kind").isin("PURCHASE", "WITHDRAWAL")
    sums = ("spent", "received", "fees_due", "interest", "instalments_due")

    def monthly(rows: DataFrame, date: str, **amounts) -> DataFrame:
        return rows.groupBy("card_id", F.trunc(date, "month").alias("month")) \
            .agg(*[a.alias(n) for n, a in amounts.items()]).filter(F.col("month").isNotNull())

    parts = [
        monthly(applied, "ts", closing=F.max_by("balance_after", F.struct("ts", "movement_id")),
                spent=F.sum(F.when(debit & F.col("accepted"), F.col("amount"))),
                received=F.sum(F.when(~debit, F.col("amount")))),
        monthly(t.fees, "due_on", fees_due=F.sum("final_amount")),
        monthly(t.interest_charges, "charged_on", interest=F.sum("amount")),
        monthly(t.credit_instalments, "due_on", instalments_due=F.sum("amount")),
    ]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("card_id", "month").agg(
        F.max("closing").alias("closing"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("decimal(18,2)").alias(n) for n in sums]) \
        .join(t.cards.select("card_id", "balance"), "card_id")
    card = Window.partitionBy("card_id").orderBy("month")

    def balance_at(last_row: int) -> F.Column:
        return F.coalesce(F.last("closing", ignorenulls=True).over(
            card.rowsBetween(Window.unboundedPreceding, last_row)), F.col("balance"))

    statements = months.select(
        "card_id", "month", balance_at(-1).alias("opening_balance"), "spent", "received",
        balance_at(0).alias("closing_balance"), "fees_due", "interest", "instalments_due")
    path = write_snapshot(statements, folder or scratch_dir(t.spark, "card_statements"), ["month"])
    return t.spark.read.schema(statements.schema).parquet(path).select(*statements.columns)


MONTHLY_CARD_STATEMENTS_SQL = f"""
WITH a AS ({APPLY_CARD_MOVEMENTS_SQL}),
m AS (SELECT card_id, date_trunc('month', ts) AS month, arg_max(balance_after, (ts, movement_id)) AS closing,
             SUM(amount) FILTER (kind IN ('PURCHASE', 'WITHDRAWAL') AND accepted) AS spent,
             SUM(amount) FILTER (kind IN ('REFUND', 'PAYMENT')) AS received FROM a GROUP BY 1, 2),
f AS (SELECT card_id, date_trunc('month', due_on) AS month, SUM(final_amount) AS fees_due FROM fees GROUP BY 1, 2),
i AS (SELECT card_id, date_trunc('month', charged_on) AS month, SUM(amount) AS interest FROM interest_charges GROUP BY 1, 2),
n AS (SELECT card_id, date_trunc('month', due_on) AS month, SUM(amount) AS due FROM credit_instalments GROUP BY 1, 2),
k AS (SELECT card_id, month FROM m UNION SELECT card_id, month FROM f UNION SELECT card_id, month FROM i
      UNION SELECT card_id, month FROM n)
SELECT k.card_id, CAST(k.month AS DATE) AS month,
       COALESCE(LAST_VALUE(closing IGNORE NULLS) OVER (PARTITION BY k.card_id ORDER BY k.month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), c.balance) AS opening_balance,
       CAST(COALESCE(spent, 0) AS DECIMAL(18,2)) AS spent, CAST(COALESCE(received, 0) AS DECIMAL(18,2)) AS received,
       COALESCE(LAST_VALUE(closing IGNORE NULLS) OVER (PARTITION BY k.card_id ORDER BY k.month ROWS UNBOUNDED PRECEDING), c.balance) AS closing_balance,
       CAST(COALESCE(fees_due, 0) AS DECIMAL(18,2)) AS fees_due, CAST(COALESCE(interest, 0) AS DECIMAL(18,2)) AS interest,
       CAST(COALESCE(due, 0) AS DECIMAL(18,2)) AS instalments_due
FROM k JOIN cards c ON c.card_id = k.card_id LEFT JOIN m ON m.card_id = k.card_id AND m.month = k.month
LEFT JOIN f ON f.card_id = k.card_id AND f.month = k.month LEFT JOIN i ON i.card_id = k.card_id AND i.month = k.month
LEFT JOIN n ON n.card_id = k.card_id AND n.month = k.month
WHERE k.month IS NOT NULL
"""
