"""Reports and fee formulas as SQL functions, for queries typed by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.plans import accounts, customers, listings, payments
from cardbank.sources.tables import Tables, table_job

#: Reports that can be asked for one key: (job, key column).
REPORTS = {
    "financial_summary": (customers.financial_summary, "customer_id"),
    "active_customer_report": (customers.active_customer_report, "customer_id"),
    "customer_payment_history": (payments.customer_payment_history, "customer_id"),
    "account_balances_by_customer": (accounts.account_balances_by_customer, "customer_id"),
    "card_payments_in_range": (payments.card_payments_in_range, "card_id"),
}


@table_job
def register_reports(t: Tables) -> list[str]:
    """Let SQL call each of :data:`REPORTS` as a table: ``SELECT * FROM financial_summary(7)``.

    A report is also a view over all keys, ``financial_summary_rows``. The key
    that a call names becomes a filter on that view, which the optimiser moves
    down to the tables. Returns the names of the functions.
    """
    for name, (job, key) in REPORTS.items():
        rows = job(t)
        rows.createOrReplaceTempView(f"{name}_rows")
        columns = ", ".join(f"{column} {kind}" for column, kind in rows.dtypes)
        t.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted BIGINT) RETURNS TABLE ({columns}) "
                    f"RETURN SELECT * FROM {name}_rows WHERE {key} = wanted")
    return list(REPORTS)


@table_job
def discounted_fees(t: Tables) -> DataFrame:
    """Every fee under its card type's discount, by the SQL functions ``discounted`` and ``fee_discount``."""
    listings.register_sql_functions(t.spark)
    types = t.card_types.select("card_type_id", "discount_rate")
    return t.fees.join(t.cards.select("card_id", "card_type_id"), "card_id").join(F.broadcast(types), "card_type_id") \
        .selectExpr("fee_id", "base_amount", "discounted(base_amount, discount_rate) AS discounted_amount",
                    "fee_discount(base_amount, discounted(base_amount, discount_rate)) AS discount_amount")


DISCOUNTED_FEES_SQL = """
WITH d AS (SELECT f.fee_id, f.base_amount, CAST(ROUND(f.base_amount * (1 - y.discount_rate), 2) AS DECIMAL(18,2)) AS less
           FROM fees f JOIN cards c ON c.card_id = f.card_id JOIN card_types y ON y.card_type_id = c.card_type_id)
SELECT fee_id, base_amount, less AS discounted_amount, CAST(base_amount - less AS DECIMAL(18,2)) AS discount_amount FROM d
"""
