"""Row builders for hand-made test tables: defaults for every column but the named ones.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from cardbank.sources.tables import SCHEMAS, Tables

DEFAULTS = {
    "customers": dict(customer_type="REGULAR", full_name="Test Customer", document_id="DOC",
                      email=None, phone=None, registered_on=dt.date(2020, 1, 1)),
    "accounts": dict(customer_id=1, account_number="0000000000", account_type="SAVINGS",
                     currency="COP", balance=D("0.00"), status="ACTIVE",
                     opened_on=dt.date(2020, 1, 1), closed_on=None, interest_rate=None),
    "cards": dict(customer_id=1, account_id=None, card_number="4000000000000000", card_type_id=1,
                  category="DEBIT", level=1, brand="VISA", opening_amount=D("0.00"),
                  balance=D("0.00"), credit_limit=None, status="ACTIVE",
                  issued_on=dt.date(2020, 1, 1), expires_on=dt.date(2030, 1, 1), branch_id=1,
                  discount_periods=[]),
    "fees": dict(card_id=1, fee_type="MONTHLY", base_amount=D("100.00"), discount_id=None,
                 final_amount=D("100.00"), instalment_count=1, issued_on=dt.date(2024, 1, 1),
                 due_on=dt.date(2024, 1, 16), status="PENDING", active=True),
    "payments": dict(fee_id=None, card_id=1, account_id=None, amount=D("10.00"),
                     paid_at=dt.datetime(2024, 1, 10), status="COMPLETED", method="CASH",
                     payment_type="FEE", reference="PAY1", employee_id=None, branch_id=None,
                     note=None, status_changes=[]),
    "card_movements": dict(card_id=1, kind="PURCHASE", amount=D("10.00"),
                           ts=dt.datetime(2024, 1, 1), ingested_at=dt.datetime(2024, 1, 1),
                           instalments=1, channel="POS", merchant=None),
    "loans": dict(account_id=1, loan_type="PERSONAL", principal=D("1000.00"),
                  annual_rate=D("0.100000"), term_months=12, disbursed_on=dt.date(2024, 1, 1),
                  remaining=D("0.00"), status="ACTIVE", instalments=[]),
    "card_types": dict(type_name="Classic", category="DEBIT", discount_rate=D("0.000000"),
                       active=True),
    "discounts": dict(discount_name="d", kind="PERCENT", rate=D("0.000000"), amount=None,
                      active=True),
    "rate_bands": dict(min_amount=D("0.00"), max_amount=D("999.99"), rate=D("0.010000")),
    "transfers": dict(reference="T1", source_account_id=1, dest_account_id=None,
                      amount=D("1.00"), currency="COP", ts=dt.datetime(2024, 1, 1),
                      ingested_at=dt.datetime(2024, 1, 1)),
    "account_changes": dict(account_id=1, changed_at=dt.datetime(2024, 1, 1), balance=None,
                            status="ACTIVE", closed_on=None),
}


def row(table: str, key: int, **values) -> tuple:
    """A row of ``table`` with first column ``key``; other columns from defaults or values."""
    names = SCHEMAS[table].fieldNames()
    merged = dict(DEFAULTS[table], **values)
    unknown = set(values) - set(names)
    if unknown:
        raise KeyError(unknown)
    return (key, *[merged[n] for n in names[1:]])


def instalment(n: int, status: str, due_on: dt.date = dt.date(2024, 1, 1)) -> dict:
    return dict(n=n, due_on=due_on, amount=D("10.00"), principal_part=D("9.00"),
                interest_part=D("1.00"), status=status, paid_on=None, paid_amount=None)


def make_tables(spark: SparkSession, **rows: list[tuple]) -> Tables:
    """Tables built from small row lists; unnamed tables are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in SCHEMAS.items()}
    return Tables(spark, None, frames)


def sorted_rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())
