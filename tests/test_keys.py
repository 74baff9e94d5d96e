"""Deleting and renumbering keys through all tables, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from builders import make_tables, row, sorted_rows

from cardbank.plans import integrity, keys
from cardbank.sources.tables import SCHEMAS, Tables


def tables(spark):
    """Customers 1 to 4: card 20 of customer 2 draws on customer 1's account, customer 3 owes on a loan."""
    charge, instalment, paid = (SCHEMAS[n] for n in ("interest_charges", "credit_instalments", "instalment_payments"))
    t = make_tables(
        spark,
        customers=[row("customers", i) for i in (1, 2, 3, 4)],
        accounts=[row("accounts", 10 * i, customer_id=i) for i in (1, 2, 3, 4)],
        account_changes=[row("account_changes", 1, account_id=10), row("account_changes", 1, account_id=10)],
        cards=[row("cards", 20, customer_id=2, account_id=10), row("cards", 40, customer_id=4, account_id=40)],
        fees=[row("fees", 200, card_id=20), row("fees", 400, card_id=40)],
        payments=[row("payments", 1, fee_id=200, card_id=40), row("payments", 2, card_id=40, account_id=10),
                  row("payments", 3, fee_id=400, card_id=40, account_id=40)],
        card_movements=[row("card_movements", 5, card_id=20), row("card_movements", 6, card_id=40)],
        loans=[row("loans", 1, account_id=30, remaining=D("1.00")), row("loans", 2, account_id=10)],
        transfers=[row("transfers", 1, source_account_id=40, dest_account_id=10),
                   row("transfers", 2, source_account_id=40, dest_account_id=40), row("transfers", 3, source_account_id=30)])
    day = dt.date(2024, 1, 1)
    return t.replace(
        interest_charges=spark.createDataFrame([(1, 20, day, D(1))], charge),
        credit_instalments=spark.createDataFrame([(1, 5, 40, 1, day, D(1), "PENDING"), (2, 6, 40, 1, day, D(1), "PENDING")],
                                                 instalment),
        instalment_payments=spark.createDataFrame([(1, 1, day, D(1)), (2, 2, day, D(1))], paid))


def ids(t: Tables, name: str) -> list[int]:
    return sorted(r[0] for r in t.get(name).collect())


def test_deleted_customers_take_all_their_rows_along(spark, tmp_path):
    t, folder = tables(spark), str(tmp_path)
    asked = spark.createDataFrame([(1,), (2,), (3,), (3,)], "customer_id long")
    got = {r.customer_id: r for r in keys.delete_customers(t, asked, folder).collect()}
    # Customer 1 has account 10, and with it card 20 of customer 2 and what hangs off both.
    assert tuple(got[1])[1:] == (None, 1, 1, 1, 2, 1, 1, 2, 1, 1, 1, 1)
    assert tuple(got[2])[1:] == (None, 1) + (0,) * 10
    assert tuple(got[3])[1:] == ("open_loan",) + (0,) * 11
    after = keys.changed_tables(t, folder)
    left = {"customers": [3, 4], "accounts": [30, 40], "account_changes": [], "cards": [40], "fees": [400], "payments": [3],
            "card_movements": [6], "loans": [1], "transfers": [2, 3], "interest_charges": [], "credit_instalments": [2],
            "instalment_payments": [2]}
    assert {name: ids(after, name) for name in left} == left
    assert sorted_rows(after.cards) == sorted_rows(t.cards.filter("card_id = 40"))
    # The same job again changes nothing.
    assert sorted_rows(keys.delete_customers(t, asked.limit(0), folder)) == sorted(map(tuple, got.values()))


def test_renumbered_keys_keep_their_references(spark, tmp_path):
    t = tables(spark)
    asked = spark.createDataFrame(
        [("customers", 2, 7), ("customers", 1, 4), ("customers", 9, 8), ("accounts", 40, 41), ("accounts", 10, 12),
         ("accounts", 20, 12), ("cards", 40, 400)], "table_name string, old_id long, new_id long")
    got = {(r.table_name, r.old_id): (r.rows_moved, r.reject_reason)
           for r in keys.renumber_keys(t, asked, str(tmp_path)).collect()}
    assert got == {("customers", 2): (2, None), ("customers", 1): (0, "key_exists"), ("customers", 9): (0, "unknown_key"),
                   ("accounts", 40): (4, None), ("accounts", 10): (0, "ambiguous"), ("accounts", 20): (0, "ambiguous"),
                   ("cards", 40): (7, None)}
    after = keys.changed_tables(t, str(tmp_path))
    assert ids(after, "customers") == [1, 3, 4, 7] and ids(after, "cards") == [20, 400]
    assert sorted((r.source_account_id, r.dest_account_id) for r in after.transfers.filter("transfer_id < 3").collect()) \
        == [(41, 10), (41, 41)]
    assert sorted_rows(integrity.orphan_references(after)) == sorted_rows(integrity.orphan_references(t))
    back = spark.createDataFrame([("customers", 7, 2), ("accounts", 41, 40), ("cards", 400, 40)], asked.schema)
    keys.renumber_keys(after, back, str(tmp_path / "back"))
    again = keys.changed_tables(after, str(tmp_path / "back"))
    assert all(sorted_rows(again.get(name)) == sorted_rows(t.get(name)) for name in ("cards", "payments", "transfers"))


def test_unfinished_job_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        keys.changed_tables(tables(spark), str(tmp_path))
