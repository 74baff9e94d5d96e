"""Snapshot differences, states at a moment, receivables and the monthly closing on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from builders import instalment, make_tables, row, sorted_rows

from cardbank.operators.changes import snapshot_difference
from cardbank.plans import account_books, receivables


@pytest.mark.parametrize("buckets", [None, 64])
def test_snapshot_difference_equals_full_comparison(spark, buckets):
    rng = random.Random(21)
    before = {i: (rng.choice([None, 1, 2]), rng.choice(["x", None])) for i in range(300)}
    after = {i: v if rng.random() < 0.9 else (3, v[1]) for i, v in before.items() if rng.random() < 0.95}
    after |= {i: (None, None) for i in range(300, 310)}
    schema = "id long, n int, s string"
    got = snapshot_difference(*[spark.createDataFrame([(i, *v) for i, v in side.items()], schema).repartition(3)
                                for side in (before, after)], "id", ["n", "s"], buckets)
    want = [(i, "INSERTED", [], None, after[i][0], None, after[i][1]) for i in after if i not in before]
    want += [(i, "DELETED", [], before[i][0], None, before[i][1], None) for i in before if i not in after]
    want += [(i, "CHANGED", ["n"], before[i][0], 3, before[i][1], after[i][1])
             for i in after if i in before and before[i] != after[i]]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_books_and_statements_around_a_reopening(spark):
    t = make_tables(
        spark,
        accounts=[row("accounts", 1, balance=D("10.00")), row("accounts", 2, opened_on=dt.date(2024, 1, 3))],
        account_changes=[row("account_changes", 1, changed_at=at(2), status="CLOSED", balance=D("0.00")),
                         row("account_changes", 2, changed_at=at(4, 12), balance=D("-5.00")),
                         row("account_changes", 3, changed_at=at(4, 12), status="BLOCKED")],
        transfers=[row("transfers", 1, source_account_id=1, dest_account_id=1, ts=at(4, 12)),
                   row("transfers", 2, reference="T2", source_account_id=1, dest_account_id=9, ts=at(1))])
    changed = {r.account_id: r for r in account_books.account_book_changes(t, "2024-01-01", "2024-01-04").collect()}
    assert (changed[1].op, changed[1].changed, changed[1].status_after) == ("CHANGED", ["balance", "status"], "BLOCKED")
    assert changed[2].op == "INSERTED"
    assert [r.op for r in account_books.account_book_changes(t, "2024-01-01", "2024-01-02").collect()] == ["DELETED"]
    entries = sorted_rows(account_books.account_statement_entries(t).select("reference", "direction", "balance", "status"))
    assert entries == [("T1", "IN", D("-5.00"), "BLOCKED"), ("T1", "OUT", D("-5.00"), "BLOCKED"),
                       ("T2", "OUT", D("10.00"), "ACTIVE")]
    days = sorted_rows(account_books.daily_account_totals(t, "2024-01-01", "2024-01-05"))
    assert [(d.day, n, b, o) for d, _, n, b, o, _ in days] == [
        (1, 1, D("10.00"), 0), (3, 1, D("0.00"), 0), (4, 2, D("-5.00"), 1), (5, 2, D("-5.00"), 1)]
    (statement,) = account_books.monthly_account_statements(t).collect()
    assert tuple(statement)[2:] == (D("10.00"), D("2.00"), D("1.00"), D("-14.00"), D("-5.00"))


def test_receivables_count_open_items_only(spark):
    due = dt.date(2024, 12, 1)
    t = make_tables(
        spark, accounts=[row("accounts", 1, customer_id=7)], cards=[row("cards", 1, customer_id=7)],
        fees=[row("fees", 1, due_on=due), row("fees", 2, due_on=due, status="OVERDUE"),
              row("fees", 3, due_on=due, status="PAID"), row("fees", 4, due_on=dt.date(2025, 1, 1)), row("fees", 5, card_id=9)],
        payments=[row("payments", 1, fee_id=1, amount=D("500.00")), row("payments", 2, fee_id=2, amount=D("40.00")),
                  row("payments", 3, fee_id=2, amount=D("50.00"), status="REJECTED")],
        loans=[row("loans", 1, instalments=[instalment(1, "ARREARS"), instalment(2, "PAID"), instalment(3, None)])])
    got = {r["product"]: r for r in receivables.receivables_ageing(t).collect()}
    assert set(got) == {"FEE", "LOAN"}
    assert (got["FEE"].item_count, got["FEE"].days_31_60, got["FEE"].total) == (1, D("60.00"), D("60.00"))
    assert (got["LOAN"].item_count, got["LOAN"].days_over_90) == (1, D("10.00"))


def test_fees_that_do_not_add_up(spark):
    t = make_tables(
        spark, discounts=[row("discounts", 1, rate=D("0.125000")), row("discounts", 2, kind="FIXED", amount=D("150.00"))],
        fees=[row("fees", 1, status="PAID"), row("fees", 2, discount_id=1, final_amount=D("87.50")),
              row("fees", 3, discount_id=2, final_amount=D("0.00")), row("fees", 4, discount_id=3, final_amount=D("1.00")),
              row("fees", 5, final_amount=D("90.00"))],
        payments=[row("payments", 1, fee_id=1, amount=D("60.00")), row("payments", 2, fee_id=1, amount=D("40.00"), status="REJECTED")])
    got = {r.fee_id: r.findings for r in receivables.fee_reconciliation(t).collect()}
    assert got == {1: ["unpaid"], 3: ["covered"], 5: ["amount"]}


def test_closing_a_month_again_replaces_its_reports(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    first = sorted_rows(receivables.month_end_close(spark, sf0001, folder=folder))
    assert [r[0] for r in first] == sorted(receivables.CONTROLS)
    reports = receivables.closed_month(spark, folder, "2024-12-01")
    assert {name: df.count() for name, df in reports.items()} == {name: n for name, n, _ in first}

    with monkeypatch.context() as broken:
        broken.setattr(receivables, "fee_reconciliation", lambda t: t.fees.selectExpr("raise_error('lost')", "final_amount"))
        with pytest.raises(Exception, match="lost"):
            receivables.month_end_close(spark, sf0001, folder=folder)
    again = receivables.closed_month(spark, folder, "2024-12-01")
    assert {n: df.inputFiles() for n, df in again.items()} == {n: df.inputFiles() for n, df in reports.items()}
    assert sorted_rows(receivables.month_end_close(spark, sf0001, folder=folder)) == first
    latest = receivables.closed_month(spark, folder, "2024-12-01")
    assert latest["receivables"].inputFiles() != reports["receivables"].inputFiles()
    assert receivables.closed_month(spark, folder, "2024-11-01") == {}
