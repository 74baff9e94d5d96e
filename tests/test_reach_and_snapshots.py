"""Mergeable payer counts, snapshots refreshed by changes, NOT IN, and reports called from SQL."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest

from builders import make_tables, row, sorted_rows

from cardbank.operators.joins import not_in
from cardbank.plans import customers, fees, reach, snapshots, sql_functions
from cardbank.sources.tables import Tables


def test_payer_reach_is_close_to_exact_counts(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    got = {(r.card_type_id, r.month): r for r in reach.payer_reach(t, str(tmp_path / "months")).collect()}
    paid = t.payments.select("card_id", "paid_at") \
        .join(t.cards.select("card_id", "card_type_id", "customer_id"), "card_id") \
        .selectExpr("card_type_id", "trunc(paid_at, 'month') as month", "customer_id").collect()
    assert set(got) == {(r.card_type_id, r.month) for r in paid}
    for (kind, month), r in got.items():
        def age(other):
            return (month.year - other.year) * 12 + month.month - other.month
        year = [p for p in paid if p.card_type_id == kind and 0 <= age(p.month) < 12]
        assert r.payments_12m == len(year)
        assert r.customers_12m == pytest.approx(len({p.customer_id for p in year}), rel=0.05)
        since = {p.customer_id for p in year if p.month.year == month.year}
        assert r.customers_ytd == pytest.approx(len(since), rel=0.05)
    stored = spark.read.parquet(f"{tmp_path}/months")
    for r in reach.payers_between(stored, "2023-03-01", "2023-05-01").collect():
        own = {p.customer_id for p in paid if p.card_type_id == r.card_type_id and str(p.month)[:7] in ("2023-03", "2023-04", "2023-05")}
        assert r.customers == pytest.approx(len(own), rel=0.05)


def test_refreshed_snapshots_equal_fresh_ones(spark, tmp_path):
    """Random settled fees and payments come in three rounds; the second comes twice."""
    rng = random.Random(31)
    t = make_tables(
        spark, customers=[row("customers", i) for i in range(1, 9)],
        cards=[row("cards", i, customer_id=rng.randrange(1, 8)) for i in range(1, 15)],
        fees=[row("fees", i, card_id=rng.randrange(1, 16), final_amount=D(i), status=rng.choice(["PENDING", "OVERDUE"]))
              for i in range(1, 60)],
        payments=[row("payments", i, card_id=rng.randrange(1, 15), status=rng.choice(["COMPLETED", "REJECTED"])) for i in range(20)])
    settled, paid, folder = set(), {}, str(tmp_path)
    for turn in (0, 1, 1, 2):
        draw = random.Random(turn)
        done = draw.sample(range(1, 60), 8)
        new = [(100 * turn + i, draw.randrange(1, 62), D(draw.randrange(0, 9))) for i in range(8)]
        again = settled.issuperset(done)
        settled |= set(done)
        paid |= {r: (f, a) for r, f, a in new if f < 60}
        moved = snapshots.refresh_snapshots(
            t, spark.createDataFrame([(f,) for f in done], "fee_id long"),
            spark.createDataFrame([(r, f, a, None if f < 60 else "unknown_fee") for r, f, a in new],
                                  "request_id long, fee_id long, amount decimal(18,2), reject_reason string"), folder=folder)
        assert (moved.count() == 0) == again
        card = {f.fee_id: f.card_id for f in t.fees.collect()}
        gone = settled | {f for f, _ in paid.values()}
        after = t.replace(
            fees=fees.mark_fees_paid(t, spark.createDataFrame([(f,) for f in gone], "fee_id long")),
            payments=t.payments.unionByName(make_tables(spark, payments=[
                row("payments", 1000 + r, card_id=card[f], amount=a) for r, (f, a) in paid.items()]).payments))
        assert sorted(map(str, snapshots.stored_snapshots(spark, folder).collect())) \
            == sorted(map(str, customers.customer_snapshots(after).collect()))


@pytest.mark.parametrize("listed", [[], [1, 2], [1, None], [None]])
def test_not_in_agrees_with_sql(spark, listed):
    rows = spark.createDataFrame([(1, "a"), (3, "b"), (None, "c")], "id long, name string")
    values = spark.createDataFrame([(v,) for v in listed], "other long")
    rows.createOrReplaceTempView("rows_to_keep")
    values.createOrReplaceTempView("rows_to_drop")
    want = spark.sql("SELECT * FROM rows_to_keep WHERE id NOT IN (SELECT other FROM rows_to_drop)")
    assert sorted(map(str, not_in(rows, "id", values).collect())) == sorted(map(str, want.collect()))


def test_reports_called_from_sql(spark, sf0001):
    assert "financial_summary" in sql_functions.register_reports(spark, sf0001)
    for name, (job, key) in sql_functions.REPORTS.items():
        rows = job(spark, sf0001)
        wanted = rows.filter(f"{key} is not null").first()[key]
        got = spark.sql(f"SELECT * FROM {name}({wanted})")
        assert got.columns == rows.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, rows.filter(f"{key} = {wanted}").collect()))
