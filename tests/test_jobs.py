"""Runnable jobs write consistent next snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import make_tables, row, sorted_rows

from cardbank.plans import jobs
from cardbank.sources.tables import SCHEMAS


def _outputs(summary):
    return {r.output: r for r in summary.collect()}


def test_reset_negative_accounts_job(spark, sf0001, tmp_path):
    out = _outputs(jobs.reset_negative_accounts_job(spark, sf0001, out_dir=str(tmp_path)))
    accts = spark.read.parquet(out["accounts"].location)
    assert accts.filter(F.col("balance") < 0).count() == 0
    assert accts.count() == spark.read.parquet(f"{sf0001}/accounts.parquet").count()
    cards = spark.read.parquet(out["cards"].location)
    blocked = spark.read.parquet(out["changes"].location).select("account_id")
    assert cards.join(blocked, "account_id").filter(F.col("status") != "BLOCKED").count() == 0
    assert set(spark.read.parquet(out["fees"].location).columns) == set(SCHEMAS["fees"].fieldNames())


def test_feed_and_movement_jobs(spark, sf0001, tmp_path):
    feed = _outputs(jobs.account_feed_job(spark, sf0001, out_dir=str(tmp_path)))
    assert feed["accounts"].rows == spark.read.parquet(f"{sf0001}/accounts.parquet").count()
    mv = _outputs(jobs.card_movements_job(spark, sf0001, out_dir=str(tmp_path)))
    assert mv["clean"].rows == mv["outcomes"].rows
    assert mv["cards"].rows == spark.read.parquet(f"{sf0001}/cards.parquet").count()


def test_billing_job_is_rerun_safe(spark, sf0001, tmp_path):
    b, n = str(tmp_path / "bills"), str(tmp_path / "notices")
    first = _outputs(jobs.billing_job(spark, sf0001, b, n))
    again = _outputs(jobs.billing_job(spark, sf0001, b, n))
    assert first["bills"].rows > 0 and again["bills"].rows == 0 and again["notices"].rows == 0
    assert spark.read.parquet(b).count() == first["bills"].rows


def _written(spark, folder, name):
    return spark.read.option("recursiveFileLookup", "true").parquet(*map(str, folder.glob(f"*/run=*/{name}")))


def test_repricing_writes_the_next_fees(spark, tmp_path):
    t = make_tables(
        spark, cards=[row("cards", 1, opening_amount=D("1000.00"), discount_periods=[(3, dt.date(2020, 1, 1), None)]),
                      row("cards", 2, card_type_id=2)],
        fees=[row("fees", 1), row("fees", 2, card_id=2)])
    changed = spark.createDataFrame([(3, D("0.10"))], "discount_id long, new_rate decimal(8,6)")
    (repriced,) = jobs.reprice_fees_on_discount(t, changed, out_dir=str(tmp_path)).collect()
    assert (repriced.fee_id, repriced.new_final) == (1, D("90.00"))
    assert {f.fee_id: f.final_amount for f in _written(spark, tmp_path, "fees").collect()} == {1: D("90.00"), 2: D("100.00")}
    changed = spark.createDataFrame([(1, D("0.25"))], "card_type_id long, new_rate decimal(8,6)")
    jobs.reprice_fees_on_card_type(t, changed, out_dir=str(tmp_path / "types"))
    fees = _written(spark, tmp_path / "types", "fees")
    assert {f.fee_id: f.final_amount for f in fees.collect()} == {1: D("750.00"), 2: D("100.00")}


def test_issued_fees_have_an_applied_discount_only_if_they_got_one(spark, tmp_path):
    t = make_tables(spark, customers=[row("customers", 1)], cards=[row("cards", 1, level=4), row("cards", 2), row("cards", 3, customer_id=9)],
                    discounts=[row("discounts", 1), row("discounts", 8, rate=D("0.200000"))], fees=[row("fees", 40)])
    asked = spark.createDataFrame([(i, D("50.00")) for i in (1, 2, 3)], "card_id long, amount decimal(18,2)")
    assert jobs.issue_fees_by_tier(t, asked, out_dir=str(tmp_path)).count() == 2
    fees = {f.card_id: f for f in _written(spark, tmp_path, "new_fees").collect()}
    assert {c: (f.base_amount, f.final_amount) for c, f in fees.items()} == {1: (D("50.00"), D("40.00")), 2: (D("50.00"), D("50.00"))}
    assert {f.fee_id for f in fees.values()} == {41, 42}
    (applied,) = _written(spark, tmp_path, "applied_discounts").collect()
    assert (applied.fee_id, applied.discount_id, applied.discount_amount) == (fees[1].fee_id, 8, D("10.00"))
    assert [r.card_id for r in _written(spark, tmp_path, "rejected").collect()] == [3]


def test_logs_take_each_entry_once(spark, sf0001, tmp_path):
    for job in (jobs.log_paid_payments, jobs.statement_lines):
        path = str(tmp_path / job.__name__)
        first = sorted_rows(job(spark, sf0001, path))
        assert first and sorted_rows(job(spark, sf0001, path)) == first


def test_rows_that_fail_a_rule_are_quarantined(spark, tmp_path):
    t = make_tables(spark, customers=[row("customers", 1, email="a", phone="1"), row("customers", 2, email="a")],
                    card_movements=[row("card_movements", 1, amount=None), row("card_movements", 2)])
    assert {tuple(r) for r in jobs.row_rule_violations(t, out_dir=str(tmp_path)).collect()} == {
        ("customers", 2, "phone_null"), ("card_movements", 1, "amount_null")}
    assert [r.customer_id for r in _written(spark, tmp_path, "quarantine/customers").collect()] == [2]
    assert [r.movement_id for r in _written(spark, tmp_path, "quarantine/card_movements").collect()] == [1]
