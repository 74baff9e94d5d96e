"""Jobs without reference SQL: schedules, the arrears model and generated codes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardbank.plans import arrears_model, operations, schedules
from cardbank.sources.tables import Tables


def test_daily_run_publishes_every_snapshot_together(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    summary = {r.step: r for r in schedules.daily_batch_run(spark, sf0001, "2025-01-01", out).collect()}
    assert list(summary)[0] == "expire_cards" and "purge_initial_history" in summary
    published = os.path.join(out, "as_of=2025-01-01", "snapshots")
    assert sorted(os.listdir(published)) == ["accounts", "cards", "fees", "loans", "payments"]
    assert not [d for d in os.listdir(out) if d.startswith("_staging_")]
    cards = spark.read.parquet(os.path.join(published, "cards"))
    assert cards.filter((F.col("status") == "ACTIVE") & (F.col("balance") < 0)).count() == 0


def test_monthly_run_resumes_without_repeating(spark, sf0001, tmp_path):
    out = str(tmp_path / "monthly")
    first = sorted(map(tuple, schedules.monthly_batch_run(spark, sf0001, "2025-01-01", out).collect()))
    again = sorted(map(tuple, schedules.monthly_batch_run(spark, sf0001, "2025-01-01", out).collect()))
    assert first == again
    bills = spark.read.parquet(os.path.join(out, "bills"))
    assert bills.count() == bills.select("fee_id", "cutoff_on").distinct().count()


def test_arrears_model_beats_chance_on_held_out_loans(spark, sf001):
    t = Tables(spark, sf001)
    feats = arrears_model.instalment_features(t)
    assert arrears_model.held_out_auc(feats) > 0.6
    scored = arrears_model.arrears_prediction(t)
    pending = feats.filter(F.col("status") == "PENDING").count()
    assert scored.count() == pending == scored.select("loan_id", "n").distinct().count()
    assert scored.filter((F.col("arrears_probability") < 0) | (F.col("arrears_probability") > 1)).count() == 0


def test_payment_codes_on_the_table(spark, sf001):
    t = Tables(spark, sf001)
    codes = operations.assign_payment_codes(t)
    assert codes.count() == t.payments.count() == codes.select("code").distinct().count()
    assert codes.filter(~F.col("code").rlike(r"^PAY-[1-9]{36}$")).count() == 0
    assert codes.join(t.payments.select(F.col("reference").alias("code")), "code").count() == 0


def test_status_jobs_are_idempotent(spark, sf001):
    from cardbank.plans import accounts, cards, loans, payments

    t = Tables(spark, sf001)
    expired = cards.expire_cards(t, "2025-01-01")
    nxt = t.replace(cards=cards.next_cards_snapshot(t, status_changes=expired))
    assert expired.count() > 0 and cards.expire_cards(nxt, "2025-01-01").count() == 0
    blocked = cards.block_negative_cards(t)
    nxt = t.replace(cards=cards.next_cards_snapshot(t, status_changes=blocked))
    assert cards.block_negative_cards(nxt).count() == 0
    closed = loans.close_paid_loans(t)
    nxt = t.replace(loans=loans.next_loans_snapshot(t, closed))
    assert loans.close_paid_loans(nxt).count() == 0
    aged = payments.age_pending_payments(t, "2025-01-01")
    nxt = t.replace(payments=payments.apply_payment_status(t, aged, "2025-01-01"))
    assert payments.age_pending_payments(nxt, "2025-01-01").count() == 0
    acc = accounts.block_negative_accounts(t)
    after = t.accounts.join(acc.select("account_id", "new_status"), "account_id", "left") \
        .withColumn("status", F.coalesce("new_status", "status")).drop("new_status")
    assert accounts.block_negative_accounts(t.replace(accounts=after)).count() == 0
