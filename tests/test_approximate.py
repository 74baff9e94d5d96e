"""Approximate dashboards stay within their stated error against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardbank.plans import movements, payments
from cardbank.sources.tables import Tables


def test_distinct_payers_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    approx = {(r.card_type_id, r.month): r for r in
              payments.approx_distinct_payers_by_card_type(t).collect()}
    exact = t.payments.join(t.cards.select("card_id", "card_type_id", "customer_id"), "card_id") \
        .groupBy("card_type_id", F.trunc("paid_at", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"),
            F.count_distinct("card_id").alias("k")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.card_type_id, r.month)]
        assert a.payment_count == r.n
        assert abs(a.approx_customers - r.c) <= 0.05 * r.c
        assert abs(a.approx_cards - r.k) <= 0.05 * r.k


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    t = Tables(spark, sf001)
    clean = movements.clean_movements(t)
    groups = {}
    for r in clean.select("kind", "channel", "amount").collect():
        groups.setdefault((r.kind, r.channel), []).append(r.amount)
    for r in movements.movement_amount_quantiles(t).collect():
        values = sorted(groups[(r.kind, r.channel)])
        n = len(values)
        assert r.movement_count == n
        for p, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
