"""Properties of the custom operators, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardbank.operators.fold import guarded_balance_fold
from cardbank.operators.ids import assign_ids, unique_codes
from cardbank.operators.ranking import rank_desc, top_k

KINDS = ["PURCHASE", "WITHDRAWAL", "REFUND", "PAYMENT"]
T0 = dt.datetime(2024, 1, 1)

movement = st.tuples(st.integers(1, 3), st.sampled_from(KINDS), st.integers(1, 5000),
                     st.integers(0, 72))


def reference_fold(opening: dict, rows: list) -> dict:
    out, bal = {}, dict(opening)
    for mid, card, kind, cents, ts in sorted(rows, key=lambda r: (r[1], r[4], r[0])):
        b = bal[card]
        if kind in ("PURCHASE", "WITHDRAWAL"):
            ok = b >= cents
            b = b - cents if ok else b
        else:
            ok, b = True, b + cents
        bal[card] = b
        out[mid] = (ok, b)
    return out


def _check_fold(spark, moves, parts, split):
    rows = [(i + 1, c, k, cents, T0 + dt.timedelta(hours=h)) for i, (c, k, cents, h) in enumerate(moves)]
    opening = {1: 1000, 2: 0, 3: 250}
    mv = spark.createDataFrame(
        [(m, c, k, D(cents) / 100, ts) for m, c, k, cents, ts in rows],
        "movement_id long, card_id long, kind string, amount decimal(18,2), ts timestamp_ntz") \
        .repartition(parts)
    op = spark.createDataFrame([(c, D(b) / 100) for c, b in opening.items()],
                               "card_id long, balance decimal(18,2)")
    got = {r.movement_id: (r.accepted, int(r.balance_after * 100))
           for r in guarded_balance_fold(mv, op, partitions=parts, split_clean_days=split,
                                         segment_seconds=6 * 3600).collect()}
    assert got == reference_fold(opening, rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(movement, min_size=1, max_size=60), st.integers(1, 6))
def test_fold_matches_sequential_and_ignores_partitioning(spark, moves, parts):
    _check_fold(spark, moves, parts, split=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(movement, min_size=1, max_size=60), st.integers(1, 4))
def test_fold_with_clean_day_split_matches_sequential(spark, moves, parts):
    _check_fold(spark, moves, parts, split=True)


def test_fold_drops_repeats_and_unknown_cards(spark):
    rows = [(1, 1, "WITHDRAWAL", D("60.00"), T0), (1, 1, "WITHDRAWAL", D("60.00"), T0),
            (2, 1, "WITHDRAWAL", D("60.00"), T0 + dt.timedelta(1)),
            (3, 9, "REFUND", D("5.00"), T0)]
    mv = spark.createDataFrame(rows * 1, "movement_id long, card_id long, kind string, "
                               "amount decimal(18,2), ts timestamp_ntz").repartition(3)
    op = spark.createDataFrame([(1, D("100.00"))], "card_id long, balance decimal(18,2)")
    for split in (False, True):
        got = [(r.movement_id, r.accepted, r.balance_after) for r in
               guarded_balance_fold(mv, op, split_clean_days=split).orderBy("movement_id").collect()]
        assert got == [(1, True, D("40.00")), (2, False, D("40.00"))]


def test_rejected_debit_changes_later_outcomes(spark):
    mv = spark.createDataFrame(
        [(1, 1, "WITHDRAWAL", D("80.00"), T0), (2, 1, "WITHDRAWAL", D("30.00"), T0 + dt.timedelta(1)),
         (3, 1, "REFUND", D("5.00"), T0 + dt.timedelta(2)), (4, 1, "PURCHASE", D("25.00"), T0 + dt.timedelta(3))],
        "movement_id long, card_id long, kind string, amount decimal(18,2), ts timestamp_ntz")
    op = spark.createDataFrame([(1, D("100.00"))], "card_id long, balance decimal(18,2)")
    got = [(r.accepted, r.balance_after) for r in
           guarded_balance_fold(mv, op).orderBy("movement_id").collect()]
    assert got == [(True, D("20.00")), (False, D("20.00")), (True, D("25.00")), (True, D("0.00"))]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 20), min_size=1, max_size=80))
def test_rank_matches_definition(spark, values):
    df = spark.createDataFrame([(i, D(v)) for i, v in enumerate(values)], "id long, v decimal(18,2)")
    got = {r.id: r.rank for r in rank_desc(df, "v").collect()}
    assert got == {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}


def test_top_k_positions_and_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 1)], "id long, v long")
    got = [(r.position, r.id) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 3)
           .orderBy("position").collect()]
    assert got == [(1, 2), (2, 3), (3, 1)]


def test_assigned_ids_are_fresh_and_dense(spark):
    existing = spark.createDataFrame([(5,), (42,)], "payment_id long")
    req = spark.range(100).withColumnRenamed("id", "request_id").repartition(7)
    got = sorted(r.payment_id for r in assign_ids(req, ["request_id"], existing, "payment_id",
                                                  "payment_id").collect())
    assert got == list(range(43, 143))


def test_codes_unique_deterministic_and_well_formed(spark):
    taken = spark.createDataFrame([("PAY-" + "1" * 36,)], "reference string")
    df = spark.range(2000).withColumnRenamed("id", "payment_id")
    a = {r.payment_id: r.code for r in unique_codes(df.repartition(3), "payment_id", taken,
                                                    "reference").collect()}
    b = {r.payment_id: r.code for r in unique_codes(df.repartition(5), "payment_id", taken,
                                                    "reference").collect()}
    assert a == b and len(set(a.values())) == 2000
    assert all(len(c) == 40 and c.startswith("PAY-") and set(c[4:]) <= set("123456789")
               for c in a.values())


def test_range_lookup_edges(spark):
    from cardbank.operators.joins import range_lookup

    bands = spark.createDataFrame([(1, D("0.00"), D("99.99")), (2, D("100.00"), D("1999999.99"))],
                                  "band_id long, lo decimal(18,2), hi decimal(18,2)")
    vals = spark.createDataFrame([(1, D("0.00")), (2, D("99.99")), (3, D("100.00")),
                                  (4, D("1999999.99")), (5, D("2000000.00")), (6, D("-0.01")),
                                  (7, None)], "id long, v decimal(18,2)")
    got = {r.id: r.band_id for r in range_lookup(vals, "v", bands, "lo", "hi").collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: None, 6: None, 7: None}
    none = range_lookup(vals, "v", bands.limit(0), "lo", "hi")
    assert none.count() == 7 and none.filter("band_id IS NOT NULL").count() == 0
