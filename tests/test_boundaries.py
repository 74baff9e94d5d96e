"""Hand-made boundary cases: thresholds, NULL defaults and the documented examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from builders import instalment, make_tables, row, sorted_rows

from cardbank.plans import accounts, bills, cards, customers, fees, loans, movements, operations


def test_credit_risk_thresholds(spark):
    # 3 of 10 in arrears: HIGH; 3 of 20: MEDIUM; 1 of 7 (14.29): LOW; no loans: LOW.
    def loan(i, acc, arrears, total):
        inst = [instalment(n, "ARREARS" if n <= arrears else "PAID") for n in range(1, total + 1)]
        return row("loans", i, account_id=acc, instalments=inst)
    t = make_tables(spark,
                    customers=[row("customers", c) for c in (1, 2, 3, 4)],
                    accounts=[row("accounts", a, customer_id=a) for a in (1, 2, 3)],
                    loans=[loan(1, 1, 3, 10), loan(2, 2, 3, 20), loan(3, 3, 1, 7)])
    got = {r.customer_id: (r.arrears_pct, r.risk) for r in loans.credit_risk(t).collect()}
    assert got == {1: (D("30.00"), "HIGH"), 2: (D("15.00"), "MEDIUM"),
                   3: (D("14.29"), "LOW"), 4: (None, "LOW")}


def test_accrued_interest_example(spark):
    t = make_tables(spark, loans=[
        row("loans", 1, principal=D("10000.00"), annual_rate=D("0.120000"),
            disbursed_on=dt.date(2024, 10, 20)),
        row("loans", 2, disbursed_on=None),
        row("loans", 3, disbursed_on=dt.date(2025, 2, 1))])
    got = {r.loan_id: (r.days, r.accrued) for r in loans.accrued_loan_interest(t, "2025-01-01").collect()}
    assert got == {1: (73, D("240.00")), 2: (None, D("0.00")), 3: (-31, D("0.00"))}


def test_tier_discount_examples(spark):
    # VIP level 7 -> 8; other level 7 -> 10; VIP level 3 -> 4; VIP level 1 -> 1.
    t = make_tables(
        spark,
        customers=[row("customers", 1, customer_type="VIP"), row("customers", 2)],
        cards=[row("cards", 1, customer_id=1, level=7), row("cards", 2, customer_id=2, level=7),
               row("cards", 3, customer_id=1, level=3), row("cards", 4, customer_id=1, level=1),
               row("cards", 5, customer_id=2, level=2, card_type_id=5),
               row("cards", 6, customer_id=99, level=1)],
        discounts=[row("discounts", i, rate=D("0.100000")) for i in range(1, 11)])
    req = spark.createDataFrame([(i, D("100.00")) for i in range(1, 7)], "card_id long, amount decimal(18,2)")
    got = {r.card_id: (r.discount_id, r.final_amount)
           for r in operations.issue_fees_by_tier(t, req).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 8, 2: 10, 3: 4, 4: 1, 5: 7}
    assert got[1][1] == D("90.00")
    rejects = operations.issue_fees_by_tier_rejects(t, req).collect()
    assert [r.card_id for r in rejects] == [6]


def test_fixed_discount_rules(spark):
    # Fee of 400 with a discount of 500 gives 400 and a new final of 0.
    t = make_tables(spark, fees=[
        row("fees", 1, card_id=1, final_amount=D("400.00")),
        row("fees", 2, card_id=1, final_amount=D("100.00")),
        row("fees", 3, card_id=2, active=None),
        row("fees", 4, card_id=3, final_amount=D("50.00"))])
    req = spark.createDataFrame(
        [(1, 1, D("500.00")), (2, 2, D("10.00")), (3, 3, D("10.00")), (4, 4, D("0.00")),
         (5, 4, D("5.00")), (6, -1, D("1.00"))],
        "request_id long, fee_id long, amount decimal(18,2)")
    got = {r.request_id: (r.discount, r.new_final, r.reject_reason)
           for r in operations.apply_fixed_discounts(t, req).collect()}
    assert got == {1: (D("400.00"), D("0.00"), None),
                   2: (None, None, "card_already_discounted"),
                   3: (None, None, "fee_not_active"), 4: (None, None, "invalid_amount"),
                   5: (D("5.00"), D("45.00"), None), 6: (None, None, "fee_not_active")}


def test_admit_cards_limit(spark):
    # Two active cards: inactive accepted, active accepted, then anything rejected.
    t = make_tables(spark, cards=[row("cards", i, customer_id=10) for i in (1, 2)])
    req = spark.createDataFrame([(30, 10, False), (31, 10, True), (32, 10, False)],
                                "request_id long, customer_id long, active boolean")
    got = [r.accepted for r in operations.admit_cards(t, req).orderBy("request_id").collect()]
    assert got == [True, True, False]


def test_block_delinquent_thresholds(spark):
    fees_rows = []
    fid = 0
    for card, n in ((1, 3), (2, 4), (3, 6)):
        for _ in range(n):
            fid += 1
            fees_rows.append(row("fees", fid, card_id=card, status="OVERDUE"))
    t = make_tables(spark, cards=[row("cards", c) for c in (1, 2, 3)], fees=fees_rows)
    assert sorted(r.card_id for r in cards.block_delinquent_cards(t, 3).collect()) == [2, 3]
    assert [r.card_id for r in cards.block_delinquent_cards(t, 5).collect()] == [3]


def test_next_references_padding(spark):
    t = make_tables(spark, payments=[
        row("payments", 1, reference="PAY998"), row("payments", 2, reference="PAY999"),
        row("payments", 3, reference="PAY-1234"), row("payments", 4, reference="pay5"),
        row("payments", 0, reference="PAY5000")])
    req = spark.createDataFrame([(1, "PAY"), (2, "PAY"), (3, "CSH")], "request_id long, prefix string")
    got = {r.request_id: r.reference for r in operations.next_payment_references(t, req).collect()}
    assert got == {1: "PAY1000", 2: "PAY1001", 3: "CSH001"}


def test_card_fee_summary_text(spark):
    t = make_tables(spark, cards=[row("cards", 1), row("cards", 2)], fees=[
        row("fees", 1, card_id=1, instalment_count=12, final_amount=D("2000.50")),
        row("fees", 2, card_id=1, instalment_count=2, final_amount=D("530.25"))])
    got = {r.card_id: r.summary for r in fees.card_fee_summary(t).collect()}
    assert got == {1: "Total cuotas: 14, Monto total: $2530.75", 2: None}


def test_quote_example_and_rejects(spark):
    t = make_tables(
        spark,
        card_types=[row("card_types", 1, discount_rate=D("0.020000"))],
        rate_bands=[row("rate_bands", 1, min_amount=D("0.00"), max_amount=D("1999999.99"),
                        rate=D("0.050000"))],
        cards=[row("cards", 1, card_type_id=1), row("cards", 2, card_type_id=9)],
        fees=[row("fees", 1, card_id=1, base_amount=D("100000.00")),
              row("fees", 2, card_id=2), row("fees", 3, card_id=1, base_amount=D("2000000.00"))])
    got = {r.fee_id: (r.quote, r.reject_reason) for r in fees.quote_fee(t).collect()}
    assert got == {1: (D("103000.00"), None), 2: (None, "unknown_card_type"), 3: (None, "no_band")}


def test_renewal_clamps_month_end(spark):
    t = make_tables(spark, cards=[row("cards", 1, expires_on=dt.date(2024, 2, 29))])
    r = cards.renew_cards(t, "2025-01-01").first()
    assert r.new_expires_on == dt.date(2027, 2, 28)


def test_outstanding_and_summary_not_multiplied(spark):
    # Fee 100, payments 60 and 60 -> 0.00; two fees of 100 and three pending of 10 -> 200 and 30.
    t = make_tables(
        spark, customers=[row("customers", 1), row("customers", 2)],
        cards=[row("cards", 1, customer_id=1)],
        fees=[row("fees", 1, card_id=1, final_amount=D("100.00")),
              row("fees", 2, card_id=1, final_amount=D("100.00"))],
        payments=[row("payments", i, card_id=1, amount=D("10.00"), status="PENDING")
                  for i in (1, 2, 3)])
    s = {r.customer_id: r for r in customers.financial_summary(t).collect()}
    assert (s[1].fee_total, s[1].fee_count, s[1].pending_total, s[1].pending_count) == \
        (D("200.00"), 2, D("30.00"), 3)
    assert (s[2].fee_total, s[2].pending_count, s[2].reject_reason) == (D("0.00"), 0, None)
    o = {r.customer_id: r for r in customers.outstanding_fees(t).collect()}
    assert o[1].outstanding == D("170.00") and o[2].reject_reason == "no_fees"
    t2 = make_tables(spark, customers=[row("customers", 1)], cards=[row("cards", 1)],
                     fees=[row("fees", 1, final_amount=D("100.00"))],
                     payments=[row("payments", i, amount=D("60.00")) for i in (1, 2)])
    assert customers.outstanding_fees(t2).first().outstanding == D("0.00")
    unknown = customers.financial_summary(t, customer_id=77).collect()
    assert [(r.customer_id, r.reject_reason) for r in unknown] == [(77, "unknown_customer")]


def test_settlement_needs_the_full_amount(spark):
    t = make_tables(
        spark, fees=[row("fees", 1, final_amount=D("100.00")), row("fees", 2, final_amount=D("100.00"))],
        payments=[row("payments", 1, fee_id=1, amount=D("1.00")),
                  row("payments", 2, fee_id=2, amount=D("60.00"), paid_at=dt.datetime(2024, 1, 2)),
                  row("payments", 3, fee_id=2, amount=D("40.00"), paid_at=dt.datetime(2024, 1, 1),
                      status="REJECTED")])
    got = sorted_rows(fees.settle_fees(t))
    assert got == [(2, 2, dt.datetime(2024, 1, 2), D("100.00"))]
    assert fees.settle_fees(t, completed_only=True).count() == 0


def test_account_feed_latest_change_wins(spark):
    ts = dt.datetime
    t = make_tables(
        spark, accounts=[row("accounts", 1, balance=D("5.00")), row("accounts", 2)],
        account_changes=[
            row("account_changes", 2, account_id=1, changed_at=ts(2024, 1, 2), balance=D("7.00"),
                status="BLOCKED"),
            row("account_changes", 1, account_id=1, changed_at=ts(2024, 1, 3), balance=None,
                status="CLOSED", closed_on=dt.date(2024, 1, 3)),
            row("account_changes", 1, account_id=1, changed_at=ts(2024, 1, 3), balance=None,
                status="CLOSED", closed_on=dt.date(2024, 1, 3)),
            row("account_changes", 3, account_id=9, changed_at=ts(2024, 1, 1))])
    snap = {r.account_id: r for r in accounts.account_snapshot_upsert(t).collect()}
    assert (snap[1].balance, snap[1].status, snap[1].closed_on) == (D("7.00"), "CLOSED", dt.date(2024, 1, 3))
    assert snap[2].status == "ACTIVE"
    assert [r.account_id for r in accounts.rejected_account_changes(t).collect()] == [9]
    cs = accounts.account_change_set(t).first()
    assert cs.changed == ["balance", "status", "closed_on"]
    audit = sorted((r.change_id, r.details) for r in accounts.audit_account_status(t).collect())
    assert [a[0] for a in audit] == [1, 2]
    rerun = accounts.account_snapshot_upsert(t.replace(accounts=accounts.account_snapshot_upsert(t)))
    assert sorted_rows(rerun) == sorted_rows(accounts.account_snapshot_upsert(t))


def test_sql_functions_and_key_changes(spark):
    from pyspark.errors import PySparkException

    from cardbank.operators.changes import enforce, remap_keys
    from cardbank.plans.listings import register_sql_functions

    register_sql_functions(spark)
    r = spark.sql("SELECT discounted(CAST(100.05 AS DECIMAL(18,2)), CAST(0.5 AS DECIMAL(8,6))) AS d, "
                  "fee_discount(CAST(10 AS DECIMAL(18,2)), CAST(7.5 AS DECIMAL(18,2))) AS f").first()
    assert (r.d, r.f) == (D("50.03"), D("2.50"))
    df = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id long, k long")
    m = spark.createDataFrame([(10, 11)], "old_key long, new_key long")
    assert sorted_rows(remap_keys(df, "k", m)) == sorted([(1, 11), (2, 20), (3, None)], key=str)
    ok = spark.createDataFrame([(1, None)], "id long, reject_reason string")
    assert enforce(ok).count() == 1
    bad = spark.createDataFrame([(1, "unknown_fee")], "id long, reject_reason string")
    try:
        enforce(bad).collect()
        raise AssertionError("a rejected row must fail the job")
    except PySparkException as e:
        assert "unknown_fee" in str(e)


def test_bills_follow_the_issue_of_their_fee(spark):
    """No bill is cut before its fee is issued, and a payment credits only bills that exist by then."""
    t = make_tables(
        spark, fees=[row("fees", 1, issued_on=dt.date(2024, 10, 15)), row("fees", 2, issued_on=dt.date(2024, 12, 1))],
        payments=[row("payments", 1, fee_id=1, amount=D("5.00"), paid_at=dt.datetime(2024, 11, 20)),
                  row("payments", 2, fee_id=1, amount=D("7.00"), paid_at=dt.datetime(2024, 9, 1))])
    found = {(r.fee_id, r.cutoff_on.month): (r.credited, r.status) for r in bills.credited_bills(t).collect()}
    assert found == {(1, 11): (D("5.00"), "PAID"), (1, 12): (D("0.00"), "PENDING"),
                     (2, 12): (D("0.00"), "PENDING")}


def test_hourly_totals_do_not_depend_on_the_session_zone(spark):
    """02:30 does not exist in New York on 10 March 2024, yet stays an hour of its own."""
    t = make_tables(spark, cards=[row("cards", 1)], card_movements=[
        row("card_movements", i, card_id=1, ts=dt.datetime(2024, 3, 10, hour, 30)) for i, hour in ((1, 2), (2, 3))])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r.window_start for r in movements.movement_hourly_totals(t).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 3)}


def test_fold_keeps_ids_beyond_the_range_of_floats(spark):
    first = (1 << 53) + 1
    t = make_tables(spark, cards=[row("cards", 1, balance=D("9.00"))], card_movements=[
        row("card_movements", first + i, card_id=1, ts=dt.datetime(2024, 1, 1), amount=D("1.00")) for i in range(6)])
    assert sorted(r.movement_id for r in movements.apply_card_movements(t).collect()) == [first + i for i in range(6)]
