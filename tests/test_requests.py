"""Request batches write rows that fit their tables; reruns add nothing. All rows are made up."""

from __future__ import annotations

from decimal import Decimal as D

from builders import make_tables, row

from cardbank.plans import histories, operations, requests
from cardbank.sources.tables import SCHEMAS

MONEY = "request_id long, fee_id long, amount decimal(18,2)"


def _tables(spark):
    return make_tables(
        spark, customers=[row("customers", 7, document_id="A7")],
        accounts=[row("accounts", 3, customer_id=7, account_number="0000000041", account_type="CHECKING")],
        cards=[row("cards", 5, customer_id=7, account_id=3, card_number="9900000000000001")],
        fees=[row("fees", 9, card_id=5), row("fees", 10, card_id=5, status="PAID")],
        payments=[row("payments", 20, fee_id=10, card_id=5)])


def _requests(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)
    return {
        "onboard_customers": frame([(1, "B1", "Ana"), (2, "A7", "Ben")], "request_id long, document_id string, full_name string"),
        "admit_accounts": frame([(1, 7, "SAVINGS"), (2, 7, "CHECKING")], "request_id long, customer_id long, account_type string"),
        "admit_cards": frame([(1, 7, True), (2, 7, False)], "request_id long, customer_id long, active boolean"),
        "issue_fees_by_tier": frame([(5, D("80.00"))], "card_id long, amount decimal(18,2)"),
        "apply_fixed_discounts": frame([(1, 9, D("30.00")), (2, 9, D("0.00"))], MONEY),
        "process_payments": frame([(1, 9, D("1.00"), "CARD"), (2, 99, D("1.00"), "CARD")], MONEY + ", method string"),
        "record_cash_payments": frame([(1, 3, D("5.00")), (2, 4, D("5.00"))], "request_id long, account_id long, amount decimal(18,2)"),
    }


def test_batch_writes_next_tables_once(spark, tmp_path):
    t, batch, folder = _tables(spark), _requests(spark), str(tmp_path / "batch")
    first = sorted(map(tuple, requests.carry_out_requests(t, batch, folder=folder).collect()))
    assert first == [("accounts", 1, 1, 0, 2), ("cards", 1, 3, 0, 4), ("customers", 1, 1, 0, 2),
                     ("fees", 2, 1, 1, 3), ("payments", 1, 2, 0, 3)]
    after = requests.batch_tables(spark, folder)
    assert sorted(map(tuple, requests.carry_out_requests(t, batch, folder=folder).collect())) == first
    for table, _, _, _, rows in first:
        written = after.get(table).collect()
        key = SCHEMAS[table].fieldNames()[0]
        assert len({r[key] for r in written}) == len(written) == rows

    fees = {r.fee_id: r for r in after.fees.collect()}
    assert (fees[9].final_amount, fees[9].status) == (D("70.00"), "PAID")
    assert (fees[10].final_amount, fees[10].status) == (D("100.00"), "PAID")
    assert (fees[11].card_id, fees[11].base_amount, fees[11].status) == (5, D("80.00"), "PENDING")
    new = [r for r in after.payments.collect() if r.payment_id > 20]
    assert {(r.fee_id, r.card_id, r.account_id, r.method) for r in new} == {(None, 5, 3, "CASH"), (9, 5, 3, "CARD")}
    assert len({r.reference for r in new}) == 2 and all(r.status_changes[-1].new_status == "COMPLETED" for r in new)
    assert {r.card_number for r in after.cards.collect()} == {f"990000000000000{i}" for i in range(1, 5)}
    assert {r.account_number for r in after.accounts.collect()} == {"0000000041", "0000000042"}


def test_one_operation_alone_touches_only_its_table(spark, tmp_path):
    batch = {"admit_accounts": _requests(spark)["admit_accounts"]}
    out = requests.carry_out_requests(_tables(spark), batch, folder=str(tmp_path / "one")).collect()
    assert [tuple(r) for r in out] == [("accounts", 1, 1, 0, 2)]


def test_discount_receipts(spark):
    t = make_tables(spark, fees=[
        row("fees", 1, card_id=1, final_amount=D("100000.00")), row("fees", 2, card_id=2, final_amount=D("0.00")),
        row("fees", 3, card_id=3, final_amount=D("800.00"))])
    asked = spark.createDataFrame([(1, 1, D("12345.50")), (2, 2, D("5.00")), (3, 3, D("800.00"))], MONEY)
    got = {r.fee_id: tuple(r)[2:] for r in operations.discount_receipts(t, asked).collect()}
    assert got == {1: ("$12,346", "12.35%", "Descuento aplicado exitosamente"),
                   2: ("$0", None, "Cuota completamente exonerada"),
                   3: ("$800", "100.00%", "Cuota completamente exonerada")}


def test_card_status_audit_adds_nothing_on_rerun(spark, tmp_path):
    t = make_tables(spark, cards=[row("cards", 1, balance=D("-1.00")), row("cards", 2, status="BLOCKED")])
    log = str(tmp_path / "log")
    first = sorted(map(tuple, histories.audit_card_status(t, log=log).collect()))
    assert [(r[0], r[1]) for r in first] == [(1, "block_negative_cards"), (1, "deactivate_dormant_cards")]
    assert sorted(map(tuple, histories.audit_card_status(t, log=log).collect())) == first
    assert spark.read.parquet(log).count() == 2
