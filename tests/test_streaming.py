"""Streaming jobs equal their batch forms over several files and a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import time
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from builders import make_tables, row, sorted_rows

from cardbank.plans import accounts, fees, movements, transfers
from cardbank.sources.tables import SCHEMAS
from cardbank.streaming import accounts as account_streams
from cardbank.streaming import fees as fee_streams
from cardbank.streaming import movements as movement_streams
from cardbank.streaming import transfers as transfer_streams

STATIC = ("cards", "accounts", "fees")


def split_table(src: str, dst: str, table: str, parts: int, first: int) -> list[str]:
    """Copy ``table`` as ``parts`` files in arrival (row) order; place the first ``first``.

    Returns the remaining file paths, written to a side folder, to be moved in
    later to simulate arrivals after a restart.
    """
    data = pq.read_table(f"{src}/{table}.parquet")
    n = data.num_rows
    later = []
    side = f"{dst}/_later"
    os.makedirs(side, exist_ok=True)
    for i in range(parts):
        chunk = data.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = f"{table}-{i:03d}.parquet"
        path = f"{dst}/{name}" if i < first else f"{side}/{name}"
        pq.write_table(chunk, path)
        os.utime(path, (time.time() + i, time.time() + i))
        if i >= first:
            later.append(path)
    return later


@pytest.fixture()
def folder(tmp_path, sf0001):
    d = tmp_path / "data"
    d.mkdir()
    for t in STATIC:
        shutil.copy(f"{sf0001}/{t}.parquet", d / f"{t}.parquet")
    return str(d)


def _run_twice(spark, folder, sf0001, table, job, tmp_path):
    later = split_table(sf0001, folder, table, parts=6, first=3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    job(spark, folder, out_dir=out, checkpoint=ck, max_files_per_trigger=1)
    for i, p in enumerate(later):
        dst = os.path.join(folder, os.path.basename(p))
        shutil.move(p, dst)
        os.utime(dst, (time.time() + 10 + i, time.time() + 10 + i))
    return job(spark, folder, out_dir=out, checkpoint=ck, max_files_per_trigger=1)


def test_account_feed_stream(spark, folder, sf0001, tmp_path):
    got = _run_twice(spark, folder, sf0001, "account_changes", account_streams.stream_account_feed, tmp_path)
    assert sorted_rows(got) == sorted_rows(accounts.account_snapshot_upsert(spark, sf0001))


def test_account_feed_in_any_order(spark, tmp_path):
    """Late, repeated and unknown changes, dealt over files at random, with a stop between them."""
    rng = random.Random(11)
    day = dt.datetime(2024, 1, 1)
    changes = [row("account_changes", i, account_id=rng.randrange(1, 8), changed_at=day + dt.timedelta(rng.randrange(9)),
                   balance=rng.choice([None, D(i)]), status=rng.choice(["ACTIVE", "BLOCKED", "CLOSED"]),
                   closed_on=rng.choice([None, day.date()])) for i in range(60)]
    t = make_tables(spark, accounts=[row("accounts", i, balance=D("5.00")) for i in range(1, 7)],
                    account_changes=changes)
    t.accounts.write.parquet(f"{tmp_path}/accounts.parquet")
    arriving = changes + changes[::4]
    rng.shuffle(arriving)
    for part in (arriving[:20], arriving[20:35], arriving[35:]):
        spark.createDataFrame(part, SCHEMAS["account_changes"]).repartition(2) \
            .write.mode("append").parquet(f"{tmp_path}/account_changes.parquet")
        for _ in range(2):  # a second call finds nothing new
            got = account_streams.stream_account_feed(
                spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    assert sorted_rows(got) == sorted_rows(accounts.account_snapshot_upsert(t))
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert sorted(r.change_id for r in rejected.collect()) == [c[0] for c in changes if c[1] == 7]


def test_card_balances_stream(spark, folder, sf0001, tmp_path):
    got = _run_twice(spark, folder, sf0001, "card_movements",
                     movement_streams.stream_card_balances, tmp_path)
    assert sorted_rows(got) == sorted_rows(movements.apply_card_movements(spark, sf0001))


def test_hourly_totals_stream(spark, folder, sf0001, tmp_path):
    got = _run_twice(spark, folder, sf0001, "card_movements",
                     movement_streams.stream_movement_hourly_totals, tmp_path)
    assert sorted_rows(got) == sorted_rows(movements.movement_hourly_totals(spark, sf0001))


def test_statement_feed_stream(spark, folder, sf0001, tmp_path):
    got = _run_twice(spark, folder, sf0001, "transfers",
                     transfer_streams.stream_statement_feed, tmp_path)
    assert sorted_rows(got) == sorted_rows(transfers.statement_lines(spark, sf0001))


def test_fee_settlement_stream(spark, folder, sf0001, tmp_path):
    got = _run_twice(spark, folder, sf0001, "payments",
                     fee_streams.stream_fee_settlement, tmp_path)
    assert sorted_rows(got) == sorted_rows(fees.settle_fees(spark, sf0001))


def test_ingest_stream(spark, folder, sf0001, tmp_path):
    got = _run_twice(spark, folder, sf0001, "card_movements",
                     movement_streams.stream_ingest_card_movements, tmp_path)
    assert sorted_rows(got) == sorted_rows(movements.ingest_card_movements(spark, sf0001))


@pytest.mark.parametrize("job, table, stored", [
    (movement_streams.stream_ingest_card_movements, "card_movements", ("clean", "quarantine")),
    (transfer_streams.stream_ingest_transfers, "transfers", ("",))])
def test_a_batch_stores_one_file_per_date(spark, sf0001, tmp_path, job, table, stored):
    small = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(small)
    spark.conf.set(small, "false")
    try:
        job(spark, sf0001, out_dir=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    finally:
        spark.conf.set(small, before)
    for name in stored:
        files = list((tmp_path / "out" / name).rglob("*.parquet"))
        assert files and len(files) == len({f.parent for f in files})


@pytest.mark.parametrize("job, batch, table", [
    (movement_streams.stream_ingest_card_movements, movements.ingest_card_movements, "card_movements"),
    (movement_streams.stream_card_balances, movements.apply_card_movements, "card_movements"),
    (transfer_streams.stream_ingest_transfers, transfers.ingest_transfers, "transfers"),
    (fee_streams.stream_fee_settlement, fees.settle_fees, "payments")])
def test_tables_stored_as_folders(spark, folder, sf0001, tmp_path, job, batch, table):
    os.makedirs(f"{folder}/{table}.parquet")
    split_table(sf0001, f"{folder}/{table}.parquet", table, parts=3, first=3)
    os.rmdir(f"{folder}/{table}.parquet/_later")
    assert sorted_rows(job(spark, folder, max_files_per_trigger=2)) == sorted_rows(batch(spark, sf0001))


def test_late_and_redelivered_rows(spark, tmp_path):
    """A movement two months late is kept, and a transfer delivered again after weeks comes out once."""
    made = {t: str(tmp_path / f"{t}.parquet") for t in ("cards", "card_movements", "transfers")}

    def day(n):
        return dt.datetime(2024, 6, 1) + dt.timedelta(days=n)

    def store(table, *rows):
        spark.createDataFrame(list(rows), SCHEMAS[table]).coalesce(1).write.mode("append").parquet(made[table])
    store("cards", row("cards", 1))
    for n, (movement, transfer) in enumerate([((1, 0), (1, "A", 0)), ((2, 90), (2, "B", 90)),
                                              ((3, 30), (3, "A", 0)), ((1, 0), (4, "C", 20))]):
        at = dict(ingested_at=day(100 + n))
        store("card_movements", row("card_movements", movement[0], card_id=1, ts=day(movement[1]), **at))
        store("transfers", row("transfers", transfer[0], reference=transfer[1], ts=day(transfer[2]), **at))
        time.sleep(0.02)
    kept = movement_streams.stream_ingest_card_movements(spark, str(tmp_path), max_files_per_trigger=1)
    assert sorted(r.movement_id for r in kept.collect()) == [1, 2, 3]
    kept = transfer_streams.stream_ingest_transfers(spark, str(tmp_path), max_files_per_trigger=1)
    assert sorted(r.reference for r in kept.collect()) == ["A", "B", "C"]


def test_compacted_view_equals_latest_versions(spark, folder, sf0001, tmp_path):
    from cardbank.streaming.common import compact_versions, read_versions

    got = _run_twice(spark, folder, sf0001, "payments", fee_streams.stream_fee_settlement, tmp_path)
    schema = fee_streams.SETTLEMENT_SCHEMA
    compacted = compact_versions(spark, str(tmp_path / "out/settled"), ["fee_id"], schema,
                                 str(tmp_path / "compacted"))
    current = read_versions(spark, str(tmp_path / "out/settled"), ["fee_id"], schema)
    assert sorted_rows(compacted) == sorted_rows(current)
    assert sorted_rows(compacted.filter("payment_id IS NOT NULL")) == sorted_rows(got)
