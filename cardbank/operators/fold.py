"""Ordered per-key fold for rules where a rejected row changes later outcomes.

A guarded balance (debits accepted only when the running balance covers
them) cannot be written as a running sum: a rejected debit leaves the
balance unchanged and so changes which later debits pass.

The work is split so that a card with a huge history is not one task's
serial work (see :func:`guarded_balance_fold`): days on which every debit
provably passes are settled in parallel as running sums, and only the other
days go through a serial pass per card. That pass runs over Arrow batches of
a card-partitioned, sorted stream and carries each card's balance from batch
to batch, so no card's rows are ever held in memory at once. Within a run of
movements it is vectorised: it assumes every debit passes, takes the running
sum with numpy and finds the first debit the balance does not cover; rows
before it are settled at once, the rejected debit is skipped and the scan
resumes after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.operators.windows import epoch_micros
from cardbank.session import ensure_checkpoint_dir

DEBIT_KINDS = ("PURCHASE", "WITHDRAWAL")

_OUT_SCHEMA = ("movement_id long, card_id long, kind string, amount_cents long, ts timestamp_ntz, "
               "row_type int, segment long, accepted boolean, balance_cents long")


def fold_run(balance: int, signed: np.ndarray, debit: np.ndarray,
             amount: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Fold one card's consecutive movements from ``balance``.

    ``signed`` is +amount for credits and -amount for debits. Returns the
    closing balance, the accepted flags and the balance after each row.

    Stretches without a rejection are settled with one vectorised running
    sum, in blocks that double while no debit is refused. After a refusal a
    short stretch is folded row by row, since refusals tend to cluster when
    a card runs low; the block size then starts small again.
    """
    n = len(signed)
    accepted = np.ones(n, dtype=bool)
    after = np.empty(n, dtype=np.int64)
    s_list, d_list, a_list = signed.tolist(), debit.tolist(), amount.tolist()
    i, step = 0, 64
    while i < n:
        j = min(n, i + step)
        run = balance + np.cumsum(signed[i:j])
        before = run - signed[i:j]
        short = debit[i:j] & (before < amount[i:j])
        if not short.any():
            after[i:j] = run
            balance = int(run[-1])
            i, step = j, min(step * 2, 1 << 16)
            continue
        k = int(np.argmax(short))
        after[i:i + k] = run[:k]
        balance = int(before[k])
        i += k
        stop = min(n, i + 32)
        while i < stop:
            if d_list[i]:
                if balance >= a_list[i]:
                    balance -= a_list[i]
                else:
                    accepted[i] = False
            else:
                balance += s_list[i]
            after[i] = balance
            i += 1
        step = max(16, step // 4)
    return balance, accepted, after


ROW_OPEN, ROW_CLEAN, ROW_MOVE = 0, 1, 2


def _fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by card: an opening row, then per day either one clean-day
    summary (carried over in O(1)) or the day's movements (folded exactly)."""
    card, balance, opened, last_id = None, 0, False, None
    for pdf in batches:
        if pdf.empty:
            continue
        cards = pdf["card_id"].to_numpy()
        rtype = pdf["row_type"].to_numpy().astype(np.int8)
        ids = pdf["movement_id"].to_numpy()
        cents_ = pdf["amount_cents"].to_numpy().astype(np.int64)
        debit = pdf["is_debit"].to_numpy().astype(bool)
        keep = np.zeros(len(pdf), dtype=bool)
        accepted = np.zeros(len(pdf), dtype=bool)
        after = np.zeros(len(pdf), dtype=np.int64)
        # Runs of rows with the same card and row type inside this batch.
        change = (cards[1:] != cards[:-1]) | (rtype[1:] != rtype[:-1])
        starts = np.concatenate(([0], np.nonzero(change)[0] + 1, [len(pdf)]))
        for s, e in zip(starts[:-1], starts[1:]):
            c = cards[s]
            if c != card:
                card, opened, last_id = c, False, None
            kind = rtype[s]
            if kind == ROW_OPEN:
                balance, opened = int(cents_[s]), True
                continue
            if not opened:
                continue
            if kind == ROW_CLEAN:
                # Every debit of a clean day passes: emit its opening balance
                # and carry the day's net change.
                for i in range(s, e):
                    keep[i], after[i] = True, balance
                    balance += int(cents_[i])
                continue
            seg_ids = ids[s:e]
            first = np.ones(e - s, dtype=bool)
            first[1:] = seg_ids[1:] != seg_ids[:-1]
            if last_id is not None:
                first[0] = seg_ids[0] != last_id
            last_id = seg_ids[-1]
            rows = np.nonzero(first)[0] + s
            signed = np.where(debit[rows], -cents_[rows], cents_[rows])
            balance, acc, aft = fold_run(balance, signed, debit[rows], cents_[rows])
            keep[rows], accepted[rows], after[rows] = True, acc, aft
        out = pdf.loc[keep, ["movement_id", "card_id", "kind", "amount_cents", "ts", "row_type",
                             "segment"]].copy()
        out["accepted"] = accepted[keep]
        out["balance_cents"] = after[keep]
        yield out


def cents(c: str):
    """DECIMAL(18,2) money as exact integer cents."""
    return (F.col(c) * 100).cast("long")


def _money(c: str):
    return (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def _open_rows(opening: DataFrame) -> DataFrame:
    return opening.select(
        "card_id", F.lit(ROW_OPEN).alias("row_type"), F.lit(None).cast("long").alias("segment"),
        # Never null: pandas would turn a column with nulls into floats, which merge large ids.
        F.lit(-1).cast("long").alias("movement_id"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("ts"), cents("balance").alias("amount_cents"),
        F.lit(False).alias("is_debit"))


def _serial_fold(rows: DataFrame, n: int) -> DataFrame:
    """Per card, in one sorted pass: opening row, then days or movements in order."""
    stream = rows.repartition(n, "card_id").sortWithinPartitions(
        "card_id", F.col("row_type") != ROW_OPEN, "segment", "ts", "movement_id")
    return stream.mapInPandas(_fold_batches, _OUT_SCHEMA)


def _result(df: DataFrame) -> DataFrame:
    return df.select("movement_id", "card_id", "kind", _money("amount_cents").alias("amount"), "ts",
                     "accepted", _money("balance_cents").alias("balance_after"))


def guarded_balance_fold(movements: DataFrame, opening: DataFrame,
                         partitions: int | None = None, split_clean_days: bool = False,
                         segment_seconds: int = 24 * 3600) -> DataFrame:
    """Apply movements in (ts, movement_id) order per card to its opening balance.

    ``movements``: movement_id, card_id, kind, amount (DECIMAL(18,2), > 0), ts;
    exact repeats of a movement count once, and movements of cards missing
    from ``opening`` (card_id, balance) are left out. Debits (PURCHASE,
    WITHDRAWAL) are accepted when the running balance covers them; credits
    always are. Returns one row per movement with ``accepted`` and
    ``balance_after``. Amounts travel as integer cents, so the fold is exact.

    By default this is one shuffle: movements and opening rows are
    hash-partitioned by card and sorted, repeats sit next to each other and
    cards without an opening row are skipped, so validation and
    de-duplication cost nothing extra. A card's movements are one task's
    serial (streamed, vectorised) work.

    With ``split_clean_days`` the serial work shrinks to the days that may
    reject a debit; see :func:`_split_fold`. That pays off when most days of
    the busiest cards never reject (well-funded cards) and costs several
    extra shuffles otherwise.
    """
    n = partitions or int(movements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if split_clean_days:
        return _split_fold(movements, opening, n, segment_seconds)
    rows = movements.select(
        "card_id", F.lit(ROW_MOVE).alias("row_type"), F.lit(None).cast("long").alias("segment"),
        "movement_id", "kind", "ts", cents("amount").alias("amount_cents"),
        F.col("kind").isin(*DEBIT_KINDS).alias("is_debit"))
    folded = _serial_fold(_open_rows(opening).unionByName(rows), n)
    return _result(folded)


def _split_fold(movements: DataFrame, opening: DataFrame, n: int,
                segment_seconds: int) -> DataFrame:
    """The guarded-balance fold with provably clean days settled in parallel.

    ``movements``: movement_id, card_id, kind, amount (DECIMAL(18,2), > 0), ts;
    exact repeats of a movement count once, and movements of cards missing
    from ``opening`` (card_id, balance) are left out. Debits (PURCHASE,
    WITHDRAWAL) are accepted when the running balance covers them; credits
    always are. Returns one row per movement with ``accepted`` and
    ``balance_after``. Amounts travel as integer cents, so the fold is exact.

    The fold is split so that a card with a huge history is not one task's
    serial work. A rejected debit leaves the balance higher than if it had
    passed, so the all-accepted running balance is a lower bound on the true
    one. Per (card, day) -- in parallel -- the day's net change and the
    smallest opening balance that lets every debit pass are computed. A day
    whose lower-bound opening already covers that need is clean: all its
    debits pass and its outcomes are a running sum, computed in parallel once
    the day's true opening balance is known. Only the other days' movements
    go through the serial fold, which carries clean days in one step.
    """
    ensure_checkpoint_dir(movements.sparkSession)
    seg_us = segment_seconds * 1_000_000
    mv = movements.select(
        "card_id", "movement_id", "kind", "ts", cents("amount").alias("amount_cents"),
        F.col("kind").isin(*DEBIT_KINDS).alias("is_debit")) \
        .withColumn("signed", F.when(F.col("is_debit"), -F.col("amount_cents"))
                    .otherwise(F.col("amount_cents"))) \
        .withColumn("segment", F.floor(epoch_micros("ts") / F.lit(seg_us)).cast("long")) \
        .repartition(n, "card_id", "segment")
    # Exact repeats share card, ts and id, hence the partition: drop them here.
    copies = Window.partitionBy("card_id", "segment", "movement_id").orderBy(F.lit(1))
    mv = mv.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    in_day = Window.partitionBy("card_id", "segment").orderBy("ts", "movement_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mv = mv.withColumn("net_to", F.sum("signed").over(in_day))
    days = mv.groupBy("card_id", "segment").agg(
        F.sum("signed").alias("net"),
        F.max(F.when(F.col("is_debit"), F.col("amount_cents") - (F.col("net_to") - F.col("signed"))))
        .alias("need"))
    open_c = opening.select("card_id", cents("balance").alias("open_cents"))
    earlier = Window.partitionBy("card_id").orderBy("segment") \
        .rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(open_c, "card_id").withColumn(
        "low", F.col("open_cents") + F.coalesce(F.sum("net").over(earlier), F.lit(0))) \
        .withColumn("dirty", F.col("need").isNotNull() & (F.col("low") < F.col("need")))
    dirty_rows = mv.join(days.filter("dirty").select("card_id", "segment"),
                         ["card_id", "segment"], "left_semi")
    blank = {"kind": "string", "ts": "timestamp_ntz"}
    clean_rows = days.filter(~F.col("dirty")).select(
        "card_id", F.lit(ROW_CLEAN).alias("row_type"), "segment",
        F.lit(-1).cast("long").alias("movement_id"), *[F.lit(None).cast(t).alias(c) for c, t in blank.items()],
        F.col("net").alias("amount_cents"), F.lit(False).alias("is_debit"))
    move_rows = dirty_rows.select("card_id", F.lit(ROW_MOVE).alias("row_type"), "segment",
                                  "movement_id", "kind", "ts", "amount_cents", "is_debit")
    folded = _serial_fold(_open_rows(opening).unionByName(clean_rows).unionByName(move_rows), n) \
        .checkpoint()
    exact = folded.filter(F.col("row_type") == ROW_MOVE)
    day_open = folded.filter(F.col("row_type") == ROW_CLEAN).select(
        "card_id", "segment", F.col("balance_cents").alias("day_open"))
    clean = mv.join(day_open, ["card_id", "segment"]).select(
        "movement_id", "card_id", "kind", "amount_cents", "ts", F.lit(True).alias("accepted"),
        (F.col("day_open") + F.col("net_to")).alias("balance_cents"))
    return _result(exact.select(*clean.columns).unionByName(clean))
