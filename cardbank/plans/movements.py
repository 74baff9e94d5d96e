"""Card movements: ingestion, guarded balances, withdrawal velocity, monitoring.

``card_movements`` is the largest table. Ingestion validates and
de-duplicates it once; every later job starts from those clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.operators.fold import guarded_balance_fold
from cardbank.operators.windows import epoch_micros, trailing_count
from cardbank.sources.tables import Tables, table_job

MOVEMENT_COLUMNS = ["movement_id", "card_id", "kind", "amount", "ts", "ingested_at",
                    "instalments", "channel", "merchant"]

# Quarantine rules, in the order they are reported (first failure wins).
QUARANTINE_RULES = ("amount_missing", "amount_not_positive", "unknown_card")


def _with_card_flag(t: Tables, movements: DataFrame) -> DataFrame:
    known = t.cards.select("card_id").withColumn("_known", F.lit(True))
    return movements.join(known, "card_id", "left")


def _first_failed_rule() -> F.Column:
    return F.when(F.col("amount").isNull(), F.lit(QUARANTINE_RULES[0])) \
        .when(F.col("amount") <= 0, F.lit(QUARANTINE_RULES[1])) \
        .when(F.col("_known").isNull(), F.lit(QUARANTINE_RULES[2]))


@table_job
def clean_movements(t: Tables, movements: DataFrame | None = None) -> DataFrame:
    """Valid, distinct movements: amount > 0 on a known card, one row per movement_id.

    Redelivered rows are exact copies, so any one of them stands for the
    movement. instalments defaults to 1; event_date is the date of ts.
    """
    m = t.card_movements if movements is None else movements
    valid = m.filter(F.col("amount") > 0).dropDuplicates(["movement_id"])
    return valid.join(t.cards.select("card_id"), "card_id", "left_semi").select(
        "movement_id", "card_id", "kind", "amount", "ts", "ingested_at",
        F.coalesce("instalments", F.lit(1)).cast("int").alias("instalments"),
        "channel", "merchant", F.to_date("ts").alias("event_date"))


@table_job
def quarantined_movements(t: Tables, movements: DataFrame | None = None) -> DataFrame:
    """Invalid movements, one per movement_id, with the first rule they fail."""
    m = t.card_movements if movements is None else movements
    flagged = _with_card_flag(t, m.dropDuplicates(["movement_id"]))
    return flagged.withColumn("rule", _first_failed_rule()).filter(F.col("rule").isNotNull()) \
        .select(*MOVEMENT_COLUMNS, "rule")


@table_job
def ingest_card_movements(t: Tables) -> DataFrame:
    """Clean movements as ingestion keeps them (see :func:`clean_movements`)."""
    return clean_movements(t)


INGEST_CARD_MOVEMENTS_SQL = """
SELECT DISTINCT m.movement_id, m.card_id, m.kind, m.amount, m.ts, m.ingested_at,
       CAST(COALESCE(m.instalments, 1) AS INTEGER) AS instalments, m.channel, m.merchant,
       CAST(m.ts AS DATE) AS event_date
FROM card_movements m
WHERE m.amount > 0 AND m.card_id IN (SELECT card_id FROM cards)
"""


@table_job
def apply_card_movements(t: Tables, clean: DataFrame | None = None) -> DataFrame:
    """Every valid movement applied in (ts, movement_id) order to its card's balance.

    Debits that exceed the running balance are rejected and leave it
    unchanged; arrival order does not matter.
    """
    # The fold itself drops repeated deliveries and unknown cards, so the raw
    # rows need only the amount check: validation shares the fold's shuffle.
    c = t.card_movements.filter(F.col("amount") > 0) if clean is None else clean
    return guarded_balance_fold(c.select("movement_id", "card_id", "kind", "amount", "ts"),
                                t.cards.select("card_id", "balance"))


APPLY_CARD_MOVEMENTS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT movement_id, card_id, kind, amount, ts FROM card_movements
  WHERE amount > 0 AND card_id IN (SELECT card_id FROM cards)),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY card_id ORDER BY ts, movement_id) AS rn FROM m),
f AS (
  SELECT o.card_id, o.rn, o.movement_id, o.kind, o.amount, o.ts,
         CASE WHEN o.kind IN ('PURCHASE', 'WITHDRAWAL') THEN c.balance >= o.amount ELSE TRUE END AS accepted,
         CASE WHEN o.kind IN ('PURCHASE', 'WITHDRAWAL')
              THEN CASE WHEN c.balance >= o.amount THEN c.balance - o.amount ELSE c.balance END
              ELSE c.balance + o.amount END AS bal
  FROM o JOIN cards c ON c.card_id = o.card_id WHERE o.rn = 1
  UNION ALL
  SELECT o.card_id, o.rn, o.movement_id, o.kind, o.amount, o.ts,
         CASE WHEN o.kind IN ('PURCHASE', 'WITHDRAWAL') THEN f.bal >= o.amount ELSE TRUE END,
         CASE WHEN o.kind IN ('PURCHASE', 'WITHDRAWAL')
              THEN CASE WHEN f.bal >= o.amount THEN f.bal - o.amount ELSE f.bal END
              ELSE f.bal + o.amount END
  FROM f JOIN o ON o.card_id = f.card_id AND o.rn = f.rn + 1)
SELECT movement_id, card_id, kind, amount, ts, accepted, CAST(bal AS DECIMAL(18,2)) AS balance_after FROM f
"""


@table_job
def card_balance_snapshot(t: Tables, applied: DataFrame | None = None) -> DataFrame:
    """Next card balances after all movements, with accepted and rejected counts."""
    a = apply_card_movements(t) if applied is None else applied
    per_card = a.groupBy("card_id").agg(
        F.max(F.struct("ts", "movement_id", "balance_after")).alias("last"),
        F.count_if(F.col("accepted")).cast("long").alias("accepted_count"),
        F.count_if(~F.col("accepted")).cast("long").alias("rejected_count"))
    return t.cards.select("card_id", F.col("balance").alias("opening_balance")) \
        .join(per_card, "card_id", "left").select(
            "card_id", "opening_balance",
            F.coalesce(F.col("last.balance_after"), F.col("opening_balance")).alias("balance"),
            F.coalesce("accepted_count", F.lit(0)).cast("long").alias("accepted_count"),
            F.coalesce("rejected_count", F.lit(0)).cast("long").alias("rejected_count"))


def rejected_movements(applied: DataFrame) -> DataFrame:
    """Movements the balance check refused, with their reason."""
    return applied.filter(~F.col("accepted")).withColumn(
        "reason", F.lit("insufficient_balance"))


@table_job
def rapid_withdrawal_blocks(t: Tables, n: int = 7, clean: DataFrame | None = None,
                            hours: int = 24) -> DataFrame:
    """Cards blocked at their first withdrawal with ``n`` or more in the trailing 24 hours.

    Withdrawals count whether or not the balance check accepted them. The
    trailing window includes ts - 24h and follows (ts, movement_id) order.
    """
    # A card's withdrawals only ever meet its own windows, so unknown cards
    # are dropped from the per-card result rather than from every movement,
    # and repeats are dropped inside the window's partitions: one shuffle.
    c = t.card_movements.filter(F.col("amount") > 0) if clean is None else clean
    w = c.filter(F.col("kind") == "WITHDRAWAL").select("card_id", "movement_id", "ts")
    counted = trailing_count(w, "card_id", "ts", "movement_id", hours * 3600,
                             drop_repeats=True)
    first = counted.filter(F.col("window_count") >= n).groupBy("card_id").agg(
        F.min(F.struct("ts", "movement_id", "window_count")).alias("b")) \
        .join(t.cards.select("card_id"), "card_id", "left_semi")
    return first.select("card_id", F.col("b.ts").alias("blocked_at"),
                        F.col("b.movement_id").alias("movement_id"),
                        F.col("b.window_count").alias("window_count"))


RAPID_WITHDRAWAL_BLOCKS_SQL = """
WITH w AS (SELECT DISTINCT movement_id, card_id, ts FROM card_movements
           WHERE kind = 'WITHDRAWAL' AND amount > 0 AND card_id IN (SELECT card_id FROM cards)),
c AS (SELECT a.card_id, a.movement_id, a.ts, COUNT(*) AS window_count
      FROM w a JOIN w b ON b.card_id = a.card_id
        AND (b.ts < a.ts OR (b.ts = a.ts AND b.movement_id <= a.movement_id))
        AND b.ts >= a.ts - INTERVAL 24 HOUR
      GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY card_id ORDER BY ts, movement_id) AS rn
      FROM c WHERE window_count >= 7)
SELECT card_id, ts AS blocked_at, movement_id, window_count FROM r WHERE rn = 1
"""


@table_job
def movement_amount_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of valid amounts per kind and channel.

    Greenwald-Khanna summaries (``percentile_approx``) merge across
    partitions; the rank error is at most 1/``accuracy`` of the group size
    (0.01% by default, far inside a 1% requirement). movement_count is exact.
    """
    c = clean_movements(t)
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = c.groupBy("kind", "channel").agg(F.count(F.lit(1)).cast("long").alias("movement_count"),
                                           q.alias("q"))
    return out.select("kind", "channel", "movement_count",
                      *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(("p25", "p50", "p75", "p99"))])


@table_job
def movement_hourly_totals(t: Tables, clean: DataFrame | None = None) -> DataFrame:
    """Per card, hour of event time and kind: count and total of valid movements."""
    if clean is None:
        # Repeats are removed by id; unknown cards are dropped from the
        # per-card totals, which are far fewer rows than the movements.
        c = t.card_movements.filter(F.col("amount") > 0).dropDuplicates(["movement_id"])
        known = t.cards.select("card_id")
    else:
        c, known = clean, None
    # Whole hours since 1970, as truncating would go through the session time zone.
    hours = F.floor(epoch_micros("ts") / F.lit(3_600_000_000)).cast("int")
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(hours=hours)
    out = c.groupBy("card_id", start.alias("window_start"), "kind").agg(
        F.count(F.lit(1)).cast("long").alias("movement_count"),
        F.sum("amount").cast("decimal(18,2)").alias("total_amount"))
    return out if known is None else out.join(known, "card_id", "left_semi")


MOVEMENT_HOURLY_TOTALS_SQL = """
WITH m AS (SELECT DISTINCT * FROM card_movements WHERE amount > 0 AND card_id IN (SELECT card_id FROM cards))
SELECT card_id, date_trunc('hour', ts) AS window_start, kind, COUNT(*) AS movement_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM m GROUP BY 1, 2, 3
"""


CARD_BALANCE_SNAPSHOT_SQL = f"""
WITH a AS ({APPLY_CARD_MOVEMENTS_SQL}),
l AS (SELECT card_id, arg_max(balance_after, (ts, movement_id)) AS last_balance,
             COUNT(*) FILTER (WHERE accepted) AS acc, COUNT(*) FILTER (WHERE NOT accepted) AS rej
      FROM a GROUP BY card_id)
SELECT c.card_id, c.balance AS opening_balance, COALESCE(l.last_balance, c.balance) AS balance,
       COALESCE(l.acc, 0) AS accepted_count, COALESCE(l.rej, 0) AS rejected_count
FROM cards c LEFT JOIN l ON l.card_id = c.card_id
"""
