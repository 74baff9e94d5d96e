"""Transfers: de-duplication by business reference and bank-statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date
from cardbank.sources.tables import Tables, table_job

TRANSFER_COLUMNS = ["reference", "transfer_id", "source_account_id", "dest_account_id", "amount",
                    "currency", "ts", "ingested_at"]


def first_deliveries(transfers: DataFrame) -> DataFrame:
    """One row per reference: the delivery with the smallest (ingested_at, transfer_id).

    A min over a struct is a plain aggregate with a map-side combine, so a
    reference delivered many times never gathers its copies in one list.
    """
    first = transfers.groupBy("reference").agg(F.min(F.struct(
        "ingested_at", "transfer_id", "source_account_id", "dest_account_id", "amount",
        "currency", "ts")).alias("f"))
    return first.select("reference", *[F.col(f"f.{c}").alias(c) for c in TRANSFER_COLUMNS[1:]])


@table_job
def ingest_transfers(t: Tables) -> DataFrame:
    """Transfers with redelivered references removed (first delivery kept)."""
    return first_deliveries(t.transfers)


INGEST_TRANSFERS_SQL = """
SELECT reference, transfer_id, source_account_id, dest_account_id, amount, currency, ts, ingested_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY reference ORDER BY ingested_at, transfer_id) AS rn
      FROM transfers) WHERE rn = 1
"""


@table_job
def statement_lines(t: Tables, transfers: DataFrame | None = None) -> DataFrame:
    """One statement line per transfer for its source account, with the current balance."""
    tr = ingest_transfers(t) if transfers is None else transfers
    return tr.select("reference", F.col("source_account_id").alias("account_id"), "ts", "amount") \
        .join(t.accounts.select("account_id", "balance"), "account_id") \
        .select("reference", "account_id", "ts", "amount", "balance")


STATEMENT_LINES_SQL = """
WITH d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY reference ORDER BY ingested_at, transfer_id) AS rn
                          FROM transfers) WHERE rn = 1)
SELECT d.reference, d.source_account_id AS account_id, d.ts, d.amount, a.balance
FROM d JOIN accounts a ON a.account_id = d.source_account_id
"""


@table_job
def recent_transfer_count(t: Tables, as_of: str = "2025-01-01") -> DataFrame:
    """Per account, transfers in or out since ``as_of`` - 1 month; a self-transfer counts once."""
    since = F.to_timestamp_ntz(F.date_format(F.add_months(F.lit(as_date(as_of)), -1),
                                             "yyyy-MM-dd"))
    # A redelivery keeps the time of its transfer, so older ones need not be compared.
    tr = ingest_transfers(t.replace(transfers=t.transfers.filter(F.col("ts") >= since)))
    sides = tr.select(F.explode(F.array_distinct(
        F.array("source_account_id", "dest_account_id"))).alias("account_id")) \
        .filter(F.col("account_id").isNotNull())
    counts = sides.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    return t.accounts.select("account_id").join(counts, "account_id", "left").select(
        "account_id", F.coalesce("n", F.lit(0)).cast("long").alias("transfer_count"))


RECENT_TRANSFER_COUNT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY reference ORDER BY ingested_at, transfer_id) AS rn
                          FROM transfers) WHERE rn = 1 AND ts >= TIMESTAMP '2024-12-01 00:00:00')
SELECT a.account_id, COUNT(d.reference) AS transfer_count
FROM accounts a LEFT JOIN d ON a.account_id = d.source_account_id OR a.account_id = d.dest_account_id
GROUP BY a.account_id
"""
