"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.llm.placement import fraction, running_totals

SHARDS = 40


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 11,
                  source_column: str = "source") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the gapless place within it.

    Rows of each source are shuffled by a seeded hash of the row and get their
    relative rank in the source. Sorted by that rank, the sources interleave in
    proportion, and cutting the sequence evenly gives shards whose row counts
    differ by one at most and whose mixture matches the whole. Null is a source
    of its own, rows may repeat, and existing columns named ``shard`` or
    ``slot`` are replaced.
    """
    plain = docs.drop("shard", "slot")
    columns = [plain[c] for c in plain.columns]
    mixed = plain.select(
        F.struct("*").alias("own"), F.col(source_column).alias("source"),
        F.xxhash64(F.lit(seed), *columns).alias("hash"), F.xxhash64(F.lit(seed + 1), *columns).alias("tie")) \
        .withColumn("order", fraction(F.col("hash")))
    ranked = running_totals(mixed, "source", "order", ["tie"], {"rank": "1"}, {"rows": "1"}) \
        .withColumn("order", (F.col("rank") + 0.5) / F.col("rows"))
    placed = running_totals(ranked, None, "order", ["hash", "tie"], {"place": "1"}, {"all": "1"})
    shard = F.expr(f"cast(place * {shards} div all as int)")
    return placed.withColumn("shard", shard).select(
        "own.*", "shard", F.expr(f"place - (shard * all + {shards - 1}) div {shards}").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; ``size`` is its bytes plus 16 for a record header."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
