"""Exact duplicates with frequent texts split off: DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardbank.session import ensure_checkpoint_dir

#: Frequent digests reported, and counters kept to find them. A digest that makes up more than
#: about one row in ``COUNTERS`` is always found, and only ``FREQUENT`` rows are ever broadcast.
FREQUENT = 1000
COUNTERS = 8192


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Every row as ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Rows with identical texts form a group; null counts as the empty text. The
    row with the largest id stays (a null id is the smallest), and exactly one
    row of a group stays even where ids repeat.

    A Misra-Gries summary finds frequent digests. Their exact sizes and winners
    are counted with partial aggregation and broadcast, which settles their rows
    where they lie. All other groups are small and meet in an ordinary shuffle.
    The texts are read once: digests are checkpointed, with a number for each row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("text_sha256")) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    best = F.struct("doc_id", "row")
    frequent = rows.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top")) \
        .select(F.explode("top.item").alias("text_sha256"))
    winners = rows.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256") \
        .agg(F.max(best).alias("winner"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    settled = rows.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", "row", F.max(best).over(same).alias("winner"),
        F.count(F.lit(1)).over(same).alias("group_size"))
    return settled.select(*others.columns).unionByName(others).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document with an identical text."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
