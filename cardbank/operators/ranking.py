"""Ranking operators that never pull a whole table into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardbank.operators.joins import sized_broadcast
from cardbank.session import ensure_checkpoint_dir


def rank_desc(df: DataFrame, value: str, name: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a larger ``value`` (SQL RANK).

    A plain ``rank().over(Window.orderBy(...))`` moves every row into one
    partition. The rank depends on the value alone, so the distinct values
    are counted first (a partial aggregate, which also absorbs a value that
    a third of all rows share) and ranked: they are range-partitioned in
    descending order and checkpointed, each partition ranks its own values,
    and the row counts of all earlier partitions (one small row per
    partition, a bounded broadcast) are added as an offset. The rank is then
    joined back to the rows on the value (NULL-safe); few distinct values are
    broadcast, so a value that many rows share does not gather them. The rows
    are checkpointed first, as they are read twice.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.checkpoint()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    # Written once to the shared checkpoint folder, so the partition ids the
    # offsets are computed from are exactly those the values carry.
    parted = counts.repartitionByRange(n, F.col(value).desc()) \
        .withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(F.col(value).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_above", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
    per_part = parted.groupBy("_pid").agg(F.sum("_rows").alias("_n"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    ranks = local.join(sized_broadcast(offsets), "_pid").select(
        F.col(value).alias("_value"),
        (F.col("_offset") + F.col("_above") + 1).cast("long").alias(name))
    ranks = sized_broadcast(ranks)
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"])).drop("_value")


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition, so only k rows ever meet in one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
