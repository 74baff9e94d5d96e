"""Join helpers: size-checked broadcast, NOT IN and range (band) lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows we are willing to ship to every executor.
BROADCAST_ROW_LIMIT = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` holds at most ``limit`` rows, reading no more than limit+1."""
    return df.limit(limit + 1).count() <= limit


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    Lookups (card types, discounts, rate bands) never grow, but the hint is
    still guarded: if one did grow past ``limit`` rows the join falls back to
    the shuffle join Catalyst and adaptive execution pick.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def not_in(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """The rows that ``column NOT IN (listed)`` keeps in SQL, without comparing all with all.

    ``listed`` has one column. An empty list keeps every row, a null in it none,
    and a null in ``column`` is kept only by an empty list. These cases are
    settled first, which leaves an ordinary anti join on equal keys.
    """
    value = F.col(listed.columns[0])
    found = listed.agg(F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls")).first()
    if not found["rows"]:
        return df
    if found["nulls"]:
        return df.limit(0)
    return df.filter(F.col(column).isNotNull()).join(listed.select(value.alias(column)), column, "left_anti") \
        .select(*df.columns)


def range_lookup(df: DataFrame, value: str | Column, ranges: DataFrame, lo: str, hi: str,
                 how: str = "left", buckets: int = 1024,
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join each row of ``df`` to the range row with ``lo <= value <= hi``.

    The ranges' overall span is cut into about ``buckets`` equal buckets;
    each range is listed once per bucket it touches and each row looks up
    its own bucket, so the match is an equi-join on the bucket number with
    the exact range test as a residual condition, never a comparison of
    every row with every range. A range table that is small after the
    expansion (checked) is broadcast; otherwise both sides shuffle on the
    bucket.
    """
    v = F.col(value) if isinstance(value, str) else value
    span = ranges.agg(F.min(lo).cast("double").alias("a"), F.max(hi).cast("double").alias("b")) \
        .first()
    if span is None or span["a"] is None:
        width = 1.0  # no ranges: every lookup misses
    else:
        width = max((span["b"] - span["a"]) / buckets, 1e-9)
    w = F.lit(width)

    def bucket_of(c: Column) -> Column:
        return F.floor(c.cast("double") / w).cast("long")

    keyed = df.withColumn("_bucket", bucket_of(v))
    spread = ranges.withColumn(
        "_bucket", F.explode(F.sequence(bucket_of(F.col(lo)), bucket_of(F.col(hi)))))
    if row_count_at_most(spread, limit):
        spread = F.broadcast(spread)
    cond = (keyed["_bucket"] == spread["_bucket"]) & (v >= spread[lo]) & (v <= spread[hi])
    return keyed.join(spread, cond, how).drop("_bucket")
