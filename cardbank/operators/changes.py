"""Differences between snapshots, key remapping and strict rejection for change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.operators.joins import sized_broadcast


def remap_keys(df: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Replace ``column`` values found in ``key_map`` (old_key, new_key); others stay.

    This is how a key change cascades to a child table: one left join on the
    old key. A small map is broadcast after its size is checked.
    """
    m = sized_broadcast(key_map.select(F.col("old_key").alias(column),
                                       F.col("new_key").alias("_new")))
    return df.join(m, column, "left").withColumn(column, F.coalesce("_new", column)) \
        .drop("_new").select(*df.columns)


def enforce(df: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """Fail the job at the first rejected row instead of returning it (strict mode)."""
    return df.withColumn(reason, F.when(F.col(reason).isNotNull(), F.raise_error(
        F.concat(F.lit("request rejected: "), F.col(reason)))).otherwise(F.col(reason)))


def _differing_buckets(before: DataFrame, after: DataFrame, key: str, columns: list[str], buckets: int) -> list[DataFrame]:
    """The rows of both sides in those buckets of keys whose contents differ."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")

    def digests(df: DataFrame, name: str) -> DataFrame:
        digest = F.sum(F.xxhash64(key, *columns).cast("decimal(20,0)"))
        return df.groupBy(bucket).agg(F.struct(F.count(F.lit(1)), digest).alias(name))
    differing = digests(before, "_b").join(digests(after, "_a"), "_bucket", "full") \
        .filter(~F.col("_b").eqNullSafe(F.col("_a"))).select("_bucket")
    return [df.select("*", bucket).join(F.broadcast(differing), "_bucket", "left_semi") for df in (before, after)]


def snapshot_difference(before: DataFrame, after: DataFrame, key: str, columns: list[str],
                        buckets: int | None = None) -> DataFrame:
    """The rows by which two snapshots of a table differ, matched by their unique ``key``.

    ``op`` is INSERTED, DELETED or CHANGED, and ``changed`` lists those of
    ``columns`` that a changed row differs in. Every column comes with its value
    before and after.

    With ``buckets``, keys are dealt into so many buckets, and a digest of each
    is compared first: one pass over both sides without a shuffle of their rows,
    after which only buckets that differ are joined. That pays off for stored
    snapshots that differ in few places.
    """
    if buckets:
        before, after = _differing_buckets(before, after, key, columns, buckets)
    both = before.select(key, F.struct(*columns).alias("_b")).join(
        after.select(key, F.struct(*columns).alias("_a")), key, "full")
    op = F.when(F.col("_b").isNull(), "INSERTED").when(F.col("_a").isNull(), "DELETED").otherwise("CHANGED")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}")), F.lit(c)) for c in columns]))
    values = [F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in columns for side, name in (("_b", "before"), ("_a", "after"))]
    return both.withColumn("op", op) \
        .withColumn("changed", F.when(F.col("op") == "CHANGED", differs).otherwise(F.array().cast("array<string>"))) \
        .filter((F.col("op") != "CHANGED") | (F.size("changed") > 0)).select(key, "op", "changed", *values)
