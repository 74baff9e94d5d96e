"""Running totals over a whole table or over groups of any size."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fraction(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def running_totals(df: DataFrame, group: str | None, order: str, ties: list[str],
                   sums: dict[str, str], totals: dict[str, str] | None = None) -> DataFrame:
    """Add the sums of the rows before each row, in ``order`` and then ``ties``.

    ``sums`` maps a new column to the expression it adds up over earlier rows
    of the same ``group`` (null is a group); ``totals`` does so over all its
    rows. ``order`` must lie in [0, 1) and be spread evenly, as a hash or a
    relative rank is. Rows are dealt into as many slices of that range as the
    square root of their number. A slice and the list of slices grow alike,
    so neither a single task nor a hot group ever holds a large part of the
    rows. Names of columns in ``df`` must not start with an underscore.
    """
    slices = max(1, isqrt(df.count()))
    keys = ["_slice"] if group is None else [group, "_slice"]
    cut = df.withColumn("_slice", F.floor(F.col(order) * slices).cast("int"))
    of_group = Window.partitionBy(*([group] if group else []))
    before = of_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    names = {**sums, **(totals or {})}
    per_slice = cut.groupBy(*keys).agg(*[F.sum(F.expr(e)).alias(n) for n, e in names.items()])
    offsets = per_slice.select(
        *[F.col(k).alias(f"_of{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}") for n in sums],
        *[F.sum(n).over(of_group).alias(n) for n in totals or {}])
    match = F.lit(True)
    for i, k in enumerate(keys):
        match &= F.col(k).eqNullSafe(F.col(f"_of{i}"))
    within = Window.partitionBy(*keys).orderBy(order, *ties) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(offsets, match).withColumns(
        {n: F.coalesce(F.sum(F.expr(e)).over(within), F.lit(0)) + F.col(f"_{n}")
         for n, e in sums.items()}) \
        .drop("_slice", *[f"_of{i}" for i in range(len(keys))], *[f"_{n}" for n in sums])
