"""Fresh ids and deterministic codes for appended rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardbank.operators.joins import sized_broadcast
from cardbank.session import ensure_checkpoint_dir


def ordered_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (unique keys) without a single-partition window.

    Rows are range-partitioned on ``order`` and checkpointed once; each
    partition numbers its rows and adds the row count of all earlier
    partitions (one row per partition is broadcast, a bounded size).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()) \
        .checkpoint()
    local = parted.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order)))
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .select("_pid", "_offset")
    return local.join(sized_broadcast(offsets), "_pid") \
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_pid", "_local", "_offset")


def max_id(df: DataFrame, column: str) -> int:
    """Largest existing id (0 for an empty table): one aggregate, one value to the driver."""
    return df.agg(F.max(column)).first()[0] or 0


def assign_ids(df: DataFrame, order: list[str], existing: DataFrame, key: str,
               name: str) -> DataFrame:
    """Give each row of ``df`` a new id above every ``existing[key]``, in ``order``."""
    start = max_id(existing, key)
    return ordered_position(df, order, "_pos") \
        .withColumn(name, (F.lit(start) + F.col("_pos")).cast("long")).drop("_pos")


CODE_DIGITS = 36
CODE_PREFIX = "PAY-"


def digit_code(key: Column, salt: Column | int = 0, digits: int = CODE_DIGITS) -> Column:
    """``digits`` characters in 1..9 from SHA-256 of the key and a salt.

    Hex nibbles 0-f map onto 1-9 cyclically; two hashes give enough nibbles.
    The code depends only on the key, never on partitioning or retries.
    """
    s = F.lit(salt) if isinstance(salt, int) else salt
    text = F.concat_ws(":", key.cast("string"), s.cast("string"))
    hexes = F.concat(F.sha2(text, 256), F.sha2(F.concat(text, F.lit("#")), 256))
    return F.substring(F.translate(hexes, "0123456789abcdef", "1234567891234567"), 1, digits)


def unique_codes(df: DataFrame, key: str, taken: DataFrame, taken_col: str,
                 name: str = "code", max_rounds: int = 8) -> DataFrame:
    """Deterministic ``PAY-`` codes for every row, unique and not in ``taken``.

    A row whose code collides (with an existing value or with a row of a
    smaller key) is re-hashed with the next salt; the loop ends when a
    round finds no collision, normally after the first.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    existing = taken.select(F.col(taken_col).alias(name)).filter(
        F.col(name).startswith(CODE_PREFIX) & (F.length(name) == len(CODE_PREFIX) + CODE_DIGITS)) \
        .distinct().withColumn("_taken", F.lit(True))
    cur = df.withColumn("_salt", F.lit(0)) \
        .withColumn(name, F.concat(F.lit(CODE_PREFIX), digit_code(F.col(key), F.col("_salt"))))
    for _ in range(max_rounds):
        w = Window.partitionBy(name).orderBy(key)
        checked = cur.join(existing, name, "left") \
            .withColumn("_clash", F.col("_taken").isNotNull() | (F.row_number().over(w) > 1)) \
            .drop("_taken").checkpoint()
        if checked.filter("_clash").limit(1).count() == 0:
            return checked.drop("_clash", "_salt")
        cur = checked.withColumn("_salt", F.when(F.col("_clash"), F.col("_salt") + 1)
                                 .otherwise(F.col("_salt"))) \
            .withColumn(name, F.when(F.col("_clash"), F.concat(
                F.lit(CODE_PREFIX), digit_code(F.col(key), F.col("_salt"))))
                .otherwise(F.col(name))).drop("_clash")
    raise RuntimeError("could not make codes unique")
