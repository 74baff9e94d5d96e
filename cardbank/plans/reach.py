"""How many different customers pay, from monthly sketches that can be merged for any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.session import scratch_dir
from cardbank.sources.files import write_and_read
from cardbank.sources.tables import Tables, table_job

#: Sketches have 2 ** 14 registers, which puts the standard error at 0.8%; small counts are nearly exact.
REGISTERS = 14


@table_job
def monthly_payers(t: Tables) -> DataFrame:
    """Payments and a sketch of the paying customers per card type and month.

    Payments are first reduced to one row per card and month, so a busy card
    adds one value per month to a sketch.
    """
    per_card = t.payments.groupBy("card_id", F.trunc("paid_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"))
    return per_card.join(t.cards.select("card_id", "card_type_id", "customer_id"), "card_id") \
        .groupBy("card_type_id", "month").agg(
            F.sum("payments").alias("payments"), F.hll_sketch_agg("customer_id", REGISTERS).alias("payers"))


def payers_between(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Payments and estimated different payers per card type from one month to another, both included."""
    return summaries.filter(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))) \
        .groupBy("card_type_id").agg(F.sum("payments").alias("payments"),
                                     F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("customers"))


@table_job
def payer_reach(t: Tables, folder: str | None = None) -> DataFrame:
    """Different customers paying per card type, over twelve months and since January, month by month.

    The monthly summaries are written to ``folder``; everything else, and any
    other range (:func:`payers_between`), comes from them.
    """
    summaries = write_and_read(monthly_payers(t), folder or scratch_dir(t.spark, "monthly_payers"))
    # A month counts for itself and the eleven after it, as far as the type has payments in them.
    counted = summaries.select(
        "card_type_id", "payments", "payers", F.year("month").alias("year"),
        F.explode(F.sequence("month", F.add_months("month", 11), F.expr("interval 1 month"))).alias("month"))
    this_year = F.when(F.col("year") == F.year("month"), F.col("payers"))
    return counted.join(summaries.select("card_type_id", "month"), ["card_type_id", "month"], "left_semi") \
        .groupBy("card_type_id", "month").agg(
            F.sum("payments").alias("payments_12m"),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("customers_12m"),
            F.hll_sketch_estimate(F.hll_union_agg(this_year)).alias("customers_ytd"))
