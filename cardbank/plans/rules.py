"""Change rules that reprice fees when a discount or a card type changes.

Each rule takes the change set as a DataFrame (one row per changed discount
or card type) and returns the fee rows it rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.functions.columns import money
from cardbank.operators.joins import sized_broadcast
from cardbank.sources.tables import table_job


@table_job
def reprice_fees_on_discount(t, changes: DataFrame) -> DataFrame:
    """final = base x (1 - new_rate) for fees on cards that ever had a changed discount.

    ``changes``: discount_id, new_rate. A card "had" a discount when any of
    its discount periods names it, whatever the dates; with several changed
    discounts the highest discount_id (the latest change) applies.
    """
    ch = sized_broadcast(changes.select("discount_id", "new_rate"))
    had = t.cards.select("card_id", F.explode(F.array_distinct(
        F.transform("discount_periods", lambda p: p["discount_id"]))).alias("discount_id"))
    per_card = had.join(ch, "discount_id").groupBy("card_id").agg(
        F.max(F.struct("discount_id", "new_rate")).alias("d"))
    return t.fees.select("fee_id", "card_id", "base_amount", F.col("final_amount")
                         .alias("old_final")).join(per_card, "card_id").select(
        "fee_id", "card_id", F.col("d.discount_id").alias("discount_id"), "old_final",
        money(F.col("base_amount") * (F.lit(1) - F.col("d.new_rate"))).alias("new_final"))


@table_job
def reprice_fees_on_card_type(t, changes: DataFrame) -> DataFrame:
    """final = the card's opening amount x (1 - new rate) for fees on cards of changed types.

    ``changes``: card_type_id, new_rate. The opening amount, not the fee, is
    the base, by the rule's definition.
    """
    ch = sized_broadcast(changes.select("card_type_id", "new_rate"))
    cards = t.cards.select("card_id", "card_type_id", "opening_amount").join(ch, "card_type_id")
    return t.fees.select("fee_id", "card_id", F.col("final_amount").alias("old_final")) \
        .join(cards, "card_id").select(
            "fee_id", "card_id", "card_type_id", "old_final",
            money(F.col("opening_amount") * (F.lit(1) - F.col("new_rate"))).alias("new_final"))
