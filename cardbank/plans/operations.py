"""Batch operations driven by a DataFrame of requests.

Each operation takes all requests at once and returns one row per request:
accepted rows carry the result, rejected rows a ``reject_reason``. Order
inside a batch is fixed by ``request_id``; a request's own validity is
checked before it is ranked against earlier requests, so an invalid request
never takes a slot. Nothing is written here; ``requests`` carries a batch out
and writes the next tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.functions.columns import as_date, money
from cardbank.operators.ids import assign_ids, unique_codes
from cardbank.operators.joins import sized_broadcast
from cardbank.sources.tables import Tables, table_job

def tier_discount_id() -> F.Column:
    """Discount by customer type, card level and card type; the first match wins."""
    vip = F.col("customer_type") == "VIP"
    lvl, ctype = F.col("level"), F.col("card_type_id")
    return (F.when(vip & (lvl >= 4), 8).when(vip & (lvl >= 2), 4).when(lvl == 7, 10)
            .when(lvl >= 4, 8).when(lvl == 3, 3)
            .when((lvl == 2) & (ctype == 4), 4).when((lvl == 2) & (ctype == 5), 7)
            .when((lvl == 2) & (ctype == 6), 5).when(lvl == 2, 2)
            .otherwise(1)).cast("long")


def _discount_amount(amount: F.Column) -> F.Column:
    return F.when(~F.col("d_active").eqNullSafe(True), F.lit(0)) \
        .when(F.col("kind") == "PERCENT", money(amount * F.col("d_rate"))) \
        .when(F.col("kind") == "FIXED", F.least(F.col("d_amount"), amount)) \
        .otherwise(F.lit(0)).cast("decimal(18,2)")


def _discounts(t: Tables) -> DataFrame:
    return sized_broadcast(t.discounts.select(
        "discount_id", "kind", F.col("rate").alias("d_rate"),
        F.col("amount").alias("d_amount"), F.col("active").alias("d_active")))


@table_job
def issue_fees_by_tier(t: Tables, requests: DataFrame) -> DataFrame:
    """Price requested fees (card_id, amount) with the tier discount; holders must exist.

    Returns receipts: the chosen discount, its amount (PERCENT half up to
    cents, FIXED capped at the amount, inactive 0) and the final amount,
    floored at 0. Requests whose holder is missing are in
    :func:`issue_fees_by_tier_rejects`.
    """
    r = requests.select("card_id", "amount") \
        .join(t.cards.select("card_id", "customer_id", "level", "card_type_id"), "card_id") \
        .join(t.customers.select("customer_id", "customer_type"), "customer_id")
    r = r.withColumn("discount_id", tier_discount_id()).join(_discounts(t), "discount_id", "left")
    disc = _discount_amount(F.col("amount"))
    return r.select("card_id", "customer_id", "discount_id", "amount",
                    disc.alias("discount_amount"),
                    F.greatest(F.col("amount") - disc, F.lit(0)).cast("decimal(18,2)")
                    .alias("final_amount"))


@table_job
def issue_fees_by_tier_rejects(t: Tables, requests: DataFrame) -> DataFrame:
    cards = t.cards.select("card_id", "customer_id")
    return requests.join(cards, "card_id", "left") \
        .join(t.customers.select("customer_id"), "customer_id", "left_anti") \
        .select("card_id", F.lit("holder_missing").alias("reject_reason"))


@table_job
def issue_fees_by_validity(t: Tables, requests: DataFrame, as_of: str = "2024-06-30") -> DataFrame:
    """Pending fees discounted by the card's discount period valid on ``as_of``.

    ``requests``: card_id, base_amount, due_on. Among valid periods the
    latest valid_from wins, then the highest discount_id. PERCENT gives
    base x (1 - rate) half up to cents, FIXED max(0, base - amount); with no
    valid period the fee is the base. Active flags are not consulted.
    """
    d = F.lit(as_date(as_of))
    valid = F.filter("discount_periods", lambda p: (p["valid_from"] <= d)
                     & (p["valid_to"].isNull() | (p["valid_to"] >= d)))
    best = F.array_max(F.transform(valid, lambda p: F.struct(
        p["valid_from"].alias("valid_from"), p["discount_id"].alias("discount_id"))))
    cards = t.cards.select("card_id", best["discount_id"].alias("discount_id"))
    r = requests.select("card_id", "base_amount", "due_on").join(cards, "card_id", "left") \
        .join(_discounts(t), "discount_id", "left")
    final = F.when(F.col("kind") == "PERCENT",
                   money(F.col("base_amount") * (F.lit(1) - F.col("d_rate")))) \
        .when(F.col("kind") == "FIXED",
              F.greatest(F.col("base_amount") - F.col("d_amount"), F.lit(0))) \
        .otherwise(F.col("base_amount"))
    return r.select("card_id", "base_amount", "discount_id",
                    final.cast("decimal(18,2)").alias("final_amount"), "due_on",
                    F.lit("PENDING").alias("status"))


@table_job
def apply_fixed_discounts(t: Tables, requests: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Apply fixed discounts (request_id, fee_id, amount) to fees, one per card and day.

    Checks in order: amount <= 0 ``invalid_amount``; fee missing or not
    active ``fee_not_active``; an earlier accepted request already discounted
    the card that day ``card_already_discounted``. Accepted: discount =
    min(amount, final_amount), new_final = final_amount - discount.
    """
    fees = t.fees.select("fee_id", "card_id", "final_amount", F.col("active").alias("f_active"))
    r = requests.select("request_id", "fee_id", "amount").join(fees, "fee_id", "left")
    own = F.when(F.col("amount") <= 0, F.lit("invalid_amount")) \
        .when(~F.col("f_active").eqNullSafe(True), F.lit("fee_not_active"))
    r = r.withColumn("_own", own)
    # Rejected requests are not ranked; a key of their own keeps them apart.
    alone = F.when(F.col("_own").isNotNull(), F.col("request_id"))
    w = Window.partitionBy("card_id", alone).orderBy("request_id")
    r = r.withColumn("_rank", F.row_number().over(w))
    reason = F.coalesce(F.col("_own"), F.when(F.col("_rank") > 1, F.lit("card_already_discounted")))
    disc = F.least(F.col("amount"), F.col("final_amount"))
    return r.select("request_id", "fee_id", "card_id",
                    F.when(reason.isNull(), disc).cast("decimal(18,2)").alias("discount"),
                    F.when(reason.isNull(), F.col("final_amount") - disc).cast("decimal(18,2)")
                    .alias("new_final"),
                    reason.alias("reject_reason"))


@table_job
def discount_receipts(t: Tables, requests: DataFrame) -> DataFrame:
    """Printed receipt of each accepted fixed discount: amount, share of the fee and message.

    Takes the requests of :func:`apply_fixed_discounts`. The amount is a whole
    number of currency units and the share has two decimals, both half up; a
    fee of zero has no share.
    """
    granted = apply_fixed_discounts(t, requests).filter(F.col("reject_reason").isNull())
    fee = F.col("discount") + F.col("new_final")
    # Hundredths of a percent as an exact whole number: half up without rounding twice.
    share = granted.withColumn("fee", F.nullif(fee, F.lit(0))) \
        .withColumn("share", F.expr("(discount * 20000 + fee) div (2 * fee)"))
    return share.select(
        "request_id", "fee_id",
        F.concat(F.lit("$"), F.format_number(F.round("discount", 0), 0)).alias("discount_text"),
        F.format_string("%d.%02d%%", F.expr("share div 100"), F.col("share") % 100).alias("_percent"),
        F.when(F.col("new_final") == 0, F.lit("Cuota completamente exonerada"))
        .otherwise(F.lit("Descuento aplicado exitosamente")).alias("message"), "share") \
        .select("request_id", "fee_id", "discount_text",
                F.when(F.col("share").isNotNull(), F.col("_percent")).alias("percent_text"), "message")


@table_job
def process_payments(t: Tables, requests: DataFrame) -> DataFrame:
    """Record fee payments (request_id, fee_id, amount, method).

    An unknown fee is rejected ``unknown_fee``. Otherwise the payment is
    recorded COMPLETED and a PENDING fee becomes PAID whatever the amount.
    """
    fees = t.fees.select("fee_id", F.col("status").alias("old_status"))
    r = requests.select("request_id", "fee_id", "amount").join(fees, "fee_id", "left")
    known = F.col("old_status").isNotNull()
    return r.select("request_id", "fee_id", F.col("amount").cast("decimal(18,2)").alias("amount"),
                    "old_status",
                    F.when(known & (F.col("old_status") == "PENDING"), F.lit("PAID"))
                    .when(known, F.col("old_status")).alias("new_status"),
                    F.when(~known, F.lit("unknown_fee")).alias("reject_reason"))


@table_job
def record_cash_payments(t: Tables, requests: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Record cash payments (request_id, account_id, amount) as completed payments.

    Rejects, in order: amount <= 0 ``invalid_amount``; unknown account
    ``unknown_account``. Accepted rows get a new payment_id above every
    existing one and a unique deterministic ``PAY-`` reference.
    """
    r = requests.select("request_id", "account_id", "amount").join(
        t.accounts.select("account_id").withColumn("_known", F.lit(True)), "account_id", "left")
    reason = F.when(F.col("amount") <= 0, F.lit("invalid_amount")) \
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
    r = r.withColumn("reject_reason", reason).drop("_known")
    ok = r.filter(F.col("reject_reason").isNull())
    ok = assign_ids(ok, ["request_id"], t.payments, "payment_id", "payment_id")
    ok = unique_codes(ok, "request_id", t.payments, "reference", "reference")
    bad = r.filter(F.col("reject_reason").isNotNull()) \
        .withColumn("payment_id", F.lit(None).cast("long")) \
        .withColumn("reference", F.lit(None).cast("string"))
    both = ok.unionByName(bad)
    return both.select("request_id", "account_id", F.col("amount").cast("decimal(18,2)")
                       .alias("amount"),
                       F.when(F.col("reject_reason").isNull(), F.lit("COMPLETED")).alias("status"),
                       "payment_id", "reference", "reject_reason")


@table_job
def next_payment_references(t: Tables, requests: DataFrame) -> DataFrame:
    """Next sequential references per requested prefix (request_id, prefix).

    A reference matches when it is the prefix followed by ASCII digits
    only. The base is the number of the match with the highest payment_id
    (0 without one); the i-th request for a prefix gets base + i, left-padded
    to at least 3 digits and never truncated.
    """
    # A reference is split where a requested prefix could end inside its trailing
    # digit run; the candidates (prefix, number) meet the requested prefixes in an
    # equi-join, so no reference is compared with every prefix.
    lengths = [r[0] for r in requests.select(F.length("prefix")).distinct().collect() if r[0] is not None]
    ref = F.col("reference")
    ends = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"),
                    lambda n: (n < F.length(ref)) & (n >= F.length(ref) - F.col("_run")))
    run = F.length(F.regexp_extract(ref, r"[0-9]+\z", 0))
    splits = t.payments.select("payment_id", "reference", run.alias("_run")) \
        .filter(F.col("_run") > 0) \
        .select("payment_id", "reference", F.explode(ends).alias("_end")) \
        .select("payment_id", F.expr("substring(reference, 1, _end)").alias("prefix"),
                F.expr("substring(reference, _end + 1)").alias("rest"))
    prefixes = sized_broadcast(requests.select("prefix").distinct())
    matches = splits.join(prefixes, "prefix")
    base = matches.groupBy("prefix").agg(
        F.max_by(F.col("rest").cast("decimal(38,0)"), F.col("payment_id")).alias("base"))
    w = Window.partitionBy("prefix").orderBy("request_id")
    r = requests.select("request_id", "prefix").join(base, "prefix", "left") \
        .withColumn("n", F.coalesce("base", F.lit(0)).cast("decimal(38,0)")
                    + F.row_number().over(w))
    digits = F.col("n").cast("string")
    padded = F.when(F.length(digits) < 3, F.lpad(digits, 3, "0")).otherwise(digits)
    return r.select("request_id", "prefix", F.concat("prefix", padded).alias("reference"))


@table_job
def assign_payment_codes(t: Tables) -> DataFrame:
    """A unique deterministic ``PAY-`` + 36 digits (1-9) code for every payment."""
    return unique_codes(t.payments.select("payment_id"), "payment_id", t.payments, "reference",
                        "code").select("payment_id", "code")


@table_job
def onboard_customers(t: Tables, requests: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Register customers with a first card (request_id, document_id).

    A document already on file or used by an earlier request is rejected
    ``document_exists``. Accepted requests get new customer and card ids, the
    document's last 4 characters and a SHA-256 card hash of the card id and
    ``as_of``. No PIN or password is stored.
    """
    d = as_date(as_of)
    on_file = t.customers.select("document_id").distinct().withColumn("_on_file", F.lit(True))
    w = Window.partitionBy("document_id").orderBy("request_id")
    r = requests.select("request_id", "document_id").join(on_file, "document_id", "left") \
        .withColumn("_dup", F.row_number().over(w) > 1)
    r = r.withColumn("reject_reason", F.when(F.col("_on_file").isNotNull() | F.col("_dup"),
                                             F.lit("document_exists")))
    ok = r.filter(F.col("reject_reason").isNull())
    ok = assign_ids(ok, ["request_id"], t.customers, "customer_id", "customer_id")
    ok = assign_ids(ok, ["request_id"], t.cards, "card_id", "card_id")
    ok = ok.withColumn("card_last4", F.substring("document_id", -4, 4)) \
        .withColumn("card_hash", F.sha2(F.concat(F.col("card_id").cast("string"),
                                                 F.lit(d.isoformat())), 256))
    bad = r.filter(F.col("reject_reason").isNotNull()).select(
        "request_id", "document_id", F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("long").alias("card_id"), F.lit(None).cast("string").alias("card_last4"),
        F.lit(None).cast("string").alias("card_hash"), "reject_reason")
    return ok.select(*bad.columns).unionByName(bad)


@table_job
def admit_cards(t: Tables, requests: DataFrame, limit: int = 3) -> DataFrame:
    """Admit card requests (request_id, customer_id, active) up to ``limit`` active cards.

    In request_id order a request is rejected ``limit_reached`` once the
    customer's ACTIVE cards plus the active requests accepted before it
    reach ``limit``. Every earlier active request is accepted while below
    the limit, so the test reduces to existing + earlier active requests.
    """
    active = t.cards.filter(F.col("status") == "ACTIVE").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_held"))
    w = Window.partitionBy("customer_id").orderBy("request_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    r = requests.select("request_id", "customer_id", "active").join(active, "customer_id", "left") \
        .withColumn("_before", F.coalesce(F.sum(F.col("active").cast("int")).over(w), F.lit(0)))
    ok = (F.coalesce("_held", F.lit(0)) + F.col("_before")) < limit
    return r.select("request_id", "customer_id", "active", ok.alias("accepted"),
                    F.when(~ok, F.lit("limit_reached")).alias("reject_reason"))
