"""Deleting and renumbering keys, with every table that refers to them.

References between tables form a graph without cycles. A change of keys walks it from parents to
children, so each table is visited once, when all that reaches it is known, and a row reached by
several paths is handled once. Both jobs write the next version of every table they can touch and
leave the given ones as they are.
"""

from __future__ import annotations

from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.operators.changes import remap_keys
from cardbank.operators.joins import sized_broadcast
from cardbank.plans.integrity import REFERENCES
from cardbank.session import scratch_dir
from cardbank.sources.files import once, write_and_read
from cardbank.sources.tables import KEYS, LOOKUPS, Tables, read_table, table_job

#: References that key changes follow: (child table, child column, parent table).
LINKS = (*((child, column, parent) for child, column, parent, _ in REFERENCES if parent not in LOOKUPS),
         ("interest_charges", "card_id", "cards"),
         ("credit_instalments", "card_id", "cards"),
         ("credit_instalments", "movement_id", "card_movements"),
         ("instalment_payments", "instalment_id", "credit_instalments"))

#: Parents before children.
ORDER = tuple(TopologicalSorter({child: {p for c, _, p in LINKS if c == child} for child, _, _ in LINKS})
              .static_order())

#: Tables whose keys can be renumbered.
RENUMBERED = ("customers", "accounts", "cards")

DELETED = {"accounts": "accounts", "cards": "cards", "fees": "fees", "payments": "payments",
           "card_movements": "movements", "loans": "loans", "account_changes": "account_changes",
           "transfers": "transfers", "interest_charges": "interest_charges",
           "credit_instalments": "credit_instalments", "instalment_payments": "instalment_payments"}


def changed_tables(t: Tables, folder: str) -> Tables:
    """``t`` with the tables that the finished job in ``folder`` wrote."""
    written = f"{once(t.spark, folder)}/tables"
    names = [r[0] for r in t.spark.read.parquet(f"{written}/names").collect()]
    return t.replace(**{name: read_table(t.spark, written, name) for name in names})


def _write_names(t: Tables, names: list[str], out: str) -> None:
    t.spark.createDataFrame([(n,) for n in names], "name string").coalesce(1).write.parquet(f"{out}/tables/names")


def delete_with_references(t: Tables, table: str, doomed: DataFrame, out: str) -> dict[str, DataFrame]:
    """Delete rows of ``table`` and all that refer to them, directly or through other deleted rows.

    ``doomed`` is (key, by), the key of a row and what it is deleted for; rows
    that refer to it are deleted for the same, the smallest if there are several.
    Returns, per table, (key, by, rows) of what is gone, and writes what stays
    under ``out/tables``.
    """
    gone: dict[str, DataFrame] = {}
    for name in ORDER:
        columns = [KEYS[name]] if name == table else [c for child, c, p in LINKS if child == name and p in gone]
        causes = [doomed] if name == table else [gone[p] for child, _, p in LINKS if child == name and p in gone]
        if not columns:
            continue
        rows = t.get(name)
        kept = rows.columns
        for i, (column, cause) in enumerate(zip(columns, causes)):
            first = cause.groupBy(F.col("key").alias(column)).agg(F.min("by").alias(f"_by{i}"))
            rows = rows.join(sized_broadcast(first), column, "left")
        by = [F.col(f"_by{i}") for i in range(len(columns))]
        rows = rows.withColumn("_by", F.least(*by) if len(by) > 1 else by[0])
        gone[name] = write_and_read(
            rows.filter(F.col("_by").isNotNull()).groupBy(F.col(KEYS[name]).alias("key"), F.col("_by").alias("by"))
                .agg(F.count(F.lit(1)).alias("rows")), f"{out}/deleted/{name}")
        rows.filter(F.col("_by").isNull()).select(*kept).write.parquet(f"{out}/tables/{name}.parquet")
    _write_names(t, list(gone), out)
    return gone


@table_job
def delete_customers(t: Tables, requests: DataFrame, folder: str | None = None) -> DataFrame:
    """Delete requested customers (customer_id) and every row hanging off them.

    A customer with a loan still owing (remaining > 0) on any account is
    rejected ``open_loan``. Returns one row per request with the stored rows
    deleted per table; a row reachable from several deleted customers counts for
    the smallest customer_id. ``folder`` belongs to this job, which runs once:
    called again, it returns the same receipts. It holds the receipts and the
    next tables (see :func:`changed_tables`).
    """
    def delete(out: str) -> None:
        owing = t.loans.filter(F.col("remaining") > 0).select("account_id") \
            .join(t.accounts.select("account_id", "customer_id"), "account_id") \
            .select("customer_id").distinct().withColumn("reject_reason", F.lit("open_loan"))
        judged = write_and_read(requests.select("customer_id").distinct().join(owing, "customer_id", "left"),
                                f"{out}/judged")
        accepted = judged.filter(F.col("reject_reason").isNull())
        gone = delete_with_references(
            t, "customers", accepted.select(F.col("customer_id").alias("key"), F.col("customer_id").alias("by")), out)
        counts = [rows.select("by", F.lit(name).alias("table"), "rows") for name, rows in gone.items()]
        per_customer = reduce(DataFrame.unionByName, counts).groupBy(F.col("by").alias("customer_id")) \
            .pivot("table", list(DELETED)).agg(F.sum("rows"))
        judged.join(per_customer, "customer_id", "left").select(
            "customer_id", "reject_reason",
            *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(f"{short}_deleted")
              for name, short in DELETED.items()]).write.parquet(f"{out}/receipts")
    folder = folder or scratch_dir(t.spark, "delete_customers")
    return t.spark.read.parquet(f"{once(t.spark, folder, delete)}/receipts")


def _judge_renumbering(t: Tables, requests: DataFrame) -> DataFrame:
    """``requests`` with a ``reject_reason`` where the new key is taken, or old or new are not clear."""
    held = reduce(DataFrame.unionByName, [
        t.get(name).select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("id")) for name in RENUMBERED])
    asked = requests.select("table_name", F.explode(F.array("old_id", "new_id")).alias("id")).distinct()
    held = held.join(asked, ["table_name", "id"], "left_semi").distinct().withColumn("held", F.lit(True))

    def times(column: str):
        return F.count(F.lit(1)).over(Window.partitionBy("table_name", column))
    return requests.select("table_name", "old_id", "new_id").distinct() \
        .join(held.withColumnsRenamed({"id": "new_id", "held": "_taken"}), ["table_name", "new_id"], "left") \
        .join(held.withColumnsRenamed({"id": "old_id", "held": "_known"}), ["table_name", "old_id"], "left") \
        .withColumn("reject_reason", F.when(F.col("_taken"), "key_exists").when(F.col("_known").isNull(), "unknown_key")
                    .when((times("old_id") > 1) | (times("new_id") > 1), "ambiguous")) \
        .select("table_name", "old_id", "new_id", "reject_reason")


def _reference_counts(t: Tables) -> DataFrame:
    """Per key of a table that can be renumbered, the stored rows of other tables that hold it."""
    counts = []
    for child, parent in dict.fromkeys((c, p) for c, _, p in LINKS if p in RENUMBERED):
        columns = [column for c, column, p in LINKS if (c, p) == (child, parent)]
        held = F.explode(F.array_distinct(F.array(*columns))) if len(columns) > 1 else F.col(columns[0])
        counts.append(t.get(child).select(held.alias("old_id")).groupBy("old_id").agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("table_name", F.lit(parent)))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "old_id").agg(F.sum("rows").alias("rows_moved"))


@table_job
def renumber_keys(t: Tables, requests: DataFrame, folder: str | None = None) -> DataFrame:
    """Give customers, accounts and cards new ids, in their own table and wherever they are referred to.

    ``requests`` is (table_name, old_id, new_id). All accepted ones apply at
    once. Rejected are new ids that the table holds already (``key_exists``),
    old ids that it does not hold (``unknown_key``), and ids that two different
    requests name (``ambiguous``). Returns one row per request with the stored
    rows of other tables that followed it, a row that holds the id twice once.
    ``folder`` belongs to this job, which runs once, and holds the receipts and
    the next tables (see :func:`changed_tables`).
    """
    def renumber(out: str) -> None:
        judged = write_and_read(_judge_renumbering(t, requests), f"{out}/judged")
        accepted = judged.filter(F.col("reject_reason").isNull())
        maps = {name: accepted.filter(F.col("table_name") == name)
                .select(F.col("old_id").alias("old_key"), F.col("new_id").alias("new_key")) for name in RENUMBERED}
        changed = [name for name in ORDER
                   if name in RENUMBERED or any(c == name and p in RENUMBERED for c, _, p in LINKS)]
        for name in changed:
            rows = t.get(name)
            if name in RENUMBERED:
                rows = remap_keys(rows, KEYS[name], maps[name])
            for child, column, parent in LINKS:
                if child == name and parent in RENUMBERED:
                    rows = remap_keys(rows, column, maps[parent])
            rows.write.parquet(f"{out}/tables/{name}.parquet")
        _write_names(t, changed, out)
        judged.join(_reference_counts(t), ["table_name", "old_id"], "left").select(
            "table_name", "old_id", "new_id",
            F.when(F.col("reject_reason").isNull(), F.coalesce("rows_moved", F.lit(0))).otherwise(0)
            .cast("long").alias("rows_moved"), "reject_reason").write.parquet(f"{out}/receipts")
    folder = folder or scratch_dir(t.spark, "renumber_keys")
    return t.spark.read.parquet(f"{once(t.spark, folder, renumber)}/receipts")
