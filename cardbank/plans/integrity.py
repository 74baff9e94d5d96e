"""Integrity checks: duplicate keys, dangling references and row rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.sources.tables import KEYS, Tables, table_job

# Tables whose first column is a key, and the further columns the data model
# declares unique.
KEYED_TABLES = ("customers", "accounts", "account_changes", "cards", "fees", "payments",
                "card_movements", "loans", "transfers")
UNIQUE_COLUMNS = (("customers", "document_id"), ("accounts", "account_number"),
                  ("cards", "card_number"))

# Foreign keys checked: (child table, child column, parent table, parent key).
REFERENCES = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("cards", "customer_id", "customers", "customer_id"),
    ("cards", "account_id", "accounts", "account_id"),
    ("payments", "account_id", "accounts", "account_id"),
    ("loans", "account_id", "accounts", "account_id"),
    ("account_changes", "account_id", "accounts", "account_id"),
    ("transfers", "source_account_id", "accounts", "account_id"),
    ("transfers", "dest_account_id", "accounts", "account_id"),
    ("fees", "card_id", "cards", "card_id"),
    ("payments", "card_id", "cards", "card_id"),
    ("card_movements", "card_id", "cards", "card_id"),
    ("payments", "fee_id", "fees", "fee_id"),
    ("fees", "discount_id", "discounts", "discount_id"),
    ("cards", "card_type_id", "card_types", "card_type_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` held by two or more rows of ``df``.

    Keys are counted first, reading only the key column. The rows of the
    (normally few) repeated keys are then grouped by key and whole row:
    summing the group sizes gives the occurrences and counting the groups
    the distinct rows, which tells redeliveries from true conflicts.
    """
    repeated = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(column)
    rows = df.join(repeated, column, "left_semi").repartition(column)
    per_row = rows.groupBy(column, F.struct(*df.columns).alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(column).agg(
        F.sum("_copies").cast("long").alias("occurrences"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"), "occurrences", "distinct_rows")


@table_job
def key_violations(t: Tables) -> DataFrame:
    """Primary and unique key values that occur more than once."""
    checks = [(name, KEYS[name]) for name in KEYED_TABLES] + list(UNIQUE_COLUMNS)
    return _union([duplicate_keys(t.get(table), table, column) for table, column in checks])


@table_job
def orphan_references(t: Tables) -> DataFrame:
    """Non-NULL foreign-key values with no parent row, and how many child rows hold each."""
    frames = []
    for child, column, parent, key in REFERENCES:
        counts = t.get(child).filter(F.col(column).isNotNull()).groupBy(column).agg(
            F.count(F.lit(1)).alias("child_rows"))
        parents = t.get(parent).select(F.col(key).alias(column))
        frames.append(counts.join(parents, column, "left_anti").select(
            F.lit(f"{child}.{column}").alias("child"), F.col(column).alias("missing_id"),
            F.col("child_rows").cast("long")))
    return _union(frames)


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}' AS child, {col} AS missing_id, COUNT(*) AS child_rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p}) GROUP BY {col}"
    for c, col, p, k in REFERENCES)


# Row rules of the data model: (table, rule, failing condition in SQL).
# Lengths count Unicode code points, spaces included.
ROW_RULES = (
    ("customers", "email_null", "email IS NULL"),
    ("customers", "phone_null", "phone IS NULL"),
    ("customers", "name_too_long", "char_length(full_name) > 100"),
    ("card_movements", "amount_null", "amount IS NULL"),
    ("card_movements", "amount_not_positive", "amount <= 0"),
    ("card_movements", "instalments_null", "instalments IS NULL"),
    ("accounts", "closed_without_date", "status = 'CLOSED' AND closed_on IS NULL"),
)


@table_job
def row_rule_violations(t: Tables) -> DataFrame:
    """Every failed row rule: one row per (table, row id, rule).

    Each table is read once; the failed rule names of a row are built as one
    array and exploded. Repeated rows collapse to one result per rule.
    """
    frames = []
    for table in dict.fromkeys(r[0] for r in ROW_RULES):
        rules = [(name, cond) for tb, name, cond in ROW_RULES if tb == table]
        failed = F.filter(F.array(*[F.when(F.expr(cond), F.lit(name)) for name, cond in rules]),
                          lambda x: x.isNotNull())
        df = t.get(table).select(F.col(KEYS[table]).alias("row_id"),
                                 F.explode(failed).alias("rule"))
        frames.append(df.select(F.lit(table).alias("table_name"), "row_id", "rule"))
    return _union(frames).distinct()


def rows_failing_rules(t: Tables, table: str) -> DataFrame:
    """The rows of ``table`` that fail one of its rules, as they are stored."""
    return t.get(table).filter(" OR ".join(f"({cond})" for tb, _, cond in ROW_RULES if tb == table))


ROW_RULE_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, customer_id AS row_id, 'email_null' AS rule FROM customers WHERE email IS NULL
  UNION ALL SELECT 'customers', customer_id, 'phone_null' FROM customers WHERE phone IS NULL
  UNION ALL SELECT 'customers', customer_id, 'name_too_long' FROM customers WHERE length(full_name) > 100
  UNION ALL SELECT 'card_movements', movement_id, 'amount_null' FROM card_movements WHERE amount IS NULL
  UNION ALL SELECT 'card_movements', movement_id, 'amount_not_positive' FROM card_movements WHERE amount <= 0
  UNION ALL SELECT 'card_movements', movement_id, 'instalments_null' FROM card_movements WHERE instalments IS NULL
  UNION ALL SELECT 'accounts', account_id, 'closed_without_date' FROM accounts WHERE status = 'CLOSED' AND closed_on IS NULL)
"""


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(o.k AS VARCHAR) AS key_value, "
    f"o.n AS occurrences, d.n AS distinct_rows FROM "
    f"(SELECT {c} AS k, COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2) o "
    f"JOIN (SELECT {c} AS k, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) d ON d.k = o.k"
    for t, c in [(name, KEYS[name]) for name in KEYED_TABLES] + list(UNIQUE_COLUMNS))
