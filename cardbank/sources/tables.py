"""Typed access to the card-banking tables.

Every table is read with its declared schema (no inference), so a file with a
drifted type fails at the scan instead of deep inside a job, and Catalyst can
push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(8, 6)
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DISCOUNT_PERIOD = _schema(("discount_id", L), ("valid_from", D), ("valid_to", D))
STATUS_CHANGE = _schema(("old_status", S), ("new_status", S), ("changed_at", TS))
LOAN_INSTALMENT = _schema(
    ("n", I), ("due_on", D), ("amount", MONEY), ("principal_part", MONEY),
    ("interest_part", MONEY), ("status", S), ("paid_on", D), ("paid_amount", MONEY))

SCHEMAS: dict[str, T.StructType] = {
    "card_types": _schema(("card_type_id", L), ("type_name", S), ("category", S),
                          ("discount_rate", RATE), ("active", B)),
    "discounts": _schema(("discount_id", L), ("discount_name", S), ("kind", S),
                         ("rate", RATE), ("amount", MONEY), ("active", B)),
    "rate_bands": _schema(("band_id", L), ("min_amount", MONEY), ("max_amount", MONEY),
                          ("rate", RATE)),
    "customers": _schema(("customer_id", L), ("customer_type", S), ("full_name", S),
                         ("document_id", S), ("email", S), ("phone", S),
                         ("registered_on", D)),
    "accounts": _schema(("account_id", L), ("customer_id", L), ("account_number", S),
                        ("account_type", S), ("currency", S), ("balance", MONEY),
                        ("status", S), ("opened_on", D), ("closed_on", D),
                        ("interest_rate", RATE)),
    "account_changes": _schema(("change_id", L), ("account_id", L), ("changed_at", TS),
                               ("balance", MONEY), ("status", S), ("closed_on", D)),
    "cards": _schema(("card_id", L), ("customer_id", L), ("account_id", L),
                     ("card_number", S), ("card_type_id", L), ("category", S),
                     ("level", I), ("brand", S), ("opening_amount", MONEY),
                     ("balance", MONEY), ("credit_limit", MONEY), ("status", S),
                     ("issued_on", D), ("expires_on", D), ("branch_id", L),
                     ("discount_periods", T.ArrayType(DISCOUNT_PERIOD, True))),
    "fees": _schema(("fee_id", L), ("card_id", L), ("fee_type", S), ("base_amount", MONEY),
                    ("discount_id", L), ("final_amount", MONEY), ("instalment_count", I),
                    ("issued_on", D), ("due_on", D), ("status", S), ("active", B)),
    "payments": _schema(("payment_id", L), ("fee_id", L), ("card_id", L), ("account_id", L),
                        ("amount", MONEY), ("paid_at", TS), ("status", S), ("method", S),
                        ("payment_type", S), ("reference", S), ("employee_id", L),
                        ("branch_id", L), ("note", S),
                        ("status_changes", T.ArrayType(STATUS_CHANGE, True))),
    "card_movements": _schema(("movement_id", L), ("card_id", L), ("kind", S),
                              ("amount", MONEY), ("ts", TS), ("ingested_at", TS),
                              ("instalments", I), ("channel", S), ("merchant", S)),
    "loans": _schema(("loan_id", L), ("account_id", L), ("loan_type", S), ("principal", MONEY),
                     ("annual_rate", RATE), ("term_months", I), ("disbursed_on", D),
                     ("remaining", MONEY), ("status", S),
                     ("instalments", T.ArrayType(LOAN_INSTALMENT, True))),
    "transfers": _schema(("transfer_id", L), ("reference", S), ("source_account_id", L),
                         ("dest_account_id", L), ("amount", MONEY), ("currency", S),
                         ("ts", TS), ("ingested_at", TS)),
    "interest_charges": _schema(("charge_id", L), ("card_id", L), ("charged_on", D), ("amount", MONEY)),
    "credit_instalments": _schema(("instalment_id", L), ("movement_id", L), ("card_id", L), ("n", I),
                                  ("due_on", D), ("amount", MONEY), ("status", S)),
    "instalment_payments": _schema(("instalment_payment_id", L), ("instalment_id", L), ("paid_on", D),
                                   ("amount", MONEY)),
}

# Primary key (first column) of each table.
KEYS = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Lookups hold a fixed, small number of rows whatever the scale.
LOOKUPS = ("card_types", "discounts", "rate_bands")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table under ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy, typed access to every table of one data folder.

    ``Tables(spark, root).cards`` scans ``root/cards.parquet`` with the
    declared schema. Individual tables can be overridden (for example by the
    next snapshot produced by a job) with :meth:`replace`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise AttributeError(f"no frame for {name} and no root folder")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def table_job(fn):
    """Let a job written against :class:`Tables` also be called as ``fn(spark, root, ...)``.

    ``root`` is the folder holding the tables; the job reads them lazily with
    their declared schemas.
    """
    @functools.wraps(fn)
    def wrapper(first, *args, **kwargs):
        if isinstance(first, SparkSession):
            root, *rest = args
            return fn(Tables(first, root), *rest, **kwargs)
        return fn(first, *args, **kwargs)
    return wrapper
