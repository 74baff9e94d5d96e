"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="session")
def rng():
    return random.Random(3)


@pytest.fixture(scope="session")
def odd_docs(spark, rng):
    """Nulls in any column, blank, repeated and very long texts, repeated ids, clashing names."""
    long = words(rng, 20_000)
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4),
            (None, "one two", "en", None, 7), (4, "one two", None, "b", 7), (4, "one two", None, "b", 7),
            (4, "Other text é", "en", "b", 12), (5, long, "en", "a", len(long)),
            (6, long + " end", "en", "c", len(long) + 4), (7, "x" * 300_000 + "1", "en", "c", 300_001)]
    clash = ["size", "shard", "slot", "key", "spans", "toxicity", "row", "_slice", "taken"]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", *[f"'kept' as `{c}`" for c in clash])


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
