"""Plan shape: reports stay in the JVM, never pair all rows, never funnel into one task."""

from __future__ import annotations

import inspect

import pytest

from cardbank.plans import accounts, cards, customers, fees, integrity, loans, payments, transfers
from cardbank.sources.tables import Tables

MODULES = (customers, payments, fees, cards, accounts, loans, transfers, integrity)
# Reports whose whole plan must be built from JVM expressions.
REPORTS = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in MODULES
           for name, fn in inspect.getmembers(m, inspect.isfunction)
           if fn.__module__ == m.__name__ and not name.startswith("_")
           and list(inspect.signature(fn).parameters)[:1] == ["t"]
           and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[1:])]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, ln in enumerate(lines)
            if "Exchange SinglePartition" in ln and i + 1 < len(lines)]


# What may feed a single-partition exchange: partial aggregates (one row per
# task) and limits (at most k rows per task).
BOUNDED_INPUTS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "LocalLimit",
                  "TakeOrderedAndProject")


@pytest.mark.parametrize("module,name,fn", REPORTS, ids=[f"{m}.{n}" for m, n, _ in REPORTS])
def test_report_plan_shape(spark, sf0001, module, name, fn):
    plan = _plan(fn(Tables(spark, sf0001)))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    for child in _single_partition_inputs(plan):
        assert any(op in child for op in BOUNDED_INPUTS), child


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = payments.completed_payments_by_month(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETED)]" in text
    assert "ReadSchema: struct<amount:decimal(18,2),paid_at:timestamp_ntz,status:string>" in text
