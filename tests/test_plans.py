"""Plan shape: pushdown, pruning, top-k and no Python in the hot path."""

from __future__ import annotations

from orderpay.plans import queries as q


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _scan(plan: str, table: str) -> str:
    """The formatted block of the scan of ``table``."""
    for block in plan.split("\n\n"):
        if "Scan parquet" in block and f"{table}.parquet" in block:
            return block
    raise AssertionError(f"no scan of {table}")


def test_year_range_reaches_the_scan(spark, sf001):
    plan = _plan(q.orders_of_year(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2025-01-01" in plan
    assert "LessThan(created_at,2026-01-01" in plan
