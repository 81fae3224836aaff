"""Operators on small hand-built rows: the documented cases and their edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from orderpay.operators import (
    in_year,
    with_total,
)
from orderpay.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def payments_df(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)


def order(order_id, price=10.0, qty=1, created=ts(2025, 5, 1), state="SP", product="p", customer=1):
    return (order_id, product, price, qty, created, state, customer)


def payment(order_id, method="PIX", approved=False, fraud=False, score=0.1, processed=ts(2025, 5, 2),
            amount=10.0, check=True):
    return (order_id, method, amount, approved, processed, (fraud, score) if check else None)


def test_total_documented_cases(spark):
    df = orders_df(spark, [order("lamp", 12.25, 4), order("desk", 310.0, 1), order("none", 8.5, 0)])
    got = {r.order_id: r.total_amount for r in with_total(df).collect()}
    assert got == {"lamp": 49.0, "desk": 310.0, "none": 0.0}
    assert with_total(df).columns == [*ORDERS_SCHEMA.fieldNames(), "total_amount"]
    assert dict(with_total(df).dtypes)["total_amount"] == "double"


def test_total_widens_exactly_whatever_ansi(spark):
    df = orders_df(spark, [order("a", 19.99, 3), order("b", None, 3), order("c", 5.0, None),
                           order("d", 2.5, -1), order("e", 0.0, 7)])
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            got = {r.order_id: r.total_amount for r in with_total(df).collect()}
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert got["a"] == 59.96999931335449
        assert got["b"] is None and got["c"] is None
        assert got["d"] == -2.5 and got["e"] == 0.0


def test_year_documented_cases(spark):
    df = orders_df(spark, [order(f"{year}/{month}", created=ts(year, month, 9))
                           for year in (2022, 2024, 2026) for month in (2, 7)])
    assert sorted(r.order_id for r in in_year(df, 2024).collect()) == ["2024/2", "2024/7"]


def test_year_edges_and_nulls(spark):
    df = orders_df(spark, [
        order("first", created=ts(2025, 1, 1, 0, 0, 0, 0)),
        order("last", created=ts(2025, 12, 31, 23, 59, 59, 999999)),
        order("next", created=ts(2026, 1, 1)),
        order("before", created=ts(2024, 12, 31, 23, 59, 59, 999999)),
        order("none", created=None),
    ])
    assert sorted(r.order_id for r in in_year(df, 2025).collect()) == ["first", "last"]


def test_year_follows_the_chosen_time_zone(spark):
    instant = dt.datetime(2025, 1, 1, 1, 0, tzinfo=UTC)
    df = spark.createDataFrame([Row(order_id="x", created_at=instant)])
    assert in_year(df, 2025, "UTC").count() == 1
    assert in_year(df, 2024, "America/Sao_Paulo").count() == 1
    assert in_year(df, 2025, "America/Sao_Paulo").count() == 0
