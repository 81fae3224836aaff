"""Reviews of fraud verdicts and repeat orders on small rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from orderpay.operators.reviews import doubtful_fraud_verdicts, repeat_orders
from orderpay.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA

START = datetime(2025, 3, 1)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(order, "x", 1.0, 1, None if day is None else START + timedelta(days=day), "SP", customer)
         for order, customer, day in rows], ORDERS_SCHEMA)


def _payments(spark, rows):
    return spark.createDataFrame(
        [(order, "PIX", 1.0, approved, None if day is None else START + timedelta(days=day), (fraud, 0.5))
         for order, approved, fraud, day in rows], PAYMENTS_SCHEMA)


@pytest.fixture(scope="module")
def orders(spark):
    return _orders(spark, [("a", 1, 0), ("a", 1, 0), ("b", 1, 0), ("c", 1, 5), ("d", 2, 0), ("e", None, 0),
                           ("f", 1, 95), ("g", 2, None)])


def test_only_other_orders_settled_before_count(spark, orders):
    payments = _payments(spark, [
        ("a", True, False, 2), ("a", True, False, 9), ("b", True, False, 2), ("c", True, None, 1),
        ("c", False, True, 2), ("c", False, True, 3), ("c", False, True, 3), ("a", False, True, 3),
        ("b", False, True, 3), ("c", False, True, None), ("d", False, True, 9), ("e", False, True, 9),
        (None, False, True, 9)])
    found = doubtful_fraud_verdicts(orders, payments).collect()
    assert sorted((r.order_id, r.earlier_orders, r.last_order_id) for r in found) == [
        ("a", 1, "b"), ("b", 1, "a"), ("c", 2, "a"), ("c", 2, "a")]
    assert {r.last_settled_at for r in found} == {START + timedelta(days=2)}


def test_orders_of_one_moment_do_not_follow_each_other(spark, orders):
    payments = _payments(spark, [("a", False, False, 1), ("b", False, False, 1), ("b", True, None, 1),
                                 ("c", False, True, 5)])
    got = {(r.month, r.outcome): (r.orders, r.ordered_again) for r in repeat_orders(orders, payments).collect()}
    assert got == {
        (date(2025, 3, 1), "lost"): (1, 1), (date(2025, 3, 1), "recovered"): (1, 1),
        (date(2025, 3, 1), "not_declined"): (2, 1),  # c is followed by f after exactly 90 days; d by none
        (date(2025, 6, 1), "not_declined"): (1, 0)}
    assert repeat_orders(orders.where("false"), payments).count() == 0
