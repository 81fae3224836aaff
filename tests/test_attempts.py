"""Questions about payment attempts, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest

from orderpay.operators import (
    decline_recovery,
    decline_trend,
    reconcile_payments,
    timeline,
    unmatched_payments,
)
from orderpay.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA
from orderpay.sources.order_repair import repair_order_lines
from orderpay.streaming import payment_bursts

NOON = dt.datetime(2025, 5, 1, 12)


def payments_of(spark, *rows):
    """Rows of order id, approved, fraud verdict, amount, time and method; all but the id optional."""
    defaults = (None, False, False, 10.0, NOON, "PIX")
    full = [(*row, *defaults[len(row):]) for row in rows]
    return spark.createDataFrame(
        [(id, method, amount, approved, at, None if fraud is None else (fraud, 0.1))
         for id, approved, fraud, amount, at, method in full], PAYMENTS_SCHEMA)


def orders_of(spark, *rows):
    return spark.createDataFrame(
        [(id, "mesa", price, quantity, at, "SP", 7) for id, price, quantity, at in rows], ORDERS_SCHEMA)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_trend_compares_adjacent_months_in_utc(spark):
    january, march, april = dt.datetime(2025, 1, 31, 23, 59), dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 9)
    paid = payments_of(
        spark, ("a", False, False, 1.0, january), ("a", True, False, 1.0, march),
        ("a", False, False, 1.0, march), ("b", False, False, 1.0, april), ("b", False, False, 1.0, april, None),
        ("b", None, False, 1.0, april), ("b", False, None, 1.0, april), ("b", False, True, 1.0, april),
        ("b", False, False, 1.0, None))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = bag(decline_trend(paid).selectExpr("string(month)", "payment_method", "legitimate_attempts",
                                                 "declined", "decline_rate", "rate_change"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == Counter([
        ("2025-01-01", "PIX", 1, 1, 1.0, None), ("2025-03-01", "PIX", 2, 1, 0.5, None),
        ("2025-04-01", "PIX", 1, 1, 1.0, 0.5), ("2025-04-01", None, 1, 1, 1.0, None)])


def test_recovery_counts_attempts_once(spark):
    later = NOON + dt.timedelta(days=90)
    orders = orders_of(spark, ("paid", 2.0, 3, NOON), ("paid", 2.0, 5, NOON), ("lost", None, 1, NOON),
                       ("old", 1.0, 1, dt.datetime(2024, 1, 1)), ("fine", 1.0, 1, NOON), (None, 1.0, 1, NOON))
    paid = payments_of(spark, ("paid",), ("paid",), ("paid", True, True, 1.0, later), ("old",), (None,),
                       ("fine", True), ("lost", False, False, None, None), ("lost", None), ("lost", False, True))
    assert bag(decline_recovery(orders, paid, 2025)) == Counter([
        ("paid", 2, NOON, True, later, 10.0), ("lost", 1, None, False, None, None)])


def test_reconciliation_names_the_difference(spark):
    orders = orders_of(spark, ("even", 10.0, 2, NOON), ("low", 10.0, 2, NOON), ("high", 1.0, 1, NOON),
                       ("twice", 1.0, 1, NOON), ("twice", 1.0, 2, NOON), ("blank", None, 2, NOON),
                       ("unpaid", 0.0, 1, NOON), ("gap", 5.0, 1, NOON), (None, 1.0, 1, NOON))
    later = NOON + dt.timedelta(minutes=1)
    paid = payments_of(
        spark, ("even", True), ("even", True), ("even", True, False, 10.0, later), ("low", True),
        ("low", False, False, 10.0, later), ("high", True, None), ("twice", True), ("gap", True, False, None),
        ("gap", True), ("EVEN", True), ("stray", False), (None, True))
    assert bag(reconcile_payments(orders, paid)) == Counter([
        ("even", 20.0, 20.0, "settled"), ("low", 20.0, 10.0, "underpaid"), ("high", 1.0, 10.0, "overpaid"),
        ("twice", None, 10.0, "unclear"), ("blank", None, 0.0, "unclear"), ("unpaid", 0.0, 0.0, "settled"),
        ("gap", 5.0, None, "unclear"), ("EVEN", None, 10.0, "no_order"), ("stray", None, 0.0, "no_order")])


@pytest.mark.parametrize("busy", [True, False])
def test_retries_follow_within_and_across_hours(spark, monkeypatch, busy):
    if not busy:
        monkeypatch.setattr(timeline, "_busy_orders", lambda attempts: [])
    soon, late = NOON + dt.timedelta(minutes=5), NOON + dt.timedelta(days=40)
    paid = payments_of(
        spark, ("copies",), ("copies",), ("copies", True, False, 10.0, soon, "card"),
        ("copies", True, False, 10.0, soon, "card"),
        ("amounts", False, False, 1.0), ("amounts", False, False, 2.0), ("amounts", None, None, None, late, None),
        ("zeros", False, False, 0.0), ("zeros", False, False, -0.0), ("zeros", False, False, math.nan, soon),
        ("zeros", False, False, math.nan, soon), ("zeros", False, True, 1.0, late, "card"),
        ("last", True, False), ("last", False, False, 1.0, late, None), ("last", False, False, 1.0, None),
        (None,), (None, True, False, 1.0, soon), ("", False, False), ("", True, None, 1.0, late))
    assert bag(timeline.retries(paid)) == Counter([
        ("PIX", True, "card", 2, 1), ("PIX", True, "PIX", 3, 1), ("PIX", True, None, 1, 0),
        (None, False, None, 1, 0)])


def test_retries_shuffle_each_attempt_once(spark, monkeypatch):
    monkeypatch.setattr(timeline, "_busy_orders", lambda attempts: [])
    plan = timeline.retries(payments_of(spark, ("a",)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 1
    assert plan.count("Exchange") == 2, "the other one adds up the counts"


def test_only_orders_with_many_attempts_are_busy(spark):
    ids = spark.range(20_000).selectExpr("if(id % 5 = 0, 'busy', string(id)) AS order_id")
    found = timeline._busy_orders(ids)
    assert "busy" in found
    assert len(found) <= 1 / timeline.BUSY_SHARE
    assert timeline._busy_orders(ids.limit(0)) == []


def test_unmatched_payments_suggest_an_order(spark):
    orders = orders_of(spark, *[(id, 1.0, 1, NOON) for id in ("ab", "ab", "AB ", "é1", " ", None)])
    paid = payments_of(spark, ("ab",), (" aB",), (" aB",), ("É1",), ("",), ("  ",), (" ",), (None,), ("zz",))
    got = bag(unmatched_payments(orders, paid).select("order_id", "reason", "suggested_order_id"))
    assert got == Counter({
        (" aB", "misspelled_id", "AB "): 2, ("É1", "no_order", None): 1, ("", "missing_id", None): 1,
        ("  ", "missing_id", None): 1, (None, "missing_id", None): 1, ("zz", "no_order", None): 1})


def test_repair_mends_known_faults(spark):
    header = "order_id;product;unit_price;quantity;created_at;state;customer_id"
    lines = [  # deliberately damaged
        header, "a;mesa;1,50;2;2025-05-01 12:00:00;SP;7", "b;mesa;1.5;N/A;01/05/2025 12:00;;x",
        "c;mesa;1,234,5;2;31/02/2025 12:00;SP;7", header, "d;mesa;1.5;2;2025-05-01 12:00:00;SP",
        'e;"me;sa";1.5;2;2025-05-01 12:00:00; SP;7', "", "f;mesa;1.5;2;2025-05-01 12:00:00;SP;7;8"]
    table = spark.createDataFrame([("f.csv", n, line) for n, line in enumerate(lines, 1)],
                                  "file_name string, line_number long, line string")
    repaired = repair_order_lines(table)
    got = bag(repaired.where("recovered").drop("file_name", "line_number", "line", "recovered"))
    assert got == Counter([
        ("a", "mesa", 1.5, 2, NOON, "SP", 7, True), ("b", "mesa", 1.5, None, NOON, None, None, True),
        ("c", "mesa", None, 2, None, "SP", 7, True), ("e", "me;sa", 1.5, 2, NOON, " SP", 7, False)])
    assert {r["line_number"] for r in repaired.where("NOT recovered").collect()} == {6, 9}


def test_a_burst_ends_where_the_gap_is_reached(spark):
    six_hours = dt.timedelta(hours=6)
    just_before = six_hours - dt.timedelta(microseconds=1)
    paid = payments_of(spark, ("a", False, False, 1.0, NOON), ("a", None, False, 1.0, NOON + just_before),
                       ("b", False, False, 1.0, NOON), ("b", False, False, 1.0, NOON + six_hours),
                       (None,), ("c", True, False, 1.0, None))
    assert bag(payment_bursts(paid, least_attempts=2)) == Counter([("a", NOON, NOON + just_before, 2, 1)])
