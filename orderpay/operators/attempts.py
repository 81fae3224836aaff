"""Questions about payment attempts beyond the report.

What became of the orders behind false declines, whether orders and payments
agree, which payments belong to no order, and how the share of false declines
moves.  One order may take a large share of all attempts, so attempts are
summed per order before any join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.functions.columns import outcome_is, total_amount, utc_date
from orderpay.operators.orders import in_year, with_total

SETTLED_WITHIN = 0.01


def decline_trend(payments: DataFrame) -> DataFrame:
    """Share of legitimate attempts declined, per UTC month and payment method.

    ``rate_change`` compares with the calendar month directly before, and is
    null if the method had no legitimate attempt then.  Attempts of unknown
    status, verdict or time are left out; a null method is one of its own.
    """
    legitimate = payments.where(
        ~F.col("fraud_check.is_fraud") & F.col("approved").isNotNull()
        & F.col("processed_at").isNotNull())
    monthly = legitimate.groupBy(
        F.trunc(utc_date("processed_at"), "month").alias("month"), "payment_method",
    ).agg(
        F.count(F.lit(1)).alias("legitimate_attempts"), F.count_if(~F.col("approved")).alias("declined"),
    ).withColumn("decline_rate", F.col("declined") / F.col("legitimate_attempts"))
    by_method = Window.partitionBy("payment_method").orderBy("month")
    follows = F.lag("month").over(by_method) == F.add_months("month", -1)
    return monthly.withColumn(
        "rate_change", F.when(follows, F.col("decline_rate") - F.lag("decline_rate").over(by_method)))


def decline_recovery(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Each order of the year with a false decline: was it paid after all, and what is it worth?

    One row per order id.  ``paid`` is true if any attempt was approved, at any
    time.  Where an order was exported more than once, its largest total counts.
    """
    declined, approved = outcome_is(approved=False, fraud=False), F.col("approved")
    attempts = payments.where(declined | approved).groupBy("order_id").agg(
        F.count_if(declined).alias("declined_attempts"),
        F.min(F.when(declined, F.col("processed_at"))).alias("first_declined_at"),
        F.bool_or(approved).alias("paid"),
        F.min(F.when(approved, F.col("processed_at"))).alias("first_approved_at"),
    ).where("declined_attempts > 0")
    totals = with_total(in_year(orders, year)).groupBy("order_id").agg(
        F.max("total_amount").alias("total_amount"))
    return attempts.join(totals, "order_id")


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id of either table, the order's total against its approved payments.

    Payment rows equal in every column are one payment delivered twice.  The
    total is null if the order's rows disagree on it, and the approved amount
    if one of its payments has none.  ``status`` is ``no_order``, ``unclear``,
    ``settled`` (within a cent), ``underpaid`` or ``overpaid``.
    """
    total = total_amount()
    ordered = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.when((F.count(total) == F.count(F.lit(1))) & (F.min(total) == F.max(total)), F.min(total))
        .alias("order_total"),
        F.lit(True).alias("_ordered"))
    # Only approved payments keep their columns, so that all others of an
    # order melt into one row before they are shuffled.
    payment = F.when(F.col("approved"), F.struct(*[c for c in payments.columns if c != "order_id"]))
    paid = payments.where("order_id IS NOT NULL").select(
        "order_id", payment.alias("_payment")).distinct().groupBy("order_id").agg(
        F.sum(F.col("_payment.amount").cast("double")).alias("_sum"),
        F.count("_payment").alias("_payments"), F.count("_payment.amount").alias("_amounts"))
    both = ordered.join(paid, "order_id", "full").withColumn(
        "approved_amount",
        F.when(F.coalesce("_payments", F.lit(0)) == 0, F.lit(0.0))
        .when(F.col("_payments") == F.col("_amounts"), F.col("_sum")))
    missing = F.col("approved_amount") - F.col("order_total")
    return both.select(
        "order_id", "order_total", "approved_amount",
        F.when(F.col("_ordered").isNull(), "no_order")
        .when(missing.isNull(), "unclear")
        .when(F.abs(missing) <= SETTLED_WITHIN, "settled")
        .when(missing < 0, "underpaid")
        .otherwise("overpaid").alias("status"))


def _plain_id(order_id: str) -> Column:
    return F.translate(F.trim(order_id), string.ascii_uppercase, string.ascii_lowercase)


def unmatched_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments whose order id equals no order's id, with the order they most likely mean.

    ``reason`` is ``missing_id`` (null or blank), ``misspelled_id`` (an order has
    this id but for case and outer spaces; the smallest such id is
    ``suggested_order_id``) or ``no_order``.  Each distinct id is looked up
    once, however many payments carry it.
    """
    known = orders.select("order_id").where("order_id IS NOT NULL")
    suggestions = known.groupBy(_plain_id("order_id").alias("_plain")).agg(
        F.min("order_id").alias("suggested_order_id"))
    blank = F.coalesce(F.col("_plain") == "", F.lit(True))
    unmatched = (
        payments.select("order_id").distinct().join(known, "order_id", "left_anti")
        .withColumn("_plain", _plain_id("order_id"))
        .join(suggestions, "_plain", "left")
        .select(
            F.col("order_id").alias("_id"),
            F.when(blank, "missing_id").when(F.col("suggested_order_id").isNotNull(), "misspelled_id")
            .otherwise("no_order").alias("reason"),
            F.when(~blank, F.col("suggested_order_id")).alias("suggested_order_id"))
    )
    return payments.join(unmatched, F.col("order_id").eqNullSafe(F.col("_id"))).select(
        "order_id", "payment_method", "amount", "approved", "processed_at", "reason",
        "suggested_order_id")
