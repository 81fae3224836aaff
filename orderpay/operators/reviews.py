"""Reviews of fraud thresholds, fraud verdicts and what false declines cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.functions.columns import MONEY_UNITS, exact_sum, money_units, outcome_is, utc_date
from orderpay.operators.attempts import decline_recovery

STEPS = 100
REPEAT_DAYS = 90


def _with_buyer(orders: DataFrame) -> DataFrame:
    """``order_id``, its smallest ``customer_id`` and earliest time ``at``, for orders with a customer."""
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("created_at").alias("at"),
    ).where("customer_id IS NOT NULL AND order_id IS NOT NULL")


def fraud_thresholds(payments: DataFrame) -> DataFrame:
    """For each fraud score from 0.00 to 1.00: what declining from there on stops and lets pass.

    Payments without a verdict or a score are left out.  Each payment is counted once,
    at the highest threshold it reaches; the thresholds below are running totals of 101 rows.
    """
    score, fraud = F.col("fraud_check.score").cast("double"), F.col("fraud_check.is_fraud")
    near = F.floor(F.least(F.greatest(score, F.lit(-1.0)), F.lit(1.0)) * STEPS).cast("int")
    # Multiplying may round across a threshold, so its neighbours are compared too.
    reached = F.array_max(F.filter(F.array(F.lit(-1), near - 1, near, near + 1), lambda k: (k < 0) | (
        (k <= STEPS) & (score >= k / STEPS))))
    judged = payments.where(fraud.isNotNull() & score.isNotNull() & ~F.isnan(score))
    kinds = {"fraud": fraud, "legitimate": ~fraud}
    levels = judged.groupBy(F.greatest(reached, F.lit(-1)).alias("level")).agg(
        *[F.count_if(of_kind).alias(kind) for kind, of_kind in kinds.items()],
        *[F.sum(F.when(of_kind, money_units(F.col("amount")))).alias(f"{kind}_amount")
          for kind, of_kind in kinds.items()])
    steps = payments.sparkSession.range(-1, STEPS + 1).select(F.col("id").cast("int").alias("level"))
    down, everything = Window.orderBy(F.desc("level")), Window.partitionBy()

    def total(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    counts = [c for kind in kinds for c in (
        total(kind, down).alias(f"{kind}_stopped"),
        (total(kind, everything) - total(kind, down)).alias(f"{kind}_passed"))]
    amounts = [(total(f"{kind}_amount", down).cast("double") / MONEY_UNITS).alias(
        f"{kind}_amount_stopped") for kind in kinds]
    return steps.join(levels, "level", "left").select(
        (F.col("level") / STEPS).cast("decimal(3,2)").alias("threshold"), *counts, *amounts,
    ).where("threshold >= 0")


def lost_customers(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Customers with an order of ``year`` lost to a false decline, and whether they came back.

    Lost orders are the unpaid ones of :func:`decline_recovery`.  An order belongs to its
    smallest customer id and to its earliest time.  ``came_back`` tells whether the latest paid
    order, of any year, is later than the latest lost one.
    """
    lost = decline_recovery(orders, payments, year).where(~F.col("paid")).select(
        "order_id", "total_amount", F.lit(True).alias("lost"))
    paid = payments.where("approved").select("order_id").distinct().withColumn("paid", F.lit(True))
    each = _with_buyer(orders).join(lost, "order_id", "left").join(paid, "order_id", "left")
    return each.where("lost OR paid").groupBy("customer_id").agg(
        F.count("lost").alias("lost_orders"), exact_sum(F.col("total_amount")).alias("lost_value"),
        F.max(F.when(F.col("lost"), F.col("at"))).alias("last_lost_at"),
        F.count("paid").alias("paid_orders"),
        F.max(F.when(F.col("paid"), F.col("at"))).alias("last_paid_at"),
    ).where("lost_orders > 0").withColumn(
        "came_back", F.coalesce(F.col("last_paid_at") > F.col("last_lost_at"), F.lit(False)))


def doubtful_fraud_verdicts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments declined as fraud whose buyer had settled other orders before.

    An order is settled by its first approved payment that was judged legitimate.  Repeated
    payment rows are kept.  ``earlier_orders`` counts the other orders settled before the
    payment, and ``last_order_id`` and ``last_settled_at`` are those of the latest (of several,
    the smallest id).

    A customer's settled orders divide time into stretches that know what came before, and a
    payment is joined to the one it falls in.  So an order with very many attempts is only ever
    on the side of the join that can be split.
    """
    settled = payments.where(outcome_is(approved=True, fraud=False)).groupBy("order_id").agg(
        F.min("processed_at").alias("settled_at"))
    owned = _with_buyer(orders).drop("at").join(settled, "order_id", "left")
    in_time = Window.partitionBy("customer_id").orderBy("settled_at", F.desc("order_id"))
    one = F.struct("order_id", "settled_at")
    stretches = owned.where("settled_at IS NOT NULL").select(
        F.col("customer_id").alias("buyer"), F.row_number().over(in_time).cast("long").alias("so_far"),
        one.alias("latest"), F.lag(one).over(in_time).alias("one_before"),
        F.lead("settled_at").over(in_time).alias("until"))
    declined = payments.where(outcome_is(approved=False, fraud=True)).where("processed_at IS NOT NULL")
    # Only a join that shuffles both its sides can be split where one order has most of the
    # payments.  The orders lie by id already, so they are dealt otherwise in between.
    dealt = owned.repartition("order_id", "customer_id")
    placed = declined.join(dealt, "order_id").join(
        stretches, F.expr("customer_id = buyer AND latest.settled_at < processed_at "
                          "AND (until IS NULL OR processed_at <= until)"))
    own_before = F.coalesce(F.col("settled_at") < F.col("processed_at"), F.lit(False)).cast("long")
    last = F.when(F.col("latest.order_id") == F.col("order_id"), F.col("one_before")).otherwise(
        F.col("latest"))
    return placed.select(
        "order_id", "customer_id", "payment_method", "amount", "processed_at",
        (F.col("so_far") - own_before).alias("earlier_orders"),
        last["order_id"].alias("last_order_id"), last["settled_at"].alias("last_settled_at"),
    ).where("earlier_orders > 0")


def repeat_orders(orders: DataFrame, payments: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Per month and outcome, how many orders were followed by another of the same customer.

    The outcome tells whether a legitimate payment of the order was declined, and if so whether
    the order was ``recovered`` by an approved one or ``lost``.  The other order comes later, by
    at most ``days``; orders of the same moment do not follow each other.
    """
    fate = payments.groupBy("order_id").agg(
        F.bool_or(outcome_is(approved=False, fraud=False)).alias("hit"),
        F.bool_or("approved").alias("paid")).where("hit")
    outcome = F.when(F.col("hit").isNull(), "not_declined").when(F.col("paid"), "recovered").otherwise("lost")
    known = _with_buyer(orders).where("at IS NOT NULL").withColumn(
        "period", F.floor(F.unix_seconds("at") / (days * 86_400)))
    names = ["not_declined", "recovered", "lost"]
    # Orders of one moment are counted together, so the next row of a customer is later.
    moments = known.join(fate, "order_id", "left").groupBy("customer_id", "period", "at").agg(
        *[F.count_if(outcome == name).alias(name) for name in names])
    # Busy customers are split into periods of that many days.  What follows in time lies in the
    # same period or is the first of the next, of which each period gets a copy that counts for nothing.
    firsts = known.groupBy("customer_id", (F.col("period") - 1).alias("period")).agg(
        F.min("at").alias("at"), *[F.lit(0).cast("long").alias(name) for name in names])
    moments = moments.unionByName(firsts)
    following = F.lead("at").over(Window.partitionBy("customer_id", "period").orderBy("at"))
    again = F.coalesce(
        F.unix_micros(following) - F.unix_micros("at") <= days * 86_400_000_000, F.lit(False))
    return (
        moments.withColumn("again", again)
        .unpivot(["at", "again"], names, "outcome", "n").where("n > 0")
        .groupBy(F.trunc(utc_date("at"), "month").alias("month"), "outcome")
        .agg(F.sum("n").alias("orders"),
             F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).alias("ordered_again"))
        .withColumn("repeat_rate", F.col("ordered_again") / F.col("orders"))
    )
