"""Questions about what happens in which order: open orders, surges of declines, retries.

Each needs running totals or neighbours over time, where one order, one payment
method or one day may own a large share of the rows.  So time is cut into short
spans.  Windows run within a span only; each span is then reduced to one row,
and only these rows, bounded by the calendar, are put in order as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.functions.columns import MONEY_UNITS, money_units, outcome_is, utc_date
from orderpay.operators.orders import with_total

HOUR = 3_600
BUSY_SHARE = 0.001


def _span(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds)


def _earlier(*keys: str, by: str) -> Window:
    return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)


def open_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC day, the orders waiting for payment at its end, their value, and the most at any moment.

    An order waits from its earliest creation until its earliest approved payment, or for
    good.  Its value is its largest total, null counting as 0.  There is a row for every
    day from the first to the last on which an order was placed.
    """
    placed = with_total(orders.where("order_id IS NOT NULL")).groupBy("order_id").agg(
        F.min("created_at").alias("placed"),
        money_units(F.max(F.coalesce("total_amount", F.lit(0.0)))).alias("value"),
    ).where("placed IS NOT NULL")
    paid = payments.where("approved").groupBy("order_id").agg(F.min("processed_at").alias("paid"))
    waits = placed.join(paid, "order_id", "left").where("paid IS NULL OR paid > placed")
    changes = waits.select(F.inline(F.array(
        F.struct(F.col("placed").alias("at"), F.lit(1).alias("n"), F.col("value")),
        F.struct(F.col("paid").alias("at"), F.lit(-1).alias("n"), (-F.col("value")).alias("value")),
    ))).where("at IS NOT NULL").groupBy("at").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    hours = (
        changes.withColumn("hour", _span("at", HOUR))
        .withColumn("so_far", F.sum("n").over(Window.partitionBy("hour").orderBy("at")))
        .groupBy("hour").agg(F.sum("n").alias("n"), F.sum("value").alias("value"),
                             F.max("so_far").alias("most"), F.min("at").alias("first"))
    )
    before = F.coalesce(F.sum("n").over(_earlier(by="hour")), F.lit(0))
    # What was open before the hour counts for its day, unless it changed as the day began.
    as_day_begins = F.unix_micros("first") % (24 * HOUR * 1_000_000) == 0
    days = hours.withColumn("before", before).groupBy(utc_date("first").alias("day")).agg(
        F.sum("n").alias("n"), F.sum("value").alias("value"),
        F.max(F.col("before") + F.when(as_day_begins, F.col("most")).otherwise(
            F.greatest("most", F.lit(0)))).alias("peak"))
    calendar = placed.agg(F.min(utc_date("placed")).alias("first"), F.max(utc_date("placed")).alias(
        "last")).where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    until = Window.orderBy("day")
    waiting = F.coalesce(F.sum("n").over(until), F.lit(0))
    return calendar.join(days, "day", "left").select(
        "day", waiting.alias("waiting"),
        (F.coalesce(F.sum("value").over(until), F.lit(0)).cast("double") / MONEY_UNITS).alias(
            "waiting_value"),
        F.coalesce("peak", waiting).alias("peak_waiting"))


def decline_surges(payments: DataFrame) -> DataFrame:
    """Per payment method, the period in which legitimate attempts were declined most beyond the usual.

    A period's ``excess`` is its declined attempts less ``usual_rate``, the method's share of
    declined attempts over all time, times its attempts.  Of equal periods the one that
    starts, then ends, earliest counts; methods without an excess have no row.
    """
    legitimate = payments.where(~F.col("fraud_check.is_fraud") & F.col("approved").isNotNull()
                                & F.col("processed_at").isNotNull())
    counts = [F.count(F.lit(1)).alias("n"), F.count_if(~F.col("approved")).alias("d")]
    usual = legitimate.groupBy(F.col("payment_method").alias("method")).agg(
        counts[0].alias("all"), counts[1].alias("all_declined"))
    moments = legitimate.groupBy("payment_method", F.unix_micros("processed_at").alias("at")).agg(
        *counts).join(usual, F.col("payment_method").eqNullSafe(F.col("method"))).drop("payment_method")

    def score(declined: Column, attempts: Column) -> Column:
        """The excess times all attempts of the method, a whole number."""
        whole = "decimal(19,0)"
        return (F.col("all").cast(whole) * declined.cast(whole)
                - F.col("all_declined").cast(whole) * attempts.cast(whole)).cast("decimal(38,0)")

    def point(n: Column, d: Column, at: Column) -> Column:
        return F.struct(score(d, n).alias("score"), at.alias("at"), n.alias("n"), d.alias("d"))

    def period(start: Column, end: Column) -> Column:
        """Larger is better: more excess, then an earlier start, then an earlier end."""
        return F.struct((end["score"] - start["score"]).alias("score"), (-start["at"]).alias("start"),
                        end["at"].alias("end"), (end["n"] - start["n"]).alias("n"),
                        (end["d"] - start["d"]).alias("d"))

    # Within an hour, totals are counted from its start; ends have negative times, so that
    # the largest is the earliest.
    hour = F.floor(F.col("at") / (HOUR * 1_000_000))
    so_far = Window.partitionBy("method", "hour").orderBy("at")
    n, d, at = F.col("so_far_n"), F.col("so_far_d"), F.col("at")
    points = moments.withColumn("hour", hour).withColumns(
        {"so_far_n": F.sum("n").over(so_far), "so_far_d": F.sum("d").over(so_far)},
    ).withColumns({"start": point(n - F.col("n"), d - F.col("d"), at), "end": point(n, d, -at)})
    hours = points.withColumn("best", period(F.min("start").over(so_far), F.col("end"))).groupBy(
        "method", "all", "all_declined", "hour").agg(
        F.sum("n").alias("n"), F.sum("d").alias("d"), F.min("start").alias("start"),
        F.max("end").alias("end"), F.max("best").alias("best"))
    earlier = _earlier("method", by="hour")
    before = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "d")}
    placed = hours.withColumns({"before_n": before["n"], "before_d": before["d"]}).withColumns({
        c: point(F.col("before_n") + F.col(c)["n"], F.col("before_d") + F.col(c)["d"], F.col(c)["at"])
        for c in ("start", "end")})
    across = period(F.min("start").over(earlier), F.col("end"))
    best = placed.withColumn("across", across).groupBy("method", "all", "all_declined").agg(
        F.greatest(F.max("best"), F.max(F.when(F.col("across.score").isNotNull(), F.col("across")))
                   ).alias("best"))
    return best.where("best.score > 0").select(
        F.col("method").alias("payment_method"),
        F.timestamp_micros(-F.col("best.start")).alias("started_at"),
        F.timestamp_micros(-F.col("best.end")).alias("ended_at"),
        F.col("best.n").alias("attempts"), F.col("best.d").alias("declined"),
        (F.col("all_declined") / F.col("all")).alias("usual_rate"),
        (F.col("best.score").cast("double") / F.col("all")).alias("excess"))


def _busy_orders(attempts: DataFrame) -> list[str]:
    """Every order id with more than ``BUSY_SHARE`` of the attempts, and perhaps a few others.

    There are never more than ``1 / BUSY_SHARE``, whatever the size of the table.
    """
    found = attempts.select("order_id").stat.freqItems(["order_id"], BUSY_SHARE).first()
    return found[0] or []


def retries(payments: DataFrame) -> DataFrame:
    """What follows a false decline: per method, whether and how the order was tried again.

    Rows equal in every column are one attempt.  The attempts of an order follow each
    other by time, then method, status and verdict.  Attempts without an order id or a time are
    left out.

    An order's attempts are put in order as a whole, but those of a busy order hour by
    hour, so that no order fills a task.
    """
    known = payments.where("order_id IS NOT NULL AND processed_at IS NOT NULL")
    hit = F.coalesce(outcome_is(approved=False, fraud=False), F.lit(False))
    # Only false declines are counted, so only they need all columns to tell copies apart.
    rest = [c for c in payments.columns if c not in ("order_id", "processed_at", "payment_method", "approved")]
    attempts = known.select(
        "order_id",
        F.when(F.col("order_id").isin(_busy_orders(known)), _span("processed_at", HOUR)).alias("hour"),
        F.struct("processed_at", "payment_method", "approved", "fraud_check.is_fraud",
                 F.when(hit, F.struct(*rest)).alias("declined")).alias("attempt"))
    following = F.lead("attempt").over(Window.partitionBy("order_id", "hour").orderBy("attempt"))
    # Copies lie side by side, and the last one counts.  What follows the last attempt of a busy
    # order's hour is in a later hour.
    within = attempts.withColumn("next", following).where(
        "NOT attempt <=> next AND (next IS NOT NULL OR hour IS NULL)")
    hours = attempts.where("hour IS NOT NULL").groupBy("order_id", "hour").agg(
        F.min("attempt").alias("first"), F.max("attempt").alias("attempt"))
    between = hours.withColumn("next", F.lead("first").over(
        Window.partitionBy("order_id").orderBy("hour")))
    steps = within.select("attempt", "next").unionByName(between.select("attempt", "next"))
    return steps.where("attempt.declined IS NOT NULL").groupBy(
        F.col("attempt.payment_method").alias("declined_method"),
        F.col("next").isNotNull().alias("retried"), F.col("next.payment_method").alias("next_method"),
    ).agg(F.count(F.lit(1)).alias("declines"),
          F.count_if(F.col("next.approved")).alias("approved_next"))
