"""Spot card testing: bursts of many payment attempts on one order, as they arrive.

Attempts of one order form a burst while each follows the one before within
the gap.  That is a session window.  It has no watermark, since
payments may arrive months late and all count, so the state keeps one small row
per run of attempts for good.  Late attempts can extend or join earlier bursts;
each micro-batch therefore replaces the list of bursts, which is short.

One order may take a large share of all attempts.  Each task first merges its own
attempts into runs, so that such an order is shuffled as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderpay.sources.sinks import write_parquet

GAP = timedelta(hours=6)
LEAST_ATTEMPTS = 10


def _merge_runs(gap: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(["order_id", "at"])
            goes_on = (batch["order_id"] == batch["order_id"].shift()) & (batch["at"].diff() < gap)
            yield batch.groupby((~goes_on).cumsum()).agg(
                order_id=("order_id", "first"), first=("at", "min"), last=("at", "max"),
                attempts=("at", "size"), declined=("declined", "sum"))

    return merge


def payment_bursts(payments: DataFrame, *, gap: timedelta = GAP,
                   least_attempts: int = LEAST_ATTEMPTS) -> DataFrame:
    """Runs of at least ``least_attempts`` attempts on one order, each less than ``gap`` apart.

    Works on a table as on a stream.  Attempts without order id or time are
    left out, and repeated rows each count.
    """
    micros = gap // timedelta(microseconds=1)
    runs = payments.where("order_id IS NOT NULL AND processed_at IS NOT NULL").select(
        "order_id", F.unix_micros("processed_at").alias("at"),
        F.coalesce(~F.col("approved"), F.lit(False)).cast("long").alias("declined"),
    ).mapInPandas(_merge_runs(micros), "order_id string, first long, last long, attempts long, declined long")
    # A session window also takes in what follows after exactly its gap.
    open_for = F.concat((F.col("last") - F.col("first") + micros - 1).cast("string"), F.lit(" microseconds"))
    bursts = runs.groupBy(
        "order_id", F.session_window(F.timestamp_micros("first"), open_for).alias("_run"),
    ).agg(F.timestamp_micros(F.max("last")).alias("ended_at"), F.sum("attempts").alias("attempts"),
          F.sum("declined").alias("declined"))
    return bursts.where(F.col("attempts") >= least_attempts).select(
        "order_id", F.col("_run.start").alias("started_at"), "ended_at", "attempts", "declined")


def start_burst_stream(payments: DataFrame, sink_path: str, checkpoint_path: str, *,
                       available_now: bool = True, gap: timedelta = GAP,
                       least_attempts: int = LEAST_ATTEMPTS) -> StreamingQuery:
    """Keep the Parquet table at ``sink_path`` equal to the bursts among all ``payments`` so far.

    ``payments`` is a stream.  Its progress and the runs are kept under
    ``checkpoint_path``: a restarted query goes on from there, and a
    micro-batch that was cut short is written anew, so no attempt is lost or
    counted twice.
    """
    bursts = payment_bursts(payments, gap=gap, least_attempts=least_attempts)
    writer = bursts.writeStream.outputMode("complete").option(
        "checkpointLocation", checkpoint_path,
    ).foreachBatch(lambda found, _: write_parquet(found, sink_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
