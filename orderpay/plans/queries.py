"""Ready-made queries over a folder of landed tables and deliveries.

Each function takes a SparkSession and a folder holding ``sales_orders``,
``payments`` (typed tables already landed), ``order_files`` and
``payment_files`` (delivered files as tables of lines), each as
``<name>.parquet``, and returns a DataFrame.  Queries that write (landing,
quarantine, the report) write into a fresh folder under the session's
checkpoint folder and return what they wrote, read back.

The report year defaults to 2025 and the outcome to declined and legitimate,
the documented settings of the report job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpay.operators.attempts import (
    decline_recovery,
    decline_trend,
    reconcile_payments,
    unmatched_payments,
)
from orderpay.operators.orders import in_year, with_total
from orderpay.operators.reviews import (
    doubtful_fraud_verdicts,
    fraud_thresholds,
    lost_customers,
    repeat_orders,
)
from orderpay.operators.timeline import decline_surges, open_orders, retries
from orderpay.schemas import LINES_SCHEMA, ORDERS_SCHEMA, PAYMENTS_SCHEMA
from orderpay.settings import ReportSettings
from orderpay.sources.tables import read_table, table_path
from orderpay.storage import scratch_path
from orderpay.streaming import start_burst_stream

REPORT_YEAR = 2025


def _orders(spark: SparkSession, folder: str, provenance: bool = False) -> DataFrame:
    return read_table(spark, table_path(folder, "sales_orders"), provenance=provenance,
                      schema=ORDERS_SCHEMA)


def _payments(spark: SparkSession, folder: str, provenance: bool = False) -> DataFrame:
    return read_table(spark, table_path(folder, "payments"), provenance=provenance,
                      schema=PAYMENTS_SCHEMA)


# --- single operators over the landed tables ---------------------------------

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its total (unit price widened to double, times quantity)."""
    return with_total(_orders(spark, folder))


def orders_of_year(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Orders created in the year, in UTC."""
    return in_year(_orders(spark, folder), year)


# --- the report over the landed tables ---------------------------------------


# --- payment attempts and their orders ----------------------------------------

def false_decline_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and payment method, the share of legitimate attempts that was declined."""
    return decline_trend(_payments(spark, folder))


def false_decline_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The year's orders hit by a false decline: paid after all or lost, and their value."""
    return decline_recovery(_orders(spark, folder), _payments(spark, folder), REPORT_YEAR)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id, what was ordered against what was paid."""
    return reconcile_payments(_orders(spark, folder), _payments(spark, folder))


def payments_without_order(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that match no order, why, and the order that they most likely mean."""
    return unmatched_payments(_orders(spark, folder), _payments(spark, folder))


def open_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many orders waited for payment, the most at any moment, and their value."""
    return open_orders(_orders(spark, folder), _payments(spark, folder))


def surges_of_declines(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment method, the period in which legitimate payments were declined most beyond the usual."""
    return decline_surges(_payments(spark, folder))


def retries_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """What buyers tried next after a false decline, and how often it was approved."""
    return retries(_payments(spark, folder))


def fraud_threshold_review(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud and the legitimate sales that each fraud score threshold would stop."""
    return fraud_thresholds(_payments(spark, folder))


def lost_customer_winback(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who lost an order of the year to a false decline, and whether they bought since."""
    return lost_customers(_orders(spark, folder), _payments(spark, folder), REPORT_YEAR)


def fraud_verdict_review(spark: SparkSession, folder: str) -> DataFrame:
    """Payments declined as fraud although their buyer had paid for other orders without trouble."""
    return doubtful_fraud_verdicts(_orders(spark, folder), _payments(spark, folder))


def repeat_orders_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how often customers ordered again after a false decline and after other orders."""
    return repeat_orders(_orders(spark, folder), _payments(spark, folder))


def card_testing_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of attempts on one order, from the payments read as a stream."""
    # A file source takes a folder or a pattern, and the table may be a single file.
    payments = spark.readStream.schema(PAYMENTS_SCHEMA).parquet(
        table_path(folder, "payments").removesuffix("t") + "[t]")
    target = scratch_path(spark, "card-testing-bursts")
    start_burst_stream(payments, target, target + "-progress").awaitTermination()
    return spark.read.parquet(target)


# --- delivered order files -----------------------------------------------------


# --- delivered payment files ---------------------------------------------------


# --- the flagship job over the deliveries --------------------------------------


__all__ = [
    "card_testing_bursts",
    "false_decline_recovery",
    "false_decline_trend",
    "fraud_threshold_review",
    "fraud_verdict_review",
    "lost_customer_winback",
    "open_orders_by_day",
    "order_totals",
    "orders_of_year",
    "payment_reconciliation",
    "payments_without_order",
    "repeat_orders_after_decline",
    "retries_after_decline",
    "surges_of_declines",
]
