"""Sales-order and payment-attempt analytics on Apache Spark.

The library lands delivered order CSV files and payment JSON Lines files as
typed tables, and builds the report of orders whose payment was declined
although the fraud check judged it legitimate.  Every step is a plain function
over DataFrames built from Spark's own expressions, so Catalyst plans the whole
job and it runs the same on a laptop or on a cluster.  The caller owns the
SparkSession; the library never changes its configuration.
"""

from orderpay.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA, REPORT_SCHEMA
from orderpay.settings import ReportSettings, SettingsError, load_settings

__all__ = [
    "ORDERS_SCHEMA",
    "PAYMENTS_SCHEMA",
    "REPORT_SCHEMA",
    "ReportSettings",
    "SettingsError",
    "load_settings",
]

__version__ = "0.1.0"
