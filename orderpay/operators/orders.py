"""Operators on sales orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderpay.functions.columns import total_amount, year_window


def with_total(orders: DataFrame, name: str = "total_amount") -> DataFrame:
    """Append unit price times quantity as a double, keeping every input column."""
    return orders.withColumn(name, total_amount("unit_price", "quantity"))


def in_year(orders: DataFrame, year: int, time_zone: str = "UTC",
            column: str = "created_at") -> DataFrame:
    """Keep orders created in ``year``; a null creation time is dropped.

    Written as a half-open range of instants so the filter is pushed into the
    scan, and evaluated in ``time_zone`` rather than the session's zone.
    """
    return orders.where(year_window(column, year, time_zone))
