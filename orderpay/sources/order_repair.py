"""Recover orders from delivered files that were rejected for malformed lines.

Some producers write prices with a decimal comma, times as ``DD/MM/YYYY HH:MM``
or the header again in mid-file.  Those faults can be mended; any other
malformed field becomes null, so that one bad field does not cost the order.
A line without exactly seven fields can't be trusted at all.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.schemas import ORDER_COLUMNS
from orderpay.sources.orders_csv import DECIMAL_PRICE, ORDER_CSV_OPTIONS, parse_order_lines

_TEXTS = ", ".join(f"{c} string" for c in [*ORDER_COLUMNS, "_unsplit"])
DAY_FIRST_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def _comma_price(text: Column) -> Column:
    point = F.regexp_replace(text, ",", ".")
    return F.when(point.rlike(DECIMAL_PRICE), point.try_cast("float"))


def _day_first_time(text: Column) -> Column:
    day, month, year, hour, minute = (
        F.regexp_extract(text, DAY_FIRST_TIME, part).try_cast("int") for part in range(1, 6))
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))


def repair_order_lines(lines: DataFrame, *, sep: str = ";", header: bool = True) -> DataFrame:
    """Every data line with its faults mended, repeated headers left out.

    Adds to ``file_name, line_number, line`` the typed order columns,
    ``repaired`` (a field was malformed) and ``recovered``, which is false for
    lines that do not have exactly seven fields.
    """
    options = {**ORDER_CSV_OPTIONS, "sep": sep, "columnNameOfCorruptRecord": "_unsplit"}
    parsed = parse_order_lines(lines, sep=sep, header=header).withColumn(
        "_text", F.from_csv("line", _TEXTS, options))
    text = {c: F.col(f"_text.{c}") for c in ORDER_COLUMNS}
    recovered = F.col("_text._unsplit").isNull()
    is_header = recovered & reduce(and_, [t.eqNullSafe(F.lit(c)) for c, t in text.items()])
    mended = {"unit_price": _comma_price(text["unit_price"]),
              "created_at": _day_first_time(text["created_at"])}
    return parsed.where(~is_header).select(
        "file_name", "line_number", "line",
        *[F.coalesce(c, mended[c]).alias(c) if c in mended else c for c in ORDER_COLUMNS],
        reduce(or_, [t.isNotNull() & F.col(c).isNull() for c, t in text.items()]).alias("repaired"),
        recovered.alias("recovered"))
