"""Column expressions for totals, the year window and payment outcomes.

They are plain Catalyst expressions, so they stay inside whole-stage codegen
and the optimizer can push the year window and the status test into scans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report's sort order: state, payment method, creation time, then order id
# and total so that only fully equal rows tie.  Ascending puts nulls first.
REPORT_SORT_COLUMNS = ["state", "payment_method", "created_at", "order_id", "total_amount"]


def total_amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Unit price widened to double, times quantity.

    The float is widened exactly before multiplying, so 19.99f * 3 gives
    59.96999931335449 whatever the session's ANSI setting.  Nothing is rounded
    and a null operand gives null.
    """
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price.cast("double") * quantity.cast("double")


def year_bounds(year: int, time_zone: str = "UTC") -> tuple[Column, Column]:
    """First instant of ``year`` and of the next year, in ``time_zone``.

    Both are foldable literals, so a comparison against them reaches the
    Parquet scan as a pushed range filter (``year(ts) = y`` would not).
    """
    if not 1 <= int(year) <= 9998:
        raise ValueError(f"year out of range: {year}")

    def start(y: int) -> Column:
        return F.make_timestamp(
            F.lit(y), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit(time_zone)
        )

    return start(int(year)), start(int(year) + 1)


def year_window(ts: str | Column, year: int, time_zone: str = "UTC") -> Column:
    """True when ``ts`` lies in [Jan 1 of year, Jan 1 of year + 1); null drops."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    low, high = year_bounds(year, time_zone)
    return (ts >= low) & (ts < high)


def utc_date(ts: str | Column) -> Column:
    """The calendar day of ``ts`` in UTC, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def outcome_is(approved: bool, fraud: bool, approved_col: str = "approved",
               fraud_col: str = "fraud_check.is_fraud") -> Column:
    """True when the payment status and fraud verdict equal the chosen flags.

    Unknown is never a match: a null status, a null verdict or a null fraud
    check struct makes the predicate null, and a filter drops the row.
    """
    return (F.col(approved_col) == F.lit(bool(approved))) & (
        F.col(fraud_col) == F.lit(bool(fraud))
    )


def report_sort_keys(*extra: str) -> list[Column]:
    """Ascending, nulls-first sort keys of the report, plus any extra tie-breakers."""
    return [F.col(c).asc_nulls_first() for c in [*REPORT_SORT_COLUMNS, *extra]]


def row_hash(*columns: str | Column) -> Column:
    """64-bit hash of the given columns, used as a deterministic tie-breaker."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in columns])


# Money is added up in units that a price times a quantity is a whole number of, so
# that a sum does not depend on the order of addition.
MONEY_UNITS = 1 << 30


def exact_sum(amount: Column) -> Column:
    """Sum of doubles, the same in any order of rows; null if all are null."""
    return (F.sum(money_units(amount)).cast("double") / MONEY_UNITS)


def money_units(amount: Column) -> Column:
    return F.round(amount.cast("double") * MONEY_UNITS).cast("decimal(38,0)")
