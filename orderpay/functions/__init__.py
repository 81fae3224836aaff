"""Column expressions shared by the operators, all built from Spark built-ins."""

from orderpay.functions.columns import (
    outcome_is,
    report_sort_keys,
    row_hash,
    total_amount,
    year_bounds,
    year_window,
)

__all__ = [
    "outcome_is",
    "report_sort_keys",
    "row_hash",
    "total_amount",
    "year_bounds",
    "year_window",
]
