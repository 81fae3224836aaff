"""DataFrame-to-DataFrame operators of the report, one per step."""

from orderpay.operators.attempts import (
    decline_recovery,
    decline_trend,
    reconcile_payments,
    unmatched_payments,
)
from orderpay.operators.orders import in_year, with_total

__all__ = [
    "decline_recovery",
    "decline_trend",
    "in_year",
    "reconcile_payments",
    "unmatched_payments",
    "with_total",
]
