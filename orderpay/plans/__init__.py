"""End-to-end plans: the report, file landing and the query catalogue."""

__all__ = [
]
