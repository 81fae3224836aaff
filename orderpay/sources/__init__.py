"""Readers for delivered files and landed tables, and the Parquet sink."""
from orderpay.sources.tables import read_table

__all__ = [
    "read_table",
]
