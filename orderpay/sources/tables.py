"""Landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Provenance columns: where a row came from.  Together they identify a row, so
# they break ties between otherwise equal rows without reading wide columns.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"


def read_table(spark: SparkSession, path: str, *, provenance: bool = False,
               schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table; with ``provenance`` add its file path and row index.

    Given its ``schema`` the reader skips schema inference (a pass over file
    footers).  The provenance comes from the scan's hidden metadata, so it
    costs no extra column reads and leaves filter pushdown and column
    pruning intact.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if provenance:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        )
    return df


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
