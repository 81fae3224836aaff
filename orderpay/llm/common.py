"""Steps that several operators share: scratch tables and gapless numbering."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderpay.storage import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Later steps reuse the rows without running the plan again, also after an
    executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, n_rows: int, groups: list[str], order: list[str | Column],
                name: str) -> DataFrame:
    """Add the long column ``name``: 0, 1, 2 ... without gaps within each group.

    A group may hold most of the table, so it is dealt into hash buckets of
    bounded size.  Rows are numbered within their bucket, and each bucket
    starts where the earlier ones of its group end.  Rows that tie in
    ``order`` get their numbers in any order.  ``df`` is read twice, the first
    time for ``groups`` and ``order`` only.
    """
    buckets = max(1, min(100_000, math.ceil(n_rows / 2_000)))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_bucket",
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, [*groups, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_bucket", "_row", "_start")
    )
