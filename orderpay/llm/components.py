"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for the nodes of ``links``.

    ``links`` has two columns of one orderable type, in any direction, repeats
    allowed.  Links are rewired round by round towards the smallest node in
    reach until each component is a star (alternating large-star and
    small-star steps), so the number of rounds grows with the logarithm of the
    graph.  Nodes of one component never have to fit in one task.  Links of a
    node to itself and links with a null are ignored.
    """
    a, b = links.columns
    now = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(),
        "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        large = (
            both.join(lowest, "node").where("low > node")
            .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
        )
        root = large.groupBy("node").agg(F.min("low").alias("root"))
        small = (
            large.join(root, "node")
            .select(F.explode(F.array(F.struct("node", F.col("root").alias("low")),
                                      F.struct(F.col("low").alias("node"),
                                               F.col("root").alias("low")))).alias("link"))
            .select("link.*").where("node != low").distinct()
        )
        now = materialize(small, "links")
        last, state = state, now.select(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == last:
            roots = now.select("low").distinct()
            return now.select("node", F.col("low").alias("component")).unionByName(
                roots.select(F.col("low").alias("node"), F.col("low").alias("component")))
