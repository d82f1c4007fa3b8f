"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.session import new_work_dir, write_table


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link ``a, b``: the smallest node it reaches.

    Alternating star contraction: larger neighbours are hung under a node's
    smallest neighbour, then smaller ones, until every node hangs directly
    under its component's smallest.  Each step is one aggregation and one join
    over the links and is stored, so a lost executor costs one step at most.
    """
    folder = new_work_dir(spark, "components")
    edges = write_table(
        links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .where("child <> parent")
        .distinct(),
        f"{folder}/0",
    )
    state, step = None, 0
    while True:
        # The count and a hash of all edges tell whether the last step changed any.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                edges.select("parent", "parent").distinct()
            )
        state, step = now, step + 1
        both = edges.union(edges.select("parent", "child")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (
            both.where("other > node").join(lowest, "node").select(F.col("other").alias("child"), F.col("m").alias("parent"))
        ).distinct()
        large = write_table(large, f"{folder}/{step}-large")
        least = large.groupBy("child").agg(F.min("parent").alias("m"))
        small = large.join(least, "child").select(F.col("parent").alias("child"), F.col("m").alias("parent"))
        edges = small.where("child <> parent").union(least.select("child", F.col("m").alias("parent"))).distinct()
        edges = write_table(edges, f"{folder}/{step}")
