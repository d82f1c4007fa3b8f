"""PageRank of sites over the site graph.

A visitor follows a link of the current site with probability 0.85 and goes to
any site otherwise, or if the site links to none.  Both kinds of jump give every
site the same amount, so the scores are a multiple of the solution of
``y = 1 + 0.85 * (share of y over the links)``.  That equation needs no sum over
all sites in its steps; the scores are scaled to 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave.plans.storage import BucketedTable
from webweave.session import checkpoint_root, new_work_dir

DAMPING = 0.85
STEPS_PER_WRITE = 4
_EDGES = T.StructType(
    [T.StructField("host", T.StringType()), T.StructField("dst_host", T.StringType()), T.StructField("share", T.DoubleType())]
)


def site_pagerank(
    spark: SparkSession,
    pairs: DataFrame,
    hosts: DataFrame,
    tolerance: float = 1e-6,
    work_dir: str | None = None,
) -> DataFrame:
    """``host, pagerank`` of every site in ``hosts`` and every linked one.

    ``pairs`` (host, dst_host) holds each link between two sites once,
    ``hosts`` (host) the sites known apart from that.  The steps end when no
    site's score grows by more than ``tolerance`` of itself in one step.
    """
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "pagerank")
    degrees = pairs.groupBy("host").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("share"))
    # Bucketed by the linking site, the links stay where they are; each step
    # shuffles one partial sum per linked site and task.
    edges = BucketedTable(spark, f"{work}/edges", _EDGES, ["host"])
    edges.write(pairs.join(degrees, "host"))
    links = edges.read()

    def step(scores: DataFrame) -> DataFrame:
        """The next scores of linked sites; all others keep a score of 1."""
        given = scores.select("host", "score").join(links, "host", "right")
        received = given.groupBy(F.col("dst_host").alias("host")).agg(
            F.sum(F.coalesce("score", F.lit(1.0)) * F.col("share")).alias("received")
        )
        return received.select("host", (F.col("received") + 1.0).alias("score"))

    scores = spark.createDataFrame([], "host string, score double")
    level, growth = 0, None
    while growth is None or growth > tolerance:
        for _ in range(STEPS_PER_WRITE - 1):
            scores = step(scores)
        # Scores only grow, from 1 on, so the last step shows how near they are.
        before = scores.withColumnRenamed("score", "before")
        compared = step(scores).join(before, "host", "left")
        seen = Observation(f"pagerank-{level}")
        change = F.max(F.col("score") / F.coalesce("before", F.lit(1.0)) - 1).alias("growth")
        path = f"{work}/scores/level={level}"
        compared.observe(seen, change).select("host", "score").write.mode("overwrite").parquet(path)
        growth = seen.get["growth"] or 0.0
        scores = spark.read.schema("host string, score double").parquet(path)
        level += 1

    sites = hosts.select("host").union(pairs.select("dst_host")).union(pairs.select("host")).distinct()
    scored = sites.join(scores, "host", "left").select("host", F.coalesce("score", F.lit(1.0)).alias("score"))
    total = scored.agg(F.sum("score")).first()[0] or 1.0
    return scored.select("host", (F.col("score") / total).alias("pagerank"))
