"""Admission of new sites under a per-parent quota.

The crawler takes parents in queue order; each parent queues its linked
sites in link order, skipping sites already seen, until it has queued K new
ones.  What a parent may take depends on what earlier parents took, so one
window cannot decide it: capping each parent's list first wastes quota on
sites an earlier parent takes, and removing earlier parents' sites first
loses sites that an earlier parent had no room for.

Deferred acceptance (Gale and Shapley, 1962) gives the same answer with a
few rounds of set operations.  Every target prefers the parent that comes
first in the queue, so the stable matching is the sequential result:

1. each parent proposes to its first K remaining targets;
2. each target keeps the earliest proposing parent;
3. if no proposal lost, the proposals are the admissions; otherwise every
   edge from a parent later than its target's current holder is deleted
   (that holder only ever gets earlier) and the round repeats.

The first round takes all parents.  After it, a round carries only parents that
have just lost a proposal: their links are read again, and what they propose
next is compared with the proposals made to the same targets.  Links are written
once, however long a chain of conflicts gets, and no group is collected anywhere.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from webweave.plans import storage
from webweave.session import checkpoint_root, large, new_work_dir

log = logging.getLogger(__name__)


def admit_sites(
    candidates: DataFrame,
    quota_col: str = "quota",
    max_quota: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Admit, for one level of parents, each parent's first K unseen sites.

    ``candidates``: (run, parent_host, parent_order, dst_host, link_rank,
    quota) for the level's parents, with sites already seen removed.
    ``parent_order`` is the parent's queue position (any comparable type);
    ``quota`` is K.  Returns (run, host, parent_host, parent_order,
    admit_rank), one row per admitted site.

    The links and the first proposals are written in one job; while no proposal
    is lost, that is the only one.
    """
    spark = candidates.sparkSession
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "admission")
    edges = candidates.where(F.col(quota_col) > 0)
    if max_quota is None:
        max_quota = edges.agg(F.max(quota_col)).first()[0] or 0
    by_parent = Window.partitionBy("run", "parent_host").orderBy("link_rank")
    proposing = (F.col("_rn") <= F.lit(max_quota)) & (F.col("_rn") <= F.col(quota_col))
    target, parent = ["run", "dst_host"], ["run", "parent_host"]
    holder = F.min("parent_order").alias("_holder")

    ranked = edges.withColumn("_rn", F.row_number().over(by_parent))
    beaten = F.col("_holder").isNotNull() & (F.col("parent_order") > F.col("_holder"))
    lost = Observation("admission-lost")
    judged = (
        ranked.join(large(ranked.where(proposing).groupBy(*target).agg(holder)), target, "left")
        .withColumn("_proposed", proposing)
        .withColumn("_lost", proposing & beaten)
        .observe(lost, F.count_if("_lost").alias("lost"))
        .where(F.col("_lost") | ~beaten)
        .drop("_holder", "_rn")
    )
    links = storage.write_table(judged, f"{work}/links")
    columns = ["run", "parent_host", "parent_order", "dst_host", "link_rank"]
    made = links.where("_proposed and not _lost").select(*columns)
    first, waiting = made, lost.get["lost"]
    losers = links.where("_lost").select(*parent).distinct()
    rounds = 1
    while waiting:
        own = links.where("not _lost").join(large(losers), parent, "left_semi")
        holders = made.join(large(own.select(*target).distinct()), target, "left_semi").groupBy(*target).agg(holder)
        open_links = own.join(large(holders), target, "left").where(~beaten)
        proposed = open_links.withColumn("_rn", F.row_number().over(by_parent)).where(proposing).select(*columns)
        proposed = storage.write_level(proposed, work, "proposals", rounds)
        # Losers are those who came too late for a target of this round, be it
        # with a new proposal or with the one that held the target so far.
        now = large(proposed.groupBy(*target).agg(F.min("parent_order").alias("_now")))
        before = made.join(now, target).unionByName(proposed.join(now, target))
        late = before.groupBy(*target, "_now", *parent[1:]).agg(F.min("parent_order").alias("parent_order"))
        known = holders.withColumnRenamed("_holder", "_before")
        newly = F.col("_before").isNull() | (F.col("parent_order") <= F.col("_before"))
        late = late.where(F.col("parent_order") > F.col("_now")).join(large(known), target, "left").where(newly)
        losers, waiting = storage.write_level_counted(late.select(*parent).distinct(), work, "losers", rounds)
        paths = [f"{work}/proposals/level={k}" for k in range(1, rounds + 1)]
        made = first.unionByName(spark.read.schema(proposed.schema).parquet(*paths))
        rounds += 1
    log.info("site admission settled after %d rounds", rounds)
    held = made.groupBy(*target).agg(F.min(F.struct("parent_order", "parent_host", "link_rank")).alias("_by"))
    admitted = held.select("run", F.col("dst_host").alias("host"), "_by.*")
    return admitted.select(
        "run", "host", "parent_host", "parent_order", (F.row_number().over(by_parent) - 1).cast("int").alias("admit_rank")
    )
