"""Groups of sites that all reach each other, and the fewest seeds for them all.

Every site gets a number in an order that has nothing to do with its links.  A
round finds, for each site, the lowest number that reaches it and the lowest
that it reaches.  Where both are the same site, that site and this one reach each
other: they are in one group.  Sites of one group always agree in both numbers,
so links between sites that differ are dropped, and the next round goes on with
the rest.  Thanks to the order, the rounds grow with the logarithm of the number
of sites, even along a chain of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.plans.storage import write_level
from webweave.session import global_ordinal, new_work_dir, write_table


def _lowest_around(sites: DataFrame, arcs: DataFrame, work: str, name: str) -> DataFrame:
    """``site, source, sink``: the lowest site that reaches each one, and that it reaches.

    ``arcs`` (site, other, onward) holds every link twice, once from each end.
    Only sites whose numbers fell in the last step pass them on.
    """
    own = F.col("site")
    state = sites.select("site", own.alias("source"), own.alias("sink"), F.lit(True).alias("fell"))
    state = write_level(state, work, name, 0)
    step = 0
    while not state.where("fell").isEmpty():
        told = (
            arcs.join(state.where("fell"), "site")
            .groupBy(F.col("other").alias("site"))
            .agg(
                F.min(F.when(F.col("onward"), F.col("source"))).alias("told_source"),
                F.min(F.when(~F.col("onward"), F.col("sink"))).alias("told_sink"),
            )
        )
        source, sink = F.least("source", "told_source"), F.least("sink", "told_sink")
        fell = (source < F.col("source")) | (sink < F.col("sink"))
        step += 1
        state = write_level(
            state.join(told, "site", "left").select("site", source.alias("source"), sink.alias("sink"), fell.alias("fell")),
            work,
            name,
            step,
        )
    return state.drop("fell")


def site_groups(spark: SparkSession, hosts: DataFrame, site_edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``host, group_host, group_size, is_seed`` of every site in ``hosts``.

    ``site_edges`` (host, dst_host) are the links to follow; those from or to other
    sites are ignored.  ``group_host`` is the least host of the group.  It is a seed
    if no other group links into its own: from the seeds every site is reached, and
    no shorter list does that.
    """
    work = work_dir or new_work_dir(spark, "site-groups")
    names = hosts.where("host != ''").select("host").distinct()
    sites = write_table(global_ordinal(names, [F.xxhash64("host"), F.col("host")], "site"), f"{work}/sites")
    links = (
        site_edges.where("host != dst_host")
        .select("host", "dst_host")
        .distinct()
        .join(sites, "host")
        .join(sites.select(F.col("host").alias("dst_host"), F.col("site").alias("other")), "dst_host")
        .select("site", "other")
    )
    links = write_table(links, f"{work}/links")
    back = links.select(F.col("other").alias("site"), F.col("site").alias("other"), F.lit(False).alias("onward"))
    arcs = links.withColumn("onward", F.lit(True)).unionByName(back)

    left, grouped, level = sites.select("site"), None, 0
    while grouped is None or not left.isEmpty():
        around = _lowest_around(left, arcs, work, f"around-{level}")
        found = around.where("source = sink").select("site", F.col("source").alias("group"))
        grouped = found if grouped is None else grouped.unionByName(found)
        left = around.where("source != sink")
        ends = left.withColumnRenamed("site", "other")
        arcs = arcs.join(left, "site").join(ends, ["other", "source", "sink"]).select("site", "other", "onward")
        arcs = write_level(arcs, work, "arcs", level)
        level += 1

    members = write_table(grouped.join(sites, "site"), f"{work}/members")
    sizes = members.groupBy("group").agg(F.min("host").alias("group_host"), F.count(F.lit(1)).alias("group_size"))
    group_of = members.select("site", "group")
    entered = (
        links.join(group_of.withColumnRenamed("group", "from_group"), "site")
        .join(group_of.withColumnRenamed("site", "other"), "other")
        .where("from_group != group")
        .select("group")
        .distinct()
        .withColumn("entered", F.lit(True))
    )
    return (
        members.join(sizes.join(entered, "group", "left"), "group")
        .withColumn("is_seed", (F.col("host") == F.col("group_host")) & F.col("entered").isNull())
        .select("host", "group_host", "group_size", "is_seed")
    )
