"""Aggregations over the link table: site graph volumes, degrees, gaps.

Every function takes the link table (and the snapshot where stored pages
matter) and groups it once.  Counts are partially aggregated map-side, so a
hot host or a hot link target only sends one partial row per task across
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webweave.operators.links import external_links, is_internal, page_edges


def link_verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Per (host, verdict): candidate rows and distinct pages carrying one."""
    return verdicts.groupBy("host", "verdict").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("path").alias("pages"),
    )


def site_links(links: DataFrame) -> DataFrame:
    """Per (host, dst_host) external pair: link rows, pages and target paths."""
    return (
        external_links(links)
        .groupBy("host", "dst_host")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.count_distinct("path").alias("pages"),
            F.count_distinct("dst_path").alias("dst_paths"),
        )
    )


def site_in_degree(site_link_table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Sites ranked by how many other stored sites link to them.

    The rank needs one global order over the linked hosts; the input has one
    row per linked host (far fewer than links), and ties share a rank.
    """
    stored_hosts = snapshot.select("host").distinct().withColumn("stored", F.lit(True))
    per_host = (
        site_link_table.groupBy(F.col("dst_host").alias("host"))
        .agg(F.count(F.lit(1)).alias("linking_sites"), F.sum("links").cast("long").alias("links"))
        .join(stored_hosts, "host", "left")
        .select("host", "linking_sites", "links", F.coalesce("stored", F.lit(False)).alias("stored"))
    )
    # rank() = 1 + number of hosts with more linking sites, computed from a
    # histogram with one row per distinct linking_sites value.  k distinct
    # values need at least k(k+1)/2 site pairs, so the histogram has at most
    # sqrt(2 * pairs) rows and is safe to order in one task and broadcast.
    hist = per_host.groupBy("linking_sites").agg(F.count(F.lit(1)).alias("n"))
    above = hist.withColumn(
        "rank",
        (
            F.coalesce(
                F.sum("n").over(
                    Window.orderBy(F.col("linking_sites").desc()).rowsBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
                F.lit(0),
            )
            + 1
        ).cast("int"),
    ).select("linking_sites", "rank")
    return per_host.join(above, "linking_sites").select(
        "host", "linking_sites", "links", "stored", "rank"
    )


def page_link_counts(snapshot: DataFrame, candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Per snapshot page: its links, internal and external, and candidates."""
    link_counts = links.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(is_internal(F.col("dst_host"), F.col("host"))).alias("internal_links"),
        F.count_distinct(
            F.when(~is_internal(F.col("dst_host"), F.col("host")), F.col("dst_host"))
        ).alias("distinct_dst_hosts"),
    )
    cand_counts = candidates.groupBy("host", "path").agg(F.count(F.lit(1)).alias("candidates"))
    zero = F.lit(0).cast("long")
    return (
        snapshot.select("host", "path", "page_id")
        .join(link_counts, ["host", "path"], "left")
        .join(cand_counts, ["host", "path"], "left")
        .select(
            "host",
            "path",
            "page_id",
            F.coalesce("links", zero).alias("links"),
            F.coalesce("internal_links", zero).alias("internal_links"),
            (F.coalesce("links", zero) - F.coalesce("internal_links", zero)).alias("external_links"),
            F.coalesce("distinct_dst_hosts", zero).alias("distinct_dst_hosts"),
            F.coalesce("candidates", zero).alias("candidates"),
        )
    )


def page_in_degree(edges: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per internal link target: distinct other pages of its site linking to it."""
    keys = snapshot.select(
        "host", F.col("path"), F.lit(True).alias("stored"), F.coalesce("fetch_ok", F.lit(True)).alias("fetch_ok")
    )
    return (
        edges.where(F.col("path") != F.col("dst_path"))
        .groupBy("host", F.col("dst_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("linking_pages"))
        .join(keys, ["host", "path"], "left")
        .select(
            "host",
            "path",
            "linking_pages",
            F.coalesce("stored", F.lit(False)).alias("stored"),
            "fetch_ok",
        )
    )


def broken_internal_links(edges: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Internal links whose target is missing from the snapshot or failed."""
    keys = snapshot.select(
        "host",
        F.col("path").alias("dst_path"),
        F.coalesce("fetch_ok", F.lit(True)).alias("_ok"),
    )
    return (
        edges.join(keys, ["host", "dst_path"], "left")
        .where(F.col("_ok").isNull() | ~F.col("_ok"))
        .select(
            "host",
            "path",
            "dst_path",
            F.when(F.col("_ok").isNull(), "missing").otherwise("failed").alias("reason"),
        )
    )


def host_link_profile(page_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Per site: its pages' link volumes, internal share and rejections."""
    dst_hosts = (
        external_links(links)
        .groupBy("host")
        .agg(F.count_distinct("dst_host").alias("distinct_dst_hosts"))
    )
    sums = page_counts.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("links") == 0).alias("pages_without_links"),
        F.sum("links").cast("long").alias("links"),
        F.sum("internal_links").cast("long").alias("internal_links"),
        F.sum("external_links").cast("long").alias("external_links"),
        F.sum("candidates").cast("long").alias("candidates"),
    )
    return sums.join(dst_hosts, "host", "left").select(
        "host",
        "pages",
        "pages_without_links",
        "links",
        "internal_links",
        "external_links",
        "candidates",
        F.coalesce("distinct_dst_hosts", F.lit(0).cast("long")).alias("distinct_dst_hosts"),
        F.when(F.col("links") > 0, F.col("internal_links") / F.col("links")).alias("internal_share"),
    )


def unfetched_link_targets(links: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Link targets that are not snapshot keys: the next fetch list."""
    keys = snapshot.select("host", "path")
    known_hosts = snapshot.select("host").distinct().withColumn("host_known", F.lit(True))
    targets = (
        links.select(
            F.col("host").alias("src_host"),
            "page_id",
            F.col("dst_host").alias("host"),
            F.col("dst_path").alias("path"),
        )
        .groupBy("host", "path")
        .agg(
            F.count(F.lit(1)).alias("link_count"),
            F.count_distinct("src_host").alias("source_hosts"),
            F.min("page_id").alias("first_page_id"),
        )
    )
    return (
        targets.join(keys, ["host", "path"], "left_anti")
        .join(known_hosts, "host", "left")
        .select(
            "host",
            "path",
            "link_count",
            "source_hosts",
            "first_page_id",
            F.coalesce("host_known", F.lit(False)).alias("host_known"),
        )
    )


__all__ = [
    "broken_internal_links",
    "host_link_profile",
    "link_verdict_counts",
    "page_edges",
    "page_in_degree",
    "page_link_counts",
    "site_in_degree",
    "site_links",
    "unfetched_link_targets",
]
