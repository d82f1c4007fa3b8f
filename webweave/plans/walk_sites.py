"""Breadth-first walk of the site graph from the seeds.

The crawler's site queue starts with the seed sites; each site leaves the
queue in order and, unless it is at the depth limit, queues up to K of its
linked sites not yet seen.  Here each depth is one step over all sites of
that depth: their linked sites minus the sites already reached go through
deferred acceptance (see ``webweave.operators.admission``), and the admitted
sites are numbered in queue order, after every site of earlier depths.

Queue order inside a depth is (parent's queue order, admission rank), kept
as an array key; queue positions are assigned once at the end with a
distributed ordinal instead of one global window.  Each depth is written to
the run's work folder; a restarted run resumes after the last completed
depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave.operators.admission import admit_sites
from webweave.operators.frontier import drop_seen
from webweave.plans import storage
from webweave.session import checkpoint_root, global_ordinal, large, new_work_dir, ordinal_within

SITE_EDGES = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("dst_host", T.StringType()),
        T.StructField("link_rank", T.IntegerType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("parent_host", T.StringType()),
        # Queue order within a depth: the seed's rank, then one admission
        # rank per hop; arrays compare element by element.
        T.StructField("order_key", T.ArrayType(T.LongType())),
    ]
)


def linked_sites(attempts: DataFrame, links: DataFrame) -> DataFrame:
    """Each site's linked sites in first-seen order, from visited pages.

    ``attempts`` carry ``run``; ``links`` are extract_links rows.  A site's
    external links (non-empty host other than its own) are taken in
    (attempt seq, marker, pos) order and each linked host is kept at its
    first occurrence, with the path of the page where it was first seen.
    Ranks come from a distributed ordinal, so that a directory site with links
    to most others is not sorted in one task.
    """
    visited = attempts.where("visited").select("run", "host", "path", "seq")
    external = links.where((F.col("dst_host") != "") & (F.col("dst_host") != F.col("host"))).select(
        "host", "path", "marker", "pos", "dst_host"
    )
    firsts = (
        visited.join(large(external), ["host", "path"])
        .groupBy("run", "host", "dst_host")
        .agg(F.min(F.struct("seq", "marker", "pos", "path")).alias("o"))
    )
    ranked = ordinal_within(firsts, ["run", "host"], [F.col("o")], "link_rank")
    return ranked.select(
        "run", "host", "dst_host", F.col("link_rank").cast("int"), F.col("o.path").alias("first_path")
    )


def walk_sites_runs(
    spark: SparkSession,
    seeds: DataFrame,
    site_edges: DataFrame,
    limits: dict[int, tuple[int, int]],
    work_dir: str | None = None,
) -> DataFrame:
    """Walk the site graph of several runs at once.

    ``seeds``: (run, host, seed_rank); ``site_edges``: (run, host, dst_host,
    link_rank); ``limits``: run -> (depth_limit, linked_sites_limit).
    Returns (run, host, depth, parent_host, visit_order, seed_rank), the last
    being the rank of the seed from which the site descends.

    During the walk a site's queue position is its ``order_key``; within one
    depth, parents compare by it, which is all that admission needs.  The
    numeric ``visit_order`` is assigned once at the end, ordering by (depth,
    order_key) with a distributed ordinal.
    """
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "site-walk")
    limit_rows = [(int(r), int(d), int(k)) for r, (d, k) in limits.items()]
    run_limits = F.broadcast(
        spark.createDataFrame(limit_rows, "run long, depth_limit int, quota int")
    )  # one row per run
    if work_dir:
        storage.claim_folder(spark, work, seeds, site_edges, run_limits)
    max_depth = max((d for _, d, _ in limit_rows), default=0)
    max_quota = max((k for _, _, k in limit_rows), default=0)

    # The site links and the sites reached so far are joined at every depth;
    # stored bucketed by (run, host), those joins shuffle only the depth's
    # own parents and candidates.
    edges_t = storage.BucketedTable(spark, f"{work}/edges", SITE_EDGES, ["run", "host"])
    if not edges_t.complete():
        edges_t.write(site_edges.select(*[F.col(f.name).cast(f.dataType) for f in SITE_EDGES.fields]))
    edges = edges_t.read()
    levels = storage.BucketedTable(spark, f"{work}/sites", SITES, ["run", "host"], level_col="depth")

    depth = levels.last_done_level()
    if depth < 0:
        first = seeds.select(
            F.col("run").cast("long"),
            "host",
            F.lit(0).alias("depth"),
            F.lit(None).cast("string").alias("parent_host"),
            F.array(F.col("seed_rank").cast("long")).alias("order_key"),
        )
        added = levels.write_level(first, 0)
        depth = 0
    else:
        added = 0 if levels.read(level=depth).isEmpty() else 1

    while added and depth < max_depth:
        level = levels.read(level=depth)
        reached = levels.read(below=depth + 1)
        linked = (
            level.join(run_limits, "run")
            .where(F.col("depth") < F.col("depth_limit"))
            .select(
                "run",
                F.col("host").alias("parent_host"),
                F.col("order_key").alias("parent_order"),
                "quota",
            )
            .join(edges.withColumnRenamed("host", "parent_host"), ["run", "parent_host"])
        )
        # The links to a popular site would all meet in its bucket, so only its
        # name goes there; the join with the links is split where it is skewed.
        target = ["run", "dst_host"]
        unseen = drop_seen(linked.select(*target).distinct(), reached.withColumnRenamed("host", "dst_host"), target)
        candidates = linked.join(large(unseen), target, "left_semi")
        admitted = admit_sites(candidates, "quota", max_quota)
        nxt = admitted.select(
            "run",
            "host",
            F.lit(depth + 1).alias("depth"),
            "parent_host",
            F.concat("parent_order", F.array(F.col("admit_rank").cast("long"))).alias("order_key"),
        )
        added = levels.write_level(nxt, depth + 1)
        depth += 1

    sites = levels.read(below=depth + 1)
    numbered = global_ordinal(sites, [F.col("run"), F.col("depth"), F.col("order_key")], "_ord")
    first_of_run = F.broadcast(numbered.groupBy("run").agg(F.min("_ord").alias("_first")))  # one row per run
    return numbered.join(first_of_run, "run").select(
        "run",
        "host",
        "depth",
        "parent_host",
        (F.col("_ord") - F.col("_first")).alias("visit_order"),
        F.col("order_key")[0].alias("seed_rank"),
    )


def walk_sites(
    spark: SparkSession,
    seeds: DataFrame,
    site_edges: DataFrame,
    depth_limit: int = 10,
    linked_sites_limit: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Single-run site walk: (host, depth, parent_host, visit_order)."""
    s = seeds.select(F.lit(0).cast("long").alias("run"), "host", "seed_rank")
    e = site_edges.select(F.lit(0).cast("long").alias("run"), "host", "dst_host", "link_rank")
    out = walk_sites_runs(spark, s, e, {0: (depth_limit, linked_sites_limit)}, work_dir)
    return out.drop("run", "seed_rank")


def reachable_sites(
    spark: SparkSession, seeds: DataFrame, site_edges: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Single-run reachability: (host, distance, nearest_seed, paths)."""
    run = F.lit(0).cast("long")
    return reachable_sites_runs(spark, seeds.withColumn("run", run), site_edges.withColumn("run", run), work_dir).drop("run")


def reachable_sites_runs(
    spark: SparkSession, seeds: DataFrame, site_edges: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Every site reachable from each run's seeds, with its shortest hop distance.

    ``seeds``: (run, host, seed_rank); ``site_edges``: (run, host, dst_host).
    Ignores depth limit and quota.  ``nearest_seed`` is the lowest-ranked
    seed at that distance (the least over the parents one hop nearer), and
    ``paths`` counts in-edges from reached sites one hop nearer.
    """
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "reach")
    schema = T.StructType(
        [
            T.StructField("run", T.LongType()),
            T.StructField("host", T.StringType()),
            T.StructField("distance", T.IntegerType()),
            T.StructField("seed_rank", T.IntegerType()),
            T.StructField("paths", T.LongType()),
        ]
    )
    # Links and reached sites are joined at every hop; bucketed by run and host,
    # those joins shuffle only the hop's frontier.
    edge_schema = T.StructType(SITE_EDGES.fields[:3])
    site = ["run", "host"]
    edges_t = storage.BucketedTable(spark, f"{work}/edges", edge_schema, site)
    if not edges_t.complete():
        edges_t.write(site_edges.select("run", "host", "dst_host"))
    edges = edges_t.read()
    levels = storage.BucketedTable(spark, f"{work}/reach", schema, site, level_col="distance")
    level = levels.last_done_level()
    if level < 0:
        first = seeds.select(
            *site, F.lit(0).alias("distance"), F.col("seed_rank").cast("int"), F.lit(0).cast("long").alias("paths")
        )
        pending = levels.write_level(first, 0)
        level = 0
    else:
        pending = 0 if levels.read(level=level).isEmpty() else 1
    while pending:
        frontier = levels.read(level=level)
        reached = levels.read(below=level + 1).select(*site)
        nxt = (
            frontier.select(*site, "seed_rank")
            .join(edges, site)
            .groupBy("run", F.col("dst_host").alias("host"))
            .agg(F.min("seed_rank").alias("seed_rank"), F.count(F.lit(1)).alias("paths"))
        )
        nxt = drop_seen(nxt, reached, site).select(
            *site, F.lit(level + 1).alias("distance"), "seed_rank", "paths"
        )
        # Spark does not overwrite a table that the same query reads, so
        # the hop is staged before it joins the level table.
        staged, pending = storage.write_level_counted(nxt, work, "next", level + 1)
        levels.write_level(staged, level + 1)
        level += 1
    found = levels.read(below=level + 1)
    names = seeds.select("run", F.col("host").alias("nearest_seed"), F.col("seed_rank").cast("int").alias("seed_rank"))
    return found.join(large(names), ["run", "seed_rank"]).select("run", "host", "distance", "nearest_seed", "paths")
