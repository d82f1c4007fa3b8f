"""The crawl: which sites do the seeds reach under the limits, and how do
they look?

The crawler fetched pages live; here a stored page snapshot stands in for
the web, and the crawl is a composition of table jobs:

1. extract the link table of every stored page (written once);
2. walk every stored site's pages breadth-first under the page limit, all
   sites in one level loop (a site's walk does not depend on how the crawl
   reached it, so it is done once, not once per visit);
3. derive each site's linked sites, in first-seen order, from its visited
   pages;
4. walk the site graph from the seeds under the depth limit and the
   per-parent quota;
5. summarise every reached site.  A reached site with no stored page gets
   one failed attempt at ``/`` (none when the page limit is 0).

Several crawls (for example one per settings file) run together: every
table carries a ``run`` key, one page walk with the widest page limit serves
all of them, and each level of the site walk is one set of jobs for all runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.operators.frontier import apply_page_budgets
from webweave.operators.links import extract_links, page_edges
from webweave.operators.site_stats import site_summary
from webweave.plans.walk_pages import walk_pages_runs
from webweave.plans.walk_sites import linked_sites, walk_sites_runs
from webweave.session import checkpoint_root, large, new_work_dir, write_table
from webweave.settings import DEFAULT, NO_START_URLS, CrawlSettings
from webweave.sources.snapshot import snapshot_keys

SUMMARY_COLS = [
    "host",
    "depth",
    "pages_visited",
    "pages_failed",
    "linked_site_count",
    "has_linked_sites",
    "min_response_ms",
    "max_response_ms",
    "avg_response_ms",
    "linked_sites",
    "visited_pages",
]

ATTEMPT_COLS = ["host", "depth", "seq", "path", "level", "page_id", "visited", "response_ms", "not_before_ms"]


@dataclass
class CrawlResult:
    """Tables of one or more crawls, each keyed by ``run``."""

    settings: dict[int, CrawlSettings]
    seeds: DataFrame  # run, host, seed_pos, seed_rank
    links: DataFrame  # the written link table of the snapshot
    sites: DataFrame  # run, host, depth, parent_host, visit_order
    site_edges: DataFrame  # run, host, dst_host, link_rank, first_path (all walked sites)
    attempts: DataFrame  # run, host, depth, seq, path, level, page_id, visited, response_ms, not_before_ms
    summary: DataFrame  # run, host, visit_order and the summary columns
    work_dir: str


def run_crawls(
    spark: SparkSession,
    snapshot: DataFrame,
    seeds: DataFrame,
    settings: dict[int, CrawlSettings],
    work_dir: str | None = None,
) -> CrawlResult:
    """Run one crawl per entry of ``settings`` over the same snapshot.

    ``seeds``: (run, host, seed_pos, seed_rank), as ``seed_sites`` gives
    them.  Every run must have at least one seed.
    """
    for s in settings.values():
        s.validate()
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "crawl")

    links = write_table(extract_links(snapshot), f"{work}/links")
    keys = snapshot_keys(snapshot)
    edges = page_edges(links)

    # One walk with the widest limit holds the walks of all others.
    limits = sorted({s.pages_limit for s in settings.values()})
    widest = -1 if -1 in limits else limits[-1]
    hosts = snapshot.select("host").distinct()
    starts = hosts.select(F.lit(0).cast("long").alias("run"), "host", F.lit(widest).alias("pages_limit"))
    walked = walk_pages_runs(spark, keys, edges, starts, f"{work}/pages", unbounded=widest < 0).drop("run")
    if len(limits) > 1:
        walked = write_table(apply_page_budgets(walked, limits), f"{work}/walks")
    else:
        walked = walked.withColumn("pages_limit", F.lit(widest))
    walked = walked.withColumnRenamed("pages_limit", "run").withColumn("run", F.col("run").cast("long"))

    run_map = F.broadcast(
        spark.createDataFrame(
            [(int(r), int(s.pages_limit), int(s.crawl_delay_ms)) for r, s in settings.items()],
            "run long, walk long, crawl_delay_ms int",
        )
    )  # one row per run
    walk_edges = write_table(linked_sites(walked, links), f"{work}/site_edges")
    site_edges = run_map.join(walk_edges.withColumnRenamed("run", "walk"), "walk").select(
        "run", "host", "dst_host", "link_rank", "first_path"
    )

    sites = walk_sites_runs(
        spark,
        seeds,
        site_edges,
        {r: (s.depth_limit, s.linked_sites_limit) for r, s in settings.items()},
        f"{work}/sites",
    )

    reached = sites.join(run_map, "run")
    stored = reached.join(large(walked.withColumnRenamed("run", "walk")), ["walk", "host"]).select(
        "run", "host", "depth", "seq", "path", "level", "page_id", "visited", "response_ms", "crawl_delay_ms"
    )
    unstored = (
        reached.where(F.col("walk") != 0)
        .join(large(hosts), "host", "left_anti")
        .select(
            "run",
            "host",
            "depth",
            F.lit(0).alias("seq"),
            F.lit("/").alias("path"),
            F.lit(0).alias("level"),
            F.lit(None).cast("long").alias("page_id"),
            F.lit(False).alias("visited"),
            F.lit(None).cast("double").alias("response_ms"),
            "crawl_delay_ms",
        )
    )
    paced = stored.unionByName(unstored).withColumn(
        "not_before_ms", F.col("crawl_delay_ms").cast("long") * F.col("seq").cast("long")
    )
    attempts = write_table(
        # Ranges keep a site's attempts together and split those of a very large one.
        paced.select("run", *ATTEMPT_COLS).repartitionByRange("run", "host", "seq").sortWithinPartitions("run", "host", "seq"),
        f"{work}/attempts",
    )
    reached_edges = site_edges.join(large(sites.select("run", "host")), ["run", "host"])
    summary = write_table(
        site_summary(sites, attempts, reached_edges).join(
            large(sites.select("run", "host", "visit_order")), ["run", "host"]
        ),
        f"{work}/summary",
    )
    return CrawlResult(settings, seeds, links, sites, site_edges, attempts, summary, work)


def require_seeds(seeds: DataFrame) -> DataFrame:
    if seeds.isEmpty():
        raise ValueError(NO_START_URLS)
    return seeds


def crawl_one(
    spark: SparkSession,
    snapshot: DataFrame,
    seeds: DataFrame,
    settings: CrawlSettings,
    work_dir: str | None = None,
) -> CrawlResult:
    """A single crawl (run 0) from ``seeds`` (host, seed_pos, seed_rank)."""
    settings.validate()
    s = require_seeds(seeds).select(F.lit(0).cast("long").alias("run"), "host", "seed_pos", "seed_rank")
    return run_crawls(spark, snapshot, s, {0: settings}, work_dir)


def summary_of(result: CrawlResult) -> DataFrame:
    return result.summary.select(*SUMMARY_COLS)


def crawl(
    spark: SparkSession,
    snapshot: DataFrame,
    seeds: DataFrame,
    settings: CrawlSettings = DEFAULT,
    work_dir: str | None = None,
) -> DataFrame:
    """Which sites do the seeds reach under the limits, and how do they look?

    ``snapshot`` is a keyed page snapshot (``load_snapshot``), ``seeds`` the
    ordered seed sites (``seed_sites``).  Returns one summary row per
    reached site; ``crawl_one`` gives the crawl's other tables as well.
    """
    return summary_of(crawl_one(spark, snapshot, seeds, settings, work_dir))
