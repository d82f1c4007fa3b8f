"""Jobs over a crawl data folder, one per report.

Every job takes a SparkSession and a data folder holding
``page_fetches.parquet``, ``seed_urls.parquet`` and ``crawl_config.parquet``
and returns a DataFrame.  Jobs that must leave tables behind (snapshot,
link table, crawl summary, attempts) write them under the session's
checkpoint folder.

Crawl-derived jobs share one crawl per (data folder, settings) within a
session: the crawl's written tables are the input of every report on it,
as a data team would read a finished crawl instead of re-running it.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave.operators import link_stats
from webweave.operators.frontier import lookup_pages, pace_requests
from webweave.operators.history import link_history, recrawl_plan
from webweave.operators.link_texts import link_texts
from webweave.operators.links import (
    classify_links,
    extract_links,
    filter_domains,
    filter_file_types,
    link_candidates,
    normalize_pages,
    page_edges,
    validate_links,
)
from webweave.operators.report import site_report, write_reports
from webweave.operators.site_stats import (
    SUMMARY,
    page_counts,
    response_time_stats,
    response_time_stats_legacy,
    visited_pages,
)
from webweave.plans import crawl_views
from webweave.plans.crawl import SUMMARY_COLS, CrawlResult, crawl_one, require_seeds, run_crawls
from webweave.plans.link_check import link_check
from webweave.plans.pagerank import site_pagerank
from webweave.plans.search_index import write_search_index
from webweave.plans.site_audit import site_audit
from webweave.plans.site_groups import site_groups
from webweave.plans.walk_pages import walk_pages
from webweave.plans.walk_sites import linked_sites, reachable_sites, walk_sites
from webweave.session import large, new_work_dir, write_table
from webweave.settings import DEFAULT, SHIPPED, CrawlSettings
from webweave.sources.seeds import config_seed_sites, parse_crawl_config, seed_sites
from webweave.sources.snapshot import (
    fetch_quarantine,
    host_fetch_stats,
    load_snapshot,
    snapshot_key_conflicts,
    snapshot_keys,
    split_urls,
    url_keys,
)
from webweave.sources.tables import read_crawl_config, read_page_fetches, read_seed_urls, table_path

# ---------------------------------------------------------------- sources


def clear_stored() -> None:
    """Forget the tables stored for reuse in this process."""
    for memo in (_SNAPSHOTS, _LINKS, _WALKS, _CRAWLS, _PROFILE_CRAWLS):
        memo.clear()


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_page_fetches(spark, data_dir)


def _stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Time and size of the input tables' files, on any storage Spark reads."""
    jvm = spark.sparkContext._jvm
    out = []
    for name in ("page_fetches", "seed_urls", "crawl_config"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listStatus(path) if fs.exists(path) else []
        out.append(tuple(sorted((f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in files)))
    return tuple(out)


_SNAPSHOTS: dict[tuple, DataFrame] = {}


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed snapshot, written once per session and data folder."""
    key = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir))
    if key not in _SNAPSHOTS:
        work = new_work_dir(spark, "snapshot")
        fetches = _fetches(spark, data_dir)
        write_table(fetch_quarantine(fetches), f"{work}/rejects")
        _SNAPSHOTS[key] = write_table(load_snapshot(fetches), f"{work}/snapshot", compression="zstd")
    return _SNAPSHOTS[key]


def split_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_urls(_fetches(spark, data_dir))


def url_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_keys(_fetches(spark, data_dir))


def load_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_table(spark, data_dir)


def fetch_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot_table(spark, data_dir)
    return fetch_quarantine(_fetches(spark, data_dir))


def snapshot_key_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_key_conflicts(_fetches(spark, data_dir))


def host_fetch_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_fetch_stats(_fetches(spark, data_dir))


def seed_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_sites(read_seed_urls(spark, data_dir))


def parse_crawl_config_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_crawl_config(read_crawl_config(spark, data_dir))


def config_seed_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return config_seed_sites(parse_crawl_config(read_crawl_config(spark, data_dir)))


# ------------------------------------------------------------------ links

_LINKS: dict[tuple, DataFrame] = {}


def link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's link table, written once per session and data folder."""
    key = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir))
    if key not in _LINKS:
        _LINKS[key] = write_table(extract_links(snapshot_table(spark, data_dir)), f"{new_work_dir(spark, 'links')}")
    return _LINKS[key]


def normalize_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_pages(snapshot_table(spark, data_dir))


def link_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_candidates(snapshot_table(spark, data_dir))


def validate_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_links(link_candidates(snapshot_table(spark, data_dir))).drop("page_id")


def filter_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_domains(link_candidates(snapshot_table(spark, data_dir)))


def filter_file_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_file_types(link_candidates(snapshot_table(spark, data_dir)))


def extract_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_table(spark, data_dir)


def extract_links_relative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_links(snapshot_table(spark, data_dir), follow_relative=True)


def classify_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_links(link_table(spark, data_dir))


def link_verdict_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stats.link_verdict_counts(validate_links(link_candidates(snapshot_table(spark, data_dir))))


def page_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_edges(link_table(spark, data_dir))


def site_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stats.site_links(link_table(spark, data_dir))


def site_in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stats.site_in_degree(
        link_stats.site_links(link_table(spark, data_dir)), snapshot_table(spark, data_dir)
    )


def _page_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = snapshot_table(spark, data_dir)
    return link_stats.page_link_counts(snap, link_candidates(snap), link_table(spark, data_dir))


def page_link_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_link_counts(spark, data_dir)


def page_in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stats.page_in_degree(page_edges(link_table(spark, data_dir)), snapshot_table(spark, data_dir))


def broken_internal_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stats.broken_internal_links(
        page_edges(link_table(spark, data_dir)), snapshot_table(spark, data_dir)
    )


def host_link_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stats.host_link_profile(_page_link_counts(spark, data_dir), link_table(spark, data_dir))


def unfetched_link_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_stats.unfetched_link_targets(link_table(spark, data_dir), snapshot_table(spark, data_dir))


def link_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linked page with the outcome of a request for it, redirects followed."""
    return link_check(spark, link_table(spark, data_dir), snapshot_table(spark, data_dir))


def link_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each link of a page was first and last seen over its fetches."""
    return link_history(_fetches(spark, data_dir))


def recrawl_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page changes, written with the most expected changes first."""
    plan = recrawl_plan(_fetches(spark, data_dir))
    ordered = plan.orderBy(F.desc_nulls_last("expected_changes"), "host", "path")
    return write_table(ordered, new_work_dir(spark, "recrawl-plan"))


def link_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words with which stored pages link to each page."""
    return link_texts(snapshot_table(spark, data_dir))


def site_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PageRank of every stored or linked site over the site graph."""
    stored = snapshot_table(spark, data_dir).select("host").distinct()
    pairs = link_stats.site_links(link_table(spark, data_dir)).select("host", "dst_host")
    scores = site_pagerank(spark, pairs, stored)
    known = stored.withColumn("stored", F.lit(True))
    return scores.join(known, "host", "left").select("host", F.coalesce("stored", F.lit(False)).alias("stored"), "pagerank")


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-text index of the stored pages, written by term."""
    index = write_search_index(spark, snapshot_table(spark, data_dir), new_work_dir(spark, "search-index"))
    return index.rows.drop("folder")


# ------------------------------------------------------------------ walks

_WALKS: dict[tuple, DataFrame] = {}


def page_walk(
    spark: SparkSession, data_dir: str, pages_limit: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Attempts of every stored site's page walk, stored once per limit and folder."""
    key = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir), pages_limit, work_dir)
    if key not in _WALKS:
        snap = snapshot_table(spark, data_dir)
        _WALKS[key] = walk_pages(
            spark, snapshot_keys(snap), page_edges(link_table(spark, data_dir)), pages_limit, work_dir=work_dir
        )
    return _WALKS[key]


def lookup_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page any walk may request, looked up in the snapshot.

    The requestable pages are each site's internal link targets plus its
    root page.
    """
    snap = snapshot_table(spark, data_dir)
    links = link_table(spark, data_dir)
    targets = links.where(F.col("dst_host") == F.col("host")).select("host", F.col("dst_path").alias("path"))
    roots = snap.select("host", F.lit("/").alias("path"))
    requests = targets.unionByName(roots).distinct()
    return lookup_pages(requests, snapshot_keys(snap)).select(
        "host", "path", "page_id", "visited", "response_ms"
    )


def walk_pages_job(
    spark: SparkSession, data_dir: str, pages_limit: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Every site's page walk; with a ``work_dir`` of an earlier run, it goes on there."""
    return page_walk(spark, data_dir, pages_limit, work_dir)


def pace_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pace_requests(page_walk(spark, data_dir, 10), 1000).select("host", "seq", "path", "not_before_ms")


def unreachable_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from webweave.plans.walk_pages import unreachable_pages

    return unreachable_pages(snapshot_table(spark, data_dir), page_walk(spark, data_dir, -1))


def site_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every stored page."""
    return site_audit(
        spark,
        snapshot_table(spark, data_dir),
        link_table(spark, data_dir),
        link_check_job(spark, data_dir),
        unreachable_pages_job(spark, data_dir),
    )


def _linked_sites(spark: SparkSession, data_dir: str, pages_limit: int = 10) -> DataFrame:
    walked = page_walk(spark, data_dir, pages_limit).withColumn("run", F.lit(0).cast("long"))
    return linked_sites(walked, link_table(spark, data_dir)).drop("run")


def linked_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linked_sites(spark, data_dir)


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_sites(read_seed_urls(spark, data_dir))


def walk_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_sites(spark, _seeds(spark, data_dir), _linked_sites(spark, data_dir), 10, 10)


def reachable_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reachable_sites(spark, _seeds(spark, data_dir), _linked_sites(spark, data_dir))


def fewest_seeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of stored sites that reach each other, and the fewest seeds for all."""
    return site_groups(spark, snapshot_table(spark, data_dir), _linked_sites(spark, data_dir))


def page_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_counts(page_walk(spark, data_dir, 10))


def response_time_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_time_stats(page_walk(spark, data_dir, 10))


def response_time_stats_legacy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_time_stats_legacy(page_walk(spark, data_dir, 10))


def visited_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visited_pages(page_walk(spark, data_dir, 10))


# ------------------------------------------------------------------ crawl

_CRAWLS: dict[tuple, CrawlResult] = {}


def crawl_tables(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT, work_dir: str | None = None
) -> CrawlResult:
    """Run (or reuse, within a session) the crawl of a data folder."""
    settings.validate()
    key = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir), settings, work_dir)
    if key not in _CRAWLS:
        seeds = require_seeds(_seeds(spark, data_dir))  # before anything is written
        _CRAWLS[key] = crawl_one(spark, snapshot_table(spark, data_dir), seeds, settings, work_dir)
    return _CRAWLS[key]


def _drop_run(df: DataFrame) -> DataFrame:
    return df.drop("run")


def crawl_job(
    spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT, work_dir: str | None = None
) -> DataFrame:
    """The crawl's summary; with a ``work_dir`` of an earlier run, its walks go on there."""
    return crawl_tables(spark, data_dir, settings, work_dir).summary.select(*SUMMARY_COLS)


def crawl_shipped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl under the settings the crawler shipped with: delay 500 ms,
    depth 6, 10 pages per site, 6 new sites per parent."""
    return crawl_job(spark, data_dir, SHIPPED)


def site_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_job(spark, data_dir)


def linked_site_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_job(spark, data_dir).select("host", "linked_site_count", "has_linked_sites")


def _site_reports(spark: SparkSession, data_dir: str, settings: CrawlSettings, legacy: bool) -> DataFrame:
    """Each reached site's report, also written as text files beside the crawl."""
    result = crawl_tables(spark, data_dir, settings)
    reports = site_report(result.summary, legacy=legacy).select("host", "report")
    write_reports(reports, f"{result.work_dir}/site_report{'_legacy' if legacy else ''}")
    return reports


def site_report_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _site_reports(spark, data_dir, settings, legacy=False)


def site_report_legacy_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _site_reports(spark, data_dir, settings, legacy=True)


def _crawl_reports(spark: SparkSession, data_dir: str, settings: CrawlSettings, legacy: bool) -> DataFrame:
    result = crawl_tables(spark, data_dir, settings)
    reports = site_report(result.summary, legacy=legacy).select("host", "visit_order", "report")
    out = write_table(reports, f"{result.work_dir}/reports{'_legacy' if legacy else ''}_table")
    write_reports(out, f"{result.work_dir}/reports{'_legacy' if legacy else ''}_text", "visit_order")
    return out


def crawl_reports_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _crawl_reports(spark, data_dir, settings, legacy=False)


def crawl_reports_legacy_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _crawl_reports(spark, data_dir, settings, legacy=True)


def crawl_attempts_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _drop_run(crawl_tables(spark, data_dir, settings).attempts)


def crawl_site_edges_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _drop_run(crawl_views.followed_edges(crawl_tables(spark, data_dir, settings)))


def crawl_depth_counts_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _drop_run(crawl_views.depth_counts(crawl_tables(spark, data_dir, settings)))


def crawl_seed_reach_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _drop_run(crawl_views.seed_reach(crawl_tables(spark, data_dir, settings)))


def crawl_site_durations_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    return _drop_run(crawl_views.site_durations(crawl_tables(spark, data_dir, settings)))


def crawl_boundary_sites_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    result = crawl_tables(spark, data_dir, settings)
    return _drop_run(crawl_views.boundary_sites(spark, result, snapshot_table(spark, data_dir)))


def crawl_unreached_stored_sites_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    result = crawl_tables(spark, data_dir, settings)
    return _drop_run(crawl_views.unreached_stored_sites(spark, result, snapshot_table(spark, data_dir)))


def crawl_changes_job(spark: SparkSession, data_dir: str, settings: CrawlSettings = DEFAULT) -> DataFrame:
    """The crawl over every page's first stored version against one over the latest."""
    before = crawl_tables(spark, data_dir, settings)
    latest = load_snapshot(_fetches(spark, data_dir), latest=True)
    latest = write_table(latest, new_work_dir(spark, "latest-snapshot"), compression="zstd")
    after = crawl_one(spark, latest, _seeds(spark, data_dir), settings)
    return crawl_views.crawl_changes(before, after)


def seed_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = snapshot_table(spark, data_dir)
    seeds = _seeds(spark, data_dir)
    stored = snap.groupBy("host").agg(F.count(F.lit(1)).alias("stored_pages"))
    root = snap.where(F.col("path") == "/").select(
        "host", F.lit(True).alias("has_root"), F.coalesce("fetch_ok", F.lit(True)).alias("root_ok")
    )
    root_links = (
        link_table(spark, data_dir)
        .where(F.col("path") == "/")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("root_links"))
    )
    zero = F.lit(0).cast("long")
    return (
        seeds.join(stored, "host", "left")
        .join(root, "host", "left")
        .join(root_links, "host", "left")
        .select(
            "host",
            "seed_rank",
            F.coalesce("stored_pages", zero).alias("stored_pages"),
            F.coalesce("has_root", F.lit(False)).alias("has_root"),
            F.coalesce("root_ok", F.lit(False)).alias("root_ok"),
            F.coalesce("root_links", zero).alias("root_links"),
        )
    )


def profile_rejects(config: DataFrame) -> DataFrame:
    """The parsed settings files that cannot be crawled with, and why."""
    return config.where(~F.col("valid")).select("profile", "error")


def crawl_profile_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings files that a batch of crawls refuses, written before any crawl."""
    rejects = profile_rejects(parse_crawl_config(read_crawl_config(spark, data_dir)))
    return write_table(rejects, new_work_dir(spark, "crawl-rejects"))


def page_depths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page's click depth from its site's root, null if cut off."""
    levels = page_walk(spark, data_dir, -1).select("host", "path", "level")
    pages = snapshot_table(spark, data_dir).select("host", "path", "page_id")
    return pages.join(large(levels), ["host", "path"], "left")


def site_link_reciprocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each linked pair of stored sites, the links in either direction."""
    stored = snapshot_table(spark, data_dir).select("host").distinct()
    links = site_links_job(spark, data_dir).join(stored.withColumnRenamed("host", "dst_host"), "dst_host", "left_semi")
    forward = F.col("host") < F.col("dst_host")
    none = F.lit(0).cast("long")
    pairs = links.groupBy(F.least("host", "dst_host").alias("host_a"), F.greatest("host", "dst_host").alias("host_b")).agg(
        F.sum(F.when(forward, F.col("links")).otherwise(none)).alias("links_a_to_b"),
        F.sum(F.when(forward, none).otherwise(F.col("links"))).alias("links_b_to_a"),
    )
    return pairs.withColumn("reciprocal", (F.col("links_a_to_b") > 0) & (F.col("links_b_to_a") > 0))


_PROFILE_CRAWLS: dict[tuple, tuple[CrawlResult, DataFrame] | None] = {}


def profile_crawls(spark: SparkSession, data_dir: str) -> tuple[CrawlResult, DataFrame] | None:
    """One crawl per valid settings file, all runs sharing each level's jobs.

    Returns the crawls and the table of their names (run, profile), or None if no
    file is valid.  Rejected files are written with their error before any
    crawl starts.  Run once per session and data folder.
    """
    key = (spark.sparkContext.applicationId, data_dir, _stamp(spark, data_dir))
    if key not in _PROFILE_CRAWLS:
        config = write_table(parse_crawl_config(read_crawl_config(spark, data_dir)), new_work_dir(spark, "crawl-config"))
        write_table(profile_rejects(config), new_work_dir(spark, "crawl-rejects"))
        limits = ["crawl_delay_ms", "max_threads", "depth_limit", "pages_limit", "linked_sites_limit"]
        valid = config.where("valid").select("profile", *limits).orderBy("profile").collect()  # one row per settings file
        if not valid:
            return None
        runs = {i: CrawlSettings(**{name: r[name] for name in limits}) for i, r in enumerate(valid)}
        names = spark.createDataFrame([(i, r["profile"]) for i, r in enumerate(valid)], "run long, profile string")
        seeds = config_seed_sites(config).join(F.broadcast(names), "profile").select("run", "host", "seed_pos", "seed_rank")
        _PROFILE_CRAWLS[key] = run_crawls(spark, snapshot_table(spark, data_dir), seeds, runs), names
    return _PROFILE_CRAWLS[key]


def crawl_by_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summaries of every settings file's crawl, written partitioned by profile."""
    found = profile_crawls(spark, data_dir)
    if not found:
        return spark.createDataFrame([], T.StructType([T.StructField("profile", T.StringType())] + SUMMARY.fields))
    result, names = found
    out = result.summary.join(F.broadcast(names), "run").select("profile", *SUMMARY_COLS)
    return write_table(out, f"{result.work_dir}/by_profile", partition_by=["profile"])


def profile_crawl_reports_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every settings file's crawl with all its reports, written under ``folder``.

    ``reports`` holds the text reports, one folder per profile, in queue order.
    The other reports on a crawl are tables with a partition per profile:
    ``attempts``, ``site_edges``, ``depth_counts``, ``seed_reach``,
    ``site_durations``, ``boundary_sites`` and ``unreached_stored_sites``.
    """
    found = profile_crawls(spark, data_dir)
    if not found:
        return spark.createDataFrame([], "profile string, host string, visit_order bigint, report string")
    result, names = found
    folder = folder or new_work_dir(spark, "profile-reports")
    snapshot = snapshot_table(spark, data_dir)
    tables = {
        "attempts": result.attempts,
        "site_edges": crawl_views.followed_edges(result),
        "depth_counts": crawl_views.depth_counts(result),
        "seed_reach": crawl_views.seed_reach(result),
        "site_durations": crawl_views.site_durations(result),
        "boundary_sites": crawl_views.boundary_sites(spark, result, snapshot),
        "unreached_stored_sites": crawl_views.unreached_stored_sites(spark, result, snapshot),
    }
    for name, table in tables.items():
        write_table(table.join(F.broadcast(names), "run").drop("run"), f"{folder}/{name}", partition_by=["profile"])
    reports = site_report(result.summary).join(F.broadcast(names), "run").select("profile", "host", "visit_order", "report")
    reports = write_table(reports, f"{folder}/reports_table")
    write_reports(reports, f"{folder}/reports", "visit_order", group_col="profile")
    return reports
