"""Crawls of several settings files, reports and leftovers against the plain model."""

import math
import os

import pandas as pd
import pytest
import sequential_model as M
from pyspark.sql import functions as F

from webweave import jobs
from webweave.operators.admission import admit_sites
from webweave.operators.frontier import apply_page_budget, apply_page_budgets
from webweave.plans import crawl, storage
from webweave.session import checkpoint_root
from webweave.settings import SHIPPED, CrawlSettings
from webweave.sources.snapshot import load_snapshot
from webweave.sources.tables import read_page_fetches


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def tables(spark, folder):
    fetches = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "page_fetches.parquet")).collect()]
    seeds = pd.read_parquet(os.path.join(folder, "seed_urls.parquet"))
    return fetches, [(int(r.seed_pos), r.url) for r in seeds.itertuples()]


def check_summary(row, model):
    assert (row.depth, row.pages_visited, row.pages_failed) == (model["depth"], model["pages_visited"], model["pages_failed"])
    assert list(row.linked_sites) == model["linked_sites"]
    assert [(v.url, v.response_ms) for v in row.visited_pages] == model["visited_pages"]


def test_each_profile_crawls_as_if_alone_from_one_page_walk(spark, folder, tables, monkeypatch):
    walks = []
    walk = crawl.walk_pages_runs
    monkeypatch.setattr(crawl, "walk_pages_runs", lambda *args, **kw: walks.append(args) or walk(*args, **kw))
    found = {}
    for row in jobs.crawl_by_profile_job(spark, folder).collect():
        found.setdefault(row.profile, {})[row.host] = row
    assert len(walks) == 1 and walks[0][3].select("run").distinct().count() == 1
    config = [r for r in jobs.parse_crawl_config_job(spark, folder).collect() if r.valid]
    assert len({r.pages_limit for r in config}) > 1
    for r in config:
        seeds = list(enumerate(r.start_urls))
        model = M.crawl(tables[0], seeds, r.pages_limit, r.depth_limit, r.linked_sites_limit)
        assert found.get(r.profile, {}).keys() == model.keys()
        for host, expected in model.items():
            check_summary(found[r.profile][host], expected)
    rejects = {r.profile for r in jobs.crawl_profile_rejects_job(spark, folder).collect()}
    assert rejects.isdisjoint(found) and rejects


def test_shipped_settings_and_unreached_sites(spark, folder, tables):
    fetches, seeds = tables
    model = M.crawl(fetches, seeds, SHIPPED.pages_limit, SHIPPED.depth_limit, SHIPPED.linked_sites_limit)
    found = {r.host: r for r in jobs.crawl_shipped_job(spark, folder).collect()}
    assert found.keys() == model.keys()
    for host, expected in model.items():
        check_summary(found[host], expected)
    reached = M.crawl(fetches, seeds)
    stored = [host for host, _ in M.snapshot(fetches)]
    linked = {site for row in reached.values() for site in row["linked_sites"]}
    left = {r.host: (r.stored_pages, r.linked_from_reached) for r in jobs.crawl_unreached_stored_sites_job(spark, folder).collect()}
    assert left == {host: (stored.count(host), host in linked) for host in set(stored) - reached.keys()}


def text_report(host, row, legacy):
    """A site's report line by line."""
    times = [-1.0 if t is None else t for _, t in row["visited_pages"]]
    show = lambda x: f"{-1.0 if x is None else math.floor(x * 1000 + 0.5) / 1000:.3f}"
    low, high, mean = row["min"], row["max"], row["avg"]
    if legacy:
        after = times[len(times) - times[::-1].index(-1.0) :] if -1.0 in times else times
        low, high = min(after, default=-1.0), max(times, default=-1.0)
        mean = sum(times) / len(times) if times else -1.0
    out = [
        f"Website: {host}",
        f"Depth (distance from the starting pages): {row['depth']}",
        f"Number of Pages Discovered: {row['pages_visited']}",
        f"Number of Pages Failed to Discover: {row['pages_failed']}",
        f"Number of Linked Sites: {int(bool(row['linked_sites'])) if legacy else len(row['linked_sites'])}",
        f"Min. Response Time: {show(low)}ms",
        f"Max. Response Time: {show(high)}ms",
        f"Average Response Time: {show(mean)}ms",
    ]
    if row["visited_pages"]:
        out += ["List of visited pages:", "Response Time\tURL"]
        out += [f"{show(t)}ms\t{url}" for url, t in row["visited_pages"]]
    return "\n".join(out) + "\n"


def without_mean(report):
    """The mean may differ in its last digit, since sums are taken in another order."""
    return [line for line in report.split("\n") if not line.startswith("Average")]


@pytest.mark.parametrize("legacy", [False, True])
def test_reports_are_returned_and_written_in_queue_order(spark, folder, tables, legacy):
    model = M.crawl(*tables)
    job = jobs.crawl_reports_legacy_job if legacy else jobs.crawl_reports_job
    found = {r.host: r for r in job(spark, folder).collect()}
    assert {h: r.visit_order for h, r in found.items()} == {h: r["visit_order"] for h, r in model.items()}
    expected = {host: text_report(host, row, legacy) for host, row in model.items()}
    assert {h: without_mean(r.report) for h, r in found.items()} == {h: without_mean(t) for h, t in expected.items()}
    single = jobs.site_report_legacy_job if legacy else jobs.site_report_job
    assert {r.host: r.report for r in single(spark, folder).collect()} == {h: r.report for h, r in found.items()}
    work = jobs.crawl_tables(spark, folder).work_dir.removeprefix("file:")
    path = f"{work}/reports{'_legacy' if legacy else ''}_text"
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text == "".join(r.report for r in sorted(found.values(), key=lambda r: r.visit_order))


def test_budgets_cut_one_walk_for_every_limit(spark):
    rows = [(f"h{h}", s, (s * 7 + h) % 3 > 0) for h in range(6) for s in range(h * 5)]
    attempts = spark.createDataFrame(rows, "host string, seq int, visited boolean")
    found = apply_page_budgets(attempts, [-1, 0, 1, 4])
    for limit in (-1, 0, 1, 4):
        alone = apply_page_budget(attempts, limit)
        ours = found.where(F.col("pages_limit") == limit).drop("pages_limit")
        assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, alone.collect()))


def test_a_chain_of_conflicts_writes_links_once(spark, scratch):
    """Every parent loses its first choice to the one before and takes the next."""
    chain, idle = 8, 500
    rows = [(0, f"p{p}", p, f"t{t}", t - p + 1, 1) for p in range(chain) for t in range(max(0, p - 1), p + 3)]
    rows += [(0, f"q{p}", 100 + p, f"own{p}-{t}", t, 1) for p in range(idle) for t in range(3)]
    schema = "run long, parent_host string, parent_order long, dst_host string, link_rank int, quota int"
    checkpoint_root(spark)
    found = admit_sites(spark.createDataFrame(rows, schema), work_dir=scratch)
    taken = {r.parent_host: r.host for r in found.collect()}
    seen, expected = set(), {}
    for _, parent, _, target, *_ in sorted(rows, key=lambda r: (r[2], r[4])):
        if parent not in expected and target not in seen:
            seen.add(target)
            expected[parent] = target
    assert taken == expected
    later = spark.read.parquet(f"{scratch}/proposals")
    assert storage.path_exists(spark, f"{scratch}/proposals/level=2")
    assert later.where("parent_host like 'q%'").count() == 0 and later.count() <= chain * chain


def test_snapshot_plan_shuffles_page_texts_once(spark, folder):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = load_snapshot(read_page_fetches(spark, folder))
        plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(key, before)
    steps = plan.split("\n\n")
    shuffles = [s for s in steps if ") Exchange" in s.split("\n")[0] or s.lstrip("\n").split(" ", 1)[-1].startswith("Exchange")]
    assert len(shuffles) >= 2
    assert sum("html#" in s for s in shuffles) == 1


def test_crawl_changes_equal_two_crawls_of_the_model(spark, folder, tables):
    fetches, seeds = tables
    # The model takes the lowest id, so the latest fetch gets the lowest one.
    newest_first = sorted({(r["fetched_at"], r["page_id"]) for r in fetches}, reverse=True)
    place = {page_id: i for i, (_, page_id) in enumerate(newest_first)}
    before, after = M.crawl(fetches, seeds), M.crawl([{**r, "page_id": place[r["page_id"]]} for r in fetches], seeds)
    expected = {}
    for host in before.keys() | after.keys():
        old, new = before.get(host, {}), after.get(host, {})
        links, now = set(old.get("linked_sites", [])), set(new.get("linked_sites", []))
        change = "kept" if old and new else "new" if new else "lost"
        sizes = old.get("depth"), new.get("depth"), old.get("pages_visited"), new.get("pages_visited")
        expected[host] = (change, *sizes, len(now - links), len(links - now))
    found = jobs.crawl_changes_job(spark, folder).collect()
    assert {r.host: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
    assert any(r.gained_sites or r.dropped_sites for r in found)
