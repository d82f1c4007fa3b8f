"""Runs that stop and go on, and views of a crawl under the user's settings."""

import os
import re

import pytest
from pyspark.sql import functions as F

from webweave import jobs
from webweave.functions.links import marker_tokens
from webweave.operators.links import extract_links, page_edges
from webweave.plans import storage
from webweave.plans.walk_pages import walk_pages
from webweave.session import write_table
from webweave.settings import CrawlSettings
from webweave.sources.tables import read_pages

TIGHT = CrawlSettings(depth_limit=3, linked_sites_limit=2)


@pytest.fixture()
def no_broadcast(spark):
    """Broadcast joins would hide a table read with the wrong bucket layout."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_page_walk_resumes_with_other_partitions(spark, data_root, scratch, no_broadcast, monkeypatch):
    pages = read_pages(spark, f"{data_root}/sf0.001").cache()
    links = extract_links(pages).cache()
    walk = lambda limit, folder: sorted(walk_pages_of(spark, pages, links, limit, os.path.join(scratch, folder)))
    whole = walk(10, "whole")
    written = storage.BucketedTable.write_level

    def stop(self, df, level):
        if level == 1:
            raise KeyboardInterrupt
        return written(self, df, level)

    monkeypatch.setattr(storage.BucketedTable, "write_level", stop)
    with pytest.raises(KeyboardInterrupt):
        walk(10, "stopped")
    monkeypatch.undo()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    assert walk(10, "stopped") == whole
    with pytest.raises(ValueError, match="other inputs or settings"):
        walk(3, "stopped")


def test_crawl_job_resumes_in_its_folder(spark, data_root, scratch, no_broadcast, monkeypatch):
    folder, work = f"{data_root}/sf0.001", os.path.join(scratch, "crawl")
    whole = sorted(map(str, jobs.crawl_job(spark, folder, TIGHT).collect()))
    written = storage.BucketedTable.write_level

    def stop(self, df, level):
        if level == 1 and self.level_col == "depth":
            raise KeyboardInterrupt
        return written(self, df, level)

    monkeypatch.setattr(storage.BucketedTable, "write_level", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.crawl_job(spark, folder, TIGHT, work)
    monkeypatch.undo()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    assert sorted(map(str, jobs.crawl_job(spark, folder, TIGHT, work).collect())) == whole
    with pytest.raises(ValueError, match="other inputs or settings"):
        jobs.crawl_job(spark, folder, CrawlSettings(depth_limit=2, linked_sites_limit=2), work)


def walk_pages_of(spark, pages, links, limit, folder):
    out = walk_pages(spark, pages, page_edges(links), limit, work_dir=folder)
    return [(r.host, r.seq, r.path, r.visited) for r in out.collect()]


def test_boundary_sites_follow_the_settings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    edges = jobs.crawl_site_edges_job(spark, folder, TIGHT).collect()
    boundary = {r.host: r.linking_sites for r in jobs.crawl_boundary_sites_job(spark, folder, TIGHT).collect()}
    expected = {}
    for edge in edges:
        if not edge.dst_reached:
            expected.setdefault(edge.dst_host, set()).add(edge.host)
    assert boundary == {host: len(by) for host, by in expected.items()}
    assert boundary


def test_partition_columns_keep_their_type(spark, scratch):
    df = spark.createDataFrame([("007", 1), ("010", 2)], "profile string, n int")
    assert {r.profile for r in write_table(df, os.path.join(scratch, "t"), ["profile"]).collect()} == {"007", "010"}


def test_a_large_page_keeps_every_offset(spark):
    text = "".join(f'{"x" * (i % 7)} href="site{i}.com/a{i * i}" ' for i in range(3001))
    found = spark.createDataFrame([(text,), ("",), (None,)], "text string").select(
        marker_tokens(F.col("text"), 'href="').alias("t")
    ).collect()
    expected = [(m.start(1), m[1]) for m in re.finditer(r'href="([^"#?, ]*)["#?, ]', text)]
    assert [(t.pos, t.token) for t in found[0].t] == expected
    assert found[1].t == []


def test_new_page_and_site_views(spark, data_root):
    folder = f"{data_root}/sf0.001"
    depths = jobs.page_depths_job(spark, folder)
    cut_off = {(r.host, r.path) for r in depths.where("level is null").collect()}
    assert cut_off == {(r.host, r.path) for r in jobs.unreachable_pages_job(spark, folder).collect()}
    assert depths.count() == jobs.load_snapshot_job(spark, folder).count()
    links = {(r.host, r.dst_host): r.links for r in jobs.site_links_job(spark, folder).collect()}
    pairs = jobs.site_link_reciprocity_job(spark, folder).collect()
    assert pairs
    for p in pairs:
        there, back = links.get((p.host_a, p.host_b), 0), links.get((p.host_b, p.host_a), 0)
        assert (p.links_a_to_b, p.links_b_to_a, p.reciprocal) == (there, back, bool(there and back))
        assert p.host_a < p.host_b
    config = jobs.parse_crawl_config(jobs.read_crawl_config(spark, folder)).collect()
    rejected = {r.profile: r.error for r in jobs.crawl_profile_rejects_job(spark, folder).collect()}
    assert rejected == {r.profile: r.error for r in config if not r.valid}
