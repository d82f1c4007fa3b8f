"""Streams over arriving files end with the batch result, across a restart."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from webweave.operators.links import external_links
from webweave.sources.snapshot import load_snapshot, with_page_key
from webweave.sources.tables import read_page_fetches
from webweave.streaming import streams


def _split(src: str, dst: str, parts: int):
    table = pq.read_table(os.path.join(src, "page_fetches.parquet"))
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"page_fetches_{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


@pytest.fixture()
def arriving(data_root, scratch):
    """The odd fetch table cut into three files; the last arrives later."""
    files = _split(os.path.join(data_root, "odd"), scratch, 3)
    for path, part in files[:2]:
        pq.write_table(part, path)

    def arrive_rest():
        path, part = files[2]
        pq.write_table(part, path)

    return scratch, arrive_rest


def _batch(spark, data_root):
    return read_page_fetches(spark, os.path.join(data_root, "odd"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _restarted(spark, job, arriving, scratch_work):
    folder, arrive_rest = arriving
    job(spark, folder, scratch_work)
    arrive_rest()
    return job(spark, folder, scratch_work)


def test_snapshot_upsert_equals_batch(spark, data_root, arriving, scratch):
    got = _restarted(spark, streams.stream_snapshot_upsert, arriving, os.path.join(scratch, "w"))
    want = load_snapshot(_batch(spark, data_root))
    cols = ["host", "path", "page_id", "url", "html", "fetch_ok", "response_ms", "fetch_count"]
    assert _rows(got, cols) == _rows(want, cols)


def test_site_stats_equals_batch(spark, data_root, arriving, scratch):
    got = _restarted(spark, streams.stream_site_stats, arriving, os.path.join(scratch, "w"))
    keyed = with_page_key(_batch(spark, data_root)).dropDuplicates(["page_id"])
    ok = F.coalesce("fetch_ok", F.lit(True))
    want = keyed.groupBy("host").agg(
        F.count_if(ok).alias("pages_visited"),
        F.count_if(~ok).alias("pages_failed"),
        F.min(F.when(ok, F.col("response_ms"))).alias("min_response_ms"),
        F.max(F.when(ok, F.col("response_ms"))).alias("max_response_ms"),
    )
    cols = ["host", "pages_visited", "pages_failed", "min_response_ms", "max_response_ms"]
    assert _rows(got, cols) == _rows(want, cols)


def test_links_and_pairs_equal_batch(spark, data_root, arriving, scratch):
    folder, arrive_rest = arriving
    links = streams.stream_extract_links(spark, folder, os.path.join(scratch, "links"))
    pairs = streams.stream_linked_sites(spark, folder, os.path.join(scratch, "pairs"))
    arrive_rest()
    links = streams.stream_extract_links(spark, folder, os.path.join(scratch, "links"))
    pairs = streams.stream_linked_sites(spark, folder, os.path.join(scratch, "pairs"))
    keyed = with_page_key(_batch(spark, data_root)).dropDuplicates(["page_id"])
    want_links = streams.row_links(keyed)
    cols = ["page_id", "host", "path", "marker", "pos", "dst_host", "dst_path"]
    assert _rows(links, cols) == _rows(want_links, cols)
    want_pairs = external_links(want_links).groupBy("host", "dst_host").agg(F.min("page_id").alias("first_page_id"))
    assert _rows(pairs, ["host", "dst_host", "first_page_id"]) == _rows(want_pairs, ["host", "dst_host", "first_page_id"])


def test_unfetched_targets_equal_batch(spark, data_root, arriving, scratch):
    got = _restarted(spark, streams.stream_unfetched_targets, arriving, os.path.join(scratch, "w"))
    keyed = with_page_key(_batch(spark, data_root)).dropDuplicates(["page_id"])
    stored = keyed.select("host", "path").distinct()
    named = streams.row_links(keyed).groupBy(F.col("dst_host").alias("host"), F.col("dst_path").alias("path")).agg(
        F.count(F.lit(1)).alias("link_count")
    )
    want = named.join(stored, ["host", "path"], "left_anti")
    assert _rows(got, ["host", "path", "link_count"]) == _rows(want, ["host", "path", "link_count"])
    assert got.count() > 0


def test_tables_are_current_after_every_batch(spark, data_root, arriving, scratch):
    """Both arrived files make a batch of their own, and so does the later one."""
    folder, arrive_rest = arriving
    work = os.path.join(scratch, "w")

    def compare():
        arrived = spark.read.parquet(os.path.join(folder, "page_fetches_*.parquet"))
        stats = streams.stream_site_stats(spark, folder, f"{work}/stats", max_files=1)
        table = spark.read.parquet(f"{work}/stats/sites")
        keyed = with_page_key(arrived).dropDuplicates(["page_id"])
        assert table.count() == stats.count() == keyed.select("host").distinct().count()
        totals = table.agg(F.sum(F.col("pages_visited") + F.col("pages_failed"))).first()[0]
        assert totals == keyed.count()
        pages = streams.stream_snapshot_upsert(spark, folder, f"{work}/pages", max_files=1)
        cols = ["host", "path", "page_id", "url", "html", "fetch_ok", "response_ms", "fetch_count"]
        assert _rows(pages, cols) == _rows(load_snapshot(arrived), cols)
        stored = spark.read.parquet(f"{work}/pages/snapshot")
        assert stored.count() == stored.select("host", "path").distinct().count()

    compare()
    arrive_rest()
    compare()


def test_a_pair_is_written_again_only_on_a_lower_page(spark, data_root, arriving, scratch):
    folder, arrive_rest = arriving
    work = os.path.join(scratch, "w")
    streams.stream_linked_sites(spark, folder, work, max_files=1)
    arrive_rest()
    pairs = streams.stream_linked_sites(spark, folder, work, max_files=1)
    known = {}
    log = spark.read.parquet(f"{work}/pairs").collect()
    for row in sorted(log, key=lambda row: row.batch_id):
        assert row.first_page_id < known.get((row.host, row.dst_host), float("inf"))
        known[row.host, row.dst_host] = row.first_page_id
    assert len({row.batch_id for row in log}) == 3
    assert {(r.host, r.dst_host): r.first_page_id for r in pairs.collect()} == known


def test_a_replayed_batch_changes_nothing(spark, scratch):
    columns = "host string, path string, page_id long, url string, html string, fetch_ok boolean, response_ms double"
    batches = [
        [("a.com", "/", 7, "a.com", "seven", None, 1.0), ("b.com", "/", 2, "b.com", None, False, None)],
        [("a.com", "/", 5, "A.com", "five", True, 2.0), ("a.com", "/", 9, "a.com", "nine", True, 3.0)],
    ]
    write = streams.upsert_pages(f"{scratch}/pages", buckets=4)
    for number in (0, 0, 1, 1):
        write(spark.createDataFrame(batches[number], columns), number)
    found = spark.read.parquet(f"{scratch}/pages").select("host", "page.page_id", "page.html", "page.fetch_ok", "fetch_count")
    assert sorted(map(tuple, found.collect())) == [("a.com", 5, "five", True, 3), ("b.com", 2, "", False, 1)]
