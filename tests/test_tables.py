"""Jobs over the stored tables agree with the sequential model, and a
stopped walk resumes to the same result."""

import os
import shutil

import pandas as pd
import sequential_model as M

from webweave import jobs
from webweave.operators.links import extract_links, page_edges
from webweave.plans.walk_pages import walk_pages
from webweave.sources.snapshot import load_snapshot, snapshot_keys
from webweave.sources.tables import read_page_fetches


def _rows(folder):
    f = pd.read_parquet(os.path.join(folder, "page_fetches.parquet"))
    out = []
    for r in f.itertuples():
        out.append(
            dict(
                page_id=int(r.page_id),
                url=r.url,
                html=r.html,
                fetch_ok=None if pd.isna(r.fetch_ok) else bool(r.fetch_ok),
                response_ms=None if pd.isna(r.response_ms) else float(r.response_ms),
            )
        )
    seeds = [(int(r.seed_pos), r.url) for r in pd.read_parquet(os.path.join(folder, "seed_urls.parquet")).itertuples()]
    return out, seeds


def test_crawl_of_odd_tables_matches_model(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows, seeds = _rows(folder)
    model = M.crawl(rows, seeds)
    got = {r.host: r for r in jobs.crawl_tables(spark, folder).summary.collect()}
    assert set(got) == set(model)
    for host, e in model.items():
        g = got[host]
        assert (g.depth, g.visit_order, g.pages_visited, g.pages_failed) == (
            e["depth"],
            e["visit_order"],
            e["pages_visited"],
            e["pages_failed"],
        ), host
        assert list(g.linked_sites) == e["linked_sites"]
        assert [(v.url, v.response_ms) for v in g.visited_pages] == e["visited_pages"]
        assert (g.min_response_ms, g.max_response_ms) == (e["min"], e["max"])


def test_link_table_of_odd_tables_matches_model(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows, _ = _rows(folder)
    snap = M.snapshot(rows)
    want = sorted(
        (k[0], k[1], m, p, dh, dp) for k, r in snap.items() for m, p, dh, dp in M.links_of(r["html"])
    )
    got = sorted(
        (r.host, r.path, r.marker, r.pos, r.dst_host, r.dst_path) for r in jobs.extract_links_job(spark, folder).collect()
    )
    assert got == want and len(got) > 0


def test_walk_resumes_after_a_stop(spark, data_root, scratch):
    snap = load_snapshot(read_page_fetches(spark, os.path.join(data_root, "sf0.001")))
    keys, edges = snapshot_keys(snap), page_edges(extract_links(snap))
    full_dir = os.path.join(scratch, "full")
    full = sorted(walk_pages(spark, keys, edges, -1, work_dir=full_dir).collect())
    levels = [n for n in os.listdir(os.path.join(full_dir, "levels")) if n.startswith("level=")]
    assert len(levels) >= 2
    # A run that stopped after completing level 0: its level rows with their
    # completion marker and the next frontier were written, nothing after.
    stopped = os.path.join(scratch, "stopped")
    shutil.copytree(os.path.join(full_dir, "levels", "level=0"), os.path.join(stopped, "levels", "level=0"))
    for marker in os.listdir(os.path.join(full_dir, "levels")):
        if marker.startswith("_buckets=") or marker == "_level=0.done":
            shutil.copy(os.path.join(full_dir, "levels", marker), os.path.join(stopped, "levels", marker))
    for k in (0, 1):
        shutil.copytree(os.path.join(full_dir, "frontier", f"level={k}"), os.path.join(stopped, "frontier", f"level={k}"))
    resumed = sorted(walk_pages(spark, keys, edges, -1, work_dir=stopped).collect())
    assert resumed == full


def test_crawl_of_stored_pages_equals_the_crawl_job(spark, data_root):
    from webweave.plans.crawl import crawl
    from webweave.sources.seeds import seed_sites
    from webweave.sources.tables import read_pages, read_seed_urls

    folder = os.path.join(data_root, "sf0.001")
    summary = crawl(spark, read_pages(spark, folder), seed_sites(read_seed_urls(spark, folder)))
    want = jobs.crawl_job(spark, folder)
    cols = ["host", "depth", "pages_visited", "pages_failed", "linked_site_count"]
    assert sorted(tuple(r) for r in summary.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    assert summary.count() > 0
