"""Each query with a SQL statement returns what DuckDB computes from it."""

import datetime
import math
import os

import duckdb
import pytest

from webweave import jobs, sql

QUERIES = {
    "split_urls": jobs.split_urls_job,
    "url_keys": jobs.url_keys_job,
    "load_snapshot": jobs.load_snapshot_job,
    "fetch_quarantine": jobs.fetch_quarantine_job,
    "snapshot_key_conflicts": jobs.snapshot_key_conflicts_job,
    "host_fetch_stats": jobs.host_fetch_stats_job,
    "seed_sites": jobs.seed_sites_job,
    "normalize_pages": jobs.normalize_pages_job,
    "link_candidates": jobs.link_candidates_job,
    "validate_links": jobs.validate_links_job,
    "filter_domains": jobs.filter_domains_job,
    "filter_file_types": jobs.filter_file_types_job,
    "extract_links": jobs.extract_links_job,
    "extract_links_relative": jobs.extract_links_relative_job,
    "classify_links": jobs.classify_links_job,
    "link_verdict_counts": jobs.link_verdict_counts_job,
    "page_edges": jobs.page_edges_job,
    "site_links": jobs.site_links_job,
    "site_in_degree": jobs.site_in_degree_job,
    "page_link_counts": jobs.page_link_counts_job,
    "page_in_degree": jobs.page_in_degree_job,
    "broken_internal_links": jobs.broken_internal_links_job,
    "host_link_profile": jobs.host_link_profile_job,
    "unfetched_link_targets": jobs.unfetched_link_targets_job,
    "lookup_pages": jobs.lookup_pages_job,
    "link_check": jobs.link_check_job,
    "link_history": jobs.link_history_job,
    "search_index": jobs.search_index_job,
    "walk_pages": jobs.walk_pages_job,
    "pace_requests": jobs.pace_requests_job,
    "unreachable_pages": jobs.unreachable_pages_job,
    "linked_sites": jobs.linked_sites_job,
    "walk_sites": jobs.walk_sites_job,
    "page_counts": jobs.page_counts_job,
    "response_time_stats": jobs.response_time_stats_job,
    "linked_site_counts": jobs.linked_site_counts_job,
    "crawl_attempts": jobs.crawl_attempts_job,
    "crawl_depth_counts": jobs.crawl_depth_counts_job,
    "crawl_site_durations": jobs.crawl_site_durations_job,
    "crawl_site_edges": jobs.crawl_site_edges_job,
    "crawl_boundary_sites": jobs.crawl_boundary_sites_job,
    "seed_coverage": jobs.seed_coverage_job,
    "crawl_seed_reach": jobs.crawl_seed_reach_job,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_statements_cover_queries():
    assert set(sql.oracles()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("page_fetches", "seed_urls", "crawl_config"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    want_rel = con.sql(sql.oracles()[name])
    cols = want_rel.columns
    want = sorted(tuple(_norm(v) for v in r) for r in want_rel.fetchall())
    got_df = QUERIES[name](spark, folder)
    assert got_df.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in got_df.collect())
    assert len(got) == len(want)
    assert got == want
