"""SQL statements that state what some queries return, for cross-checks.

Each statement lives beside the code of its query and reads the stored
tables as views named ``page_fetches``, ``seed_urls`` and
``crawl_config``; it is written for DuckDB.
"""

from __future__ import annotations

from webweave.operators import link_sql
from webweave.plans import walk_sql
from webweave.sources import snapshot_sql


def oracles() -> dict[str, str]:
    """Query name -> statement."""
    return {
        "split_urls": snapshot_sql.SPLIT_URLS,
        "url_keys": snapshot_sql.URL_KEYS,
        "load_snapshot": snapshot_sql.LOAD_SNAPSHOT,
        "fetch_quarantine": snapshot_sql.FETCH_QUARANTINE,
        "snapshot_key_conflicts": snapshot_sql.SNAPSHOT_KEY_CONFLICTS,
        "host_fetch_stats": snapshot_sql.HOST_FETCH_STATS,
        "seed_sites": snapshot_sql.SEED_SITES,
        "normalize_pages": link_sql.NORMALIZE_PAGES,
        "link_candidates": link_sql.LINK_CANDIDATES,
        "validate_links": link_sql.VALIDATE_LINKS,
        "filter_domains": link_sql.FILTER_DOMAINS,
        "filter_file_types": link_sql.FILTER_FILE_TYPES,
        "extract_links": link_sql.EXTRACT_LINKS,
        "extract_links_relative": link_sql.EXTRACT_LINKS_RELATIVE,
        "classify_links": link_sql.CLASSIFY_LINKS,
        "link_verdict_counts": link_sql.LINK_VERDICT_COUNTS,
        "page_edges": link_sql.PAGE_EDGES,
        "site_links": link_sql.SITE_LINKS,
        "site_in_degree": link_sql.SITE_IN_DEGREE,
        "page_link_counts": link_sql.PAGE_LINK_COUNTS,
        "page_in_degree": link_sql.PAGE_IN_DEGREE,
        "broken_internal_links": link_sql.BROKEN_INTERNAL_LINKS,
        "host_link_profile": link_sql.HOST_LINK_PROFILE,
        "unfetched_link_targets": link_sql.UNFETCHED_LINK_TARGETS,
        "lookup_pages": link_sql.LOOKUP_PAGES,
        "link_check": link_sql.LINK_CHECK,
        "link_history": link_sql.LINK_HISTORY,
        "search_index": link_sql.SEARCH_INDEX,
        "walk_pages": walk_sql.WALK_PAGES,
        "pace_requests": walk_sql.PACE_REQUESTS,
        "unreachable_pages": walk_sql.UNREACHABLE_PAGES,
        "linked_sites": walk_sql.LINKED_SITES,
        "walk_sites": walk_sql.WALK_SITES,
        "page_counts": walk_sql.PAGE_COUNTS,
        "response_time_stats": walk_sql.RESPONSE_TIME_STATS,
        "linked_site_counts": walk_sql.LINKED_SITE_COUNTS,
        "crawl_attempts": walk_sql.CRAWL_ATTEMPTS,
        "crawl_depth_counts": walk_sql.CRAWL_DEPTH_COUNTS,
        "crawl_site_durations": walk_sql.CRAWL_SITE_DURATIONS,
        "crawl_site_edges": walk_sql.CRAWL_SITE_EDGES,
        "crawl_boundary_sites": walk_sql.CRAWL_BOUNDARY_SITES,
        "seed_coverage": link_sql.SEED_COVERAGE,
        "crawl_seed_reach": walk_sql.CRAWL_SEED_REACH,
    }
