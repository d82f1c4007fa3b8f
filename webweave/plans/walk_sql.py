"""DuckDB statements for the page and site walks and the queries read from them.

The walk here follows one site at a time, literally: a row holds the site's
queue of paths (which is also its seen set), the BFS level of each queued
path, a cursor and the visits so far.  Each recursive step attempts the path
at the cursor and, when it was visited, appends its internal links in
(marker, pos) order that are not queued yet.  The Spark walk instead
advances every site one level at a time with joins, so agreement is a real
check of the FIFO order, the budget and the levels.  The site walk is one
queue for the whole crawl in the same form: each step appends the first K
linked sites of the site at the cursor that are not queued yet, which is
the sequential rule that the Spark job reaches by deferred acceptance.
"""

from webweave.operators.link_sql import LINKS_CTE
from webweave.sources.snapshot_sql import SEED_SITES


def _walk_cte(pages_limit: int) -> str:
    budget = "" if pages_limit < 0 else f" AND w.visits < {int(pages_limit)}"
    start = "" if pages_limit != 0 else " WHERE false"
    fresh = "list_filter(coalesce(k.kids, []::VARCHAR[]), lambda x: NOT list_contains(w.queue, x))"
    ok = "coalesce(s.fetch_ok, false)"
    return f"""{LINKS_CTE},
kids AS MATERIALIZED (SELECT host, path, list(dst_path ORDER BY marker, pos) AS kids FROM edges GROUP BY host, path),
keys AS MATERIALIZED (SELECT host, path, page_id, fetch_ok, response_ms FROM snapshot),
walk(host, queue, levels, cursor, visits) AS (
  SELECT host, ['/'], [0], 0, 0 FROM (SELECT DISTINCT host FROM keys){start}
  UNION ALL
  SELECT w.host,
         CASE WHEN {ok} THEN list_concat(w.queue, {fresh}) ELSE w.queue END,
         CASE WHEN {ok}
              THEN list_concat(w.levels, list_transform({fresh}, lambda x: w.levels[w.cursor + 1] + 1))
              ELSE w.levels END,
         w.cursor + 1,
         w.visits + CAST({ok} AS INTEGER)
  FROM walk w
  LEFT JOIN keys s ON s.host = w.host AND s.path = w.queue[w.cursor + 1]
  LEFT JOIN kids k ON k.host = w.host AND k.path = w.queue[w.cursor + 1]
  WHERE w.cursor < len(w.queue){budget}),
final AS (
  SELECT host, queue, levels, cursor FROM walk
  QUALIFY row_number() OVER (PARTITION BY host ORDER BY cursor DESC) = 1),
steps AS (SELECT host, queue, levels, unnest(range(1, cursor + 1)) AS i FROM final),
attempts AS (
  SELECT a.host, CAST(a.i - 1 AS INTEGER) AS seq, a.queue[a.i] AS path, CAST(a.levels[a.i] AS INTEGER) AS level,
         s.page_id, {ok} AS visited, CASE WHEN {ok} THEN s.response_ms END AS response_ms
  FROM steps a LEFT JOIN keys s ON s.host = a.host AND s.path = a.queue[a.i])"""


# Every stored site's page walk under the default budget of 10 visits.
WALK_PAGES = f"""
WITH RECURSIVE {_walk_cte(10)}
SELECT host, seq, path, level, page_id, visited, response_ms FROM attempts"""

# The same walk's requests with their earliest start under a 1000 ms delay.
PACE_REQUESTS = f"""
WITH RECURSIVE {_walk_cte(10)}
SELECT host, seq, path, CAST(1000 * seq AS BIGINT) AS not_before_ms FROM attempts"""

# Snapshot pages that an unlimited walk of their site never attempts.
UNREACHABLE_PAGES = f"""
WITH RECURSIVE {_walk_cte(-1)}
SELECT s.host, s.path, s.page_id, coalesce(s.fetch_ok, true) AS fetch_ok
FROM snapshot s ANTI JOIN attempts a ON a.host = s.host AND a.path = s.path"""


def _linked_cte(pages_limit: int) -> str:
    return f"""{_walk_cte(pages_limit)},
outlinks AS (
  SELECT a.host, l.dst_host, a.path, a.seq, l.marker, l.pos
  FROM attempts a JOIN links l ON l.host = a.host AND l.path = a.path
  WHERE a.visited AND l.dst_host <> '' AND l.dst_host <> l.host),
firsts AS (
  SELECT host, dst_host, path AS first_path, seq, marker, pos FROM outlinks
  QUALIFY row_number() OVER (PARTITION BY host, dst_host ORDER BY seq, marker, pos) = 1),
ranked AS MATERIALIZED (
  SELECT host, dst_host, CAST(row_number() OVER (PARTITION BY host ORDER BY seq, marker, pos) - 1 AS INTEGER) AS link_rank,
         first_path
  FROM firsts)"""


# Each site's linked sites in first-seen order, from its walk's visited pages.
LINKED_SITES = f"""
WITH RECURSIVE {_linked_cte(10)}
SELECT host, dst_host, link_rank, first_path FROM ranked"""


def _site_walk_cte(depth_limit: int, quota: int) -> str:
    # The sites a queued site appends: its first ``quota`` linked sites not
    # queued yet, or none at the depth limit.
    new = (
        f"(CASE WHEN w.depths[w.cursor + 1] < {int(depth_limit)} AND {int(quota)} > 0 "
        "THEN list_filter(coalesce(n.nbrs, []::VARCHAR[]), lambda x: NOT list_contains(w.queue, x))"
        f"[1:{max(int(quota), 1)}] ELSE []::VARCHAR[] END)"
    )
    return f"""{_linked_cte(10)},
nbrs AS MATERIALIZED (SELECT host, list(dst_host ORDER BY link_rank) AS nbrs FROM ranked GROUP BY host),
seeds AS MATERIALIZED ({SEED_SITES}),
start AS (SELECT list(host ORDER BY seed_rank) AS q FROM seeds),
site_walk(queue, depths, parents, cursor) AS (
  SELECT q, list_transform(q, lambda x: 0), list_transform(q, lambda x: NULL::VARCHAR), 0 FROM start WHERE len(q) > 0
  UNION ALL
  SELECT list_concat(w.queue, {new}),
         list_concat(w.depths, list_transform({new}, lambda x: w.depths[w.cursor + 1] + 1)),
         list_concat(w.parents, list_transform({new}, lambda x: w.queue[w.cursor + 1])),
         w.cursor + 1
  FROM site_walk w LEFT JOIN nbrs n ON n.host = w.queue[w.cursor + 1]
  WHERE w.cursor < len(w.queue)),
site_final AS (SELECT queue, depths, parents FROM site_walk WHERE cursor = (SELECT max(cursor) FROM site_walk)),
site_steps AS (SELECT queue, depths, parents, unnest(range(1, len(queue) + 1)) AS i FROM site_final),
reached AS (
  SELECT queue[i] AS host, CAST(depths[i] AS INTEGER) AS depth, parents[i] AS parent_host,
         CAST(i - 1 AS BIGINT) AS visit_order
  FROM site_steps)"""


# The site walk from the seeds, depth limit 10 and 10 new sites per parent.
WALK_SITES = f"""
WITH RECURSIVE {_site_walk_cte(10, 10)}
SELECT host, depth, parent_host, visit_order FROM reached"""

# Per site: visited and failed attempts of its walk.
PAGE_COUNTS = f"""
WITH RECURSIVE {_walk_cte(10)}
SELECT host, CAST(count_if(visited) AS BIGINT) AS pages_visited, CAST(count_if(NOT visited) AS BIGINT) AS pages_failed
FROM attempts GROUP BY host"""

# Per site: response times of its walk's visited pages, missing times ignored.
RESPONSE_TIME_STATS = f"""
WITH RECURSIVE {_walk_cte(10)}
SELECT host, min(response_ms) AS min_response_ms, max(response_ms) AS max_response_ms,
       avg(response_ms) AS avg_response_ms
FROM attempts GROUP BY host"""

# Per reached site: how many sites it links to, and the 0/1 flag.
LINKED_SITE_COUNTS = f"""
WITH RECURSIVE {_site_walk_cte(10, 10)},
degree AS (SELECT host, count(*) AS n FROM ranked GROUP BY host)
SELECT r.host, CAST(coalesce(d.n, 0) AS BIGINT) AS linked_site_count,
       CAST(coalesce(d.n, 0) > 0 AS INTEGER) AS has_linked_sites
FROM reached r LEFT JOIN degree d USING (host)"""

# Every request of the crawl on its reached sites, with the site's depth and
# the start offset under a 1000 ms delay; a reached site with no stored page
# gets one failed request for its root.
_CRAWL_ATTEMPTS_CTE = f"""{_site_walk_cte(10, 10)},
crawl_attempts AS (
  SELECT r.host, r.depth, a.seq, a.path, a.level, a.page_id, a.visited, a.response_ms
  FROM reached r JOIN attempts a USING (host)
  UNION ALL
  SELECT r.host, r.depth, 0, '/', 0, NULL::BIGINT, false, NULL::DOUBLE
  FROM reached r WHERE r.host NOT IN (SELECT host FROM keys))"""

CRAWL_ATTEMPTS = f"""
WITH RECURSIVE {_CRAWL_ATTEMPTS_CTE}
SELECT host, depth, seq, path, level, page_id, visited, response_ms, CAST(1000 * seq AS BIGINT) AS not_before_ms
FROM crawl_attempts"""

# Reached sites and their page outcomes per depth.
CRAWL_DEPTH_COUNTS = f"""
WITH RECURSIVE {_CRAWL_ATTEMPTS_CTE},
per_site AS (
  SELECT host, depth, count_if(visited) AS visited, count_if(NOT visited) AS failed FROM crawl_attempts
  GROUP BY host, depth)
SELECT depth, CAST(count(*) AS BIGINT) AS sites, CAST(count_if(visited > 0) AS BIGINT) AS sites_with_visits,
       CAST(sum(visited) AS BIGINT) AS pages_visited, CAST(sum(failed) AS BIGINT) AS pages_failed
FROM per_site GROUP BY depth"""

# Per reached site: requests, delays, last start and busy time under a
# 1000 ms delay.
CRAWL_SITE_DURATIONS = f"""
WITH RECURSIVE {_CRAWL_ATTEMPTS_CTE}
SELECT host, CAST(count(*) AS BIGINT) AS requests, CAST(count_if(path <> '/') AS BIGINT) AS delays,
       CAST(max(1000 * seq) AS BIGINT) AS last_start_ms,
       max(1000 * seq) + coalesce(sum(CASE WHEN visited THEN response_ms END), 0.0) AS busy_ms
FROM crawl_attempts GROUP BY host"""

# The reached sites' links to other sites, and which the crawl followed.
CRAWL_SITE_EDGES = f"""
WITH RECURSIVE {_site_walk_cte(10, 10)}
SELECT l.host, l.dst_host, l.link_rank,
       coalesce(d.parent_host = l.host, false) AS admitted,
       d.host IS NOT NULL AS dst_reached, d.depth AS dst_depth
FROM ranked l
JOIN reached r ON r.host = l.host
LEFT JOIN reached d ON d.host = l.dst_host"""

# Sites the reached sites link to that the crawl never reached, with why.
CRAWL_BOUNDARY_SITES = f"""
WITH RECURSIVE {_site_walk_cte(10, 10)},
outward AS (
  SELECT l.host, l.dst_host, r.depth FROM ranked l JOIN reached r ON r.host = l.host
  WHERE l.dst_host NOT IN (SELECT host FROM reached)),
boundary AS (
  SELECT dst_host AS host, count(DISTINCT host) AS linking_sites, min(depth) AS min_depth
  FROM outward GROUP BY dst_host),
stored AS (SELECT DISTINCT host FROM keys)
SELECT b.host, CAST(b.linking_sites AS BIGINT) AS linking_sites, CAST(b.min_depth AS INTEGER) AS min_parent_depth,
       CASE WHEN b.min_depth >= 10 THEN 'depth' ELSE 'quota' END AS cut_by, s.host IS NOT NULL AS stored
FROM boundary b LEFT JOIN stored s USING (host)"""

# Per seed: the reached sites descending from it through their parents.
CRAWL_SEED_REACH = f"""
WITH RECURSIVE {_CRAWL_ATTEMPTS_CTE},
owner(host, seed) AS (
  SELECT host, host FROM reached WHERE depth = 0
  UNION ALL
  SELECT r.host, o.seed FROM reached r JOIN owner o ON r.parent_host = o.host),
visits AS (SELECT host, count_if(visited) AS n FROM crawl_attempts GROUP BY host),
per_seed AS (
  SELECT o.seed, count(*) AS sites, max(r.depth) AS max_depth, sum(coalesce(v.n, 0)) AS pages_visited
  FROM owner o JOIN reached r USING (host) LEFT JOIN visits v USING (host) GROUP BY o.seed)
SELECT s.host, s.seed_pos, s.seed_rank, CAST(p.sites AS BIGINT) AS sites, CAST(p.max_depth AS INTEGER) AS max_depth,
       CAST(p.pages_visited AS BIGINT) AS pages_visited
FROM seeds s JOIN per_seed p ON p.seed = s.host"""
