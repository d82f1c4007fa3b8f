"""DuckDB statements for the keying and snapshot queries.

They read the stored tables as views ``page_fetches`` and ``seed_urls``
and state what the Spark jobs of ``webweave.sources`` return; the tests run
both and compare.
"""

# Host and path of a URL expression by the crawler's rule, as SQL.
_HOST = "regexp_extract({u}, '^(?:https?://)?([^/]*)', 1)"
_PATH = "'/' || regexp_replace({u}, '^(?:https?://)?[^/]*/*', '')"
_CLEAN = "regexp_extract(lower(regexp_replace({u}, '^\\s+|\\s+$', '', 'g')), '^[^?#]*', 0)"

# Every fetch with a URL, keyed by its cleaned URL's host and path.
KEYED_FETCHES = f"""
keyed AS (
  SELECT page_id, url, html, fetch_ok, response_ms, fetched_at,
         {_HOST.format(u=_CLEAN.format(u='url'))} AS host,
         {_PATH.format(u=_CLEAN.format(u='url'))} AS path
  FROM page_fetches
  WHERE url IS NOT NULL)"""

# One row per page key from the lowest page_id; copies of a page_id count once.
SNAPSHOT_CTE = f"""{KEYED_FETCHES},
winners AS (
  SELECT host, path, min(page_id) AS page_id, count(DISTINCT page_id) AS fetch_count
  FROM keyed GROUP BY host, path),
snapshot AS (
  SELECT DISTINCT w.host, w.path, w.page_id, k.url, coalesce(k.html, '') AS html,
         coalesce(k.fetch_ok, true) AS fetch_ok, k.response_ms, w.fetch_count
  FROM winners w JOIN keyed k ON k.page_id = w.page_id AND k.host = w.host AND k.path = w.path)"""

SPLIT_URLS = f"""
SELECT page_id, url, {_HOST.format(u='url')} AS host, {_PATH.format(u='url')} AS path
FROM page_fetches WHERE url IS NOT NULL"""

URL_KEYS = f"""
WITH {KEYED_FETCHES}
SELECT page_id, host, path, coalesce(fetch_ok, true) AS fetch_ok, response_ms FROM keyed"""

LOAD_SNAPSHOT = f"""
WITH {SNAPSHOT_CTE}
SELECT host, path, page_id, url, html, fetch_ok, response_ms, fetch_count FROM snapshot"""

FETCH_QUARANTINE = """
WITH per_id AS (
  SELECT page_id, count(*) AS n, count(*) FILTER (WHERE url IS NULL) AS nulls
  FROM page_fetches GROUP BY page_id)
SELECT page_id, 'null_url' AS reason, n AS rows FROM per_id WHERE nulls > 0
UNION ALL
SELECT page_id, 'redelivered' AS reason, n AS rows FROM per_id WHERE n > 1"""

SNAPSHOT_KEY_CONFLICTS = f"""
WITH {KEYED_FETCHES},
once AS (SELECT DISTINCT page_id, host, path, fetch_ok, url, coalesce(html, '') AS html FROM keyed)
SELECT host, path, count(*) AS fetch_count, min(page_id) AS first_page_id, max(page_id) AS last_page_id,
       count(*) FILTER (WHERE coalesce(fetch_ok, true)) AS ok_count,
       count(*) FILTER (WHERE NOT coalesce(fetch_ok, true)) AS failed_count,
       count(DISTINCT html) AS distinct_html, count(DISTINCT url) AS spellings
FROM once GROUP BY host, path HAVING count(*) >= 2"""

HOST_FETCH_STATS = f"""
WITH {KEYED_FETCHES},
once AS (SELECT DISTINCT page_id, host, path, fetch_ok, response_ms, fetched_at FROM keyed)
SELECT host, count(*) AS fetches,
       count(*) FILTER (WHERE coalesce(fetch_ok, true)) AS ok_fetches,
       count(*) FILTER (WHERE NOT coalesce(fetch_ok, true)) AS failed_fetches,
       count(DISTINCT path) AS distinct_pages,
       min(response_ms) FILTER (WHERE coalesce(fetch_ok, true)) AS min_response_ms,
       max(response_ms) FILTER (WHERE coalesce(fetch_ok, true)) AS max_response_ms,
       avg(response_ms) FILTER (WHERE coalesce(fetch_ok, true)) AS avg_response_ms,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM once GROUP BY host"""

SEED_SITES = f"""
WITH hosts AS (
  SELECT {_HOST.format(u="lower(regexp_replace(url, '^\\s+|\\s+$', '', 'g'))")} AS host, min(seed_pos) AS seed_pos
  FROM seed_urls WHERE url IS NOT NULL GROUP BY 1)
SELECT host, seed_pos, 0 AS depth, CAST(row_number() OVER (ORDER BY seed_pos) - 1 AS INTEGER) AS seed_rank
FROM hosts WHERE host <> ''"""
