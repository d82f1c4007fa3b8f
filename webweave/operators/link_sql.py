"""DuckDB statements for the link queries.

The candidate scan is a recursive query that follows the crawler's scan
literally: find the marker from the current position, cut the token at the
first terminator, resume the search at that terminator.  It shares nothing
with the Spark implementation (regular expressions and offsets from split
gaps), so agreement is a real check.
"""

from webweave.sources.snapshot_sql import _CLEAN, KEYED_FETCHES, SEED_SITES, SNAPSHOT_CTE

_HOST = "regexp_extract({u}, '^(?:https?://)?([^/]*)', 1)"
_PATH = "'/' || regexp_replace({u}, '^(?:https?://)?[^/]*/*', '')"

_TEXT = """lower(regexp_replace(replace(html, chr(10), ' '), '[^A-Za-z0-9.,/":#?+_= -]', '', 'g'))"""

# Snapshot pages as the text the link scanner reads.
TEXTS_CTE = f"""{SNAPSHOT_CTE},
texts AS (
  SELECT page_id, host, path,
         {_TEXT} AS text
  FROM snapshot)"""

# Texts cut into candidate tokens, one scan per marker.
_SCAN = """
markers AS (SELECT * FROM (VALUES (0, 'href="'), (1, 'href = "'), (2, 'http://'), (3, 'https://')) t(marker, m)),
scan AS (
  SELECT t.page_id, t.host, t.path, k.marker, k.m, t.text, 1 AS nxt, NULL::INTEGER AS pos, NULL::VARCHAR AS token
  FROM texts t, markers k
  UNION ALL
  SELECT page_id, host, path, marker, m, text, CAST(start + length(tok) AS INTEGER), CAST(start - 1 AS INTEGER), tok
  FROM (
    SELECT page_id, host, path, marker, m, text, start, regexp_extract(substr(text, start), '^[^"#?, ]*') AS tok
    FROM (
      SELECT page_id, host, path, marker, m, text,
             nxt + strpos(substr(text, nxt), m) - 1 + length(m) AS start,
             strpos(substr(text, nxt), m) AS hit
      FROM scan) a
    WHERE hit > 0) b
  WHERE length(tok) < length(substr(text, start))),
candidates AS (SELECT page_id, host, path, marker, pos, token FROM scan WHERE token IS NOT NULL)"""

CANDIDATES_CTE = f"{TEXTS_CTE},{_SCAN}"


def _verdict(tok: str) -> str:
    host = _HOST.format(u=tok)
    suffix = " OR ".join(f"ends_with({host}, '{s}')" for s in (".com", ".pk", ".edu", ".net", ".co", ".org", ".me"))
    blocked = " OR ".join(f"contains({tok}, '{b}')" for b in (".css", ".js", ".pdf", ".png", ".jpeg", ".jpg", ".ico"))
    return f"""CASE WHEN {tok} = '' THEN 'empty'
            WHEN {host} = '' THEN 'no_host'
            WHEN NOT ({suffix}) THEN 'domain'
            WHEN {blocked} THEN 'type'
            WHEN contains({tok}, 'mailto:') THEN 'mailto'
            ELSE 'ok' END"""


_VERDICTS = f"verdicts AS (SELECT *, {_verdict('token')} AS verdict FROM candidates)"
VERDICTS_CTE = f"{CANDIDATES_CTE},\n{_VERDICTS}"

_LINKS = f"""
links AS (
  SELECT page_id, host, path, marker, pos, {_HOST.format(u='token')} AS dst_host, {_PATH.format(u='token')} AS dst_path
  FROM verdicts WHERE verdict = 'ok')"""
LINKS_CTE = f"""{VERDICTS_CTE},{_LINKS},
edges AS (
  SELECT host, path, dst_path, arg_min(marker, marker * 4294967296 + pos) AS marker,
         arg_min(pos, marker * 4294967296 + pos) AS pos, count(*) AS copies
  FROM links WHERE dst_host = '' OR dst_host = host GROUP BY host, path, dst_path)"""

NORMALIZE_PAGES = f"""
WITH {TEXTS_CTE}
SELECT page_id, host, path, text FROM texts"""

LINK_CANDIDATES = f"""
WITH RECURSIVE {CANDIDATES_CTE}
SELECT page_id, host, path, marker, pos, token FROM candidates"""

VALIDATE_LINKS = f"""
WITH RECURSIVE {VERDICTS_CTE}
SELECT host, path, marker, pos, token, verdict FROM verdicts"""

FILTER_DOMAINS = f"""
WITH RECURSIVE {VERDICTS_CTE}
SELECT page_id, host, path, marker, pos, token FROM verdicts
WHERE verdict NOT IN ('empty', 'no_host', 'domain')"""

FILTER_FILE_TYPES = f"""
WITH RECURSIVE {CANDIDATES_CTE}
SELECT page_id, host, path, marker, pos, token FROM candidates
WHERE NOT (contains(token, '.css') OR contains(token, '.js') OR contains(token, '.pdf') OR contains(token, '.png')
           OR contains(token, '.jpeg') OR contains(token, '.jpg') OR contains(token, '.ico'))"""

EXTRACT_LINKS = f"""
WITH RECURSIVE {LINKS_CTE}
SELECT page_id, host, path, marker, pos, dst_host, dst_path FROM links"""

_RELATIVE_TOKEN = "CASE WHEN starts_with(token, '/') AND NOT starts_with(token, '//') THEN host || token ELSE token END"

EXTRACT_LINKS_RELATIVE = f"""
WITH RECURSIVE {CANDIDATES_CTE},
resolved AS (SELECT page_id, host, path, marker, pos, {_RELATIVE_TOKEN} AS token FROM candidates)
SELECT page_id, host, path, marker, pos, {_HOST.format(u='token')} AS dst_host, {_PATH.format(u='token')} AS dst_path
FROM resolved WHERE {_verdict('token')} = 'ok'"""

CLASSIFY_LINKS = f"""
WITH RECURSIVE {LINKS_CTE}
SELECT page_id, host, path, marker, pos, dst_host, dst_path, (dst_host = '' OR dst_host = host) AS is_internal
FROM links"""

LINK_VERDICT_COUNTS = f"""
WITH RECURSIVE {VERDICTS_CTE}
SELECT host, verdict, count(*) AS candidates, count(DISTINCT path) AS pages FROM verdicts GROUP BY host, verdict"""

PAGE_EDGES = f"""
WITH RECURSIVE {LINKS_CTE}
SELECT host, path, dst_path, marker, pos, copies FROM edges"""

SITE_LINKS = f"""
WITH RECURSIVE {LINKS_CTE}
SELECT host, dst_host, count(*) AS links, count(DISTINCT path) AS pages, count(DISTINCT dst_path) AS dst_paths
FROM links WHERE dst_host <> '' AND dst_host <> host GROUP BY host, dst_host"""

SITE_IN_DEGREE = f"""
WITH RECURSIVE {LINKS_CTE},
pairs AS (SELECT host, dst_host, count(*) AS links FROM links WHERE dst_host <> '' AND dst_host <> host GROUP BY 1, 2),
per_host AS (SELECT dst_host AS host, count(*) AS linking_sites, sum(links) AS links FROM pairs GROUP BY 1)
SELECT p.host, p.linking_sites, CAST(p.links AS BIGINT) AS links,
       EXISTS (SELECT 1 FROM snapshot s WHERE s.host = p.host) AS stored,
       CAST(rank() OVER (ORDER BY p.linking_sites DESC) AS INTEGER) AS rank
FROM per_host p"""

PAGE_LINK_COUNTS = f"""
WITH RECURSIVE {LINKS_CTE},
lc AS (
  SELECT host, path, count(*) AS links, count(*) FILTER (WHERE dst_host = '' OR dst_host = host) AS internal_links,
         count(DISTINCT dst_host) FILTER (WHERE NOT (dst_host = '' OR dst_host = host)) AS distinct_dst_hosts
  FROM links GROUP BY host, path),
cc AS (SELECT host, path, count(*) AS candidates FROM candidates GROUP BY host, path)
SELECT s.host, s.path, s.page_id, coalesce(lc.links, 0) AS links, coalesce(lc.internal_links, 0) AS internal_links,
       coalesce(lc.links, 0) - coalesce(lc.internal_links, 0) AS external_links,
       coalesce(lc.distinct_dst_hosts, 0) AS distinct_dst_hosts, coalesce(cc.candidates, 0) AS candidates
FROM snapshot s LEFT JOIN lc USING (host, path) LEFT JOIN cc USING (host, path)"""

PAGE_IN_DEGREE = f"""
WITH RECURSIVE {LINKS_CTE},
ind AS (SELECT host, dst_path AS path, count(*) AS linking_pages FROM edges WHERE path <> dst_path GROUP BY 1, 2)
SELECT i.host, i.path, i.linking_pages, s.page_id IS NOT NULL AS stored, s.fetch_ok
FROM ind i LEFT JOIN snapshot s USING (host, path)"""

BROKEN_INTERNAL_LINKS = f"""
WITH RECURSIVE {LINKS_CTE}
SELECT e.host, e.path, e.dst_path, CASE WHEN s.page_id IS NULL THEN 'missing' ELSE 'failed' END AS reason
FROM edges e LEFT JOIN snapshot s ON s.host = e.host AND s.path = e.dst_path
WHERE s.page_id IS NULL OR NOT s.fetch_ok"""

HOST_LINK_PROFILE = f"""
WITH RECURSIVE {LINKS_CTE},
lc AS (
  SELECT host, path, count(*) AS links, count(*) FILTER (WHERE dst_host = '' OR dst_host = host) AS internal_links
  FROM links GROUP BY host, path),
cc AS (SELECT host, path, count(*) AS candidates FROM candidates GROUP BY host, path),
pages AS (
  SELECT s.host, coalesce(lc.links, 0) AS links, coalesce(lc.internal_links, 0) AS internal_links,
         coalesce(cc.candidates, 0) AS candidates
  FROM snapshot s LEFT JOIN lc USING (host, path) LEFT JOIN cc USING (host, path)),
dst AS (
  SELECT host, count(DISTINCT dst_host) AS distinct_dst_hosts FROM links
  WHERE dst_host <> '' AND dst_host <> host GROUP BY host)
SELECT p.host, count(*) AS pages, count(*) FILTER (WHERE p.links = 0) AS pages_without_links,
       CAST(sum(p.links) AS BIGINT) AS links, CAST(sum(p.internal_links) AS BIGINT) AS internal_links,
       CAST(sum(p.links - p.internal_links) AS BIGINT) AS external_links, CAST(sum(p.candidates) AS BIGINT) AS candidates,
       coalesce(any_value(d.distinct_dst_hosts), 0) AS distinct_dst_hosts,
       CASE WHEN sum(p.links) > 0 THEN sum(p.internal_links) / sum(p.links) END AS internal_share
FROM pages p LEFT JOIN dst d USING (host) GROUP BY p.host"""

UNFETCHED_LINK_TARGETS = f"""
WITH RECURSIVE {LINKS_CTE},
t AS (
  SELECT dst_host AS host, dst_path AS path, count(*) AS link_count, count(DISTINCT host) AS source_hosts,
         min(page_id) AS first_page_id
  FROM links GROUP BY 1, 2)
SELECT t.host, t.path, t.link_count, t.source_hosts, t.first_page_id,
       EXISTS (SELECT 1 FROM snapshot s2 WHERE s2.host = t.host) AS host_known
FROM t WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.host = t.host AND s.path = t.path)"""

LOOKUP_PAGES = f"""
WITH RECURSIVE {LINKS_CTE},
requests AS (
  SELECT DISTINCT host, dst_path AS path FROM links WHERE dst_host = host
  UNION
  SELECT DISTINCT host, '/' AS path FROM snapshot)
SELECT r.host, r.path, s.page_id, coalesce(s.fetch_ok, false) AS visited,
       CASE WHEN coalesce(s.fetch_ok, false) THEN s.response_ms END AS response_ms
FROM requests r LEFT JOIN snapshot s USING (host, path)"""

# Each seed site against the snapshot: stored pages, root page and its links.
SEED_COVERAGE = f"""
WITH RECURSIVE {LINKS_CTE},
seeds AS ({SEED_SITES}),
stored AS (SELECT host, count(*) AS n FROM snapshot GROUP BY host),
root AS (SELECT host, coalesce(fetch_ok, true) AS ok FROM snapshot WHERE path = '/'),
root_links AS (SELECT host, count(*) AS n FROM links WHERE path = '/' GROUP BY host)
SELECT s.host, s.seed_rank, CAST(coalesce(st.n, 0) AS BIGINT) AS stored_pages, r.host IS NOT NULL AS has_root,
       coalesce(r.ok, false) AS root_ok, CAST(coalesce(rl.n, 0) AS BIGINT) AS root_links
FROM seeds s LEFT JOIN stored st USING (host) LEFT JOIN root r USING (host) LEFT JOIN root_links rl USING (host)"""

# Every answered fetch's own links; copies of a page_id count once.
LINK_HISTORY = f"""
WITH RECURSIVE {KEYED_FETCHES},
answered AS (
  SELECT DISTINCT page_id, host, path, fetched_at, coalesce(html, '') AS html FROM keyed WHERE coalesce(fetch_ok, true)),
texts AS (SELECT page_id, host, path, {_TEXT} AS text FROM answered),{_SCAN},
{_VERDICTS},{_LINKS},
pages AS (
  SELECT host, path, count(*) AS n, arg_max(page_id, (fetched_at, page_id)) AS latest FROM answered GROUP BY host, path),
carried AS (SELECT DISTINCT host, path, dst_host, dst_path, page_id FROM links)
SELECT c.host, c.path, c.dst_host, c.dst_path, min(a.fetched_at) AS first_seen_at, max(a.fetched_at) AS last_seen_at,
       count(*) AS fetches_with_link, any_value(p.n) AS page_fetch_count, bool_or(c.page_id = p.latest) AS in_latest
FROM carried c JOIN answered a USING (page_id) JOIN pages p ON p.host = c.host AND p.path = c.path
GROUP BY c.host, c.path, c.dst_host, c.dst_path"""

# Redirects followed one at a time, with the pages passed so far as a list.
LINK_CHECK = f"""
WITH RECURSIVE {LINKS_CTE},
heads AS (
  SELECT host, path, fetch_ok, CAST(nullif(regexp_extract(html, '^HTTP/[^ \\n]* ([0-9]+)', 1), '') AS BIGINT) AS status,
         string_split(regexp_extract(html, '(?s)^(.*?)(\\n\\r?\\n|$)', 1), chr(10)) AS lines
  FROM snapshot),
places AS (
  SELECT host, path, fetch_ok, status, {_CLEAN.format(u="list_filter(list_transform(list_filter(lines, lambda l: lower(l) LIKE 'location:%'), lambda l: substr(l, 10)), lambda l: regexp_matches(l, '[^ \\s]'))[1]")} AS place
  FROM heads),
responses AS (
  SELECT host, path, fetch_ok, coalesce(status, 0) AS status,
         CASE WHEN fetch_ok AND status IN (301, 302, 303, 307, 308) THEN
           CASE WHEN starts_with(place, '/') AND NOT starts_with(place, '//') THEN host || place ELSE place END END AS u
  FROM places),
targets AS (
  SELECT dst_host AS host, dst_path AS path, count(DISTINCT (host, path)) AS linking_pages FROM links GROUP BY 1, 2),
followed AS (
  SELECT host, path, host AS h, path AS p, [host || path] AS passed FROM targets
  UNION ALL
  SELECT f.host, f.path, {_HOST.format(u='r.u')}, {_PATH.format(u='r.u')},
         list_append(f.passed, {_HOST.format(u='r.u')} || {_PATH.format(u='r.u')})
  FROM followed f JOIN responses r ON r.host = f.h AND r.path = f.p
  WHERE r.u IS NOT NULL AND ({_HOST.format(u='r.u')}, {_PATH.format(u='r.u')}) <> (r.host, r.path)
    AND len(list_distinct(f.passed)) = len(f.passed)),
last AS (SELECT host, path, arg_max((h, p, passed), len(passed)) AS l FROM followed GROUP BY host, path),
ends AS (SELECT host, path, l[1] AS h, l[2] AS p, len(l[3]) - 1 AS hops, len(list_distinct(l[3])) < len(l[3]) AS looped FROM last)
SELECT t.host, t.path, t.linking_pages,
       CASE WHEN e.looped THEN 'loop' WHEN r.host IS NULL THEN 'not_stored' WHEN NOT r.fetch_ok THEN 'failed'
            WHEN r.status >= 400 THEN 'error' ELSE 'ok' END AS outcome,
       CASE WHEN NOT e.looped THEN CAST(e.hops AS INTEGER) END AS hops,
       CASE WHEN NOT e.looped THEN e.h END AS final_host, CASE WHEN NOT e.looped THEN e.p END AS final_path
FROM targets t JOIN ends e USING (host, path) LEFT JOIN responses r ON r.host = e.h AND r.path = e.p"""

# Markup becomes a space; terms are runs of letters and digits, lower-cased.
SEARCH_INDEX = f"""
WITH {SNAPSHOT_CTE},
bodies AS (
  SELECT host, path, regexp_replace(regexp_extract(html, '(?s)^(?:.*?\\n)??\\r?\\n(.*)$', 1),
         '(?is)<!--.*?(-->|$)|<script.*?(</script>|$)|<style.*?(</style>|$)|<.*?(>|$)', ' ', 'g') AS text
  FROM snapshot WHERE fetch_ok),
terms AS (SELECT host, path, lower(unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'))) AS term FROM bodies),
counted AS (SELECT term, host, path, count(*) AS occurrences FROM terms GROUP BY term, host, path)
SELECT term, host, path, occurrences, count(*) OVER (PARTITION BY term) AS pages_with_term FROM counted"""
