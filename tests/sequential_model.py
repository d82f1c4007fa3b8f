"""A plain, one-page-at-a-time model of the crawl rules, for checking.

It follows the rules literally: string scans for links, a FIFO queue per
site for pages and one FIFO queue for sites.  It shares no code with the
Spark jobs, so agreement between the two is a real check.
"""

from __future__ import annotations

import string
from collections import deque

MARKERS = ['href="', 'href = "', "http://", "https://"]
TERMINATORS = set('"#?, ')
ALLOWED = set(string.ascii_letters + string.digits + '.,/":#?+-_= ')
SUFFIXES = [".com", ".pk", ".edu", ".net", ".co", ".org", ".me"]
BLOCKED = [".css", ".js", ".pdf", ".png", ".jpeg", ".jpg", ".ico"]


def normalize(html: str | None) -> str:
    out = []
    for ch in html or "":
        if ch == "\n":
            out.append(" ")
        elif ch in ALLOWED:
            out.append(ch.lower())
    return "".join(out)


def _offset(u: str) -> int:
    if u.startswith("https://"):
        return 8
    if u.startswith("http://"):
        return 7
    return 0


def host_of(u: str) -> str:
    off = _offset(u)
    p = u.find("/", off)
    return u[off:] if p < 0 else u[off:p]


def path_of(u: str) -> str:
    off = _offset(u)
    p = u.find("/", off)
    if p < 0:
        return "/"
    rest = u[p:]
    stripped = rest.lstrip("/")
    return "/" + stripped


def clean_url(u: str) -> str:
    c = u.strip().lower()
    for i, ch in enumerate(c):
        if ch in "?#":
            return c[:i]
    return c


def candidates(text: str):
    """(marker, pos, token) in scan order."""
    out = []
    for mi, m in enumerate(MARKERS):
        pos = 0
        while True:
            i = text.find(m, pos)
            if i < 0:
                break
            i += len(m)
            end = next((j for j in range(i, len(text)) if text[j] in TERMINATORS), -1)
            if end < 0:
                break
            out.append((mi, i, text[i:end]))
            pos = end
    return out


def verdict(tok: str) -> str:
    if tok == "":
        return "empty"
    h = host_of(tok)
    if h == "":
        return "no_host"
    if not any(h.endswith(s) for s in SUFFIXES):
        return "domain"
    if any(b in tok for b in BLOCKED):
        return "type"
    if "mailto:" in tok:
        return "mailto"
    return "ok"


def links_of(html: str | None):
    """Valid links of one page: (marker, pos, dst_host, dst_path)."""
    return [
        (m, p, host_of(t), path_of(t)) for m, p, t in candidates(normalize(html)) if verdict(t) == "ok"
    ]


def snapshot(fetches: list[dict]) -> dict[tuple[str, str], dict]:
    """(host, path) -> winning row, with fetch_count."""
    by_key: dict[tuple[str, str], dict] = {}
    ids: dict[tuple[str, str], set] = {}
    for r in fetches:
        if r["url"] is None:
            continue
        c = clean_url(r["url"])
        key = (host_of(c), path_of(c))
        ids.setdefault(key, set()).add(r["page_id"])
        if key not in by_key or r["page_id"] < by_key[key]["page_id"]:
            by_key[key] = r
    out = {}
    for key, r in by_key.items():
        out[key] = {
            "page_id": r["page_id"],
            "html": r["html"] if r["html"] is not None else "",
            "fetch_ok": True if r["fetch_ok"] is None else bool(r["fetch_ok"]),
            "response_ms": r["response_ms"],
            "fetch_count": len(ids[key]),
        }
    return out


def walk_site(host: str, snap: dict, links: dict, pages_limit: int):
    """Attempts of one site's walk: (seq, path, level, visited, response_ms)."""
    if pages_limit == 0:
        return []
    queue = deque([("/", 0)])
    seen = {"/"}
    visits = 0
    out = []
    while queue and (pages_limit == -1 or visits < pages_limit):
        path, level = queue.popleft()
        row = snap.get((host, path))
        ok = row is not None and row["fetch_ok"]
        out.append((len(out), path, level, ok, row["response_ms"] if ok else None))
        if not ok:
            continue
        visits += 1
        for _m, _p, dh, dp in links.get((host, path), []):
            if dh == "" or dh == host:
                if dp not in seen:
                    seen.add(dp)
                    queue.append((dp, level + 1))
    return out


def linked_sites_of(host: str, attempts, links: dict) -> list[str]:
    found: list[str] = []
    seen = set()
    for _seq, path, _lvl, ok, _rt in attempts:
        if not ok:
            continue
        for _m, _p, dh, _dp in links.get((host, path), []):
            if dh != "" and dh != host and dh not in seen:
                seen.add(dh)
                found.append(dh)
    return found


def seed_hosts(seed_rows: list[tuple[int, str | None]]) -> list[str]:
    best: dict[str, int] = {}
    for pos, url in seed_rows:
        if url is None:
            continue
        h = host_of(url.strip().lower())
        if h and (h not in best or pos < best[h]):
            best[h] = pos
    return [h for h, _ in sorted(best.items(), key=lambda kv: kv[1])]


def crawl(fetches: list[dict], seed_rows, pages_limit=10, depth_limit=10, quota=10):
    """Reached sites in queue order: dict host -> summary fields."""
    snap = snapshot(fetches)
    links = {key: sorted(links_of(r["html"])) for key, r in snap.items()}
    seeds = seed_hosts(seed_rows)
    queue = deque((h, 0, None) for h in seeds)
    seen = set(seeds)
    out = {}
    order = 0
    while queue:
        host, depth, parent = queue.popleft()
        attempts = walk_site(host, snap, links, pages_limit)
        linked = linked_sites_of(host, attempts, links)
        visits = [(host + p, rt) for _s, p, _l, ok, rt in attempts if ok]
        times = [rt for _u, rt in visits if rt is not None]
        out[host] = {
            "depth": depth,
            "parent_host": parent,
            "visit_order": order,
            "pages_visited": len(visits),
            "pages_failed": sum(1 for a in attempts if not a[3]),
            "linked_sites": linked,
            "visited_pages": visits,
            "min": min(times) if times else None,
            "max": max(times) if times else None,
            "avg": sum(times) / len(times) if times else None,
            "attempts": attempts,
        }
        order += 1
        if depth < depth_limit:
            added = 0
            for site in linked:
                if added >= quota:
                    break
                if site not in seen:
                    seen.add(site)
                    queue.append((site, depth + 1, host))
                    added += 1
    return out
