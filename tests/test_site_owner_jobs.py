"""Link check, PageRank, link history and search index against plain models."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sequential_model as M

from webweave import jobs
from webweave.operators.history import link_history
from webweave.plans.link_check import follow_redirects, link_check, page_responses
from webweave.plans.pagerank import site_pagerank

SNAPSHOT = "host string, path string, html string, fetch_ok boolean"
LINKS = "host string, path string, dst_host string, dst_path string"


@pytest.fixture(scope="module")
def fetches(data_root, spark):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "page_fetches.parquet")).collect()
    return [r.asDict() for r in rows]


def outcome(key, snap):
    """Follow redirects one at a time: outcome, hops and last page."""
    passed = []
    while True:
        if key in passed:
            return "loop", None, None, None
        passed.append(key)
        found = len(passed) - 1, *key
        if key not in snap:
            return "not_stored", *found
        if not snap[key]["fetch_ok"]:
            return "failed", *found
        lines = [line.removesuffix("\r") for line in snap[key]["html"].split("\n")]
        status = re.match(r"HTTP/\S* (\d+)", lines[0])
        status = int(status[1]) if status else 0
        if status in (301, 302, 303, 307, 308):
            head = lines[: lines.index("")] if "" in lines else lines
            places = [h.split(":", 1)[1].strip() for h in head if h.lower().startswith("location:")]
            place = next((M.clean_url(p) for p in places if p), None)
            if place is not None:
                if place.startswith("/") and not place.startswith("//"):
                    place = key[0] + place
                following = M.host_of(place), M.path_of(place)
                if following != key:
                    key = following
                    continue
        return "error" if status >= 400 else "ok", *found


def moved(place, status=301, name="Location"):
    return f"HTTP/1.1 {status} Moved\r\nServer: x\r\n{name}: {place}\r\n\r\n<p>Location: http://body.com/</p>"


def test_redirects_end_where_a_walk_along_them_ends(spark, scratch):
    pages = {("a.com", f"/{i}"): moved(f"/{i + 1}?x=1") for i in range(21)}
    pages |= {("a.com", "/21"): "HTTP/1.1 200 OK\n\nhello"}
    pages |= {("l.com", f"/{i}"): moved(f"http://L.com/{(i + 1) % 5}", 302, "LOCATION") for i in range(5)}
    pages |= {
        ("s.com", "/"): moved("https://s.com"),
        ("s.com", "/in"): moved(" http://l.com/3#top "),
        ("s.com", "/blank"): "HTTP/1.1 301 x\nLocation:  \r\nlocation: a.com/20\n\n",
        ("s.com", "/none"): "HTTP/1.1 301 x\n\nLocation: http://a.com/",
        ("s.com", "/gone"): moved("//a.com/1"),
        ("s.com", "/bad"): "HTTP/1.1 503 Busy\r\n\r\n",
        ("s.com", "/to-bad"): moved("/bad", 308),
        ("s.com", "/odd"): "no status\n\n",
        ("s.com", "/empty"): "",
        ("f.com", "/"): moved("http://a.com/1"),
        ("f.com", "/to"): moved("http://f.com/"),
    }
    rows = [(*key, html, key != ("f.com", "/")) for key, html in pages.items()]
    snap = {(h, p): {"html": t, "fetch_ok": ok} for h, p, t, ok in rows}
    targets = [*pages, ("new.com", "/")]
    links = [("x.com", f"/{i % 3}", *t) for t in targets for i in range(5)] + [("y.com", "/", *targets[0])]
    found = link_check(spark, spark.createDataFrame(links, LINKS), spark.createDataFrame(rows, SNAPSHOT), scratch)
    found = {(r.host, r.path): (r.linking_pages, r.outcome, r.hops, r.final_host, r.final_path) for r in found.collect()}
    assert found == {t: (3 + (t == targets[0]), *outcome(t, snap)) for t in targets}
    assert found["a.com", "/0"][1:3] == ("ok", 21) and found["l.com", "/2"][1:3] == ("loop", None)
    assert found["s.com", "/"][1:3] == ("ok", 0)


def test_no_redirects_give_no_ends(spark, scratch):
    pages = spark.createDataFrame([("a.com", "/", "", True)], SNAPSHOT)
    assert follow_redirects(spark, page_responses(pages), scratch).count() == 0


def test_link_check_equals_a_plain_model(spark, data_root, fetches):
    snap = M.snapshot(fetches)
    linking = defaultdict(set)
    for key, page in snap.items():
        for _, _, host, path in M.links_of(page["html"]):
            linking[host, path].add(key)
    found = jobs.link_check_job(spark, os.path.join(data_root, "odd")).collect()
    assert {(r.host, r.path): (r.linking_pages, r.outcome, r.hops, r.final_host, r.final_path) for r in found} == {
        key: (len(pages), *outcome(key, snap)) for key, pages in linking.items()
    }
    assert len(found) == len(linking) > 100


def dense_scores(pairs, hosts):
    sites = sorted(set(hosts) | {h for pair in pairs for h in pair})
    place = {h: i for i, h in enumerate(sites)}
    n = len(sites)
    moves = np.zeros((n, n))
    for host, dst in set(pairs):
        moves[place[dst], place[host]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(sites, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_pagerank_equals_a_dense_solution(spark, data_root, fetches):
    snap = M.snapshot(fetches)
    pairs = {(host, d) for (host, _), page in snap.items() for *_, d, _ in M.links_of(page["html"]) if d not in ("", host)}
    expected = dense_scores(pairs, {host for host, _ in snap})
    found = {r.host: r for r in jobs.site_pagerank_job(spark, os.path.join(data_root, "odd")).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[h].pagerank / score - 1) < 1e-4 for h, score in expected.items())
    assert {h for h, r in found.items() if r.stored} == {host for host, _ in snap}
    assert abs(sum(r.pagerank for r in found.values()) - 1) < 1e-9


def test_pagerank_of_rings_chains_and_sites_alone(spark):
    pairs = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "e"), *[(f"s{i}", "a") for i in range(9)]]
    hosts = spark.createDataFrame([("z",), ("a",)], "host string")
    found = site_pagerank(spark, spark.createDataFrame(pairs, "host string, dst_host string"), hosts).collect()
    expected = dense_scores(pairs, {"z"})
    assert {r.host for r in found} == set(expected)
    assert all(abs(r.pagerank / expected[r.host] - 1) < 1e-4 for r in found)
    alone = site_pagerank(spark, spark.createDataFrame([], "host string, dst_host string"), hosts).collect()
    assert sorted((r.host, r.pagerank) for r in alone) == [("a", 0.5), ("z", 0.5)]


def test_link_history_equals_a_plain_model(spark, fetches, data_root):
    pages, carried = defaultdict(dict), defaultdict(set)
    for r in fetches:
        if r["url"] is not None and r["fetch_ok"] is not False:
            url = M.clean_url(r["url"])
            key, fetch = (M.host_of(url), M.path_of(url)), (r["fetched_at"], r["page_id"])
            pages[key][r["page_id"]] = fetch
            for *_, host, path in M.links_of(r["html"]):
                carried[*key, host, path].add(fetch)
    expected = {
        link: (min(on)[0], max(on)[0], len(on), len(pages[link[:2]]), max(on) == max(pages[link[:2]].values()))
        for link, on in carried.items()
    }
    table = spark.read.parquet(os.path.join(data_root, "odd", "page_fetches.parquet"))
    found = link_history(table.repartition(7)).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == expected
    assert any(not r.in_latest for r in found) and any(r.fetches_with_link > 1 for r in found)


def terms_of(html):
    """Terms of a response, read from left to right."""
    lines = html.split("\n")
    blank = next((i for i, line in enumerate(lines) if line in ("", "\r") and i < len(lines) - 1), None)
    text = "" if blank is None else "\n".join(lines[blank + 1 :])
    out, at = [], 0
    while at < len(text):
        if text[at] != "<":
            out.append(text[at])
            at += 1
            continue
        ends = {"<!--": "-->", "<script": "</script>", "<style": "</style>"}
        start = next((s for s in ends if text[at : at + len(s)].lower() == s), "<")
        end = ends.get(start, ">")
        close = re.compile(re.escape(end), re.I).search(text, at + len(start))
        at = close.end() if close else len(text)
        out.append(" ")
    return [t.lower() for t in re.findall(r"[^\W_]+", "".join(out))]


def test_search_index_equals_a_plain_model(spark, fetches, data_root):
    counts = {
        key: Counter(terms_of(page["html"])) for key, page in M.snapshot(fetches).items() if page["fetch_ok"]
    }
    holding = Counter(term for terms in counts.values() for term in terms)
    expected = {(t, *key): (n, holding[t]) for key, terms in counts.items() for t, n in terms.items()}
    found = jobs.search_index_job(spark, os.path.join(data_root, "odd")).collect()
    assert len(found) == len(expected)
    assert {(r.term, r.host, r.path): (r.occurrences, r.pages_with_term) for r in found} == expected
