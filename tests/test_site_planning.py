"""Site audit, recrawl plan, seed choice, link texts and outages against plain models."""

import os
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import sequential_model as M

from webweave import jobs
from webweave.operators.history import recrawl_plan
from webweave.operators.link_texts import link_texts
from webweave.plans.site_audit import site_audit
from webweave.plans.site_groups import site_groups
from webweave.streaming import streams


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def fetches(folder):
    """Every stored fetch once, with its page key."""
    rows = {r["page_id"]: r for r in pq.read_table(os.path.join(folder, "page_fetches.parquet")).to_pylist() if r["url"] is not None}
    for r in rows.values():
        url = M.clean_url(r["url"])
        r["key"] = M.host_of(url), M.path_of(url)
        r["ok"] = r["fetch_ok"] is not False
    return sorted(rows.values(), key=lambda r: (r["fetched_at"], r["page_id"]))


def body_of(html):
    found = re.search(r"(?:\A|\n)\r?\n", html or "")
    return html[found.end() :] if found else ""


def test_recrawl_plan_equals_counting_changes_in_order(spark, folder, fetches):
    pages = defaultdict(list)
    for r in fetches:
        if r["ok"]:
            pages[r["key"]].append(r)
    day = 86400.0
    stats = {}
    for key, rows in pages.items():
        bodies = [body_of(r["html"]) for r in rows]
        changes = sum(a != b for a, b in zip(bodies, bodies[1:]))
        stats[key] = len(rows), changes, rows[-1]["fetched_at"], (rows[-1]["fetched_at"] - rows[0]["fetched_at"]).total_seconds() / day
    hosts = defaultdict(lambda: [0, 0.0])
    for (host, _), (_, changes, _, days) in stats.items():
        hosts[host][0] += changes
        hosts[host][1] += days
    latest = max(s[2] for s in stats.values())
    got = jobs.recrawl_plan_job(spark, folder).collect()
    assert {(r.host, r.path): (r.fetches, r.changes) for r in got} == {k: s[:2] for k, s in stats.items()}
    assert len(got) == len(stats)
    for r in got:
        _, changes, last, days = stats[r.host, r.path]
        if not days:
            changes, days = hosts[r.host]
        rate = changes / days if days else None
        assert r.changes_per_day == (None if rate is None else pytest.approx(rate))
        missed = (latest - last).total_seconds() / day
        assert r.expected_changes == (None if rate is None else pytest.approx(rate * missed))
    expected = [-1.0 if r.expected_changes is None else r.expected_changes for r in got]
    assert expected == sorted(expected, reverse=True)


def test_headers_and_redeliveries_are_no_changes(spark):
    at = "timestamp'2024-01-0{} 00:00:00'"
    rows = [(1, 1, "A: 1\\n\\nx"), (1, 1, "A: 1\\n\\nx"), (2, 2, "A: 2\\r\\n\\r\\nx"), (3, 3, "A: 2\\n\\ny"), (4, 5, "no body")]
    values = ", ".join(f"({i}L, 'http://a.com/', '{html}', true, {at.format(d)})" for i, d, html in rows)
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t(page_id, url, html, fetch_ok, fetched_at)")
    row = recrawl_plan(df).first()
    assert (row.fetches, row.changes, row.changes_per_day, row.expected_changes) == (4, 2, 0.5, 0.0)
    assert recrawl_plan(df.limit(0)).collect() == []


def test_site_audit_lists_each_problem(spark, scratch):
    # Pages made up for this test.
    pages = {
        "/": "HTTP/1.1 200 OK\n\n<TITLE lang=en> Home \r\n page</Title><title>x</title>",
        "/a": "<title>Home page</title>",
        "/b": "<title>home page</title>",
        "/open": "<title>" * 3000,
        "/blank": "<title> \t</title>",
        "/gone": "HTTP/1.1 404 Not Found\n\n<title>Home page</title>",
        "/moved": "HTTP/1.1 301 Moved\nLocation: /a\n\n",
        "/down": "<title>Home page</title>",
    }
    snapshot = spark.createDataFrame(
        [("a.com", p, h, p != "/down") for p, h in pages.items()], "host string, path string, html string, fetch_ok boolean"
    )
    links = spark.createDataFrame(
        [("a.com", "/", "a.com", "/gone")] * 2 + [("a.com", "/", "a.com", "/a"), ("a.com", "/down", "a.com", "/gone")],
        "host string, path string, dst_host string, dst_path string",
    )
    checked = spark.createDataFrame([("a.com", "/gone", "error"), ("a.com", "/a", "ok")], "host string, path string, outcome string")
    cut_off = spark.createDataFrame([("a.com", "/down")], "host string, path string")
    got = site_audit(spark, snapshot, links, checked, cut_off, scratch).collect()
    assert sorted((r.path, r.problem, r.detail) for r in got) == [
        ("/", "broken_link", "a.com/gone"),
        ("/", "shared_title", "Home page"),
        ("/a", "shared_title", "Home page"),
        ("/blank", "no_title", ""),
        ("/down", "failed", ""),
        ("/down", "unreachable", ""),
        ("/gone", "error", "404"),
        ("/open", "no_title", ""),
    ]


def test_site_audit_of_stored_pages(spark, folder):
    got = jobs.site_audit_job(spark, folder).collect()
    keys = [(r.host, r.path, r.problem, r.detail) for r in got]
    assert len(set(keys)) == len(keys)
    failed = {(r.host, r.path) for r in jobs.snapshot_table(spark, folder).where("not fetch_ok").collect()}
    assert {k[:2] for k in keys if k[2] == "failed"} == failed
    assert not [k for k in keys if k[:2] in failed and k[2] not in ("failed", "unreachable")]


def reached(start, following):
    seen, waiting = {start}, [start]
    while waiting:
        for other in following[waiting.pop()]:
            if other not in seen:
                seen.add(other)
                waiting.append(other)
    return seen


def groups_of(hosts, edges):
    following = defaultdict(set)
    for a, b in edges:
        if a in hosts and b in hosts:
            following[a].add(b)
    reach = {h: reached(h, following) for h in hosts}
    group = {h: frozenset(o for o in reach[h] if h in reach[o]) for h in hosts}
    entered = {group[b] for a in hosts for b in following[a] if group[a] != group[b]}
    return {(h, min(g), len(g), h == min(g) and g not in entered) for h, g in group.items()}


def test_seeds_on_made_up_graphs(spark, scratch):
    draw = random.Random(5)
    hosts = {f"s{i:02}.com" for i in range(60)}
    names = sorted(hosts)
    edges = {(draw.choice(names[:30]), draw.choice(names[:30])) for _ in range(40)}
    edges |= set(zip(names[30:50], names[31:51])) | {(names[50], names[45]), (names[3], "other.com")}
    got = site_groups(
        spark,
        spark.createDataFrame([(h,) for h in [*names, ""]], "host string"),
        spark.createDataFrame(sorted(edges), "host string, dst_host string"),
        scratch,
    )
    assert {tuple(r) for r in got.collect()} == groups_of(hosts, edges)


def test_seeds_of_stored_sites(spark, folder):
    hosts = {r.host for r in jobs.snapshot_table(spark, folder).collect() if r.host}
    edges = {(r.host, r.dst_host) for r in jobs.linked_sites_job(spark, folder).collect()}
    got = jobs.fewest_seeds_job(spark, folder).collect()
    assert len(got) == len(hosts)
    assert {tuple(r) for r in got} == groups_of(hosts, edges)


def test_link_texts(spark):
    # A page made up for this test.
    page = """HTTP/1.1 200 OK

    <a href="http://b.com/x">Our <b>B</b>\n friend</a> outside <a class=k
    HREF = "https://b.com/x?y=1">our b FRIEND<a href="http://c.com">See<!-- <a href="http://d.com">D</a> -->C</A >still</A>
    <a href="/local">local</a><a href="http://b.com/y"> <img src=i></a><abbr href="http://b.com">no</abbr>
    <a title="1 < 2" href="http://b.com/z">cafÉ<script>if (a<b) "</a>"</script></a><a href="http://e.com">cut"""
    snapshot = spark.createDataFrame(
        [("a.com", "/", page, True), ("a.com", "/2", page, True), ("z.com", "/", page, None), ("f.com", "/", page, False)],
        "host string, path string, html string, fetch_ok boolean",
    )
    got = {tuple(r) for r in link_texts(snapshot).collect()}
    assert got == {
        ("b.com", "/x", "our b friend", 3, 2),
        ("c.com", "/", "see c still", 3, 2),
        ("b.com", "/z", "café", 3, 2),
        ("e.com", "/", "cut", 3, 2),
    }


def outages_of(fetches):
    hosts = defaultdict(list)
    for r in fetches:
        hosts[r["key"][0]].append(r)
    found = set()
    for host, rows in hosts.items():
        run = []
        for r in [*rows, None]:
            if r and not r["ok"]:
                run.append(r)
            elif run:
                back = r and r["fetched_at"].replace(tzinfo=None)
                times = [run[i]["fetched_at"].replace(tzinfo=None) for i in (0, -1)]
                found.add((host, run[0]["page_id"], *times, len(run), back))
                run = []
    return found


def test_outages_after_each_batch_and_a_restart(spark, folder, fetches, scratch):
    table = pq.read_table(os.path.join(folder, "page_fetches.parquet"))
    arriving, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    os.mkdir(arriving)
    known = set()
    for i in range(3):
        # Every third row, so that later batches fall between earlier fetches.
        part = table.take(list(range(i, table.num_rows, 3)))
        pq.write_table(part, os.path.join(arriving, f"page_fetches_{i}.parquet"))
        known |= set(part["page_id"].to_pylist())
        got = streams.stream_host_outages(spark, arriving, work).collect()
        want = outages_of([r for r in fetches if r["page_id"] in known])
        assert len(got) == len(want)
        assert {tuple(r) for r in got} == want
