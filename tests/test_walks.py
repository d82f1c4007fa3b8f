"""Page walk, budget, pacing, site quota and statistics on small webs."""

import random

import sequential_model as M
from pyspark.sql import functions as F

from webweave.operators.admission import admit_sites
from webweave.operators.frontier import apply_page_budget, drop_seen, pace_requests
from webweave.operators.links import extract_links, page_edges
from webweave.operators.report import site_report
from webweave.operators.site_stats import response_time_stats, response_time_stats_legacy
from webweave.plans.crawl import crawl_one, summary_of
from webweave.plans.walk_pages import walk_pages
from webweave.plans.walk_sites import reachable_sites
from webweave.settings import CrawlSettings
from webweave.sources.seeds import seed_sites
from webweave.sources.snapshot import load_snapshot, snapshot_keys

FETCH_SCHEMA = "page_id long, url string, html string, fetch_ok boolean, response_ms double"

# A six-page web: each page is given as its links, written as anchors.
MINI = [
    ("a.com/", 10.0, ["a.com/x", "a.com/gone", "a.com/y", "b.org"]),
    ("a.com/x", 30.0, ["a.com/", "a.com/z", "c.net", "b.org"]),
    ("a.com/y", 20.0, ["d.edu"]),
    ("a.com/z", 40.0, []),
    ("b.org/", 5.0, ["a.com", "d.edu", "e.me"]),
    ("d.edu/", None, None),
]


def mini_fetches(spark):
    rows = []
    for i, (url, rt, links) in enumerate(MINI):
        html = "" if links is None else " ".join(f'<a href="{x}">x</a>' for x in links)
        rows.append((i + 1, url, html, True, rt))
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def mini_walk(spark, limit):
    snap = load_snapshot(mini_fetches(spark))
    return walk_pages(spark, snapshot_keys(snap), page_edges(extract_links(snap)), limit)


def test_page_budget_and_pacing(spark):
    expected = {
        0: [],
        1: [("/", 0)],
        2: [("/", 0), ("/x", 500)],
        3: [("/", 0), ("/x", 500), ("/gone", 1000), ("/y", 1500)],
        -1: [("/", 0), ("/x", 500), ("/gone", 1000), ("/y", 1500), ("/z", 2000)],
    }
    for limit, want in expected.items():
        got = pace_requests(mini_walk(spark, limit).where(F.col("host") == "a.com"), 500)
        assert [(r.path, r.not_before_ms) for r in got.orderBy("seq").collect()] == want, limit


def test_apply_page_budget(spark):
    rows = [("h", i, f"/{i}", v) for i, v in enumerate([True, False, True, True, False, True])]
    attempts = spark.createDataFrame(rows, "host string, seq int, path string, visited boolean")
    assert [r.seq for r in apply_page_budget(attempts, 2).orderBy("seq").collect()] == [0, 1, 2]
    assert apply_page_budget(attempts, 0).count() == 0
    assert apply_page_budget(attempts, -1).count() == 6


def test_mini_crawl(spark):
    snap = load_snapshot(mini_fetches(spark))
    seeds = seed_sites(spark.createDataFrame([(0, "http://a.com/ignored")], "seed_pos long, url string"))
    result = crawl_one(spark, snap, seeds, CrawlSettings(pages_limit=3, linked_sites_limit=2, depth_limit=2))
    got = {
        r.host: (r.depth, r.pages_visited, r.pages_failed, r.linked_site_count, r.min_response_ms, r.max_response_ms, r.avg_response_ms)
        for r in summary_of(result).collect()
    }
    assert got == {
        "a.com": (0, 3, 1, 3, 10.0, 30.0, 20.0),
        "b.org": (1, 1, 0, 3, 5.0, 5.0, 5.0),
        "c.net": (1, 0, 1, 0, None, None, None),
        "d.edu": (2, 1, 0, 0, None, None, None),
        "e.me": (2, 0, 1, 0, None, None, None),
    }
    report = {r.host: r.report for r in site_report(summary_of(result)).collect()}["a.com"]
    assert report == (
        "Website: a.com\nDepth (distance from the starting pages): 0\nNumber of Pages Discovered: 3\n"
        "Number of Pages Failed to Discover: 1\nNumber of Linked Sites: 3\nMin. Response Time: 10.000ms\n"
        "Max. Response Time: 30.000ms\nAverage Response Time: 20.000ms\nList of visited pages:\n"
        "Response Time\tURL\n10.000ms\ta.com/\n30.000ms\ta.com/x\n20.000ms\ta.com/y\n"
    )


def test_quota_takes_sites_left_by_earlier_parents(spark):
    edges = [("a", 0, "x", 0), ("a", 0, "y", 1), ("a", 0, "z", 2), ("b", 1, "x", 0), ("b", 1, "z", 1), ("b", 1, "w", 2)]
    df = spark.createDataFrame(
        [(0, p, o, d, r, 1) for p, o, d, r in edges],
        "run long, parent_host string, parent_order long, dst_host string, link_rank int, quota int",
    )
    got = sorted((r.parent_host, r.host) for r in admit_sites(df).collect())
    assert got == [("a", "x"), ("b", "z")]


def test_admission_matches_queue_on_random_graphs(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for run in range(40):
        parents = rng.randint(1, 6)
        quota = rng.randint(0, 3)
        targets = [f"t{i}" for i in range(rng.randint(1, 8))]
        lists = [rng.sample(targets, rng.randint(0, len(targets))) for _ in range(parents)]
        seen = set()
        for p, lst in enumerate(lists):
            took = 0
            for rank, t in enumerate(lst):
                rows.append((run, f"p{p}", p, t, rank, quota))
                if took < quota and t not in seen:
                    seen.add(t)
                    expected.append((run, f"p{p}", t, took))
                    took += 1
    df = spark.createDataFrame(rows, "run long, parent_host string, parent_order long, dst_host string, link_rank int, quota int")
    got = sorted((r.run, r.parent_host, r.host, r.admit_rank) for r in admit_sites(df).collect())
    assert got == sorted(expected)


def test_response_time_rules(spark):
    cases = {
        "a": [10.0, 30.0, 20.0],
        "b": [10.0, None, 30.0],
        "c": [10.0, None],
        "d": [None],
    }
    rows = [(h, i, f"/{i}", True, v) for h, vals in cases.items() for i, v in enumerate(vals)]
    rows.append(("e", 0, "/", False, None))
    attempts = spark.createDataFrame(rows, "host string, seq int, path string, visited boolean, response_ms double")
    plain = {r.host: (r.min_response_ms, r.max_response_ms, r.avg_response_ms) for r in response_time_stats(attempts).collect()}
    legacy = {r.host: (r.min_response_ms, r.max_response_ms, r.avg_response_ms) for r in response_time_stats_legacy(attempts).collect()}
    assert plain == {
        "a": (10.0, 30.0, 20.0),
        "b": (10.0, 30.0, 20.0),
        "c": (10.0, 10.0, 10.0),
        "d": (None, None, None),
        "e": (None, None, None),
    }
    assert legacy["a"] == (10.0, 30.0, 20.0)
    assert legacy["b"][:2] == (30.0, 30.0) and abs(legacy["b"][2] - 13.0) < 1e-9
    assert legacy["c"] == (-1.0, 10.0, 4.5)
    assert legacy["d"] == (-1.0, -1.0, -1.0)
    assert legacy["e"] == (-1.0, -1.0, -1.0)


def _random_web(rng, hosts=6, pages=8):
    rows = []
    names = [f"h{i}.com" for i in range(hosts)]
    pid = 0
    for h in names:
        for p in range(pages):
            if rng.random() < 0.2:
                continue
            links = []
            for _ in range(rng.randint(0, 5)):
                if rng.random() < 0.7:
                    links.append(f"{h}/p{rng.randint(0, pages + 2)}")
                else:
                    links.append(f"{rng.choice(names + ['ghost.org'])}/p{rng.randint(0, 2)}")
            html = " ".join(f'<a href="{x}">' for x in links)
            path = "/" if p == 0 else f"/p{p}"
            pid += 1
            rows.append((pid, h + path, html, rng.random() > 0.15, float(rng.randint(1, 80))))
    return rows


def test_crawl_matches_queue_model_on_random_webs(spark):
    rng = random.Random(11)
    for trial in range(3):
        rows = _random_web(rng)
        settings = CrawlSettings(pages_limit=rng.choice([-1, 0, 2, 4]), depth_limit=rng.randint(0, 3), linked_sites_limit=rng.randint(0, 3))
        fetches = spark.createDataFrame(rows, FETCH_SCHEMA)
        seed_rows = [(0, "http://h0.com"), (5, "H1.COM/x"), (9, "h0.com")]
        seeds = seed_sites(spark.createDataFrame(seed_rows, "seed_pos long, url string"))
        result = crawl_one(spark, load_snapshot(fetches), seeds, settings)
        model = M.crawl(
            [dict(page_id=r[0], url=r[1], html=r[2], fetch_ok=r[3], response_ms=r[4]) for r in rows],
            seed_rows,
            settings.pages_limit,
            settings.depth_limit,
            settings.linked_sites_limit,
        )
        got = {
            r.host: (r.depth, r.visit_order, r.pages_visited, r.pages_failed, list(r.linked_sites), [v.url for v in r.visited_pages])
            for r in result.summary.collect()
        }
        want = {
            h: (e["depth"], e["visit_order"], e["pages_visited"], e["pages_failed"], e["linked_sites"], [u for u, _ in e["visited_pages"]])
            for h, e in model.items()
        }
        assert got == want, (trial, settings)


def test_reachable_sites_take_the_nearest_seed(spark, scratch):
    seeds = spark.createDataFrame([("a.com", 0), ("b.com", 1)], "host string, seed_rank int")
    edges = spark.createDataFrame(
        [("a.com", "c.com"), ("c.com", "d.com"), ("b.com", "d.com"), ("d.com", "a.com"), ("c.com", "e.com"),
         ("d.com", "e.com"), ("f.com", "g.com")],
        "host string, dst_host string",
    )
    got = sorted(tuple(r) for r in reachable_sites(spark, seeds, edges, scratch).collect())
    assert got == [
        ("a.com", 0, "a.com", 0),
        ("b.com", 0, "b.com", 0),
        ("c.com", 1, "a.com", 1),
        ("d.com", 1, "b.com", 1),
        ("e.com", 2, "a.com", 2),
    ]


def test_drop_seen_keeps_only_unqueued_keys(spark):
    df = spark.createDataFrame([("a.com", "/x", 1), ("a.com", "/y", 2), ("b.com", "/x", 3)], "host string, path string, n int")
    seen = spark.createDataFrame([("a.com", "/x", True), ("a.com", "/x", False), ("c.com", "/y", True)], "host string, path string, v boolean")
    assert sorted(r.n for r in drop_seen(df, seen, ["host", "path"]).collect()) == [2, 3]


def test_apply_page_budget_matches_a_running_count(spark):
    rng = random.Random(7)
    rows = []
    for h in range(40):
        for seq in range(rng.randint(0, 30)):
            rows.append((f"h{h}.com", seq, f"/{seq}", rng.random() < 0.6))
    attempts = spark.createDataFrame(rows, "host string, seq int, path string, visited boolean")
    for limit in (1, 3, 10):
        want, visits = [], {}
        for host, seq, _, ok in rows:
            if visits.get(host, 0) < limit:
                want.append((host, seq))
            visits[host] = visits.get(host, 0) + ok
        got = sorted((r.host, r.seq) for r in apply_page_budget(attempts, limit).collect())
        assert got == sorted(want), limit
