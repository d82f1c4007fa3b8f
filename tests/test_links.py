"""Link rules on hand-made responses; each case states the expected links."""

import random
import re
import time

import sequential_model as M
from pyspark.sql import functions as F

from webweave.functions.links import _DISALLOWED
from webweave.operators.links import (
    classify_links,
    extract_links,
    filter_domains,
    filter_file_types,
    link_candidates,
    normalize_pages,
    page_edges,
    validate_links,
)

K = "\u212a"  # Kelvin sign: deleted before lower-casing, so it never becomes k
CASES = [
    ('<a href="http://a.com/x">', ["a.com/x", "a.com/x"]),
    ('<A HREF = "HTTPS://A.COM/X?q=1">', ["a.com/x", "a.com/x"]),
    ('<a href="a.com">', ["a.com/"]),
    ('<a href ="a.com">', []),
    ('<a href="/about">', []),
    ('<a href="//a.com/x">', []),
    ('<a href="about.html">', []),
    ('<a href="read.me">', ["read.me/"]),
    ('<a href="#top">', []),
    ('<a href="mailto:bob@a.com">', []),
    ('<a href="http://a.com:8080/x">', []),
    ('<a href="http://a.co.uk/">', []),
    ('<a href="a.edu.pk/x.gif">', ["a.edu.pk/x.gif"]),
    ('<a href="a.com/d.json">', []),
    ('<a href="www.jsite.org/">', []),
    ('<a href="a.com/v?f=x.pdf">', ["a.com/v"]),
    ("see http://a.com/x", []),
    ("Location: https://a.com/n\r\n", ["a.com/n"]),
    ("<a href='http://a.com/x'>Go</a>\n", ["a.com/xgo/a"]),
    ('<a href="a.com/~u/a%20é">', ["a.com/u/a20"]),
    ("http://u@a.com/\n", ["ua.com/"]),
    (f'<a href="a.com/{K}x">', ["a.com/x"]),
    ('https://a.com/ http://b.com/ <a href="c.com">', ["c.com/", "b.com/", "a.com/"]),
    ("http://a.com/r?u=http://b.com/y\n", ["a.com/r", "b.com/y"]),
    ("http://a.com/http://b.com/y\n", ["a.com/http://b.com/y"]),
    ('<a href="a.com///x//y/">', ["a.com/x//y/"]),
]


def _pages(spark, htmls):
    rows = [(i, "p.com", f"/{i}", h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, host string, path string, html string")


def test_link_cases(spark):
    links = extract_links(_pages(spark, [h for h, _ in CASES])).collect()
    by_page = {}
    for r in sorted(links, key=lambda r: (r.page_id, r.marker, r.pos)):
        by_page.setdefault(r.page_id, []).append(r.dst_host + r.dst_path)
    for i, (html, expected) in enumerate(CASES):
        assert by_page.get(i, []) == expected, html


def test_normalize(spark):
    df = _pages(spark, ["A\nB", '<A HREF="X">', "café 50%", None, "a\x00b\tc\rd"])
    got = [r.text for r in normalize_pages(df).orderBy("page_id").collect()]
    assert got == ["a b", 'a href="x"', "caf 50", "", "abcd"]


def _random_text(rng):
    parts = ['href="', 'href = "', "http://", "https://", "a.com", "/x", '"', "#", "?", ",", " ", "b.org", ".css", "\n", "Q", "mailto:"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))


def test_candidates_match_plain_scan(spark):
    rng = random.Random(7)
    texts = [_random_text(rng) for _ in range(300)]
    got = {}
    for r in validate_links(link_candidates(_pages(spark, texts))).collect():
        got.setdefault(r.page_id, []).append((r.marker, r.pos, r.token, r.verdict))
    for i, t in enumerate(texts):
        expected = [(m, p, tok, M.verdict(tok)) for m, p, tok in M.candidates(M.normalize(t))]
        assert sorted(got.get(i, [])) == sorted(expected), t


def test_filters_are_subsets_and_remove_rows(spark):
    cands = link_candidates(_pages(spark, [h for h, _ in CASES]))
    total = cands.count()
    kept_domain = filter_domains(cands)
    kept_type = filter_file_types(cands)
    assert 0 < kept_domain.count() < total
    assert 0 < kept_type.count() < total
    assert kept_domain.subtract(cands).count() == 0
    assert kept_type.subtract(cands).count() == 0


def test_relative_links(spark):
    df = spark.createDataFrame(
        [(1, "a.com", "/", '<a href="/about"> <a href="//b.com/x"> <a href="x.html"> <a href="../x">')],
        "page_id long, host string, path string, html string",
    )
    got = [(r.dst_host, r.dst_path) for r in extract_links(df, follow_relative=True).collect()]
    assert got == [("a.com", "/about")]
    assert extract_links(df).count() == 0


def test_classify_and_page_edges(spark):
    df = spark.createDataFrame(
        [(1, "a.com", "/", '<a href="a.com/x"> <a href="http://a.com/x"> <a href="b.com/y"> <a href="a.com/">')],
        "page_id long, host string, path string, html string",
    )
    links = classify_links(extract_links(df))
    assert sorted((r.dst_host, r.is_internal) for r in links.collect()) == [
        ("a.com", True),
        ("a.com", True),
        ("a.com", True),
        ("a.com", True),
        ("b.com", False),
    ]
    edges = {r.dst_path: (r.marker, r.copies) for r in page_edges(links).collect()}
    assert edges == {"/x": (0, 3), "/": (0, 1)}


def test_every_character_is_kept_or_deleted_by_one_table_lookup(spark):
    assert not re.search(r"\w-\w", _DISALLOWED)  # a range is tested apart for every character
    html = "".join(map(chr, range(1, 0x2200)))
    text = normalize_pages(spark.createDataFrame([(1, "a.com", "/", html)], "page_id long, host string, path string, html string"))
    kept = re.sub(r'[^A-Za-z0-9.,/":#?+_= -]', "", html.replace("\n", " ")).lower()
    assert text.first().text == kept


def test_links_without_an_end_are_read_once(spark):
    # Made up for the test: two megabytes that never end a link.
    html = 'href="a.com" ' + "http://" * 300_000
    start = time.monotonic()
    got = link_candidates(_pages(spark, [html])).collect()
    assert [(r.marker, r.pos, r.token) for r in got] == [(0, 6, "a.com")]
    assert time.monotonic() - start < 30  # minutes, if each start were followed to the end of the page
