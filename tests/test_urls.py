import pytest
from pyspark.sql import functions as F

from webweave.functions.urls import clean_url, seed_host, url_host, url_path

SPLIT_CASES = [
    ("http://a.com", "a.com", "/"),
    ("https://a.com/x/y", "a.com", "/x/y"),
    ("a.com///", "a.com", "/"),
    ("http://a.com//x//y", "a.com", "/x//y"),
    ("/about", "", "/about"),
    ("//a.com/x", "", "/a.com/x"),
    ("HTTP://A.com/x", "HTTP:", "/A.com/x"),
    ("ftp://a.com/x", "ftp:", "/a.com/x"),
    ("http://a.com?q=1", "a.com?q=1", "/"),
    ("http://a.com:81/x?q#f", "a.com:81", "/x?q#f"),
    ("http://", "", "/"),
    ("", "", "/"),
    ("http:/x", "http:", "/x"),
]


def test_split_rules(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in SPLIT_CASES], "u string")
    got = [(r.u, r.h, r.p) for r in df.select("u", url_host(F.col("u")).alias("h"), url_path(F.col("u")).alias("p")).collect()]
    assert sorted(got) == sorted(SPLIT_CASES)


@pytest.mark.parametrize(
    "url,host,path",
    [
        ("HTTP://WWW.A.com/X?u=1", "www.a.com", "/x"),
        (" http://www.a.com/x#t ", "www.a.com", "/x"),
        ("https://a.com", "a.com", "/"),
        ("\thttp://a.com/a?b#c\t", "a.com", "/a"),
    ],
)
def test_page_key(spark, url, host, path):
    row = (
        spark.createDataFrame([(url,)], "u string")
        .select(clean_url(F.col("u")).alias("c"))
        .select(url_host(F.col("c")).alias("h"), url_path(F.col("c")).alias("p"))
        .first()
    )
    assert (row.h, row.p) == (host, path)


def test_seed_host(spark):
    rows = [("HTTP://A.COM",), ("a.com/x?y",), ("a.com:80",), ("  https://B.org/ ",)]
    got = [r.h for r in spark.createDataFrame(rows, "u string").select(seed_host(F.col("u")).alias("h")).collect()]
    assert got == ["a.com", "a.com", "a.com:80", "b.org"]
