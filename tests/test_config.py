"""Settings files: token pairs, start URL lists and validation messages."""

from webweave.settings import CrawlSettings
from webweave.sources.seeds import config_seed_sites, parse_crawl_config, parse_tokens


def _parse(text):
    return parse_tokens(text.split())


def test_parse_rules():
    assert _parse("crawlDelay 500 startUrls 1 a.com") == (CrawlSettings(crawl_delay_ms=500), ["a.com"], None)
    assert _parse("depthLimit 4x startUrls 1 a.com")[0].depth_limit == 4
    assert _parse("pagesLimit ten startUrls 1 a.com")[2] == "Invalid integer"
    assert _parse("startUrls 3 a.com b.com")[2] == "Insufficient URLs in config file"
    assert _parse("pagesLimit 4 pagesLimit 12 startUrls 1 a.com")[0].pages_limit == 12
    assert _parse("crawlDelay 5")[2] == "No start URLs provided"
    assert _parse("startUrls 0")[2] == "No start URLs provided"
    assert _parse("maxThreads 0 startUrls 1 a.com")[2] == "Max threads must be positive"
    assert _parse("crawlDelay -1 depthLimit -1 startUrls 1 a.com")[2] == "Crawl delay cannot be negative"
    assert _parse("pagesLimit -2 startUrls 1 a.com")[2] == "Pages limit cannot be less than -1"
    assert _parse("linkedSitesLimit -3 startUrls 1 a.com")[2] == "Linked sites limit cannot be negative"
    # A comment word shifts the pairs: every later key is read as a value.
    assert _parse("# nightly profile crawlDelay 750 startUrls 1 a.com")[2] == "No start URLs provided"
    # A final lone token is ignored.
    assert _parse("startUrls 1 a.com pagesLimit")[0] == CrawlSettings()


def test_parse_files(spark):
    lines = [
        ("good", 1, "startUrls 2 http://A.com/x"),
        ("good", 2, "  a.com:80\r"),
        ("good", 2, "  a.com:80\r"),
        ("good", 3, ""),
        ("good", 4, "depthLimit 2 linkedSitesLimit 3"),
        ("bad", 1, "pagesLimit -5"),
        ("bad", 2, "startUrls 1 b.com"),
    ]
    df = spark.createDataFrame(lines, "profile string, line_no int, line string")
    parsed = {r.profile: r for r in parse_crawl_config(df).collect()}
    assert parsed["good"].valid and parsed["good"].start_urls == ["http://A.com/x", "a.com:80"]
    assert (parsed["good"].depth_limit, parsed["good"].linked_sites_limit, parsed["good"].pages_limit) == (2, 3, 10)
    assert not parsed["bad"].valid and parsed["bad"].error == "Pages limit cannot be less than -1"
    assert parsed["bad"].pages_limit is None
    seeds = sorted((r.profile, r.host, r.seed_pos, r.seed_rank) for r in config_seed_sites(parse_crawl_config(df)).collect())
    assert seeds == [("good", "a.com", 0, 0), ("good", "a.com:80", 1, 1)]
