"""What repeated fetches tell: links that came and went, changes and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webweave.functions.responses import body
from webweave.operators.links import link_candidates, links_from_candidates
from webweave.session import global_ordinal
from webweave.sources.snapshot import with_page_key

DAY = 86_400_000_000  # microseconds


def link_history(fetches: DataFrame) -> DataFrame:
    """When each link of a page was first and last seen, and whether it still is.

    Failed fetches and rows without a URL are left out; ``fetch_ok`` null counts
    as answered and ``html`` null as empty.  A redelivered fetch counts once, as
    does a link repeated within one fetch.

    Page texts are never shuffled: links are cut out where a fetch is read, and
    copies fall away among the links.  The latest fetch carrying a link is
    compared with the page's latest one, so no page's fetches meet in one task.
    """
    kept = with_page_key(fetches).where(F.coalesce("fetch_ok", F.lit(True)))
    texts = kept.select("page_id", "host", "path", "fetched_at", F.coalesce("html", F.lit("")).alias("html"))
    # The time travels with the page_id through the scan, which keeps its page columns.
    when = F.struct("fetched_at", "page_id").alias("page_id")
    links = links_from_candidates(link_candidates(texts.select("host", "path", "html", when)))
    latest = (
        kept.select("host", "path", "page_id", "fetched_at")
        .distinct()
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("page_fetch_count"), F.max(F.struct("fetched_at", "page_id")).alias("latest"))
    )
    seen = (
        links.select("host", "path", "dst_host", "dst_path", F.col("page_id").alias("fetch"))
        .distinct()
        .groupBy("host", "path", "dst_host", "dst_path")
        .agg(F.min("fetch").alias("first"), F.max("fetch").alias("last"), F.count(F.lit(1)).alias("fetches_with_link"))
    )
    return seen.join(latest, ["host", "path"]).select(
        "host",
        "path",
        "dst_host",
        "dst_path",
        F.col("first.fetched_at").alias("first_seen_at"),
        F.col("last.fetched_at").alias("last_seen_at"),
        "fetches_with_link",
        "page_fetch_count",
        (F.col("last") == F.col("latest")).alias("in_latest"),
    )


def recrawl_plan(fetches: DataFrame) -> DataFrame:
    """How often each page changes, and how many changes the store has missed.

    Failed fetches and rows without a URL are left out; a redelivered fetch counts
    once.  A fetch is a change when its body differs from that of the page's fetch
    before; headers never matter.  ``changes_per_day`` is the page's own rate, or
    its host's where all fetches of the page fall on one moment, or null where
    that holds for the whole host.  ``expected_changes`` is that rate times the
    days from the page's last fetch to the latest of all.

    Only digests of the bodies are shuffled.  Fetches are numbered in order over
    all pages and each meets the one before it by number, so that a page fetched
    very often is spread like any other.
    """
    kept = with_page_key(fetches).where(F.coalesce("fetch_ok", F.lit(True)))
    text = F.coalesce("html", F.lit(""))
    digests = kept.select("host", "path", "page_id", "fetched_at", F.sha2(body(text), 256).alias("body"))
    order = [F.col(c) for c in ("host", "path", "fetched_at", "page_id")]
    seen = global_ordinal(digests.dropDuplicates(["page_id"]), order, "place")
    before = seen.select(
        (F.col("place") + 1).alias("place"),
        F.struct("host", "path").alias("page_before"),
        F.col("body").alias("body_before"),
    )
    changed = (F.col("page_before") == F.struct("host", "path")) & (F.col("body_before") != F.col("body"))
    pages = (
        seen.join(before, "place", "left")
        .groupBy("host", "path")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(changed).alias("changes"),
            F.max("fetched_at").alias("last_fetched_at"),
            (F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))).alias("span"),
        )
    )
    hosts = pages.groupBy("host").agg(F.sum("changes").alias("host_changes"), F.sum("span").alias("host_span"))
    latest = seen.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    rate = F.when(F.col("span") > 0, F.col("changes") * F.lit(DAY) / F.col("span")).when(
        F.col("host_span") > 0, F.col("host_changes") * F.lit(DAY) / F.col("host_span")
    )
    missed_days = (F.lit(latest).cast("long") - F.unix_micros("last_fetched_at")) / F.lit(DAY)
    return (
        pages.join(hosts, "host")
        .withColumn("changes_per_day", rate)
        .withColumn("expected_changes", F.col("changes_per_day") * missed_days)
        .drop("span", "host_changes", "host_span")
    )


def host_outages(fetches: DataFrame) -> DataFrame:
    """Each host's outages: its longest unbroken runs of failed fetches.

    ``fetches`` has one row per ``page_id``, with ``host``, ``fetched_at`` and
    ``fetch_ok``.  ``recovered_at`` is the time of the host's next fetch, null if
    there is none.

    All fetches are numbered in order, and the failed ones again among themselves:
    within a run both numbers grow in step, so their difference names the run.
    No host's fetches meet in one task.
    """
    order = [F.col(c) for c in ("host", "fetched_at", "page_id")]
    placed = global_ordinal(fetches.select("host", "page_id", "fetched_at", "fetch_ok"), order, "place")
    failed = global_ordinal(placed.where("not fetch_ok"), [F.col("place")], "nth")
    runs = failed.groupBy("host", (F.col("place") - F.col("nth")).alias("run")).agg(
        F.min(F.struct("place", "page_id", "fetched_at")).alias("first"),
        F.max("fetched_at").alias("last_failed_at"),
        F.count(F.lit(1)).alias("failed_fetches"),
    )
    following = placed.select("host", "place", F.col("fetched_at").alias("recovered_at"))
    return (
        runs.withColumn("place", F.col("first.place") + F.col("failed_fetches"))
        .join(following, ["host", "place"], "left")
        .select(
            "host",
            F.col("first.page_id").alias("first_page_id"),
            F.col("first.fetched_at").alias("started_at"),
            "last_failed_at",
            "failed_fetches",
            "recovered_at",
        )
    )
