"""From stored fetches to a keyed page snapshot.

A page's key is the host and path of its cleaned URL (trimmed, lower-cased,
cut at ``?`` or ``#``).  The snapshot keeps one row per key, taken from the
fetch with the lowest ``page_id``; it is the table every walk looks pages up
in, replacing the crawler's live HTTP requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webweave.functions.urls import clean_url, url_host, url_path
from webweave.session import large


def split_urls(fetches: DataFrame, url_col: str = "url") -> DataFrame:
    """Split each non-null URL, exactly as stored, into host and path."""
    u = F.col(url_col)
    return fetches.where(u.isNotNull()).select(
        "page_id", u.alias("url"), url_host(u).alias("host"), url_path(u).alias("path")
    )


def with_page_key(fetches: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` from the cleaned URL; drop null-URL rows."""
    cleaned = clean_url(F.col("url"))
    return (
        fetches.where(F.col("url").isNotNull())
        .withColumn("_clean", cleaned)
        .withColumn("host", url_host(F.col("_clean")))
        .withColumn("path", url_path(F.col("_clean")))
        .drop("_clean")
    )


def url_keys(fetches: DataFrame) -> DataFrame:
    """Each stored fetch with its page key; repeated rows stay."""
    return with_page_key(fetches).select(
        "page_id",
        "host",
        "path",
        F.coalesce("fetch_ok", F.lit(True)).alias("fetch_ok"),
        "response_ms",
    )


def null_url_rejects(fetches: DataFrame) -> DataFrame:
    """Fetch rows that cannot enter the snapshot, with the reason."""
    return fetches.where(F.col("url").isNull()).select(
        "page_id", F.lit("null_url").alias("reason"), "fetched_at", "stored_at"
    )


def load_snapshot(fetches: DataFrame, latest: bool = False) -> DataFrame:
    """One row per page key, from the fetch with the lowest ``page_id``.

    Redelivered copies share a ``page_id`` and count once; later or more
    successful fetches never replace the first.  With ``latest``, each key's
    row comes from its latest fetch instead (ties: the highest ``page_id``),
    even if that one failed.  ``html`` null reads as the
    empty string and ``fetch_ok`` null as true.

    Plan: the winners are chosen on keys and ids alone, partly in each task, so
    a page fetched very often costs little.  Page texts meet the winners in one
    join, and copies of the winner fall away where that join left them, in
    the order it left them in: texts are shuffled once and sorted once.
    """
    keyed = with_page_key(fetches)
    newest = F.max(F.struct("fetched_at", "page_id"))["page_id"]
    winners = keyed.groupBy("host", "path").agg(
        (newest if latest else F.min("page_id")).alias("page_id"), F.count_distinct("page_id").alias("fetch_count")
    )
    row = F.min(F.struct("url", "html", "fetch_ok", "response_ms")).alias("w")
    count = F.max("fetch_count").alias("fetch_count")  # one value per key
    return (
        keyed.join(large(winners), ["host", "path", "page_id"])
        .groupBy("host", "path", "page_id")
        .agg(row, count)
        .select(
            "host",
            "path",
            "page_id",
            F.col("w.url").alias("url"),
            F.coalesce(F.col("w.html"), F.lit("")).alias("html"),
            F.coalesce(F.col("w.fetch_ok"), F.lit(True)).alias("fetch_ok"),
            F.col("w.response_ms").alias("response_ms"),
            "fetch_count",
        )
    )


def snapshot_keys(snapshot: DataFrame) -> DataFrame:
    """The snapshot without its bodies: what lookups and walks need."""
    return snapshot.select("host", "path", "page_id", "fetch_ok", "response_ms")


def fetch_quarantine(fetches: DataFrame) -> DataFrame:
    """Fetch rows that cannot enter the snapshot or arrived more than once.

    One row per (page_id, reason): ``null_url`` when a row of the page_id
    has no URL, ``redelivered`` when the page_id occurs in several rows.
    """
    per_id = fetches.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("url").isNull()).alias("null_rows"),
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("null_rows") > 0, F.lit("null_url")),
            F.when(F.col("rows") > 1, F.lit("redelivered")),
        ),
        lambda r: r.isNotNull(),
    )
    return per_id.select("page_id", F.explode(reasons).alias("reason"), "rows")


def snapshot_key_conflicts(fetches: DataFrame) -> DataFrame:
    """Page keys stored under two or more page_ids, and how the copies differ."""
    keyed = (
        with_page_key(fetches)
        .select(
            "page_id",
            "host",
            "path",
            "fetch_ok",
            "url",
            F.sha2(F.coalesce("html", F.lit("")), 256).alias("html_hash"),
        )
        .dropDuplicates(["page_id"])
    )
    return (
        keyed.groupBy("host", "path")
        .agg(
            F.count(F.lit(1)).alias("fetch_count"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
            F.count_if(F.coalesce("fetch_ok", F.lit(True))).alias("ok_count"),
            F.count_if(~F.coalesce("fetch_ok", F.lit(True))).alias("failed_count"),
            F.count_distinct("html_hash").alias("distinct_html"),
            F.count_distinct("url").alias("spellings"),
        )
        .where(F.col("fetch_count") >= 2)
    )


def host_fetch_stats(fetches: DataFrame) -> DataFrame:
    """Per host: all fetches, failures, distinct pages and response times."""
    keyed = (
        with_page_key(fetches)
        .select("page_id", "host", "path", "fetch_ok", "response_ms", "fetched_at")
        .dropDuplicates(["page_id"])
    )
    ok = F.coalesce("fetch_ok", F.lit(True))
    timed = F.when(ok, F.col("response_ms"))
    return keyed.groupBy("host").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok).alias("ok_fetches"),
        F.count_if(~ok).alias("failed_fetches"),
        F.count_distinct("path").alias("distinct_pages"),
        F.min(timed).alias("min_response_ms"),
        F.max(timed).alias("max_response_ms"),
        F.avg(timed).alias("avg_response_ms"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
