"""Frontier operators: page lookups, the page budget and request pacing.

These are the per-level steps of a page walk, usable on their own: look a
list of requested pages up in the snapshot, cut each site's ordered attempts
at the page budget, and give each request its earliest start offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webweave.session import large
from webweave.settings import check_crawl_delay, check_pages_limit


def lookup_pages(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Mark each requested (host, path) visited or failed.

    ``keys`` is the snapshot's key table (host, path, page_id, fetch_ok,
    response_ms).  A request is visited only when its key exists with
    ``fetch_ok`` true, so an absent page is a failure; the response time is
    kept for visits only.  Matching is exact, case included; HTTP status is
    never read, so a stored 404 page is a visit.
    """
    looked = requests.join(
        large(keys).select(
            "host",
            "path",
            F.col("page_id").alias("_page_id"),
            F.coalesce("fetch_ok", F.lit(True)).alias("_ok"),
            F.col("response_ms").alias("_rt"),
        ),
        ["host", "path"],
        "left",
    )
    visited = F.coalesce(F.col("_ok"), F.lit(False))
    return (
        looked.withColumn("page_id", F.col("_page_id"))
        .withColumn("visited", visited)
        .withColumn("response_ms", F.when(visited, F.col("_rt")))
        .drop("_page_id", "_ok", "_rt")
    )


def drop_seen(df: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Remove the rows of ``df`` whose ``keys`` are already in ``seen``.

    This is what breaks cycles in a walk: a page or site counts as seen
    once it is queued, not once it is visited, so ``seen`` holds everything
    queued so far.  It is an anti join; when ``seen`` is stored bucketed by
    ``keys`` only ``df`` is shuffled.
    """
    return df.join(large(seen).select(*keys), keys, "left_anti")


def budget_filter(
    visited: Column, partition: list[str], order: Column, limit: Column, prior_visits: Column | None = None
) -> Column:
    """True for attempts made while fewer than ``limit`` earlier ones succeeded.

    ``prior_visits`` counts successes before the rows in view (earlier levels
    of a walk); a negative ``limit`` keeps everything.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.count_if(visited).over(w), F.lit(0))
    if prior_visits is not None:
        earlier = earlier + prior_visits
    return (limit < 0) | (earlier < limit)


def apply_page_budget(attempts: DataFrame, pages_limit: int = 10) -> DataFrame:
    """Keep each attempt while fewer than ``pages_limit`` earlier attempts of
    its host succeeded.

    ``attempts`` has ``host``, ``seq`` (the host's attempt order, unique per
    host) and ``visited``.  Failures use no budget; everything after the
    ``pages_limit``-th success is dropped; -1 keeps all and 0 keeps none.

    An attempt passes exactly when its ``seq`` is at most that of its host's
    ``pages_limit``-th success (or the host never reaches the limit).  That
    success is found with a per-host top-``pages_limit`` over successes,
    which Spark limits within each map task before the shuffle, so a site
    with a great many attempts is never sorted in one task; the one cutoff
    row per host is joined back.
    """
    check_pages_limit(pages_limit)
    if pages_limit == -1:
        return attempts
    if pages_limit == 0:
        return attempts.where(F.lit(False))
    nth = Window.partitionBy("host").orderBy("seq")
    cutoff = (
        attempts.where(F.col("visited"))
        .select("host", "seq")
        .withColumn("_n", F.row_number().over(nth))
        .where(F.col("_n") == F.lit(pages_limit))
        .select("host", F.col("seq").alias("_last_seq"))
    )
    return (
        attempts.join(large(cutoff), "host", "left")
        .where(F.col("_last_seq").isNull() | (F.col("seq") <= F.col("_last_seq")))
        .drop("_last_seq")
    )


def apply_page_budgets(attempts: DataFrame, limits: list[int]) -> DataFrame:
    """One walk's attempts under each of several page limits, as ``pages_limit``.

    A walk with a smaller budget makes the same requests in the same order and
    stops earlier, so a walk with the largest budget (or none, -1) holds all of
    them.  As in ``apply_page_budget``, a site's cutoffs come from its first
    successes alone.
    """
    for limit in limits:
        check_pages_limit(limit)
    finite = [limit for limit in limits if limit > 0]
    nth = Window.partitionBy("host").orderBy("seq")
    cutoffs = (
        attempts.where(F.col("visited"))
        .select("host", "seq")
        .withColumn("_n", F.row_number().over(nth))
        .where(F.col("_n") <= max(finite, default=0))
        .where(F.col("_n").isin(finite))
        .groupBy("host")
        .agg(F.map_from_entries(F.collect_list(F.struct("_n", "seq"))).alias("_last"))  # one entry per limit
    )
    last = lambda limit: F.coalesce(F.try_element_at("_last", limit), F.col("seq"))
    fitting = F.filter(F.lit([limit for limit in limits if limit]), lambda limit: (limit < 0) | (F.col("seq") <= last(limit)))
    return attempts.join(large(cutoffs), "host", "left").withColumn("pages_limit", F.explode(fitting)).drop("_last")


def pace_requests(attempts: DataFrame, crawl_delay_ms: int = 1000) -> DataFrame:
    """Each walk attempt's earliest start offset on its host.

    Every request but the root adds one ``crawl_delay_ms``, failures
    included.  A walk queues ``/`` once, as its first attempt (``seq`` 0),
    and numbers attempts densely, so the count of non-root requests up to
    and including an attempt is its ``seq``; no window over the host is
    needed, which keeps a very large site from landing in one task.
    """
    check_crawl_delay(crawl_delay_ms)
    return attempts.withColumn("not_before_ms", F.lit(crawl_delay_ms).cast("long") * F.col("seq").cast("long"))
