"""Per-site statistics over walk attempts, and the site summary.

Attempts carry (host, seq, path, visited, response_ms) and optionally a
``run`` key; every function groups by the site key once.  Counts and times
are partially aggregated before the shuffle.  The visited-page list is the
one unbounded aggregate: it holds at most ``pages_limit`` entries, or every
visit when the limit is -1, and the flat attempts table stays available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave.session import large

VISITED_PAGES = T.ArrayType(
    T.StructType([T.StructField("url", T.StringType()), T.StructField("response_ms", T.DoubleType())])
)

SUMMARY = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("pages_visited", T.LongType()),
        T.StructField("pages_failed", T.LongType()),
        T.StructField("linked_site_count", T.LongType()),
        T.StructField("has_linked_sites", T.IntegerType()),
        T.StructField("min_response_ms", T.DoubleType()),
        T.StructField("max_response_ms", T.DoubleType()),
        T.StructField("avg_response_ms", T.DoubleType()),
        T.StructField("linked_sites", T.ArrayType(T.StringType())),
        T.StructField("visited_pages", VISITED_PAGES),
    ]
)


def _keys(df: DataFrame) -> list[str]:
    return ["run", "host"] if "run" in df.columns else ["host"]


def page_counts(attempts: DataFrame) -> DataFrame:
    """Visited and failed attempts per site."""
    return attempts.groupBy(*_keys(attempts)).agg(
        F.count_if("visited").alias("pages_visited"),
        F.count_if(~F.col("visited")).alias("pages_failed"),
    )


def _time_aggs() -> list[Column]:
    timed = F.when(F.col("visited"), F.col("response_ms"))
    return [
        F.min(timed).alias("min_response_ms"),
        F.max(timed).alias("max_response_ms"),
        F.avg(timed).alias("avg_response_ms"),
    ]


def response_time_stats(attempts: DataFrame) -> DataFrame:
    """Min, max and mean response time over visits with a time."""
    return attempts.groupBy(*_keys(attempts)).agg(*_time_aggs())


def response_time_stats_legacy(attempts: DataFrame) -> DataFrame:
    """Response-time statistics as the crawler's console report computed them.

    Visits without a time count as -1: the maximum and mean include them,
    and the running minimum restarts at each -1, so it covers only visits
    after the last -1 (and is -1 if the last visit has no time).  No visits
    give -1 throughout.  Two passes: the last untimed visit per site, then
    the minimum after it.
    """
    keys = _keys(attempts)
    v = F.col("visited")
    value = F.coalesce(F.col("response_ms"), F.lit(-1.0))
    last_gap = attempts.groupBy(*keys).agg(
        F.max(F.when(v & F.col("response_ms").isNull(), F.col("seq"))).alias("_last_gap"),
        F.max(F.when(v, F.col("seq"))).alias("_last_visit"),
        F.max(F.when(v, value)).alias("_max"),
        F.avg(F.when(v, value)).alias("_avg"),
    )
    after = (
        attempts.join(large(last_gap.select(*keys, "_last_gap")), keys)
        .where(v & (F.col("_last_gap").isNull() | (F.col("seq") > F.col("_last_gap"))))
        .groupBy(*keys)
        .agg(F.min("response_ms").alias("_min_after"))
    )
    minus_one = F.lit(-1.0)
    return last_gap.join(large(after), keys, "left").select(
        *keys,
        F.when(F.col("_last_visit").isNull(), minus_one)
        .when(F.col("_last_gap") == F.col("_last_visit"), minus_one)
        .otherwise(F.col("_min_after"))
        .alias("min_response_ms"),
        F.coalesce("_max", minus_one).alias("max_response_ms"),
        F.coalesce("_avg", minus_one).alias("avg_response_ms"),
    )


def _visit_list() -> Column:
    entry = F.struct(
        F.col("seq"),
        F.concat(F.col("host"), F.col("path")).alias("url"),
        F.col("response_ms"),
    )
    ordered = F.sort_array(F.collect_list(F.when(F.col("visited"), entry)))
    return F.transform(ordered, lambda e: F.struct(e["url"].alias("url"), e["response_ms"].alias("response_ms")))


def visited_pages(attempts: DataFrame) -> DataFrame:
    """Each site's visited pages (host + path, response time) in visit order."""
    keys = _keys(attempts)
    return (
        attempts.where("visited")
        .groupBy(*keys)
        .agg(_visit_list().alias("visited_pages"))
    )


def linked_site_counts(sites: DataFrame, site_edges: DataFrame) -> DataFrame:
    """Out-degree of each reached site in the site graph, and the 0/1 flag."""
    keys = _keys(sites)
    degree = site_edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    return sites.select(*keys).join(large(degree), keys, "left").select(
        *keys, n.alias("linked_site_count"), (n > 0).cast("int").alias("has_linked_sites")
    )


def site_summary(sites: DataFrame, attempts: DataFrame, site_edges: DataFrame) -> DataFrame:
    """One row per reached site: depth, counts, times, linked sites, visits.

    Sites with no visited page get zero counts, null times and empty lists.
    """
    keys = _keys(sites)
    per_site = attempts.groupBy(*keys).agg(
        F.count_if("visited").alias("pages_visited"),
        F.count_if(~F.col("visited")).alias("pages_failed"),
        *_time_aggs(),
        _visit_list().alias("visited_pages"),
    )
    links = site_edges.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linked_site_count"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("link_rank", "dst_host"))), lambda e: e["dst_host"]
        ).alias("linked_sites"),
    )
    zero = F.lit(0).cast("long")
    count = F.coalesce(F.col("linked_site_count"), zero)
    return (
        sites.select(*keys, "depth")
        .join(large(per_site), keys, "left")
        .join(large(links), keys, "left")
        .select(
            *keys,
            "depth",
            F.coalesce("pages_visited", zero).alias("pages_visited"),
            F.coalesce("pages_failed", zero).alias("pages_failed"),
            count.alias("linked_site_count"),
            (count > 0).cast("int").alias("has_linked_sites"),
            "min_response_ms",
            "max_response_ms",
            "avg_response_ms",
            F.coalesce("linked_sites", F.array().cast("array<string>")).alias("linked_sites"),
            F.coalesce("visited_pages", F.array().cast(VISITED_PAGES)).alias("visited_pages"),
        )
    )
