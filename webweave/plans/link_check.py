"""Does every linked page answer, after following its redirects?

Redirects are followed by pointer doubling: each round joins the redirecting
pages with themselves, so every page's pointer jumps twice as far as before.
A chain of a thousand redirects takes ten rounds.  Once a round finishes no
chain, all that are left run in circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.functions.responses import redirect_location, status_code
from webweave.functions.urls import clean_url, url_host, url_path
from webweave.plans.storage import write_level_counted
from webweave.session import large, new_work_dir, write_table


def page_responses(snapshot: DataFrame) -> DataFrame:
    """``host, path, fetch_ok, status, to_host, to_path`` of every stored page.

    The target is the page key of the redirect; a location starting with
    exactly one ``/`` lies on the page's own host.  It is null where a page
    leads nowhere else: no redirect, one to itself, or a failed fetch.
    """
    place = clean_url(F.col("location"))
    own = F.startswith(place, F.lit("/")) & ~F.startswith(place, F.lit("//"))
    found = (
        snapshot.select(
            "host",
            "path",
            F.coalesce("fetch_ok", F.lit(True)).alias("fetch_ok"),
            status_code(F.col("html")).alias("status"),
            redirect_location(F.col("html")).alias("location"),
        )
        .withColumn("place", F.when(own, F.concat("host", place)).otherwise(place))
        .withColumn("to_host", url_host(F.col("place")))
        .withColumn("to_path", url_path(F.col("place")))
    )
    leads_on = F.col("fetch_ok") & ~((F.col("to_host") == F.col("host")) & (F.col("to_path") == F.col("path")))
    return found.select(
        "host", "path", "fetch_ok", "status", *[F.when(leads_on, F.col(c)).alias(c) for c in ("to_host", "to_path")]
    )


def follow_redirects(spark: SparkSession, responses: DataFrame, work_dir: str) -> DataFrame:
    """``host, path, end_host, end_path, hops`` of every redirecting page.

    The end is the first page that redirects no further; it is null, as are
    the hops, for pages whose redirects run in a circle.
    """
    steps = responses.where("to_host is not null").select(
        "host", "path", F.col("to_host").alias("end_host"), F.col("to_path").alias("end_path"), F.lit(1).alias("hops")
    )
    waiting, count = write_level_counted(steps, work_dir, "redirects", 0)
    finished = waiting.limit(0)
    for level in range(1, 64):
        if not count:
            return finished
        known = finished.unionByName(waiting).select(
            F.col("host").alias("end_host"),
            F.col("path").alias("end_path"),
            F.col("end_host").alias("next_host"),
            F.col("end_path").alias("next_path"),
            F.col("hops").alias("more"),
        )
        # A page whose end redirects no further is finished; the others take
        # over the pointer of their end.
        moved = waiting.join(large(known), ["end_host", "end_path"], "left").select(
            "host",
            "path",
            F.coalesce("next_host", "end_host").alias("end_host"),
            F.coalesce("next_path", "end_path").alias("end_path"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.col("more").isNull().alias("done"),
        )
        moved, _ = write_level_counted(moved, work_dir, "redirects", level)
        waiting = moved.where("not done").drop("done")
        finished = finished.unionByName(moved.where("done").drop("done"))
        left = waiting.count()
        if left == count:
            break
        count = left
    unknown = [F.lit(None).cast(kind).alias(c) for c, kind in (("end_host", "string"), ("end_path", "string"), ("hops", "int"))]
    return finished.unionByName(waiting.select("host", "path", *unknown))


def link_check(spark: SparkSession, links: DataFrame, snapshot: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Every linked page with the outcome of a request for it.

    ``outcome`` is that of the last page after all redirects: ``ok``,
    ``error`` (status 400 or more), ``failed`` (no answer), ``not_stored`` or
    ``loop``.  ``linking_pages`` counts the pages that link to it.
    """
    work = work_dir or new_work_dir(spark, "link-check")
    responses = write_table(page_responses(snapshot), f"{work}/responses")
    ends = follow_redirects(spark, responses, work)
    answer = F.when(~F.col("fetch_ok"), "failed").when(F.col("status") >= 400, "error").otherwise("ok")
    answers = responses.select(F.col("host").alias("end_host"), F.col("path").alias("end_path"), answer.alias("answer"))
    redirected = ends.join(large(answers), ["end_host", "end_path"], "left").select(
        "host",
        "path",
        F.when(F.col("hops").isNull(), "loop").otherwise(F.coalesce("answer", F.lit("not_stored"))).alias("outcome"),
        "hops",
        F.col("end_host").alias("final_host"),
        F.col("end_path").alias("final_path"),
    )
    direct = responses.where("to_host is null").select(
        "host", "path", answer.alias("outcome"), F.lit(0).alias("hops"), F.col("host").alias("final_host"), F.col("path").alias("final_path")
    )
    outcomes = direct.unionByName(redirected)
    targets = (
        links.select("host", "path", "dst_host", "dst_path")
        .distinct()
        .groupBy(F.col("dst_host").alias("host"), F.col("dst_path").alias("path"))
        .agg(F.count(F.lit(1)).alias("linking_pages"))
    )
    stored = F.col("outcome").isNotNull()
    return targets.join(large(outcomes), ["host", "path"], "left").select(
        "host",
        "path",
        "linking_pages",
        F.coalesce("outcome", F.lit("not_stored")).alias("outcome"),
        F.when(stored, F.col("hops")).otherwise(0).alias("hops"),
        F.when(stored, F.col("final_host")).otherwise(F.col("host")).alias("final_host"),
        F.when(stored, F.col("final_path")).otherwise(F.col("path")).alias("final_path"),
    )
