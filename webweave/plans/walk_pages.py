"""Breadth-first walk of every site's internal links, all sites at once.

The crawler walks one site at a time: it starts at ``/``, visits pages in
FIFO order until the page budget is spent, and queues each unseen internal
link of a visited page.  Here one Spark job per BFS level advances every
site's walk together:

1. look the level's requests up in the snapshot (visited or failed);
2. apply the budget: keep a request while the site's earlier successes,
   this level's included, are fewer than the limit;
3. join the visited pages to their distinct internal links, keep each
   target's first discovery in (parent order, marker, pos) order, drop paths
   already queued, and number the rest after the site's last attempt.

Because every level-L request is queued before any level-L+1 request, this
gives exactly the FIFO order of the one-site-at-a-time walk.  Each level
needs a new success to continue, so a finite limit bounds the number of
levels by the limit.  Levels are written to the run's work folder; a
restarted run resumes after the last completed level.

Walks carry a ``run`` key so that several walks (for example one per page
limit) share each level's jobs.  The snapshot keys and page links are stored
once as tables bucketed by page key, and the levels as a table bucketed by
(run, host, path): each level's joins then shuffle only the level's own
rows, never the snapshot or the pages already queued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave.operators.frontier import budget_filter, drop_seen, lookup_pages
from webweave.plans import storage
from webweave.session import checkpoint_root, large, new_work_dir, ordinal_within
from webweave.settings import check_pages_limit

FRONTIER = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("pages_limit", T.IntegerType()),
        T.StructField("base_visits", T.LongType()),
    ]
)

LEVEL = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("visited", T.BooleanType()),
        T.StructField("response_ms", T.DoubleType()),
        # Helpers for the next level: whether the site has spent its budget,
        # its next free seq and its successes so far.
        T.StructField("pages_limit", T.IntegerType()),
        T.StructField("host_done", T.BooleanType()),
        T.StructField("next_seq", T.IntegerType()),
        T.StructField("next_visits", T.LongType()),
    ]
)

ATTEMPT_COLS = ["host", "seq", "path", "level", "page_id", "visited", "response_ms"]


KEYS = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetch_ok", T.BooleanType()),
        T.StructField("response_ms", T.DoubleType()),
    ]
)

EDGES = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("dst_path", T.StringType()),
        T.StructField("marker", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


def _bucketed(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """``df`` stored once, bucketed by page key, for joins on (host, path).

    Every level joins its frontier to the snapshot keys and its visited
    pages to their links; with both stored bucketed by page key, those joins
    shuffle only the level's own rows.  A complete copy left by an earlier
    run in the same folder is reused.
    """
    table = storage.BucketedTable(spark, path, schema, ["host", "path"])
    if not table.complete():
        table.write(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    return table.read()


def walk_pages_runs(
    spark: SparkSession,
    keys: DataFrame,
    edges: DataFrame,
    starts: DataFrame,
    work_dir: str | None = None,
    unbounded: bool | None = None,
) -> DataFrame:
    """Walk many sites under many page limits in one level loop.

    ``keys``: snapshot keys (host, path, page_id, fetch_ok, response_ms).
    ``edges``: distinct internal links (host, path, dst_path, marker, pos).
    ``starts``: one row per walk, (run long, host, pages_limit int).
    ``unbounded``: whether some walk has no page limit (-1); found from
    ``starts`` when not given.
    Returns the attempts with ``run`` and the columns of a walk.

    With a page limit, a site's level holds at most limit x page fan-out
    requests, so windows per site are bounded.  Without one a site's level
    can hold most of a very large site; those walks skip the budget window
    and number new requests with a distributed ordinal instead.
    """
    checkpoint_root(spark)
    work = work_dir or new_work_dir(spark, "page-walk")
    if unbounded is None:
        unbounded = not starts.where(F.col("pages_limit") < 0).isEmpty()
    if work_dir:
        storage.claim_folder(spark, work, starts, keys, edges)
    keys_p = _bucketed(spark, keys, f"{work}/keys", KEYS)
    edges_p = _bucketed(spark, edges, f"{work}/edges", EDGES)
    # Every request ever queued, one partition per level, bucketed like the
    # anti join that drops queued paths, so that join never reshuffles it.
    levels = storage.BucketedTable(spark, f"{work}/levels", LEVEL, ["run", "host", "path"], level_col="level")

    level = storage.last_done_level(spark, work, "frontier")
    if level < 0:
        first = starts.where(F.col("pages_limit") != 0).select(
            F.col("run").cast("long"),
            "host",
            F.lit("/").alias("path"),
            F.lit(0).alias("level"),
            F.lit(0).alias("seq"),
            F.col("pages_limit").cast("int"),
            F.lit(0).cast("long").alias("base_visits"),
        )
        frontier, pending = storage.write_level_counted(first, work, "frontier", 0)
        level = 0
    else:
        frontier = storage.read_level(spark, work, "frontier", level, FRONTIER)
        pending = 0 if frontier.isEmpty() else 1

    while pending:
        done = _attempt_level(frontier, keys_p, unbounded)
        levels.write_level(done, level)
        written = levels.read(level=level)
        seen = levels.read(below=level + 1)
        children = _next_frontier(written, edges_p, seen, level, unbounded)
        frontier, pending = storage.write_level_counted(children, work, "frontier", level + 1)
        level += 1

    return levels.read(below=level).select("run", *ATTEMPT_COLS)


def _attempt_level(frontier: DataFrame, keys_p: DataFrame, unbounded: bool) -> DataFrame:
    site = ["run", "host"]
    attempts = lookup_pages(frontier, keys_p)
    bounded = attempts.where(F.col("pages_limit") >= 0) if unbounded else attempts
    keep = budget_filter(
        F.col("visited"), site, F.col("seq"), F.col("pages_limit"), F.col("base_visits")
    )
    kept = bounded.withColumn("_keep", keep).where("_keep")
    whole = Window.partitionBy(*site)
    visits = F.col("base_visits") + F.count_if(F.col("visited")).over(whole)
    out = kept.select(
        *_ATTEMPT_BASE,
        ((F.col("pages_limit") >= 0) & (visits >= F.col("pages_limit"))).alias("host_done"),
        (F.max("seq").over(whole) + 1).alias("next_seq"),
        visits.alias("next_visits"),
    )
    if not unbounded:
        return out
    free = attempts.where(F.col("pages_limit") < 0)
    next_seq = free.groupBy(*site).agg((F.max("seq") + 1).alias("next_seq"))
    free_out = free.join(large(next_seq), site).select(
        *_ATTEMPT_BASE,
        F.lit(False).alias("host_done"),
        "next_seq",
        F.lit(0).cast("long").alias("next_visits"),
    )
    return out.unionByName(free_out)


_ATTEMPT_BASE = ["run", "host", "seq", "path", "level", "page_id", "visited", "response_ms", "pages_limit"]


def _next_frontier(
    level_rows: DataFrame, edges_p: DataFrame, seen: DataFrame, level: int, unbounded: bool
) -> DataFrame:
    parents = level_rows.where(F.col("visited") & ~F.col("host_done")).select(
        "run", "host", "path", F.col("seq").alias("parent_seq"), "next_seq", "next_visits", "pages_limit"
    )
    found = parents.join(edges_p, ["host", "path"]).select(
        "run",
        "host",
        "dst_path",
        F.struct("parent_seq", "marker", "pos").alias("o"),
        "next_seq",
        "next_visits",
        "pages_limit",
    )
    first = found.groupBy("run", "host", "dst_path").agg(
        F.min("o").alias("o"),
        F.max("next_seq").alias("next_seq"),
        F.max("next_visits").alias("next_visits"),
        F.max("pages_limit").alias("pages_limit"),
    )
    queued = seen.select("run", "host", F.col("path").alias("dst_path"))
    fresh = drop_seen(first, queued, ["run", "host", "dst_path"])
    bounded = fresh.where(F.col("pages_limit") >= 0) if unbounded else fresh
    order = Window.partitionBy("run", "host").orderBy("o")
    out = _frontier_rows(bounded.withColumn("_rank", F.row_number().over(order) - 1), level)
    if not unbounded:
        return out
    free = ordinal_within(fresh.where(F.col("pages_limit") < 0), ["run", "host"], [F.col("o")], "_rank")
    return out.unionByName(_frontier_rows(free, level))


def _frontier_rows(ranked: DataFrame, level: int) -> DataFrame:
    return ranked.select(
        "run",
        "host",
        F.col("dst_path").alias("path"),
        F.lit(level + 1).alias("level"),
        (F.col("next_seq") + F.col("_rank")).cast("int").alias("seq"),
        "pages_limit",
        F.col("next_visits").alias("base_visits"),
    )


def walk_pages(
    spark: SparkSession,
    keys: DataFrame,
    edges: DataFrame,
    pages_limit: int = 10,
    hosts: DataFrame | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Walk each site's internal links breadth-first from ``/``.

    One row per attempt: host, seq (0-based attempt order in the host),
    path, level, page_id (null if absent), visited, response_ms (visits
    only).  ``hosts`` defaults to every snapshot host.
    """
    check_pages_limit(pages_limit)
    if hosts is None:
        hosts = keys.select("host").distinct()
    starts = hosts.select(F.lit(0).cast("long").alias("run"), "host", F.lit(pages_limit).alias("pages_limit"))
    return walk_pages_runs(spark, keys, edges, starts, work_dir, unbounded=pages_limit < 0).select(*ATTEMPT_COLS)


def unreachable_pages(snapshot: DataFrame, attempts: DataFrame) -> DataFrame:
    """Snapshot pages that an unlimited walk of their site never attempts."""
    tried = attempts.select("host", "path")
    return snapshot.join(large(tried), ["host", "path"], "left_anti").select(
        "host", "path", "page_id", F.coalesce("fetch_ok", F.lit(True)).alias("fetch_ok")
    )
