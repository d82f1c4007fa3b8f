"""Incremental jobs over fetches arriving as Parquet files.

Stored fetches arrive as files named ``page_fetches*.parquet`` in a data
folder.  Each job is a Structured Streaming query: per-row work (keying,
link extraction) is stateless, redelivered rows are removed with streaming
deduplication on ``page_id``, and running results are streaming
aggregations in update mode.

Results are tables that are current after every micro-batch:

* ``upsert`` merges a batch's rows into a table by key.  The table is split into
  buckets by key, and only the buckets that the batch touches are written again.
* Links and site pairs are appended, one folder ``batch_id=N`` per batch.  A pair
  is appended when it is new or its lowest ``page_id`` falls.

A batch replayed after a restart leaves both as they are.  The state of each
query is bounded by what it must remember: seen ``page_id`` values for
deduplication and, for aggregations, one small row per output key; page texts
are never kept in state.  Pages carry no event time that bounds redelivery, so
no watermark is applied and deduplication state is kept for the whole run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave.operators.history import host_outages
from webweave.operators.links import external_links, link_candidates, links_from_candidates
from webweave.plans.storage import path_exists, remove_own
from webweave.session import checkpoint_root, new_work_dir, write_table
from webweave.sources.schemas import PAGE_FETCHES, SNAPSHOT
from webweave.sources.snapshot import null_url_rejects, with_page_key

MAX_FILES = 1000
BUCKETS = 16
FETCH_LOG = "host string, page_id bigint, fetched_at timestamp, fetch_ok boolean"
OUTAGES = (
    "host string, first_page_id bigint, started_at timestamp, last_failed_at timestamp, "
    "failed_fetches bigint, recovered_at timestamp"
)
PAIRS = "host string, dst_host string, first_page_id bigint"


def fetch_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Fetches as a stream of files ``page_fetches*.parquet`` in ``data_dir``.

    A backlog is worked off in batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(PAGE_FETCHES).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, "page_fetches*.parquet"))


def row_links(keyed: DataFrame) -> DataFrame:
    """Links of each fetch row on its own, by the link rules of a snapshot."""
    pages = keyed.select("page_id", "host", "path", F.coalesce("html", F.lit("")).alias("html"))
    return links_from_candidates(link_candidates(pages))


def run_to_end(query_df: DataFrame, checkpoint: str, mode: str, write: Callable[[DataFrame, int], None]) -> None:
    """Run a streaming query over everything that has arrived, then stop.

    ``write`` takes each micro-batch and its number.
    """
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def append_to(path: str) -> Callable[[DataFrame, int], None]:
    """Write each batch to a folder of its own, which a replay replaces."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table that a stream writes; empty while no batch has been written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    found = spark.read.parquet(path)
    return found.drop("batch_id", "bucket")


def upsert(
    path: str,
    changes: DataFrame,
    keys: list[str],
    merge: Callable[[Column, Column], Column] = lambda stored, new: new,
    buckets: int = BUCKETS,
) -> None:
    """Merge ``changes``, one row per key, into the table at ``path``.

    ``merge`` combines a stored row and a new one of the same key, both as
    structs of the other columns.  Spark replaces a bucket's files once all new
    ones are written, so a failed batch can be run again.
    """
    spark = changes.sparkSession
    values = [c for c in changes.columns if c not in keys]
    changes = changes.withColumn("bucket", F.pmod(F.hash(*keys), F.lit(buckets)))
    # The batch is computed once: its rows decide which buckets are read.
    staged_path = f"{path}_staged/{uuid.uuid4().hex}"
    staged = write_table(changes, staged_path)
    touched = [row.bucket for row in staged.select("bucket").distinct().collect()]  # at most one per bucket
    new = staged.select("bucket", *keys, F.struct(*values).alias("new"))
    if path_exists(spark, path):
        stored = spark.read.schema(staged.schema).parquet(path).where(F.col("bucket").isin(touched))
        stored = stored.select("bucket", *keys, F.struct(*values).alias("stored"))
        both = stored.join(new, ["bucket", *keys], "full")
        row = F.when(F.col("new").isNull(), F.col("stored")).when(F.col("stored").isNull(), F.col("new"))
        both = both.select("bucket", *keys, row.otherwise(merge(F.col("stored"), F.col("new"))).alias("row"))
    else:
        both = new.withColumnRenamed("new", "row")
    merged = both.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values], "bucket")
    if touched:
        writer = merged.repartition("bucket", F.pmod(F.hash(*keys[::-1]), F.lit(8))).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    remove_own(spark, staged_path)


# ------------------------------------------------------------------ queries


def linked_sites_stream(fetches: DataFrame) -> DataFrame:
    """The site-to-site links of arriving fetches."""
    return external_links(row_links(with_page_key(fetches))).select("host", "dst_host", "page_id")


def append_pairs(path: str) -> Callable[[DataFrame, int], None]:
    """Append each batch's pairs that are new or seen on a lower ``page_id``.

    Only earlier batches count as known, so a replayed batch writes the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = batch.groupBy("host", "dst_host").agg(F.min("page_id").alias("first_page_id"))
        if path_exists(spark, path):
            known = spark.read.schema(f"{PAIRS}, batch_id int").parquet(path).where(F.col("batch_id") < batch_id)
            known = known.groupBy("host", "dst_host").agg(F.min("first_page_id").alias("known_id"))
            news = F.col("known_id").isNull() | (F.col("first_page_id") < F.col("known_id"))
            found = found.join(known, ["host", "dst_host"], "left").where(news).drop("known_id")
        append_to(path)(found, batch_id)

    return write


def site_stats_stream(fetches: DataFrame) -> DataFrame:
    """Running per-site fetch counts and response-time statistics."""
    keyed = with_page_key(fetches).select("page_id", "host", "fetch_ok", "response_ms").dropDuplicates(["page_id"])
    ok = F.coalesce("fetch_ok", F.lit(True))
    timed = F.when(ok, F.col("response_ms"))
    return keyed.groupBy("host").agg(
        F.count_if(ok).alias("pages_visited"),
        F.count_if(~ok).alias("pages_failed"),
        F.min(timed).alias("min_response_ms"),
        F.max(timed).alias("max_response_ms"),
        F.avg(timed).alias("avg_response_ms"),
    )


def extract_links_stream(fetches: DataFrame) -> DataFrame:
    """The links of every newly arrived fetch, redelivered rows dropped."""
    keyed = with_page_key(fetches).dropDuplicates(["page_id"])
    return row_links(keyed)


def snapshot_upsert_stream(fetches: DataFrame) -> DataFrame:
    """Arriving fetches with their page key, redelivered rows dropped.

    The only state is the set of page_ids seen.  Keeping each key's winning
    row in an aggregation would put the whole snapshot, page texts
    included, into the state store.
    """
    return with_page_key(fetches).select(
        "host", "path", "page_id", "url", "html", "fetch_ok", "response_ms"
    ).dropDuplicates(["page_id"])


def upsert_pages(path: str, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """Merge each batch's fetches into the snapshot table.

    The lowest page_id of a key wins and its page_ids are counted.  Every row
    notes the last batch merged into it: where a replayed batch finds its own
    number, the row stays as it is.
    """

    def merge(stored: Column, new: Column) -> Column:
        both = F.struct(
            F.least(stored["page"], new["page"]).alias("page"),
            (stored["fetch_count"] + new["fetch_count"]).alias("fetch_count"),
            new["last_batch"].alias("last_batch"),
        )
        return F.when(stored["last_batch"] >= new["last_batch"], stored).otherwise(both)

    def write(batch: DataFrame, batch_id: int) -> None:
        page = F.struct(
            "page_id",
            "url",
            F.coalesce("html", F.lit("")).alias("html"),
            F.coalesce("fetch_ok", F.lit(True)).alias("fetch_ok"),
            "response_ms",
        )
        pages = batch.groupBy("host", "path").agg(F.min(page).alias("page"), F.count(F.lit(1)).alias("fetch_count"))
        upsert(path, pages.withColumn("last_batch", F.lit(batch_id)), ["host", "path"], merge, buckets)

    return write


def unfetched_targets_stream(fetches: DataFrame) -> DataFrame:
    """Per (host, path): link rows naming it and whether a fetch stored it."""
    keyed = with_page_key(fetches).dropDuplicates(["page_id"])
    stored = keyed.select("host", "path", F.lit(1).alias("stored"), F.lit(0).cast("long").alias("links"))
    named = row_links(keyed).select(
        F.col("dst_host").alias("host"),
        F.col("dst_path").alias("path"),
        F.lit(0).alias("stored"),
        F.lit(1).cast("long").alias("links"),
    )
    return stored.unionByName(named).groupBy("host", "path").agg(
        F.max("stored").alias("stored"), F.sum("links").alias("link_count")
    )


def host_fetches_stream(fetches: DataFrame) -> DataFrame:
    """When each host was asked and whether it answered, redelivered rows dropped."""
    answered = F.coalesce("fetch_ok", F.lit(True)).alias("fetch_ok")
    return with_page_key(fetches).select("host", "page_id", "fetched_at", answered).dropDuplicates(["page_id"])


def replace_outages(work: str, buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """Add each batch's fetches to the log and find the outages of their buckets again.

    A late fetch can split or join outages found long before, so a bucket's outages
    follow from its whole log, which holds no page texts.  Hosts belong to one
    bucket.  A replayed batch replaces its own part of the log.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = batch.withColumn("bucket", F.pmod(F.hash("host"), F.lit(buckets)))
        log.write.mode("overwrite").partitionBy("bucket").parquet(f"{work}/fetches/batch_id={batch_id}")
        stored = spark.read.schema(f"{FETCH_LOG}, batch_id int, bucket int").parquet(f"{work}/fetches")
        arrived = stored.where(F.col("batch_id") == batch_id).select("bucket").distinct()
        touched = [row.bucket for row in arrived.collect()]  # at most one per bucket
        found = host_outages(stored.where(F.col("bucket").isin(touched)))
        found = found.withColumn("bucket", F.pmod(F.hash("host"), F.lit(buckets))).repartition("bucket")
        # Failures never go away, so a bucket with outages is always written anew.
        writer = found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(f"{work}/outages")

    return write


# --------------------------------------------------------------------- jobs


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    checkpoint_root(spark)
    return work_dir or new_work_dir(spark, name)


def stream_linked_sites(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Every site-to-site link with the lowest page_id that carries it."""
    work = _work(spark, "stream-linked-sites", work_dir)
    pairs = linked_sites_stream(fetch_stream(spark, data_dir, max_files))
    run_to_end(pairs, f"{work}/state", "append", append_pairs(f"{work}/pairs"))
    found = read_table(spark, f"{work}/pairs", PAIRS)
    return found.groupBy("host", "dst_host").agg(F.min("first_page_id").alias("first_page_id"))


def stream_site_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Fetch counts and response times of every site."""
    work = _work(spark, "stream-site-stats", work_dir)
    stats = site_stats_stream(fetch_stream(spark, data_dir, max_files))
    run_to_end(stats, f"{work}/state", "update", lambda batch, _: upsert(f"{work}/sites", batch, ["host"]))
    return read_table(
        spark,
        f"{work}/sites",
        "host string, pages_visited bigint, pages_failed bigint, min_response_ms double, "
        "max_response_ms double, avg_response_ms double",
    )


def stream_extract_links(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """The links of every fetch."""
    work = _work(spark, "stream-links", work_dir)
    links = extract_links_stream(fetch_stream(spark, data_dir, max_files))
    run_to_end(links, f"{work}/state", "append", append_to(f"{work}/links"))
    return read_table(
        spark,
        f"{work}/links",
        "page_id bigint, host string, path string, marker int, pos int, dst_host string, dst_path string",
    )


def stream_snapshot_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """The keyed page snapshot; fetches without a URL go to ``rejects``."""
    work = _work(spark, "stream-snapshot", work_dir)
    fetches = fetch_stream(spark, data_dir, max_files)
    run_to_end(null_url_rejects(fetches), f"{work}/rejects_state", "append", append_to(f"{work}/rejects"))
    run_to_end(snapshot_upsert_stream(fetches), f"{work}/state", "append", upsert_pages(f"{work}/snapshot"))
    if not path_exists(spark, f"{work}/snapshot"):
        return spark.createDataFrame([], SNAPSHOT)
    found = spark.read.parquet(f"{work}/snapshot")
    return found.select("host", "path", "page.*", "fetch_count").select(*SNAPSHOT.names)


def stream_unfetched_targets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Linked pages that no fetch has stored yet, and how often they are linked."""
    work = _work(spark, "stream-frontier", work_dir)
    pages = unfetched_targets_stream(fetch_stream(spark, data_dir, max_files))
    run_to_end(pages, f"{work}/state", "update", lambda batch, _: upsert(f"{work}/pages", batch, ["host", "path"]))
    found = read_table(spark, f"{work}/pages", "host string, path string, stored int, link_count bigint")
    return found.where((F.col("stored") == 0) & (F.col("link_count") > 0)).select("host", "path", "link_count")


def stream_host_outages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Every host's outages: when it stopped answering, for how long, and when it came back."""
    work = _work(spark, "stream-outages", work_dir)
    fetches = host_fetches_stream(fetch_stream(spark, data_dir, max_files))
    run_to_end(fetches, f"{work}/state", "append", replace_outages(work))
    if not path_exists(spark, f"{work}/outages"):
        return spark.createDataFrame([], OUTAGES)
    return spark.read.schema(f"{OUTAGES}, bucket int").parquet(f"{work}/outages").drop("bucket")
