import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave import jobs
from webweave.operators.frontier import drop_seen, lookup_pages
from webweave.plans.storage import BucketedTable

SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("level", T.IntegerType()),
    ]
)


def _rows(spark, level, paths, hosts=("a.com",)):
    return spark.createDataFrame([(hosts[i % len(hosts)], p, level) for i, p in enumerate(paths)], SCHEMA)


def test_rewriting_a_level_keeps_the_others(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["host", "path"], level_col="level")
    assert table.write_level(_rows(spark, 0, ["/", "/x"]), 0) == 2
    assert table.write_level(_rows(spark, 1, ["/y"]), 1) == 1
    assert table.write_level(_rows(spark, 1, ["/y", "/z", "/w"]), 1) == 3
    got = sorted((r.level, r.path) for r in table.read().collect())
    assert got == [(0, "/"), (0, "/x"), (1, "/w"), (1, "/y"), (1, "/z")]
    assert sorted(r.path for r in table.read(below=1).collect()) == ["/", "/x"]
    assert table.last_done_level() == 1


def test_a_restart_reads_levels_with_the_recorded_bucket_count(spark, scratch):
    path = os.path.join(scratch, "t")
    first = BucketedTable(spark, path, SCHEMA, ["host", "path"], level_col="level", buckets=3)
    first.write_level(_rows(spark, 0, [f"/{i}" for i in range(20)]), 0)
    spark.sql(f"DROP TABLE {first.name}")  # a new session knows no tables
    again = BucketedTable(spark, path, SCHEMA, ["host", "path"], level_col="level", buckets=5)
    assert again.buckets == 3
    assert again.last_done_level() == 0
    assert again.read(level=0).count() == 20


def test_joins_on_the_keys_shuffle_only_the_other_side(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["host", "path"], level_col="level")
    hosts = ("a.com", "b.org")
    table.write_level(_rows(spark, 0, [f"/{i}" for i in range(50)], hosts), 0)
    table.write_level(_rows(spark, 1, [f"/{i}" for i in range(50, 90)], hosts), 1)
    probe = spark.range(120).select(
        F.element_at(F.array(*[F.lit(h) for h in hosts]), (F.col("id") % 2 + 1).cast("int")).alias("host"),
        F.concat(F.lit("/"), F.col("id")).alias("dst"),
    )
    seen = table.read().select("host", F.col("path").alias("dst"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = probe.join(seen, ["host", "dst"], "left_anti")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 30
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Bucketed: true" in plan


def test_a_join_with_a_stored_table_sends_no_table_to_the_driver(spark, scratch):
    table = BucketedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["host", "path"], level_col="level")
    table.write_level(_rows(spark, 0, ["/", "/x"]), 0)
    asked = _rows(spark, 1, ["/x", "/y"]).drop("level")
    for how in ("inner", "left", "left_anti"):
        plan = asked.join(table.read(below=1), ["host", "path"], how)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lookups_send_no_growing_table_to_the_driver(spark):
    # Spark knows that these tables are small and would broadcast them.
    asked = spark.range(9).selectExpr("'a.com' host", "concat('/', id) path")
    keys = spark.range(5).selectExpr("'a.com' host", "concat('/', id) path", "id page_id", "true fetch_ok", "1.0D response_ms")
    assert "Broadcast" in asked.join(keys, ["host", "path"])._jdf.queryExecution().executedPlan().toString()
    for joined in (lookup_pages(asked, keys), drop_seen(asked, keys, ["host", "path"])):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stored_page_texts_are_packed_tightly(spark, scratch):
    """A page made up for the test, in a snapshot that the session stores."""
    fetch = "bigint(1) page_id", "'http://a.com/' url", "'<p>x</p>' html", "true fetch_ok", "double(1) response_ms"
    times = "timestamp'2026-03-01' fetched_at", "timestamp'2026-03-01' stored_at"
    spark.range(1).selectExpr(*fetch, *times).write.parquet(f"{scratch}/page_fetches.parquet")
    stored = jobs.snapshot_table(spark, scratch)
    assert [r.html for r in stored.collect()] == ["<p>x</p>"]
    for file in stored.inputFiles():
        groups = pq.ParquetFile(file.removeprefix("file://")).metadata
        assert {groups.row_group(i).column(0).compression for i in range(groups.num_row_groups)} <= {"ZSTD"}
