"""Shared-storage helpers: where jobs keep intermediate tables.

Iterative jobs cut their lineage by writing tables to the folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session;
only a local session without one gets a private temporary folder, because a
machine-local folder is not visible to a cluster's executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder to write levels to"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="webweave-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later steps start
    from stored files instead of recomputing the plan.  ``compression`` is the
    session's unless given; tables of long texts take half the room with ``zstd``.
    """
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also keeps the types of partition columns, whose
    # values Spark would otherwise guess from folder names.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def large(df: DataFrame) -> DataFrame:
    """``df``, joined by merging: for tables that grow with the crawl.

    Spark would otherwise collect such a table in its driver and send it to every
    executor while it is below the broadcast limit, once for each level of a walk.
    """
    return df.hint("merge")


def global_ordinal(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number the rows of ``df`` 0, 1, 2, ... in ``order`` without one task.

    The rows are range-partitioned and sorted; only the row count of each
    partition reaches the driver (one number per partition), and each row's
    ordinal is its partition's offset plus its index within the partition.
    The order must be total, so that a recomputed partition numbers its rows
    the same way; the sorted rows are checkpointed before numbering.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    counts = {r["_part"]: r["n"] for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for part in sorted(counts):
        offsets[part] = running
        running += counts[part]
    if offsets:
        offset_col = F.element_at(
            F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]), F.col("_part")
        )
    else:
        offset_col = F.lit(0)
    # The low 33 bits of monotonically_increasing_id are the row's index
    # within its partition.
    index_in_part = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return tagged.withColumn(name, (offset_col + index_in_part).cast("long")).drop("_part", "_row")


def ordinal_within(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Number rows 0, 1, 2, ... within each group in ``order``, without
    collecting any group into one task.

    A distributed ordinal over (group, order) minus the group's first
    ordinal; the per-group minimum is aggregated map-side and joined back,
    where adaptive execution splits a hot group's rows across tasks.
    """
    numbered = global_ordinal(df, [F.col(c) for c in group] + order, "_global")
    first = numbered.groupBy(*group).agg(F.min("_global").alias("_first"))
    return numbered.join(large(first), group).withColumn(name, F.col("_global") - F.col("_first")).drop("_global", "_first")
