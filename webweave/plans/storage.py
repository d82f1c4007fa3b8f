"""Level tables of iterative jobs: written per level, readable on resume.

Each level of a walk is written as Parquet under the run's work folder,
then read back, which cuts the lineage; Spark's ``_SUCCESS`` marker (or, for
bucketed level tables, a marker file per level) tells a restarted run which
levels were completed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def level_done(spark: SparkSession, base: str, name: str, level: int) -> bool:
    return path_exists(spark, f"{base}/{name}/level={level}/_SUCCESS")


def write_level(df: DataFrame, base: str, name: str, level: int) -> DataFrame:
    """Write one level's rows and return them read back from storage."""
    return write_level_counted(df, base, name, level)[0]


def write_level_counted(df: DataFrame, base: str, name: str, level: int) -> tuple[DataFrame, int]:
    """Write one level's rows; return them read back and their count.

    The count is observed while writing, so no extra job scans the level.
    """
    path = f"{base}/{name}/level={level}"
    seen = Observation(f"{name}-{level}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(seen.get["rows"])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_level(spark: SparkSession, base: str, name: str, level: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{base}/{name}/level={level}")


def read_levels(spark: SparkSession, base: str, name: str, levels: int, schema: T.StructType) -> DataFrame:
    """All completed levels 0 .. levels-1 of a level table, as one table."""
    if levels == 0:
        return spark.createDataFrame([], schema)
    paths = [f"{base}/{name}/level={k}" for k in range(levels)]
    return spark.read.schema(schema).parquet(*paths)


def last_done_level(spark: SparkSession, base: str, name: str) -> int:
    """Highest level with a completed table, or -1 when none."""
    level = -1
    while level_done(spark, base, name, level + 1):
        level += 1
    return level


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def _marked_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count recorded beside an existing table, if any."""
    fs, _ = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/_buckets=*"))
    if not found:
        return None
    return int(found[0].getPath().getName().split("=", 1)[1])


def claim_folder(spark: SparkSession, path: str, *inputs: DataFrame) -> None:
    """Tie a work folder to the rows of its inputs, settings included.

    A run that resumes in the folder must have the same inputs; others raise a
    ``ValueError`` instead of returning the earlier run's answer.
    """
    parts = []
    for df in inputs:
        total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        parts.append(str(tuple(df.agg(F.count(F.lit(1)), total).first())))
    name = "_for=" + hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]
    fs, hpath = _fs_and_path(spark, f"{path}/_for=*")
    found = [f.getPath().getName() for f in fs.globStatus(hpath) or []]
    if found and found != [name]:
        raise ValueError(f"{path} holds a run with other inputs or settings")
    _touch(spark, f"{path}/{name}")


class BucketedTable:
    """A Parquet table hash-bucketed by key columns, kept in the session catalog.

    Spark forgets how a checkpointed or re-read DataFrame was partitioned
    once adaptive execution plans the query, so a join against it shuffles
    both sides again.  A bucketed table keeps its layout in the catalog:
    every scan of it, of any set of its partitions, comes back
    hash-partitioned by the key columns, and a join on exactly those keys
    shuffles only the other side.  Iterative jobs use this for the large
    tables they join every level (snapshot keys, page links, the set of
    pages already queued).

    With ``level_col`` the table has one partition per level: a level is
    written with a static partition overwrite, so rewriting a level after a
    restart replaces only that level, and a marker file records each
    completed level.  The bucket count is recorded beside the data, so a
    restarted run reads the table with the layout it was written with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: list[str],
        level_col: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.level_col = level_col
        marked = _marked_buckets(spark, self.path)
        if marked is None and path_exists(spark, f"{self.path}/_complete"):
            raise RuntimeError(f"{self.path} does not say how many buckets it was written with")
        self.buckets = marked or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = "webweave_" + hashlib.sha1(self.path.encode()).hexdigest()[:20]
        data_cols = [f for f in schema.fields if f.name != level_col]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
        if level_col:
            cols += f", `{level_col}` INT"
        partitioned = f"PARTITIONED BY (`{level_col}`) " if level_col else ""
        key_list = ", ".join(f"`{k}`" for k in keys)
        location = self.path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet {partitioned}"
            f"CLUSTERED BY ({key_list}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        _touch(spark, f"{self.path}/_buckets={self.buckets}")
        if level_col:
            spark.catalog.recoverPartitions(self.name)
        self._data_cols = [f.name for f in data_cols]

    def _insert(self, df: DataFrame, partition: str) -> int:
        """Overwrite (a partition of) the table with ``df``; return its row count."""
        view = f"_webweave_rows_{uuid.uuid4().hex[:12]}"
        rows = Observation(view)
        laid_out = df.select(*self._data_cols).repartition(self.buckets, *self.keys)
        laid_out.observe(rows, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in self._data_cols)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} {partition}SELECT {cols} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)
        return int(rows.get["rows"])

    def write(self, df: DataFrame) -> int:
        """Replace the whole (unlevelled) table with ``df``."""
        count = self._insert(df, "")
        # Overwriting the whole table also removed the note of its bucket count.
        _touch(self.spark, f"{self.path}/_buckets={self.buckets}")
        _touch(self.spark, f"{self.path}/_complete")
        return count

    def complete(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_complete")

    def write_level(self, df: DataFrame, level: int) -> int:
        """Replace one level's rows with ``df``; return the row count."""
        count = self._insert(df, f"PARTITION (`{self.level_col}` = {int(level)}) ")
        _touch(self.spark, f"{self.path}/_level={int(level)}.done")
        return count

    def level_done(self, level: int) -> bool:
        return path_exists(self.spark, f"{self.path}/_level={int(level)}.done")

    def last_done_level(self) -> int:
        level = -1
        while self.level_done(level + 1):
            level += 1
        return level

    def read(self, below: int | None = None, level: int | None = None) -> DataFrame:
        """The table (levels ``< below``, or the one ``level``), in schema order.

        Joins with it merge bucket by bucket.  Without the hint, Spark sends a
        table below its broadcast limit through the driver again at every level.
        """
        df = self.spark.table(self.name).hint("merge")
        if level is not None:
            df = df.where(F.col(self.level_col) == F.lit(int(level)))
        elif below is not None:
            df = df.where(F.col(self.level_col) < F.lit(int(below)))
        return df.select(*self.schema.names)
