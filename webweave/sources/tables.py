"""Readers for the stored tables of a crawl data folder.

A data folder holds ``page_fetches.parquet``, ``seed_urls.parquet`` and
``crawl_config.parquet``.  Every reader takes the folder as an argument and
reads with a declared schema, so Spark prunes columns and pushes filters
down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from webweave.sources import schemas
from webweave.sources.snapshot import load_snapshot


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page fetches: one row per fetch, possibly redelivered."""
    return spark.read.schema(schemas.PAGE_FETCHES).parquet(table_path(data_dir, "page_fetches"))


def read_seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered seed list of a crawl."""
    return spark.read.schema(schemas.SEED_URLS).parquet(table_path(data_dir, "seed_urls"))


def read_crawl_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings files, one row per text line."""
    return spark.read.schema(schemas.CRAWL_CONFIG).parquet(table_path(data_dir, "crawl_config"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page snapshot of a data folder: its stored fetches, one row per
    page key with the lowest ``page_id`` winning (see ``load_snapshot``).
    This is what a walk looks pages up in instead of fetching them."""
    return load_snapshot(read_page_fetches(spark, data_dir))
