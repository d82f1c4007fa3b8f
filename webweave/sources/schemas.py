"""Declared schemas of the stored tables.

Reading with a declared schema keeps the job independent of file footers
and fails fast when a column changes type.
"""

from pyspark.sql import types as T

PAGE_FETCHES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("fetch_ok", T.BooleanType(), True),
        T.StructField("response_ms", T.DoubleType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("stored_at", T.TimestampType(), True),
    ]
)

SEED_URLS = T.StructType(
    [
        T.StructField("seed_pos", T.LongType(), False),
        T.StructField("url", T.StringType(), True),
    ]
)

CRAWL_CONFIG = T.StructType(
    [
        T.StructField("profile", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

SNAPSHOT = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetch_ok", T.BooleanType()),
        T.StructField("response_ms", T.DoubleType()),
        T.StructField("fetch_count", T.LongType()),
    ]
)
