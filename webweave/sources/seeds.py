"""Seed lists and crawl settings files.

Seeds reduce to their hosts: trimmed, lower-cased, host by the crawler's
rule, empty hosts skipped, the earliest position winning.  Settings files
are token streams read in ``key value`` pairs, validated before any crawl.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave import settings as S
from webweave.functions.urls import seed_host
from webweave.session import global_ordinal


def seed_sites(seed_urls: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Distinct seed hosts at depth 0, the lowest ``seed_pos`` per host winning.

    ``seed_rank`` is the 0-based rank of ``seed_pos`` among the output rows
    (per ``group`` when given): the crawl's starting queue order.  A single
    list is ranked with a distributed ordinal; grouped lists come from
    settings files, which hold a handful of URLs each.
    """
    group = group or []
    hosts = (
        seed_urls.where(F.col("url").isNotNull())
        .select(*group, seed_host(F.col("url")).alias("host"), "seed_pos")
        .where(F.col("host") != "")
        .groupBy(*group, "host")
        .agg(F.min("seed_pos").alias("seed_pos"))
    )
    if not group:
        ranked = global_ordinal(hosts, [F.col("seed_pos")], "_rank")
        return ranked.select(
            "host", "seed_pos", F.lit(0).alias("depth"), F.col("_rank").cast("int").alias("seed_rank")
        )
    order = Window.partitionBy(*group).orderBy("seed_pos")
    return hosts.select(
        *group,
        "host",
        "seed_pos",
        F.lit(0).alias("depth"),
        (F.row_number().over(order) - 1).cast("int").alias("seed_rank"),
    )


CONFIG = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("crawl_delay_ms", T.IntegerType()),
        T.StructField("max_threads", T.IntegerType()),
        T.StructField("depth_limit", T.IntegerType()),
        T.StructField("pages_limit", T.IntegerType()),
        T.StructField("linked_sites_limit", T.IntegerType()),
        T.StructField("start_urls", T.ArrayType(T.StringType())),
        T.StructField("valid", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

_SETTING_KEYS = {
    "crawlDelay": "crawl_delay_ms",
    "maxThreads": "max_threads",
    "depthLimit": "depth_limit",
    "pagesLimit": "pages_limit",
    "linkedSitesLimit": "linked_sites_limit",
}
_INT = re.compile(r"[+-]?\d+")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def parse_int(token: str) -> int:
    """An optional sign and leading digits; what follows is ignored."""
    m = _INT.match(token)
    if not m:
        raise ValueError(S.INVALID_INTEGER)
    value = int(m.group(0))
    if not _INT_MIN <= value <= _INT_MAX:
        raise ValueError(S.INVALID_INTEGER)
    return value


def parse_tokens(tokens: list[str]) -> tuple[S.CrawlSettings | None, list[str] | None, str | None]:
    """Read one settings file's tokens into settings, start URLs and error."""
    values = {}
    urls: list[str] = []
    i = 0
    try:
        while i + 1 < len(tokens):
            key, val = tokens[i], tokens[i + 1]
            i += 2
            if key in _SETTING_KEYS:
                values[_SETTING_KEYS[key]] = parse_int(val)
            elif key == "startUrls":
                count = parse_int(val)
                for _ in range(max(count, 0)):
                    if i >= len(tokens):
                        raise ValueError(S.INSUFFICIENT_URLS)
                    urls.append(tokens[i])
                    i += 1
    except ValueError as e:
        return None, None, str(e)
    cfg = S.CrawlSettings(**values)
    err = cfg.error() or (None if urls else S.NO_START_URLS)
    if err:
        return None, None, err
    return cfg, urls, None


def _parse_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["line_no", "tok_pos"])
    tokens = [t for t in pdf["token"].tolist() if t]
    cfg, urls, err = parse_tokens(tokens)
    row = {"profile": pdf["profile"].iloc[0], "start_urls": urls, "valid": err is None, "error": err}
    for name in ("crawl_delay_ms", "max_threads", "depth_limit", "pages_limit", "linked_sites_limit"):
        row[name] = getattr(cfg, name) if cfg else None
    out = pd.DataFrame([row], columns=CONFIG.fieldNames())
    for name in ("crawl_delay_ms", "max_threads", "depth_limit", "pages_limit", "linked_sites_limit"):
        out[name] = out[name].astype("Int32")
    return out


def parse_crawl_config(config_lines: DataFrame) -> DataFrame:
    """One row per settings file: its settings, start URLs, validity, error.

    Lines are split into white-space separated tokens in Spark; each file's
    tokens (one small group per file) are then read as a sequential token
    stream, because a ``startUrls N`` pair changes how the next N tokens are
    read.  A line stored twice (same file and line number) is read once.
    """
    tokens = config_lines.dropDuplicates(["profile", "line_no"]).select(
        "profile",
        "line_no",
        F.posexplode(F.split(F.trim(F.regexp_replace("line", r"\s+", " ")), " ")).alias("tok_pos", "token"),
    )
    return tokens.groupBy("profile").applyInPandas(_parse_group, CONFIG)


def config_seed_sites(config: DataFrame) -> DataFrame:
    """Each valid file's start URLs reduced to ordered distinct seed sites."""
    urls = config.where("valid").select("profile", F.posexplode("start_urls").alias("seed_pos", "url"))
    return seed_sites(urls.withColumn("seed_pos", F.col("seed_pos").cast("long")), ["profile"]).select(
        "profile", "host", "seed_pos", "seed_rank"
    )
