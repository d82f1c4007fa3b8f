"""Link extraction over a page snapshot.

A corpus of stored pages becomes an ordered table of outgoing links, in
narrow stages only: normalise each page, scan it once per marker, label each
candidate token with the link rules, keep the valid ones and split them into
host and path.  Nothing here shuffles; the link order of a page is
``(marker, pos)``, not document order, and duplicates stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webweave.functions.links import (
    DEFAULT_BLOCKED,
    DEFAULT_SUFFIXES,
    blocked_type,
    domain_ok,
    link_verdict,
    normalize_text,
    scan_tokens,
)
from webweave.functions.urls import url_host, url_path

PAGE_COLS = ("page_id", "host", "path")

# Tokens that are handed back to Spark at once, or one page's if it has more.
TOKENS_PER_BATCH = 50_000


def normalize_pages(pages: DataFrame) -> DataFrame:
    """Each page's raw response as the crawler's link-scanning text."""
    return pages.select(*PAGE_COLS, normalize_text(F.col("html")).alias("text"))


def _scan_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The link tokens of page_id, host, path and html (bytes) rows."""
    for batch in batches:
        rows, markers, places, tokens = [], [], [], []

        def found() -> pa.RecordBatch:
            pages = batch.select(list(PAGE_COLS)).take(pa.array(rows, pa.int32()))
            columns = [pa.array(markers, pa.int32()), pa.array(places, pa.int32()), pa.array(tokens, pa.string())]
            return pa.RecordBatch.from_arrays([*pages.columns, *columns], [*PAGE_COLS, "marker", "pos", "token"])

        for row, html in enumerate(batch.column("html").to_pylist()):
            for marker, place, token in scan_tokens(html or b""):
                rows.append(row)
                markers.append(marker)
                places.append(place)
                tokens.append(token)
            if len(rows) >= TOKENS_PER_BATCH:
                yield found()
                rows, markers, places, tokens = [], [], [], []
        yield found()


def link_candidates(pages: DataFrame) -> DataFrame:
    """Every candidate link token of every page, one scan per marker.

    One row per token: ``page_id``, ``host``, ``path`` of the page, the
    ``marker`` index, the token's 0-based offset ``pos`` in the normalised
    text and the ``token`` itself (possibly empty).
    """
    raw = pages.select(*PAGE_COLS, F.col("html").cast("binary").alias("html"))
    schema = T.StructType(raw.schema.fields[: len(PAGE_COLS)])
    schema = schema.add("marker", "integer").add("pos", "integer").add("token", "string")
    return raw.mapInArrow(_scan_pages, schema)


def validate_links(
    candidates: DataFrame,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    blocked: Sequence[str] = DEFAULT_BLOCKED,
) -> DataFrame:
    """Label each candidate with the first link rule it fails, or ``ok``."""
    return candidates.withColumn("verdict", link_verdict(F.col("token"), suffixes, blocked))


def filter_domains(candidates: DataFrame, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> DataFrame:
    """Keep candidates whose token host ends in an allowed suffix."""
    return candidates.where(domain_ok(url_host(F.col("token")), suffixes))


def filter_file_types(candidates: DataFrame, blocked: Sequence[str] = DEFAULT_BLOCKED) -> DataFrame:
    """Drop candidates whose token contains a blocked file type anywhere."""
    return candidates.where(~blocked_type(F.col("token"), blocked))


def _resolve_root_relative(token, host):
    # A token starting with exactly one '/' is taken relative to the page's
    # host; '//x' (scheme-relative) and other relative forms are left alone.
    return F.when(
        F.startswith(token, F.lit("/")) & ~F.startswith(token, F.lit("//")),
        F.concat(host, token),
    ).otherwise(token)


def links_from_candidates(
    candidates: DataFrame,
    keep: Sequence[str] = PAGE_COLS,
    follow_relative: bool = False,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    blocked: Sequence[str] = DEFAULT_BLOCKED,
) -> DataFrame:
    """Valid candidates split into ``dst_host`` and ``dst_path``."""
    token = F.col("token")
    if follow_relative:
        token = _resolve_root_relative(token, F.col("host"))
    return (
        candidates.withColumn("_t", token)
        .where(link_verdict(F.col("_t"), suffixes, blocked) == "ok")
        .select(
            *keep,
            "marker",
            "pos",
            url_host(F.col("_t")).alias("dst_host"),
            url_path(F.col("_t")).alias("dst_path"),
        )
    )


def extract_links(
    pages: DataFrame,
    follow_relative: bool = False,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    blocked: Sequence[str] = DEFAULT_BLOCKED,
) -> DataFrame:
    """Each page's ordered table of valid outgoing links.

    With ``follow_relative`` a token starting with a single ``/`` is first
    prefixed with the page's host, so root-relative links are kept too.
    """
    return links_from_candidates(link_candidates(pages), PAGE_COLS, follow_relative, suffixes, blocked)


def is_internal(dst_host, host):
    return (dst_host == "") | (dst_host == host)


def classify_links(links: DataFrame) -> DataFrame:
    """Mark each link internal (same host or no host) or external."""
    return links.withColumn("is_internal", is_internal(F.col("dst_host"), F.col("host")))


def internal_links(links: DataFrame) -> DataFrame:
    return links.where(is_internal(F.col("dst_host"), F.col("host")))


def external_links(links: DataFrame) -> DataFrame:
    return links.where(~is_internal(F.col("dst_host"), F.col("host")))


def page_edges(links: DataFrame) -> DataFrame:
    """Distinct internal links of each page, at their first occurrence.

    One row per (host, path, dst_path) with the ``marker`` and ``pos`` of the
    first occurrence in link order and ``copies``, the link rows it stands
    for.  A self-link is kept.
    """
    return (
        internal_links(links)
        .groupBy("host", "path", "dst_path")
        .agg(F.min(link_order_key()).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("host", "path", "dst_path", *order_key_parts(F.col("_first")), "copies")
    )


def link_order_key(marker: str = "marker", pos: str = "pos"):
    """(marker, pos) packed in one long, so that ordering aggregates stay
    in Spark's hash aggregation with fixed-width buffers."""
    return F.col(marker).cast("long") * F.lit(1 << 32) + F.col(pos).cast("long")


def order_key_parts(key):
    return [
        F.shiftright(key, 32).cast("int").alias("marker"),
        key.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("pos"),
    ]
