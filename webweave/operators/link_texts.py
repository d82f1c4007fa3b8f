"""The words with which pages link to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webweave.functions.links import MARKERS, marker_tokens, normalize_text
from webweave.functions.responses import body
from webweave.operators.links import links_from_candidates
from webweave.plans.search_index import MARKUP

_SPACE = r"[ \t\r\n]"
# All markup but the tags at which a link's text starts or ends.
_OTHER_MARKUP = rf"(?is)(<a{_SPACE}[^>]*>|</a>)|{MARKUP}"
# Once other markup is gone, every '<' outside a tag starts or ends a link.
_LINK = rf"(?i)<a{_SPACE}[^>]*>[^<]*"
_HREF = rf'(?i)\A<a[^>]*?{_SPACE}href{_SPACE}*={_SPACE}*"([^">]*)"'


def link_texts(snapshot: DataFrame) -> DataFrame:
    """``dst_host, dst_path, link_text, linking_pages, linking_sites``.

    A link's text runs from its ``<a>`` tag to the next one or to ``</a>``, with
    other tags, comments, scripts and styles read as a space, runs of white space
    as one, in small letters.  Its target follows the link rules; links without a
    target or with blank text are left out.  Links repeated on a page count once.
    """
    answered = snapshot.where(F.coalesce("fetch_ok", F.lit(True)))
    text = F.regexp_replace(body(F.col("html")), _OTHER_MARKUP, "$1 ")
    found = answered.select("host", "path", F.explode(F.regexp_extract_all(text, F.lit(_LINK), F.lit(0))).alias("link"))
    words = F.regexp_replace(F.regexp_replace("link", r"\A[^>]*>", ""), rf"{_SPACE}+", " ")
    named = found.select("host", "path", F.lower(F.trim(words)).alias("link_text"), F.regexp_extract("link", _HREF, 1).alias("href"))
    attribute = F.concat(F.lit('href="'), F.col("href"), F.lit('"'))
    tokens = marker_tokens(normalize_text(attribute), MARKERS[0])
    keep = ["host", "path", "link_text"]
    candidates = named.where("link_text != '' and href != ''").select(
        *keep, F.lit(0).alias("marker"), F.explode(tokens).alias("found")
    )
    links = links_from_candidates(candidates.select(*keep, "marker", "found.*"), keep)
    # Counted per site first, so that a text found everywhere needs no large set.
    target = ["dst_host", "dst_path", "link_text"]
    per_site = links.select(*target, "host", "path").distinct().groupBy(*target, "host").agg(F.count(F.lit(1)).alias("pages"))
    return per_site.groupBy(*target).agg(F.sum("pages").alias("linking_pages"), F.count(F.lit(1)).alias("linking_sites"))
