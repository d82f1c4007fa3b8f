"""The problems of every stored page, as its site's owner would list them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.functions.responses import status_code
from webweave.session import large, new_work_dir, write_table

# From the '>' after the first '<title' to the next '</title'.  The first group
# is never tried at another place, so a page full of open titles is read once.
_TITLE = r"(?is)\A(?>.*?<title)[^>]*+>(.*?)</title"


def page_title(html: Column) -> Column:
    """A page's title with single spaces; empty if it is missing, unclosed or blank."""
    return F.trim(F.regexp_replace(F.regexp_extract(html, _TITLE, 1), r"[ \t\r\n]+", " "))


def site_audit(
    spark: SparkSession,
    snapshot: DataFrame,
    links: DataFrame,
    checked: DataFrame,
    unreachable: DataFrame,
    work_dir: str | None = None,
) -> DataFrame:
    """One row per problem: ``host, path, problem, detail``.

    - ``unreachable``: no walk from the site's root finds the page.
    - ``failed``: the page did not answer; only ``unreachable`` may stand beside it.
    - ``error``: it answered with the status in ``detail``, 400 or more.
    - ``broken_link``: it links to the page in ``detail``, which fails, answers with
      an error or redirects in a circle.
    - ``no_title``, ``shared_title``: a page below status 300 without a title, or
      with the title in ``detail`` that another such page of its host has too.

    ``checked`` is the outcome of every linked page, ``unreachable`` the pages that
    are cut off.  Page texts are read once, for their status and title.
    """
    facts = snapshot.select(
        "host",
        "path",
        F.coalesce("fetch_ok", F.lit(True)).alias("answered"),
        status_code(F.col("html")).alias("status"),
        page_title(F.col("html")).alias("title"),
    )
    facts = write_table(facts, work_dir or new_work_dir(spark, "site-audit"))
    answered = facts.where("answered")

    def problems(pages: DataFrame, problem: str, detail: Column | None = None) -> DataFrame:
        return pages.select("host", "path", F.lit(problem).alias("problem"), (F.lit("") if detail is None else detail).alias("detail"))

    broken = checked.where(F.col("outcome").isin("failed", "error", "loop")).select(
        F.col("host").alias("dst_host"), F.col("path").alias("dst_path")
    )
    # Few targets are broken: links to others fall away before they are made distinct.
    bad_links = (
        links.select("host", "path", "dst_host", "dst_path")
        .join(large(broken), ["dst_host", "dst_path"], "left_semi")
        .distinct()
        .join(large(answered), ["host", "path"], "left_semi")
    )
    titled = answered.where(F.coalesce(F.col("status") < 300, F.lit(True)))
    shared = titled.where("title != ''").groupBy("host", "title").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
    parts = [
        problems(unreachable, "unreachable"),
        problems(facts.where("not answered"), "failed"),
        problems(answered.where("status >= 400"), "error", F.col("status").cast("string")),
        problems(bad_links, "broken_link", F.concat("dst_host", "dst_path")),
        problems(titled.where("title = ''"), "no_title"),
        problems(titled.join(large(shared), ["host", "title"], "left_semi"), "shared_title", F.col("title")),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
