"""Text reports of site summaries, in the crawler's console layout.

Each report is one block: eight header lines, then, when the site has
visited pages, a tab-separated list of them.  Times print with three
decimals, rounded half up; a missing time prints as -1.000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_ms(x: Column) -> Column:
    """Three decimals, half up; null prints as -1.000."""
    return F.format_string("%.3f", F.coalesce(x, F.lit(-1.0)))


def _legacy_times(visits: Column) -> tuple[Column, Column, Column]:
    """Min, max and mean from a visit list, the console's way (-1 for gaps)."""
    values = F.transform(visits, lambda v: F.coalesce(v["response_ms"], F.lit(-1.0)))
    n = F.size(values)
    # 1-based index of the last -1, 0 when there is none.
    last_gap = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when((i <= n) & (F.element_at(values, i) == F.lit(-1.0)), i).otherwise(acc),
    )
    after = F.slice(values, last_gap + 1, F.greatest(n - last_gap, F.lit(0)))
    minimum = F.when(n == 0, F.lit(-1.0)).when(F.size(after) == 0, F.lit(-1.0)).otherwise(F.array_min(after))
    maximum = F.when(n == 0, F.lit(-1.0)).otherwise(F.array_max(values))
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    mean = F.when(n == 0, F.lit(-1.0)).otherwise(total / n)
    return minimum, maximum, mean


def _report(summary: DataFrame, legacy: bool) -> Column:
    visits = F.col("visited_pages")
    if legacy:
        lo, hi, mean = _legacy_times(visits)
        linked = F.col("has_linked_sites")
    else:
        lo, hi, mean = F.col("min_response_ms"), F.col("max_response_ms"), F.col("avg_response_ms")
        linked = F.col("linked_site_count")
    header = F.format_string(
        "Website: %s\nDepth (distance from the starting pages): %d\nNumber of Pages Discovered: %d\n"
        "Number of Pages Failed to Discover: %d\nNumber of Linked Sites: %d\n"
        "Min. Response Time: %sms\nMax. Response Time: %sms\nAverage Response Time: %sms\n",
        F.col("host"),
        F.col("depth"),
        F.col("pages_visited"),
        F.col("pages_failed"),
        linked,
        format_ms(lo),
        format_ms(hi),
        format_ms(mean),
    )
    lines = F.transform(visits, lambda v: F.concat(format_ms(v["response_ms"]), F.lit("ms\t"), v["url"], F.lit("\n")))
    listing = F.when(
        F.col("pages_visited") > 0,
        F.concat(F.lit("List of visited pages:\nResponse Time\tURL\n"), F.array_join(lines, "")),
    ).otherwise(F.lit(""))
    return F.concat(header, listing)


def site_report(summary: DataFrame, legacy: bool = False) -> DataFrame:
    """(host, report) for each summary row; ``legacy`` prints the 0/1
    linked-site flag and the console's -1 time rules."""
    keep = [c for c in ("run", "profile", "host", "visit_order") if c in summary.columns]
    return summary.select(*keep, _report(summary, legacy).alias("report"))


def write_reports(reports: DataFrame, path: str, order_col: str | None = None, group_col: str | None = None) -> None:
    """Write report blocks as text files; with ``order_col`` the files read
    in that order, block after block.  With ``group_col`` each of its values
    gets a folder of its own."""
    groups = []
    if group_col:
        # Spark sorts again by a partition column that may be null.
        reports = reports.withColumn(group_col, F.coalesce(group_col, F.lit("")))
        groups = [group_col]
    out = reports.orderBy(*groups, order_col) if order_col else reports
    # The text writer ends every row with a newline; each block already
    # ends with one, so it is dropped to keep the blocks back to back.
    block = F.expr("substring(report, 1, length(report) - 1)")
    out.select(block.alias("value"), *groups).write.mode("overwrite").partitionBy(*groups).text(path)
