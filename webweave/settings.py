"""Crawl settings and their validation.

The limits mean what the crawler's settings file meant:

* ``pages_limit``: successful page visits per site; -1 is unlimited, 0 none.
* ``depth_limit``: hops between sites; sites at the limit are reported but
  not expanded; 0 is the seeds only.
* ``linked_sites_limit``: new sites each site may add to the queue.
* ``crawl_delay_ms``: pause before each request other than a site's root.
* ``max_threads``: kept for settings files; Spark owns the parallelism.
"""

from __future__ import annotations

from dataclasses import dataclass

# Validation messages, checked in this order.
DELAY_NEGATIVE = "Crawl delay cannot be negative"
THREADS_NOT_POSITIVE = "Max threads must be positive"
DEPTH_NEGATIVE = "Depth limit cannot be negative"
PAGES_BELOW_MINUS_ONE = "Pages limit cannot be less than -1"
LINKED_NEGATIVE = "Linked sites limit cannot be negative"
NO_START_URLS = "No start URLs provided"
INVALID_INTEGER = "Invalid integer"
INSUFFICIENT_URLS = "Insufficient URLs in config file"


@dataclass(frozen=True)
class CrawlSettings:
    crawl_delay_ms: int = 1000
    max_threads: int = 10
    depth_limit: int = 10
    pages_limit: int = 10
    linked_sites_limit: int = 10

    def error(self) -> str | None:
        """The first failing check's message, or None when valid."""
        if self.crawl_delay_ms < 0:
            return DELAY_NEGATIVE
        if self.max_threads <= 0:
            return THREADS_NOT_POSITIVE
        if self.depth_limit < 0:
            return DEPTH_NEGATIVE
        if self.pages_limit < -1:
            return PAGES_BELOW_MINUS_ONE
        if self.linked_sites_limit < 0:
            return LINKED_NEGATIVE
        return None

    def validate(self) -> CrawlSettings:
        msg = self.error()
        if msg:
            raise ValueError(msg)
        return self


DEFAULT = CrawlSettings()
# Settings of the crawler's shipped settings file.
SHIPPED = CrawlSettings(crawl_delay_ms=500, depth_limit=6, pages_limit=10, linked_sites_limit=6)
# A small depth and quota, so that both limits cut the crawl.
TIGHT = CrawlSettings(crawl_delay_ms=500, depth_limit=3, pages_limit=10, linked_sites_limit=2)


def check_pages_limit(pages_limit: int) -> int:
    if pages_limit < -1:
        raise ValueError(PAGES_BELOW_MINUS_ONE)
    return pages_limit


def check_depth_limit(depth_limit: int) -> int:
    if depth_limit < 0:
        raise ValueError(DEPTH_NEGATIVE)
    return depth_limit


def check_linked_sites_limit(limit: int) -> int:
    if limit < 0:
        raise ValueError(LINKED_NEGATIVE)
    return limit


def check_crawl_delay(delay: int) -> int:
    if delay < 0:
        raise ValueError(DELAY_NEGATIVE)
    return delay
