"""Column expressions for URLs: host and path splitting and page keys.

All functions take and return ``pyspark.sql.Column`` objects, so they run
inside the JVM's generated code and can be used in batch and streaming
queries alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _after_scheme(url: Column) -> Column:
    """The URL without a leading lower-case ``http://`` or ``https://``.

    Anything else (upper case, ``ftp:``, ``//``) stays part of the host.
    """
    return (
        F.when(F.startswith(url, F.lit("https://")), F.substring(url, 9, 1 << 30))
        .when(F.startswith(url, F.lit("http://")), F.substring(url, 8, 1 << 30))
        .otherwise(url)
    )


def url_host(url: Column) -> Column:
    """Host of a URL by the crawler's rule.

    Skip a lower-case ``http://`` or ``https://`` prefix, then take the text
    up to (not including) the first ``/``.  Ports, queries and upper case
    stay; the host may be empty.  String functions only, no regular
    expression: this runs once per link candidate.
    """
    return F.substring_index(_after_scheme(url), "/", 1)


def url_path(url: Column) -> Column:
    """Path of a URL by the crawler's rule.

    ``/`` when no ``/`` follows the host, otherwise the text from that ``/``
    on with its leading run of slashes reduced to one.
    """
    rest = _after_scheme(url)
    slash = F.instr(rest, "/")
    after_host = F.substring(rest, slash, 1 << 30)
    stripped = F.ltrim(after_host, F.lit("/"))
    return F.when(slash == 0, F.lit("/")).otherwise(F.concat(F.lit("/"), stripped))


def clean_url(url: Column) -> Column:
    """The URL a page is stored under: trimmed, lower-cased, cut at ? or #."""
    trimmed = F.regexp_replace(url, r"^\s+|\s+$", "")
    return F.regexp_extract(F.lower(trimmed), r"^[^?#]*", 0)


def seed_host(url: Column) -> Column:
    """Host of a typed start URL: trimmed and lower-cased, then the host rule."""
    trimmed = F.regexp_replace(url, r"^\s+|\s+$", "")
    return url_host(F.lower(trimmed))
