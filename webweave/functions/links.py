"""The link scanner: column expressions, and a scan of whole pages as bytes.

The crawler reads links out of a page by normalising the whole raw response
(status line and headers included) and then scanning it once per marker.
The expressions reproduce those rules with built-in functions.  Scanning every
page for all markers takes them many steps per token, so ``scan_tokens`` does
that on a page's bytes.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from webweave.functions.urls import url_host

# Link markers, in scan order; a token's marker is its index in this list.
MARKERS = ('href="', 'href = "', "http://", "https://")

# Characters that end a token.
TERMINATORS = '"#?, '

# Host suffixes a link must end in (the crawler's allowed domains).
DEFAULT_SUFFIXES = (".com", ".pk", ".edu", ".net", ".co", ".org", ".me")

# Substrings that mark a link as a blocked file type, anywhere in the link.
DEFAULT_BLOCKED = (".css", ".js", ".pdf", ".png", ".jpeg", ".jpg", ".ico")

# Verdicts of the link rules, in the order the rules are checked.
VERDICTS = ("empty", "no_host", "domain", "type", "mailto", "ok")

# Everything outside these characters is deleted from a response before the
# scan (a run of deleted characters is removed in one match).  They are listed
# one by one because Java looks single characters up in one table, but tests
# ranges such as a-z in turn for every character of every page.
_ALLOWED = string.ascii_letters + string.digits + '.,/":#?+_= '
_DISALLOWED = f"[^{_ALLOWED}-]+"

_TOKEN_END = "[" + TERMINATORS + "]"
_TOKEN_BODY = "[^" + TERMINATORS + "]*"


def normalize_text(html: Column) -> Column:
    """Turn a raw response into the text the link scanner reads.

    LF becomes a space, every character outside the allow-list is deleted
    (tabs, CR, NUL, ``<``, ``>``, ``'``, ``%``, ``&``, ``@``, ``~`` and all
    non-ASCII characters), and the rest is lower-cased.  Deleting before
    lower-casing matters: the Kelvin sign would otherwise become ``k``.
    """
    spaced = F.replace(F.coalesce(html, F.lit("")), F.lit("\n"), F.lit(" "))
    return F.lower(F.regexp_replace(spaced, _DISALLOWED, ""))


def _marker_regex(marker: str) -> str:
    # Markers hold only letters, '=', ' ', '"', ':' and '/', none of which
    # need escaping in a Java regular expression.
    return marker + "(" + _TOKEN_BODY + ")" + _TOKEN_END


# The same normalisation for UTF-8 bytes: all bytes of a non-ASCII character are
# deleted, and what is left is mapped afterwards.
_DELETED_BYTES = bytes(c for c in range(256) if chr(c) not in _ALLOWED + "-\n")
_MAPPED_BYTES = bytes.maketrans(
    b"\n" + string.ascii_uppercase.encode(), b" " + string.ascii_lowercase.encode()
)
_SCANS = [re.compile(f"{marker}({_TOKEN_BODY})".encode()) for marker in MARKERS]


def scan_tokens(html: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(marker, pos, token) of every link token of a raw response, marker by marker.

    The tokens are those of ``marker_tokens`` on the normalised text.
    """
    text = html.translate(_MAPPED_BYTES, _DELETED_BYTES)
    for marker, scan in enumerate(_SCANS):
        for match in scan.finditer(text):
            if match.end() < len(text):  # a token without a terminator is lost
                yield marker, match.start(1), match[1]


TOKEN_BLOCK = 200


def marker_tokens(text: Column, marker: str) -> Column:
    """Array of struct(pos, token) for one marker's scan of ``text``.

    The scan finds the marker left to right; each token runs up to the first
    terminator, and the next search starts at that terminator, so matches
    never overlap.  A token with no terminator after it is lost and ends the
    scan.  A regular expression that consumes marker, token and terminator
    gives exactly these matches.  ``pos`` is the 0-based offset of the token
    in ``text``: splitting the text on the same expression gives the gaps
    between matches, and each token starts after the gaps and matches before
    it plus its own marker.
    """
    pattern = _marker_regex(marker)
    tokens = F.regexp_extract_all(text, F.lit(pattern), 1)
    gaps = F.split(text, pattern, -1)
    width = len(marker)
    # Offset of token i = sum of gap lengths 0..i + i * (marker + terminator)
    # + lengths of tokens 0..i-1 + marker.  A running sum over the matches
    # carries the offset from one token to the next.
    steps = F.arrays_zip(
        F.transform(F.slice(gaps, 1, F.size(tokens)), lambda g: F.length(g)).alias("gap"),
        tokens.alias("token"),
    )
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<pos:int,token:string>>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        pos = acc["end"] + s["gap"] + F.lit(width)
        return F.struct(
            (pos + F.length(s["token"]) + F.lit(1)).alias("end"),
            F.array_append(acc["out"], F.struct(pos.alias("pos"), s["token"].alias("token"))).alias("out"),
        )

    # Appending copies an array, so the offsets are found in blocks: a block's
    # length needs no array, and then each block is placed at its own start.
    def place(found: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(found) - 1) / TOKEN_BLOCK).cast("int"))
        blocks = F.transform(
            F.sequence(F.lit(0), last), lambda k: F.slice(found, k * TOKEN_BLOCK + 1, F.lit(TOKEN_BLOCK))
        )
        return F.element_at(F.transform(F.array(blocks), starts_and_tokens), 1)

    def length(block: Column) -> Column:
        return F.aggregate(
            block, F.lit(0), lambda n, s: n + s["gap"] + F.length(s["token"]) + F.lit(width + 1)
        )

    def starts_and_tokens(blocks: Column) -> Column:
        ends = F.aggregate(
            F.transform(blocks, length),
            F.array(F.lit(0)),
            lambda acc, n: F.array_append(acc, F.element_at(acc, -1) + n),
        )
        placed = F.zip_with(
            blocks,
            F.slice(ends, 1, F.size(blocks)),
            lambda block, first: F.aggregate(
                block, F.struct(first.alias("end"), start["out"].alias("out")), step
            )["out"],
        )
        return F.flatten(placed)

    return F.element_at(F.transform(F.array(steps), place), 1)


def link_verdict(
    token: Column,
    suffixes: Sequence[str] = DEFAULT_SUFFIXES,
    blocked: Sequence[str] = DEFAULT_BLOCKED,
) -> Column:
    """The first link rule a candidate token fails, or ``ok``."""
    host = url_host(token)
    return (
        F.when(token == "", "empty")
        .when(host == "", "no_host")
        .when(~domain_ok(host, suffixes), "domain")
        .when(blocked_type(token, blocked), "type")
        .when(F.contains(token, F.lit("mailto:")), "mailto")
        .otherwise("ok")
    )


def domain_ok(host: Column, suffixes: Sequence[str] = DEFAULT_SUFFIXES) -> Column:
    """True when ``host`` is non-empty and ends in one of ``suffixes``."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | F.endswith(host, F.lit(s))
    return (host != "") & cond


def blocked_type(token: Column, blocked: Sequence[str] = DEFAULT_BLOCKED) -> Column:
    """True when ``token`` contains one of the ``blocked`` substrings."""
    cond = F.lit(False)
    for b in blocked:
        cond = cond | F.contains(token, F.lit(b))
    return cond
