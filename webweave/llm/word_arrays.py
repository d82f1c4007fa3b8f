"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  These separators are single bytes in UTF-8, so
words are found, hashed and compared on the encoded bytes without decoding.
Texts are handled in blocks of about a megabyte; one longer text is a block of
its own, whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATORS = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E6C63D0876A9A47)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a one-to-one mapping)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands.

    Every byte is mixed together with its place in the word before the sum, so
    no two letters can cancel out, whatever pattern they stand in.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")), first + 1)
        here = starts[first:last] - base
        size = int(ends[last - 1] - base)
        place = np.arange(1, size + 1) - np.repeat(here, np.diff(here, append=size))
        values = mix(((place.astype(np.uint64) << np.uint64(8)) | data[base : base + size]) * _BASE)
        values[_IS_SEPARATOR[data[base : base + size]]] = 0
        hashes[first:last] = np.add.reduceat(values, here)
        first = last
    return mix(hashes)


@dataclass
class Block:
    """Some consecutive texts: their bytes and the words in them."""

    first_row: int
    data: np.ndarray  # the texts' bytes with one space after each
    text_start: np.ndarray  # byte offset of each text, and of the end
    word_start: np.ndarray
    word_end: np.ndarray
    hashes: np.ndarray
    first_word: np.ndarray  # index of each text's first word, and the word count

    @property
    def texts(self) -> int:
        return len(self.text_start) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first_word))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        running = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=running[1:])
        return np.diff(running[self.text_start])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        if len(self.hashes) < size:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        hashes = combine(self.hashes, size)
        first = np.arange(len(hashes))
        inside = first + size <= np.repeat(self.first_word[1:], np.diff(self.first_word))[: len(hashes)]
        return first[inside], hashes[inside]


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive hashes, in order."""
    count = len(hashes) - size + 1
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= _BASE
        total += hashes[k : k + count]
    return mix(total)


def blocks(texts: list[bytes | None], lower: bool = False) -> Iterator[Block]:
    """The texts in blocks; a null text counts as empty."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last] or b"") <= BLOCK_BYTES):
            size += len(texts[last] or b"") + 1
            last += 1
        part = [t or b"" for t in texts[first:last]]
        data = np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8)
        if lower:
            data = _LOWER[data]
        text_start = np.zeros(len(part) + 1, dtype=np.int64)
        np.cumsum([len(t) + 1 for t in part], out=text_start[1:])
        separator = np.ones(len(data) + 1, dtype=bool)
        separator[1:] = _IS_SEPARATOR[data]
        edges = np.flatnonzero(separator[1:] != separator[:-1])
        starts, ends = edges[::2], edges[1::2]
        first_word = np.searchsorted(starts, text_start)
        yield Block(first, data, text_start, starts, ends, _hash_words(data, starts, ends), first_word)
        first = last


def map_texts(
    df: DataFrame,
    keep: list[str],
    text_col: str,
    function: Callable[[pa.RecordBatch, list[bytes | None]], Iterable[pa.RecordBatch]],
    schema: T.StructType | str,
) -> DataFrame:
    """Run ``function`` over Arrow batches of the ``keep`` columns and the texts' bytes."""
    rows = df.select(*[F.col(c) for c in keep], F.col(text_col).cast("string").cast("binary").alias("_bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch, batch.column(batch.num_columns - 1).to_pylist())

    return rows.mapInArrow(run, schema)
