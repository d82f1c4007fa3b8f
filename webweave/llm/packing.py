"""Packing documents into token sequences of a fixed length.

Best-two-fit: a sequence is filled with the longest piece that fits, again and
again.  When nothing more fits, its shortest piece is replaced by the two
unpacked pieces that together fill the gap and the piece's place best, if they
fill it better.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.llm.token_ids import encoder, tokenizer_path
from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SHARD_PIECES = 3000


def fill_sequences(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Piece lengths of each sequence; every given length is used once."""
    stock = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    left = len(lengths)
    sequences = []

    def longest_up_to() -> np.ndarray:
        """For each room, the longest unpacked length that fits, or 0."""
        return np.maximum.accumulate(np.where(stock > 0, sizes, 0))

    while left:
        sequence, gap = [], capacity
        fits = longest_up_to()
        while fits[gap]:
            length = int(fits[gap])
            stock[length] -= 1
            sequence.append(length)
            gap -= length
            if not stock[length]:
                fits = longest_up_to()
        left -= len(sequence)
        shortest = sequence[-1]
        if gap and left >= 2:
            room = gap + shortest
            one = np.flatnonzero(stock[: room]).astype(np.int64)
            # The partner must be another piece: where both would be the same
            # single piece, take the next shorter length.
            other = fits[room - one]
            other = np.where((other == one) & (stock[one] < 2), fits[one - 1], other)
            both = np.where(other > 0, one + other, 0)
            best = int(np.argmax(both)) if len(both) else 0
            if len(both) and both[best] > shortest:
                stock[shortest] += 1
                stock[one[best]] -= 1
                stock[other[best]] -= 1
                sequence[-1:] = [int(one[best]), int(other[best])]
                left -= 1
        sequences.append(sequence)
    return sequences


def _pack_shard(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ignore_index=True)
    sequences = fill_sequences(pieces["length"].to_numpy(), capacity)
    sizes = np.array([len(s) for s in sequences])
    lengths = np.concatenate([np.array(s) for s in sequences])
    number = np.repeat(np.arange(len(sequences)), sizes)
    before = np.cumsum(lengths) - lengths
    offset = before - np.repeat(before[np.cumsum(sizes) - sizes], sizes)
    # The pieces stand sorted by length, as do the places once sorted.
    place = np.argsort(lengths, kind="stable")
    pieces["sequence_id"] = pieces["shard"].astype(np.int64) * (1 << 32) + number[place]
    pieces["offset"] = offset[place]
    filled = np.bincount(number, lengths)
    pieces["emptiest"] = number[place] == np.argmin(filled)
    return pieces.drop(columns="shard")


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ids and ``end_id``, cut only if longer than ``capacity``.

    The first piece of a cut document takes the remainder and the others are
    full.  A null text counts as empty and gives one piece with the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(stop - capacity, 0) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES)


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """One row per piece with its sequence and its offset there.

    Pieces are dealt by hash into shards of about ``SHARD_PIECES``, packed side
    by side; only lengths and ids of pieces travel, never their tokens.  The
    emptiest sequence of each shard is then packed again with those of the other
    shards.  An empty table gives no rows.  Other columns than id and text are not read.
    """
    spark = documents.sparkSession
    pieces = write_table(
        token_pieces(documents, tokenizer or tokenizer_path(), capacity, end_id), new_work_dir(spark, "pieces")
    )

    def packed(pieces: DataFrame, first: int, shards: int) -> DataFrame:
        dealt = pieces.withColumn("shard", (F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)) + first).cast("int"))
        return dealt.groupBy("shard").applyInPandas(
            lambda rows: _pack_shard(rows, capacity), f"{PIECES}, sequence_id long, offset long, emptiest boolean"
        )

    shards = max(1, pieces.count() // SHARD_PIECES)
    if shards == 1:
        return packed(pieces, 0, 1).drop("emptiest")
    once = write_table(packed(pieces, 0, shards), new_work_dir(spark, "packed"))
    left = once.where("emptiest").select(*pieces.columns)
    again = packed(left, shards, max(1, left.count() // SHARD_PIECES))
    return once.where("not emptiest").union(again).drop("emptiest")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents of the folder into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
