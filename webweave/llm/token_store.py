"""Token ids stored in patched frame-of-reference blocks.

Ids are cut into blocks of 256.  A block keeps its smallest id, and every id's
distance from it in as many bits as nine tenths of the distances need.  Larger
distances are outliers: their remaining high bits stand in a list beside the
block.  An index of block starts lets a reader decode one block alone.

A stored table has one row for a group of consecutive documents, with their
ids, lengths and blocks.  It is a Parquet table, so that Spark commits whole
files only and reads them from any storage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.llm.token_ids import encoder, tokenizer_path
from webweave.session import new_work_dir
from webweave.sources.tables import table_path

BLOCK = 256
WIDTH_PERCENTILE = 90
GROUP_IDS = 1 << 16
STORED = (
    "part int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, blocks binary"
)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as patched frame-of-reference blocks."""
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    padded[: len(ids)] = ids
    table = padded.reshape(count, BLOCK)
    smallest = table.min(axis=1) if count else np.empty(0, dtype=np.uint32)
    distance = table - smallest[:, None]
    rank = BLOCK * WIDTH_PERCENTILE // 100
    usual = np.partition(distance, rank, axis=1)[:, rank] if count else smallest
    widths = _bit_length(usual)
    starts = np.zeros(count + 1, dtype=np.uint32)
    np.cumsum(widths.astype(np.uint32) * (BLOCK // 8), out=starts[1:])
    packed = np.empty(int(starts[-1]), dtype=np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = (distance[rows][:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        size = int(width) * BLOCK // 8
        packed[starts[rows][:, None] + np.arange(size)] = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1)
    high = distance.astype(np.uint64) >> widths[:, None].astype(np.uint64)
    block, position = np.nonzero(high)
    outlier_starts = np.searchsorted(block, np.arange(count + 1)).astype(np.uint32)
    return b"".join(
        [
            np.array([len(ids), len(block)], dtype="<u4").tobytes(),
            smallest.astype("<u4").tobytes(),
            starts.astype("<u4").tobytes(),
            outlier_starts.astype("<u4").tobytes(),
            high[block, position].astype("<u4").tobytes(),
            widths.tobytes(),
            position.astype(np.uint8).tobytes(),
            packed.tobytes(),
        ]
    )


def unpack_ids(data: bytes, only_block: int | None = None) -> np.ndarray:
    """The ids of packed blocks, or of one block found through the index."""
    total, outliers = (int(x) for x in np.frombuffer(data, "<u4", 2))
    count = -(-total // BLOCK)
    at = 8

    def take(kind: str, size: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, size, at)
        at += found.nbytes
        return found

    smallest, starts, outlier_starts = take("<u4", count), take("<u4", count + 1), take("<u4", count + 1)
    high, widths, position = take("<u4", outliers), take("u1", count), take("u1", outliers)
    first, last = (0, count) if only_block is None else (only_block, only_block + 1)
    distance = np.zeros((last - first, BLOCK), dtype=np.uint32)
    packed = np.frombuffer(data, np.uint8, int(starts[last] - starts[first]), at + int(starts[first]))
    starts = starts[first:last] - starts[first]
    for width in np.unique(widths[first:last]):
        if width:
            rows = np.flatnonzero(widths[first:last] == width)
            size = int(width) * BLOCK // 8
            bits = np.unpackbits(packed[starts[rows][:, None] + np.arange(size)], axis=1).reshape(len(rows), BLOCK, width)
            for bit in range(width):
                distance[rows] |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
    chosen = slice(int(outlier_starts[first]), int(outlier_starts[last]))
    block = np.repeat(np.arange(last - first), np.diff(outlier_starts[first : last + 1]))
    distance[block, position[chosen]] |= high[chosen] << widths[first:last][block].astype(np.uint32)
    ids = (distance + smallest[first:last, None]).reshape(-1)
    return ids[: total - first * BLOCK]


def write_token_table(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, add ``end_id`` and store all ids in ``id_col`` order.

    Documents are range-partitioned by id, so that partitions follow each other
    in order.  A null text counts as empty and has the end id only.  A row
    without an id sorts first.  Other columns are not read.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        found: list[bytes] = []
        size = 0

        def group() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), dtype="<u4")
            values = [[part], [first], [len(ids)], [doc_ids], [[len(x) // 4 for x in found]], [pack_ids(ids)]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "first_id", "n_ids", "doc_ids", "lengths", "blocks"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.append(encode(text.as_py() or "") + end)
                doc_ids.append(doc_id)
                size += len(found[-1]) // 4
                if size >= GROUP_IDS:
                    yield group()
                    first += size
                    doc_ids, found, size = [], [], 0
        if found:
            yield group()

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(store, STORED).write.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids stored before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    stored = spark.read.schema(STORED).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["blocks"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                columns = [
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first_id"], pa.int64()),
                    pa.array(ends - starts, pa.int64()),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "start", "n_tokens", "ids"])

    texts = stored.mapInArrow(unpack, "part int, doc_id long, start long, n_tokens long, ids binary")
    # One count for each written partition.
    sizes = sorted(stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before = np.cumsum([0] + [s["n"] for s in sizes]).tolist()
    offsets = spark.createDataFrame([(s["part"], b) for s, b in zip(sizes, before)], "part int, before long")
    return texts.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def stored_token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store the ids of all documents of the folder, read them back and give
    each document's place and the crc32 of its ids."""
    path = new_work_dir(spark, "token-ids")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_table(documents, path, tokenizer or tokenizer_path(), end_id=2)
    stored = read_token_table(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
