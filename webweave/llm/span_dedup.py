"""Removal of long word passages that the corpus already has earlier.

Every window of, say, 20 words is an edge of a de Bruijn graph over word
sequences.  Most edges occur once and never leave their task:

- A window's anchor is the run of eight words in it with the smallest hash.
  Equal windows have equal anchors, and neighbouring windows mostly share one.
- Windows that share an anchor form a path without branches.  Spark counts the
  anchors and keeps the paths of those that occur more than once.
- Equal paths compact to their first occurrence in the corpus; all later ones
  are repeats as a whole.  Only first occurrences whose anchor has several
  different paths, where the graph branches, are looked at window by window.

The source coordinates (document, word) of what repeats go back to the texts,
which lose exactly the words that an earlier passage covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.llm.word_arrays import Block, blocks, combine, map_texts, mix
from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path

ANCHOR_WORDS = 8
POSITION_BITS = np.uint64(28)
POSITION_MASK = np.uint64((1 << 28) - 1)


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width, least = 1, values
    while width * 2 <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = size - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _paths(block: Block, window: int) -> dict[str, np.ndarray]:
    """Each run of windows with one anchor: its text, first window, number of
    windows, anchor, and a hash of all its windows."""
    first, hashes = block.windows(window)
    if not len(first):
        return {k: np.empty(0, dtype=np.int64) for k in ("text", "start", "windows", "anchor", "path")}
    anchors = combine(block.hashes, ANCHOR_WORDS)
    # The leftmost of equal anchors in a window wins: the position is part of the value.
    ranked = (anchors & ~POSITION_MASK) | (np.arange(len(anchors), dtype=np.uint64) & POSITION_MASK)
    at = (_sliding_least(ranked, window - ANCHOR_WORDS + 1)[first] & POSITION_MASK).astype(np.int64)
    at += first & ~int(POSITION_MASK)
    at += np.where(at < first, 1 << int(POSITION_BITS), 0)
    text = np.searchsorted(block.first_word, first, side="right") - 1
    new = np.ones(len(first), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(first))
    path = np.add.reduceat(mix(hashes), begin) + hashes[begin] * np.uint64(3)
    return {
        "text": text[begin],
        "start": first[begin] - block.first_word[text[begin]],
        "windows": end - begin,
        "anchor": anchors[at[begin]].view(np.int64),
        "path": path.view(np.int64),
    }


def _all_paths(documents: DataFrame, window: int, columns: list[str]) -> DataFrame:
    kinds = {"doc_id": "long", "start": "int", "windows": "int", "anchor": "long", "path": "long"}
    arrow = {"long": pa.int64(), "int": pa.int32()}

    def find(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for block in blocks(texts):
            found = _paths(block, window)
            found["doc_id"] = ids[block.first_row + found.pop("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[c]).cast(arrow[kinds[c]]) for c in columns], names=columns
            )

    return map_texts(documents, ["doc_id"], "text", find, ", ".join(f"{c} {kinds[c]}" for c in columns))


def _cover(count: int, starts: list[int], lengths: list[int]) -> np.ndarray:
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.add(starts, lengths), -1)
    return np.cumsum(change[:-1]) > 0


def _strip(text: bytes, block: Block, removed: np.ndarray) -> tuple[str, bytes]:
    """The hash of the kept words joined by spaces, and the text without the
    removed words and the white space after each."""
    if not removed.any():
        return hashlib.sha256(b" ".join(text.split())).hexdigest(), text
    words = [text[a:b] for a, b in zip(block.word_start[~removed], block.word_end[~removed])]
    after = np.append(block.word_start[1:], len(text))
    kept = [text[: block.word_start[0]]]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(text[block.word_start[a] : after[b - 1]])
    return hashlib.sha256(b" ".join(words)).hexdigest(), b"".join(kept)


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
UNFINISHED = "text string, starts array<int>, lengths array<int>, open_starts array<int>, open_windows array<int>"


def _finish(rows: DataFrame, with_text: bool) -> DataFrame:
    """Cut the removed ranges out of each text; texts with open paths are passed on."""
    names = [f.split()[0] for f in f"{RESULT}, {UNFINISHED}".split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), *[pa.list_(pa.int32())] * 4]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(at, 500).to_pylist():
                    text = row["text"] or b""
                    if row["open_starts"]:
                        rest = [row[c] for c in ("starts", "lengths", "open_starts", "open_windows")]
                        out.append((row["doc_id"], None, None, None, None, text.decode(errors="replace"), *rest))
                        continue
                    if row["starts"]:
                        block = next(blocks([text]))
                        removed = _cover(len(block.hashes), row["starts"], row["lengths"])
                        digest, kept = _strip(text, block, removed)
                        count, gone = len(removed), int(removed.sum())
                    else:
                        words = text.split()
                        digest, kept, count, gone = hashlib.sha256(b" ".join(words)).hexdigest(), text, len(words), 0
                    kept = kept.decode(errors="replace") if with_text else None
                    out.append((row["doc_id"], count, gone, digest, kept, None, None, None, None, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    ranges = ["starts", "lengths", "open_starts", "open_windows"]
    rows = rows.select("doc_id", F.col("text").cast("binary").alias("text"), *ranges)
    return rows.mapInArrow(finish, f"{RESULT}, {UNFINISHED}")


def remove_repeated_spans(
    documents: DataFrame, window: int = 20, with_text: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every document with an id.

    A word goes if it lies in a run of ``window`` words that also starts earlier:
    in a document with a smaller id, or further ahead in the same one.  Runs are
    judged on the texts as given.  ``kept_sha256`` is taken over the kept words
    joined by one space.  ``kept_text`` keeps the white space between kept words
    as it was; it is null without ``with_text``.  Null texts count as empty, and
    shorter texts than a window stay whole.  Other columns are not read.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "repeated-spans")
    documents = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).where("doc_id is not null")

    repeated = _all_paths(documents, window, ["anchor"]).groupBy("anchor").count().where("count > 1").select("anchor")
    paths = _all_paths(documents, window, ["doc_id", "start", "windows", "anchor", "path"]).join(
        repeated, "anchor", "left_semi"
    )
    paths = write_table(paths, f"{folder}/paths")

    earliest = paths.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_doc"))
    # A path can occur more than once in its first document.
    first = (
        paths.join(earliest, ["anchor", "path"])
        .where("doc_id = first_doc")
        .groupBy("anchor", "path")
        .agg(F.min("doc_id").alias("first_doc"), F.min("start").alias("first_start"))
    )
    first = write_table(first, f"{folder}/first")
    branches = first.groupBy("anchor").count().where("count > 1").select("anchor", F.lit(True).alias("branches"))
    placed = paths.join(first.join(branches, "anchor", "left"), ["anchor", "path"])
    is_first = (F.col("doc_id") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    placed = placed.select("doc_id", "start", "windows", is_first.alias("is_first"), "branches").where(
        "not is_first or branches"
    )
    ranges = placed.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("is_first"), F.struct("start", "windows"))).alias("whole"),
        F.collect_list(F.when(F.col("is_first"), F.struct("start", "windows"))).alias("open"),
    )
    ranges = ranges.select(
        "doc_id",
        F.col("whole.start").alias("starts"),
        F.transform("whole.windows", lambda n: n + F.lit(window - 1)).alias("lengths"),
        F.col("open.start").alias("open_starts"),
        F.col("open.windows").alias("open_windows"),
    )
    done = _finish(documents.join(ranges, "doc_id", "left"), with_text)
    # Whole texts lie here until the result is read, so they are packed tightly.
    done.write.option("compression", "zstd").parquet(f"{folder}/done")
    done = spark.read.schema(done.schema).parquet(f"{folder}/done")
    unfinished = done.where("text is not null")

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = next(blocks([row["text"]]))
                hashes = block.windows(window)[1]
                at = np.concatenate([np.arange(s, s + n) for s, n in zip(row["open_starts"], row["open_windows"])])
                columns = [pa.array(np.full(len(at), row["doc_id"])), pa.array(at.astype(np.int32)), pa.array(hashes[at].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "edge"])

    edges = unfinished.select("doc_id", F.col("text").cast("binary").alias("text"), "open_starts", "open_windows")
    edges = edges.mapInArrow(open_windows, "doc_id long, start int, edge long")
    edges = write_table(edges, f"{folder}/edges")
    lowest = edges.groupBy("edge").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = edges.join(lowest, "edge")
    inside = known.where("doc_id = first_doc").groupBy("edge").agg(F.min("start").alias("first_start"))
    later = known.join(inside, "edge").where("doc_id <> first_doc or start <> first_start")
    later = later.groupBy("doc_id").agg(F.collect_list("start").alias("more"))
    rest = unfinished.select("doc_id", "text", "starts", "lengths").join(later, "doc_id", "left")
    more = F.coalesce("more", F.array().cast("array<int>"))
    rest = rest.select(
        "doc_id", "text",
        F.concat("starts", more).alias("starts"),
        F.concat("lengths", F.transform(more, lambda _: F.lit(window))).alias("lengths"),
        F.lit(None).cast("array<int>").alias("open_starts"),
        F.lit(None).cast("array<int>").alias("open_windows"),
    )
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
    return done.where("text is null").select(*columns).union(_finish(rest, with_text).select(*columns))


def span_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages from the folder's documents; give counts and hashes."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_spans(documents, window=20, with_text=False).drop("kept_text")
