"""Text quality by the votes of the most similar labelled documents.

A document is described by how its characters follow each other (letters by
case, digits, white space and each punctuation mark) and by how often it repeats
words and phrases.  Counts are weighted as in latent semantic analysis and
projected on the main directions of a labelled sample.  The sample's vectors go
to every task, which computes all cosines in blocks and lets the nearest
labelled documents vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.llm.labels import held_out, training_texts
from webweave.llm.word_arrays import Block, blocks, map_texts
from webweave.sources.tables import table_path

TERMS = 1024
REPEATS = 3
DIMENSIONS = 48


def _character_kinds() -> np.ndarray:
    """Small letters, capitals, digits, bytes beyond ASCII, control characters,
    and every punctuation mark for itself."""
    kinds = np.full(256, 3, dtype=np.int64)
    kinds[:32] = 4
    for first, last, kind in (("a", "z", 0), ("A", "Z", 1), ("0", "9", 2)):
        kinds[ord(first) : ord(last) + 1] = kind
    marks = [c for c in range(32, 127) if not chr(c).isalnum()]
    kinds[marks] = 5 + np.arange(len(marks))
    return kinds


_KINDS = _character_kinds()


def describe(block: Block) -> np.ndarray:
    """One row of weighted counts for each text of the block."""
    kinds = _KINDS[block.data]
    triples = np.zeros(len(kinds), dtype=np.int64)
    triples[: len(kinds) - 2] = (kinds[:-2] * 1681 + kinds[1:-1] * 41 + kinds[2:]) * 40503 % 65521 % (TERMS - REPEATS)
    counts = np.zeros((block.texts, TERMS), dtype=np.float32)
    text_of_word = block.text_of_word()
    words = np.maximum(np.diff(block.first_word), 1)
    for i in range(block.texts):
        start, end = block.text_start[i], block.text_start[i + 1] - 1
        if end > start:
            counts[i, : TERMS - REPEATS] = np.bincount(triples[start:end], minlength=TERMS - REPEATS) * (1000 / (end - start))
    for column, size in enumerate((1, 2, 8)):
        # Words equal to the one before; phrases of two and eight words found earlier.
        first, hashes = block.windows(size) if size > 1 else (np.arange(len(block.hashes)), block.hashes)
        text = text_of_word[first]
        if size == 1:
            again = np.zeros(len(first), dtype=bool)
            again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        else:
            again = np.ones(len(first), dtype=bool)
            again[np.unique(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]] = False
        counts[:, TERMS - REPEATS + column] = 1000 * np.bincount(text[again], minlength=block.texts) / words
    return np.log1p(counts)


@dataclass
class Voters:
    """Labelled documents as unit vectors, and the way to project others."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest voters."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        scores = np.empty(len(counts))
        for at in range(0, len(counts), 1024):
            cosines = self.project(counts[at : at + 1024]) @ self.vectors.T
            near = np.argpartition(-cosines, min(self.neighbours, cosines.shape[1]) - 1, axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64) ** 4
            scores[at : at + 1024] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return scores


def fit_voters(sample: DataFrame, neighbours: int = 15) -> Voters:
    """Fit on ``text, label`` rows, whose number the caller bounds.

    Tasks turn the texts into counts; only those reach the driver."""

    def count(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        rows = [row.tobytes() for block in blocks(texts) for row in describe(block)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "counts"])

    rows = map_texts(sample, ["label"], "text", count, "label int, counts binary").toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), dtype=np.float32).reshape(-1, TERMS)
    labels = rows["label"].to_numpy().astype(np.float64)
    if not len(labels):
        return Voters(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), labels, neighbours)
    found = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(counts)) / (1 + found)) + 1).astype(np.float32)
    values, directions = np.linalg.eigh((counts * weights).T @ (counts * weights))
    directions = directions[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    voters = Voters(weights, directions, np.empty(0), labels, neighbours)
    voters.vectors = voters.project(counts)
    return voters


def score_documents(documents: DataFrame, voters: Voters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; null and empty texts are scored like others."""
    shared = documents.sparkSession.sparkContext.broadcast(voters)

    def score(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        scores = [shared.value.score(describe(block)) for block in blocks(texts)]
        if scores:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, ["doc_id"], "text", score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str, per_class: int = 1500) -> DataFrame:
    """Score all documents of the folder, after learning from at most
    ``per_class`` documents of either quality label outside the test fold."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    test = held_out("doc_id", 3, 1)
    voters = fit_voters(training_texts(documents, labels, "quality", test, per_class))
    scored = score_documents(documents, voters)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
