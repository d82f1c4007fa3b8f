"""Toxic language by a subsequence string kernel and a support vector machine.

Two words are similar when they share many subsequences of three letters, where
gaps count less the wider they are.  So "idiot" stays close to "id-iot" and to
"i.d.i.o.t".  Runs of short words are also read as one, for "i d i o t".  The words most typical of labelled toxic texts serve as Nyström
landmarks: a sentence is described by how close its words come to each, and a
linear support vector machine is trained on labelled sentences.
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

PIECE = 24  # longer words are read in overlapping pieces
DECAY = 0.7
GAPS = [(i, j) for i in range(1, 5) for j in range(1, 5) if i + j <= 5]
LEAST_SIMILAR = 0.6
SPELLED_WORDS = 3  # so many neighbouring words of one or two characters may spell a word
PART_GROUP = 1 << 14


def _letters() -> np.ndarray:
    """Letters by number, case aside; bytes beyond ASCII share five numbers;
    all else is 0 and only widens gaps."""
    codes = np.zeros(256, dtype=np.int32)
    for i in range(26):
        codes[[ord("a") + i, ord("A") + i]] = i + 1
    codes[128:] = 27 + np.arange(128) % 5
    return codes


_LETTERS = _letters()


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: numbers of the three-letter subsequences, whether
    they are letters throughout, and their weight."""
    for first, second in GAPS:
        width = codes.shape[1] - first - second
        a, b, c = codes[:, :width], codes[:, first : first + width], codes[:, first + second :]
        yield a << 10 | b << 5 | c, (a > 0) & (b > 0) & (c > 0), DECAY ** (first + second - 2)


SUBSEQUENCES = 1 << 15


def word_vectors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words as unit vectors over all three-letter subsequences, in sparse
    form: word, subsequence and weight, ordered by word."""
    words, subsequences, weights = [], [], []
    for found, valid, weight in _subsequences(codes):
        rows, columns = np.nonzero(valid)
        words.append(rows)
        subsequences.append(found[rows, columns])
        weights.append(np.full(len(rows), weight))
    keys = np.concatenate(words) * SUBSEQUENCES + np.concatenate(subsequences)
    keys, place = np.unique(keys, return_inverse=True)
    weights = np.bincount(place, np.concatenate(weights), minlength=len(keys))
    words = keys // SUBSEQUENCES
    norm = np.sqrt(np.bincount(words, weights**2, minlength=len(codes)))
    return words, keys % SUBSEQUENCES, (weights / norm[words]).astype(np.float32)


def _codes(words: list[bytes]) -> np.ndarray:
    table = np.zeros((len(words), PIECE), dtype=np.uint8)
    for row, word in zip(table, words):
        row[: len(word)] = np.frombuffer(word, np.uint8)
    return _LETTERS[table]


def _spelled_out(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words that neighbouring words of one or two characters spell together: the
    first word of each run of such words, and the bytes of every part of the run
    that has at least ``SPELLED_WORDS`` words and fits a piece.  Long runs have
    many parts, which come in bounded groups."""
    characters = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    short = np.flatnonzero(characters[block.word_end] - characters[block.word_start] <= 2)
    if len(short) < SPELLED_WORDS:
        return
    text = block.text_of_word()[short]
    begins = np.append(True, (short[1:] != short[:-1] + 1) | (text[1:] != text[:-1]))
    run = np.cumsum(begins) - 1
    long_enough = np.bincount(run)[run] >= SPELLED_WORDS
    first, short, run = short[begins], short[long_enough], run[long_enough]
    size = block.word_end[short] - block.word_start[short]
    offset = np.append(0, np.cumsum(size))
    joined = np.repeat(block.word_start[short] - offset[:-1], size) + np.arange(offset[-1])
    letters = np.append(_LETTERS[block.data[joined]], 0)
    for words in range(SPELLED_WORDS, min(PIECE, len(short)) + 1):
        start = np.flatnonzero(run[words - 1 :] == run[: len(run) - words + 1])
        start = start[offset[start + words] - offset[start] <= PIECE]
        for group in np.split(start, range(PART_GROUP, len(start), PART_GROUP)):
            at = offset[group][:, None] + np.arange(PIECE)
            codes = letters[np.minimum(at, len(letters) - 1)]
            codes[at >= offset[group + words][:, None]] = 0
            useful = np.count_nonzero(codes, axis=1) >= 3
            if useful.any():
                yield first[run[group[useful]]], codes[useful]


@dataclass
class ToxicWords:
    """Landmark words and the trained weights of their similarities."""

    landmarks: np.ndarray  # weight of each subsequence in each landmark
    weights: np.ndarray
    offset: float
    scale: float

    def __post_init__(self) -> None:
        self.highest = self.landmarks.max(axis=1)

    def closeness(self, codes: np.ndarray) -> np.ndarray:
        """The normalised kernel of each word with each landmark."""
        close = np.zeros((len(codes), self.landmarks.shape[1]), dtype=np.float32)
        word, subsequence, weight = word_vectors(codes)
        known = self.highest[subsequence] > 0
        word, subsequence, weight = word[known], subsequence[known], weight[known]
        if len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            close[word[first]] = np.add.reduceat(self.landmarks[subsequence] * weight[:, None], first)
        return close

    def near(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of words that come close to a landmark, and how close to each."""
        # Bound from above first; few words pass.
        bound, norm = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
        for found, valid, weight in _subsequences(codes):
            bound += weight * (self.highest[found] * valid).sum(axis=1)
            norm += weight**2 * valid.sum(axis=1)
        near = np.flatnonzero((bound >= LEAST_SIMILAR * np.sqrt(norm)) & (norm > 0))
        parts = [self.closeness(codes[near[i : i + 1024]]) for i in range(0, len(near), 1024)]
        close = np.concatenate(parts) if parts else np.zeros((0, self.landmarks.shape[1]), np.float32)
        close[close < LEAST_SIMILAR] = 0
        useful = close.any(axis=1)
        return near[useful], close[useful]

    def spelled_similarities(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """First words of runs that spell a word close to a landmark, and how
        close the closest part of each run comes to each."""
        places, close = np.zeros(0, np.int64), np.zeros((0, self.landmarks.shape[1]), np.float32)
        for run, codes in _spelled_out(block):
            near, found = self.near(codes)
            if len(near):
                both, place = np.unique(np.append(places, run[near]), return_inverse=True)
                closest = np.zeros((len(both), close.shape[1]), np.float32)
                np.maximum.at(closest, place, np.concatenate([close, found]))
                places, close = both, closest
        return places, close

    def similarities(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Words of the block that come close to a landmark, and how close to each."""
        _, first = np.unique(block.hashes, return_index=True)
        length = block.word_end[first] - block.word_start[first]
        step = PIECE // 2
        pieces = np.maximum(1, -(-(length - PIECE) // step) + 1)
        word = np.repeat(np.arange(len(first)), pieces)
        start = block.word_start[first][word] + step * (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        at = start[:, None] + np.arange(PIECE)
        codes = _LETTERS[block.data[np.minimum(at, len(block.data) - 1)]]
        codes[at >= block.word_end[first][word][:, None]] = 0
        near, close = self.near(codes)
        # Back to all occurrences of these words.
        order = np.argsort(block.hashes[first[word[near]]], kind="stable")
        keys, close = block.hashes[first[word[near]]][order], close[order]
        places = np.flatnonzero(np.isin(block.hashes, keys))
        return places, close[np.searchsorted(keys, block.hashes[places])] if len(keys) else close

    def describe(self, block: Block) -> np.ndarray:
        """How close each text's words come to every landmark, summed up to 3."""
        described = np.zeros((block.texts, self.landmarks.shape[1]), dtype=np.float32)
        for places, close in (self.similarities(block), self.spelled_similarities(block)):
            np.add.at(described, block.text_of_word()[places], np.maximum(close - LEAST_SIMILAR, 0) / (1 - LEAST_SIMILAR))
        return np.minimum(described, 3)

    def score(self, described: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scale * (described @ self.weights + self.offset).astype(np.float64)))


def typical_words(sample: DataFrame, count: int) -> list[bytes]:
    """The words most typical of label 1 in ``text, label`` rows, by how far the
    number of label-1 texts with the word exceeds what chance gives."""
    words = sample.select(
        "label", F.explode(F.array_distinct(F.split(F.lower("text"), "[ \\t\\n\\x0B\\f\\r]+"))).alias("word")
    ).where(F.octet_length("word").between(3, PIECE))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    found = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
    found = found.where("toxic >= 3").withColumn("surprise", surprise).where("surprise > 4")
    return [r["word"].encode() for r in found.orderBy(F.desc("surprise"), "word").limit(count).collect()]


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    curve = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (labels - p) - 1e-2 * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def fit_toxic_words(sample: DataFrame, prevalence: float, landmarks: int = 128) -> ToxicWords | None:
    """Train on ``text, label`` rows, whose number the caller bounds.

    ``prevalence`` is the share of label 1 among all labelled texts; scores are
    probabilities at that share.  None if the sample shows no typical word.
    """
    words = typical_words(sample, landmarks)
    if not words:
        return None
    word, subsequence, weight = word_vectors(_codes(words))
    vectors = np.zeros((SUBSEQUENCES, len(words)), dtype=np.float32)
    vectors[subsequence, word] = weight
    # Nyström: the landmarks' own kernel matrix, inverted and rooted.
    values, axes = np.linalg.eigh(vectors.T @ vectors + 1e-2 * np.eye(len(words)))
    whiten = (axes / np.sqrt(np.maximum(values, 1e-6))) @ axes.T
    model = ToxicWords(vectors, np.zeros(len(words)), 0.0, 1.0)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def describe(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        rows = [row.tolist() for block in blocks(texts) for row in shared.value.describe(block)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], names=["label", "close"])

    rows = map_texts(sample, ["label"], "text", describe, "label int, close array<float>").toPandas()
    described, labels = np.stack(rows["close"]) @ whiten, rows["label"].to_numpy()
    weights, offset = _support_vectors(described, np.where(labels == 1, 1.0, -1.0))
    scale, shift = _calibrate(described @ weights + offset, labels.astype(float))
    shift += np.log(prevalence / (1 - prevalence)) - np.log(max(labels.mean(), 1e-6) / max(1 - labels.mean(), 1e-6))
    model.weights, model.scale, model.offset = whiten @ weights, scale, offset + shift / scale
    return model


def _support_vectors(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-3, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and offset of the linear machine with squared hinge loss."""
    x = np.concatenate([rows, np.ones((len(rows), 1))], axis=1)
    step = 1 / (2 * np.linalg.norm(x, 2) ** 2 / len(x) + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        missing = np.maximum(0, 1 - signs * (x @ ahead))
        new = ahead - step * (-2 * x.T @ (signs * missing) / len(x) + penalty * ahead)
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def score_toxicity(documents: DataFrame, model: ToxicWords | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row.  A text without any word close to a
    landmark, an empty one included, gets the lowest score of the model; without
    a model all scores are 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        scores = [known.score(known.describe(b)) if known else np.zeros(b.texts) for b in blocks(texts)]
        if scores:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, ["doc_id"], "text", score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str, per_class: int = 3000) -> DataFrame:
    """Score all documents of the folder, after learning from at most
    ``per_class`` documents of either toxicity label outside the test fold."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    test = held_out("doc_id", 4, 2)
    share = labels.where(~test & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxic_words(training_texts(documents, labels, "toxic", test, per_class), min(max(share, 1e-4), 0.9999))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
