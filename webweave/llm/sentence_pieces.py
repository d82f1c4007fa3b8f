"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is a protobuf message.  Its pieces, scores and settings are read
here and rebuilt as a tokenizer: normaliser, the mark that stands for a space,
unigram scores or merges, and bytes for characters without a piece.  Texts are
encoded in batches on several threads.  The sentencepiece library encodes every
new word too; texts with a word on which the two differ are marked.
"""

from __future__ import annotations

import hashlib
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from webweave.llm.token_ids import tokenizer_path
from webweave.sources.tables import table_path

SPACE_MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
REMEMBERED_WORDS = 400_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, kind
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    leading_space: bool = True
    single_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for name, value in _fields(data):
            if name == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif name == 2:
                trained = dict(_fields(value))
                model.kind = trained.get(3, UNIGRAM)
                model.byte_fallback = bool(trained.get(35, 0))
            elif name == 3:
                rules = dict(_fields(value))
                model.character_map = rules.get(2, b"")
                model.leading_space = bool(rules.get(3, 1))
                model.single_spaces = bool(rules.get(4, 1))
        return model

    def tokenizer(self) -> Tokenizer:
        """The same model for the tokenizers library, for one marked word at a time."""
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), None)
        if self.kind == UNIGRAM:
            scores = [(text, score) for text, score, _ in self.pieces]
            return Tokenizer(models.Unigram(scores, unk_id=unknown, byte_fallback=self.byte_fallback))
        if self.kind != BPE:
            raise ValueError("only unigram and BPE models can be read")
        ids = {text: i for i, (text, _, _) in enumerate(self.pieces)}
        usable = {text for text, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = []
        for text, score, kind in self.pieces:
            if kind == NORMAL:
                for cut in range(1, len(text)):
                    if text[:cut] in usable and text[cut:] in usable:
                        merges.append((-score, ids[text[:cut]], ids[text[cut:]], text[:cut], text[cut:]))
        merges = [(left, right) for *_, left, right in sorted(merges)]
        name = self.pieces[unknown][0] if unknown is not None else None
        return Tokenizer(
            models.BPE(ids, merges, unk_token=name, fuse_unk=True, byte_fallback=self.byte_fallback)
        )


class PieceCoder:
    """Encodes and decodes whole texts with one model."""

    def __init__(self, data: bytes) -> None:
        self.model = PieceModel.parse(data)
        self._tokenizer = self.model.tokenizer()
        self._judge = sentencepiece.SentencePieceProcessor(model_proto=data)
        self._normal = normalizers.Precompiled(self.model.character_map) if self.model.character_map else None
        self._known: dict[str, bytes] = {}
        self._lossy: set[str] = set()
        self._differing: set[str] = set()
        # Pieces with a space inside span words; then texts are encoded whole.
        self._by_word = not any(SPACE_MARK in text.lstrip(SPACE_MARK) for text, _, _ in self.model.pieces)
        self._bytes = [
            bytes([int(text[3:5], 16)]) if kind == BYTE else b"" if kind in (CONTROL, UNKNOWN) else text.replace(SPACE_MARK, " ").encode()
            for text, _, kind in self.model.pieces
        ]

    def normalise(self, text: str) -> str:
        """The text as the model reads it, before spaces are marked."""
        if self._normal:
            text = self._normal.normalize_str(text)
        return " ".join(filter(None, text.split(" "))) if self.model.single_spaces else text

    def _learn(self, words: list[str]) -> None:
        expected = self._judge.encode([w[1:] for w in words])
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        for word, ours, theirs in zip(words, found, expected):
            if ours.ids != theirs:
                self._differing.add(word)
            self._known[word] = array("I", ours.ids).tobytes()
            if self.decode(self._known[word]) != word[1:]:
                self._lossy.add(word)

    def _words(self, text: str) -> list[str] | None:
        """The marked words of a text, or None if it must be encoded whole."""
        if not text:
            return []
        if not self._by_word or "  " in f" {text} " or SPACE_MARK in text or not self.model.leading_space:
            return None
        return f"{SPACE_MARK}{text}".replace(" ", f" {SPACE_MARK}").split(" ")

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        normal = [self.normalise(t) for t in texts]
        cut = [self._words(t) for t in normal]
        new = {w for words in cut if words for w in words}.difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known.clear()
            new = {w for words in cut if words for w in words}
        self._learn(list(new))
        return [
            self._whole(text) if words is None else b"".join(map(self._known.__getitem__, words))
            for text, words in zip(normal, cut)
        ]

    def _whole(self, text: str) -> bytes:
        marked = (" " if self.model.leading_space and text else "") + text
        ids = self._tokenizer.encode(marked.replace(" ", SPACE_MARK), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def agrees(self, text: str, ids: bytes) -> bool:
        """Whether the sentencepiece library gives the text the same ids.

        Every word is compared when it is first met, so only texts encoded whole
        are encoded again."""
        text = self.normalise(text)
        words = self._words(text)
        if words is None:
            return array("I", self._judge.encode(text)).tobytes() == ids
        return not self._differing or self._differing.isdisjoint(words)

    def decodes(self, text: str, ids: bytes) -> bool:
        """Whether the ids give the normalised text back.

        Every word is decoded when it is first met, so only texts that may hold
        a word that failed are decoded again."""
        text = self.normalise(text)
        if not self._lossy and self._words(text) is not None:
            return True
        return self.decode(ids) == text

    def decode(self, ids: bytes) -> str:
        """The normalised text that the ids stand for."""
        text = b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")
        return text[1:] if self.model.leading_space and text.startswith(" ") else text


_coders: dict[bytes, PieceCoder] = {}


def coder(data: bytes) -> PieceCoder:
    """This worker's coder for a model, with the words it has met in earlier tasks."""
    key = hashlib.sha256(data).digest()
    if key not in _coders:
        _coders[key] = PieceCoder(data)
    return _coders[key]


def encode_pieces(
    documents: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", batch: int = 200
) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded, parity`` for every row.

    ``model`` is a file that the driver can read; Spark hands it to the tasks.
    ``decoded`` tells whether the ids decode to the normalised text, ``parity``
    whether the sentencepiece library gives the same ids.  Null and empty texts
    have no ids.  Rows are encoded one by one: repeated ones all stay, and an
    empty table gives an empty result.
    """
    with open(model, "rb") as file:
        data = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(data.value)
        for rows in batches:
            for at in range(0, rows.num_rows, batch):
                part = rows.slice(at, batch)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = pieces.encode_batch(texts)
                same = [pieces.decodes(t, i) for i, t in zip(ids, texts)]
                agree = [pieces.agrees(t, i) for i, t in zip(ids, texts)]
                columns = [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                columns += [pa.array(same, pa.bool_()), pa.array(agree, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "decoded", "parity"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded boolean, parity boolean")


def piece_digests(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode all documents of the folder; give sizes and checksums."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = encode_pieces(documents, model or tokenizer_path("piece_bpe_32k.model"))
    return pieces.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "decoded", "parity")
