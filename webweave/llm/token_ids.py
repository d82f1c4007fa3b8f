"""Token ids of many texts with a byte-level BPE tokenizer.

The tokenizer first cuts a text into runs of letters, of digits, of other
characters and of white space, each with at most one space before it, and then
encodes every run alone.  So a text can be cut at such places beforehand and
the parts encoded separately, with the same ids.  Parts repeat often; each
worker keeps the ids of parts it has met and hands only new ones to the
tokenizers library.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

REMEMBERED_PARTS = 600_000

_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_SPACE = r"\t-\r \x85\xa0"
_ENDINGS = "(?:'(?:[stmd]|re|ve|ll))*"
# A word with the space before it and the contractions after it.  Of several white
# space characters before a word, the last one always stands alone.
_WORDS = re.compile(
    f"((?<=[{_SPACE}])[\\t-\\r\x85\xa0][{_LETTERS}]+{_ENDINGS}| ?[{_LETTERS}]+{_ENDINGS})"
)
_WORD = re.compile(f" ?[{_LETTERS}]+")
# Contractions that do not follow a letter, which depend on more of the text.
_ODD_CONTRACTION = re.compile(f"(?<![{_LETTERS}!-&(-/:-@])'(?:[stmd]|re|ve|ll)")
_CUT = re.compile(r" (?=\S)")
_SPACE_IN_RUN = re.compile(r" (?=\s|$)")


def _visible_bytes() -> dict[int, str]:
    """Byte-level BPE writes each byte as one visible character: printable
    Latin-1 ones as themselves, the others from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


_VISIBLE = _visible_bytes()


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._parts: dict[str, bytes] = {}
        self._runs: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids if text else []
        return array("I", ids).tobytes()

    def _run(self, run: str) -> bytes:
        if not _WORD.fullmatch(run):
            return self._whole(run)
        seen = run.replace(" ", _VISIBLE[32]) if run.isascii() else run.encode().decode("latin-1").translate(_VISIBLE)
        return array("I", [token.id for token in self._model.tokenize(seen)]).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a part of a text that starts at a cut."""
        try:
            part.encode("latin-1")
        except UnicodeEncodeError:
            return self._whole(part)
        if "<|" in part or "'" in part and _ODD_CONTRACTION.search(part):
            return self._whole(part)
        ids = b""
        for run in _WORDS.split(part):
            found = self._runs.get(run)
            if found is None:
                if len(self._runs) >= REMEMBERED_PARTS:
                    self._runs.clear()
                found = self._runs[run] = self._run(run)
            ids += found
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; none for an empty one."""
        first, *rest = _CUT.split(text) if _SPACE_IN_RUN.search(text) else text.split(" ")
        known = self._parts
        new = set(rest).difference(known)
        if new:
            if len(known) + len(new) > REMEMBERED_PARTS:
                known.clear()
                new = set(rest)
            for part in new:
                known[part] = self._part(" " + part)
        return self._part(first) + b"".join(map(known.__getitem__, rest))


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
