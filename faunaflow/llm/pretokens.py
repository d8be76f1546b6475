"""Token ids of many texts through a ``tokenizers`` file, each distinct piece of text encoded once.

A byte-level tokenizer splits a text into pre-tokens before it merges bytes, and never merges across
them. Texts can therefore be cut in front of the last white-space character before each word without
changing any id. The pieces repeat so often that encoding distinct ones costs a fraction of encoding texts.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from faunaflow.llm import text as T

#: Distinct pieces remembered by one Python worker; beyond it the memory starts anew, which costs time only.
REMEMBERED_PIECES = 1_000_000

#: UTF-8 of the white space beyond ASCII; a cut in front of one would change how white space is split.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: Latin letters with at most one blank in front are one pre-token, and so are the marks after them.
_LATIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ſ]+)([!-&(-/:-@|]*)")


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Ids of texts for one tokenizer file, without special tokens around them."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        before = parts.get("pre_tokenizer") or {}
        self.by_piece = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not parts.get("normalizer")
        self.added = [x["content"] for x in parts.get("added_tokens", [])]
        model = parts.get("model", {})
        self.plain_model = model.get("type") == "BPE" and not (model.get("dropout") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix") or model.get("ignore_merges"))
        self.characters = _byte_characters()
        #: A blank and ASCII letters are one pre-token, which the model takes as it is.
        self.plain_words = self.by_piece and self.plain_model and not any(x.strip().isalpha() for x in self.added)
        marks = [x.encode() for x in self.added if x]
        self.uncut = re.compile(b"|".join([_WIDE_SPACE.pattern, *map(re.escape, marks)]))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.marks: dict[str, list[int]] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _ids(self, piece: bytes) -> list[int]:
        if self.plain_words and piece[:1] == b" " and piece[1:].isalpha():
            return [t.id for t in self.tokenizer.model.tokenize(self.characters[32] + piece[1:].decode())]
        return self._encode(piece.decode("utf-8", "replace"))

    def _encode(self, piece: str) -> list[int]:
        if self.plain_model and (found := _LATIN_WORD.fullmatch(piece)) and not any(x in piece for x in self.added):
            word, marks = found.groups()
            if marks and marks not in self.marks:
                self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
            ids = [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.characters))]
            return ids + self.marks[marks] if marks else ids
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def cuts(self, block: T.Block) -> np.ndarray:
        """Byte offsets of all pieces of a block, its end included."""
        if not self.by_piece:
            return np.unique(block.offsets)
        spaced = T.SPACED[block.data]
        cut = np.zeros(len(block.data) + 1, bool)
        cut[:-2] = ~spaced[:-1] & spaced[1:]
        for found in self.uncut.finditer(block.data.tobytes()):
            if found.start():
                cut[found.start() - 1] = False
        ends = block.offsets[1:]
        cut[ends[ends > 0] - 1] = False
        cut[block.offsets] = True
        return np.flatnonzero(cut)

    def lookup(self, block: T.Block) -> tuple[np.ndarray, np.ndarray]:
        """For each piece of the block its number among the known pieces, and the first piece of each text."""
        cuts = self.cuts(block)
        starts, ends = cuts[:-1], cuts[1:]
        codes, pieces = T.distinct(block.data, starts, ends)
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        known, where = self.known, np.empty(len(pieces), np.int64)
        for k, piece in enumerate(pieces):
            number = known.get(piece)
            if number is None:
                self.ids.extend(self._ids(piece))
                number = known[piece] = len(self.ends) - 1
                self.ends.append(len(self.ids))
            where[k] = number
        return where[codes], np.searchsorted(starts, block.offsets)

    def count(self, piece: bytes) -> int:
        """Number of ids of one piece."""
        return len(self._ids(piece))

    def encode(self, block: T.Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block one after another, and how many each text has."""
        piece, first = self.lookup(block)
        ends = np.frombuffer(self.ends, np.int64)
        sizes = np.diff(ends)[piece]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(sums[-1]) + np.repeat(ends[:-1][piece] - sums[:-1], sizes)
        return np.frombuffer(self.ids, np.uint32)[places] if len(places) else np.zeros(0, np.uint32), sums[first[1:]] - sums[first[:-1]]


_encoders: dict[int, PieceEncoder] = {}


def encoder(spec: str) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer file's contents; it is kept between tasks."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(spec)
    return _encoders[key]


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
