"""Words, shingles and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Separators and letter cases that matter here are ASCII, so words can be found byte by byte in UTF-8.
Arrow batches are cut into blocks of whole documents, which bounds memory by ``BLOCK_BYTES`` and the
longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK_BYTES = 2_000_000
#: A block's document number fits the bits above a 52-bit hash.
BLOCK_DOCS = 4_000

_BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Words are runs of ASCII digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An order-aware 64-bit hash of each slice values[start:end]."""
    n = len(values)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some consecutive texts: their bytes, and where each begins (one more entry marks the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        return Block(self.first, _LOWER[self.data], self.offsets)

    def words(self, letters: np.ndarray) -> Words:
        """Runs of the given bytes; no run crosses from one text into the next."""
        flag = np.zeros(len(self.data) + 1, bool)
        flag[:-1] = letters[self.data]
        begins = flag.copy()
        begins[1:] &= ~flag[:-1]
        cuts = self.offsets[:-1]
        begins[cuts] = flag[cuts]
        stops = np.zeros(len(flag), bool)
        stops[1:] = flag[:-1] & ~flag[1:]
        stops[cuts[cuts > 0]] |= flag[cuts[cuts > 0] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """Words of a block: byte ranges, and the number of words before each text."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return range_hashes(_BYTE_VALUES[self.block.data], self.starts, self.ends)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges."""
    return range_hashes(_BYTE_VALUES[data], starts, ends)


def codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers from 0 in order of appearance that are equal exactly where the byte ranges are.

    Ranges are matched by hash and then compared byte by byte, so texts made to collide cost time, not correctness.
    """
    found, distinct = pd.factorize(byte_hashes(data, starts, ends))
    first = np.empty(len(distinct), np.int64)
    first[found[::-1]] = np.arange(len(found))[::-1]
    size, like = ends - starts, starts[first[found]]
    if np.array_equal(size, (ends - starts)[first[found]]):
        before = np.cumsum(size) - size
        within = np.arange(size.sum())
        if np.array_equal(data[within + np.repeat(starts - before, size)], data[within + np.repeat(like - before, size)]):
            return found
    raw = data.tobytes()
    known: dict[bytes, int] = {}
    return np.array([known.setdefault(raw[a:b], len(known)) for a, b in zip(starts.tolist(), ends.tolist())], np.int64)


def distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The ``codes`` of byte ranges, and the bytes that each code stands for."""
    found = codes(data, starts, ends)
    first = np.zeros(int(found.max(initial=-1)) + 1, np.int64)
    first[found[::-1]] = np.arange(len(found))[::-1]
    raw = data.tobytes()
    return found, [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]


def sequences(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and end of each run of ``size`` words; a shorter text that isn't empty is one run."""
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    before = np.cumsum(runs) - runs
    first = np.arange(len(text)) - before[text] + offsets[:-1][text]
    return text, first, np.minimum(first + size, offsets[1:][text])


def shingle_sets(block: Block, letters: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of each text, sorted: text number in the upper 12 bits, shingle hash in the lower 52."""
    words = block.words(letters)
    text, first, end = sequences(words.offsets, size)
    keys = (text.astype(np.uint64) << np.uint64(52)) | (range_hashes(words.hashes(), first, end) >> np.uint64(12))
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def blocks(column: pa.Array) -> Iterator[Block]:
    """The texts of an Arrow column, null as empty, in blocks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    n = len(column)
    if not n:
        return
    ends = np.frombuffer(places, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = min(n, at + BLOCK_DOCS, max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1))
        yield Block(at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to
