"""Canonical, length-limited Huffman codes over token ids, packed and unpacked with numpy.

A code is known by its lengths alone, so a file needs no more than one length per id. Bits are stored most
significant first in 32-bit words. Decoding looks up the next bits in one table and works on many places of a
payload at once: the encoder notes the bit offset of every ``STEP``-th id, and each such place is independent.
"""

from __future__ import annotations

import numpy as np

#: Ids between two noted bit offsets.
STEP = 512
LONGEST_CODE = 16


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for ids with the given counts; 0 for ids never seen.

    Package-merge: ``longest`` times, the cheapest pairs of packages join the single ids; the number of
    times that an id is in the packages finally taken is its length. More bits are allowed where there
    are too many ids for ``longest``.
    """
    ids = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    longest = max(longest, int(len(ids) - 1).bit_length())
    ids = ids[np.argsort(counts[ids], kind="stable")]
    single = counts[ids].astype(np.float64)
    levels = []
    packages = np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([single, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(single))
        merged = merged[order]
        packages = merged[0 : len(merged) - len(merged) % 2 : 2] + merged[1 : len(merged) : 2]
    taken = 2 * len(ids) - 2
    found = np.zeros(len(ids) + 1, np.int64)
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        found[0] += 1
        found[singles] -= 1
        taken = 2 * (taken - singles)
    lengths[ids] = np.cumsum(found)[:-1]
    return lengths


class Code:
    """The canonical code of given lengths: ids of one length have consecutive codes, in the order of the ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = int(self.lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = 1 << (self.width - self.lengths[ids])
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = firsts >> (self.width - self.lengths[ids])
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[: spans.sum()] = np.repeat(ids, spans)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ids, and the bit offset of each STEP-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        word = at >> 5
        # Each code lies in the 64 bits that begin with its word; codes of a word don't overlap, so adding joins them.
        bits = self.codes[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sums = np.add.reduceat(bits, first)
        words = np.zeros(int(word[-1]) + 2, np.uint64)
        words[word[first]] = sums >> np.uint64(32)
        words[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return words[: (int(ends[-1]) + 31) >> 5].astype(">u4").tobytes(), at[::STEP]

    def unpack(self, payload: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The n ids of a payload; all runs between noted offsets are decoded side by side."""
        words = np.concatenate([np.frombuffer(payload, ">u4").astype(np.uint64), np.zeros(2, np.uint64)])
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = offsets.astype(np.int64)
        out = np.zeros((STEP, len(at)), np.uint32)
        last = n - STEP * (len(at) - 1)
        down = np.uint64(64 - self.width)
        for i in range(STEP if len(at) > 1 else last):
            if i == last:
                at = at[:-1]
            ids = self.table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> down]
            out[i, : len(at)] = ids
            at = at + self.lengths[ids]
        return out.T.ravel()[:n]
