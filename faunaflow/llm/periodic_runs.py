"""Find stretches of a text that repeat a few words over and over, and keep one round of each.

A run of period q ends with a square, two equal stretches of q words after which the repetition breaks. Such squares are
read off an enhanced suffix array (suffix array, its inverse and the lengths of common prefixes): two suffixes q words
apart that share exactly q words lie on either side of a boundary of common length q. So for each such boundary only the
suffixes on its smaller side are tried, by looking up in the inverse array whether the suffix q words before or after
lies on the other side. Rotating a square to the left as long as words agree gives its whole run.

All texts of a block share one array; words are numbered by text, so no suffix is like one of another text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm import text as T

#: Suffixes tried at a time, which bounds memory.
TRIED_AT_ONCE = 1_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, least_words: int = 24, least_rounds: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, runs and collapsed_text.

    Words are separated by ASCII white space. ``runs`` lists start (word number from 0), length and period, by start and
    then period, of each stretch that repeats with that smallest period, can't be extended, and has at least
    ``least_words`` words and ``least_rounds`` periods. ``collapsed_text`` joins by one blank the words that aren't
    beyond the first period of any run. Null and empty texts have no words and no runs; repeated rows get equal results;
    other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch["text"]):
                words = block.words(T.SPACED)
                runs = runs_of(T.codes(block.data, words.starts, words.ends), words.offsets, least_words, least_rounds)
                owner = np.searchsorted(words.offsets, runs.start, "right") - 1
                columns = (runs.start - words.offsets[owner], runs.length, runs.period)
                items = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], fields=list(RUN))
                places = np.searchsorted(owner, np.arange(len(block) + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, len(block)).cast(pa.int64()),
                        pa.array(words.counts().astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(places, pa.int32()), items),
                        _joined(words, ~_later_rounds(runs, len(words.starts))),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed_text"],
                )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def run_digest(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the one with most rounds, and checksums of all runs and of the collapsed text."""
    most = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )


@dataclass
class Runs:
    """Runs by start and period; starts count the words of all texts of a block."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _later_rounds(runs: Runs, n_words: int) -> np.ndarray:
    """Which words lie beyond the first period of a run."""
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, runs.start + runs.period, 1)
    np.add.at(depth, runs.start + runs.length, -1)
    return np.cumsum(depth)[:-1] > 0


def _joined(words: T.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    starts, size = words.starts[kept], (words.ends - words.starts)[kept] + 1
    offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    ends = np.concatenate([[0], np.cumsum(size)])
    data = np.append(words.block.data, np.uint8(32))[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], size)]
    data[ends[1:] - 1] = 32
    # A text's last word has no blank after it.
    filled = offsets[1:] > offsets[:-1]
    data = np.delete(data, ends[offsets[1:][filled]] - 1)
    places = (ends[offsets] - np.concatenate([[0], np.cumsum(filled)])).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).cast(pa.string())


@dataclass
class SuffixArray:
    """Suffixes in order, their places in it, and the words that each shares with the one before it.

    ``levels[k]`` gives equal numbers to suffixes that share 2**k words; past the last word it holds -1.
    """

    suffixes: np.ndarray
    places: np.ndarray
    shared: np.ndarray
    levels: list[np.ndarray]


def suffix_array(words: np.ndarray, offsets: np.ndarray) -> SuffixArray:
    """Sorted by 1, 2, 4, ... words; suffixes that are already unlike all others take no further part."""
    n = len(words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = text * (n + 1) + words
    suffixes = np.argsort(keys, kind="stable")
    shared = np.zeros(n + 1, np.int64)
    rank = np.full(n + 1, -1, np.int64)
    levels: list[np.ndarray] = []
    at, keys = np.arange(n), keys[suffixes]
    while True:
        opens = np.ones(len(at), bool)
        opens[1:] = keys[1:] != keys[:-1]
        group = np.maximum.accumulate(np.where(opens, at, 0))
        rank[suffixes[at]] = group
        if levels:
            # Suffixes that part here were in one group before: they share that many words and then some.
            parted = opens.copy()
            parted[1:] &= before[1:] == before[:-1]
            parted[:1] = False
            place = at[parted]
            shared[place] = _shared_words(levels, suffixes[place - 1], suffixes[place])
        levels.append(rank.astype(np.int32) if n < 2**31 else rank.copy())
        alone = opens.copy()
        alone[:-1] &= opens[1:]
        at, before = at[~alone], group[~alone]
        if not len(at):
            break
        step = 1 << (len(levels) - 1)
        moved = suffixes[at]
        after = np.minimum(moved + step, n)
        follows = np.where(after < offsets[1:][text[moved]], rank[after], -1)
        keys = before * (n + 1) + follows + 1
        order = np.argsort(keys, kind="stable")
        suffixes[at], keys = moved[order], keys[order]
    return SuffixArray(suffixes, rank, shared, levels)


def _shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words suffixes share, if fewer than twice those of the last level."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        equal = levels[k][a + length] == levels[k][b + length]
        length[equal] += 1 << k
    return length


def _nearest(shared: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """For each place the next one before (step -1) or after it (1) that closes its stretch of common words.

    Before it, an equal length closes the stretch; after it, only a smaller one does. Pointers leap over what other
    pointers have passed.
    """
    near = np.arange(len(shared)) + step
    near[0], near[-1] = 0, len(shared) - 1
    while len(at):
        there = shared[near[at]]
        at = at[there > shared[at]] if step < 0 else at[there >= shared[at]]
        near[at] = near[near[at]]
    return near


def runs_of(words: np.ndarray, offsets: np.ndarray, least_words: int, least_rounds: int) -> Runs:
    """All runs of the texts whose words are numbered in ``words``; a text's words begin at its offset."""
    array = suffix_array(words, offsets)
    shared = array.shared
    at = np.flatnonzero(shared)
    low, high = _nearest(shared, at, -1)[at], _nearest(shared, at, 1)[at]
    left = at - low <= high - at
    first, last = np.where(left, low, at), np.where(left, at, high)
    other, beyond = np.where(left, at, low), np.where(left, high, at)
    found = [np.zeros((0, 2), np.int64)]
    sums = np.cumsum(last - first)
    a = 0
    while a < len(at):
        done = sums[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(sums, done + TRIED_AT_ONCE, "right")))
        size = (last - first)[a:b]
        which = np.repeat(np.arange(a, b), size)
        tried = array.suffixes[np.arange(size.sum()) + np.repeat(first[a:b] - (sums[a:b] - size - done), size)]
        period = shared[at[which]]
        for start, partner in ((tried, tried + period), (tried - period, tried - period)):
            place = array.places[np.clip(partner, -1, len(words))]
            square = (place >= other[which]) & (place < beyond[which]) & (partner >= 0)
            found.append(np.column_stack([start[square], period[square]]))
        a = b
    start, period = np.concatenate(found).T
    end = start + 2 * period
    start = _rotated(array.levels, start, period)
    long = end - start >= np.maximum(least_words, least_rounds * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run also repeats with multiples of its period.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return Runs(start[order], (end - start)[order], period[order])


def _rotated(levels: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Starts moved to the left as long as the word there equals the one a period later."""
    start = start.copy()
    for k in range(len(levels) - 1, -1, -1):
        back = start - (1 << k)
        inside = back >= 0
        back = np.maximum(back, 0)
        equal = inside & (levels[k][back] == levels[k][back + period])
        start[equal] = back[equal]
    return start
