"""Lines that several documents hold stay only in the first of them.

Two Bloom filters pick the lines worth comparing: one of lines seen once, one of lines seen again. Each task fills its
own pair over the documents it reads; bits that two tasks both set count as seen again when pairs are merged. Only lines
that the second filter holds are shuffled, by a 128-bit cryptographic digest, to find out exactly which of them several
documents share and which document comes first. A filter never misses a repeated line, so its size decides how many
unique lines are shuffled in vain, never the result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from faunaflow.llm import text as T
from faunaflow.llm.line_frequency import split_lines
from faunaflow.llm.selection import text_key
from faunaflow.llm.skew import joined_by_key
from faunaflow.llm.storage import Workspace

BITS_PER_LINE = 12
#: A filter grows with the number of lines up to this size, which bounds what is broadcast.
MOST_FILTER_BYTES = 128 << 20
SEGMENTS = 64


def repeated_lines_removed(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and any other columns): document, kept_text, n_lines, n_dropped.

    ``document`` is the given row. Texts are split at \\n. A line's key is the line without ASCII white space at both ends
    and with A-Z in lower case; keys of at least ``least_chars`` characters that two documents hold lose all their lines
    except those of the smallest doc_id among their documents. A null text stays null and counts as one empty line, like
    an empty one. Rows with equal doc_id are one document; so are all rows without a doc_id, which comes after all others.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    again = docs.sparkSession.sparkContext.broadcast(lines_seen_again(docs, least_chars))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch["text"]):
                keys = line_keys(block, least_chars)
                keys = keys.take(holds(again.value, keys.hashes()))
                data = keys.data.tobytes()
                digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(keys.starts.tolist(), keys.ends.tolist())]
                owner = pa.array(keys.text + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(owner), batch["text_key"].take(owner), pa.array(keys.at, pa.int32()), pa.array(digests, pa.binary())],
                    names=["doc_id", "text_key", "at", "digest"],
                )

    suspects = work.saved(texts.mapInArrow(suspected, "doc_id long, text_key long, at int, digest binary"), "suspects")
    gone = work.saved(_beyond_first(work, suspects).groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("gone")), "gone")
    rows = docs.select(F.struct("*").alias("document"), text_key().alias("text_key"))
    same = F.col("document.doc_id").cast("long").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key"))
    joined = rows.join(gone.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"), "gone"), same, "left")
    text = F.col("document.text")
    return joined.select(
        "document",
        _without_lines(text, F.col("gone")).alias("kept_text"),
        (F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _beyond_first(work: Workspace, suspects: DataFrame) -> DataFrame:
    """The suspected lines whose digest an earlier document holds.

    Documents are compared by their least and greatest doc_id, so a line's documents are never listed.
    """
    seen = suspects.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.count("doc_id").alias("named")
    )
    shared = work.saved(seen.filter("first < last OR (named > 0 AND named < n)"), "shared")
    return joined_by_key(suspects, shared, "digest", "n").filter("NOT doc_id <=> first").select("doc_id", "text_key", "at")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers; a text without a list stays as it is."""

    def left(text: str, numbers: np.ndarray) -> str:
        drop = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

    return pd.Series([t if g is None else left(t, g) for t, g in zip(texts, gone)], dtype=object)


@dataclass
class LineKeys:
    """Keys of lines as byte ranges of lower-cased texts, with the number of their text and of the line in it."""

    data: np.ndarray
    text: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        return T.byte_hashes(self.data, self.starts, self.ends)

    def take(self, which: np.ndarray) -> LineKeys:
        return LineKeys(self.data, self.text[which], self.at[which], self.starts[which], self.ends[which])


def line_keys(block: T.Block, least_chars: int) -> LineKeys:
    """The keys of at least so many characters: each reaches from the first to the last word of its line."""
    block = block.lowered()
    words = block.words(T.SPACED)
    lines = split_lines(block, words)
    at = np.arange(len(lines.text)) - np.searchsorted(lines.text, lines.text)
    filled = np.flatnonzero(lines.last > lines.first)
    starts, ends = words.starts[lines.first[filled]], words.ends[lines.last[filled] - 1]
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    long = characters[ends] - characters[starts] >= least_chars
    return LineKeys(block.data, lines.text[filled][long], at[filled][long], starts[long], ends[long])


def places(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each hash, and the four bits that it sets there."""
    word = ((hashes >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return word.astype(np.int64), bits


def holds(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter holds; it may hold others than were added, never fewer."""
    word, bits = places(hashes, len(found))
    return (found[word] & bits) == bits


class SeenLines:
    """The filters of lines seen once and seen again, over one part of the documents."""

    def __init__(self, words: int):
        self.once, self.again = np.zeros(words, np.uint64), np.zeros(words, np.uint64)

    def add(self, text: np.ndarray, hashes: np.ndarray) -> None:
        """Add the lines of some texts; a line that one text repeats is seen once."""
        order = np.lexsort((text, hashes))
        text, hashes = text[order], hashes[order]
        same = np.zeros(len(hashes), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        fresh = ~same
        fresh[1:] |= text[1:] != text[:-1]
        hashes, same = hashes[fresh], same[fresh]
        word, bits = places(hashes, len(self.once))
        repeated = same | ((self.once[word] & bits) == bits)
        np.bitwise_or.at(self.again, word[repeated], bits[repeated])
        np.bitwise_or.at(self.once, word, bits)

    def merge(self, once: np.ndarray, again: np.ndarray) -> None:
        self.again |= again | (self.once & once)
        self.once |= once


def lines_seen_again(docs: DataFrame, least_chars: int) -> np.ndarray:
    """The filter of all lines that more than one text holds, merged in tasks by segments of its words."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    part = -(-max(min(lines * BITS_PER_LINE // 8, MOST_FILTER_BYTES), 1024) // (8 * SEGMENTS))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenLines(part * SEGMENTS)
        for batch in batches:
            for block in T.blocks(batch["text"]):
                keys = line_keys(block, least_chars)
                seen.add(keys.text, keys.hashes())
        for k in range(SEGMENTS):
            once, again = (x[k * part : (k + 1) * part] for x in (seen.once, seen.again))
            if once.any():
                yield _segment(k, once, again)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, SeenLines] = {}
        for batch in batches:
            for k, once, again in zip(*(batch[i].to_pylist() for i in range(3))):
                merged.setdefault(k, SeenLines(part)).merge(_words(once), _words(again))
        for k, seen in merged.items():
            yield _segment(k, seen.once[:0], seen.again)

    schema = "segment int, once binary, again binary"
    filters = docs.select("text").mapInArrow(fill, schema).repartition("segment").mapInArrow(merge, schema)
    whole = np.zeros(part * SEGMENTS, np.uint64)
    for row in filters.select("segment", "again").collect():
        whole[row.segment * part : (row.segment + 1) * part] = _words(row.again)
    return whole


def _segment(number: int, *filters: np.ndarray) -> pa.RecordBatch:
    """Filters are mostly empty while few lines are in them, so they are compressed."""
    packed = [pa.array([zlib.compress(x.tobytes(), 1)], pa.binary()) for x in filters]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *packed], names=["segment", "once", "again"])


def _words(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint64)
