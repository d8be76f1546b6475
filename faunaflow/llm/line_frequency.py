"""Quality rules: lines that many documents of a host share are boilerplate, and a document made of them is rejected.

Lines are compared by a hash of their normalised words (lower case, digits alike, any white space). A line's
frequency is the number of documents of its host that hold it. Line hashes are counted; texts are read once and never
shuffled for a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.selection import free_names, text_key
from faunaflow.llm.storage import Workspace

#: A very common line is dealt over so many join keys.
SALTS = 16

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_DIGITS_ALIKE = np.where((np.arange(256) >= 48) & (np.arange(256) <= 57), 48, np.arange(256)).astype(np.uint8)
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class LineLimits:
    """A line goes if more than ``documents`` documents of its host hold it; a document goes if less than ``left`` of its words remain."""

    documents: int = 20
    left: float = 0.3
    least_words: int = 50
    repeated_percent: int = 50


def judge_documents(docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text, and the column named by ``host``).

    Columns: doc_id, host, text_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    frequent_lines (numbers from 0 of the \\n-split lines to remove, ascending), n_words_left and kept. Null and empty
    texts have no words and fail; a null host is a host of its own; equal rows get equal verdicts; other columns are
    ignored.
    """
    work = Workspace(docs.sparkSession, "line-frequency")
    schema = "doc_id long, host string, text_key long, part int, row long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", lines array<struct<at: int, hash: long, words: int>>"
    texts = docs.select("doc_id", F.col(host).cast("string").alias("host"), text_key().alias("text_key"), "text")
    measured = work.saved(texts.mapInArrow(_measured, schema), "measured")
    lines = measured.select("host", "doc_id", "part", "row", F.explode("lines").alias("line")).select("host", "doc_id", "part", "row", "line.*")
    shared = lines.select("host", "hash", "doc_id").distinct().groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") > limits.documents)
    frequent = work.saved(shared.select(F.col("host").alias("h"), "hash"), "frequent").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col("host").eqNullSafe(F.col("h"))
    removed = (
        lines.withColumn("salt", (F.col("row") % SALTS).cast("int"))
        .join(frequent, ["hash", "salt"])
        .filter(same)
        .groupBy("part", "row")
        .agg(F.sort_array(F.collect_list("at")).alias("frequent_lines"), F.sum("words").alias("gone"))
    )
    base_failed = (F.col("n_words") < limits.least_words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    return measured.drop("lines").join(removed, ["part", "row"], "left").select(
        "doc_id",
        "host",
        "text_key",
        *_COUNTS,
        base_failed.alias("base_failed"),
        F.coalesce("frequent_lines", F.array().cast("array<int>")).alias("frequent_lines"),
        left.alias("n_words_left"),
        (~base_failed & (left >= F.col("n_words") * limits.left)).alias("kept"),
    )


def without_frequent_lines(docs: DataFrame, judged: DataFrame, host: str = "source") -> DataFrame:
    """The kept rows of ``docs`` with all their columns; ``text`` has lost the frequent lines of its host."""
    names = free_names(docs, "kept_id", "kept_host", "kept_key", "gone")
    id_, home, key, gone = names
    columns = ["doc_id", "host", "text_key", "frequent_lines"]
    verdicts = judged.filter("kept").select(*(F.col(c).alias(n) for c, n in zip(columns, names))).dropDuplicates(names[:3])
    same = text_key().eqNullSafe(F.col(key)) & F.col("doc_id").eqNullSafe(F.col(id_)) & F.col(host).cast("string").eqNullSafe(F.col(home))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i)), "\n")
    joined = docs.join(verdicts, same).withColumn("text", F.when(F.size(gone) > 0, left).otherwise(F.col("text")))
    return joined.select(*docs.columns)


@dataclass
class Lines:
    """\\n-split lines of a block: text number, byte range, and words as a range of the block's words."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    last: np.ndarray


def split_lines(block: T.Block, words: T.Words) -> Lines:
    breaks = np.flatnonzero(block.data == 10)
    owner = np.searchsorted(block.offsets, breaks, "right") - 1
    starts = np.concatenate([block.offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, block.offsets[1:]])
    # A text's last line ends with the text, each other one at its break; both lists are sorted alike within a text.
    text = np.concatenate([np.arange(len(block)), owner])
    begin = np.lexsort((starts, text))
    finish = np.lexsort((ends, np.concatenate([owner, np.arange(len(block))])))
    starts, ends, text = starts[begin], ends[finish], text[begin]
    return Lines(text, starts, ends, np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends))


def base_counts(block: T.Block, words: T.Words, lines: Lines) -> dict[str, np.ndarray]:
    """The counts of each text by which plain rules judge it."""
    n = len(block)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    filled = lines.last > lines.first
    keys = (lines.text[filled].astype(np.uint64) << np.uint64(52)) | (T.byte_hashes(block.data, lines.starts[filled], lines.ends[filled]) >> np.uint64(12))
    distinct = np.unique(keys)
    repeated = np.bincount(lines.text[filled], minlength=n) - np.bincount((distinct >> np.uint64(52)).astype(np.int64), minlength=n)
    return {
        "n_words": words.counts(),
        "word_chars": per_text(T.SPACED[block.data] & ((block.data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOLS[block.data]),
        "n_dup_lines": repeated,
        "n_repeat_words": _repeated_words(words),
    }


def _repeated_words(words: T.Words, size: int = 3) -> np.ndarray:
    """Words of each text inside runs of ``size`` words that the text has more than once."""
    text, first, end = T.sequences(words.offsets, size)
    whole = end - first == size
    text, first, end = text[whole], first[whole], end[whole]
    keys = (text.astype(np.uint64) << np.uint64(52)) | (T.range_hashes(words.hashes(), first, end) >> np.uint64(12))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    covered = np.zeros(len(words.starts), bool)
    for i in range(size):
        covered[first[twice] + i] = True
    return words.per_text(covered)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, row = TaskContext.get().partitionId(), 0
    for batch in batches:
        for block in T.blocks(batch["text"]):
            n = len(block)
            words = block.words(T.SPACED)
            lines = split_lines(block, words)
            counts = base_counts(block, words, lines)
            plain = T.Words(T.Block(0, _DIGITS_ALIKE[block.lowered().data], block.offsets), words.starts, words.ends, words.offsets)
            hashes = T.range_hashes(plain.hashes(), lines.first, lines.last)
            size = lines.last - lines.first
            filled = size > 0
            at = np.arange(len(lines.text)) - np.searchsorted(lines.text, lines.text)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(lines.text[filled], minlength=n))])
            items = pa.StructArray.from_arrays([pa.array(at[filled], pa.int32()), pa.array(hashes[filled].view(np.int64)), pa.array(size[filled], pa.int32())], names=["at", "hash", "words"])
            kept = [batch[c].slice(block.first, n) for c in ("doc_id", "host", "text_key")]
            places = [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(row, row + n))]
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
            yield pa.RecordBatch.from_arrays([kept[0].cast(pa.int64()), *kept[1:], *places, *(pa.array(counts[c], pa.int64()) for c in _COUNTS), found], names=["doc_id", "host", "text_key", "part", "row", *_COUNTS, "lines"])
            row += n
