"""Find benchmark passages in a corpus by a prefix-filtered join of word windows.

An item is the set of its windows of 13 words (its whole text, if that is shorter). A text that holds a window holds
the window's rarest shingle too, so this one token is all the prefix that exact containment needs. Shingle
frequencies are counted over the whole corpus; the occurrences of the rarest ones are joined to their windows, those
too near to a text's ends for the window are passed over, and the words around an occurrence decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.selection import text_key
from faunaflow.llm.storage import Workspace

SHINGLE_WORDS = 3
#: The filter of shingles that tasks receive has this many bits at any size of the benchmark: 4 MB.
FILTER_BITS = 25


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): doc_id, text_key, n_words, n_hit, items, contaminated.

    Words are runs of ASCII letters, digits and all characters beyond ASCII, without regard to the case of A-Z. A word
    is hit if it lies in an occurrence of a window of a ``benchmark`` item (item_id, text); ``items`` are the ids of
    items with such windows, sorted as strings. A text is contaminated if at least ``percent`` of its words are hit.
    Null and empty texts have no words, null and empty items no windows; an item without an id hits words, but isn't
    listed. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "contamination")
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    wanted = work.saved(benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(lambda b: _windows(b, window), "item string, window long, words array<long>"), "windows")
    distinct = wanted.select("window", "words").dropDuplicates(["window"])
    shingles = work.saved(distinct.mapInArrow(_window_shingles, "window long, offset int, shingle long"), "shingles")
    # At most three sizes: windows of fewer words than a shingle are looked up by all of their words.
    sizes = sorted(r[0] for r in wanted.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect())

    any_shingle = docs.sparkSession.sparkContext.broadcast(_bits(shingles))
    counted = texts.mapInArrow(lambda b: _counted(b, any_shingle.value, sizes), "doc_id long, text_key long, n_words long, found array<struct<shingle: long, n: long>>")
    counted = work.saved(counted, "counted")
    frequency = counted.select(F.explode("found").alias("f")).groupBy("f.shingle").agg(F.sum("f.n").alias("frequency"))
    # A window with a shingle that no text has can't occur.
    ranked = shingles.join(frequency, "shingle", "left")
    rarest = ranked.groupBy("window").agg(F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset")).alias("r")).filter("r.frequency > 0")
    keys = work.saved(rarest.select("window", "r.shingle", "r.offset").join(distinct, "window"), "keys")

    key_shingle = docs.sparkSession.sparkContext.broadcast(_bits(keys))
    places = texts.mapInArrow(lambda b: _places(b, key_shingle.value, sizes, window), "doc_id long, text_key long, n_words long, at long, shingle long, around array<long>")
    start = F.col("at") - F.col("offset")
    length = F.size("words")
    fits = (start >= 0) & (start + length <= F.col("n_words")) & (F.slice("around", F.lit(window) - F.col("offset"), length) == F.col("words"))
    hits = work.saved(places.join(keys, "shingle").filter(fits).select("doc_id", "text_key", start.alias("start"), (start + length).alias("end"), "window"), "hits")

    row = ["doc_id", "text_key"]
    union = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda seen, run: F.struct(
            (seen["n"] + F.greatest(run["end"] - F.greatest(run["start"], seen["reach"]), F.lit(0))).alias("n"), F.greatest(seen["reach"], run["end"]).alias("reach")
        ),
        lambda seen: seen["n"],
    )
    covered = hits.groupBy(*row).agg(union.alias("n_hit"))
    found = hits.select(*row, "window").distinct().join(wanted.select("window", "item"), "window").select(*row, "item").distinct()
    listed = found.groupBy(*row).agg(F.array_sort(F.collect_list("item")).alias("items"))
    both = work.saved(covered.join(listed.select(F.col("doc_id").alias("i"), F.col("text_key").alias("k"), "items"), F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k"))), "found")
    both = both.select(F.col("doc_id").alias("i"), F.col("text_key").alias("k"), "n_hit", "items")
    out = counted.drop("found").join(both, F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return out.select(*row, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))


def _bits(shingles: DataFrame) -> np.ndarray:
    """A filter that lets all shingles of a table pass, and few others."""
    place = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    cells = shingles.groupBy(F.shiftright(place, 5).alias("cell")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(31)).cast("int"))).alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return out


def _passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero((bits[(place >> np.uint64(5)).astype(np.int64)] >> (place & np.uint64(31)).astype(np.uint32)) & 1)


def _shingles(hashes: np.ndarray, offsets: np.ndarray, sizes: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and hash of each run of words of the given sizes that passes the filter."""
    found = []
    for size in sizes:
        text, first, end = T.sequences(offsets, size)
        whole = end - first == size
        text, first, end = text[whole], first[whole], end[whole]
        keys = T.range_hashes(hashes, first, end)
        passed = _passing(bits, keys)
        found.append((text[passed], first[passed], keys[passed]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _lists(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """A list column of slices of 64-bit hashes."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[at].view(np.int64)))


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch["text"]):
            words = block.lowered().words(T.ALPHANUMERIC)
            hashes = words.hashes()
            text, first, end = T.sequences(words.offsets, size)
            for at in range(0, len(text), 50_000):
                part = slice(at, at + 50_000)
                items = batch["item"].slice(block.first, len(block)).take(pa.array(text[part]))
                yield pa.RecordBatch.from_arrays([items, pa.array(T.range_hashes(hashes, first[part], end[part]).view(np.int64)), _lists(hashes, first[part], end[part])], names=["item", "window", "words"])


def _window_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        offsets = np.concatenate([[0], np.cumsum(batch["words"].value_lengths().to_numpy())])
        hashes = batch["words"].flatten().to_numpy().view(np.uint64)
        text, first, end = T.sequences(offsets, SHINGLE_WORDS)
        keys = T.range_hashes(hashes, first, end)
        yield pa.RecordBatch.from_arrays([batch["window"].take(pa.array(text)), pa.array((first - offsets[text]).astype(np.int32)), pa.array(keys.view(np.int64))], names=["window", "offset", "shingle"])


def _counted(batches: Iterator[pa.RecordBatch], bits: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch["text"]):
            words = block.lowered().words(T.ALPHANUMERIC)
            _, _, keys = _shingles(words.hashes(), words.offsets, sizes, bits)
            distinct, n = np.unique(keys, return_counts=True)
            # The counts of a block are sums over its texts; its first row carries them.
            offsets = np.full(len(block) + 1, len(distinct), np.int32)
            offsets[0] = 0
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], names=["shingle", "n"]))
            kept = [batch[c].slice(block.first, len(block)) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([kept[0].cast(pa.int64()), kept[1], pa.array(words.counts()), found], names=["doc_id", "text_key", "n_words", "found"])


def _places(batches: Iterator[pa.RecordBatch], bits: np.ndarray, sizes: list[int], window: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of shingles with the ``window`` - 1 words before and the ``window`` words from there on."""
    for batch in batches:
        for block in T.blocks(batch["text"]):
            words = block.lowered().words(T.ALPHANUMERIC)
            hashes = words.hashes()
            text, first, keys = _shingles(hashes, words.offsets, sizes, bits)
            padded = np.concatenate([np.zeros(window - 1, np.uint64), hashes, np.zeros(window, np.uint64)])
            doc_id, key = (batch[c].slice(block.first, len(block)) for c in ("doc_id", "text_key"))
            for at in range(0, len(text), 20_000):
                part = slice(at, at + 20_000)
                rows = pa.array(text[part])
                columns = [doc_id.take(rows).cast(pa.int64()), key.take(rows), pa.array(words.counts()[text[part]]), pa.array(first[part] - words.offsets[text[part]])]
                columns += [pa.array(keys[part].view(np.int64)), _lists(padded, first[part], first[part] + 2 * window - 1)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_words", "at", "shingle", "around"])
