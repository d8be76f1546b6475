"""Near-duplicate documents by HyperMinHash sketches, with every link confirmed on the full shingle sets.

A sketch deals the shingles of a document into 256 buckets and keeps for each bucket the smallest hash in
16 bits: its number of leading zeros and the 10 bits after the first one. Documents that agree in a band of
registers are candidates; the share of equal registers, less the share expected by chance, estimates their
similarity and sorts out most false ones; the texts decide the rest.

Documents with equal shingle sets are one node from the start. In a few rounds, each bucket of candidates
compares its members with one member only, and what is linked counts as one component. The last round compares
what is still apart: in small buckets each pair, in large ones the pairs that share one of their rarest shingles,
as every similar pair must. So large groups of copies never meet pair by pair, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.components import connected_components
from faunaflow.llm.selection import text_key
from faunaflow.llm.skew import joined_by_key
from faunaflow.llm.storage import Workspace

BUCKETS = 256
MANTISSA_BITS = 10
VALUE_BITS = 44
#: Two documents of similarity 0.8 share one of 42 bands of 6 registers but for 3 cases in a million.
BAND_ROWS, BANDS = 6, 42
STAR_ROUNDS = 2
#: Buckets of up to so many nodes compare each pair in the last round.
SMALL_BUCKET = 24

_EMPTY = np.uint16(65535)
#: For each bucket, the order in which it looks for a filled one when it is empty itself.
_DONOR_RANK = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1).astype(np.uint8)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, letters: np.ndarray = T.SPACED) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): doc_id, n_shingles, component_id, kept, text_key.

    Texts are lower-cased (A-Z). A document's set is its distinct shingles of ``shingle_words`` words; a
    shorter text is one shingle. Documents are linked where 100 * intersection >= percent * union, and
    ``component_id`` is the smallest doc_id reachable over links. Null and empty texts have no shingles
    and stay alone. Rows that share a doc_id are one document, linked where any of its texts is; a null doc_id
    stays null and is never linked. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    sketched = work.saved(
        docs.withColumn("text_key", text_key()).mapInArrow(lambda batches: _sketches(batches, shingle_words, letters), "doc_id long, text_key long, n_shingles long, set_a long, set_b long, sketch binary"),
        "sketches",
    )
    linkable = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")
    groups = work.saved(linkable.groupBy("set_a", "set_b").agg(first).select("set_a", "set_b", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.sketch"), "groups")
    nodes = groups.select("node", "n_shingles", "sketch")
    components = _linked(docs, nodes, work, shingle_words, percent, letters)
    smallest = groups.join(components, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    out = sketched.drop("sketch").join(smallest, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNull(), None).when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")


def _linked(docs: DataFrame, nodes: DataFrame, work: Workspace, size: int, percent: int, letters: np.ndarray) -> DataFrame:
    """``node`` and ``component`` of all nodes that have a link."""
    bands = work.saved(nodes.select("node", "sketch").mapInArrow(_bands, "node long, band long"), "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last").select("band")
    members = work.saved(bands.join(shared, "band"), "members")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.join(wanted, "doc_id", "left_semi").withColumn("text_key", text_key()).dropDuplicates(["doc_id", "text_key"])
    texts = work.saved(texts.withColumnRenamed("doc_id", "node"), "texts")

    component = members.select("node", F.col("node").alias("component")).limit(0)
    tried = None
    for turn in range(STAR_ROUNDS + 1):
        now = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # Buckets whose members are all linked already are done.
        order = F.struct((F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))).alias("o"), F.col("node").alias("center"), F.col("component").alias("center_component"))
        centers = now.groupBy("band").agg(F.min(order).alias("c"), F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n")).filter("lo < hi").select("band", "n", "c.center", "c.center_component")
        if turn < STAR_ROUNDS:
            pairs = now.join(centers, "band").filter("component != center_component").select(F.col("node").alias("x"), F.col("center").alias("y"))
        else:
            apart = work.saved(now.join(centers.select("band", "n"), "band"), "apart")
            few = apart.filter(F.col("n") <= SMALL_BUCKET)
            other = few.select("band", F.col("node").alias("y"), F.col("component").alias("other"))
            pairs = few.join(other, "band").filter("node < y AND component != other").select(F.col("node").alias("x"), "y")
            many = apart.filter(F.col("n") > SMALL_BUCKET).select("node", "component").distinct()
            pairs = pairs.unionByName(_sharing_rare_shingles(many.join(texts, "node"), work, size, percent, letters))
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        pairs = work.saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            # The centers may be the same ones again; what they keep apart is left to the last round.
            continue
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = work.saved(_confirmed(pairs, nodes, texts, size, percent, letters), "links")
        known = component.select(F.col("node").alias("a"), F.col("component").alias("b"))
        component = connected_components(links.unionByName(known), work)
    return component


def _sharing_rare_shingles(nodes: DataFrame, work: Workspace, size: int, percent: int, letters: np.ndarray) -> DataFrame:
    """All pairs (x, y) of different components that can be similar, from ``nodes`` (node, component, text, text_key).

    With the shingles of each set ordered from rare to frequent, two similar sets share one among the first
    ones, and enough shingles are left from there on to reach the overlap that their sizes ask for.
    """
    sets = work.saved(nodes.mapInArrow(lambda batches: _exploded(batches, size, letters), "node long, component long, text_key long, size long, shingle long"), "sets")
    frequency = work.saved(sets.groupBy("shingle").agg(F.count("*").alias("frequency")), "frequency")
    rarest = Window.partitionBy("node", "text_key").orderBy("frequency", "shingle")
    ranked = joined_by_key(sets, frequency, "shingle", "frequency").withColumn("left", F.col("size") - F.row_number().over(rarest) + 1)
    first = work.saved(ranked.filter(F.col("left") * 100 >= F.col("size") * percent).filter("frequency > 1").drop("frequency", "text_key"), "rare")
    main = first.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("n")).filter("n > 1")
    # Of two components that meet at a shingle, one at least isn't the largest there.
    minor = first.join(main, "shingle").filter("component != main").drop("main", "n")
    other = first.select("shingle", *(F.col(c).alias(f"{c}_y") for c in ("node", "component", "size", "left")))
    reach = (F.least("left", "left_y") * (100 + percent) >= (F.col("size") + F.col("size_y")) * percent) & (F.col("component") != F.col("component_y"))
    return minor.join(other, (minor["shingle"] == other["shingle"]) & reach).select(F.col("node").alias("x"), F.col("node_y").alias("y")).distinct()


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int, letters: np.ndarray) -> DataFrame:
    """The pairs (a, b) that are similar enough: by size and sketch first, then by their whole texts."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*(F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in df.columns))

    likely = (
        pairs.join(side(nodes, "a"), "a")
        .filter("n_shingles_a > 0")
        .join(side(nodes, "b"), "b")
        .filter(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
        .select("a", "b", "n_shingles_a", "n_shingles_b", "sketch_a", "sketch_b")
        .mapInArrow(lambda batches: _likely(batches, percent / 100), "a long, b long")
    )
    whole = likely.join(side(texts.drop("text_key"), "a"), "a").join(side(texts.drop("text_key"), "b"), "b").select("a", "b", "text_a", "text_b")
    return whole.mapInArrow(lambda batches: _similar(batches, size, percent, letters), "a long, b long")


def _sketches(batches: Iterator[pa.RecordBatch], size: int, letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch["text"]):
            keys = T.shingle_sets(block.lowered(), letters, size)
            text = (keys >> np.uint64(52)).astype(np.int64)
            counts = np.bincount(text, minlength=len(block))
            offsets = np.concatenate([[0], np.cumsum(counts)])
            sums = []
            for salt in (1, 2):
                total = np.zeros(len(keys) + 1, np.uint64)
                np.cumsum(T.mix((keys << np.uint64(12)) + np.uint64(salt)), out=total[1:])
                sums.append((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(block.first, len(block)).cast(pa.int64()), batch["text_key"].slice(block.first, len(block)), pa.array(counts), *map(pa.array, sums), pa.array([x.tobytes() for x in sketch(keys, len(block))], pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "sketch"],
            )


def _exploded(batches: Iterator[pa.RecordBatch], size: int, letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch["text"]):
            keys = _one_block(block, size, letters)
            text = (keys >> np.uint64(52)).astype(np.int64)
            columns = [batch[c].slice(block.first, len(block)).to_numpy()[text] for c in ("node", "component", "text_key")]
            columns += [np.bincount(text, minlength=len(block))[text], (keys & np.uint64(2**52 - 1)).view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["node", "component", "text_key", "size", "shingle"])


def sketch(keys: np.ndarray, n: int) -> np.ndarray:
    """Registers of n texts from their sorted shingle sets; a text without shingles has none filled."""
    cells = keys >> np.uint64(VALUE_BITS)
    lowest = np.concatenate([[True], cells[1:] != cells[:-1]]) if len(keys) else np.zeros(0, bool)
    value = (keys[lowest] & np.uint64(2**VALUE_BITS - 1)).astype(np.float64)
    fraction, exponent = np.frexp(value)
    registers = np.full(n * BUCKETS, _EMPTY)
    registers[cells[lowest].astype(np.int64)] = ((VALUE_BITS - exponent) << MANTISSA_BITS) + np.maximum((2 * fraction - 1) * 2**MANTISSA_BITS, 0).astype(np.int64)
    registers = registers.reshape(n, BUCKETS)
    filled = registers != _EMPTY
    for i in np.flatnonzero(filled.any(1) & ~filled.all(1)):
        empty, donors = np.flatnonzero(~filled[i]), np.flatnonzero(filled[i])
        registers[i, empty] = registers[i, donors[_DONOR_RANK[np.ix_(empty, donors)].argmin(1)]]
    return registers


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 2_000):
            batch = whole.slice(at, 2_000)
            rows = _registers(batch["sketch"])[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
            for j in range(BAND_ROWS):
                key = T.mix(key * np.uint64(65_537) + rows[:, :, j])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["node"].to_numpy(), BANDS)), pa.array(key.ravel().view(np.int64))], names=["node", "band"])


def chance_of_equal_registers(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How often registers of two unlike sets of n and m shingles agree, for sets dealt over the buckets."""
    total = np.zeros(len(n))
    n, m = np.maximum(n / BUCKETS, 1.0), np.maximum(m / BUCKETS, 1.0)
    for zeros in range(VALUE_BITS):
        value, width = 0.75 * 2.0**-zeros, 2.0 ** -(zeros + 1 + MANTISSA_BITS)
        total += 2**MANTISSA_BITS * n * m * np.exp(-(n + m) * value) * width**2
    return np.minimum(total, 0.5)


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimated similarity isn't clearly below ``least``: five standard errors are allowed."""
    for whole in batches:
        for at in range(0, len(whole), 5_000):
            batch = whole.slice(at, 5_000)
            n, m = (batch[f"n_shingles_{x}"].to_numpy() for x in "ab")
            equal = (_registers(batch["sketch_a"]) == _registers(batch["sketch_b"])).mean(1)
            chance = chance_of_equal_registers(n, m)
            estimate = (equal - chance) / (1 - chance)
            error = np.sqrt(least * (1 - least) / np.minimum(BUCKETS, np.maximum(n, m)))
            keep = pa.array(estimate >= least - 5 * error)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(keep)


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int, letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in T.blocks(batch["text_a"]):
            sides = [_one_block(first, size, letters)]
            sides.append(_numbered(batch["text_b"].slice(first.first, len(first)), size, letters))
            a, b = sides
            common = np.intersect1d(a, b, assume_unique=True)
            counts = [np.bincount((x >> np.uint64(52)).astype(np.int64), minlength=len(first)) for x in (a, b, common)]
            keep = (counts[2] > 0) & (100 * counts[2] >= percent * (counts[0] + counts[1] - counts[2]))
            part = batch.slice(first.first, len(first))
            yield pa.RecordBatch.from_arrays([part["a"], part["b"]], names=["a", "b"]).filter(pa.array(keep))


def _one_block(block: T.Block, size: int, letters: np.ndarray) -> np.ndarray:
    return T.shingle_sets(block.lowered(), letters, size)


def _numbered(column: pa.Array, size: int, letters: np.ndarray) -> np.ndarray:
    """Shingle sets of a column that may span several blocks, numbered from its first text."""
    return np.concatenate([_one_block(block, size, letters) + (np.uint64(block.first) << np.uint64(52)) for block in T.blocks(column)])
