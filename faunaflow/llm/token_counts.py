"""Token counts of documents without their token ids.

Texts are split into pre-tokens, which a tokenizer never merges across. Each distinct pre-token of the corpus is encoded
once, to count its ids, and these counts are joined to how often each document holds it. The most used pre-tokens, of
which there are few, are looked up in a broadcast table; only the others meet their counts in a shuffle.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.pretokens import encoder, read_spec
from faunaflow.llm.storage import Workspace

#: The broadcast table holds no more pre-tokens than this; keys have at most 33 bytes.
MOST_COMMON = 300_000
LONGEST_KEY = 32
#: A task hands on what it has counted after so many distinct pre-tokens.
HELD_PIECES = 500_000


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512, most_common: int = MOST_COMMON) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Counts are those of the ``tokenizers`` library without begin, end, truncation or padding. Null texts
    count as empty, with no tokens; a null doc_id stays null; repeated rows are counted each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "token-counts")
    spec = spark.sparkContext.broadcast(read_spec(tokenizer_file))
    counted = work.saved(_counted_pieces(docs, spec), "pieces")
    common = spark.sparkContext.broadcast(_most_used(counted, most_common))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, row, known, pieces = TaskContext.get().partitionId(), 0, common.value, encoder(spec.value)
        for batch in batches:
            for block in T.blocks(batch["text"]):
                n = len(block)
                cuts = pieces.cuts(block)
                codes, found = T.distinct(block.data, cuts[:-1], cuts[1:])
                keys = [_key(x) for x in found]
                tokens = np.fromiter((known.get(k, -1) for k in keys), np.int64, len(keys))[codes]
                text = np.searchsorted(block.offsets, cuts[:-1], "right") - 1
                sums = np.bincount(text, np.maximum(tokens, 0), n).astype(np.int64)
                # Pairs of text and pre-token whose count isn't at hand.
                pairs, times = np.unique(text[tokens < 0] * max(len(keys), 1) + codes[tokens < 0], return_counts=True)
                items = pa.StructArray.from_arrays([pa.array([keys[i % len(keys)] for i in pairs.tolist()], pa.binary()), pa.array(times)], names=["key", "times"])
                places = np.searchsorted(pairs, np.arange(n + 1) * max(len(keys), 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, n).cast(pa.int64()),
                        pa.array(np.diff(block.offsets)),
                        pa.array(sums),
                        pa.array(np.full(n, part, np.int32)),
                        pa.array(np.arange(row, row + n)),
                        pa.ListArray.from_arrays(pa.array(places, pa.int32()), items),
                    ],
                    names=["doc_id", "n_bytes", "counted", "part", "row", "rare"],
                )
                row += n

    schema = "doc_id long, n_bytes long, counted long, part int, row long, rare array<struct<key: binary, times: long>>"
    measured = work.saved(docs.select("doc_id", "text").mapInArrow(measure, schema), "measured")
    rare = measured.select("part", "row", F.explode("rare").alias("rare")).select("part", "row", "rare.*")
    sums = rare.join(counted, "key").groupBy("part", "row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more"))
    total = F.col("counted") + F.coalesce("more", F.lit(0))
    return measured.join(sums, ["part", "row"], "left").select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))


def _key(piece: bytes) -> bytes:
    """A pre-token itself, or a digest that is longer than any such key."""
    return piece if len(piece) <= LONGEST_KEY else hashlib.blake2b(piece, digest_size=LONGEST_KEY + 1).digest()


def _counted_pieces(docs: DataFrame, spec) -> DataFrame:
    """Each distinct pre-token of all texts: key, uses and tokens."""

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, seen = encoder(spec.value), Counter()
        for batch in batches:
            for block in T.blocks(batch["text"]):
                cuts = pieces.cuts(block)
                codes, found = T.distinct(block.data, cuts[:-1], cuts[1:])
                for piece, n in zip(found, np.bincount(codes, minlength=len(found)).tolist()):
                    seen[piece] += n
                if len(seen) > HELD_PIECES:
                    yield _uses(seen)
                    seen.clear()
        yield _uses(seen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(spec.value)
        for batch in batches:
            tokens = [pieces.count(long or key) for key, long in zip(batch["key"].to_pylist(), batch["long"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["uses"], pa.array(tokens, pa.int32())], names=["key", "uses", "tokens"])

    used = docs.select("text").mapInArrow(use, "key binary, long binary, uses long")
    each = used.groupBy("key").agg(F.first("long").alias("long"), F.sum("uses").alias("uses"))
    return each.mapInArrow(count, "key binary, uses long, tokens int")


def _uses(seen: Counter) -> pa.RecordBatch:
    keys = [_key(x) for x in seen]
    long = [x if len(x) > LONGEST_KEY else None for x in seen]
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(long, pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["key", "long", "uses"])


def _most_used(counted: DataFrame, most: int) -> dict[bytes, int]:
    """Tokens of the most used pre-tokens: of those at least as used as some bound, which keeps them below ``most``."""
    level = F.floor(F.log2("uses") * 8)
    bound, held = None, 0
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        bound = row["level"]
    if bound is None:
        return {}
    table = counted.filter(level >= bound).select("key", "tokens").toArrow()
    return dict(zip(table["key"].to_pylist(), table["tokens"].to_pylist()))
