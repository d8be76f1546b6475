"""A corpus as compressed token ids, in document order.

The format is a folder with two Parquet tables. ``blocks`` holds payloads of Huffman-coded ids: each row is one
run of whole documents with their ids, their numbers of tokens, the number of tokens before it in its part and the
bit offsets where decoding can start. ``code`` holds the code length of each token id. Any block can be read alone,
and Parquet's own statistics on ``first_doc`` find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.huffman import Code, code_lengths
from faunaflow.llm.pretokens import encoder, read_spec
from faunaflow.llm.storage import Workspace

#: A block is closed once it holds so many ids; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 18

_BLOCKS = "part int, before long, first_doc long, docs array<long>, sizes array<long>, offsets array<long>, payload binary"


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0, path: str | None = None) -> str:
    """Write the token ids of ``docs`` (doc_id long, text) in ascending doc_id order and return the folder.

    Every document is encoded whole, without special tokens around it, and followed by ``end_id``. Null texts
    are empty, rows without a doc_id come first, rows that share one follow each other, ordered by their
    text; other columns are ignored. An empty table gives files without rows.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "token-files")
    path = path or f"{work.path}/tokens"
    spec = spark.sparkContext.broadcast(read_spec(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(spec.value)
        for batch in batches:
            for block in T.blocks(batch["text"]):
                ids, counts = pieces.encode(block)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                packed = [x.tobytes() for x in np.split(ids.astype("<u2") if ids.max(initial=0) < 65_536 else ids, (ends + np.arange(1, len(ends) + 1))[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)).cast(pa.int64()), pa.array(counts + 1), pa.array(packed, pa.binary())], names=["doc_id", "n_tokens", "ids"]
                )

    tokens = work.saved(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary"), "ids")
    # One row per token id of the vocabulary, whatever the size of the corpus.
    counted = tokens.select("ids", "n_tokens").mapInArrow(_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    kept = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(kept, "id long, bits int").coalesce(1).write.parquet(f"{path}/code")

    code = spark.sparkContext.broadcast(lengths)
    ordered = tokens.repartitionByRange("doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(lambda batches: _packed(batches, Code(code.value)), _BLOCKS).write.parquet(f"{path}/blocks")
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder: doc_id, start (tokens of all documents before it), n_tokens and ids (32-bit little-endian)."""
    return _decoded(spark, path, "doc_id long, start long, n_tokens long, ids binary", lambda ids: pa.array(ids, pa.binary()))


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """What ``read_token_files`` reads, with an unsigned crc32 in place of the ids."""
    return _decoded(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long", lambda ids: pa.array([zlib.crc32(x) for x in ids], pa.int64()))


def _decoded(spark: SparkSession, path: str, schema: str, last) -> DataFrame:
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    lengths = spark.read.parquet(f"{path}/code").toPandas()
    table = np.zeros(int(lengths["id"].max()) + 1 if len(lengths) else 1, np.uint8)
    table[lengths["id"]] = lengths["bits"]
    shared = spark.sparkContext.broadcast((table, _part_starts(blocks)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, starts = shared.value
        code = Code(table)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in ("part", "before", "docs", "payload")}
                sizes, offsets = (np.asarray(batch[name][i].values) for name in ("sizes", "offsets"))
                ends = np.cumsum(sizes)
                ids = code.unpack(row["payload"], offsets, int(ends[-1])).astype("<u4").tobytes()
                each = [ids[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), sizes.tolist())]
                first = starts[row["part"]] + row["before"]
                yield pa.RecordBatch.from_arrays([pa.array(row["docs"], pa.int64()), pa.array(first + ends - sizes), pa.array(sizes), last(each)], names=[x.split()[0] for x in schema.split(", ")])

    return blocks.select("part", "before", "docs", "sizes", "offsets", "payload").mapInArrow(decode, schema)


def _part_starts(blocks: DataFrame) -> dict[int, int]:
    """Tokens before each part: one number for each task that wrote the files."""
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).toPandas().sort_values("part")
    return dict(zip(parts["part"].tolist(), (parts["n"].cumsum() - parts["n"]).tolist()))


def _ids(row: bytes, n: int) -> np.ndarray:
    return np.frombuffer(row, "<u2" if len(row) == 2 * n else "<u4")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for row, n in zip(batch["ids"], batch["n_tokens"].to_pylist()):
            found = np.bincount(_ids(row.as_buffer(), n))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])


def _packed(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, before = TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    sizes: list[int] = []
    ids: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        payload, offsets = code.pack(np.concatenate(ids))
        values = [part, before, docs[0], docs, sizes, offsets, payload]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=[x.split()[0] for x in _BLOCKS.split(", ")])

    held = 0
    for batch in batches:
        for doc, n, row in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), batch["ids"]):
            if docs and held + n > BLOCK_TOKENS:
                yield block()
                docs, sizes, ids, held, before = [], [], [], 0, before + held
            docs.append(doc)
            sizes.append(n)
            ids.append(_ids(row.as_buffer(), n))
            held += n
    if docs:
        yield block()
