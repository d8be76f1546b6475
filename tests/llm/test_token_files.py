import heapq
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from faunaflow.llm import token_files as F
from faunaflow.llm.huffman import STEP, Code, code_lengths


def cost_of_huffman_tree(counts):
    heap, total = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        total += joined
        heapq.heappush(heap, joined)
    return total


def test_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(1)
    counts = rng.zipf(1.4, 300) * (rng.random(300) < 0.8)
    lengths = code_lengths(counts, 32)
    assert (lengths.astype(int) * counts).sum() == cost_of_huffman_tree(counts.tolist())
    short = code_lengths(2 ** np.arange(40), 9)
    assert short.max() <= 9 and (0.5 ** short.astype(float)).sum() <= 1
    assert code_lengths(np.array([0, 5])).tolist() == [0, 1] and not code_lengths(np.zeros(3, int)).any()


@pytest.mark.parametrize("n", [0, 1, STEP - 1, STEP, STEP + 1, 10_000])
def test_packed_ids_come_back(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 60_000).astype(np.uint32)
    code = Code(code_lengths(np.bincount(ids, minlength=2)))
    payload, offsets = code.pack(ids)
    assert n == 0 or (code.unpack(payload, offsets, n) == ids).all()


def test_files_hold_the_ids_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "BLOCK_TOKENS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i * 7 % 101, ["some words here", None, "", "é " * 200, "same"][i % 5], "x") for i in range(101)] + [(5, "again", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    folder = F.write_token_files(docs, path)
    library, at, expected = Tokenizer.from_file(path), 0, []
    for doc, text in sorted((r[0], r[1] or "") for r in rows):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    got = sorted(map(tuple, F.token_file_digest(spark, folder).collect()), key=lambda r: r[1])
    assert [r for r in got if r[0] != 5] == [r for r in expected if r[0] != 5]
    assert sorted(r[2:] for r in got) == sorted(r[2:] for r in expected)
    assert {zlib.crc32(r.ids) for r in F.read_token_files(spark, folder).collect()} == {r[3] for r in expected}
    assert F.token_file_digest(spark, F.write_token_files(docs.limit(0), path)).collect() == []
