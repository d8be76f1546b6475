import re

import numpy as np
import pyarrow as pa

from faunaflow.llm import text as T

ODD = ["", None, "a", "  ", "a b  c\n", "É à é", "a b a b a b", "x" * 50, "\n\n", "end", "A b, c-d"]


def test_words_match_a_regular_expression_on_each_text():
    for letters, pattern in ((T.SPACED, r"[^\x20\x09-\x0D]+"), (T.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
        for block in T.blocks(pa.array(ODD)):
            words = block.words(letters)
            got = [[block.text(words.starts[i], words.ends[i]) for i in range(a, b)] for a, b in zip(words.offsets, words.offsets[1:])]
            assert got == [re.findall(pattern, x or "") for x in ODD]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    (block,) = T.blocks(pa.array(["one two", "two one  three", "on etwo"]))
    h = block.words(T.SPACED).hashes()
    assert h[0] == h[3] and h[1] == h[2] and len(set(h.tolist())) == 5


def test_shingle_sets_match_python_sets():
    texts = ["a b c a b", "a", "", "b a", "a b c a b"]
    (block,) = T.blocks(pa.array(texts))
    keys = T.shingle_sets(block, T.SPACED, 2)
    sizes = np.bincount((keys >> np.uint64(52)).astype(int), minlength=5).tolist()
    assert sizes == [3, 1, 0, 1, 3]
    low = keys & np.uint64(2**52 - 1)
    assert low[:3].tolist() == low[-3:].tolist()


def test_blocks_hold_whole_texts(monkeypatch):
    monkeypatch.setattr(T, "BLOCK_BYTES", 10)
    texts = ["abcd", "efgh", "ijkl", "m" * 40, None, "n"]
    got = []
    for block in T.blocks(pa.array(["skip", *texts]).slice(1)):
        assert block.first == len(got)
        got += [block.text(a, b) for a, b in zip(block.offsets, block.offsets[1:])]
    assert got == [x or "" for x in texts]
