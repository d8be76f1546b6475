import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faunaflow.llm import text as T
from faunaflow.llm.pretokens import PieceEncoder, read_spec
from faunaflow.llm.token_counts import token_counts

#: Invented texts with the white space, scripts and control strings that splitting could get wrong.
TEXTS = [
    None, "", " ", "\n", "word", " word", "word ", "two  blanks", "a \n b", "\n\nx\n\n", "tab\there", "it's we'll I'M 'tis",
    "no break    space", "wide　 　gap", "<|endoftext|>", "a  <|endoftext|>  b<|endoftext|>", "<|endof text|>",
    "Ñandú ciónque élan", "数字 123 456", "x" * 3000, "a b   c", "😀 😀", "\x1c a\x1c b \x00", "é ét", "12 3a4", "end.\r\nnext",
]


def all_texts():
    rng = random.Random(1)
    parts = [x for x in TEXTS if x] + [" ", "  ", "\n", "'s", "?!"]
    return TEXTS + ["".join(rng.choices(parts, k=8)) for _ in range(300)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, pieces = Tokenizer.from_file(path), PieceEncoder(read_spec(path))
    texts = all_texts()
    for block in T.blocks(pa.array(texts)):
        ids, counts = pieces.encode(block)
        got = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert got == [library.encode(x or "", add_special_tokens=False).ids for x in texts]


def colliding_words():
    """The Thue-Morse sequence over a and b and its complement: equal in any polynomial hash modulo a power of two."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return [word, word.translate(str.maketrans("ab", "ba"))]


def test_words_made_to_collide_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pieces = Tokenizer.from_file(path), PieceEncoder(read_spec(path))
    for texts in (colliding_words(), colliding_words()[::-1]):
        for block in T.blocks(pa.array(texts)):
            ids, counts = pieces.encode(block)
            assert ids.tolist() == [i for x in texts for i in library.encode(x, add_special_tokens=False).ids]


@pytest.mark.parametrize("most_common", [0, 20, 300_000])
def test_counts_equal_those_of_whole_texts(spark, most_common):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), all_texts() + colliding_words()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.n_tokens for r in token_counts(docs, path, most_common=most_common).collect()}
    assert got == {i: len(library.encode(x or "", add_special_tokens=False).ids) for i, x in enumerate(texts)}


def test_counts_of_a_table_with_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, "one two", 5), (None, "é", 5), (2, None, 5), (1, "one two", 5), (3, "a " * 600, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, token_counts(docs, path).collect()), key=str)
    assert got == sorted([(1, 7, 2, False), (None, 2, 1, False), (2, 0, 0, False), (1, 7, 2, False), (3, 1200, 601, True)], key=str)
    assert token_counts(docs.limit(0), path).collect() == []
