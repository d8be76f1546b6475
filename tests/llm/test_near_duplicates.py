import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faunaflow.llm import near_duplicates as N
from faunaflow.llm import text as T


def brute_force(rows, size, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}

    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def made_up_rows():
    """Invented texts: unlike ones, chains of small edits, exact copies, and odd ones."""
    rng = random.Random(3)
    word = lambda: "w%d" % rng.randrange(400)
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "x " * 300]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([12, 60, 300]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(9)):
            base = list(base)
            for _ in range(max(1, len(base) // 40)):
                base[rng.randrange(len(base))] = word()
            texts += [" ".join(base)] * rng.choice([1, 1, 3])
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 3, texts[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("small_bucket", [24, 0])
def test_components_match_all_pairs(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(N, "SMALL_BUCKET", small_bucket)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in rows], "doc_id long, text string, component int, node string")
    for size in (2, 5) if small_bucket else (2,):
        got = {tuple(r)[:4] for r in N.near_duplicates(docs, size, 80).collect()}
        assert got == brute_force(rows, size, 80)


def test_empty_table_and_rows_without_id(spark):
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")]
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_rows_with_one_id_and_several_texts_link_by_each(spark):
    """Invented texts; two documents are each like another text of the first one."""
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(1, one), (1, two), (2, one + " more"), (3, two + " more"), (4, "c d e f")]
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_like_texts_meet_though_a_third_one_is_always_the_center(spark):
    """Invented words whose sketches agree so that document 1 is in each bucket of the other two, and like neither."""
    ids = [r.id for r in spark.range(1, 50).orderBy(F.xxhash64("id", F.lit(1))).collect()]
    b, c = ids[ids.index(1) + 1 :][:2]
    rows = [(1, "p7279 q7279 one two"), (b, "p7279 q7279 three"), (c, "p7279 q7279 four")]
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, b: min(b, c), c: min(b, c)}


def test_sketches_estimate_similarity():
    rng = random.Random(5)
    words = ["w%d" % rng.randrange(10**6) for _ in range(4000)]
    (block,) = T.blocks(pa.array([" ".join(words), " ".join(words[800:]), " ".join("v" + w for w in words)]))
    s = N.sketch(T.shingle_sets(block, T.SPACED, 2), 3)
    assert abs((s[0] == s[1]).mean() - 0.8) < 0.1
    chance = N.chance_of_equal_registers(np.array([4000]), np.array([4000]))[0]
    assert (s[0] == s[2]).mean() < chance + 0.02 and chance < 0.01
