import random
from collections import defaultdict

import pytest

import corpus_pipeline
from faunaflow.llm import sharding as S


def made_up_rows(n, seed=1):
    """Invented texts of very unlike lengths, a third of them copies of one."""
    rng = random.Random(seed)
    return [(i, "copy of one text" if i % 3 == 0 else None if i % 50 == 1 else "x%d " % i * int(rng.paretovariate(1)), "s", "old") for i in range(n)]


@pytest.mark.parametrize(("n", "shards", "task_bytes"), [(3000, 16, 10**9), (3000, 5, 900), (3, 16, 10**9)])
def test_shards_are_even_ordered_and_complete(spark, monkeypatch, n, shards, task_bytes):
    monkeypatch.setattr(S, "TASK_BYTES", task_bytes)
    rows = made_up_rows(n)
    out = S.shard(spark.createDataFrame(rows, "doc_id long, text string, source string, shard string"), shards)
    assert out.columns == ["doc_id", "text", "source", "shard", "slot"]
    got = out.collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(r[0], r[1]) for r in rows]
    slots, sizes = defaultdict(list), dict.fromkeys(range(shards), 0)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len(r.text or "") + 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    largest = max(len(r[1] or "") + 1 for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest + 2


def test_tasks_far_smaller_than_the_tolerance_are_even(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_BYTES", 2_000)
    docs = spark.createDataFrame([(i, "text %04d" % i) for i in range(8000)], "doc_id long, text string")
    written = []
    saved = S.Workspace.saved
    monkeypatch.setattr(S.Workspace, "saved", lambda self, df, name: written.append(saved(self, df, name)) or written[-1])
    S.shard(docs, 4, tolerance=0.5).count()
    sizes = [r["count"] for r in written[-1].groupBy("range").count().collect()]
    assert len(sizes) == 40 and max(sizes) < 1.2 * min(sizes)


def test_copies_are_divided_only_by_necessary_cuts(spark):
    got = S.shard(spark.createDataFrame([(i, "text %d" % (i % 40)) for i in range(4000)], "doc_id long, text string"), 4, tolerance=0.2).collect()
    homes = defaultdict(set)
    for r in got:
        homes[r.text].add(r.shard)
    assert sum(len(x) > 1 for x in homes.values()) <= 3


def test_copies_of_the_mixed_corpus_are_scattered(spark):
    """Invented texts; few large sources and a small one, whose documents are repeated often."""
    rows = [(i, "text %d " % i * (400 if i < 100 else 1), "big" if i < 100 else "small") for i in range(110)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_documents(spark, docs, "").checkpoint()
    out = corpus_pipeline.sharded_documents(spark, mixed, "")
    assert out.columns == ["doc_id", "text", "source", "shard", "slot"]
    got, homes = out.collect(), defaultdict(list)
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in mixed.collect())
    for r in got:
        homes[r.doc_id].append(r.shard)
    often = [x for x in homes.values() if len(x) >= 8]
    assert often and all(len(set(x)) > 3 for x in often)


def test_odd_tables(spark):
    assert S.shard(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, None), (None, "a"), (1, "a"), (1, "a"), (1, "a")]
    got = S.shard(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(a), str(b)) for a, b in rows)
