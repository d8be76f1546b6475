import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faunaflow.llm.mixing import mix_sources, poisson_steps, tempered_weights


def test_steps_are_the_poisson_distribution(spark):
    for mean in (0.3, 4.0, 900.0):
        steps = spark.range(1).select(poisson_steps(F.lit(mean))).first()[0]
        total = 0.0
        for k, step in enumerate(steps):
            total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            assert step == pytest.approx(total, abs=1e-9)
        assert steps[-1] == pytest.approx(1)


def test_shares_follow_the_weights_and_order_is_mixed(spark):
    rows = [(i, "x" * 9, "big" if i % 4 else "small" if i % 8 else None, "c") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    out = mix_sources(docs, weights, epochs=2).collect()
    shares = Counter(r.source for r in out)
    assert len(out) == pytest.approx(40_000, rel=0.05)
    assert [shares[s] / len(out) for s in ("big", "small", None)] == pytest.approx([0.25, 0.5, 0.25], abs=0.03)
    assert max(Counter((r.doc_id, r.copy) for r in out).values()) == 1
    rises = sum(a.doc_id < b.doc_id for a, b in zip(out, out[1:])) / len(out)
    assert rises == pytest.approx(0.5, abs=0.02)
    assert Counter(out) == Counter(mix_sources(docs.repartition(3), weights, epochs=2).collect())


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a", "s"), (1, "a", "s"), (2, "b", "other")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    assert {r.source for r in mix_sources(docs, weights, epochs=9).collect()} == {"s"}
    assert mix_sources(docs.limit(0), weights).collect() == []
    assert mix_sources(docs, weights.limit(0)).collect() == []
    assert tempered_weights(docs).count() == 3
