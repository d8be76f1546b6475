import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.quality_classifier import fourier_features, isotonic, quality_scores, text_statistics
from faunaflow.llm.toxicity import THRESHOLD, toxicity_scores


def made_up_texts(n, seed=1):
    """Invented prose; every fourth text holds a made-up insult, every third is shouted junk."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["w%d" % int(rng.paretovariate(0.6)) for _ in range(rng.randrange(40, 200))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["zounderkite", "gobermouch", "fopdoodle"])
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(i % 4 == 0), int(i % 3 != 0), "x"))
    return rows


SCHEMA = "doc_id long, text string, toxic int, quality int, score string"


def test_toxic_texts_are_told_apart_on_held_out_texts(spark):
    docs = spark.createDataFrame(made_up_texts(900), SCHEMA)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, docs.filter("doc_id < 600").select("doc_id", F.col("toxic").alias("label"))).collect()}
    assert len(scores) == 900
    assert np.mean([(scores[i] >= THRESHOLD) == (i % 4 == 0) for i in range(600, 900)]) > 0.97


def test_quality_is_told_apart_on_held_out_texts(spark):
    docs = spark.createDataFrame(made_up_texts(600), SCHEMA)
    scores = {r.doc_id: r.score for r in quality_scores(docs, docs.filter("doc_id < 400").select("doc_id", F.col("quality").alias("label"))).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 != 0) for i in range(400, 600)]) > 0.97


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_odd_rows(spark, scores):
    odd = [(None, None, None, None, None), (1, "", 1, 1, None), (2, "a", 0, 0, None), (2, "a", 0, 0, None), (3, "b " * 30_000, None, None, None)]
    docs = spark.createDataFrame(odd, SCHEMA)
    got = scores(docs, docs.select("doc_id", F.col("toxic").alias("label"))).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 2, 2, 3] and all(0 <= r.score <= 1 for r in got)
    assert scores(docs.limit(0), docs.select("doc_id", F.col("toxic").alias("label"))).collect() == []
    assert len(scores(docs, docs.select("doc_id", F.col("toxic").alias("label")).limit(0)).collect()) == 5


def test_parts():
    assert isotonic(np.array([0.0, 1, 0, 2]), np.array([1, 1, 3, 1])).tolist() == [0, 0.25, 0.25, 2]
    x = np.random.default_rng(0).normal(size=(50, 6))
    kernel = np.exp(-((x[:, None] - x[None]) ** 2).sum(2) / 2 / 6)
    assert np.abs(fourier_features(x)[:, 1:] @ fourier_features(x)[:, 1:].T - kernel).mean() < 0.08
    (block,) = T.blocks(pa.array(["", "ÉA b b 1!"]))
    statistics = text_statistics(block)
    assert not statistics[0].any() and statistics[1][5] == pytest.approx(2 / 6) and statistics[1][10] == 0.25
