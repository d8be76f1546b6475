"""A quality classifier on document statistics: kernel ridge regression by random Fourier features.

Each text is reduced to a few statistics. Random Fourier features of them approximate a Gaussian kernel, partitions
sum their share of the normal equations, and the driver solves one small system. Isotonic regression then turns
scores into probabilities, fitted on scores that each half of the labels got from the model of the other half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.line_frequency import base_counts, split_lines
from faunaflow.llm.selection import text_key
from faunaflow.llm.storage import Workspace

FEATURES = 256
#: Tasks that sum the normal equations, whatever the number of labels.
SUMMING_TASKS = 16
#: With more labelled rows than these tasks should sum, there are more tasks, whose sums are added up in two steps.
SUMMED_ROWS = 250_000
RIDGES = (1e-4, 1e-3, 1e-2, 1e-1)
SCORE_BINS = 500
STATISTICS = ["length", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "marks", "shouts", "distinct_words", "stutters", "line_length", "wide_letters"]


@dataclass
class Model:
    """Statistics are centred and scaled, turned into features, weighed, and calibrated along ``levels``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    levels: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw = fourier_features((statistics - self.mean) / self.scale) @ self.weights
        # The slight slope keeps apart what calibration puts on one level.
        return np.clip(0.999 * np.interp(raw, self.scores, self.levels) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``score`` (0 to 1, the chance that the label is 1) of each row of ``docs`` (doc_id long, text).

    ``labels`` has doc_id and label (0 or 1); rows with a null in either are ignored, and of several labels of a
    document the larger counts. Null and empty texts are scored by their statistics, all zero. Without any label each
    score is 0.5. Only the text decides a score; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "quality")
    columns = ", ".join(f"{c} double" for c in STATISTICS)
    measured = work.saved(docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(_measured, f"doc_id long, text_key long, {columns}"), "statistics")
    known = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    labelled = work.saved(measured.join(known, "doc_id"), "labelled")
    model = fit(labelled)
    if model is None:
        return measured.select("doc_id", "text_key", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(shared.value.score(_matrix(batch)))], names=["doc_id", "text_key", "score"])

    return measured.mapInArrow(score, "doc_id long, text_key long, score double")


def fit(labelled: DataFrame) -> Model | None:
    """Fit on rows of doc_id, the statistics and label; None if there are no rows."""
    moments = labelled.agg(F.count("*"), *(F.avg(c) for c in STATISTICS), *(F.stddev_pop(c) for c in STATISTICS)).first()
    if not moments[0]:
        return None
    mean, scale = np.array(moments[1:], float).reshape(2, -1)
    scale = np.where(scale > 1e-9, scale, 1.0)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            x = np.column_stack([fourier_features((_matrix(batch) - mean) / scale), batch["label"].to_numpy()])
            half = batch["half"].to_numpy()
            for i in (0, 1):
                total[i] += x[half == i].T @ x[half == i]
        lines = total.reshape(-1, FEATURES + 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(lines))), pa.array([x.tobytes() for x in lines], pa.binary())], names=["line", "sums"])

    def added(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in parts["sums"].to_pylist())
        return pa.table({"line": parts["line"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    halves = labelled.withColumn("half", _half())
    # Lines of the matrices are added up in tasks, so the driver gets two matrices from any number of tasks.
    tasks = max(SUMMING_TASKS, moments[0] // SUMMED_ROWS)
    parts = halves.repartition(tasks, "doc_id").mapInArrow(sums, "line long, sums binary")
    parts = parts.withColumn("branch", F.spark_partition_id() % math.isqrt(tasks))
    branches = parts.groupBy("line", "branch").applyInArrow(added, "line long, sums binary")
    lines = branches.groupBy("line").applyInArrow(added, "line long, sums binary").collect()
    both = np.stack([np.frombuffer(r["sums"]) for r in sorted(lines, key=lambda r: r["line"])]).reshape(2, FEATURES + 2, FEATURES + 2)

    def solved(total: np.ndarray, ridge: float) -> np.ndarray:
        return np.linalg.solve(total[:-1, :-1] + ridge * max(total[0, 0], 1.0) * np.eye(FEATURES + 1), total[:-1, -1])

    def error(total: np.ndarray, weights: np.ndarray) -> float:
        return total[-1, -1] - 2 * weights @ total[:-1, -1] + weights @ total[:-1, :-1] @ weights

    ridge = min(RIDGES, key=lambda r: error(both[0], solved(both[1], r)) + error(both[1], solved(both[0], r)))
    crossed = [solved(both[1], ridge), solved(both[0], ridge)]

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = fourier_features((_matrix(batch) - mean) / scale)
            raw = np.where(batch["half"].to_numpy() == 0, x @ crossed[0], x @ crossed[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(np.clip(raw, -0.5, 1.5) * SCORE_BINS).astype(np.int64)), batch["label"]], names=["bin", "label"])

    bins = halves.mapInArrow(raw_scores, "bin long, label double").groupBy("bin").agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("bin").toPandas()
    levels = isotonic(bins["label"].to_numpy(), bins["n"].to_numpy())
    return Model(mean, scale, solved(both.sum(0), ridge), (bins["bin"].to_numpy() + 0.5) / SCORE_BINS, levels)


def fourier_features(x: np.ndarray) -> np.ndarray:
    """A constant and FEATURES cosines whose products approximate a Gaussian kernel as wide as the data."""
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(x.shape[1], FEATURES)) / np.sqrt(x.shape[1])
    waves = np.cos(np.clip(x, -8, 8) @ directions + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.column_stack([np.ones(len(x)), waves])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest rising sequence to weighted values: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _half() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy() for c in STATISTICS])


_KIND = {name: np.isin(np.arange(256), np.frombuffer(letters, np.uint8)) for name, letters in {"digits": b"0123456789", "marks": b".,;:?", "shouts": b"!"}.items()}


def text_statistics(block: T.Block) -> np.ndarray:
    """One row of STATISTICS for each text; shares are of words or of characters in words."""
    words = block.words(T.SPACED)
    lines = split_lines(block, words)
    counts = base_counts(block, words, lines)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[block.offsets[1:]] - sums[block.offsets[:-1]]

    data = block.data
    wide_capital = np.zeros(len(data), bool)
    wide_capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(block)), counts["n_words"])
    distinct = np.unique((owner.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    n, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    filled = np.maximum(np.bincount(lines.text[lines.last > lines.first], minlength=len(block)), 1)
    return np.column_stack(
        [
            np.log1p(counts["n_words"]),
            np.log1p(counts["word_chars"] / n),
            np.minimum(counts["n_symbols"] / n, 2),
            counts["n_dup_lines"] / filled,
            counts["n_repeat_words"] / n,
            per_text(((data >= 65) & (data <= 90)) | wide_capital) / chars,
            *(np.minimum(per_text(_KIND[kind][data]) / n, 3) for kind in ("digits", "marks", "shouts")),
            np.bincount((distinct >> np.uint64(52)).astype(np.int64), minlength=len(block)) / n,
            words.per_text(again) / n,
            np.log1p(counts["n_words"] / filled),
            per_text(data >= 0xC0) / chars,
        ]
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch["text"]):
            found = text_statistics(block)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)).cast(pa.int64()), batch["text_key"].slice(block.first, len(block)), *(pa.array(np.ascontiguousarray(x)) for x in found.T)], names=["doc_id", "text_key", *STATISTICS])
