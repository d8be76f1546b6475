"""A convolutional text classifier for toxicity, trained in numpy.

Words are hashed to embeddings; filters over one, two and three words run along the whole text, the strongest answer
of each filter counts, and a last layer weighs them. So a few words decide about a text of any length. A word's first
embedding value starts from how much more often it occurs in toxic texts than expected. Each language that the text's
own function words tell has its own threshold, which is mapped to ``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm import text as T
from faunaflow.llm.storage import Workspace

#: Training takes at most so many labelled documents of each class, whole texts of any length.
SAMPLE_DOCS = 1_500
#: Words in fewer sampled documents have no embedding.
LEAST_DOCS = 3
HASH_BITS = 20
SIZE, FILTERS, WIDTHS = 12, 6, (1, 2, 3)
EPOCHS, RATE = 40, 0.03
THRESHOLD = 0.7

_FUNCTION_WORDS = {
    "en": "the of and to is that it was for with",
    "fr": "le la les des et est une dans que qui",
    "de": "der die das und ist nicht ein von mit den",
    "es": "el los las y es una por con del que",
}


def _hashed(words: str) -> np.ndarray:
    (block,) = T.blocks(pa.array([words]))
    return np.unique(block.words(T.ALPHANUMERIC).hashes())


_LANGUAGES = [_hashed(words) for words in _FUNCTION_WORDS.values()]


@dataclass
class Network:
    """``rows`` gives the embedding of each hashed word; row 0 is for all words without one and stays zero."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    shift: np.ndarray
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(_LANGUAGES)))

    def answers(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Each filter's answer at each word; a window ends with the padding behind its text."""
        taps = self.filters[width]
        out = (self.embeddings @ taps[0])[ids]
        for i in range(1, width):
            out[:-i] += (self.embeddings @ taps[i])[ids[i:]]
        return out

    def strongest(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.concatenate([np.maximum.reduceat(self.answers(ids, width), starts) for width in WIDTHS], axis=1)

    def logits(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.maximum(self.strongest(ids, starts) + self.bias, 0) @ self.weights + self.shift[0]


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; toxic from THRESHOLD on) of each row of ``docs`` (doc_id long, text).

    ``labels`` has doc_id and label (1 for toxic); rows with a null in either are ignored. Null and empty texts are
    scored as a text without known words. Where the labels hold one class only, each score is that class. Only the
    text decides a score; other columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "toxicity")
    known = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    sample = work.saved(
        known.filter("label = 1").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS).unionByName(known.filter("label = 0").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)), "sample"
    )
    schema = "label int, language int, words binary"
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label").mapInArrow(_word_lists, schema).toPandas()
    if rows["label"].nunique() < 2:
        return docs.select("doc_id", F.lit(float(rows["label"].max()) if len(rows) else 0.0).alias("score"))
    texts = [np.frombuffer(x, np.int32) for x in rows["words"]]
    model = spark.sparkContext.broadcast(train(texts, rows["label"].to_numpy(), rows["language"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in batches:
            for block in T.blocks(batch["text"]):
                words, language = _words(block)
                ids, starts = _padded(network.rows[words.hashes() >> np.uint64(64 - HASH_BITS)], words.offsets)
                logit = network.logits(ids, starts) + network.shifts[language]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)).cast(pa.int64()), pa.array(_sigmoid(logit).astype(float))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def train(texts: list[np.ndarray], labels: np.ndarray, languages: np.ndarray) -> Network:
    """Fit on hashed words of texts; every fifth text only sets the thresholds."""
    apart = np.arange(len(texts)) % 5 == 4
    network = _start([t for t, x in zip(texts, apart) if not x], labels[~apart])
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    every = network.rows[np.concatenate(texts)]
    used = np.flatnonzero(~apart)
    ids, starts = _padded(np.concatenate([every[offsets[i] : offsets[i + 1]] for i in used]), np.concatenate([[0], np.cumsum(np.diff(offsets)[used])]))
    _descend(network, ids, starts, labels[used].astype(np.float32))

    logits = network.logits(*_padded(every, offsets))
    general = _threshold(logits, labels)
    for i in range(len(_LANGUAGES)):
        own = languages == i
        enough = min(labels[own].sum(), (1 - labels[own]).sum()) >= 20
        network.shifts[i] = np.log(THRESHOLD / (1 - THRESHOLD)) - (_threshold(logits[own], labels[own]) if enough else general)
    return network


def _start(texts: list[np.ndarray], labels: np.ndarray) -> Network:
    rng = np.random.default_rng(3)
    held = np.zeros((2, 1 << HASH_BITS), np.int32)
    for words, label in zip(texts, labels):
        held[int(label), np.unique(words)] += 1
    known = np.flatnonzero(held.sum(0) >= LEAST_DOCS)
    rows = np.zeros(1 << HASH_BITS, np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    expected = held.sum(0)[known] * labels.mean()
    surprise = (held[1, known] - expected) / np.sqrt(expected * (1 - labels.mean()) + 0.5)
    embeddings = np.zeros((len(known) + 1, SIZE), np.float32)
    embeddings[1:] = rng.normal(0, 0.02, (len(known), SIZE))
    embeddings[1:, 0] = surprise / max(1.0, surprise.max(initial=0))
    filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for taps in filters.values():
        taps[:, 0, : FILTERS // 2] = 1
    n = FILTERS * len(WIDTHS)
    return Network(rows, embeddings, filters, np.zeros(n, np.float32), np.full(n, 0.3, np.float32), np.full(1, -1, np.float32))


def _descend(network: Network, ids: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
    """Adam on the mean log loss, with classes weighed alike; only the strongest answers carry gradients."""
    parameters = [network.embeddings, *network.filters.values(), network.bias, network.weights, network.shift]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    weight = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1)).astype(np.float32)
    lengths = np.diff(np.append(starts, len(ids)))
    for epoch in range(1, EPOCHS + 1):
        places, peaks = [], []
        for width in WIDTHS:
            out = network.answers(ids, width)
            peak = np.maximum.reduceat(out, starts)
            at = np.empty(peak.shape, np.int64)
            for f in range(FILTERS):
                hits = np.flatnonzero(out[:, f] == np.repeat(peak[:, f], lengths))
                at[:, f] = hits[np.searchsorted(hits, starts)]
            places.append(at)
            peaks.append(peak)
        hidden = np.maximum(np.concatenate(peaks, axis=1) + network.bias, 0)
        slope = (_sigmoid(hidden @ network.weights + network.shift[0]) - labels) * weight
        back = slope[:, None] * network.weights * (hidden > 0)
        embedding_slopes = 1e-4 * network.embeddings
        filter_slopes = []
        for k, (width, at) in enumerate(zip(WIDTHS, places)):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            taps = network.filters[width]
            slopes = 1e-4 * taps
            for i in range(width):
                row = ids[np.minimum(at + i, len(ids) - 1)]
                slopes[i] += np.einsum("dfe,df->ef", network.embeddings[row], part)
                np.add.at(embedding_slopes, row.ravel(), (part[:, :, None] * taps[i].T[None]).reshape(-1, SIZE))
            filter_slopes.append(slopes)
        embedding_slopes[0] = 0
        slopes = [embedding_slopes, *filter_slopes, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
        for p, g, (m, v) in zip(parameters, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.999**epoch)) + 1e-6)


def _threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that parts the classes best; a clean text called toxic costs four missed ones."""
    order = np.argsort(logits)
    ordered, toxic = logits[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(toxic.sum(), 1)
    wrong = (len(toxic) - toxic.sum() - np.concatenate([[0], np.cumsum(1 - toxic)])) / max((1 - toxic).sum(), 1)
    cut = int(np.argmin(missed + 4 * wrong))
    low = ordered[cut - 1] if cut else ordered[0] - 1
    return float((low + (ordered[cut] if cut < len(ordered) else ordered[-1] + 1)) / 2)


def _words(block: T.Block) -> tuple[T.Words, np.ndarray]:
    """Words of a block without regard to case, and the likeliest language of each text."""
    words = block.lowered().words(T.ALPHANUMERIC)
    hashes = words.hashes()
    return words, np.argmax([words.per_text(np.isin(hashes, known)) for known in _LANGUAGES], axis=0)


def _padded(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words with empty ones behind them, so that no window reaches into the next text; starts of texts."""
    gap = max(WIDTHS)
    n = len(offsets) - 1
    out = np.zeros(len(ids) + gap * n, np.int32)
    out[np.arange(len(ids)) + gap * np.repeat(np.arange(n), np.diff(offsets))] = ids
    return out, offsets[:-1] + gap * np.arange(n)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch["text"]):
            words, language = _words(block)
            ids = (words.hashes() >> np.uint64(64 - HASH_BITS)).astype(np.int32)
            lists = pa.array([ids[a:b].tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["label"].slice(block.first, len(block)), pa.array(language, pa.int32()), lists], names=["label", "language", "words"])
