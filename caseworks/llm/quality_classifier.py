"""Score texts for quality with naive Bayes support vectors.

A text is the set of its character trigrams and of patterns of repeated words.
Each feature is scaled by the log ratio of its frequency in good and bad
texts, and a linear model with hinge loss is fitted on the scaled features by
dual coordinate descent. A logistic curve turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.storage import table
from caseworks.llm.words import ngram_hashes, split_words, text_slices

FEATURES = 1 << 16
# The model is fitted on at most this many labelled texts, the first by a hash of their id.
MAX_TRAINING_TEXTS = 8_000
PENALTY = 1.0
EPOCHS = 12
TEXTS_AT_ONCE = 256


def text_features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once, by text; an empty text has none."""
    words = split_words(part.column("text"))
    n = part.num_rows
    sizes = np.asarray(pc.binary_length(part.column("text")).fill_null(0), np.int64)
    owner = np.repeat(np.arange(n), sizes)
    data = words.data.astype(np.uint32)
    flags = np.zeros(n * FEATURES, bool)
    if len(data) > 2:
        code = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)
        inside = owner[:-2] == owner[2:]
        flags[owner[:-2][inside] * FEATURES + code[inside]] = True
    # How large a share of the words repeat the word 1, 2 or 3 before, in powers of two.
    hashes, text = words.hashes(), words.owner()
    for gap in (1, 2, 3):
        same = (hashes[gap:] == hashes[:-gap]) & (text[gap:] == text[:-gap])
        share = np.bincount(text[gap:][same], minlength=n) / np.maximum(words.counts, 1)
        level = np.floor(-np.log2(np.maximum(share, 2.0 ** -12))).astype(np.int64)
        marked = words.counts > 0
        flags[np.flatnonzero(marked) * FEATURES + _reserved(gap, level[marked])] = True
    found = np.flatnonzero(flags)
    return found // FEATURES, found % FEATURES


def _reserved(gap: int, level: np.ndarray) -> np.ndarray:
    keys = (np.uint64(1000 * gap) + level.astype(np.uint64))
    return (ngram_hashes(keys, 1) % np.uint64(FEATURES)).astype(np.int64)


@dataclass
class QualityModel:
    """Weights of the features (log ratios included) and the curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        sums = np.bincount(texts, self.weights[features], minlength=n)
        norms = np.sqrt(np.maximum(np.bincount(texts, minlength=n), 1))
        return 1 / (1 + np.exp(-(self.slope * (sums / norms + self.bias) + self.offset)))


def fit(features: list[np.ndarray], good: np.ndarray, penalty: float = PENALTY,
        epochs: int = EPOCHS) -> QualityModel:
    """Fit the model on feature sets and their labels (true is good).

    With a single class, or no text at all, the score is constant.
    """
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([f for f, g in zip(features, good) if g == label]), minlength=FEATURES) + 1.0
              for label in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    scale = [1 / np.sqrt(max(len(f), 1)) for f in features]
    sign = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in total.
    most = np.where(good, penalty * len(good) / (2 * good.sum()), penalty * len(good) / (2 * (~good).sum()))
    values = [ratios[f] * s for f, s in zip(features, scale)]
    length = np.array([v @ v + 1 for v in values])
    w, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(good))
    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for i in rng.permutation(len(good)):
            gradient = sign[i] * (w[features[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / length[i], 0), most[i]) - alpha[i]
            if step:
                alpha[i] += step
                w[features[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
    margins = np.array([w[f] @ v for f, v in zip(features, values)]) + bias
    slope, offset = _logistic(margins, good)
    return QualityModel(w * ratios, bias, slope, offset)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, with smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))])
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)) @ x.T + 1e-6 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, x @ (target - p) - 1e-6 * beta)
    return float(beta[0]), float(beta[1])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in slices of bounded text size and number of texts."""
    for batch in batches:
        for part in text_slices(batch):
            for at in range(0, part.num_rows, TEXTS_AT_ONCE):
                yield part.slice(at, TEXTS_AT_ONCE)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality): at most ``max_texts`` of them, by a hash of the id."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))

    def run(batches):
        for part in _parts(batches):
            texts, features = text_features(part)
            bounds = np.searchsorted(texts, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.string()), part.column("quality").cast(pa.int32()),
                 pa.array([features[a:b].astype("<u2").tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                names=["doc_id", "quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(run, "doc_id string, quality int, features binary").toArrow()
            .sort_by([("doc_id", "ascending"), ("features", "ascending")]))
    sets = [np.frombuffer(x, "<u2").astype(np.int64) for x in rows.column("features").to_pylist()]
    return fit(sets, np.array(rows.column("quality").to_pylist(), dtype=np.int64).astype(bool))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each text is good; null and empty texts are scored alike."""
    def run(batches):
        for part in _parts(batches):
            scores = model.scores(*text_features(part), part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
