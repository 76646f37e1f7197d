"""Tell the language of texts by their character trigrams.

A text is the TF-IDF vector of its lower-cased trigrams, hashed into buckets.
Spark counts in how many texts each bucket occurs, over all labelled texts. A
multinomial logistic regression is fitted by following the regularised leader
(FTRL-proximal) with an elastic net, which leaves most weights at zero, and a
temperature, fitted on texts that the weights have not seen, turns its sums
into honest probabilities.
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

BUCKETS = 1 << 15
# The weights are fitted on at most this many labelled texts, the first by a hash of their id.
MAX_TRAINING_TEXTS = 6_000
EPOCHS = 4
LEARNING_RATE, SMOOTHING = 0.5, 1e-3
L1, L2 = 1e-3, 1e-3
# One text in so many is kept from the weights, for the temperature.
CALIBRATION_SHARE = 5
UNKNOWN = "und"
TEXTS_AT_ONCE = 128
# Longer texts are read in pieces of so many characters.
PIECE_CHARS = 1 << 20


def trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index of the text, bucket) of every trigram, some texts or a piece of a long one at a time."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts.to_pylist()):
        text = f" {text or ''} ".lower()
        for at in range(0, len(text) - 2, PIECE_CHARS):
            rows.append(row)
            parts.append(text[at:at + PIECE_CHARS + 2])
            size += len(parts[-1])
            if size >= PIECE_CHARS:
                yield _buckets(rows, parts)
                rows, parts, size = [], [], 0
    if rows:
        yield _buckets(rows, parts)


def _buckets(rows: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    part = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    inside = part[2:] == part[:-2]
    mixed = (chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]) * np.uint32(0x85EBCA77) + chars[2:]
    buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    return np.asarray(rows)[part[:-2][inside]], buckets[inside].astype(np.int64)


@dataclass
class LanguageModel:
    """A weight for each bucket and language (rarity of the bucket included), and a bias for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """The probability of each language for each text."""
        n = len(texts)
        sums, times = np.zeros((n, len(self.languages))), np.zeros(n)
        for rows, buckets in trigrams(texts):
            times += np.bincount(rows, minlength=n)
            for k in range(len(self.languages)):
                sums[:, k] += np.bincount(rows, self.weights[buckets, k], minlength=n)
        return softmax(sums / np.maximum(times, 1)[:, None] + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str],
        rarity: np.ndarray) -> LanguageModel:
    """Fit on (buckets, their share of the text's trigrams) and the index of each text's language."""
    k = len(languages)
    # The last row is the bias, a feature of all texts without a penalty.
    lead, squares = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))
    penalty = np.full((BUCKETS + 1, 1), L1)
    penalty[-1] = 0
    features = [(np.append(b, BUCKETS), np.append(share * rarity[b], 1.0)) for b, share in texts]

    def weights(at) -> np.ndarray:
        over = np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - penalty[at], 0)
        return -over / ((SMOOTHING + np.sqrt(squares[at])) / LEARNING_RATE + L2)

    held = np.arange(len(labels)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    rng = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(~held)):
            at, x = features[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            grown = squares[at] + gradient ** 2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / LEARNING_RATE * w
            squares[at] = grown
    final = weights(slice(None))
    sums = np.array([features[i][1] @ final[features[i][0]] for i in np.flatnonzero(held)]).reshape(held.sum(), k)
    final /= temperature(sums, labels[held])
    return LanguageModel(languages, final[:-1] * rarity[:, None], final[-1])


def temperature(sums: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the sums under which the labels are likeliest; 1 without labels."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    # One more imagined text of a random language keeps the best value finite.
    losses = [-np.log(softmax(sums / t)[np.arange(len(labels)), labels] + 1e-300).sum()
              - np.log(softmax(sums / t).min(axis=1) + 1e-300).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def texts_with_bucket(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs."""
    def run(batches):
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column("text").slice(at, TEXTS_AT_ONCE)
                has = np.zeros((len(texts), BUCKETS), bool)
                for rows, buckets in trigrams(texts):
                    has[rows, buckets] = True
                found += has.sum(axis=0)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], names=["bucket", "texts"])

    rows = docs.select("text").mapInArrow(run, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows.column("bucket").to_numpy()] = rows.column("texts").to_numpy()
    return counts


def train(docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language or an id are left out.

    All of them count for the rarity of trigrams; the weights are fitted on at most ``max_texts``.
    """
    docs = docs.where("lang is not null and doc_id is not null").select(
        "text", "lang", F.xxhash64(F.col("doc_id").cast("string")).alias("hash"))
    counts = texts_with_bucket(docs)
    rarity = np.log((1 + counts.max()) / (1 + counts)) + 1
    last = docs.select("hash").orderBy("hash").limit(max_texts).agg(F.max("hash")).first()[0]

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                counts = np.zeros(BUCKETS, np.int64)
                for _, buckets in trigrams(batch.column("text").slice(row, 1)):
                    counts += np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(counts)
                share = (counts[used] / max(counts.sum(), 1)).astype("<f4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("hash").slice(row, 1), batch.column("lang").slice(row, 1),
                     pa.array([used.astype("<u2").tobytes()]), pa.array([share.tobytes()])],
                    names=["hash", "lang", "buckets", "shares"])

    rows = (docs.where(F.col("hash") <= F.lit(last)).limit(max_texts)
            .mapInArrow(run, "hash long, lang string, buckets binary, shares binary").toArrow()
            .sort_by([("hash", "ascending"), ("lang", "ascending"), ("buckets", "ascending")]))
    languages = sorted(set(rows.column("lang").to_pylist()))
    labels = np.array([languages.index(x) for x in rows.column("lang").to_pylist()], np.int64)
    texts = [(np.frombuffer(b, "<u2").astype(np.int64), np.frombuffer(s, "<f4").astype(float))
             for b, s in zip(rows.column("buckets").to_pylist(), rows.column("shares").to_pylist())]
    return fit(texts, labels, languages, rarity)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of each text and its probability.

    A null text, or one without a letter, is ``und`` with a score of 0; so are
    all texts if the model has learnt no language.
    """
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                if model.languages:
                    chances = model.chances(part.column("text"))
                    best, score = chances.argmax(axis=1), chances.max(axis=1)
                    names = pa.array(model.languages).take(pa.array(best))
                else:
                    names, score = pa.nulls(part.num_rows, pa.string()), np.zeros(part.num_rows)
                known = pc.and_(part.column("has_letter"), pc.is_valid(names))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.if_else(known, names, UNKNOWN), pc.if_else(known, pa.array(score), 0.0)],
                    names=["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", letters).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that the model never learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the languages outside the held-out fold."""
    docs = table(spark, data_dir, "documents")
    return predict(docs, train(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
