"""Held-out accuracy and calibration on made-up languages, plain counts of trigrams, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from caseworks.llm import language_id
from caseworks.llm.language_id import predict, texts_with_bucket, train, trigrams

SCHEMA = "doc_id long, text string, lang string, score int"
PARTS = {"aa": ["ka", "lo", "mi", "ter", "sän"], "bb": ["ve", "ru", "pol", "mi", "ño"], "cc": ["ka", "ru", "zed", "ek", "ли"]}


def made_up_texts(n=600, seed=4):
    rng = random.Random(seed)
    rows = []
    for doc in range(n):
        lang = rng.choice(sorted(PARTS))
        words = ["".join(rng.choice(PARTS[lang if rng.random() < 0.9 else rng.choice(sorted(PARTS))])
                         for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 60))]
        rows.append((doc, " ".join(words), lang, 0))
    return rows


def test_held_out_accuracy_and_calibration(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    model = train(docs.where("doc_id < 400"))
    assert 0 < (model.weights != 0).mean() < 0.5
    got = {r.doc_id: r for r in predict(docs, model).collect()}
    right = [got[d].lang_pred == lang for d, _, lang, _ in rows if d >= 400]
    scores = [got[d].score for d, *_ in rows if d >= 400]
    assert np.mean(right) > 0.9 and abs(np.mean(right) - np.mean(scores)) < 0.08
    again = train(docs.where("doc_id < 400").repartition(7))
    assert {r.doc_id: r for r in predict(docs, again).collect()} == got


def test_counts_cover_all_texts_whole(spark, monkeypatch):
    texts = [t for _, t, _, _ in made_up_texts(200)] + [None, "", "é", "x" * 500]
    whole = np.zeros(language_id.BUCKETS)
    for text in texts:
        whole[np.unique(np.concatenate([b for _, b in trigrams(pa.array([text], pa.string()))] or [[]]).astype(int))] += 1
    monkeypatch.setattr(language_id, "PIECE_CHARS", 50)
    pieces = list(trigrams(pa.array(texts, pa.string())))
    rows = np.concatenate([r for r, _ in pieces])
    assert np.bincount(rows, minlength=len(texts)).tolist() == [len(t or "") for t in texts]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert texts_with_bucket(docs).tolist() == whole.tolist()


def test_odd_rows(spark):
    odd = [(1, None, "aa", 0), (2, "", "bb", 0), (3, " 12 %\n", None, 0), (None, "kalo", "aa", 0), (4, "ká", None, 0),
           (4, "ká", None, 0), (5, "polru " * 300_000, "bb", 0)]
    docs = spark.createDataFrame(made_up_texts(100) + odd, SCHEMA)
    got = predict(spark.createDataFrame(odd, SCHEMA), train(docs)).collect()
    assert [r.lang_pred for r in got if r.doc_id in (1, 2, 3)] == ["und"] * 3
    assert len(got) == 7 and all(0 <= r.score <= 1 for r in got) and got[-1].lang_pred == "bb"
    assert all(r.lang_pred in PARTS for r in got if r.doc_id in (None, 4, 5))


def test_one_language_and_empty_tables(spark):
    docs = spark.createDataFrame(made_up_texts(50), SCHEMA)
    assert {r.lang_pred for r in predict(docs, train(docs.where("lang = 'bb'"))).collect()} == {"bb"}
    nothing = train(docs.where("false"))
    assert {(r.lang_pred, r.score) for r in predict(docs, nothing).collect()} == {("und", 0.0)}
    assert predict(docs.where("false"), nothing).count() == 0
