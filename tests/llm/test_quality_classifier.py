"""Held-out accuracy on made-up texts, and defined scores for odd rows."""

import random

from caseworks.llm.quality_classifier import score, train

SCHEMA = "doc_id long, text string, score string"


def tables(spark, n=400):
    rng = random.Random(9)
    parts = ["ka", "lo", "mi", "ter", "san", "ve", "ru", "pol"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))
    rows, labels = [], []
    for i in range(n):
        good = i % 3 != 0
        own = [word() for _ in range(rng.randint(5, 80))]
        if not good:
            own = [w if rng.random() < 0.7 else rng.choice(["BUY!!", "$$$", w * 3]) for w in own]
        rows.append((i, " ".join(own), "x"))
        labels.append((i, int(good)))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_accuracy(spark):
    docs, labels = tables(spark)
    truth = {r.doc_id: r.quality for r in labels.collect()}
    model = train(docs, labels.where("doc_id < 250"))
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert len(got) == docs.count() and all(0 <= s <= 1 for s in got.values())
    right = [(got[d] >= 0.5) == bool(truth[d]) for d in range(250, 400)]
    assert sum(right) / len(right) > 0.9
    again = train(docs.repartition(7), labels.where("doc_id < 250"))
    assert {r.doc_id: r.score for r in score(docs, again).collect()} == got


def test_odd_rows(spark):
    docs, labels = tables(spark, 60)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", None), (2, "", None), (None, "a", "x"), (3, "long text " * 100_000, "x")], SCHEMA)
    got = score(odd, train(docs.union(odd), labels.union(spark.createDataFrame([(None, 1), (5, None)], labels.schema)))).collect()
    assert len(got) == 5
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1


def test_one_class_and_empty_tables(spark):
    docs, labels = tables(spark, 30)
    assert len({r.score for r in score(docs, train(docs, labels.where("quality = 1"))).collect()}) == 1
    model = train(docs, labels.where("false"))
    assert {r.score for r in score(docs, model).collect()} == {0.5}
    assert score(docs.where("false"), model).count() == 0
