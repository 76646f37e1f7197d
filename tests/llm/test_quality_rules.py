"""Text measures against plain Python, exact binomial tails, and certified cutoffs on made-up labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseworks.llm.quality_rules import binomial_tail, judged_documents, measured, without_rejected

SCHEMA = "doc_id long, text string, lang string, quality string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_python(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "é", "😀", "#", "A|", " ", " ", "\n", "\t", "\r\n", " "]) for _ in range(rng.randint(0, 120)))
             for _ in range(150)] + [None, "", " \n\n ", "x " * 5000]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measured(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_binomial_tail(spark):
    cases = [(0, 100), (3, 500), (9, 1000), (2, 10), (0, 0)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p"))
    for k, n, p in rows.collect():
        exact = sum(math.comb(n, i) * 0.01 ** i * 0.99 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(exact if k < n * 0.01 else 1, rel=1e-6)


def labelled(spark, n_good):
    rng = random.Random(1)
    text = lambda *extra: " ".join([f"w{rng.randrange(10 ** 6)}" for _ in range(60)] + [*extra])
    rows = [(i, text(), "en", "x") for i in range(n_good)] + [(10_000 + i, text(*"#" * 40), "en", None) for i in range(80)]
    rows += [(20_000, None, "en", "x"), (20_001, "short", None, "x"), (20_002, text(), None, "x"), (None, text(), "fr", "x")]
    labels = spark.createDataFrame([(r[0], int(r[0] < 10_000)) for r in rows[:-4]] + [(0, None), (None, 1)], "doc_id long, quality int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_enough_labels_certify_a_cutoff(spark):
    docs, labels = labelled(spark, 700)
    kept = {r.doc_id for r in judged_documents(docs, labels).where("kept").collect()}
    assert kept == {*range(700), 20_002, None}
    rest = without_rejected(docs, labels)
    assert rest.columns == docs.columns
    assert {r.doc_id for r in rest.collect()} == kept


def test_few_labels_reject_nothing(spark):
    docs, labels = labelled(spark, 100)
    rows = judged_documents(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(r.kept != r.base_failed for r in rows)


def test_empty_tables(spark):
    docs, labels = labelled(spark, 10)
    assert judged_documents(docs.where("false"), labels).count() == 0
    assert judged_documents(docs, labels.where("false")).where("kept").count() == 92
