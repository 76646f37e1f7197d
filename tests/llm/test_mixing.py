"""Targets of sources against a step-by-step division, and mixes that reach them."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from caseworks.llm.mixing import mix_plan, mixed, ranked, source_targets


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, unfilled, out = float(sum(sizes.values())), set(order), {}
    while unfilled:
        level = left / sum(weight[s] for s in unfilled)
        full = {s for s in unfilled if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in unfilled}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        unfilled -= full
    return out


def test_targets_match_a_plain_division(spark):
    rng = random.Random(4)
    for _ in range(4):
        names = rng.sample(["a", "B", "é", "z", "", None, "web", "code"], rng.randint(1, 8))
        sizes = {n: rng.choice([0, 1, 7, 500, 20_000]) for n in names}
        rows = spark.createDataFrame([(1, n, s) for n, s in sizes.items()], "doc_id long, source string, size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        want = plain_targets(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[n] - want[n]) < 1e-6 * (1 + want[n]) for n in want)


def made_up_documents(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 900]), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(600)]
    rows += [(600, None, "a", "x"), (601, "one two", "a", None), (601, "one two", "a", None), (None, "three", "b", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_every_source_meets_its_target(spark):
    docs = made_up_documents(spark)
    rows = mix_plan(docs).collect()
    assert len(rows) == docs.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, mix_plan(docs).collect())) == sorted(map(str, rows))


def test_ranks_spread_over_the_bins_for_any_chance(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    for chance in (0.0, 1e-9, 0.001, 0.5, 0.999, 1.0, 1.7):
        assert ranked(docs, F.lit(chance)).groupBy("bin").count().agg(F.max("count")).first()[0] < 40


def test_mix_keeps_the_columns(spark):
    docs = made_up_documents(spark)
    got = mixed(docs)
    assert got.columns == [*docs.columns, "mix_words"]
    assert 0 < got.count() <= docs.count()


def test_empty_table(spark):
    assert mix_plan(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
