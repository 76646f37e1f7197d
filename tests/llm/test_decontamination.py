"""Exact and edited copies of made-up benchmark items in made-up texts."""

import random

from caseworks.llm.decontamination import contaminated_passages, without_contaminated

SCHEMA = "doc_id long, text string, score string"
rng = random.Random(6)
made = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
ITEMS = [made(n) for n in (12, 25, 60)]


def edited(words):
    words = list(words)
    words[len(words) // 2] = "other"
    del words[len(words) // 4]
    return words


def tables(spark):
    rows = []
    for i, item in enumerate(ITEMS):
        rows += [(10 * i, " ".join(made(40) + item + made(9)), "x"), (10 * i + 1, "-- ".join(made(3) + edited(item)).upper(), None)]
    rows += [(100 + i, " ".join(made(300)), "x") for i in range(20)]
    # The start of an item alone is no copy.
    rows += [(200, " ".join(made(30) + ITEMS[2][:6] + made(30)), "x"), (201, None, "x"), (202, "", "x"), (202, "", "x"),
             (None, " ".join(ITEMS[1]), "x")]
    items = [(i, " ".join(item)) for i, item in enumerate(ITEMS)] + [(7, None), (8, ""), (9, "too short")]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")


def test_copies_are_found_and_nothing_else(spark):
    docs, items = tables(spark)
    got = {(r.doc_id, r.item_id): (r.score, r.start_word, r.end_word) for r in contaminated_passages(docs, items).collect()}
    assert got.keys() == {(d, i) for i in range(3) for d in (10 * i, 10 * i + 1)} | {(None, 1)}
    for i, item in enumerate(ITEMS):
        assert got[10 * i, i] == (1, 40, 40 + len(item))
        assert 0.4 <= got[10 * i + 1, i][0] < 1


def test_clean_documents_stay(spark):
    docs, items = tables(spark)
    kept = without_contaminated(docs, items)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [*range(100, 120), 200, 201, 202, 202]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert contaminated_passages(docs.where("false"), items).count() == 0
    assert contaminated_passages(docs, items.where("false")).count() == 0
    assert without_contaminated(docs, items.where("false")).count() == docs.count()
