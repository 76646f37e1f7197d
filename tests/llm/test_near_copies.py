"""Groups of near copies in made-up texts against a comparison of all pairs."""

import random

from caseworks.llm.near_copies import near_copies, without_near_copies


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def made_up_texts():
    rng = random.Random(11)
    made = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, rows = made(60), []
    for _ in range(40):
        text = made(rng.choice([3, 5, 12, 60, 200]))
        for _ in range(rng.randint(1, 12)):
            # Edits add up, so that the ends of a chain are no copies of one another.
            for _ in range(rng.randint(0, 1 + len(text) // 60)):
                text = list(text)
                text[rng.randrange(len(text))] = f"w{rng.randrange(3000)}"
            rows.append(text + (passage if rng.random() < 0.2 else []))
    rng.shuffle(rows)
    texts = [" ".join(r) for r in rows] + [None, "", " ", "One", "one", "a b c d", "A B C D e"]
    return list(enumerate(texts + texts[:20]))


def test_matches_a_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == plain(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(40)))
    rows = [(3, text, "a"), (1, text + " x", "b"), (2, None, "c"), (4, "", None), (5, "other", "d"), (5, "other", "d"),
            (None, text, "e"), (None, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.n) for r in kept.collect() if r.doc_id != 4) == [
        (0, "e"), (0, "f"), (1, "b"), (2, "c"), (5, "d")]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
