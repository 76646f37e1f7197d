"""Shared passages of made-up texts against a plain search."""

import random

from caseworks.llm.repeated_passages import repeated_passages


def plain(rows, n=50):
    words = {k: (t or "").split() for k, t in rows}
    owners = {}
    for doc, own in words.items():
        for i in range(len(own) - n + 1):
            owners.setdefault(tuple(own[i:i + n]), set()).add(doc)
    covered = {}
    for doc, own in words.items():
        for i in range(len(own) - n + 1):
            if len(owners[tuple(own[i:i + n])]) > 1:
                covered.setdefault(doc, set()).update(range(i, i + n))
    return covered


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    made = lambda n: [str(rng.randint(0, 99999)) for _ in range(n)]
    passages = [made(n) for n in (49, 50, 51, 60, 120, 400)]
    rows = []
    for doc in range(120):
        text = []
        for _ in range(rng.randint(0, 3)):
            text += made(rng.randint(1, 40)) + rng.choice(passages)
        rows.append((doc, " ".join(text)))
    rows += [(200 + k, rows[3][1]) for k in range(40)] + [(300, None), (301, ""), (302, "a " * 30)]
    got = {}
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert got == plain(rows)


def covered_words(found):
    got = {}
    for r in found.collect():
        got.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    return got


def test_passages_whose_end_is_common(spark):
    rng = random.Random(8)
    made = lambda n: [str(rng.randint(0, 99999)) for _ in range(n)]
    rows = []
    for _ in range(12):
        passage = made(rng.randint(50, 66))
        pair = [made(20) + passage + made(20) for _ in range(2)]
        common = [made(60) + passage[-40:] + made(rng.randint(0, 60)) for _ in range(60)]
        rows += [(len(rows) + k, " ".join(text)) for k, text in enumerate(pair + common)]
    assert covered_words(repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows)


def test_repeats_inside_one_document_do_not_count(spark):
    rng = random.Random(9)
    made = lambda n: [str(rng.randint(0, 99999)) for _ in range(n)]
    passage = made(80)
    rows = [(1, " ".join(passage + made(30) + passage)), (2, " ".join(made(30) + passage[:49])),
            (3, " ".join(made(30) + passage[-49:]))]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_odd_rows(spark):
    text = " ".join(map(str, range(70)))
    rows = [(None, text, "a"), (2, text, "b"), (2, text, None), (1, None, "c"), (5, "0 " + text, "d")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, class string")).collect()
    assert sorted((r.doc_id or 0, r.start_word, r.end_word, r.first_id) for r in got) == [
        (0, 0, 70, 2), (2, 0, 70, 2), (5, 1, 71, 2)]


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
