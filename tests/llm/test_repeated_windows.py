"""Repeated passages against a plain search over all windows of made-up texts."""

import random

from caseworks.llm.repeated_windows import without_repeats


def plain(rows, window=13):
    words = {k: (t or "").encode().split() for k, t in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone |= set(range(i, i + window))
        out[doc] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out


def made_up_texts():
    rng = random.Random(3)
    passages = [[rng.choice("abcdefghij") for _ in range(n)] for n in (12, 13, 14, 20, 60)]
    passages += [["x"] * 13, ["x"] * 30, ["y", "z"] * 8, ["u", "v", "v"] * 6]
    rows = []
    for doc in range(150):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += [str(rng.randint(0, 9999)) for _ in range(rng.randint(0, 20))] + rng.choice(passages)
        rows.append((doc, rng.choice([" ", "\n", "\t "]).join(text)))
    return rows + [(150, None), (151, ""), (152, "é è " * 20), (153, "é è " * 15)]


def test_matches_a_plain_search(spark):
    rows = made_up_texts()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept)
           for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    rows = [(None, text, "a"), (2, text, None), (2, text, "b"), (1, None, "c")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 20, 20), (1, 0, 0), (2, 20, 0), (2, 20, 0)]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
