"""The backoff model on made-up texts: a plain model of the same kind, exact sums, and a gain over single words."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseworks.llm import exchange
from caseworks.llm.language_model import discounts, held_out, scored, token_blocks
from caseworks.llm.storage import stored_by


def made_up_texts(n=300, seed=1):
    rng = random.Random(seed)
    follow = {w: rng.sample(range(60), 4) for w in range(60)}
    rows = []
    for doc in range(n):
        word, text = rng.randrange(60), []
        for _ in range(rng.randint(1, 80)):
            word = rng.choice(follow[word]) if rng.random() < 0.9 else rng.randrange(60)
            text.append(f"W{word}" if rng.random() < 0.97 else f"rare{rng.randrange(500)}")
        rows.append((doc, " ".join(text)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "unheard of")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


class PlainModel:
    """The same model in dictionaries, by its definition."""

    def __init__(self, texts, order):
        self.order = order
        self.times = [Counter() for _ in range(order + 1)]
        for words in texts:
            tokens = [None, *words, None]
            for i in range(1, len(tokens)):
                for n in range(1, min(order, i + 1) + 1):
                    self.times[n][tuple(tokens[i - n + 1:i + 1])] += 1
        self.discount = [discounts(Counter(t.values())) for t in self.times]
        self.after = {}
        for times in self.times[1:]:
            for seen, k in times.items():
                self.after.setdefault(seen[:-1], {})[seen[-1]] = k
        self.weights = {}

    def kept(self, context, word):
        k, total = self.after[context][word], sum(self.after[context].values())
        cut = self.discount[len(context) + 1]
        gives = any(cut[min(j, 6)] < 1 for j in self.after[context].values())
        return k * cut[min(k, 6)] / (total if gives else total + 1)

    def chance(self, context, word):
        if word in self.after.get(context, {}):
            return self.kept(context, word)
        if context not in self.after:
            return self.chance(context[1:], word)
        if context not in self.weights:
            seen = self.after[context]
            left = 1 - sum(self.kept(context, w) for w in seen)
            self.weights[context] = left / (1 - sum(self.chance(context[1:], w) for w in seen)) if context else left
        return self.weights[context] * (self.chance(context[1:], word) if context else 1)

    def score(self, words):
        tokens = [None, *words, None]
        return sum(math.log10(self.chance(tuple(tokens[max(0, i - self.order + 1):i]), tokens[i]))
                   for i in range(1, len(tokens)))


def test_discounts_follow_good_turing():
    got = discounts({1: 1000, 2: 400, 3: 220, 4: 140, 5: 100, 6: 75})
    common = 6 * 75 / 1000
    assert got[1] == pytest.approx((2 * 400 / 1000 - common) / (1 - common))
    assert got[6] == 1


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_follow_the_plain_model(spark, monkeypatch, order):
    # Several blocks and parts.
    monkeypatch.setattr(exchange.block_count, "__defaults__", (8000,))
    rows = made_up_texts()
    tokens = {d: (t or "").lower().split() for d, t in rows}
    plain = PlainModel([own for d, own in tokens.items() if zlib.crc32(str(d).encode()) % 7 != 2], order)
    words = [w for w, in plain.times[1]] + ["never seen"]
    for context in list(plain.after)[::7]:
        assert sum(plain.chance(context, w) for w in words) == pytest.approx(1)
    got = {r.doc_id: r.score for r in scored(frame(spark, rows), order=order).collect()}
    assert got == pytest.approx({d: plain.score(own) for d, own in tokens.items()}, rel=1e-5)


def test_pairs_of_rare_words_count_in_a_large_vocabulary(spark):
    # 210,000 words seen once each, always in the same pairs.
    held = lambda d: zlib.crc32(str(d).encode()) % 7 == 2
    train, test = [d for d in range(400) if not held(d)][:210], [d for d in range(400) if held(d)][:2]
    rows = [(k, " ".join(f"w{k}x{i}" for i in range(1000))) for k in train]
    word = f"w{train[0]}x7"
    rows += [(test[0], f"{word} w{train[0]}x8"), (test[1], f"{word} w{train[1]}x8")]
    got = {r.doc_id: r.score for r in scored(frame(spark, rows)).where("held_out").collect()}
    assert got[test[0]] > got[test[1]] + 3


def test_two_words_of_context_count(spark):
    # After "b" alone, "c" and "d" are as likely.
    train = [k for k in range(200) if zlib.crc32(str(k).encode()) % 7 != 2]
    test = [k for k in range(200) if zlib.crc32(str(k).encode()) % 7 == 2][:2]
    rows = [(k, "a b c" if i % 2 else "x b d") for i, k in enumerate(train[:100])] + [(test[0], "a b c"), (test[1], "a b d")]
    got = {r.doc_id: r.score for r in scored(frame(spark, rows)).collect()}
    assert got[test[0]] > got[test[1]] + 1


def test_counts_and_base_score(spark):
    rows = made_up_texts()
    tokens = {d: [*(t or "").lower().split(), None] for d, t in rows}
    trained = Counter(w for d, own in tokens.items() if zlib.crc32(str(d).encode()) % 7 != 2 for w in own)
    total = sum(trained.values())
    got = {r.doc_id: r for r in scored(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for doc, own in tokens.items():
        row = got[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in trained for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((trained[w] + 1) / (total + len(trained) + 1)) for w in own))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_odd_rows(spark):
    rows = [(None, "a b", "x"), (1, "a b", None), (1, "a b", "y")]
    got = scored(spark.createDataFrame(rows, "doc_id long, text string, score string")).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 1]
    assert len({r.score for r in got}) == 1
    assert scored(frame(spark, [])).count() == 0
    assert scored(frame(spark, [(1, "a")]), F.lit(True)).first().score == 0


def test_texts_are_shuffled_once(spark):
    texts = exchange.in_blocks(frame(spark, made_up_texts()), 5, held_out().alias("held"))
    blocks = stored_by(token_blocks(texts), "block", 5, "token_blocks")
    grouped = blocks.groupBy("block").applyInArrow(lambda rows: rows.select(["block"]), "block int")
    assert sorted(r.block for r in grouped.collect()) == [0, 1, 2, 3, 4]
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
