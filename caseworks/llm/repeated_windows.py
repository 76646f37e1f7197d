"""Remove passages that an earlier document has, found by recompression.

Recompression shortens all texts in rounds by the same rules: a run of one
symbol gets a name for symbol and length, then pairs of a left and a right
symbol get a name each. Names and sides are hashes of what they stand for, so
they agree everywhere, and equal passages turn into equal symbols except near
their ends. A window can only be repeated where all symbols in it, taken in
pairs of neighbours, are known from another document; there every window of
words is looked up exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.exchange import Gathered, block_count, contains, dealt, in_blocks, pack, repeated_keys, united, word_blocks
from caseworks.llm.storage import stored, table
from caseworks.llm.words import _mix, ngram_hashes, windows_inside

WINDOW_WORDS = 13
ROUNDS = 2
_PAIR = np.uint64(0xD1342543DE82EF95)


def phrases(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(name, text, first window, last window) of neighbouring symbols after recompression.

    The windows that start at the word positions ``first`` to ``last`` hold all
    words that decide about the phrase: where such a window is repeated, the
    phrase is repeated too. Phrases that need more words than a window are left out.
    """
    names, text = hashes, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # The words [low, high) decide about a symbol. Beyond the ends of a text nothing is known.
    low, high = np.arange(len(names)), np.arange(len(names)) + 1
    far = 1 << 40

    def around():
        same = text[1:] == text[:-1]
        return (np.append(-far, np.where(same, low[:-1], -far))[:len(low)],
                np.append(np.where(same, high[1:], far), far)[:len(high)])

    for r in range(ROUNDS):
        before, after = around()
        head = np.ones(len(names), bool)
        head[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
        head = np.flatnonzero(head)
        length = np.diff(np.append(head, len(names)))
        names = np.where(length > 1, _mix(names[head] * np.uint64(2 * r + 3) + length.astype(np.uint64)), names[head])
        text, low, high = text[head], before[head], after[head + length - 1]
        before, after = around()
        right = (_mix(names + np.uint64(1000 + r)) & np.uint64(1)).astype(bool)
        opens = np.zeros(len(names), bool)
        opens[:-1] = ~right[:-1] & right[1:] & (text[1:] == text[:-1])
        closes = np.append(False, opens[:-1])[:len(names)]
        at = np.flatnonzero(opens)
        # A single symbol is single because of the neighbour it could have joined.
        low = np.where(right & ~closes, np.minimum(low, before), low)
        high = np.where(~right, np.maximum(high, after), high)
        names = names.copy()
        names[at] = _mix(names[at] * _PAIR + names[at + 1])
        high[at] = np.maximum(high[at], high[at + 1])
        names, text, low, high = (x[~closes] for x in (names, text, low, high))
    keys = _mix(names[:-1] * _PAIR + names[1:])
    low, high = np.minimum(low[:-1], low[1:]), np.maximum(high[:-1], high[1:])
    kept = (text[:-1] == text[1:]) & (high - low <= window)
    return keys[kept], text[:-1][kept], high[kept] - window, low[kept]


def _candidate_windows(hashes: np.ndarray, bounds: np.ndarray, shared: np.ndarray, window: int) -> np.ndarray:
    """Positions of the windows in which every phrase is shared with another document."""
    keys, _, first, last = phrases(hashes, bounds, window)
    single = ~contains(shared, keys)
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, np.maximum(first[single], 0), 1)
    np.add.at(depth, last[single] + 1, -1)
    at = windows_inside(bounds, window)
    return at[np.cumsum(depth[:-1])[at] == 0]


def first_documents(blocks: DataFrame, shared: DataFrame, n_parts: int, window: int) -> DataFrame:
    """(block, keys, value0): for windows of each block that may repeat, the smallest id that has them."""
    def send(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        known, = united(answers)
        keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for doc, hashes, bounds in word_blocks(texts) if texts.num_rows else ():
            at = _candidate_windows(hashes, bounds, known, window)
            if len(at):
                keys.append(ngram_hashes(hashes, window)[at])
                ids.append(doc[np.searchsorted(bounds, at, side="right") - 1])
        keys, ids = np.concatenate(keys), np.concatenate(ids)
        order = np.lexsort((ids, keys))
        keys, at = np.unique(keys[order], return_index=True)
        return dealt(key[0].as_py(), n_parts, keys, ids[order][at])

    def answer(rows: pa.Table) -> pa.Table:
        sent = Gathered(rows)
        first = sent.by_block(np.minimum.reduceat(sent.value("value0"), sent.starts))
        return pa.table({"block": rows.column("block"), "keys": rows.column("keys"),
                         "value0": pa.array(list(map(pack, first)), pa.binary())})

    return (blocks.groupBy("block").cogroup(shared.groupBy("block"))
            .applyInArrow(send, "part int, block int, keys binary, value0 binary")
            .groupBy("part").applyInArrow(answer, "block int, keys binary, value0 binary"))


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words that a window covers
    whose words also start in a document with a smaller id.

    ``kept`` is the remaining words joined by blanks. A null or empty text has
    no words. Rows with one id don't remove each other's words; rows without
    an id come after all others and keep a null id.
    """
    n = block_count(docs)
    blocks = in_blocks(docs, n)
    shared = stored(repeated_keys(blocks, n, lambda hashes, bounds: phrases(hashes, bounds, window)), "shared-phrases")
    firsts = stored(first_documents(blocks, shared, n, window), "first-documents")

    def clean(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, first = united(answers, "value0")
        first = first.astype(np.int64)
        sizes, removed, kept = [], [], []
        words = (t.encode().split() for batch in texts.column("text").chunks for t in batch.to_pylist())
        for doc, hashes, bounds in word_blocks(texts) if texts.num_rows else ():
            drop = np.zeros(len(hashes) + 1, np.int64)
            at = windows_inside(bounds, window)
            if len(at) and len(keys):
                own = ngram_hashes(hashes, window)[at]
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                owner = doc[np.searchsorted(bounds, at, side="right") - 1]
                at = at[(keys[place] == own) & (first[place] < owner)]
                drop[at] += 1
                drop[at + window] -= 1
            gone = np.cumsum(drop[:-1]) > 0
            for a, b in zip(bounds, bounds[1:]):
                own_words = next(words)
                sizes.append(b - a)
                removed.append(int(gone[a:b].sum()))
                if removed[-1]:
                    own_words = [own_words[i] for i in np.flatnonzero(~gone[a:b])]
                kept.append(b" ".join(own_words).decode())
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(sizes, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return (blocks.groupBy("block").cogroup(firsts.groupBy("block"))
            .applyInArrow(clean, "doc_id long, n_words long, n_removed long, kept string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(np.iinfo(np.int64).max))))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document of the corpus when repeated passages go."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
