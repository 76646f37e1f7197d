"""Find passages of benchmark items in training texts, also edited ones.

Runs of a few words of an item are its seeds. Seeds that are common in the
corpus beyond the item's own copies are set aside. Where a text holds a seed,
the surrounding passage is aligned with the item word by word (Smith-Waterman),
and the score decides. Words are compared without case and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.storage import table
from caseworks.llm.words import ngram_hashes, split_words, text_slices, windows_inside

SEED_WORDS = 4
# A seed may occur this many times as often as the rarer half of its item's seeds.
COMMON_FACTOR = 4
COMMON_FLOOR = 100
# Matches less edits, as a share of the item's words, that make a copy.
MIN_SCORE = 0.4
MIN_MATCHES = 8
# Items are searched for in blocks of about this many words, so that what each
# task holds is bounded however many items there are.
BLOCK_WORDS = 1_000_000


@dataclass
class Items:
    """A block of items: ids, their word hashes, and their seeds sorted by hash."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray

    @classmethod
    def of(cls, ids: list, words: list[np.ndarray]) -> "Items":
        grams = [ngram_hashes(w, SEED_WORDS) for w in words]
        seeds = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
        at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(seeds, kind="stable")
        return cls(ids, words, seeds[order], item[order], at[order])

    def only(self, chosen: np.ndarray) -> "Items":
        return Items(self.ids, self.words, self.seeds[chosen], self.seed_item[chosen], self.seed_at[chosen])

    def filter_bits(self) -> np.ndarray:
        """Marks the leading 20 bits that any seed has: a cheap first test of a hash."""
        bits = np.zeros(1 << 20, bool)
        bits[self.seeds >> np.uint64(44)] = True
        return bits


def item_blocks(items: DataFrame) -> list[Items]:
    """The benchmark (item_id, text) in blocks; items of fewer than four words have no seed."""
    blocks, ids, words, total = [], [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        hashes = split_words(pa.array([row["text"]], pa.string()), letters_only=True).hashes(lower=True)
        ids.append(row["item_id"])
        words.append(hashes)
        total += len(hashes)
        if total >= BLOCK_WORDS:
            blocks.append(Items.of(ids, words))
            ids, words, total = [], [], 0
    return blocks + [Items.of(ids, words)] if ids or not blocks else blocks


def _hits(part: pa.RecordBatch, items: Items, bits: np.ndarray):
    """Word hashes of the texts, their bounds, and the positions whose run of words is a seed."""
    words = split_words(part.column("text"), letters_only=True)
    hashes = words.hashes(lower=True)
    grams = ngram_hashes(hashes, SEED_WORDS)
    at = np.flatnonzero(bits[grams >> np.uint64(44)])
    first = np.searchsorted(items.seeds, grams[at])
    known = first < len(items.seeds)
    known[known] = items.seeds[first[known]] == grams[at][known]
    at, first = at[known], first[known]
    inside = np.isin(at, windows_inside(words.bounds, SEED_WORDS)) if len(at) else np.zeros(0, bool)
    return hashes, words.bounds, at[inside], first[inside]


def rare_seeds(docs: DataFrame, items: Items) -> Items:
    """The items with only those seeds that are rare for their item.

    The corpus is counted whole; one count for each seed reaches the driver.
    """
    bits = items.filter_bits()

    def run(batches):
        for batch in batches:
            counts = np.zeros(len(items.seeds), np.int64)
            for part in text_slices(batch):
                counts += np.bincount(_hits(part, items, bits)[3], minlength=len(counts))
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["seed", "n"])

    if not len(items.seeds):
        return items
    totals = np.zeros(len(items.seeds), np.int64)
    for row in docs.select("text").mapInArrow(run, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect():
        totals[row["seed"]] = row["n"]
    # Equal seeds are counted at the first of them.
    totals = totals[np.searchsorted(items.seeds, items.seeds)]
    usual = np.array([np.median(totals[items.seed_item == i]) if (items.seed_item == i).any() else 0
                      for i in range(len(items.ids))])
    return items.only(totals <= COMMON_FACTOR * usual[items.seed_item] + COMMON_FLOOR)


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Score and end (exclusive) of the best local alignment; edits cost 1, matches earn 1."""
    steps = np.arange(1, len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row[:-1] + np.where(passage == word, 1, -1), np.maximum(row[1:] - 1, 0))
        # A gap in the item extends the best cell to the left at 1 a step.
        row[1:] = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _passages(part: pa.RecordBatch, items: Items, bits: np.ndarray) -> list[tuple]:
    """(row, item, score, start, end) of each aligned passage in the texts."""
    hashes, bounds, at, seed = _hits(part, items, bits)
    last = np.searchsorted(items.seeds, items.seeds[seed], side="right")
    times = last - seed
    entry = np.repeat(seed, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at = np.repeat(at, times)
    text = np.searchsorted(bounds, at, side="right") - 1
    item, begin = items.seed_item[entry], at - items.seed_at[entry]
    order = np.lexsort((begin, item, text))
    found, k = [], 0
    while k < len(order):
        i, t, first = item[order[k]], text[order[k]], begin[order[k]]
        words = items.words[i]
        slack = len(words) // 4 + 4
        final = first
        while k < len(order) and item[order[k]] == i and text[order[k]] == t and begin[order[k]] - final <= slack:
            final = begin[order[k]]
            k += 1
        low, high = max(bounds[t], first - slack), min(bounds[t + 1], final + len(words) + slack)
        score, end = best_alignment(words, hashes[low:high])
        if score >= max(MIN_SCORE * len(words), min(MIN_MATCHES, len(words))):
            back = best_alignment(words[::-1], hashes[low:low + end][::-1])[1]
            found.append((int(t), int(i), score, int(low + end - back - bounds[t]), int(low + end - bounds[t])))
    return found


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each passage that copies an item: ids, score (1 is an exact copy), words [start, end).

    Words are runs of letters and digits. Null and empty texts match nothing;
    repeated rows give repeated results.
    """
    def search(items: Items) -> DataFrame:
        bits = items.filter_bits()

        def run(batches):
            for batch in batches:
                for part in text_slices(batch):
                    rows = _passages(part, items, bits)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                         pa.array([items.ids[r[1]] for r in rows], pa.int64()),
                         pa.array([r[2] / len(items.words[r[1]]) for r in rows], pa.float64()),
                         *(pa.array([r[c] for r in rows], pa.int64()) for c in (3, 4))],
                        names=["doc_id", "item_id", "score", "start_word", "end_word"])

        return docs.select("doc_id", "text").mapInArrow(
            run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, score double, "
                 "start_word long, end_word long")

    found = [search(rare_seeds(docs, items)) for items in item_blocks(benchmark)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of an item, all columns as they are."""
    for items in item_blocks(benchmark):
        rare = rare_seeds(docs, items)
        bits = rare.filter_bits()

        def run(batches, rare=rare, bits=bits):
            for batch in batches:
                for part in text_slices(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[r[0] for r in _passages(part, rare, bits)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents of the corpus."""
    return contaminated_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
