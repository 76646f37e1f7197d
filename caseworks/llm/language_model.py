"""Score texts with a Katz backoff model of word sequences.

A word's probability is its discounted share of what followed the words before
it. What a context gives up by Good-Turing discounts goes to the words never
seen after it, in proportion to their probabilities after the context without
its first word, and so on down to single words; each context sums to one.

Every sequence of up to ORDER words has a 64-bit key. Texts lie in blocks, and
keys in parts by their range. A block asks the parts for the counts of its
sequences, then for what its contexts give up, so no task ever holds more
than the sequences of one block or part, whatever the size of the vocabulary.

Texts are split into words once. What later steps read of a block are its
distinct words and the number of each token among them. These are stored by
block, so that only answers are shuffled to them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.exchange import NO_ID, Gathered, block_count, dealt, in_blocks, pack, unpack, word_blocks
from caseworks.llm.storage import stored, stored_by, table
from caseworks.llm.words import _mix

# Words of the longest sequences that are counted.
ORDER = 3
# Counts above this one are reliable and keep their value.
DISCOUNT_UP_TO = 5
# Discounted counts are whole multiples of 1 / UNIT, so that their sums are exact.
UNIT = 1 << 20

# The token that ends each text; it also stands before the first word.
END = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0xD1342543DE82EF95)
# The lowest bits of a key: whether the text is held out, and the number of words.
_HELD, _LENGTH, _TAG = np.uint64(1), np.uint64(7), np.uint64(15)

SENT = "part int, block int, keys binary, value0 binary"
BLOCK = "block int, doc_id binary, held binary, sizes binary, words binary, places binary"


def shrunk(table: pa.Table) -> pa.Table:
    """A table with its binary columns compressed; each value begins with its former size."""
    def shrink(value: bytes | None) -> bytes | None:
        return value if value is None else len(value).to_bytes(8, "little") + pa.compress(value, "zstd", asbytes=True)

    return _with_binaries(table, shrink)


def grown(table: pa.Table) -> pa.Table:
    """The table that ``shrunk`` was given."""
    def grow(value: bytes | None) -> bytes | None:
        return value if value is None else pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)

    return _with_binaries(table, grow)


def _with_binaries(table: pa.Table, change) -> pa.Table:
    return pa.table({name: pa.array([change(v.as_py()) for v in column], pa.binary()) if pa.types.is_binary(column.type) else column
                     for name, column in zip(table.column_names, table.columns)})


def token_blocks(texts: DataFrame) -> DataFrame:
    """One row for each block of texts: its documents with their numbers of words, its distinct words, and the places of all words among those."""
    def encode(key: tuple, rows: pa.Table) -> pa.Table:
        found = list(word_blocks(rows, lower=True))
        words, places, times = np.unique(np.concatenate([f[1] for f in found]), return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which compress well.
        order = np.lexsort((words, -np.log2(times).astype(int)))
        words, places = words[order], np.argsort(order)[places]
        columns = {"doc_id": np.concatenate([f[0] for f in found]), "held": rows.column("held").to_numpy(),
                   "sizes": np.concatenate([np.diff(f[2]) for f in found]), "words": words, "places": places}
        return shrunk(pa.table({"block": pa.array([key[0].as_py()], pa.int32())}
                               | {c: pa.array([pack(v, rising=c == "words")], pa.binary()) for c, v in columns.items()}))

    return texts.groupBy("block").applyInArrow(encode, BLOCK)


class Sequences:
    """The word sequences of a block of texts.

    ``keys`` has each one once, sorted, and ``own`` how often the texts to train
    on have it. ``index[n - 1]`` is the place in ``keys`` of the n words that end
    at each token, where ``place`` (of the token in its text) allows for them. Without
    an index, ``keys`` can begin with the sequences of ``shortest`` words.
    """

    def __init__(self, block: pa.Table, order: int, indexed: bool = True, shortest: int = 1):
        columns = {c: unpack(v[0], rising=c == "words") for c, v in grown(block).to_pydict().items() if c != "block"}
        self.doc, self.held_out = columns["doc_id"].view(np.int64), columns["held"].astype(bool)
        sizes = columns["sizes"].astype(np.int64) + 2
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.last = np.cumsum(sizes) - 1
        self.place = np.arange(len(self.text)) - (self.last - sizes + 1)[self.text]
        tokens = np.full(len(self.text), END)
        tokens[(self.place > 0) & (self.place < sizes[self.text] - 1)] = columns["words"][columns["places"].astype(np.int64)]
        held = columns["held"][self.text]

        keys, longer, self.at = [], tokens, []
        for n in range(1, order + 1):
            if n > 1:
                longer = longer.copy()
                longer[n - 1:] = _mix(longer[n - 1:] * _FACTOR + tokens[:len(tokens) - n + 1])
            self.at.append(np.flatnonzero(self.place >= max(1, n - 1)))
            if n >= shortest:
                keys.append(((longer & ~_TAG) | np.uint64(2 * n) | held)[self.at[-1]])
        keys = np.concatenate(keys)
        if indexed:
            order_of = np.argsort(keys)
            keys = keys[order_of]
        else:
            keys.sort()
        plain = keys & ~_HELD
        new = np.ones(len(keys), bool)
        new[1:] = plain[1:] != plain[:-1]
        starts = np.flatnonzero(new)
        self.keys = plain[starts]
        self.own = np.add.reduceat((keys & _HELD == 0).astype(np.int64), starts) if len(starts) else starts
        if indexed:
            places = np.empty(len(keys), np.int64)
            places[order_of] = np.cumsum(new) - 1
            self.index = np.zeros((order, len(tokens)), np.int64)
            for row, at, own in zip(self.index, self.at, np.split(places, np.cumsum([len(a) for a in self.at])[:-1])):
                row[at] = own
            first = self.place == 0
            self.index[0, first] = self.index[0, self.last]


@dataclass
class Totals:
    """What is known of all training texts together."""

    tokens: int
    types: int
    kept: np.ndarray    # by length and count up to DISCOUNT_UP_TO: the discounted count, in units
    given: int          # what single words give up to unknown ones, in units

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > DISCOUNT_UP_TO, counts * UNIT, self.kept[length][np.minimum(counts, DISCOUNT_UP_TO)])


def discounts(of_count: dict[int, int], upto: int = DISCOUNT_UP_TO) -> np.ndarray:
    """Good-Turing discount of each count from 0 to ``upto`` + 1 (the last stands for all above).

    ``of_count`` says how many kinds were seen once, twice and so on. Where that
    gives no sensible discount, as in small corpora, half a count is taken off.
    """
    n = [0, *(of_count.get(r, 0) for r in range(1, upto + 2))]
    out = np.ones(upto + 2)
    common = (upto + 1) * n[upto + 1] / n[1] if n[1] else 1.0
    for r in range(1, upto + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        value = (ratio - common) / (1 - common) if common < 1 else 0.0
        out[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return out


def sequence_counts(blocks: DataFrame, n_parts: int, order: int) -> DataFrame:
    """Counts of all lengths. Each length above two has a query of its own, which bounds the space of the shuffles."""
    counts = [stored(_counts_of_length(blocks, n_parts, n).withColumn("length", F.lit(n)), "sequence-counts")
              for n in range(2, order + 1)]
    return reduce(DataFrame.unionByName, counts)


def _counts_of_length(blocks: DataFrame, n_parts: int, order: int) -> DataFrame:
    """(block, part, value0, kinds) of the sequences of ``order`` words, with two also of single words: for the keys that a block has in a part, four times the count
    in all training texts, two more if other blocks have the key too, and one more in the one
    block that adds the sequence to its context.

    One row of each part has no block. Its ``kinds`` say how many sequences of each length
    were seen once, twice and so on, and last how many words there are.
    """
    def send(key: tuple, block: pa.Table) -> pa.Table:
        found = Sequences(block, order, indexed=False, shortest=order if order > 2 else 1)
        return shrunk(dealt(key[0].as_py(), n_parts, found.keys, found.own))

    def answer(rows: pa.Table) -> pa.Table:
        sent = Gathered(grown(rows))
        own = sent.value("value0").astype(np.int64)
        total = np.add.reduceat(own, sent.starts)
        first = np.minimum.reduceat(np.where(own > 0, np.arange(len(own)), len(own)), sent.starts)
        values = (4 * total + 2 * (sent.times > 1))[sent.group]
        values[first[total > 0]] += 1
        length = ((sent.keys >> np.uint64(1)) & _LENGTH).astype(np.int64)
        width = DISCOUNT_UP_TO + 3
        kinds = np.bincount(length * width + np.minimum(total, width - 1), minlength=8 * width)
        packed = [pack(v) for v in sent.as_sent(values)]
        return shrunk(pa.table({
            "block": pa.array([*rows.column("block").to_pylist(), None], pa.int32()),
            "part": pa.array([rows.column("part")[0].as_py()] * (len(packed) + 1), pa.int32()),
            "value0": pa.array([*packed, None], pa.binary()),
            "kinds": pa.array([None] * len(packed) + [[*kinds.tolist(), int(total[length == 1].sum())]], pa.list_(pa.int64()))}))

    return (blocks.groupBy("block").applyInArrow(send, SENT)
            .groupBy("part").applyInArrow(answer, "block int, part int, value0 binary, kinds array<long>"))


def totals(counts: DataFrame) -> Totals:
    sums = dict(counts.where("block is null").select(F.posexplode("kinds")).groupBy("pos").agg(F.sum("col")).collect())
    width = DISCOUNT_UP_TO + 3
    kinds = np.array([sums.get(k, 0) for k in range(8 * width)]).reshape(8, width)
    seen = np.arange(DISCOUNT_UP_TO + 1)
    kept = np.array([np.rint(discounts(dict(enumerate(k.tolist())))[:-1] * seen * UNIT) for k in kinds]).astype(np.int64)
    # Every count that is discounted gives up something.
    kept = np.minimum(kept, np.maximum(seen * UNIT - 1, 0))
    given = int(((seen * UNIT - kept[1]) * kinds[1, :-2]).sum())
    return Totals(sums.get(8 * width, 0), int(kinds[1, 1:].sum()), kept, given)


def _aligned(answers: pa.Table, column: str) -> np.ndarray:
    """Packed answers of all parts in the order of the keys asked for."""
    rows = grown(answers.select(["part", column])).sort_by("part").column(column).to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *(unpack(r).view(np.int64) for r in rows)])


def _counts(found: Sequences, answers: pa.Table) -> np.ndarray:
    """The answers of ``sequence_counts`` for each key of a block."""
    length = np.maximum((found.keys >> np.uint64(1)) & _LENGTH, 2)
    out = np.zeros(len(length), np.int64)
    for n in range(2, len(found.index) + 1):
        out[length == n] = _aligned(answers.filter(pc.equal(answers.column("length"), n)), "value0")
    return out


class Contexts:
    """Counts of a block's sequences, and what its own texts say of each as a context.

    ``given`` is what the words after a context give up; ``lower`` sums the discounted
    counts of the same words after the context without its first word.
    """

    def __init__(self, found: Sequences, answers: np.ndarray, known: Totals):
        self.counts = answers >> 2
        size = len(found.keys)
        self.given, self.lower = np.zeros((2, size), np.int64)
        self.shorter = np.full(size, -1)
        adds = answers & 1 == 1
        for n in range(2, len(found.index) + 1):
            one = np.full(size, -1)
            one[found.index[n - 1, found.at[n - 1]]] = found.at[n - 1]
            own = np.flatnonzero(one >= 0)
            self.shorter[own] = found.index[n - 2, one[own]]
            own = own[adds[own]]
            context, times = found.index[n - 2, one[own] - 1], self.counts[own]
            gives = times * UNIT - known.discounted(n, times)
            below = known.discounted(n - 1, self.counts[self.shorter[own]])
            # Whole numbers below 2 ** 53 add up exactly.
            self.given += np.bincount(context, gives, size).astype(np.int64)
            self.lower += np.bincount(context, below, size).astype(np.int64)
        # Other blocks know words that follow these, or ask for them.
        length = (found.keys >> np.uint64(1)) & _LENGTH
        shared = (answers & 2 > 0) & (self.counts > 0) & (length < len(found.index))
        # The sums matter where a word follows that was never seen there. Elsewhere it only matters whether
        # a context gives up anything, as each one does that has a discounted count after it.
        asks = np.zeros(size, bool)
        for n in range(2, len(found.index) + 1):
            at = found.at[n - 1]
            asks[found.index[n - 2, at[self.counts[found.index[n - 1, at]] == 0] - 1]] = True
        asks |= (self.given == 0) & (self.counts > DISCOUNT_UP_TO)
        self.asked = np.flatnonzero(shared & asks)
        self.sent = np.flatnonzero(shared & (asks | (self.lower > 0)))
        self.asks = asks[self.sent]
        self.given[(self.given == 0) & (self.counts > 0) & (self.counts <= DISCOUNT_UP_TO)] = 1


def context_sums(blocks: DataFrame, counts: DataFrame, known: Totals, n_parts: int, order: int) -> DataFrame:
    """(block, part, given, lower) over all blocks, for the contexts that a block asks for."""
    def send(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = Sequences(block, order)
        own = Contexts(found, _counts(found, answers), known)
        return shrunk(dealt(block.column("block")[0].as_py(), n_parts, found.keys[own.sent],
                            2 * own.given[own.sent] + own.asks, own.lower[own.sent]))

    def answer(rows: pa.Table) -> pa.Table:
        sent = Gathered(grown(rows))
        given, lower = (sent.value(c).view(np.int64) for c in ("value0", "value1"))
        asks = sent.as_sent(given & 1 == 1)
        sums = [sent.by_block(np.add.reduceat(v, sent.starts)) for v in (given >> 1, lower)]
        return shrunk(pa.table({"block": rows.column("block"), "part": rows.column("part")}
                               | {c: pa.array([pack(v[a]) for v, a in zip(s, asks)], pa.binary()) for c, s in zip(("given", "lower"), sums)}))

    return (blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(send, f"{SENT}, value1 binary")
            .groupBy("part").applyInArrow(answer, "block int, part int, given binary, lower binary"))


def _chances(found: Sequences, own: Contexts, known: Totals) -> np.ndarray:
    """Probability of each token after those before it."""
    # A context that gives up nothing counts one more token.
    share = 1 / np.maximum(own.counts + (own.given == 0), 1)
    left = np.where(own.given > 0, own.given / UNIT, 1) * share
    whole = 1 / max(known.tokens + (known.given == 0), 1)
    below = own.lower / UNIT * np.where(own.shorter < 0, whole, share[own.shorter])
    backoff = np.where(own.counts > 0, left / (1 - np.where(own.counts > 0, below, 0)), 1)

    times = own.counts[found.index[0]]
    unknown = (known.given / UNIT if known.given else 1) * whole
    chance = np.where(times > 0, known.discounted(1, times) / UNIT * whole, unknown)
    for n in range(2, len(found.index) + 1):
        at = found.at[n - 1]
        context, times = found.index[n - 2, at - 1], own.counts[found.index[n - 1, at]]
        chance[at] = np.where(times > 0, known.discounted(n, times) / UNIT * share[context], backoff[context] * chance[at])
    return chance


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in seven, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def scored(docs: DataFrame, held: Column | None = None, order: int = ORDER) -> DataFrame:
    """Scores of all documents by the model of those that are not ``held`` out.

    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), an end
    included. ``score`` is the log10 probability of the text, ``base_score`` that of
    a model of single words which adds one to all counts. A null or empty text is
    an end alone; repeated rows give repeated results.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    n = block_count(docs)
    texts = in_blocks(docs, n, F.coalesce(held_out() if held is None else held, F.lit(False)).alias("held"))
    blocks = stored_by(token_blocks(texts), "block", n, "token_blocks")
    counts = sequence_counts(blocks, n, order)
    known = totals(counts)
    counts = counts.where("block is not null").drop("kinds")
    sums = stored(context_sums(blocks, counts, known, n, order), "context-sums")

    def evaluate(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = Sequences(block, order)
        own = Contexts(found, _counts(found, answers), known)
        others = answers.filter(answers.column("given").is_valid())
        own.given[own.asked], own.lower[own.asked] = _aligned(others, "given"), _aligned(others, "lower")
        tokens, size = found.at[0], len(found.doc)
        text, times = found.text[tokens], own.counts[found.index[0, tokens]]
        base = np.log10((times + 1) / (known.tokens + known.types + 1))
        return pa.table({
            "doc_id": found.doc, "held_out": found.held_out, "n_tokens": np.bincount(text, minlength=size),
            "n_known": np.bincount(text[times > 0], minlength=size), "train_tokens": np.full(size, known.tokens),
            "base_score": np.bincount(text, base, size),
            "score": np.bincount(text, np.log10(_chances(found, own, known)[tokens]), size)})

    return (blocks.groupBy("block").cogroup(counts.unionByName(sums, allowMissingColumns=True).groupBy("block"))
            .applyInArrow(evaluate, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the language model finds each document of the corpus."""
    return scored(table(spark, data_dir, "documents"))
