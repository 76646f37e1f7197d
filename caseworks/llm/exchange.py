"""Blocks of documents that look up 64-bit keys in one another through Spark.

Documents are dealt into blocks by a hash of their id, and keys, which are
hashes, into parts by their range. A block sends each part one row with a sorted array of its
keys, so a shuffle moves a few large rows rather than one for each word, and a
key that is common everywhere counts once or twice for a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks.llm.words import split_words, text_slices

# Text bytes of a block on average.
BLOCK_BYTES = 4 << 20
# Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """64-bit integers as bytes that compress well: like bytes lie together, ``rising`` values as steps."""
    values = values.astype(np.uint64)
    if rising and len(values):
        values = np.concatenate([values[:1], np.diff(values)])
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, rising: bool = False) -> np.ndarray:
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if rising else values


def distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, sorted."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + int(total) // block_bytes


def in_blocks(docs: DataFrame, n_blocks: int, *more: Column) -> DataFrame:
    """(block, doc_id, text, more...) with doc_id as long; a null id becomes NO_ID, a null text empty."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(F.pmod(F.xxhash64(doc_id), F.lit(n_blocks)).cast("int").alias("block"),
                       doc_id.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *more)


def word_blocks(table: pa.Table, lower: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a block's texts as (doc ids, word hashes, bounds of the words of each text)."""
    for batch in table.select(["doc_id", "text"]).combine_chunks().to_batches():
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            yield part.column("doc_id").to_numpy(), words.hashes(lower=lower), words.bounds


def dealt(block: int, n_parts: int, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
    """Rows (part, block, keys, values...) that carry sorted hashes to their parts, which are ranges of hashes."""
    part = ((keys >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(n_parts + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    columns = {"part": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), block), pa.int32()),
               "keys": pa.array([pack(keys[cuts[p]:cuts[p + 1]], rising=True) for p in used], pa.binary())}
    for k, value in enumerate(values):
        columns[f"value{k}"] = pa.array([pack(value[cuts[p]:cuts[p + 1]]) for p in used], pa.binary())
    return pa.table(columns)


class Gathered:
    """The keys that all blocks have sent to a part, grouped by key."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.sent = [unpack(k, rising=True) for k in rows.column("keys").to_pylist()]
        keys = np.concatenate(self.sent)
        # Each block's keys are sorted, which a merging sort makes use of.
        self.order = np.argsort(keys, kind="stable")
        keys = keys[self.order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        self.starts = np.flatnonzero(new)
        self.keys = keys[self.starts]
        self.group = np.cumsum(new) - 1
        self.times = np.diff(np.append(self.starts, len(keys)))

    def value(self, column: str) -> np.ndarray:
        """A packed column in the order of the groups."""
        return np.concatenate([unpack(v) for v in self.rows.column(column).to_pylist()])[self.order]

    def by_block(self, of_group: np.ndarray) -> list[np.ndarray]:
        """A value of each group, for the keys that each row has sent."""
        return self.as_sent(of_group[self.group])

    def as_sent(self, values: np.ndarray) -> list[np.ndarray]:
        """Values in the order of the groups, for the keys that each row has sent."""
        out = np.empty(len(self.order), values.dtype)
        out[self.order] = values
        return np.split(out, np.cumsum([len(k) for k in self.sent])[:-1])


def once_or_twice(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key, sorted, with the smallest id that has it; once more with the next id if there is one."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    other = ~new
    other[1:] &= ids[1:] != ids[:-1]
    other = np.flatnonzero(other)
    twice = other[np.unique(np.cumsum(new)[other], return_index=True)[1]]
    chosen = np.sort(np.concatenate([np.flatnonzero(new), twice]))
    return keys[chosen], ids[chosen]


def repeated_keys(blocks: DataFrame, n_parts: int,
                  keys_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]) -> DataFrame:
    """(block, keys): those keys of each block that two or more documents have.

    ``keys_of(hashes, bounds)`` gives (keys, index of their text, ...) for some texts.
    """
    def send(key: tuple, table: pa.Table) -> pa.Table:
        found = []
        for ids, hashes, bounds in word_blocks(table):
            keys, text = keys_of(hashes, bounds)[:2]
            found.append((keys, ids[text]))
        # Sent twice, a key says that several documents of the block have it.
        return dealt(key[0].as_py(), n_parts, once_or_twice(*(np.concatenate([f[c] for f in found]) for c in (0, 1)))[0])

    def answer(table: pa.Table) -> pa.Table:
        all_sent = Gathered(table)
        chosen = all_sent.by_block(all_sent.times > 1)
        for keys, own in zip(all_sent.sent, chosen):
            own[1:] &= keys[1:] != keys[:-1]
        return pa.table({"block": table.column("block"), "keys": pa.array(
            [pack(k[own], rising=True) for k, own in zip(all_sent.sent, chosen)], pa.binary())})

    sent = blocks.groupBy("block").applyInArrow(send, "part int, block int, keys binary")
    return sent.groupBy("part").applyInArrow(answer, "block int, keys binary")


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a sorted table has."""
    if not len(table):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys


def united(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Packed columns with the values of all rows joined, in the order of the keys."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(unpack(x, True) for x in table.column("keys").to_pylist())])
    order = np.argsort(keys)
    return [keys[order], *(np.concatenate([np.zeros(0, np.uint64), *map(unpack, table.column(c).to_pylist())])[order]
                           for c in columns)]
