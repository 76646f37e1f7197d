"""Groups of near copies: a Jaccard join on word shingles with grouped prefixes.

Two texts are linked when their sets of shingles are similar enough. In a common
order such sets share one of their first shingles, their prefix. Shingles with a
rare word come first: no shingle is more frequent than its rarest word. Documents of
one size and prefix form a group, and only groups look for common shingles.
Size and place of a common shingle rule out most pairs; the rest are verified on
the whole texts.

What is wanted are the connected groups, not all links. So members of a bucket
(documents with a common shingle) are first compared with one leader, and pairs
that are connected by then need no comparison. The last step compares all pairs
that could still join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.exchange import NO_ID, Gathered, block_count, dealt, in_blocks, pack, unpack, word_blocks
from caseworks.llm.storage import stored, table
from caseworks.llm.words import _mix, ngram_hashes, windows_inside

SHINGLE_WORDS = 5
PERCENT = 80
# Words are counted in a sketch of this many cells, whatever the size of the corpus.
CELLS = 1 << 20
_CELL_SHIFT = np.uint64(44)
_PIECES = 64
# 64-bit numbers of a set's parities, which bound how many shingles two sets don't share.
PARITY_LONGS = 16


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (hash, text, position of a word they start at), by text and hash.

    A text of fewer words than a shingle has one shingle of all its words.
    """
    at = windows_inside(bounds, SHINGLE_WORDS)
    keys, text, at = [ngram_hashes(hashes, SHINGLE_WORDS)[at]], [np.searchsorted(bounds, at, side="right") - 1], [at]
    sizes = np.diff(bounds)
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == n)
        if len(short):
            keys.append(ngram_hashes(hashes, n)[bounds[short]])
            text.append(short)
            at.append(bounds[short])
    keys, text, at = np.concatenate(keys), np.concatenate(text), np.concatenate(at)
    order = np.lexsort((keys, text))
    keys, text, at = keys[order], text[order], at[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[:len(keys)]
    return keys[new], text[new], at[new]


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each cell of the sketch occur in the corpus."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, hashes, _ in word_blocks(pa.Table.from_batches([batch]), lower=True):
                cells += np.bincount((hashes >> _CELL_SHIFT).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_pydict({"piece": np.arange(_PIECES, dtype=np.int32),
                                          "counts": [pack(c) for c in np.split(cells, _PIECES)]})

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(unpack(c) for c in rows.column("counts").to_pylist())
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int32()), "counts": [pack(total)]})

    schema = "piece int, counts binary"
    partial = (docs.select("doc_id", "text").mapInArrow(count, schema)
               .groupBy("piece", (F.spark_partition_id() % 64).alias("share")).applyInArrow(add, schema))
    pieces = {r["piece"]: unpack(r["counts"]) for r in partial.groupBy("piece").applyInArrow(add, schema).collect()}
    return np.concatenate([pieces.get(p, np.zeros(CELLS // _PIECES, np.uint64)) for p in range(_PIECES)])


def rarest_word(hashes: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count of the rarest word in the shingle that starts at each word."""
    own = counts[hashes >> _CELL_SHIFT]
    end = np.repeat(bounds[1:], np.diff(bounds))
    least = own.copy()
    for k in range(1, SHINGLE_WORDS):
        inside = np.flatnonzero(np.arange(len(own) - k) + k < end[:len(own) - k]) if len(own) > k else []
        least[inside] = np.minimum(least[inside], own[k:][inside])
    return least


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the values between each two edges, modulo 2 ** 64."""
    return np.diff(np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))[edges]).view(np.int64)


def parities(keys: np.ndarray, text: np.ndarray, n_texts: int) -> pa.ListArray:
    """For each text, the cells of a small bit table that an odd number of its shingles fall into.

    Each shingle that only one of two sets has flips one cell, so the tables of
    two sets differ in no more cells than the sets in shingles.
    """
    bits = np.zeros((n_texts, PARITY_LONGS), np.uint64)
    cell = _mix(keys + np.uint64(3))
    np.bitwise_xor.at(bits, (text, (cell >> np.uint64(6)) % np.uint64(PARITY_LONGS)), np.uint64(1) << (cell & np.uint64(63)))
    return pa.ListArray.from_arrays(np.arange(n_texts + 1, dtype=np.int32) * PARITY_LONGS, bits.ravel().view(np.int64))


def signatures(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """(doc_id, n, set1, set2, parity, prefix_key, prefix): size and fingerprints of each set of shingles, and its rarest ones."""
    def run(batches):
        for batch in batches:
            for ids, hashes, bounds in word_blocks(pa.Table.from_batches([batch]), lower=True):
                keys, text, at = shingle_sets(hashes, bounds)
                n = np.bincount(text, minlength=len(ids))
                edges = np.append(0, np.cumsum(n))
                order = np.lexsort((keys, rarest_word(hashes, bounds, counts)[at], text))
                keys = keys[order]
                length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
                place = np.arange(len(keys)) - edges[text]
                inside = place < length[text]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "n": n, "set1": _sums(_mix(keys + np.uint64(1)), edges),
                    "set2": _sums(_mix(keys + np.uint64(2)), edges),
                    "parity": parities(keys, text, len(ids)),
                    "prefix_key": _sums(np.where(inside, _mix(keys + place.astype(np.uint64)), np.uint64(0)), edges),
                    "prefix": pa.array([keys[a:a + k].tobytes() for a, k in zip(edges, length)], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, set1 long, set2 long, parity array<long>, prefix_key long, prefix binary")


def buckets(signed: DataFrame, sets: DataFrame, n_parts: int) -> DataFrame:
    """Sets that have prefix shingles in common with others: (shingle, id, n, place, shared, degree).

    ``shared`` is how many prefix shingles the row stands for, ``degree`` the
    part of a set's shingles that it has in common with others.
    """
    groups = (signed.where("n > 0").groupBy("n", "prefix_key")
              .agg(F.min("doc_id").alias("first"), F.min_by("prefix", "doc_id").alias("prefix")))

    def send(batches):
        for batch in batches:
            n = batch.column("n").to_numpy()
            key = batch.column("prefix_key").to_numpy()
            prefixes = [np.frombuffer(p, np.uint64) for p in batch.column("prefix").to_pylist()]
            owner = np.repeat(np.arange(len(n)), list(map(len, prefixes)))
            keys = np.concatenate([np.zeros(0, np.uint64), *prefixes])
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(p)) for p in prefixes)])
            order = np.argsort(keys)
            yield from dealt(0, n_parts, keys[order], key[owner][order], n[owner][order], place[order]).to_batches()

    def answer(rows: pa.Table) -> pa.Table:
        sent = Gathered(rows)
        shared = (sent.times > 1)[sent.group]
        values = [sent.value(f"value{k}")[shared].view(np.int64) for k in range(3)]
        return pa.table(dict(zip(("shingle", "prefix_key", "n", "place"),
                                 (sent.keys[sent.group][shared].view(np.int64), *values))))

    sent = groups.select("prefix_key", "n", "prefix").mapInArrow(
        send, "part int, block int, keys binary, value0 binary, value1 binary, value2 binary")
    common = sent.groupBy("part").applyInArrow(answer, "shingle long, prefix_key long, n long, place long")
    # Sets within one group share their whole prefix.
    crowded = sets.groupBy("n", "prefix_key").agg(F.count("*").alias("sets")).where("sets > 1")
    inside = crowded.select(F.col("prefix_key").alias("shingle"), "prefix_key", "n", F.lit(0).cast("long").alias("place"),
                            F.col("n").alias("shared"))
    rows = (common.withColumn("shared", F.lit(1).cast("long")).unionByName(inside)
            .join(sets.select("n", "prefix_key", "id"), ["n", "prefix_key"]))
    rows = stored(rows.select("shingle", "id", "n", "place", "shared"), "buckets")
    return rows.join(rows.groupBy("id").agg((F.sum("shared") / F.first("n")).alias("degree")), "id")


def _pair() -> list[Column]:
    return [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]


def alike_enough(percent: int, before: Column | int = 0) -> Column:
    """Whether sets x and y can be similar enough that have this shingle and at most ``before`` earlier ones in common."""
    rest = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (100 + percent) * (rest + before) >= percent * (F.col("x.n") + F.col("y.n"))


def led_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's leader with the members of other groups.

    The leader has most in common with others, as a text has whose copies were
    edited. It is sought outside the bucket's largest group.
    """
    leaders = (members.where("root <> main").groupBy("shingle")
               .agg(F.max(F.struct("degree", (-F.col("id")).alias("order"), "id", "n", "place", "root")).alias("leader"))
               .select("shingle", "leader.*"))
    return (leaders.alias("x").join(members.alias("y"), "shingle")
            .where((F.col("x.root") != F.col("y.root")) & alike_enough(percent))
            .select(*_pair()).distinct())


def open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that have enough prefix shingles in common.

    If sets of n and m shingles are similar enough, all but the last
    ceil(percent * max(n, m) / 100) - 1 of their common shingles lie in both prefixes,
    and few of their parities differ.
    """
    n, m = F.col("x.n"), F.col("y.n")
    differing = F.aggregate(F.zip_with("x.parity", "y.parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                            F.lit(0), lambda total, one: total + one)
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    least = (F.ceil(percent * (n + m) / (100 + percent) - 1e-6) - F.ceil(percent * F.greatest(n, m) / 100 - 1e-6) + 1)
    return (members.where("root <> main").alias("x").join(members.alias("y"), "shingle")
            .where((F.col("x.root") != F.col("y.root")) & once
                   & alike_enough(percent, F.least("x.place", "y.place"))
                   & ((100 + percent) * differing <= (100 - percent) * (n + m)))
            .select(*_pair(), F.col("x.shared").alias("shared"), least.alias("least"), alike_enough(percent).alias("first"))
            .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("least").alias("least"), F.max("first").alias("first"))
            .where("first and shared >= least").select("a", "b"))


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    def run(batches):
        for batch in batches:
            found = []
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = []
                for column in ("text_a", "text_b"):
                    one = pa.table({"doc_id": part.column("a"), "text": part.column(column)})
                    for _, hashes, bounds in word_blocks(one, lower=True):
                        keys, text, _ = shingle_sets(hashes, bounds)
                        sets += np.split(keys, np.searchsorted(text, np.arange(1, len(bounds) - 1)))
                for k in range(part.num_rows):
                    a, b = sets[k], sets[k + part.num_rows]
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    found.append((100 + percent) * both >= percent * (len(a) + len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    needed = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    needed = stored(needed, "compared-texts")
    side = lambda c: needed.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that links (a, b) connect each id with."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "id"), "roots")
    while True:
        near = (edges.join(roots, edges.b == roots.id).groupBy("a").agg(F.min("root").alias("near"))
                .withColumnRenamed("a", "id"))
        # The root's own root, so that long chains shorten by half in each turn.
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
        turn = stored(roots.join(near, "id").join(above, "root").select(
            "id", F.least("root", "near", "above").alias("root"), F.col("root").alias("old")), "roots")
        roots = turn.select("id", "root")
        if turn.where("root <> old").isEmpty():
            return roots


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after further links have joined some of its groups."""
    def root(c):
        return roots.select(F.col("id").alias(c), F.col("root").alias(f"root_{c}"))

    between = (links.join(root("a"), "a", "left").join(root("b"), "b", "left")
               .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")).where("a <> b"))
    merged = connected(between).withColumnRenamed("root", "top").withColumnRenamed("id", "root")
    moved = roots.join(merged, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    fresh = merged.join(roots.select(F.col("id").alias("root")), "root", "left_anti").select(
        F.col("root").alias("id"), F.col("top").alias("root"))
    return stored(moved.unionByName(fresh), "roots")


def similar_groups(members: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(id, root) of the sets that are linked with another one; ``members`` are the buckets."""
    spark = members.sparkSession
    roots = spark.createDataFrame([], "id long, root long")
    tested = spark.createDataFrame([], "a long, b long")
    found = []
    while True:
        placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        # A bucket within one group has nothing more to tell. In others, those outside the largest group remain.
        largest = (placed.groupBy("shingle", "root").agg(F.count("*").alias("size")).groupBy("shingle")
                   .agg(F.max_by("root", "size").alias("main"), F.count("*").alias("groups")).where("groups > 1"))
        members = stored(placed.join(largest.drop("groups"), "shingle"), "buckets")
        # Leaders pay as long as they join many groups.
        last = bool(found) and found[-1] * 10 <= found[0]
        pairs = (open_pairs(members.join(sets.select("id", "parity"), "id"), percent) if last
                 else led_pairs(members, percent))
        pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        links = stored(verified(pairs, texts, percent), "links")
        found.append(links.count())
        if found[-1]:
            roots = joined(roots, links)
        if last:
            return roots
        tested = tested.unionByName(pairs)
        members = members.drop("root", "main")


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document.

    Two documents are linked when their sets of five-word shingles, A-Z in lower
    case, have ``percent`` of their union in common. component_id is the smallest
    id that links connect a document with, its own included. A text without
    words is linked with nothing. Rows with one id count as one document with
    all their links, and so do all rows without an id, which come last.
    """
    texts = in_blocks(docs, 1).drop("block")
    signed = stored(signatures(texts, word_counts(texts), percent), "signatures")
    one_set = ["n", "set1", "set2"]
    sets = stored(signed.where("n > 0").groupBy(*one_set).agg(
        F.min("doc_id").alias("id"), F.first("prefix_key").alias("prefix_key"), F.first("parity").alias("parity")), "sets")
    members = stored(buckets(signed, sets, block_count(docs)), "buckets")
    roots = similar_groups(members, sets, texts, percent)
    component = sets.join(roots, "id", "left").select(*one_set, F.coalesce("root", "id").alias("component_id"))
    own = lambda c: F.nullif(c, F.lit(NO_ID))
    return signed.join(component, one_set, "left").select(
        own(F.col("doc_id")).alias("doc_id"), F.col("n").alias("n_shingles"),
        own(F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents with one of each group of near copies: the one with the smallest id.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    known = docs.where("doc_id is not null")
    groups = near_copies(known, percent)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (known.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
            .unionByName(docs.where("doc_id is null")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the corpus."""
    return near_copies(table(spark, data_dir, "documents"))
