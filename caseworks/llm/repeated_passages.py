"""Find long passages that several documents share, by the sparse suffixes in them.

Of all suffixes only those stay that start at a minimiser: the position whose
next few words have the smallest hash among its neighbours. Equal passages
select equal positions. Most suffixes begin with words that no other document
has, and what lies around them needs no further look. Around the others, each
run of ``min_words`` words that selects the suffix is looked up as a whole, so a
match does not depend on how many documents share only a part of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.exchange import (NO_ID, Gathered, block_count, contains, dealt, in_blocks, once_or_twice, pack,
                                    repeated_keys, united, unpack, word_blocks)
from caseworks.llm.storage import stored, table
from caseworks.llm.words import _mix, ngram_hashes

MIN_WORDS = 50
# Words whose hash selects positions, and words that suffixes of a class have in common.
SEED_WORDS = 8
CLASS_WORDS = 32
_FACTOR = np.uint64(0xD1342543DE82EF95)


def runs(hashes: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """(start, text, start of its suffix) of each run of ``min_words`` words in a text, and the
    hashes of CLASS_WORDS words from each position.

    Among ``min_words - CLASS_WORDS + 1`` positions in a row one is chosen, so
    that a run has one with its CLASS_WORDS words inside.
    """
    span = min_words - CLASS_WORDS + 1
    if len(hashes) < min_words:
        return (*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))
    seeds = ngram_hashes(hashes, SEED_WORDS)
    quarter = len(seeds) - CLASS_WORDS + SEED_WORDS
    classes = np.zeros(quarter, np.uint64)
    for k in range(0, CLASS_WORDS, SEED_WORDS):
        classes = _mix(classes * _FACTOR + seeds[k:k + quarter])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.arange(quarter - span + 1)
    start = start[text[start] == text[start + min_words - 1]]
    least = np.lib.stride_tricks.sliding_window_view(seeds[:quarter], span)[start].argmin(axis=1)
    return start, text[start], start + least, classes


def suffixes(hashes: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the first CLASS_WORDS words, text) of the suffixes that stay."""
    _, text, suffix, classes = runs(hashes, bounds, min_words)
    suffix, first = np.unique(suffix, return_index=True)
    return classes[suffix], text[first]


def candidate_runs(blocks: DataFrame, n_parts: int, min_words: int) -> DataFrame:
    """Runs of ``min_words`` words around the suffixes whose first words several documents have.

    One row for each block: (block, keys, ids, starts), packed, in the order of the texts.
    """
    answers = stored(repeated_keys(blocks, n_parts, lambda h, b: suffixes(h, b, min_words)), "classes")
    # Pieces of CLASS_WORDS words that cover a run.
    pieces = [*range(0, min_words - CLASS_WORDS, CLASS_WORDS), min_words - CLASS_WORDS]

    def rows(texts: pa.Table, answer: pa.Table) -> pa.Table:
        known = united(answer)[0]
        out = [(np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))]
        for doc, hashes, bounds in word_blocks(texts) if texts.num_rows and len(known) else ():
            start, text, suffix, classes = runs(hashes, bounds, min_words)
            hit = contains(known, classes[suffix])
            start, text = start[hit], text[hit]
            keys = np.zeros(len(start), np.uint64)
            for k in pieces:
                keys = _mix(keys * _FACTOR + classes[start + k])
            out.append((keys, doc[text], start - bounds[text]))
        keys, ids, starts = (np.concatenate([o[c] for o in out]) for c in range(3))
        block = texts.column("block").slice(0, min(len(keys), 1))
        packed = [pack(keys), pack(ids, rising=True), pack(starts, rising=True)]
        return pa.table({"block": block} | {c: pa.array([p] * len(block), pa.binary())
                                            for c, p in zip(("keys", "ids", "starts"), packed)})

    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(rows, "block int, keys binary, ids binary, starts binary"))


def shared_runs(candidates: DataFrame, n_parts: int) -> DataFrame:
    """(block, keys, value0, value1): the runs of each block that several documents
    have, with the two smallest ids that have them."""
    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, ids = once_or_twice(unpack(row["keys"]), unpack(row["ids"], rising=True).view(np.int64))
                yield from dealt(row["block"], n_parts, keys, ids).to_batches()

    def answer(rows: pa.Table) -> pa.Table:
        sent = Gathered(rows)
        ids = sent.value("value0").view(np.int64)
        first = np.minimum.reduceat(ids, sent.starts)
        second = np.minimum.reduceat(np.where(ids == first[sent.group], NO_ID, ids), sent.starts)
        chosen = sent.by_block(sent.times > 1)
        for keys, own in zip(sent.sent, chosen):
            own[1:] &= keys[1:] != keys[:-1]
        columns = {"value0": sent.by_block(first), "value1": sent.by_block(second)}
        return pa.table({"block": rows.column("block"),
                         "keys": pa.array([pack(k[own], rising=True) for k, own in zip(sent.sent, chosen)], pa.binary())}
                        | {c: pa.array([pack(v[own]) for v, own in zip(values, chosen)], pa.binary())
                           for c, values in columns.items()})

    return (candidates.select("block", "keys", "ids").mapInArrow(send, "part int, block int, keys binary, value0 binary")
            .groupBy("part").applyInArrow(answer, "block int, keys binary, value0 binary, value1 binary"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more that also stand in another document.

    (doc_id, start_word, end_word, other_id, first_id): words [start, end), a
    document that has a part of the passage, and the smallest id that has one;
    where first_id equals doc_id, this copy is the one to keep. Overlapping
    matches of a document are one passage. Null and short texts have none.
    Rows without an id count as one last document, whose id is null here.
    """
    if min_words <= CLASS_WORDS:
        raise ValueError(f"min_words must be above {CLASS_WORDS}")

    def joined(candidates: pa.Table, answers: pa.Table) -> pa.Table:
        known, first, second = united(answers, "value0", "value1")
        found = []
        for row in candidates.to_pylist() if len(known) else ():
            keys = unpack(row["keys"])
            hit = contains(known, keys)
            place = np.searchsorted(known, keys[hit])
            found.append((unpack(row["ids"], rising=True)[hit], unpack(row["starts"], rising=True)[hit],
                          first[place], second[place]))
        ids, start, least, other = (np.concatenate([np.zeros(0, np.int64), *(f[c].view(np.int64) for f in found)])
                                    for c in range(4))
        order = np.lexsort((start, ids))
        ids, start, least, other = ids[order], start[order], least[order], other[order]
        other = np.where(least == ids, other, least)
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (start[1:] > start[:-1] + min_words)
        opens = np.flatnonzero(new)
        lowest = lambda values: np.minimum.reduceat(values, opens) if len(opens) else values
        return pa.table({"doc_id": ids[opens], "start_word": start[opens],
                         "end_word": start[np.append(opens[1:], len(ids)) - 1] + min_words if len(opens) else start,
                         "other_id": lowest(other), "first_id": lowest(least)})

    n = block_count(docs)
    candidates = stored(candidate_runs(in_blocks(docs, n), n, min_words), "runs")
    passages = (candidates.groupBy("block").cogroup(stored(shared_runs(candidates, n), "shared-runs").groupBy("block"))
                .applyInArrow(joined, "doc_id long, start_word long, end_word long, other_id long, first_id long"))
    own = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return passages.select(own("doc_id"), "start_word", "end_word", own("other_id"), own("first_id"))


def passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long passages that documents of the corpus share."""
    return repeated_passages(table(spark, data_dir, "documents"))
