"""Find secrets in texts: fixed patterns, and strings that look random.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples. A string counts as
random when its log-likelihood ratio outweighs the prior odds against it.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.storage import table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
IDENTIFIER = r"[A-Za-z0-9+/_=-]{16,}"
# A text without any of these words, in lower case, has no assignment.
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Natural logarithm of the odds that a long identifier is no secret.
PRIOR_ODDS = 14.0
SAMPLE_DOCUMENTS = 5_000
SAMPLE_SECRETS = 3_000

Span = tuple[int, int, int]  # start, index of the kind, end


def random_strings(n: int, seed: int = 7) -> list[str]:
    """Made-up secrets in the alphabets that keys and tokens use."""
    rng = random.Random(seed)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", upper + "234567", upper + upper.lower() + "0123456789",
                 upper + upper.lower() + "0123456789+/", upper + upper.lower() + "0123456789-_"]
    return ["".join(rng.choices(alphabets[i % len(alphabets)], k=rng.randint(20, 64))) for i in range(n)]


def labelled_strings(docs: DataFrame, max_documents: int = SAMPLE_DOCUMENTS,
                     secrets: int = SAMPLE_SECRETS) -> DataFrame:
    """Training samples (value, is_random): made-up secrets, and the long words of
    about ``max_documents`` documents chosen by a hash of their id.

    Words in those documents that stand in an assignment are left out.
    """
    share = min(1.0, max_documents / max(docs.count(), 1))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    plain = F.regexp_replace("text", r"(?i)(password|passwd|secret|token|key)\W{1,6}\S+|\S*\d\S*", " ")
    words = chosen.select(F.explode(F.regexp_extract_all(plain, F.lit("([A-Za-z0-9+/_=-]{6,})"))).alias("value"))
    spark = docs.sparkSession
    made = spark.createDataFrame([(v, True) for v in random_strings(secrets)], "value string, is_random boolean")
    return words.withColumn("is_random", F.lit(False)).unionByName(made)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character pairs, random against ordinary (128 x 128).

    Pairs are counted in Spark; what reaches the driver is one count for each
    pair of ASCII characters and label at most.
    """
    pairs = (samples.where(F.length("value") > 1)
             .select("is_random", F.explode(F.expr(
                 "transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))")).alias("pair"))
             .where(F.octet_length("pair") == 2)
             .groupBy("is_random", "pair").count())
    counts = np.full((2, 128, 128), 0.05)
    for row in pairs.collect():
        a, b = row["pair"].encode()
        counts[int(row["is_random"]), a, b] += row["count"]
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chances[1] - chances[0]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_spans(texts: list[str], ratios: np.ndarray, prior: float = PRIOR_ODDS) -> list[list[Span]]:
    """Long identifiers with a letter and a random look, for each text."""
    found: list[list[Span]] = [[] for _ in texts]
    identifier = re.compile(IDENTIFIER)
    places = [(k, m.start(), m.end(), m[0]) for k, t in enumerate(texts) for m in identifier.finditer(t)]
    if not places:
        return found
    chars = np.frombuffer("".join(p[3] for p in places).encode(), np.uint8)
    total = np.concatenate([[0.0], np.cumsum(ratios[chars[:-1], chars[1:]])])
    ends = np.cumsum([len(p[3]) for p in places])
    starts = ends - [len(p[3]) for p in places]
    for i in np.flatnonzero(total[ends - 1] - total[starts] > prior):
        k, start, end, value = places[i]
        if any(c.isalpha() for c in value):
            found[k].append((start, 3, end))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def all_spans(texts: list[str], ratios: np.ndarray) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans, and these with the random strings outside them."""
    out = []
    for text, extra in zip(texts, random_spans(texts, ratios)):
        base = pattern_spans(text)
        extra = [s for s in extra if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
        out.append((base, sorted(base + extra)))
    return out


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for at in range(0, batch.num_rows, 500):
        part = batch.slice(at, 500)
        yield part, [t or "" for t in part.column("text").to_pylist()]


def scan(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """One row per document: counts by pattern, a digest of the pattern spans, all spans.

    A span is kind:start:end in code points, end exclusive. A null text is
    empty; repeated rows give repeated results.
    """
    def run(batches):
        for batch in batches:
            for part, texts in _texts(batch):
                spans = all_spans(texts, ratios)
                counts = [[sum(s[1] == kind for s in base) for base, _ in spans] for kind in range(3)]
                digests = [hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                     pa.array(digests, pa.string()), pa.array([joined(s) for _, s in spans], pa.string())],
                    names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
             "n_hex long, base_sha256 string, spans string")


def redact(docs: DataFrame, ratios: np.ndarray, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret in their texts replaced; other columns stay."""
    def clean(text: str, spans: list[Span]) -> str:
        out, at = [], 0
        for start, _, end in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:]

    def run(batches):
        for batch in batches:
            for part, texts in _texts(batch):
                column, at = part.column("text"), part.schema.get_field_index("text")
                new = [None if old is None else clean(text, spans) for old, text, (_, spans)
                       in zip(column.to_pylist(), texts, all_spans(texts, ratios))]
                yield part.set_column(at, part.schema.field(at), pa.array(new, column.type))

    return docs.mapInArrow(run, docs.schema)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    docs = table(spark, data_dir, "documents")
    return scan(docs, train(labelled_strings(docs)))
