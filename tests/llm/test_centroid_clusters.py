"""Clusters against plain integer arithmetic on made-up vectors."""

import math
import random
from hashlib import sha256

from caseworks.llm.centroid_clusters import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain(rows, n_clusters, rounds, size, seed):
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
               if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(vectors, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))][:n_clusters]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in vectors]
        groups = [[v for (_, v), k in zip(vectors, own) if k == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *nearest(v)) for i, v in vectors]
    inertia = {c: sum(d for _, d, k in found if k == c) for c in range(len(centroids))}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, d, k in found)


def made_up_vectors(n, seed=2):
    rng = random.Random(seed)
    coarse = lambda: [rng.randint(-3, 3) / 4 for _ in range(4)]
    rows = [(i, coarse(), "x", None) for i in range(n)]
    rows += [(n, None, "x", None), (n + 1, [1.0] * 3, "x", None), (n + 2, [1.0, None, 1.0, 1.0], "x", None),
             (n + 3, [1.0, math.nan, 1.0, 1.0], "x", None), (n + 4, [1.0, math.inf, 1.0, 1.0], "x", None), (n + 5, [], "x", None)]
    return rows + rows[:3] + [(n + 10 + i, [0.5, 0.5, -0.25, 0.0], "x", None) for i in range(n)]


def test_equals_plain_arithmetic(spark):
    rows = made_up_vectors(150)
    got = clusters(spark.createDataFrame(rows, SCHEMA).repartition(5), 12, 4, 4, seed=2)
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, 4, 4, 2)


def test_few_vectors_and_empty_tables(spark):
    rows = made_up_vectors(2)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, clusters(docs, 40, 2, 4).collect())) == plain(rows, 40, 2, 4, 0)
    assert clusters(docs.where("embedding is null"), 40, 2, 4).count() == 0
    assert clusters(docs.where("false"), 40, 2, 4).columns[0] == "vec_id"
