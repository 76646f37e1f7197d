"""Cluster integer vectors around centroids (Lloyd's algorithm) with built-in expressions only.

Distances are sums over ``zip_with`` of a vector and each centroid, which are
literal arrays in the plan; the smallest struct of (distance, cluster) chooses
the cluster. A round is one aggregation of plain column sums: Spark adds up
vectors before the shuffle, so that each task sends one row for each cluster,
however many vectors a cluster holds. All arithmetic is exact, and so results
don't depend on the order or the partitions of the vectors. Components must
stay below 2 ** 28 in size, where squared distances fit 64 bits; beyond, Spark
raises an overflow error.
"""

from __future__ import annotations

import json
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm.storage import stored, table


def integer_vectors(vectors: DataFrame, size: int, scale: int = 256) -> DataFrame:
    """(vec_id, vector): ``embedding`` times ``scale``, rounded down, of rows with ``size`` finite components."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    embedding = F.col("embedding").cast("array<double>")
    return (vectors.where((F.size("embedding") == size) & F.forall(embedding, usable))
            .select("vec_id", F.transform(embedding, lambda x: F.floor(x * scale)).alias("vector")))


def first_centroids(vectors: DataFrame, n: int, seed: int) -> list[list[int]]:
    """The ``n`` vectors with the smallest hashes of ``seed`` and vec_id, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.vector for r in vectors.orderBy(key.asc_nulls_last(), "vector").limit(n).collect()]


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance, the first of equal ones."""
    # One call however many components there are; Spark folds it into a literal.
    literal = F.from_json(F.lit(json.dumps(centroids)), "array<array<bigint>>")

    def distance(centroid: Column, cluster: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
        total = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)
        return F.struct(total.alias("distance"), cluster.alias("cluster"))

    return F.array_min(F.transform(literal, distance))


def assigned(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """(vec_id, vector, cluster, distance) with the nearest centroid of each vector."""
    return (vectors.withColumn("nearest", nearest(F.col("vector"), centroids))
            .select("vec_id", "vector", "nearest.cluster", "nearest.distance"))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    sums = (assigned(vectors, centroids).groupBy("cluster")
            .agg(F.count("*"), *(F.sum(F.col("vector")[i]) for i in range(len(centroids[0])))).collect())
    means = {cluster: [total // count for total in totals] for cluster, count, *totals in sums}
    return [means.get(k, c) for k, c in enumerate(centroids)]


def clusters(vectors: DataFrame, n_clusters: int, rounds: int, size: int, seed: int = 0) -> DataFrame:
    """The cluster of each vector in ``vectors`` (vec_id, embedding), after ``rounds`` moves of the centroids.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256 (of
    the centroid's components, joined by commas). Rows whose embedding is null,
    of another size, or holds a null or non-finite component are left out.
    With fewer vectors than ``n_clusters``, each starts a cluster. Repeated
    rows count as often as they occur; a table without usable rows gives none.
    """
    usable = integer_vectors(vectors, size)
    centroids = first_centroids(usable, n_clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(usable, centroids)
    found = stored(assigned(usable, centroids or [[0] * size]).drop("vector"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = [(k, inertia[k], sum(inertia.values()), sha256(",".join(map(str, c)).encode()).hexdigest())
               for k, c in enumerate(centroids) if k in inertia]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return (found.join(F.broadcast(found.sparkSession.createDataFrame(summary, schema)), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, after five rounds."""
    return clusters(table(spark, data_dir, "embeddings"), n_clusters=40, rounds=5, size=64, seed=2)
