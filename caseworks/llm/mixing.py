"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. Every document first gets the
whole copies it is certain of; the rest of the target is a fixed-size sample
with unequal inclusion probabilities p. A document with random number u ranks
by (u / (1 - u)) / (p / (1 - p)), and documents are taken in that order until
the target is reached; the last one is taken in part. u is a hash of the
document id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.llm.storage import stored, table

WORD = r"[^\x20\x09-\x0D]+"
# Ranks are logarithms of odds, from -64 to 64.
RANK_BINS = 1 << 15


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share the words of all sources. A target stops at ``max_repeats`` times
    its source; the excess is shared by weight among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("rank", F.row_number().over(order))
               .withColumn("weight", F.get(cycle, (F.col("rank") - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * max_repeats))
    # Sources reach their limit in order of limit per weight, so sums over those
    # before one tell the level of the others once these have stopped.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("level", level)
            .withColumn("stops", F.col("most") <= F.col("weight") * F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("stops"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("stops"), F.col("most").cast("double"))
                    .otherwise(F.col("weight") * F.col("level")).alias("target")))


def ranked(docs: DataFrame, chance: Column, seed: int = 0) -> DataFrame:
    """``docs`` with their order, given their inclusion probabilities, and its bin.

    On a logarithmic scale, documents of any one probability spread over many
    bins, also where it is almost 0 or 1.
    """
    chance = F.least(F.greatest(chance, F.lit(1e-12)), F.lit(1 - 1e-12))
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    place = F.floor((F.col("order") + 64) * (RANK_BINS // 128))
    return (docs.withColumn("order", F.log(u / (1 - u)) - F.log(chance / (1 - chance)))
            .withColumn("bin", F.least(F.greatest(place, F.lit(0)), F.lit(RANK_BINS - 1))))


def sample_to_targets(sizes: DataFrame, targets: DataFrame, preference: Column | None = None,
                      max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Words taken of each document: (doc_id, size, source_size, target, taken).

    ``preference`` (positive) raises a document's inclusion probability within
    its source; without it all are equal. No document is taken more than
    ``max_repeats`` times. Documents of size 0 take 0.
    """
    docs = (sizes.withColumn("preference", F.lit(1.0) if preference is None else preference.cast("double"))
            .alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", "source_size", "target"))
    rate = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    certain = F.least(F.floor(rate), F.lit(max_repeats)).cast("long")
    docs = (docs.withColumn("certain", certain)
            .withColumn("wanted", F.round("target").cast("long") - F.col("certain") * F.col("source_size")))
    # Where whole copies fill the target, there is nothing to rank.
    filled = (F.col("wanted") <= 0) | (F.col("certain") >= max_repeats)
    columns = ["doc_id", "source", "size", "source_size", "target"]
    whole = docs.where(filled).select(*columns, (F.col("certain") * F.col("size")).alias("taken"))
    docs = docs.where(~filled)
    # Inclusion probabilities whose expected words are the words still wanted.
    scale = docs.groupBy("source").agg(
        (F.sum(F.col("size") * F.col("preference")) / F.greatest(F.sum("size"), F.lit(1))).alias("mean"))
    docs = ranked(docs.alias("d").join(scale.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
                  .select("d.*", "mean"),
                  (rate - F.col("certain")) * F.col("preference") / F.greatest(F.col("mean"), F.lit(1e-12)), seed)
    # Whole bins of ranks are summed first, so that no task sorts a whole source.
    bins = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
              .withColumn("start", F.coalesce(F.sum("bin_size").over(bins), F.lit(0))))
    docs = (docs.alias("d").join(starts.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
                                 & (F.col("d.bin") == F.col("b.bin")))
            .select("d.*", "start"))
    inside = (Window.partitionBy("source", "bin").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("wanted") - F.col("start") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    extra = F.least(F.greatest(left, F.lit(0)), F.col("size"))
    return docs.select(*columns, (F.col("certain") * F.col("size") + extra).alias("taken")).unionByName(whole)


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words of each text; a null text has none."""
    return docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_plan(docs: DataFrame) -> DataFrame:
    """The mix of a corpus, preferring longer documents slightly within a source."""
    sizes = stored(document_sizes(docs), "sizes")
    return sample_to_targets(sizes, source_targets(sizes), F.log2(F.col("size") + 2))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with how many of their words it takes in all (mix_words).

    More words than a document has mean repeats. Rows that share an id, or have
    none, are taken alike.
    """
    taken = (mix_plan(docs).groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("taken").alias("mix_words"))
             .where("mix_words > 0"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("mix_id"))).drop("mix_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_plan(table(spark, data_dir, "documents")).drop("source")
