"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.llm import decontamination, mixing, near_copies, quality_rules, secret_scan
from caseworks.llm.storage import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the labels."""
    return quality_rules.without_rejected(docs, table(spark, sf_dir, "labels"))


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return decontamination.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and n_chars counted anew."""
    clean = secret_scan.redact(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, and how many words of each."""
    return mixing.mixed(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("near_copies", single_documents),
    ("decontamination", uncontaminated_documents),
    ("secret_scan", redacted_documents),
    ("source_mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the last one has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
