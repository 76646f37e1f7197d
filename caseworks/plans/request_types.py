"""Map free-text request types to the standard ones that they start with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.plans.context import CaseData

# A form is standard when at least one in so many requests has it, so there are never more standard forms.
REQUESTS_PER_STANDARD = 2_000


def standard_types(requests: DataFrame, requests_per_standard: int = REQUESTS_PER_STANDARD) -> DataFrame:
    """(request_type, standard_type, requests) of every distinct request type.

    Types are compared by their words, whatever their case, spacing and
    punctuation. A type belongs to the longest frequent form that its words
    begin with, which is named by the most frequent spelling; ties go to the
    smallest. Types that begin with no such form have a null.
    """
    types = requests.groupBy("request_type").agg(F.count("*").alias("requests"))
    words = F.split(F.lower(F.array_join(F.regexp_extract_all("request_type", F.lit(r"([\p{L}\p{N}]+)"), 1), " ")), " ")
    types = types.withColumn("words", words)
    total = requests.agg(F.count("*")).scalar()
    name = F.min_by("request_type", F.struct(-F.col("requests"), F.col("request_type")))
    standard = (types.groupBy(F.array_join("words", " ").alias("form"), F.size("words").alias("n"))
                .agg(F.sum("requests").alias("_requests"), name.alias("standard_type"))
                .where((F.col("form") != "") & (F.col("_requests") * requests_per_standard >= total)).drop("_requests"))
    types = types.withColumn("longest", F.least(F.size("words"), F.coalesce(standard.agg(F.max("n")).scalar(), F.lit(1))))
    starts = F.transform(F.sequence(F.lit(1), "longest"), lambda n: F.array_join(F.slice("words", 1, n), " "))
    return (types.select("request_type", "requests", F.explode(starts).alias("form")).join(standard, "form", "left")
            .groupBy("request_type").agg(F.max(F.when(F.col("n").isNotNull(), F.struct("n", "standard_type"))).alias("best"),
                                         F.first("requests").alias("requests"))
            .select("request_type", F.col("best.standard_type").alias("standard_type"), "requests"))


def standardize_request_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard type of every request type of a folder."""
    return standard_types(CaseData(spark, data_dir).requests)
