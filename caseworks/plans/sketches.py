"""Monthly sketches of close times and addresses, from which any span of months is answered.

A sketch is a few kilobytes that stand for all values of a month. Sketches
merge, so that quantiles or distinct counts of a year, or of any other months,
need no request again, and new months need only their own requests: the tables
are partitioned by year, and a refresh replaces the year that it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.plans.context import CaseData

# The rank of a quantile is off by less than 0.4 % of the values.
QUANTILE_SKETCH_SIZE = 800
# A distinct count is off by less than 2.5 %, three standard errors.
LOG_DISTINCT_BUCKETS = 14


def close_time_sketches(field_closed: DataFrame) -> DataFrame:
    """(year, month, request_type, closed, hours): a quantile sketch of the close times of each month and type."""
    return field_closed.groupBy(F.col("created_year").alias("year"), F.col("created_month").alias("month"), "request_type").agg(
        F.count("*").alias("closed"), F.kll_sketch_agg_double("hours_to_close", QUANTILE_SKETCH_SIZE).alias("hours"))


def address_sketches(requests: DataFrame) -> DataFrame:
    """(year, month, request_category, requests, addresses): a sketch of the distinct addresses of each month and category."""
    return requests.groupBy(F.col("created_year").alias("year"), F.col("created_month").alias("month"), "request_category").agg(
        F.count("*").alias("requests"), F.hll_sketch_agg("incident_address_1", LOG_DISTINCT_BUCKETS).alias("addresses"))


def quantiles(sketches: DataFrame, *groups: str | Column, **shares: float) -> DataFrame:
    """Close-time quantiles of each group over all months in ``sketches``; ``shares`` names the columns."""
    merged = sketches.groupBy(*groups).agg(F.sum("closed").alias("closed"), F.kll_merge_agg_double("hours").alias("hours"))
    return merged.select("*", *[F.kll_sketch_get_quantile_double("hours", F.lit(share)).alias(name)
                                for name, share in shares.items()]).drop("hours")


def distinct_addresses(sketches: DataFrame, *groups: str | Column) -> DataFrame:
    """Requests and distinct addresses of each group over all months in ``sketches``."""
    return sketches.groupBy(*groups).agg(F.sum("requests").alias("requests"),
                                         F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("addresses"))


def store_sketches(requests: DataFrame, path: str) -> None:
    """Store both kinds of sketches of cleaned requests, replacing the years that ``requests`` holds."""
    closed = requests.where("is_field_request and is_closed and hours_to_close is not null")
    for name, sketches in (("close_times", close_time_sketches(closed)), ("addresses", address_sketches(requests))):
        (sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(os.path.join(path, name)))


def approx_percentiles_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate close-time median and 90th percentile per type and year, merged from months."""
    data = CaseData(spark, data_dir)
    months = data.shared_table("close_time_sketches", lambda: close_time_sketches(data.field_closed))
    return quantiles(months, "request_type", "year", p50_hours=0.5, p90_hours=0.9)


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct incident addresses per year and category, merged from months."""
    data = CaseData(spark, data_dir)
    months = data.shared_table("address_sketches", lambda: address_sketches(data.requests))
    return distinct_addresses(months, "year", "request_category")
