"""Requests and types against their goals: overdue requests, and what moved the share within benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.functions.timestamps import business_day_number
from caseworks.plans import resolution
from caseworks.plans.context import CaseData


def overdue(field: DataFrame, latest: DataFrame, targets: DataFrame, benchmark: DataFrame, integrity: DataFrame) -> DataFrame:
    """Open field requests that have waited longer than the goal of their type.

    ``latest`` holds the time up to which records reach, in its only row. A
    published goal counts days from Monday to Friday; types without one have
    their benchmark, in hours. Where ``record_gap`` is true, perhaps only the
    record of closing is missing.
    """
    until = latest.scalar()
    # Goals and benchmarks are a few rows for each type; Spark broadcasts them by their size.
    rows = (field.where(~F.col("is_closed")).join(targets.select("request_type", "los_business_days"), "request_type", "left")
            .join(benchmark.select("request_type", "p90_hours_2019"), "request_type", "left")
            .join(integrity.select("request_type", F.col("year").alias("created_year"), F.col("record_gap").alias("_gap")),
                  ["request_type", "created_year"], "left").withColumn("until", until))
    published = F.col("los_business_days").isNotNull()
    start = resolution.CALENDAR_START
    days = business_day_number(F.to_date("until"), start) - business_day_number(F.to_date("created_at"), start)
    hours = F.timestamp_diff("SECOND", F.col("created_at"), F.col("until")) / 3600
    return rows.select(
        "request_id", "request_type", "agency", "created_at", F.when(published, "published").otherwise("benchmark").alias("goal_kind"),
        F.when(published, F.col("los_business_days")).otherwise(F.col("p90_hours_2019")).cast("double").alias("goal"),
        F.when(published, days).otherwise(hours).cast("double").alias("waited"),
        F.coalesce("_gap", F.lit(False)).alias("record_gap")).where("waited > goal").select(
        "request_id", "request_type", "agency", "created_at", "goal_kind", "goal", "waited",
        F.try_divide("waited", "goal").alias("times_goal"), "record_gap")


def overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open field requests past their type's goal at the time of the latest record."""
    data = CaseData(spark, data_dir)
    return overdue(data.field, data.requests.agg(F.max("created_at")), data.table("published_targets"),
                   resolution.type_benchmark_job(spark, data_dir), resolution.agg_closure_integrity(spark, data_dir))


def benchmark_change(type_years: DataFrame) -> DataFrame:
    """Each year's change in the share within benchmark, split by type into service and mix.

    Only types with reliable records in a year and the year before count. The
    service effect is a type's own change at its average weight; the mix
    effect is its change of weight times how far its share lies from the
    average of all. Together they sum to the year's total change.
    """
    reliable = type_years.where(~F.col("record_gap")).select("year", "request_type", "requests", F.col("share_within_2019_p90").alias("share"))
    before = reliable.select((F.col("year") + 1).cast("smallint").alias("year"), "request_type",
                             F.col("requests").alias("requests_before"), F.col("share").alias("share_before"))
    year = Window.partitionBy("year")
    pairs = reliable.join(before, ["year", "request_type"]).withColumns({
        "w0": F.col("requests_before") / F.sum("requests_before").over(year), "w1": F.col("requests") / F.sum("requests").over(year)})
    pairs = pairs.withColumns({"s0": F.sum(F.col("w0") * F.col("share_before")).over(year), "s1": F.sum(F.col("w1") * F.col("share")).over(year)})
    return pairs.select(
        "year", "request_type", "share_before", F.col("share").alias("share_after"),
        ((F.col("share") - F.col("share_before")) * (F.col("w0") + F.col("w1")) / 2).alias("service_effect"),
        ((F.col("w1") - F.col("w0")) * (F.col("share_before") + F.col("share") - F.col("s0") - F.col("s1")) / 2).alias("mix_effect"),
        (F.col("s1") - F.col("s0")).alias("total_change"))


def explain_benchmark_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved the share closed within benchmark from each year to the next, by type."""
    return benchmark_change(resolution.agg_type_year(spark, data_dir))
