"""Tables behind the yearly report and the dashboard, derived from the metric tables."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.plans import channel, demand, kpi, place, resolution
from caseworks.plans.context import CaseData
from caseworks.session import scratch_path

# Outcomes of a contact and the yearly counts that hold them.
OUTCOMES = {
    "Field requests": "field_requests",
    "Questions answered": "answered_information",
    "Transferred to another agency": "transferred_out",
    "Out of jurisdiction": "out_of_jurisdiction",
    "Spam, duplicate, canceled": "invalid",
}
REMAINDER = "Other, no location"

# Answered phone topics that are no civic questions.
SAFETY_CATEGORY = "Public Safety (non-emergency)"
CATCH_ALL_TYPES = ["Other", "OOJ"]

TILE_METRICS = [2, 3, 5, 8, 10]
TREND_CATEGORIES = 6
WEEKEND_DAYS = [5, 6]


def contact_mix(yearly: DataFrame) -> DataFrame:
    """Each year's contacts split by outcome; what no outcome covers is the remainder."""
    rest = F.col("contacts") - reduce(Column.__add__, map(F.col, OUTCOMES.values()))
    parts = [(name, F.col(c)) for name, c in OUTCOMES.items()] + [(REMAINDER, rest)]
    return yearly.select("year", F.col("contacts").alias("all"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("outcome"), n.alias("contacts")) for name, n in parts])).alias("part")).select(
        "year", "part.outcome", "part.contacts", (F.col("part.contacts") / F.col("all")).alias("share_of_contacts"))


def kpi_by_type(type_years: DataFrame) -> DataFrame:
    """Volumes, days to close against the base-year benchmark and gap marks, by type and year."""
    return type_years.select(
        "request_type", "year", F.col("request_category").alias("category"), "agency",
        F.col("requests").alias("field_requests"), "closed", "open_in_file",
        (F.col("p50_hours") / 24).alias("p50_days"), (F.col("p90_hours") / 24).alias("p90_days"),
        (F.col("p90_hours_2019") / 24).alias("benchmark_2019_p90_days"),
        F.col("share_within_2019_p90").alias("share_within_benchmark"),
        F.when(F.col("record_gap"), "gap").otherwise("").alias("record_gap"))


def kpi_by_agency(agency_years: DataFrame) -> DataFrame:
    """Field volume, days to close and open share, by agency and year."""
    return agency_years.select("agency", "year", "field_requests", (F.col("p50_hours") / 24).alias("p50_days"),
                               (F.col("p90_hours") / 24).alias("p90_days"), "share_open_in_file")


def civic_deflection(candidates: DataFrame) -> DataFrame:
    """Self-service candidates that are civic questions, with their common share of phone contacts."""
    other = (F.col("request_category") == SAFETY_CATEGORY) | F.col("request_type").isin(CATCH_ALL_TYPES)
    share = "share_of_all_phone_contacts"
    return candidates.where(~F.coalesce(other, F.lit(False))).select(
        "request_type", "answered_calls_7y", "answered_calls_2025", share,
        F.sum(share).over(Window.partitionBy()).alias("civic_share"))


def long_form(df: DataFrame, item: Column | str, *measures: str, **keys: Column) -> DataFrame:
    """One row per row of ``df`` and measure: the keys, item, measure and value as a double."""
    item = F.col(item) if isinstance(item, str) else item
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(*[k.alias(name) for name, k in keys.items()], item.cast("string").alias("item"),
                     F.explode(pairs).alias("pair")).select(*keys, "item", "pair.*")


def findings_numbers(hour_dow: DataFrame, summary: DataFrame, seasonality: DataFrame, speed: DataFrame) -> DataFrame:
    """Numbers that the findings quote beside the metric tables: weekend share, spreads and peaks."""
    n = F.col("field_requests")
    weekend = hour_dow.agg(F.try_divide(F.sum(F.when(F.col("dow").isin(WEEKEND_DAYS), n).otherwise(0)), F.sum(n))
                           .alias("weekend_share"))
    spread = summary.select("request_type", F.try_divide("p90_days", "p50_days").alias("p90_to_p50"),
                            (F.col("share_closed_within_1h") * F.col("share_closed_after_30d")).alias("split_score"))
    peak = F.max(F.struct("seasonal_index", (-F.col("month_of_year")).alias("early")))
    peaks = seasonality.groupBy("request_category").agg(peak.alias("peak")).select(
        "request_category", (-F.col("peak.early")).alias("peak_month"),
        F.col("peak.seasonal_index").alias("peak_seasonal_index"))
    ratio = speed.select("request_type", F.try_divide("app_p50_hours", "phone_p50_hours").alias("app_to_phone"))
    parts = [long_form(weekend, F.lit(""), "weekend_share"), long_form(spread, "request_type", "p90_to_p50", "split_score"),
             long_form(peaks, "request_category", "peak_month", "peak_seasonal_index"),
             long_form(ratio, "request_type", "app_to_phone")]
    return reduce(DataFrame.unionByName, parts).select("measure", "item", "value")


def monthly_trend(monthly: DataFrame, k: int = TREND_CATEGORIES) -> DataFrame:
    """Monthly rows of the k categories with most field requests; ties go to the first name."""
    top = monthly.groupBy("request_category").agg(F.sum("field_requests").alias("n")).orderBy(
        F.desc("n"), "request_category").limit(k)
    return monthly.join(top, "request_category", "left_semi")


def dashboard_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows behind each dashboard sheet: item, period, measure and value."""
    data = CaseData(spark, data_dir)
    always, year = F.lit(""), F.col("year").cast("string")
    tiles = kpi.kpi_summary_job(spark, data_dir).where(F.col("metric_no").isin(TILE_METRICS))
    types = data.shared_table("type_year", lambda: resolution.agg_type_year(spark, data_dir)).withColumns(
        {"p50_days": F.col("p50_hours") / 24, "p90_days": F.col("p90_hours") / 24})
    areas = place.agg_neighborhood(spark, data_dir).where(F.col("ranked_requests") >= place.MIN_RANKED_REQUESTS)
    return {
        "KPI tiles": long_form(tiles, "metric_no", "value", period=always),
        "Type speed": long_form(types, "request_type", "p50_days", "p90_days", period=year),
        "Benchmark heatmap": long_form(types, "request_type", "share_within_2019_p90", "record_gap", period=year),
        "Published goals": long_form(resolution.agg_published_los(spark, data_dir), "request_type",
                                     "share_within_los", period=year),
        "Monthly trend": long_form(monthly_trend(demand.agg_monthly_category(spark, data_dir)), "request_category",
                                   "field_requests", period=F.date_format("month", "yyyy-MM")),
        "Area wait map": long_form(areas, "nbhd_id", "wait_index", "p50_days", "field_requests_per_1k_per_year",
                                   "per_capita_income", "pct_poverty", "ranked_requests", period=always),
        "Channel share": long_form(channel.channel_regroup_job(spark, data_dir), "channel_group",
                                   "share_of_field", period=year),
        "Phone vs app": long_form(channel.agg_channel_speed(spark, data_dir), "request_type",
                                  "phone_p50_hours", "app_p50_hours", period=always),
    }


def dashboard_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each dashboard sheet's rows as a Parquet dataset of its own; all of them, read back."""
    out_dir = out_dir or scratch_path(spark, f"dashboard-{uuid.uuid4().hex}")
    written = []
    for sheet, rows in dashboard_sheets(spark, data_dir).items():
        path = os.path.join(out_dir, sheet.lower().replace(" ", "_"))
        rows.write.mode("overwrite").parquet(path)
        written.append(spark.read.parquet(path).select(F.lit(sheet).alias("sheet"), "item", "period", "measure", "value"))
    return reduce(DataFrame.unionByName, written)


def contact_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's contacts by outcome, with shares."""
    return contact_mix(demand.agg_yearly(spark, data_dir))


def kpi_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's table by request type and year."""
    return kpi_by_type(resolution.agg_type_year(spark, data_dir))


def kpi_by_agency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's table by agency and year."""
    return kpi_by_agency(resolution.agg_agency_year(spark, data_dir))


def civic_deflection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Civic questions that a published answer could handle."""
    return civic_deflection(channel.agg_deflection_candidates(spark, data_dir))


def findings_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of the findings that no metric table holds."""
    return findings_numbers(demand.agg_hour_dow(spark, data_dir), resolution.agg_type_summary(spark, data_dir),
                            demand.agg_seasonality(spark, data_dir), channel.agg_channel_speed(spark, data_dir))
