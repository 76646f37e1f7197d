"""Jobs over the raw records: each cleaning rule on its own, the cleaned table and its log.

The per-rule jobs return one row per raw record (repeats included), keyed by
(file_year, row_pos), so each rule can be audited against the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.operators import cleaning
from caseworks.plans.context import CaseData


def _annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CaseData(spark, data_dir)
    return cleaning.annotate(data.raw, data.lookups)


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source text with white space collapsed and blanks as null, per raw record."""
    a = _annotated(spark, data_dir)
    changed = F.col("case_summary").isNotNull() & (F.col("raw_case_summary") != F.col("case_summary"))
    return a.select("file_year", "row_pos", "case_summary",
                    F.col("case_status_text").alias("case_status"), "case_source",
                    F.col("agency_text").alias("agency"), "incident_address_1",
                    "incident_intersection_1", F.coalesce(changed, F.lit(False)).alias("summary_changed"))


def rename_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency and status after merging synonym spellings, per raw record."""
    return _annotated(spark, data_dir).select(
        "file_year", "row_pos", "agency", "case_status", "agency_renamed", "status_renamed")


def status_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status group of every raw record."""
    return _annotated(spark, data_dir).select("file_year", "row_pos", "status_group")


def parse_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created and closed times parsed as local wall-clock timestamps."""
    return _annotated(spark, data_dir).select("file_year", "row_pos", "created_at", "closed_at")


def duration_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to close in hours and days, and the closed-before-created flag."""
    return _annotated(spark, data_dir).select(
        "file_year", "row_pos", "is_closed", "hours_to_close", "days_to_close",
        "flag_closed_before_created")


def fix_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric coordinates with copies, zeros and out-of-box points nulled, and the reason."""
    return _annotated(spark, data_dir).select(
        "file_year", "row_pos", "latitude", "longitude", F.col("coordinate_reason").alias("reason"))


def normalize_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit ZIP codes and valid district numbers."""
    return _annotated(spark, data_dir).select(
        "file_year", "row_pos", "incident_zip", "customer_zip", "council_district",
        "police_district")


def has_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a record is tied to a place by coordinates, address or intersection."""
    return _annotated(spark, data_dir).select("file_year", "row_pos", "has_location")


def categorize_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request type and its category by ordered rules with agency fallback."""
    return _annotated(spark, data_dir).select("file_year", "row_pos", "request_type",
                                              "request_category")


def channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported contact channel of every raw record."""
    return _annotated(spark, data_dir).select("file_year", "row_pos", "channel")


def date_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of the created time; records whose time does not parse are absent."""
    return _annotated(spark, data_dir).filter(F.col("created_at").isNotNull()).select(
        "file_year", "row_pos", "created_date", "created_year", "created_month", "created_hour",
        "created_dow")


def is_field_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-request and field-closed flags of every raw record."""
    return _annotated(spark, data_dir).select("file_year", "row_pos", "is_field_request",
                                              "is_field_closed")


def drop_exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw records survive exact-repeat removal, with their group's first copy."""
    return cleaning.mark_exact_duplicates(CaseData(spark, data_dir).raw)


def drop_sparse_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rates of the five sparse source columns and which the cleaned table drops."""
    return cleaning.sparse_fill_rates(CaseData(spark, data_dir).records)


def cleaning_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered audit log of how many rows each cleaning decision touched."""
    data = CaseData(spark, data_dir)
    return cleaning.cleaning_log(data.records, data.lookups)
