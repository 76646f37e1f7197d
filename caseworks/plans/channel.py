"""Channel tables: intake mix, app versus phone, self-service candidates and first-call flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.functions import labels
from caseworks.operators.ranking import count_where, exact_quantiles, most_frequent, share
from caseworks.plans.context import CaseData
from caseworks.plans.demand import HANDLED_ON_CONTACT_HOURS, share_of_group
from caseworks.plans.resolution import of_top_types, shared_top_types

MIN_CLOSED_PER_CHANNEL = 500
DEFLECTION_TOP_K = 20
LATEST_YEAR = 2025


def channel_year(requests: DataFrame) -> DataFrame:
    """Contacts and field requests per (year, channel) with shares of the year."""
    agg = requests.groupBy(F.col("created_year").alias("year"), "channel").agg(
        F.count(F.lit(1)).alias("contacts"),
        count_where(F.col("is_field_request")).alias("field_requests"))
    return agg.select("year", "channel", "contacts", "field_requests",
                      share_of_group("contacts", ["year"]).alias("share_of_contacts"),
                      share_of_group("field_requests", ["year"]).alias("share_of_field"))


def type_channel_year(field: DataFrame, top: DataFrame) -> DataFrame:
    """App and phone shares of field requests per top type and year."""
    return of_top_types(field, top).groupBy("request_type", F.col("created_year").alias("year")).agg(
        F.count(F.lit(1)).alias("requests"),
        share(F.col("channel") == labels.CHANNEL_APP).alias("app_share"),
        share(F.col("channel") == labels.CHANNEL_PHONE).alias("phone_share"))


def channel_speed(field_closed: DataFrame, top: DataFrame,
                  min_closed: int = MIN_CLOSED_PER_CHANNEL) -> DataFrame:
    """Median close time of app versus phone per top type where both have >= min_closed rows."""
    rows = of_top_types(field_closed, top).filter(
        F.col("channel").isin(labels.CHANNEL_PHONE, labels.CHANNEL_APP))
    med = exact_quantiles(rows, ["request_type", "channel"], "hours_to_close", {"p50": 0.5},
                          count_name="n")
    is_phone = F.col("channel") == labels.CHANNEL_PHONE
    wide = med.groupBy("request_type").agg(
        F.max(F.when(is_phone, F.col("n"))).alias("phone_closed"),
        F.max(F.when(~is_phone, F.col("n"))).alias("app_closed"),
        F.max(F.when(is_phone, F.col("p50"))).alias("phone_p50_hours"),
        F.max(F.when(~is_phone, F.col("p50"))).alias("app_p50_hours"))
    return wide.filter((F.col("phone_closed") >= min_closed) & (F.col("app_closed") >= min_closed)).select(
        "request_type", "phone_closed", "app_closed", "phone_p50_hours", "app_p50_hours",
        (F.col("app_p50_hours") - F.col("phone_p50_hours")).alias("app_minus_phone_hours"))


def deflection_candidates(requests: DataFrame, k: int = DEFLECTION_TOP_K,
                          latest_year: int = LATEST_YEAR) -> DataFrame:
    """Phone topics most often answered on the spot without a place.

    The share's denominator is every phone contact; it is a scalar subquery
    evaluated once, not a join.
    """
    phone = requests.filter(F.col("channel") == labels.CHANNEL_PHONE)
    answered = phone.filter(~F.col("has_location") & (F.col("status_group") == "answered")
                            & (F.col("hours_to_close") <= HANDLED_ON_CONTACT_HOURS))
    per_type = answered.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("answered_calls_7y"),
        count_where(F.col("created_year") == latest_year).alias("answered_calls_2025"))
    top = per_type.orderBy(F.col("answered_calls_7y").desc(), F.col("request_type").asc()).limit(k)
    category = most_frequent(answered.join(F.broadcast(top.select("request_type")), "request_type",
                                           "left_semi"), ["request_type"], "request_category")
    all_phone = phone.select(F.count(F.lit(1)).cast("double")).scalar()
    return top.join(category, "request_type", "left").select(
        "request_type", "request_category", "answered_calls_7y", "answered_calls_2025",
        F.try_divide(F.col("answered_calls_7y").cast("double"), all_phone)
        .alias("share_of_all_phone_contacts"))


def fcr_flag(requests: DataFrame) -> DataFrame:
    """Per year: share of true first-call flags versus share actually closed within 15 minutes."""
    return requests.groupBy(F.col("created_year").alias("year")).agg(
        share(F.col("first_call_resolution")).alias("fcr_flag_share"),
        share(F.col("hours_to_close") <= HANDLED_ON_CONTACT_HOURS).alias("closed_within_15m_share"))


def channel_regroup(field: DataFrame) -> DataFrame:
    """Field requests per year in Phone, App and Other channels, with shares of the year."""
    group = (F.when(F.col("channel") == labels.CHANNEL_PHONE, F.lit("Phone"))
             .when(F.col("channel") == labels.CHANNEL_APP, F.lit("App"))
             .otherwise(F.lit("Other channels")))
    agg = field.groupBy(F.col("created_year").alias("year"), group.alias("channel_group")).agg(
        F.count(F.lit(1)).alias("field_requests"))
    return agg.withColumn("share_of_field", share_of_group("field_requests", ["year"]))


def agg_channel_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts and field requests per channel and year with shares of the year."""
    return channel_year(CaseData(spark, data_dir).requests)


def agg_type_channel_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """App and phone shares of field requests per top type and year."""
    data = CaseData(spark, data_dir)
    return type_channel_year(data.field, shared_top_types(data))


def agg_channel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median close time of app versus phone field requests per top type."""
    data = CaseData(spark, data_dir)
    return channel_speed(data.field_closed, shared_top_types(data))


def agg_deflection_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phone topics most often answered on the spot without a place."""
    return deflection_candidates(CaseData(spark, data_dir).requests)


def agg_fcr_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the first-call-resolution flag against closing within fifteen minutes."""
    return fcr_flag(CaseData(spark, data_dir).requests)


def channel_regroup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field requests per year in three channel groups: Phone, App and Other channels."""
    return channel_regroup(CaseData(spark, data_dir).field)


# SQL statements (DuckDB) of the same tables over the cleaned requests.
CHANNEL_YEAR_SQL = """
SELECT created_year AS year, channel, count(*) AS contacts,
    count(*) FILTER (WHERE is_field_request) AS field_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY created_year) AS share_of_contacts,
    (count(*) FILTER (WHERE is_field_request))
        / nullif(sum(count(*) FILTER (WHERE is_field_request)) OVER (PARTITION BY created_year), 0)
        AS share_of_field
FROM requests
GROUP BY created_year, channel
"""

FCR_FLAG_SQL = """
SELECT created_year AS year,
    avg(CAST(first_call_resolution AS INTEGER)) AS fcr_flag_share,
    avg(CAST(hours_to_close <= 0.25 AS INTEGER)) AS closed_within_15m_share
FROM requests
GROUP BY created_year
"""

CHANNEL_REGROUP_SQL = """
SELECT created_year AS year,
    CASE channel WHEN 'Phone' THEN 'Phone' WHEN 'App (PocketGov)' THEN 'App'
        ELSE 'Other channels' END AS channel_group,
    count(*) AS field_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY created_year) AS share_of_field
FROM requests WHERE is_field_request
GROUP BY 1, 2
"""

DEFLECTION_CANDIDATES_SQL = """
SELECT * FROM (
    WITH answered AS (
        SELECT * FROM requests
        WHERE channel = 'Phone' AND NOT has_location AND status_group = 'answered'
            AND hours_to_close <= 0.25
    ),
    per_type AS (
        SELECT request_type, count(*) AS answered_calls_7y,
            count(*) FILTER (WHERE created_year = 2025) AS answered_calls_2025
        FROM answered GROUP BY request_type
        ORDER BY answered_calls_7y DESC, request_type LIMIT 20
    ),
    cats AS (
        SELECT request_type, request_category,
            row_number() OVER (PARTITION BY request_type ORDER BY count(*) DESC, request_category) AS rn
        FROM answered GROUP BY request_type, request_category
    )
    SELECT p.request_type, c.request_category, p.answered_calls_7y, p.answered_calls_2025,
        p.answered_calls_7y / (SELECT count(*) FROM requests WHERE channel = 'Phone')
            AS share_of_all_phone_contacts
    FROM per_type p JOIN cats c ON c.request_type = p.request_type AND c.rn = 1
)
"""
