"""Demand tables: request volumes by year, category, month, season and hour.

Each table is one aggregation over the cleaned requests (partial aggregation
map-side, one shuffle on a handful of group keys); shares of a year are a
window over the already-aggregated rows, never over request rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.operators.ranking import count_where
from caseworks.plans.context import CaseData

# Request types of the solid-waste service start with this prefix (any case).
SOLID_WASTE_PREFIX = "swm"
# A contact counts as handled on contact when closed within this many hours.
HANDLED_ON_CONTACT_HOURS = 0.25


def _is_solid_waste(requests_type: str = "request_type"):
    return F.lower(F.col(requests_type)).startswith(SOLID_WASTE_PREFIX)


def yearly_volumes(requests: DataFrame) -> DataFrame:
    """One row per created year with contact, field, outcome and open counts."""
    field = F.col("is_field_request")
    sg = F.col("status_group")
    return requests.groupBy(F.col("created_year").alias("year")).agg(
        F.count(F.lit(1)).alias("contacts"),
        count_where(field).alias("field_requests"),
        count_where(field & ~_is_solid_waste()).alias("field_requests_like_for_like"),
        count_where(_is_solid_waste()).alias("swm_contacts"),
        count_where((sg == "answered") & ~F.col("has_location")).alias("answered_information"),
        count_where(sg == "transferred").alias("transferred_out"),
        count_where(sg == "out_of_jurisdiction").alias("out_of_jurisdiction"),
        count_where(sg == "invalid").alias("invalid"),
        count_where(F.col("hours_to_close") <= HANDLED_ON_CONTACT_HOURS).alias("handled_on_contact"),
        count_where(~F.col("is_closed")).alias("open_in_file"),
    )


def share_of_group(count_col: str, group_cols: list[str]):
    """count / sum(count) over the group, null when the group total is 0."""
    total = F.sum(count_col).over(Window.partitionBy(*group_cols))
    return F.try_divide(F.col(count_col).cast("double"), total.cast("double"))


def category_year(requests: DataFrame) -> DataFrame:
    """Contacts and field requests per (year, category) with the category's share of field."""
    agg = requests.groupBy(F.col("created_year").alias("year"), "request_category").agg(
        F.count(F.lit(1)).alias("contacts"),
        count_where(F.col("is_field_request")).alias("field_requests"))
    return agg.withColumn("share_of_field", share_of_group("field_requests", ["year"]))


def monthly_category(requests: DataFrame) -> DataFrame:
    """Contacts and field requests per (created_month, category)."""
    return requests.groupBy(F.col("created_month").alias("month"), "request_category").agg(
        F.count(F.lit(1)).alias("contacts"),
        count_where(F.col("is_field_request")).alias("field_requests"))


def seasonality(field: DataFrame) -> DataFrame:
    """Average field requests per calendar month and a seasonal index averaging to one.

    Averages run over the years that have requests in that month; absent
    years are not zeros.
    """
    monthly = field.groupBy("request_category", F.col("created_year"),
                            F.month("created_at").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("n"))
    avg = monthly.groupBy("request_category", "month_of_year").agg(
        F.avg(F.col("n").cast("double")).alias("avg_requests"))
    mean_of_cat = F.avg("avg_requests").over(Window.partitionBy("request_category"))
    return avg.withColumn("seasonal_index", F.col("avg_requests") / mean_of_cat).select(
        "request_category", F.col("month_of_year").cast("int"), "avg_requests", "seasonal_index")


def hour_dow(field: DataFrame) -> DataFrame:
    """Field requests per (weekday, hour) of creation; Monday is 0."""
    return field.groupBy(F.col("created_dow").alias("dow"), F.col("created_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("field_requests"))


def open_backlog(field: DataFrame) -> DataFrame:
    """Open field requests per (year, category) with the category's share of the year's backlog."""
    agg = field.filter(~F.col("is_closed")).groupBy(
        F.col("created_year").alias("year"), "request_category").agg(
        F.count(F.lit(1)).alias("open_in_file"))
    return agg.withColumn("share_of_year_backlog", share_of_group("open_in_file", ["year"]))


def agg_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly contact volumes, field requests, outcomes, quick handling and open cases."""
    return yearly_volumes(CaseData(spark, data_dir).requests)


def agg_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts and field requests per category and year with the share of the year's field."""
    return category_year(CaseData(spark, data_dir).requests)


def agg_monthly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly contacts and field requests per category."""
    return monthly_category(CaseData(spark, data_dir).requests)


def agg_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average field requests per calendar month per category, with a seasonal index."""
    return seasonality(CaseData(spark, data_dir).field)


def agg_hour_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field requests by weekday and hour of creation."""
    return hour_dow(CaseData(spark, data_dir).field)


def agg_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open field requests per year and category with the share of the year's backlog."""
    return open_backlog(CaseData(spark, data_dir).field)


# SQL statements (DuckDB) of the same tables over the cleaned requests, as the
# view ``requests``; tests compare them with the DataFrame code above.
YEARLY_VOLUMES_SQL = """
SELECT created_year AS year,
    count(*) AS contacts,
    count(*) FILTER (WHERE is_field_request) AS field_requests,
    count(*) FILTER (WHERE is_field_request AND NOT request_type ILIKE 'SWM%') AS field_requests_like_for_like,
    count(*) FILTER (WHERE request_type ILIKE 'SWM%') AS swm_contacts,
    count(*) FILTER (WHERE status_group = 'answered' AND NOT has_location) AS answered_information,
    count(*) FILTER (WHERE status_group = 'transferred') AS transferred_out,
    count(*) FILTER (WHERE status_group = 'out_of_jurisdiction') AS out_of_jurisdiction,
    count(*) FILTER (WHERE status_group = 'invalid') AS invalid,
    count(*) FILTER (WHERE hours_to_close <= 0.25) AS handled_on_contact,
    count(*) FILTER (WHERE NOT is_closed) AS open_in_file
FROM requests
GROUP BY created_year
"""

CATEGORY_YEAR_SQL = """
SELECT created_year AS year, request_category, count(*) AS contacts,
    count(*) FILTER (WHERE is_field_request) AS field_requests,
    (count(*) FILTER (WHERE is_field_request))
        / nullif(sum(count(*) FILTER (WHERE is_field_request)) OVER (PARTITION BY created_year), 0)
        AS share_of_field
FROM requests
GROUP BY created_year, request_category
"""

MONTHLY_CATEGORY_SQL = """
SELECT created_month AS month, request_category, count(*) AS contacts,
    count(*) FILTER (WHERE is_field_request) AS field_requests
FROM requests
GROUP BY created_month, request_category
"""

SEASONALITY_SQL = """
SELECT request_category, CAST(month_of_year AS INTEGER) AS month_of_year, avg_requests,
    avg_requests / avg(avg_requests) OVER (PARTITION BY request_category) AS seasonal_index
FROM (
    SELECT request_category, month_of_year, avg(n) AS avg_requests
    FROM (
        SELECT request_category, created_year, month(created_at) AS month_of_year, count(*) AS n
        FROM requests WHERE is_field_request
        GROUP BY request_category, created_year, month(created_at)
    ) GROUP BY request_category, month_of_year
)
"""

HOUR_DOW_SQL = """
SELECT created_dow AS dow, created_hour AS hour, count(*) AS field_requests
FROM requests WHERE is_field_request
GROUP BY created_dow, created_hour
"""

OPEN_BACKLOG_SQL = """
SELECT created_year AS year, request_category, count(*) AS open_in_file,
    count(*) / sum(count(*)) OVER (PARTITION BY created_year) AS share_of_year_backlog
FROM requests WHERE is_field_request AND NOT is_closed
GROUP BY created_year, request_category
"""
