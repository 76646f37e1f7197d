"""Profiling tables: label counts, cross-tabs, fill rates, trends and reach estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.functions.text import clean_text
from caseworks.operators.ranking import count_where
from caseworks.plans.context import CaseData

TOP_TYPES_PER_CATEGORY = 4
VALUE_COUNT_COLUMNS = ["request_category", "status_group", "channel", "agency", "case_source"]
# Values that count as empty when profiling raw fill rates.
EMPTY_PLACEHOLDERS = ["0", "00000", "0.0"]
ROLLING_MONTHS = 12


def status_cross_counts(requests: DataFrame) -> DataFrame:
    """Rows, located rows and field requests per status group."""
    return requests.groupBy("status_group").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("has_location")).alias("with_location"),
        count_where(F.col("is_field_request")).alias("field_requests"))


def top_types_per_category(requests: DataFrame, k: int = TOP_TYPES_PER_CATEGORY) -> DataFrame:
    """Each category's size and its k most frequent request types, most first.

    Ranking runs over (category, type) counts, not request rows, and only
    the k winners per category are gathered into the list.
    """
    counts = requests.groupBy("request_category", "request_type").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("request_category").orderBy(
        F.col("n").desc(), F.col("request_type").asc()))
    ranked = counts.withColumn("rk", rank)
    top = ranked.filter(F.col("rk") <= k).groupBy("request_category").agg(
        F.sort_array(F.collect_list(F.struct("rk", "request_type"))).alias("t"))
    sizes = counts.groupBy("request_category").agg(F.sum("n").alias("requests"))
    return sizes.join(top, "request_category", "left").select(
        "request_category", "requests",
        F.transform(F.col("t"), lambda s: s["request_type"]).alias("top_types"))


def agency_first_seen(raw: DataFrame) -> DataFrame:
    """First and last file year, record count and first position of each raw agency label."""
    agency = clean_text(F.col("agency"))
    rows = raw.select(agency.alias("agency"), "file_year", "row_pos").filter(
        F.col("agency").isNotNull())
    first = F.min(F.struct("file_year", "row_pos"))
    return rows.groupBy("agency").agg(
        F.min("file_year").alias("first_file_year"), F.max("file_year").alias("last_file_year"),
        F.count(F.lit(1)).alias("records"), first.alias("first")).select(
        "agency", "first_file_year", "last_file_year", "records",
        F.col("first.row_pos").alias("first_row_pos"))


def value_counts(requests: DataFrame, columns: list[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Counts and shares of each cleaned value of the label columns (null is a value)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")
    counts = requests.select(pairs).select("p.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("rows") / total)


def rolling_12_month(requests: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Trailing twelve-month field request totals per category, every month of the range.

    The month range comes from all requests (two scalar subqueries); each
    category with field requests gets the full range by exploding a
    sequence, so no join against a month table is needed.
    """
    first_month = requests.select(F.min("created_month")).scalar()
    last_month = requests.select(F.max("created_month")).scalar()
    field = requests.filter(F.col("is_field_request"))
    counts = field.groupBy("request_category", F.col("created_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    spine = field.select("request_category").distinct().select(
        "request_category",
        F.explode(F.sequence(first_month.cast("date"), last_month.cast("date"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_day")).select(
        "request_category", F.col("month_day").cast("timestamp_ntz").alias("month"))
    filled = spine.join(counts, ["request_category", "month"], "left").withColumn(
        "field_requests", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    w = Window.partitionBy("request_category").orderBy("month")
    rolled = F.sum("field_requests").over(w.rowsBetween(-(months - 1), 0))
    return filled.select(
        "request_category", "month", "field_requests",
        F.when(F.row_number().over(w) >= months, rolled).cast("long").alias("rolling_12m"))


def category_agency_crosstab(requests: DataFrame) -> DataFrame:
    """Requests per (agency, year) for every agency and every year, zero when none.

    A pivot on year fills the zeros (the distinct years are few), then the
    wide table is unpivoted back to one row per pair; no cross join.
    """
    wide = requests.groupBy("agency").pivot("created_year").agg(F.count(F.lit(1))).fillna(0)
    years = [c for c in wide.columns if c != "agency"]
    long = wide.unpivot("agency", years, "year", "requests")
    return long.select("agency", F.col("year").cast("smallint"),
                       F.col("requests").cast("long"))


def fill_rate_by_year(raw: DataFrame) -> DataFrame:
    """Share of each year's raw records that fill each source column (zeros count as empty)."""
    src = [c for c in raw.columns if c not in ("file_year", "row_pos")]

    def filled(c: str):
        v = clean_text(F.col(c).cast("string"))
        return (v.isNotNull() & ~v.isin(EMPTY_PLACEHOLDERS)).cast("double")

    agg = raw.groupBy("file_year").agg(*[F.avg(filled(c)).alias(c) for c in src])
    return agg.unpivot("file_year", src, "column_name", "fill_rate")


def monthly_pivot(requests: DataFrame) -> DataFrame:
    """Monthly field requests, one column per category ordered by total, zero when none."""
    field = requests.filter(F.col("is_field_request"))
    order = [r.request_category for r in field.groupBy("request_category").agg(
        F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("request_category"))
        .collect()]
    months = requests.select(F.col("created_month").alias("month")).distinct()
    wide = field.groupBy(F.col("created_month").alias("month")).pivot(
        "request_category", order).agg(F.count(F.lit(1)))
    out = months.join(wide, "month", "left").fillna(0, subset=order)
    return out.select("month", *[F.col(f"`{c}`").cast("long").alias(c) for c in order])


def status_cross_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, located rows and field requests per status group."""
    return status_cross_counts(CaseData(spark, data_dir).requests)


def top_types_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's four most frequent request types with the category's size."""
    return top_types_per_category(CaseData(spark, data_dir).requests)


def agency_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each raw agency label first and last appears."""
    return agency_first_seen(CaseData(spark, data_dir).raw)


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each cleaned value of the label columns."""
    return value_counts(CaseData(spark, data_dir).requests)


def rolling_12_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month field request totals per category."""
    return rolling_12_month(CaseData(spark, data_dir).requests)


def category_agency_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned request counts by agency and year, zero where an agency had none."""
    return category_agency_crosstab(CaseData(spark, data_dir).requests)


def fill_rate_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each raw source column is filled per file year."""
    return fill_rate_by_year(CaseData(spark, data_dir).raw)


def monthly_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide monthly field requests with one column per category."""
    return monthly_pivot(CaseData(spark, data_dir).requests)


# SQL statements (DuckDB) of the same tables over the cleaned requests.
STATUS_CROSS_COUNTS_SQL = """
SELECT status_group, count(*) AS rows, count(*) FILTER (WHERE has_location) AS with_location,
    count(*) FILTER (WHERE is_field_request) AS field_requests
FROM requests GROUP BY status_group
"""
