"""Field requests by several dimensions at once: a drill-down cube with all subtotals, and heatmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.operators.ranking import FINE_RANGES_PER_DOUBLING, exact_quantiles, value_range
from caseworks.plans import kpi, profile, resolution
from caseworks.plans.context import CaseData

ALL, NONE = "(all)", "(none)"
DIMENSIONS = ["year", "request_category", "channel", "council_district"]

# The kinds of work whose seasons are compared, in the order of the figure.
SEASONAL_CATEGORIES = [
    "Neighborhood Inspection", "Streets & Traffic", "Encampments", "Parks & Trees", "Public Health & Noise",
    "Parking & Vehicles", "Animals", "Public Safety (non-emergency)", "Licensing & Permits",
]
COMPARED_YEARS = [2019, 2022, 2025]
MIN_COMPARED_REQUESTS = 1_000


def with_totals(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each row once for every combination of its own values and ``ALL``."""
    for dimension in dimensions:
        df = df.withColumn(dimension, F.explode(F.array(F.col(dimension), F.lit(ALL))))
    return df


def drilldown(field: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Field requests, share open and median wait of every combination of ``dimensions``, subtotals included.

    Requests are first counted by dimensions and range of waits. These counts
    give all volumes and the range that each median lies in. Only the waits in
    those ranges are then counted one by one.
    """
    wait = value_range(F.col("hours_to_close"), FINE_RANGES_PER_DOUBLING)
    ranges = with_totals(field.groupBy(*dimensions, wait.alias("_range")).agg(
        F.count("*").alias("_times"), F.count_if(~F.col("is_closed")).alias("open")), dimensions)
    volumes = ranges.groupBy(*dimensions).agg(F.sum("_times").alias("field_requests"), (F.sum("open") / F.sum("_times")).alias("share_open"))
    medians = exact_quantiles(with_totals(field.select(*dimensions, "hours_to_close"), dimensions), dimensions, "hours_to_close",
                              {"p50_hours": 0.5}, range_counts=ranges)
    return volumes.join(medians, list(dimensions), "left")


def drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube of field requests by year, category, channel and council district."""
    text = {"year": F.col("created_year"), "council_district": F.coalesce(F.col("council_district").cast("string"), F.lit(NONE))}
    field = CaseData(spark, data_dir).field.select(
        *[text.get(d, F.col(d)).cast("string").alias(d) for d in DIMENSIONS], "hours_to_close", "is_closed")
    return drilldown(field)


def heatmap_cells(field: DataFrame) -> DataFrame:
    """Counts of field requests by category and month, weekday and hour, and year and channel, from one pass."""
    rows = field.select("request_category", F.col("created_month").alias("month"), F.col("created_dow").alias("dow"),
                        F.col("created_hour").alias("hour"), F.col("created_year").alias("year"), "channel")
    sets = {"category_month": ["request_category", "month"], "dow_hour": ["dow", "hour"], "year_channel": ["year", "channel"]}
    columns = [F.col(c) for pair in sets.values() for c in pair]
    counted = rows.groupingSets([[F.col(c) for c in pair] for pair in sets.values()], *columns).agg(
        F.grouping_id(*columns).alias("_set"), F.count("*").alias("field_requests"))
    # Each bit of a grouping id tells that its column is not part of the set.
    bits = {name: sum(1 << (5 - i) for i in range(6) if i // 2 != k) for k, name in enumerate(sets)}
    name = F.coalesce(*[F.when(F.col("_set") == bit, name) for name, bit in bits.items()])
    return counted.select(name.alias("heatmap"), *columns, "field_requests")


def heatmap(cells: DataFrame, row: str, column: str, values: Sequence, value: str | Column = "field_requests") -> DataFrame:
    """One row for each ``row`` and one column for each of ``values``; null where there is nothing."""
    value = F.col(value) if isinstance(value, str) else value
    return cells.groupBy(row).pivot(column, list(values)).agg(F.first(value))


def _cells(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    data = CaseData(spark, data_dir)
    return data.shared_table("heatmap_cells", lambda: heatmap_cells(data.field)).where(F.col("heatmap") == name)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field requests by weekday (rows, Monday is 0) and hour of the day (columns)."""
    return heatmap(_cells(spark, data_dir, "dow_hour"), "dow", "hour", range(24))


def year_channel_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share (columns) of a year's field requests (rows)."""
    cells = _cells(spark, data_dir, "year_channel")
    channels = [r.channel for r in cells.select("channel").distinct().orderBy("channel").collect()]
    shares = heatmap(cells, "year", "channel", channels).fillna(0)
    total = sum((F.col(f"`{c}`") for c in channels), F.lit(0))
    return shares.select("year", *[(F.col(f"`{c}`") / total).alias(c) for c in channels])


def compared_years(spark: SparkSession, data_dir: str, least: int = MIN_COMPARED_REQUESTS) -> DataFrame:
    """Field requests by category (rows) in three years (columns), where they are more than ``least``."""
    cells = (_cells(spark, data_dir, "category_month").groupBy("request_category", F.year("month").alias("year"))
             .agg(F.sum("field_requests").alias("field_requests")).where(F.col("field_requests") > least))
    return heatmap(cells.where(F.col("year").isin(COMPARED_YEARS)), "request_category", "year", COMPARED_YEARS)


def seasonal_heatmap(spark: SparkSession, data_dir: str, categories: Sequence[str] = SEASONAL_CATEGORIES) -> DataFrame:
    """The seasonal index of chosen categories by calendar month, with their ``position`` in the given order.

    A month's index is its average number of field requests over the years
    that have any, divided by the average of the category's months.
    """
    months = (_cells(spark, data_dir, "category_month").groupBy("request_category", F.month("month").alias("month_of_year"))
              .agg(F.avg("field_requests").alias("average")))
    position = F.array_position(F.lit(list(categories)), F.col("request_category"))
    wide = heatmap(months.where(position > 0), "request_category", "month_of_year", range(1, 13), "average")
    present = F.array_compact(F.array(*[F.col(f"`{m}`") for m in range(1, 13)]))
    typical = F.aggregate(present, F.lit(0.0), lambda a, b: a + b) / F.size(present)
    return wide.select(position.cast("int").alias("position"), "request_category",
                       *[(F.col(f"`{m}`") / typical).alias(str(m)) for m in range(1, 13)])


def benchmark_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent within benchmark by type (rows, ``position`` by volume) and year (columns); 'gap' where records are unreliable."""
    data = CaseData(spark, data_dir)
    types = data.shared_table("type_year", lambda: resolution.agg_type_year(spark, data_dir))
    years = [r.year for r in types.select("year").distinct().orderBy("year").collect()]
    volume = types.groupBy("request_type").agg(F.first("requests_total").alias("requests_total"))
    position = F.row_number().over(Window.orderBy(F.desc("requests_total"), "request_type"))
    return volume.select(position.alias("position"), "request_type").join(
        heatmap(kpi.benchmark_label(types), "request_type", "year", years, "label"), "request_type")


def monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly field requests by category (columns), with their total and, from the twelfth month, the total of twelve."""
    months = profile.monthly_pivot_job(spark, data_dir)
    total = sum((F.col(f"`{c}`") for c in months.columns[1:]), F.lit(0))
    order = Window.orderBy("month")
    rolling = F.sum("total").over(order.rowsBetween(1 - profile.ROLLING_MONTHS, 0))
    return months.withColumn("total", total).withColumn(
        "rolling_12m", F.when(F.row_number().over(order) >= profile.ROLLING_MONTHS, rolling))
