"""Following requests over time: repeats at an address, monthly record gaps, backlog and survival.

Request rows are folded into counts per day, month or duration first; windows
run over those counts only, so a very frequent type or address costs no more
than its number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.functions.timestamps import hours_between, month_start
from caseworks.operators import cleaning
from caseworks.plans.context import CaseData
from caseworks.plans.resolution import (GAP_OPEN_SHARE, GAP_TOP_DAY_SHARE, SLOW_HOURS, of_top_types,
                                        shared_top_types)
from caseworks.tables import spread_scan

REPEAT_DAYS = 30
# Survival shares this close to a quantile's level count as having reached it.
SHARE_TOLERANCE = 1e-9


def repeat_locations(field: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Addresses where field requests of one type came again within ``days`` of the last one.

    Requests are counted per stretch of ``days`` calendar days. Within a
    stretch each request follows the one before it closely enough, so only
    the first and last time of a stretch are needed to chain stretches.
    """
    place = ["address", "request_type"]
    requests = (field.where("incident_address_1 is not null")
                .groupBy(F.lower("incident_address_1").alias("address"), "request_type", "created_at")
                .agg(F.bool_or(~F.col("is_closed")).alias("open")))
    stretch = F.floor(F.unix_date(F.to_date("created_at")) / days)
    stretches = requests.groupBy(*place, stretch.alias("stretch")).agg(
        F.count("*").alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last"),
        F.bool_or("open").alias("open"))
    in_order = Window.partitionBy(*place).orderBy("stretch")
    pause = hours_between(F.lag("last").over(in_order), F.col("first"))
    runs = (stretches.withColumn("starts", F.coalesce(pause > days * 24, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("starts").over(in_order))
            .groupBy(*place, "run").agg(F.sum("n").alias("n"), F.min("first").alias("first"),
                                        F.max("last").alias("last"), F.bool_or("open").alias("open")))
    return runs.groupBy(*place).agg(
        F.sum("n").alias("requests"), (F.sum("n") - F.count("*")).alias("repeats"),
        F.max("n").alias("longest_run"), F.min("first").alias("first_created_at"),
        F.max("last").alias("last_created_at"), F.bool_or("open").alias("any_open")).where("repeats > 0")


def type_month_integrity(field: DataFrame, top: DataFrame) -> DataFrame:
    """Per top type and month: open share, days that hold many of its closures, and a gap flag."""
    group = ["request_type", "month"]
    day = F.when(F.col("is_closed") & F.col("hours_to_close").isNotNull(), F.to_date("closed_at"))
    by_day = of_top_types(field, top).groupBy(
        "request_type", F.col("created_month").alias("month"), day.alias("day")).agg(
        F.count("*").alias("n"), F.count_if(~F.col("is_closed")).alias("unclosed"))
    dated = F.when(F.col("day").isNotNull(), F.col("n"))
    shares = by_day.withColumn("day_share", dated / F.sum(dated).over(Window.partitionBy(*group)))
    batch_day = F.when(F.col("day_share") > GAP_TOP_DAY_SHARE, F.col("day"))
    return shares.groupBy(*group).agg(
        F.sum("n").alias("field_requests"), (F.sum("unclosed") / F.sum("n")).alias("open_in_file_share"),
        F.array_sort(F.collect_list(batch_day)).alias("batch_close_days"),
        F.max("day_share").alias("top_close_day_share")).withColumn(
        "record_gap", (F.col("open_in_file_share") > GAP_OPEN_SHARE) | (F.size("batch_close_days") > 0))


def backlog_month_end(requests: DataFrame, old_hours: int = int(SLOW_HOURS)) -> DataFrame:
    """Field requests opened, closed and still open at each month's end, per category.

    A request enters the old backlog in the month in which it turns
    ``old_hours`` old and leaves it in the month in which it is closed, so
    running sums of monthly changes give both backlogs.
    """
    opened = F.col("created_month")
    turns_old = month_start(F.timestamp_add("HOUR", F.lit(old_hours), F.col("created_at")))
    moves = (requests.where("is_field_request and not flag_closed_before_created")
             .groupBy("request_category", opened.alias("opened"), turns_old.alias("old"),
                      month_start(F.col("closed_at")).alias("closed")).agg(F.count("*").alias("n")))
    n, none = F.col("n"), F.lit(0).cast("long")
    gets_old = F.when(F.col("closed").isNull() | (F.col("closed") > F.col("old")), n).otherwise(none)

    def change(month: str, opened: Column = none, closed: Column = none, old: Column = none) -> Column:
        return F.struct(F.col(month).alias("month"), opened.alias("opened"), closed.alias("closed"), old.alias("old"))

    changes = (moves.select("request_category", F.explode(F.array(
        change("opened", opened=n), change("old", old=gets_old), change("closed", closed=n, old=-gets_old))).alias("c"))
        .groupBy("request_category", "c.month").agg(
            F.sum("c.opened").alias("opened"), F.sum("c.closed").alias("closed"), F.sum("c.old").alias("old")))
    first, last = (requests.select(f("created_month").cast("date")).scalar() for f in (F.min, F.max))
    months = moves.select("request_category").distinct().select(
        "request_category", F.explode(
            F.sequence(first, last, F.expr("interval 1 month")).cast("array<timestamp_ntz>")).alias("month"))
    so_far = Window.partitionBy("request_category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(changes, ["request_category", "month"], "left").fillna(0, ["opened", "closed", "old"])
            .select("month", "request_category", "opened", "closed",
                    F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"),
                    F.sum("old").over(so_far).alias("open_over_30d")))


def type_year_survival(requests: DataFrame, top: DataFrame) -> DataFrame:
    """Kaplan-Meier time to close per top type and year, open requests counted as still waiting.

    Observation ends with the latest creation time of all requests; what was
    closed later counts as open.
    """
    group = ["request_type", "year"]
    end = requests.select(F.max("created_at")).scalar()
    rows = of_top_types(requests.where("is_field_request and not flag_closed_before_created"), top)
    rows = rows.withColumn("end", end).withColumn("done", F.coalesce(F.col("closed_at") <= F.col("end"), F.lit(False)))
    hours = F.when(F.col("done"), F.col("hours_to_close")).otherwise(hours_between(F.col("created_at"), F.col("end")))
    counts = rows.groupBy("request_type", F.col("created_year").alias("year"), hours.alias("hours")).agg(
        F.count("*").alias("n"), F.count_if("done").alias("done"))
    longest_first = Window.partitionBy(*group).orderBy(F.desc("hours")).rowsBetween(Window.unboundedPreceding, 0)
    shortest_first = Window.partitionBy(*group).orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    curve = (counts.withColumn("waiting", F.sum("n").over(longest_first))
             .withColumn("share_open", F.product(1 - F.col("done") / F.col("waiting")).over(shortest_first)))

    def days_until(level: float) -> Column:
        reached = (F.col("done") > 0) & (F.col("share_open") <= level + SHARE_TOLERANCE)
        return F.min(F.when(reached, F.col("hours"))) / 24

    return curve.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.sum(F.col("n") - F.col("done")).alias("still_open"),
        days_until(0.5).alias("p50_days"), days_until(0.1).alias("p90_days"),
        F.coalesce(F.min(F.when(F.col("hours") <= SLOW_HOURS, F.col("share_open"))), F.lit(1.0))
        .alias("share_open_after_30d"))


def agg_repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with repeated field requests of one type within 30 days."""
    data = CaseData(spark, data_dir)
    cleaned = data.shared_table("recurring_requests", lambda: cleaning.clean_cases(
        spread_scan(data.table("recurring_requests"), "file_year", "row_pos"), data.lookups))
    return repeat_locations(cleaned.where("is_field_request"))


def agg_type_month_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly open share and batch-closure days per top type."""
    data = CaseData(spark, data_dir)
    return type_month_integrity(data.field, shared_top_types(data))


def agg_backlog_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open field requests at the end of each month per category, and those over 30 days old."""
    return backlog_month_end(CaseData(spark, data_dir).requests)


def agg_type_year_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to close per top type and year with open requests counted as still waiting."""
    data = CaseData(spark, data_dir)
    return type_year_survival(data.requests, shared_top_types(data))
