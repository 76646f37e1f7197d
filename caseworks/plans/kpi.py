"""Headline metrics for the dashboard front page, their display text and benchmark labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.functions import labels
from caseworks.plans.channel import channel_speed, channel_year, deflection_candidates
from caseworks.plans.demand import yearly_volumes
from caseworks.plans.place import MIN_RANKED_REQUESTS, Places
from caseworks.plans.resolution import BASE_YEAR, agg_type_year, closure_integrity

LATEST_YEAR = 2025
MIDDLE_YEAR = 2022


def _numbers(df: DataFrame, **numbers: Column) -> Column:
    """Named aggregates of ``df`` as one struct, so that each table is computed once."""
    return df.select(F.struct(*[n.cast("double").alias(name) for name, n in numbers.items()])).scalar()


def kpi_summary(places: Places) -> DataFrame:
    """Fifteen headline metrics (metric_no, metric, value, unit, note) in long form."""
    data, top = places.data, places.top
    areas = places.neighborhood_metrics().filter(F.col("ranked_requests") >= MIN_RANKED_REQUESTS)

    def like_for_like(year: int) -> Column:
        return F.sum(F.when(F.col("year") == year, F.col("field_requests_like_for_like")))

    def app_share(year: int) -> Column:
        return F.max(F.when((F.col("year") == year) & (F.col("channel") == labels.CHANNEL_APP), F.col("share_of_field")))

    wait_range = {"lowest": F.min("wait_index"), "highest": F.max("wait_index")}
    tables = {
        "volumes": _numbers(yearly_volumes(data.requests), contacts=F.sum("contacts"), field=F.sum("field_requests"),
                            handled=F.sum("handled_on_contact"), base=like_for_like(BASE_YEAR), latest=like_for_like(LATEST_YEAR)),
        "app": _numbers(channel_year(data.requests), base=app_share(BASE_YEAR), middle=app_share(MIDDLE_YEAR),
                        latest=app_share(LATEST_YEAR)),
        "speed": _numbers(channel_speed(data.field_closed, top), slower=F.count_if(F.col("app_minus_phone_hours") > 0)),
        "records": _numbers(closure_integrity(data.field, top), gaps=F.count_if(F.col("record_gap"))),
        "deflection": _numbers(deflection_candidates(data.requests), share=F.sum("share_of_all_phone_contacts")),
        "areas": _numbers(areas, **wait_range),
        "districts": _numbers(places.council_districts(), **wait_range),
    }
    contacts, field = F.col("volumes.contacts"), F.col("volumes.field")
    metrics = [
        ("total contacts", contacts, "count", "all cleaned requests, every year"),
        ("total field requests", field, "count", "located and answered, resolved or open"),
        ("field share of contacts", F.try_divide(field, contacts), "share", "field requests / contacts"),
        ("share handled within 15 minutes", F.try_divide(F.col("volumes.handled"), contacts), "share",
         "closed within 15 minutes / contacts"),
        ("like-for-like field change 2019 to 2025", F.try_divide("volumes.latest", "volumes.base") - 1, "change",
         "field requests without solid-waste types, 2025 over 2019"),
        ("app share of field requests 2019", F.col("app.base"), "share", "channel App (PocketGov)"),
        ("app share of field requests 2022", F.col("app.middle"), "share", "channel App (PocketGov)"),
        ("app share of field requests 2025", F.col("app.latest"), "share", "channel App (PocketGov)"),
        ("top types slower by app", F.col("speed.slower"),
         "count", "top types whose app median exceeds the phone median"),
        ("type-years with record gap", F.col("records.gaps"), "count",
         "open share over 20% or a quarter of closures on one day"),
        ("top-20 deflection share", F.col("deflection.share"), "share",
         "phone contacts answered on the spot without a place, top 20 types"),
        ("lowest area wait index", F.col("areas.lowest"), "index",
         "areas with at least 500 ranked requests"),
        ("highest area wait index", F.col("areas.highest"), "index",
         "areas with at least 500 ranked requests"),
        ("lowest district wait index", F.col("districts.lowest"), "index",
         "council districts"),
        ("highest district wait index", F.col("districts.highest"), "index",
         "council districts"),
    ]
    rows = [F.struct(F.lit(i + 1).alias("metric_no"), F.lit(m).alias("metric"),
                     v.alias("value"),
                     F.lit(u).alias("unit"), F.lit(n).alias("note"))
            for i, (m, v, u, n) in enumerate(metrics)]
    return data.spark.range(1).select(*[t.alias(name) for name, t in tables.items()]).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def display_value(kpis: DataFrame) -> DataFrame:
    """Dashboard text of each metric value according to its unit."""
    v, unit = F.col("value"), F.col("unit")
    share_txt = F.concat(F.round(v * 100).cast("long").cast("string"), F.lit("%"))
    change_txt = F.concat(F.lit("+"), F.format_string("%.1f", F.round(v * 100, 1)), F.lit("%"))
    other_txt = F.when(v >= 1000, F.concat(F.round(v / 1000).cast("long").cast("string"), F.lit("K"))
                       ).otherwise(v.cast("long").cast("string"))
    text = (F.when(unit == "share", share_txt).when(unit == "change", change_txt).otherwise(other_txt))
    return kpis.select("metric_no", text.alias("display"))


def benchmark_label(type_years: DataFrame) -> DataFrame:
    """'gap' for unreliable type-years, else the within-benchmark percent as text."""
    pct = F.concat(F.round(F.col("share_within_2019_p90") * 100).cast("long").cast("string"), F.lit("%"))
    return type_years.select("request_type", "year",
                             F.when(F.col("record_gap"), F.lit("gap")).otherwise(pct).alias("label"))


def kpi_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen headline metrics in long form with value, unit and note."""
    return kpi_summary(Places(spark, data_dir))


def kpi_display_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each headline metric."""
    return display_value(kpi_summary(Places(spark, data_dir)))


def benchmark_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-benchmark percent or 'gap' for each top type and year."""
    return benchmark_label(agg_type_year(spark, data_dir))
