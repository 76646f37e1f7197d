"""Building the stored tables: cleaned requests, the metric store, BI exports and year refresh.

Every write overwrites its own target (whole table or one partition), so a
rerun after a stop gives the same result and never appends twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from caseworks.operators import cleaning
from caseworks.operators.ordering import write_in_order
from caseworks.plans import channel, demand, kpi, place, profile, quality, resolution
from caseworks.plans.context import CaseData
from caseworks.session import SPLIT_METHODS, scratch_path, settings

DEFAULT_REFRESH_YEAR = 2025

# Tasks keep the files of so many years open, instead of sorting whole records by year first.
OPEN_YEARS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Metric tables of the store and the BI exports, by table name.
METRIC_TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "yearly": demand.agg_yearly,
    "category_year": demand.agg_category_year,
    "monthly_category": demand.agg_monthly_category,
    "seasonality": demand.agg_seasonality,
    "hour_dow": demand.agg_hour_dow,
    "open_backlog": demand.agg_open_backlog,
    "type_summary": resolution.agg_type_summary,
    "type_year": resolution.agg_type_year,
    "closure_integrity": resolution.agg_closure_integrity,
    "published_los": resolution.agg_published_los,
    "agency_year": resolution.agg_agency_year,
    "channel_year": channel.agg_channel_year,
    "type_channel_year": channel.agg_type_channel_year,
    "channel_speed": channel.agg_channel_speed,
    "deflection_candidates": channel.agg_deflection_candidates,
    "fcr_flag": channel.agg_fcr_flag,
    "neighborhood": place.agg_neighborhood,
    "neighborhood_category": place.agg_neighborhood_category,
    "council_district": place.agg_council_district,
    "hotspots": place.agg_hotspots,
    "kpi_summary": kpi.kpi_summary_job,
    "monthly_wide": profile.monthly_pivot_job,
}


def write_clean_table(records: DataFrame, lookups, path: str, log_path: str | None = None) -> DataFrame:
    """Clean distinct records into a Parquet table partitioned by created_year (overwrite); the stored table.

    The counts of the cleaning log, which goes to ``log_path``, are taken
    while the table is written.
    """
    spark, counts = records.sparkSession, Observation("counts")
    keep = [r.column_name for r in cleaning.sparse_fill_rates(records).where("not dropped").collect()]
    cleaned = cleaning.with_clean_columns(records, lookups)
    table = (cleaned.observe(counts, *cleaning.log_counts(cleaned.columns)).where("created_at is not null")
             .select(*cleaning.CLEAN_COLUMNS, *keep))
    with settings(spark, OPEN_YEARS | SPLIT_METHODS):
        (table.write.mode("overwrite").option("compression", "zstd")
         .partitionBy("created_year").parquet(path))
    stored = read_clean_table(spark, table, path)
    if log_path:
        types = stored.agg(F.count_distinct("request_type")).first()[0]
        row = spark.createDataFrame([Row(**counts.get, categorize_request_types=types)])
        cleaning.log_from_counts(row).coalesce(1).write.mode("overwrite").json(log_path)
    return stored


def read_clean_table(spark: SparkSession, like: DataFrame, path: str) -> DataFrame:
    """A stored cleaned table with the columns of ``like``, the partition column's type included."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def refresh_year(spark: SparkSession, raw: DataFrame, lookups, table_path: str,
                 year: int = DEFAULT_REFRESH_YEAR) -> DataFrame:
    """Replace the created_year = year partition of a stored cleaned table with a fresh cleaning.

    Exact repeats are judged within the records of file_year = year. Only
    that partition is overwritten (dynamic partition overwrite), so other
    years stay as stored and a rerun gives the same table. The records of a
    year may lie in few files, so they are dealt out to all tasks for cleaning.
    """
    stored_columns = [c for c in spark.read.parquet(table_path).columns if c != "created_year"]
    sparse = [c for c in stored_columns if c in cleaning.SPARSE_COLUMNS]
    records = cleaning.distinct_records(raw.filter(F.col("file_year") == year)).repartition("row_pos")
    fresh = cleaning.with_clean_columns(records, lookups).filter(F.col("created_year") == year)
    ordered = fresh.select(*[c for c in cleaning.CLEAN_COLUMNS + sparse if c != "created_year"], "created_year")
    with settings(spark, OPEN_YEARS | SPLIT_METHODS):
        (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy("created_year").parquet(table_path))
    return read_clean_table(spark, ordered, table_path)


def _run_dir(spark: SparkSession, kind: str) -> str:
    return scratch_path(spark, f"{kind}-{uuid.uuid4().hex[:12]}")


def write_csv(df: DataFrame, path: str) -> int:
    """Write one metric table as a single CSV file with header; returns its row count."""
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).repartition(1).write.mode("overwrite").option(
        "header", True).csv(path)
    return int(obs.get["rows"])


def export_metric_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every metric table to its own CSV with header; (table_name, path, rows)."""
    out_dir = out_dir or _run_dir(spark, "exports")
    rows = []
    for name, job in METRIC_TABLES.items():
        path = os.path.join(out_dir, name)
        rows.append((name, path, write_csv(job(spark, data_dir), path)))
    return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


def export_bi_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metric CSVs plus polygon vertices, cleaning log and a GeoJSON of areas; row counts."""
    out_dir = out_dir or _run_dir(spark, "bi")
    manifest = export_metric_csv(spark, data_dir, out_dir).collect()
    places = place.Places(spark, data_dir)
    extra = [
        ("neighborhood_polygons", write_csv(places.polygon_vertices(),
                                            os.path.join(out_dir, "neighborhood_polygons"))),
        ("cleaning_log", write_csv(cleaning.cleaning_log(places.data.records, places.data.lookups),
                                   os.path.join(out_dir, "cleaning_log"))),
    ]
    # Areas in the order of their waits, those without a wait last.
    ranked = os.path.join(out_dir, "neighborhoods_by_wait")
    write_in_order(places.neighborhood_metrics(), ranked, F.desc_nulls_last("wait_index"), "nbhd_id")
    extra.append(("neighborhoods_by_wait", spark.read.option("header", True).csv(ranked).count()))
    features = places.geojson_features()
    geo_path = os.path.join(out_dir, "neighborhoods_metrics_geojson")
    obs = Observation("features")
    # One FeatureCollection document: header line, one feature per line, footer line.
    ordered = F.sort_array(F.collect_list(F.struct("nbhd_id", "feature")))["feature"]
    doc = features.observe(obs, F.count(F.lit(1)).alias("rows")).agg(
        F.concat(F.lit('{"type":"FeatureCollection","features":[\n'), F.array_join(ordered, ",\n"), F.lit("\n]}")).alias("value"))
    doc.repartition(1).write.mode("overwrite").text(geo_path)
    extra.append(("neighborhoods_metrics_geojson", int(obs.get["rows"])))
    rows = [(r.table_name, r.path, r.rows) for r in manifest]
    rows += [(n, os.path.join(out_dir, n), c) for n, c in extra]
    return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


def build_metric_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean, place and store requests, gate on quality checks, then materialise every metric table as Parquet.

    All metrics read the tables of requests and placed requests that this
    build has stored, not those of earlier jobs in the session. Raises
    QualityGateError before any metric table is written when a check fails.
    Returns (table_name, path, rows).
    """
    store_dir = store_dir or _run_dir(spark, "store")
    data = CaseData(spark, data_dir)
    paths = {name: os.path.join(store_dir, name) for name in ("requests", "placed_requests", *METRIC_TABLES)}
    requests = write_clean_table(data.records, data.lookups, paths["requests"], os.path.join(store_dir, "cleaning_log"))
    with data.sharing(requests=requests), settings(spark, SPLIT_METHODS):
        place.Places(spark, data_dir).placed_requests().write.mode("overwrite").parquet(paths["placed_requests"])
    with data.sharing(requests=requests, placed=spark.read.parquet(paths["placed_requests"])):
        quality.gate(quality.quality_checks_job(spark, data_dir))
        for name, job in METRIC_TABLES.items():
            job(spark, data_dir).write.mode("overwrite").parquet(paths[name])
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, path string, rows bigint")


def refresh_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned table, then refresh created year 2025 from its extract; the stored table."""
    data = CaseData(spark, data_dir)
    path = os.path.join(_run_dir(spark, "refresh"), "requests")
    write_clean_table(data.records, data.lookups, path)
    return refresh_year(spark, data.raw, data.lookups, path, DEFAULT_REFRESH_YEAR)


def clean_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned table and, beside it, the cleaning log; the stored table.

    Both are overwritten, so a rerun after a stop never appends.
    """
    data, folder = CaseData(spark, data_dir), out_dir or _run_dir(spark, "clean")
    table = write_clean_table(data.records, data.lookups, os.path.join(folder, "requests"), os.path.join(folder, "cleaning_log"))
    if out_dir is None:
        # Nobody else writes to the folder of this run, so that later jobs can rely on it.
        data.share_requests(table)
    return table
