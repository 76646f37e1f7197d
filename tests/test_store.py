"""Stored tables: refreshing one year replaces it, and running it twice changes nothing."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from caseworks.operators import cleaning
from caseworks.plans import demand, store
from caseworks.plans.place import Places
from caseworks.session import settings
from caseworks.tables import Lookups, read_table


def test_refresh_year_is_repeatable(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "raw_requests")
    lookups = Lookups.load(spark, odd_dir)
    path = os.path.join(scratch, "requests")
    store.write_clean_table(cleaning.distinct_records(raw), lookups, path)
    want = cleaning.clean_requests(raw, lookups)
    year = max(r.created_year for r in want.select("created_year").distinct().collect())
    first = store.refresh_year(spark, raw, lookups, path, year)
    first_rows = first.count()
    second = store.refresh_year(spark, raw, lookups, path, year)
    cols = want.columns
    assert second.count() == first_rows
    got = second.select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refreshed_year_is_cleaned_by_several_tasks(spark, odd_dir, scratch):
    """Also when one file holds all of its records."""
    raw = read_table(spark, odd_dir, "raw_requests").where("file_year = 2021")
    path, lookups = os.path.join(scratch, "requests"), Lookups.load(spark, odd_dir)
    raw.dropDuplicates(cleaning.source_columns(raw)).coalesce(1).write.parquet(os.path.join(scratch, "raw"))
    raw = spark.read.parquet(os.path.join(scratch, "raw"))
    store.write_clean_table(raw.withColumn("copies", F.lit(1)), lookups, path)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        store.refresh_year(spark, raw, lookups, path, 2021)
    assert len([f for f in os.listdir(os.path.join(path, "created_year=2021")) if f.endswith(".parquet")]) > 1


def test_export_writes_every_table(spark, small_dir, scratch):
    out = os.path.join(scratch, "exports")
    manifest = store.export_bi_files(spark, small_dir, out).collect()
    shapes = next(r for r in manifest if r.table_name == "neighborhoods_metrics_geojson")
    manifest.remove(shapes)
    assert {r.table_name for r in manifest} == set(store.METRIC_TABLES) | {"neighborhood_polygons", "cleaning_log", "neighborhoods_by_wait"}
    for r in manifest:
        back = spark.read.option("header", True).csv(r.path)
        assert back.count() == r.rows
    text = "".join(r.value for r in spark.read.text(shapes.path).collect())
    assert shapes.rows == len(json.loads(text)["features"]) == read_table(spark, small_dir, "neighborhoods").count()


def test_build_reads_what_it_has_stored(spark, odd_dir, scratch):
    """The metrics of a build come from the present files, also when earlier jobs have read others."""
    data_dir, rows = os.path.join(scratch, "data"), read_table(spark, odd_dir, "raw_requests")
    for name in ("neighborhoods", "label_renames", "status_labels", "agency_fallback", "category_rules", "published_targets"):
        read_table(spark, odd_dir, name).write.parquet(os.path.join(data_dir, f"{name}.parquet"))
    rows.where("file_year < 2022").write.parquet(os.path.join(data_dir, "raw_requests.parquet"))
    early = demand.agg_yearly(spark, data_dir).agg(F.sum("contacts")).first()[0]
    rows.where("file_year >= 2022").write.mode("append").parquet(os.path.join(data_dir, "raw_requests.parquet"))
    spark.catalog.refreshByPath(data_dir)
    built = {r.table_name: r for r in store.build_metric_store(spark, data_dir, os.path.join(scratch, "store")).collect()}
    total = spark.read.parquet(built["yearly"].path).agg(F.sum("contacts")).first()[0]
    assert total == built["requests"].rows == built["placed_requests"].rows > early
    assert {"nbhd_id", "incident_address_1"} <= set(spark.read.parquet(built["placed_requests"].path).columns)
    assert "incident_address_1" not in Places(spark, data_dir).placed.columns
    assert set(built) == {"requests", "placed_requests", *store.METRIC_TABLES}
