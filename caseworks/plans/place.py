"""Place tables: requests in areas, mix-adjusted wait index, hotspots and map outputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.functions.places import grid_cell
from caseworks.operators.ranking import (count_where, exact_quantiles, most_frequent, share,
                                        wait_percentiles)
from caseworks.operators.spatial import assign_areas
from caseworks.plans.context import CaseData
from caseworks.plans.resolution import of_top_types, shared_top_types
from caseworks.sources.neighborhoods import exterior_vertices, load_neighborhoods

YEARS_COVERED = 7
LATEST_YEAR = 2025
MIN_HOTSPOT_REQUESTS = 25
MIN_RANKED_REQUESTS = 500
HEAVY_HITTER_K = 50
CORRELATION_MEASURES = ["pct_poverty", "per_capita_income", "pct_renters"]


def per_1k_per_year(count: str, population: str = "population", years: int = YEARS_COVERED):
    """count / years / population * 1000, null when nobody lives there."""
    return F.when(F.col(population) != 0,
                  F.col(count) / F.lit(float(years)) / F.col(population) * F.lit(1000.0))


# Texts of a request that no table on placed requests reads; addresses take up the most room.
UNPLACED_COLUMNS = ["incident_address_1", "incident_address_2", "incident_intersection_1", "incident_intersection_2",
                    "incident_zip", "customer_zip", "case_summary"]


class Places:
    """Requests placed in areas and the tables derived from them, for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.data = CaseData(spark, data_dir)

    @cached_property
    def areas(self) -> DataFrame:
        return load_neighborhoods(self.data.neighborhoods)

    def placed_requests(self) -> DataFrame:
        """Cleaned requests with nbhd_id and neighborhood (null when unplaced); every request kept once."""
        names = self.data.neighborhoods.select("nbhd_id", F.col("nbhd_name").alias("neighborhood"))
        return assign_areas(self.data.requests, self.data.neighborhoods).join(names, "nbhd_id", "left")

    @cached_property
    def placed(self) -> DataFrame:
        """Placed requests without their addresses and summary.

        Materialised once per session and folder, like the cleaned table.
        """
        return self.data.shared_table("placed", lambda: self.placed_requests().drop(*UNPLACED_COLUMNS))

    @cached_property
    def top(self) -> DataFrame:
        return shared_top_types(self.data)

    @cached_property
    def wait_ranked(self) -> DataFrame:
        """The wait percentile of each closed request of a top type; stored once, as most place tables read it."""
        def ranked() -> DataFrame:
            closed = self.placed.filter(F.col("is_field_request") & F.col("is_closed")
                                        & F.col("hours_to_close").isNotNull())
            rows = of_top_types(closed, self.top).withColumn("year", F.col("created_year"))
            return wait_percentiles(rows, ["request_type", "year"], "hours_to_close").select(
                "request_id", "nbhd_id", "council_district", "request_type", "year", "hours_to_close", "wait_pct")

        return self.data.shared_table("wait_ranked", ranked)

    def assignments(self) -> DataFrame:
        return self.placed.select("request_id", "nbhd_id", "neighborhood")

    def neighborhood_metrics(self) -> DataFrame:
        field = self.placed.filter(F.col("is_field_request") & F.col("nbhd_id").isNotNull())
        volume = field.groupBy("nbhd_id").agg(
            F.count(F.lit(1)).alias("field_requests"),
            count_where(F.col("created_year") == LATEST_YEAR).alias("field_requests_2025"),
            share(~F.col("is_closed")).alias("share_open_in_file"))
        top_cat = most_frequent(field, ["nbhd_id"], "request_category", "top_category")
        ranked = self.wait_ranked.filter(F.col("nbhd_id").isNotNull())
        waits = ranked.groupBy("nbhd_id").agg(F.avg("wait_pct").alias("wait_index"),
                                              F.count(F.lit(1)).alias("ranked_requests"))
        med = exact_quantiles(ranked, ["nbhd_id"], "hours_to_close", {"p50_hours": 0.5})
        return (self.areas.join(volume, "nbhd_id", "left").join(top_cat, "nbhd_id", "left")
                .join(waits, "nbhd_id", "left").join(med, "nbhd_id", "left")
                .select("nbhd_id", "neighborhood", "council_district", "population",
                        "per_capita_income", "pct_poverty", "pct_renters", "centroid_lat",
                        "centroid_lon", "field_requests", "field_requests_2025",
                        per_1k_per_year("field_requests").alias("field_requests_per_1k_per_year"),
                        "top_category", "share_open_in_file", "wait_index", "ranked_requests",
                        (F.col("p50_hours") / 24.0).alias("p50_days")))

    def neighborhood_category(self) -> DataFrame:
        field = self.placed.filter(F.col("is_field_request") & F.col("nbhd_id").isNotNull())
        counts = field.groupBy("nbhd_id", "request_category").agg(
            F.count(F.lit(1)).alias("field_requests"))
        areas = self.data.neighborhoods.select("nbhd_id", F.col("nbhd_name").alias("neighborhood"),
                                               "population")
        return counts.join(areas, "nbhd_id", "inner").select(
            "nbhd_id", "neighborhood", "request_category", "field_requests",
            per_1k_per_year("field_requests").alias("per_1k_per_year"))

    def neighborhood_years(self, area_population: DataFrame) -> DataFrame:
        """Field volume, rate per thousand residents and wait index of every area in every year.

        The years are those with any request; areas without one keep their row.
        """
        key = ["nbhd_id", "year"]
        years = self.placed.select(F.array_sort(F.collect_set("created_year"))).scalar()
        areas = self.data.neighborhoods.select(
            "nbhd_id", F.explode(years).alias("year"), F.col("nbhd_name").alias("neighborhood"),
            F.col("population").alias("census"))
        volume = self.placed.where("is_field_request and nbhd_id is not null").groupBy(
            "nbhd_id", F.col("created_year").alias("year")).agg(F.count("*").alias("field_requests"))
        waits = self.wait_ranked.where("nbhd_id is not null").groupBy(*key).agg(
            F.count("*").alias("ranked_requests"), F.avg("wait_pct").alias("wait_index"))
        people = F.coalesce("population", "census").cast("int")
        return (areas.join(area_population, key, "left").join(volume, key, "left").join(waits, key, "left")
                .fillna(0, ["field_requests", "ranked_requests"]).withColumn("population", people)
                .select(F.col("nbhd_id").cast("int"), "year", "neighborhood", "population", "field_requests",
                        per_1k_per_year("field_requests", years=1).alias("field_requests_per_1k"),
                        "ranked_requests", "wait_index"))

    def council_districts(self) -> DataFrame:
        ranked = self.wait_ranked.filter(F.col("council_district").isNotNull())
        agg = ranked.groupBy("council_district").agg(
            F.count(F.lit(1)).alias("ranked_requests"), F.avg("wait_pct").alias("wait_index"))
        med = exact_quantiles(ranked, ["council_district"], "hours_to_close", {"p50_hours": 0.5})
        pop = self.data.neighborhoods.groupBy(F.col("dist_num").cast("smallint").alias(
            "council_district")).agg(F.sum("population").cast("long").alias("approx_population"))
        return agg.join(med, "council_district", "left").join(pop, "council_district", "left").select(
            "council_district", "ranked_requests", "wait_index",
            (F.col("p50_hours") / 24.0).alias("p50_days"), "approx_population")

    def match_rate(self) -> DataFrame:
        geo = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        agg = self.placed.agg(count_where(geo).alias("geocoded"),
                              count_where(geo & F.col("nbhd_id").isNotNull()).alias("matched"))
        return agg.withColumn("match_rate", F.try_divide(F.col("matched").cast("double"),
                                                         F.col("geocoded")))

    def polygon_vertices(self) -> DataFrame:
        metrics = self.neighborhood_metrics().select(
            "nbhd_id", "neighborhood", "wait_index", "field_requests_per_1k_per_year")
        return exterior_vertices(self.data.neighborhoods).join(metrics, "nbhd_id", "left").select(
            "part_id", "point_order", "nbhd_id", "neighborhood", "lat", "lon", "wait_index",
            "field_requests_per_1k_per_year")

    def geojson_features(self) -> DataFrame:
        """One GeoJSON Feature (JSON text) per area, with its metrics as properties."""
        metrics = self.neighborhood_metrics()
        geo = self.data.neighborhoods.select("nbhd_id", "geometry")
        props = list(metrics.columns)
        return metrics.join(geo, "nbhd_id", "inner").select(
            "nbhd_id",
            F.format_string('{"type":"Feature","properties":%s,"geometry":%s}',
                            F.to_json(F.struct(*props), {"ignoreNullFields": "false"}), F.col("geometry")).alias("feature"))

    def wait_poverty_correlation(self, min_n: int = MIN_RANKED_REQUESTS) -> DataFrame:
        rows = self.neighborhood_metrics().filter(F.col("ranked_requests") >= min_n)
        pairs = F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
            for m in CORRELATION_MEASURES])).alias("p")
        long = rows.select("wait_index", pairs).select("wait_index", "p.*").filter(
            F.col("wait_index").isNotNull() & F.col("x").isNotNull())
        agg = long.groupBy("measure").agg(
            F.count(F.lit(1)).alias("n"), F.corr("wait_index", "x").alias("r"),
            F.var_pop("wait_index").alias("vy"), F.var_pop("x").alias("vx"))
        out = F.broadcast(rows.sparkSession.createDataFrame(
            [(m,) for m in CORRELATION_MEASURES], "measure string"))
        return out.join(agg, "measure", "left").select(
            "measure", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r"))
            .alias("r"))


def hotspots(field: DataFrame, min_n: int = MIN_HOTSPOT_REQUESTS) -> DataFrame:
    """Half-kilometre grid cells where a category has at least min_n field requests."""
    located = field.filter(F.col("latitude").isNotNull())
    return located.groupBy(grid_cell(F.col("latitude")).alias("cell_lat"),
                           grid_cell(F.col("longitude")).alias("cell_lon"),
                           "request_category").agg(
        F.count(F.lit(1)).alias("field_requests")).filter(F.col("field_requests") >= min_n)


def heavy_hitter_cells(field: DataFrame, k: int = HEAVY_HITTER_K) -> DataFrame:
    """The k grid cells with the most located field requests, all categories.

    Cells are few (the city box holds a few thousand), so counts are exact:
    one aggregation with map-side combine, then a top-k.
    """
    located = field.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = located.groupBy(grid_cell(F.col("latitude")).alias("cell_lat"),
                             grid_cell(F.col("longitude")).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("field_requests"))
    return counts.orderBy(F.col("field_requests").desc(), "cell_lat", "cell_lon").limit(k)


def load_neighborhoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area polygons with census attributes, centroid, area and part and hole counts."""
    return load_neighborhoods(CaseData(spark, data_dir).neighborhoods)


def assign_neighborhoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area containing each cleaned request, null when unplaced."""
    return Places(spark, data_dir).assignments()


def wait_ranked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait percentile of each closed field request of a top type within its type and year."""
    return Places(spark, data_dir).wait_ranked


def agg_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: field volume and rate, top category, open share, wait index and median days."""
    return Places(spark, data_dir).neighborhood_metrics()


def agg_neighborhood_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year: field volume, rate per thousand residents and wait index."""
    places = Places(spark, data_dir)
    return places.neighborhood_years(places.data.table("area_population"))


def agg_neighborhood_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field requests per area and category with the yearly rate per thousand residents."""
    return Places(spark, data_dir).neighborhood_category()


def agg_council_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait index, ranked volume and median days per council district, with population."""
    return Places(spark, data_dir).council_districts()


def agg_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells where a category has many field requests."""
    return hotspots(CaseData(spark, data_dir).field)


def approx_hotspot_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid cells holding the most field requests across all years."""
    return heavy_hitter_cells(CaseData(spark, data_dir).field)


def polygon_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline vertices of every area with area metrics repeated on each vertex."""
    return Places(spark, data_dir).polygon_vertices()


def match_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests with coordinates fall inside an area polygon."""
    return Places(spark, data_dir).match_rate()


def neighborhood_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas with their metrics as GeoJSON features, one JSON text per area."""
    return Places(spark, data_dir).geojson_features()


def wait_poverty_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across areas between wait index and income, poverty and renter shares."""
    return Places(spark, data_dir).wait_poverty_correlation()
