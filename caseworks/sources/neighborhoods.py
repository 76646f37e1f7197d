"""Area polygons: parse GeoJSON geometry text into parts, rings, vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGON_SCHEMA = "array<array<array<double>>>"
MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"


def geometry_parts(geometry: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text as array(part) of array(ring) of [lon, lat]."""
    kind = F.get_json_object(geometry, "$.type")
    coords = F.get_json_object(geometry, "$.coordinates")
    return (F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON_SCHEMA)))
            .when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_SCHEMA)))


def with_parts(neighborhoods: DataFrame) -> DataFrame:
    """Add ``parts`` (parsed geometry) to the area table."""
    return neighborhoods.withColumn("parts", geometry_parts(F.col("geometry")))


def rings(neighborhoods: DataFrame) -> DataFrame:
    """One row per ring: nbhd_id, part (1-based), ring (0 = exterior), vertices."""
    parts = with_parts(neighborhoods).select(
        "nbhd_id", F.posexplode("parts").alias("part0", "rings"))
    return parts.select(
        "nbhd_id", (F.col("part0") + 1).alias("part"),
        F.posexplode("rings").alias("ring", "vertices"))


def edges(neighborhoods: DataFrame) -> DataFrame:
    """One row per ring edge: nbhd_id, part, ring, x1, y1, x2, y2 (x = lon, y = lat)."""
    r = rings(neighborhoods)
    n = F.size("vertices")
    pairs = F.arrays_zip(F.slice("vertices", 1, n - 1).alias("a"),
                         F.slice("vertices", 2, n - 1).alias("b"))
    return r.select("nbhd_id", "part", "ring", F.explode(pairs).alias("e")).select(
        "nbhd_id", "part", "ring",
        F.col("e.a")[0].alias("x1"), F.col("e.a")[1].alias("y1"),
        F.col("e.b")[0].alias("x2"), F.col("e.b")[1].alias("y2"))


def load_neighborhoods(neighborhoods: DataFrame) -> DataFrame:
    """Area attributes with planar area-weighted centroid, area and part/hole counts.

    Per ring, the shoelace sums give its signed area and centroid; exterior
    rings weigh +|area|, holes -|area|, whatever their orientation, and all
    parts of a MultiPolygon count.
    """
    e = edges(neighborhoods).withColumn("cross", F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1"))
    per_ring = e.groupBy("nbhd_id", "part", "ring").agg(
        (F.sum("cross") / 2).alias("a"),
        F.sum((F.col("x1") + F.col("x2")) * F.col("cross")).alias("sx"),
        F.sum((F.col("y1") + F.col("y2")) * F.col("cross")).alias("sy"))
    weight = F.when(F.col("ring") == 0, F.abs(F.col("a"))).otherwise(-F.abs(F.col("a")))
    cx = F.col("sx") / (6 * F.col("a"))
    cy = F.col("sy") / (6 * F.col("a"))
    per_area = per_ring.groupBy("nbhd_id").agg(
        F.sum(weight).alias("area_deg2"),
        F.sum(weight * cx).alias("wx"), F.sum(weight * cy).alias("wy"),
        F.count_distinct("part").cast("int").alias("n_parts"),
        F.count_if(F.col("ring") > 0).cast("int").alias("n_holes"))
    return neighborhoods.join(per_area, "nbhd_id", "left").select(
        "nbhd_id", F.col("nbhd_name").alias("neighborhood"),
        F.col("dist_num").alias("council_district"), "population", "households",
        "per_capita_income", "pct_poverty", "pct_renters",
        (F.col("wy") / F.col("area_deg2")).alias("centroid_lat"),
        (F.col("wx") / F.col("area_deg2")).alias("centroid_lon"),
        "area_deg2", "n_parts", "n_holes")


def exterior_vertices(neighborhoods: DataFrame) -> DataFrame:
    """Exterior-ring vertices in ring order: part_id 'nbhd-k', point_order from 1, lat, lon."""
    r = rings(neighborhoods).filter(F.col("ring") == 0)
    return r.select("nbhd_id", "part", F.posexplode("vertices").alias("i", "v")).select(
        F.format_string("%d-%d", F.col("nbhd_id"), F.col("part")).alias("part_id"),
        (F.col("i") + 1).cast("int").alias("point_order"), "nbhd_id",
        F.bround(F.col("v")[1], 6).alias("lat"), F.bround(F.col("v")[0], 6).alias("lon"))
