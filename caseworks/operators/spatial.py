"""Point-in-polygon assignment by a cover of cells on two levels.

Most points lie in a cell that no polygon edge touches, and such a cell lies
wholly in one area or in none. Only cells on a border are split into finer
ones, and only fine cells on a border hold edges: their own few. A point there
is compared with a reference point of its cell, whose area is known: each edge
that the way between the two crosses leads into or out of its area. Holes are
rings of the same area and parts of a MultiPolygon add their edges, so both
need no care of their own.

The cover depends on the polygons only. It is stored, so that Spark knows its
size and decides by itself whether to broadcast it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks.session import scratch_path
from caseworks.sources.neighborhoods import edges

FINE_DEGREES = 0.001
# Fine cells along one side of a coarse cell.
SPLIT = 5
COARSE_DEGREES = FINE_DEGREES * SPLIT
# Where the reference point of a cell lies, as shares of its width and height.
REFERENCE = (0.4371, 0.5619)
# Edges this close to a cell count as touching it.
MARGIN = 1e-9


def cell_of(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("int")


def touched_cells(borders: DataFrame, size: float) -> DataFrame:
    """(cx, cy, edge): every cell that each edge touches."""
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = borders.withColumn("cy", F.explode(F.sequence(cell_of(low - MARGIN, size), cell_of(high + MARGIN, size))))

    def x_at(y: Column) -> Column:
        y = F.least(F.greatest(y, low), high)
        return F.col("x1") + (F.col("x2") - F.col("x1")) * (y - F.col("y1")) / (F.col("y2") - F.col("y1"))

    level = F.col("y1") == F.col("y2")
    ends = [F.when(level, F.col(x)).otherwise(x_at((F.col("cy") + k) * size)) for k, x in enumerate(("x1", "x2"))]
    return rows.select(F.explode(F.sequence(cell_of(F.least(*ends) - MARGIN, size), cell_of(F.greatest(*ends) + MARGIN, size))).alias("cx"),
                       "cy", F.struct("nbhd_id", "x1", "y1", "x2", "y2").alias("edge"))


def odd_area(ids: Column) -> Column:
    """The first id that occurs an odd number of times in ``ids``."""
    odd = F.filter(F.array_distinct(ids), lambda i: F.size(F.filter(ids, lambda j: j == i)) % 2 == 1)
    return F.try_element_at(odd, F.lit(1))


def with_reference_area(cells: DataFrame, borders: DataFrame, size: float) -> DataFrame:
    """Cells (cx, cy) with ``area``, which holds their reference point: an eastward ray crosses its edges an odd number of times."""
    y = (F.col("cy") + REFERENCE[1]) * size
    rows = touched_rows(borders, size).where((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y"))).select(
        "cy", F.struct(((F.col("x2") - F.col("x1")) * (F.col("y") - F.col("y1")) / (F.col("y2") - F.col("y1")) + F.col("x1")).alias("x"),
                       "nbhd_id").alias("crossing")).groupBy("cy").agg(F.collect_list("crossing").alias("crossings"))
    x = (F.col("cx") + REFERENCE[0]) * size
    east = F.filter("crossings", lambda c: x < c["x"])
    return (cells.join(rows, "cy", "left").withColumn("crossed", F.transform(east, lambda c: c["nbhd_id"]))
            .withColumn("area", odd_area(F.col("crossed"))).drop("crossings", "crossed"))


def touched_rows(borders: DataFrame, size: float) -> DataFrame:
    """Every edge for each row of cells that it touches, with the height ``y`` of the row's reference points."""
    first, last = cell_of(F.least("y1", "y2"), size), cell_of(F.greatest("y1", "y2"), size)
    return borders.withColumn("cy", F.explode(F.sequence(first, last))).withColumn("y", (F.col("cy") + REFERENCE[1]) * size)


def area_cover(neighborhoods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Coarse cells (cx, cy, area, split) of the whole extent, and fine cells (fx, fy, area, edges) of the split ones."""
    borders = edges(neighborhoods).withColumn("nbhd_id", F.col("nbhd_id").cast("int"))
    box = borders.agg(*[f(cell_of(F.col(c), COARSE_DEGREES)).alias(f"{f.__name__}_{c}") for c in ("x1", "y1") for f in (F.min, F.max)])
    cells = (box.select(F.explode(F.sequence("min_x1", "max_x1")).alias("cx"), "min_y1", "max_y1")
             .select("cx", F.explode(F.sequence("min_y1", "max_y1")).alias("cy")))
    split = touched_cells(borders, COARSE_DEGREES).select("cx", "cy").distinct().withColumn("split", F.lit(True))
    coarse = with_reference_area(cells, borders, COARSE_DEGREES).join(split, ["cx", "cy"], "left")

    def finer(c: str) -> Column:
        return F.explode(F.sequence(F.col(c) * SPLIT, F.col(c) * SPLIT + SPLIT - 1)).alias(c)

    fine = split.select(finer("cx"), "cy").select("cx", finer("cy"))
    own = touched_cells(borders, FINE_DEGREES).groupBy("cx", "cy").agg(F.collect_list("edge").alias("edges"))
    fine = with_reference_area(fine, borders, FINE_DEGREES).join(own, ["cx", "cy"], "left")
    return (coarse.select("cx", "cy", "area", F.coalesce("split", F.lit(False)).alias("split")),
            fine.select(F.col("cx").alias("fx"), F.col("cy").alias("fy"), F.col("area").alias("fine_area"), "edges"))


def crossed_areas(borders: Column, lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """The area of each edge crossed on the way along the latitude to ``to_lon`` and then along the longitude to ``to_lat``."""
    along = F.filter(borders, lambda e: ((e["y1"] > lat) != (e["y2"] > lat)) & (
        (lon < (e["x2"] - e["x1"]) * (lat - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"])
        != (to_lon < (e["x2"] - e["x1"]) * (lat - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"])))
    up = F.filter(borders, lambda e: ((e["x1"] > to_lon) != (e["x2"] > to_lon)) & (
        (lat < (e["y2"] - e["y1"]) * (to_lon - e["x1"]) / (e["x2"] - e["x1"]) + e["y1"])
        != (to_lat < (e["y2"] - e["y1"]) * (to_lon - e["x1"]) / (e["x2"] - e["x1"]) + e["y1"])))
    return F.transform(F.concat(along, up), lambda e: e["nbhd_id"])


def assign_areas(points: DataFrame, neighborhoods: DataFrame, lon_col: str = "longitude",
                 lat_col: str = "latitude") -> DataFrame:
    """Add ``nbhd_id``: the area containing each point; null without coordinates or outside all.

    Every input row is kept exactly once.
    """
    spark = points.sparkSession
    tables = []
    for cells in area_cover(neighborhoods):
        path = scratch_path(spark, f"cover-{uuid.uuid4().hex}")
        cells.coalesce(1).write.parquet(path)
        tables.append(spark.read.schema(cells.schema).parquet(path))
    coarse, fine = tables
    lon, lat = F.col(lon_col), F.col(lat_col)
    kept = [F.col(c) for c in points.columns]
    # Coarse cells follow from the fine ones, so that both agree about points on a line between cells.
    fx, fy = (cell_of(x, FINE_DEGREES) for x in (lon, lat))
    placed = (points.select(*kept, F.floor(fx / SPLIT).cast("int").alias("cx"), F.floor(fy / SPLIT).cast("int").alias("cy"))
              .join(coarse, ["cx", "cy"], "left")
              .select(*kept, "area", "split", F.when(F.col("split"), fx).alias("fx"), F.when(F.col("split"), fy).alias("fy"))
              .join(fine, ["fx", "fy"], "left"))
    crossed = crossed_areas(F.col("edges"), lon, lat, (F.col("fx") + REFERENCE[0]) * FINE_DEGREES,
                            (F.col("fy") + REFERENCE[1]) * FINE_DEGREES)
    # The ids have a column of their own, as odd_area reads them several times.
    placed = placed.select(*kept, "area", "split", "fine_area", F.concat(F.array_compact(F.array("fine_area")), crossed).alias("ids"))
    area = F.when(~F.col("split"), F.col("area")).when(F.col("ids").isNull(), F.col("fine_area")).otherwise(odd_area(F.col("ids")))
    return placed.select(*kept, area.alias("nbhd_id"))
