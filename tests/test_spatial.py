"""Point-in-polygon assignment against a brute-force even-odd check over every area."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from caseworks.operators.spatial import SPLIT, area_cover, assign_areas
from caseworks.sources.neighborhoods import load_neighborhoods
from caseworks.tables import read_table


def inside(x: float, y: float, parts) -> bool:
    hit = False
    for rings in parts:
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                    hit = not hit
    return hit


def test_assignment_matches_brute_force(spark, small_dir):
    areas = read_table(spark, small_dir, "neighborhoods")
    shapes = {}
    for r in areas.select("nbhd_id", "geometry").collect():
        g = json.loads(r.geometry)
        shapes[r.nbhd_id] = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
    xs = [p[0] for parts in shapes.values() for ring in parts for rings in [ring] for p in rings[0]]
    ys = [p[1] for parts in shapes.values() for ring in parts for rings in [ring] for p in rings[0]]
    rng = random.Random(7)
    points = [(i, rng.uniform(min(xs) - 0.01, max(xs) + 0.01), rng.uniform(min(ys) - 0.01, max(ys) + 0.01))
              for i in range(3000)]
    # Odd rows: a point without coordinates and a point on a vertex.
    points.append((3000, None, None))
    first = next(iter(shapes.values()))[0][0][0]
    points.append((3001, first[0], first[1]))
    df = spark.createDataFrame(points, "pid int, longitude double, latitude double")
    got = {r.pid: r.nbhd_id for r in assign_areas(df, areas).collect()}
    assert len(got) == len(points)
    for pid, x, y in points[:-1]:
        if x is None:
            assert got[pid] is None
            continue
        want = [k for k, parts in shapes.items() if inside(x, y, parts)]
        assert len(want) <= 1
        assert got[pid] == (want[0] if want else None), pid


def test_shuffled_join_matches_broadcast(spark, small_dir):
    areas = read_table(spark, small_dir, "neighborhoods")
    rng = random.Random(11)
    points = [(i, rng.uniform(-105.12, -104.59), rng.uniform(39.60, 39.92)) for i in range(2000)]
    points.append((2000, None, 39.7))
    df = spark.createDataFrame(points, "pid int, longitude double, latitude double")
    want = {r.pid: r.nbhd_id for r in assign_areas(df, areas).collect()}
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for key in keys:
        spark.conf.set(key, "-1")
    try:
        got = {r.pid: r.nbhd_id for r in assign_areas(df, areas).collect()}
    finally:
        for key in keys:
            spark.conf.unset(key)
    assert got == want and len(got) == len(points)


def test_few_points_need_an_edge_test(spark, small_dir):
    coarse, fine = area_cover(read_table(spark, small_dir, "neighborhoods"))
    size = coarse.count() * SPLIT ** 2
    border = fine.where("edges is not null")
    assert border.count() < 0.4 * size
    assert border.agg(F.avg(F.size("edges"))).first()[0] < 4


def test_lattice_points_and_small_shapes(spark):
    """Made-up shapes smaller than a cell, with a hole, and points on the lines between cells."""
    def ring(x, y, w):
        return [[x, y], [x + w, y], [x + w, y + w], [x, y + w], [x, y]]

    shapes = {1: [[ring(0.10003, 0.20007, 0.00041)]], 2: [[ring(0.1011, 0.2011, 0.0123), ring(0.10533, 0.20533, 0.00377)]],
              3: [[[[0.12, 0.2003], [0.1307, 0.2111], [0.1203, 0.2107], [0.12, 0.2003]]]]}
    areas = spark.createDataFrame([(k, json.dumps({"type": "MultiPolygon", "coordinates": parts})) for k, parts in shapes.items()],
                                  "nbhd_id int, geometry string")
    points = [(0.0995 + i * 0.00025, 0.1995 + j * 0.00025) for i in range(140) for j in range(60)]
    df = spark.createDataFrame(points, "longitude double, latitude double")
    got = {(r.longitude, r.latitude): r.nbhd_id for r in assign_areas(df, areas).collect()}
    for x, y in points:
        assert got[x, y] == next((k for k, parts in shapes.items() if inside(x, y, parts)), None), (x, y)


def test_centroids_inside_bounds(spark, small_dir):
    loaded = load_neighborhoods(read_table(spark, small_dir, "neighborhoods")).collect()
    assert len(loaded) == read_table(spark, small_dir, "neighborhoods").count()
    for r in loaded:
        d = r.asDict()
        assert d.get("centroid_lat") is None or 39 < d["centroid_lat"] < 41
