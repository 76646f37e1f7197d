"""The drill-down cube against plain groups, and each heatmap against the query of its own table."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import defaultdict

import pytest

from caseworks.plans import cube, demand
from caseworks.plans.context import CaseData


def test_cube_equals_plain_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.choice(["x", "y", "z"]), rng.choice("pq"), rng.random() < 0.8,
             rng.choice([None, 0.0, round(rng.expovariate(0.1), 1)])) for _ in range(600)]
    df = spark.createDataFrame(rows, "a string, b string, c string, is_closed boolean, hours_to_close double")
    groups = defaultdict(list)
    for row in rows:
        for hidden in itertools.product([False, True], repeat=3):
            groups[tuple(cube.ALL if h else v for h, v in zip(hidden, row))].append(row[3:])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in cube.drilldown(df, ["a", "b", "c"]).collect()}
    assert set(got) == set(groups)
    for key, members in groups.items():
        waits = [h for _, h in members if h is not None]
        want = (len(members), sum(not closed for closed, _ in members) / len(members), statistics.median(waits) if waits else None)
        assert got[key] == pytest.approx(want), key


def test_cube_totals(spark, small_dir):
    rows = cube.drilldown_cube(spark, small_dir).collect()
    assert len({tuple(r)[:4] for r in rows}) == len(rows)
    total = next(r for r in rows if set(tuple(r)[:4]) == {cube.ALL})
    assert total.field_requests == CaseData(spark, small_dir).field.count()
    for d in cube.DIMENSIONS:
        parts = [r.field_requests for r in rows if r[d] != cube.ALL and all(r[o] == cube.ALL for o in cube.DIMENSIONS if o != d)]
        assert sum(parts) == total.field_requests


def cells_of(wide, row):
    return {(r[row], c): r[c] for r in wide.collect() for c in wide.columns if c not in (row, "position") and r[c] is not None}


def test_heatmaps_equal_their_own_queries(spark, small_dir):
    hours = {(r.dow, str(r.hour)): r.field_requests for r in demand.agg_hour_dow(spark, small_dir).collect()}
    assert cells_of(cube.weekday_hour_heatmap(spark, small_dir), "dow") == hours
    field = CaseData(spark, small_dir).field
    years = field.groupBy("created_year", "channel").count().collect()
    totals = {y: sum(r["count"] for r in years if r.created_year == y) for y in {r.created_year for r in years}}
    shares = {(r.created_year, r.channel): r["count"] / totals[r.created_year] for r in years}
    assert {k: v for k, v in cells_of(cube.year_channel_heatmap(spark, small_dir), "year").items() if v} == pytest.approx(shares)
    compared = {(r.request_category, str(r.year)): r.field_requests for r in demand.agg_category_year(spark, small_dir).collect()
                if r.year in cube.COMPARED_YEARS and r.field_requests > 20}
    assert compared and cells_of(cube.compared_years(spark, small_dir, least=20), "request_category") == compared
    seasons = {(r.request_category, str(r.month_of_year)): r.seasonal_index for r in demand.agg_seasonality(spark, small_dir).collect()
               if r.request_category in cube.SEASONAL_CATEGORIES}
    wide = cube.seasonal_heatmap(spark, small_dir)
    assert cells_of(wide, "request_category") == pytest.approx(seasons)
    assert all(cube.SEASONAL_CATEGORIES[r.position - 1] == r.request_category for r in wide.collect())
