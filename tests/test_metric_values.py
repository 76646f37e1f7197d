"""Metric tables against plain Python over the same cleaned requests, on two data folders."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import numpy as np
import pytest

from caseworks.operators import cleaning
from caseworks.plans import channel, place, profile
from caseworks.plans.context import CaseData

APP, PHONE = "App (PocketGov)", "Phone"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    from conftest import data_root

    folder = f"{data_root()}/{request.param}"
    places = place.Places(spark, folder)
    rows = places.placed.collect()
    field = [r for r in rows if r.is_field_request]
    raw = [r.asDict() for r in CaseData(spark, folder).table("raw_requests").collect()]
    by_type = grouped(field, lambda r: r.request_type)
    complete = [t for t, own in by_type.items() if len({r.created_year for r in own}) == 7]
    top = sorted(complete, key=lambda t: (-len(by_type[t]), t))[:25]
    return SimpleNamespace(folder=folder, places=places, rows=rows, field=field, raw=raw, top=top,
                           areas={r.nbhd_id: r for r in CaseData(spark, folder).neighborhoods.collect()},
                           of_top=[r for r in field if r.request_type in top])


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags) if flags else None


def hours(rows):
    return [r.hours_to_close for r in rows if r.is_closed and r.hours_to_close is not None]


def quantile(values, p):
    return float(np.quantile(values, p)) if values else None


def check(df, want, n_keys=1):
    """``want`` maps each key to its other values, in the order of the columns."""
    got = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in df.collect()}
    want = {k if isinstance(k, tuple) else (k,): v for k, v in want.items()}
    assert set(got) == set(want)
    for key, values in want.items():
        for g, w in zip(got[key], values, strict=True):
            if isinstance(w, float):
                assert g is not None and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], values)
            else:
                assert g == w, (key, got[key], values)


def plain_text(value):
    return re.sub(r"[\s\xa0]+", " ", value or "").strip() or None


def test_profiles_of_requests(spark, data):
    categories, n = grouped(data.rows, lambda r: r.request_category), len(data.rows)
    check(profile.top_types_per_category_job(spark, data.folder), {
        c: (len(own), [t for t, _ in sorted(Counter(r.request_type for r in own).items(), key=lambda i: (-i[1], i[0]))[:4]])
        for c, own in categories.items()})
    columns = ["request_category", "status_group", "channel", "agency", "case_source"]
    check(profile.value_counts_job(spark, data.folder), {
        (c, v): (k, k / n) for c in columns for v, k in Counter(getattr(r, c) for r in data.rows).items()}, 2)
    pairs = Counter((r.agency, r.created_year) for r in data.rows)
    check(profile.category_agency_crosstab_job(spark, data.folder), {
        (a, y): (pairs[a, y],) for a in {r.agency for r in data.rows} for y in {r.created_year for r in data.rows}}, 2)


def test_months(spark, data):
    seen = {(r.created_month.year, r.created_month.month) for r in data.rows}
    months, (year, month) = [], min(seen)
    while (year, month) <= max(seen):
        months.append((year, month))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    counts = Counter((r.request_category, (r.created_month.year, r.created_month.month)) for r in data.field)
    want = {}
    for c in {r.request_category for r in data.field}:
        series = [counts[c, m] for m in months]
        for i, m in enumerate(months):
            want[c, m] = (series[i], sum(series[i - 11:i + 1]) if i >= 11 else None)
    got = {(r.request_category, (r.month.year, r.month.month)): tuple(r)[2:] for r in profile.rolling_12_month_job(spark, data.folder).collect()}
    assert got == want
    wide = profile.monthly_pivot_job(spark, data.folder)
    totals = Counter(r.request_category for r in data.field)
    assert [totals[c] for c in wide.columns[1:]] == sorted(totals.values(), reverse=True)
    assert {((r.month.year, r.month.month), c): r[c] for r in wide.collect() for c in wide.columns[1:]} == {
        (m, c): counts[c, m] for m in seen for c in totals}


def test_profiles_of_raw_records(spark, data):
    labels = grouped([r for r in data.raw if plain_text(r["agency"])], lambda r: plain_text(r["agency"]))
    check(profile.agency_first_seen_job(spark, data.folder), {
        a: (min(r["file_year"] for r in own), max(r["file_year"] for r in own), len(own), min((r["file_year"], r["row_pos"]) for r in own)[1])
        for a, own in labels.items()})
    columns = [c for c in data.raw[0] if c not in ("file_year", "row_pos")]
    check(profile.fill_rate_by_year_job(spark, data.folder), {
        (y, c): (share((r[c] or "").strip() not in ("", "0", "00000", "0.0") for r in own),)
        for y, own in grouped(data.raw, lambda r: r["file_year"]).items() for c in columns}, 2)
    distinct = {tuple(v or "" for k, v in r.items() if k not in ("file_year", "row_pos", "objectid")): r for r in data.raw}.values()
    rates = {c: share(plain_text(r[c]) is not None for r in distinct) for c in cleaning.SPARSE_COLUMNS}
    check(cleaning.sparse_fill_rates(data.places.data.records), {c: (rate, rate < 0.001) for c, rate in rates.items()})


def test_places(spark, data):
    in_area = grouped([r for r in data.field if r.nbhd_id is not None], lambda r: (r.nbhd_id, r.request_category))
    check(place.agg_neighborhood_category(spark, data.folder).select("nbhd_id", "request_category", "neighborhood", "field_requests", "per_1k_per_year"), {
        (i, c): (data.areas[i].nbhd_name, len(own), len(own) / 7 / data.areas[i].population * 1000 if data.areas[i].population else None)
        for (i, c), own in in_area.items()}, 2)
    located = [r for r in data.rows if r.latitude is not None and r.longitude is not None]
    matched = sum(r.nbhd_id is not None for r in located)
    assert tuple(place.match_rate_job(spark, data.folder).first()) == (len(located), matched, matched / len(located))

    def cell(x):
        return int((Decimal(x / 0.005)).quantize(Decimal(1), ROUND_HALF_UP))

    cells = Counter((cell(r.latitude), cell(r.longitude), r.request_category) for r in data.field if r.latitude is not None)
    got = {(round(r.cell_lat / 0.005), round(r.cell_lon / 0.005), r.request_category): r.field_requests
           for r in place.hotspots(data.places.data.field, 2).collect()}
    assert got == {k: n for k, n in cells.items() if n >= 2} and got
    totals = Counter((r[0], r[1]) for r in cells.elements())
    heavy = place.heavy_hitter_cells(data.places.data.field).collect()
    least, slack = sorted(totals.values(), reverse=True)[:50][-1], 0.001 * sum(totals.values())
    found = {(round(r.cell_lat / 0.005), round(r.cell_lon / 0.005)): r.field_requests for r in heavy}
    assert len(heavy) == min(50, len(totals)) and all(0 <= totals[c] - n <= slack for c, n in found.items())
    assert {c for c, n in totals.items() if n > least + slack} <= set(found)


def test_districts_and_correlations(spark, data):
    waits = data.places.wait_ranked.collect()
    people = Counter()
    for area in data.areas.values():
        people[area.dist_num] += area.population
    check(place.agg_council_district(spark, data.folder), {
        d: (len(own), statistics.fmean(r.wait_pct for r in own), statistics.median(r.hours_to_close for r in own) / 24, people.get(d))
        for d, own in grouped([r for r in waits if r.council_district is not None], lambda r: r.council_district).items()})
    areas = place.agg_neighborhood(spark, data.folder).where("ranked_requests >= 2").collect()
    want = {}
    for measure in ("pct_poverty", "per_capita_income", "pct_renters"):
        pairs = [(r.wait_index, float(r[measure])) for r in areas if r.wait_index is not None and r[measure] is not None]
        want[measure] = (len(pairs), statistics.correlation(*zip(*pairs)))
    check(data.places.wait_poverty_correlation(2), want)


def to_six_places(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.000001"), ROUND_HALF_EVEN))


def test_area_shapes(spark, data):
    metrics = {r.nbhd_id: r for r in place.agg_neighborhood(spark, data.folder).collect()}
    loaded = {r.nbhd_id: r for r in place.load_neighborhoods_job(spark, data.folder).collect()}
    vertices = grouped(place.polygon_vertices_job(spark, data.folder).collect(), lambda r: r.part_id)
    features = {f["properties"]["nbhd_id"]: f for f in map(json.loads, (r.feature for r in data.places.geojson_features().collect()))}
    assert set(loaded) == set(features) == set(data.areas)
    n_parts = 0
    for i, area in data.areas.items():
        shape = json.loads(area.geometry)
        parts = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]
        size = x_sum = y_sum = 0.0
        for part in parts:
            for k, ring in enumerate(part):
                # Coordinates relative to the first corner keep small areas exact.
                (x0, y0), a, cx, cy = ring[0], 0.0, 0.0, 0.0
                for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                    cross = (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)
                    a, cx, cy = a + cross / 2, cx + (x1 + x2 - 2 * x0) * cross / 6, cy + (y1 + y2 - 2 * y0) * cross / 6
                sign = math.copysign(1, a) * (-1 if k else 1)
                size, x_sum, y_sum = size + sign * a, x_sum + sign * (cx + a * x0), y_sum + sign * (cy + a * y0)
        got = loaded[i]
        assert (got.neighborhood, got.council_district, got.n_parts, got.n_holes) == (
            area.nbhd_name, area.dist_num, len(parts), sum(len(p) - 1 for p in parts))
        assert got.area_deg2 == pytest.approx(size, rel=1e-6)
        assert (got.centroid_lon, got.centroid_lat) == pytest.approx((x_sum / size, y_sum / size), abs=1e-6)
        assert features[i]["geometry"] == shape
        assert features[i]["properties"]["wait_index"] == pytest.approx(metrics[i].wait_index)
        assert "per_capita_income" in features[i]["properties"]
        for k, part in enumerate(parts, start=1):
            own = sorted(vertices[f"{i}-{k}"], key=lambda r: r.point_order)
            n_parts += 1
            assert [(r.lon, r.lat) for r in own] == [(to_six_places(x), to_six_places(y)) for x, y in part[0]]
            assert {(r.neighborhood, r.wait_index) for r in own} == {(area.nbhd_name, metrics[i].wait_index)}
    assert len(vertices) == n_parts
