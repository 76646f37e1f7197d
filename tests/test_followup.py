"""Repeats, monthly gaps, backlog and survival against direct counts over the same cleaned rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from caseworks.operators import cleaning
from caseworks.plans import followup, place
from caseworks.plans.context import CaseData

MONTH_HOURS = pd.Timedelta(hours=720)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    import os

    return CaseData(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="module")
def requests(data):
    return data.requests.toPandas()


def timed(requests):
    return requests[requests.is_field_request & ~requests.flag_closed_before_created]


def test_backlog(data, requests):
    got = {(r.month, r.request_category): tuple(r)[2:] for r in followup.agg_backlog_month_end(data.spark, data.data_dir).collect()}
    months = pd.date_range(requests.created_month.min(), requests.created_month.max(), freq="MS")
    want = {}
    for category, rows in timed(requests).groupby("request_category"):
        for month in months:
            end = month + pd.offsets.MonthBegin(1)
            left = (rows.created_at < end) & ~(rows.closed_at < end)
            want[month.to_pydatetime(), category] = (
                rows.created_at.between(month, end, "left").sum(), rows.closed_at.between(month, end, "left").sum(),
                left.sum(), (left & (rows.created_at < end - MONTH_HOURS)).sum())
    assert got == want


def test_survival(data, requests):
    spark = data.spark
    types = requests[requests.is_field_request].request_type.value_counts().index[:8].tolist()
    top = spark.createDataFrame([(t,) for t in types], "request_type string")
    got = {(r.request_type, r.year): tuple(r)[2:] for r in followup.type_year_survival(data.requests, top).collect()}
    end, rows = requests.created_at.max(), timed(requests)
    groups = rows[rows.request_type.isin(types)].groupby(["request_type", "created_year"])
    assert len(got) == len(groups) > 0
    for key, group in groups:
        done = group.closed_at <= end
        hours = group.hours_to_close.where(done, (end - group.created_at).dt.total_seconds() / 3600)
        share, curve = 1.0, [(0.0, 1.0)]
        for t in sorted(set(hours[done])):
            share *= 1 - (done & (hours == t)).sum() / (hours >= t).sum()
            curve.append((t, share))
        p50, p90 = (next((t / 24 for t, s in curve[1:] if s <= level + 1e-9), None) for level in (0.5, 0.1))
        late = [s for t, s in curve if t <= 720][-1]
        assert got[key] == pytest.approx((len(group), (~done).sum(), p50, p90, late), abs=1e-9)


def test_repeats(data):
    got = {(r.address, r.request_type): tuple(r)[2:] for r in followup.agg_repeat_locations(data.spark, data.data_dir).collect()}
    rows = cleaning.clean_cases(data.table("recurring_requests"), data.lookups).where(
        "is_field_request and incident_address_1 is not null").toPandas()
    want = {}
    for key, group in rows.groupby([rows.incident_address_1.str.lower(), "request_type"]):
        times = sorted(set(group.created_at))
        run, runs, repeats = 1, [1], 0
        for before, after in zip(times, times[1:]):
            near = after - before <= MONTH_HOURS
            run, repeats = run * near + 1, repeats + near
            runs.append(run)
        if repeats:
            want[key] = (len(times), repeats, max(runs), times[0], times[-1], not group.is_closed.all())
    assert got == want


def test_repeat_limits(spark):
    start = dt.datetime(2021, 3, 1, 8)
    hours = [0, 0, 720, 1440, 2160 + 1 / 3600, 9000]
    rows = [("1 Elm St" if i % 2 else "1 ELM ST", "a", start + dt.timedelta(hours=h), i != 1) for i, h in enumerate(hours)]
    rows += [("2 Elm St", "a", start, True), ("2 Elm St", "b", start, True), (None, "a", start, True), (None, "a", start, False)]
    field = spark.createDataFrame(rows, "incident_address_1 string, request_type string, created_at timestamp_ntz, is_closed boolean")
    assert [tuple(r) for r in followup.repeat_locations(field).collect()] == [
        ("1 elm st", "a", 5, 2, 3, start, start + dt.timedelta(hours=9000), True)]
    assert followup.repeat_locations(field.limit(0)).count() == 0


def test_month_integrity(spark):
    month, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    closed = [dt.datetime(2020, 3, d, 12) for d in (5, 5, 4, 4, 6, 7)]
    rows = [("a", month, True, 1.0, c) for c in closed] + [("a", later, False, None, None), ("b", month, True, 1.0, closed[0])]
    field = spark.createDataFrame(rows, "request_type string, created_month timestamp_ntz, is_closed boolean, hours_to_close double, closed_at timestamp_ntz")
    got = followup.type_month_integrity(field, spark.createDataFrame([("a",)], "request_type string")).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [
        (month, 6, 0.0, [dt.date(2020, 3, 4), dt.date(2020, 3, 5)], 2 / 6, True), (later, 1, 1.0, [], None, True)]


def test_areas_by_year(data, requests):
    got = place.agg_neighborhood_year(data.spark, data.data_dir).toPandas()
    areas, years = data.neighborhoods.toPandas(), requests.created_year.nunique()
    assert len(got) == len(areas) * years == len(got.drop_duplicates(["nbhd_id", "year"]))
    totals = place.agg_neighborhood(data.spark, data.data_dir).toPandas().set_index("nbhd_id").field_requests.fillna(0)
    assert (got.groupby("nbhd_id").field_requests.sum() == totals.sort_index()).all()
    assert got.ranked_requests.sum() == place.wait_ranked_job(data.spark, data.data_dir).where("nbhd_id is not null").count()
    lived = got[got.population > 0]
    assert (lived.field_requests_per_1k - lived.field_requests / lived.population * 1000).abs().max() < 1e-9
