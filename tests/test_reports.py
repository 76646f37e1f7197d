"""Report and dashboard tables on small metric tables with known answers."""

from __future__ import annotations

import os

import pytest

from caseworks.plans import demand, reports


def test_contact_mix(spark, odd_dir):
    rows = reports.contact_mix_job(spark, odd_dir).collect()
    yearly = {r.year: r for r in demand.agg_yearly(spark, odd_dir).collect()}
    assert len(rows) == 6 * len(yearly) > 0
    for year, counts in yearly.items():
        parts = {r.outcome: r for r in rows if r.year == year}
        assert parts["Field requests"].contacts == counts.field_requests
        assert sum(r.contacts for r in parts.values()) == counts.contacts
        assert sum(r.share_of_contacts for r in parts.values()) == pytest.approx(1)


def test_civic_questions(spark):
    rows = [("Parks", "Parks & Trees", 9, 1, 0.25), ("OOJ", "Parks & Trees", 8, 1, 0.1), ("Other", None, 7, 1, 0.1),
            ("Siren", reports.SAFETY_CATEGORY, 6, 1, 0.1), ("other", None, 5, 0, 0.5)]
    found = reports.civic_deflection(spark.createDataFrame(
        rows, "request_type string, request_category string, answered_calls_7y long, answered_calls_2025 long, "
              "share_of_all_phone_contacts double")).collect()
    assert {tuple(r) for r in found} == {("Parks", 9, 1, 0.25, 0.75), ("other", 5, 0, 0.5, 0.75)}


def test_report_tables_in_days(spark):
    types = spark.createDataFrame(
        [("a", 2020, "c", "g", 5, 4, 1, 12.0, None, 48.0, 0.5, True), ("a", 2021, "c", "g", 5, 4, 1, 24.0, 36.0, 48.0, 0.5, False)],
        "request_type string, year smallint, request_category string, agency string, requests long, closed long, open_in_file long, "
        "p50_hours double, p90_hours double, p90_hours_2019 double, share_within_2019_p90 double, record_gap boolean")
    assert [tuple(r)[4:] for r in reports.kpi_by_type(types).collect()] == [
        (5, 4, 1, 0.5, None, 2.0, 0.5, "gap"), (5, 4, 1, 1.0, 1.5, 2.0, 0.5, "")]
    agencies = spark.createDataFrame([("g", 2020, 600, 12.0, None, 0.1)], "agency string, year smallint, field_requests long, "
                                     "p50_hours double, p90_hours double, share_open_in_file double")
    assert [tuple(r) for r in reports.kpi_by_agency(agencies).collect()] == [("g", 2020, 600, 0.5, None, 0.1)]


def test_findings(spark):
    hours = spark.createDataFrame([(4, 0, 6), (5, 0, 1), (6, 3, 1)], "dow smallint, hour smallint, field_requests long")
    summary = spark.createDataFrame([("a", 2.0, 8.0, 0.5, 0.5), ("b", 0.0, 8.0, 0.5, 0.0)], "request_type string, p50_days double, "
                                    "p90_days double, share_closed_within_1h double, share_closed_after_30d double")
    seasons = spark.createDataFrame([("c", 7, 1.5), ("c", 3, 1.5), ("c", 1, 0.2)], "request_category string, month_of_year int, seasonal_index double")
    speed = spark.createDataFrame([("a", 2.0, 3.0), ("b", 0.0, 1.0)], "request_type string, phone_p50_hours double, app_p50_hours double")
    got = {(r.measure, r.item): r.value for r in reports.findings_numbers(hours, summary, seasons, speed).collect()}
    assert got == {("weekend_share", ""): 0.25, ("p90_to_p50", "a"): 4.0, ("p90_to_p50", "b"): None, ("split_score", "a"): 0.25,
                   ("split_score", "b"): 0.0, ("peak_month", "c"): 3.0, ("peak_seasonal_index", "c"): 1.5,
                   ("app_to_phone", "a"): 1.5, ("app_to_phone", "b"): None}


def test_trend_keeps_the_largest_categories(spark):
    monthly = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 3), ("d", 9)], "request_category string, field_requests long")
    assert {r[0] for r in reports.monthly_trend(monthly, 2).collect()} == {"a", "d"}


def test_dashboard_writes_each_sheet(spark, small_dir, scratch):
    rows = reports.dashboard_datasets(spark, small_dir, scratch).toPandas()
    assert not rows.duplicated(["sheet", "item", "period", "measure"]).any()
    assert len([d for d in os.listdir(scratch) if os.path.exists(os.path.join(scratch, d, "_SUCCESS"))]) == 8
    assert set(rows[rows.sheet == "KPI tiles"].item) == {"2", "3", "5", "8", "10"}
    assert rows[rows.sheet == "Monthly trend"].item.nunique() <= reports.TREND_CATEGORIES
    assert rows[rows.sheet == "Channel share"].period.str.fullmatch("[0-9]{4}").all()
