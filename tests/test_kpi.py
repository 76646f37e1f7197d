"""Headline metrics against the metric tables, and their display text."""

from __future__ import annotations

import pytest

from caseworks.plans import channel, kpi, place


def test_display_text(spark):
    rows = [(1, 12_600.0, "count"), (2, 0.125, "share"), (3, 0.0512, "change"), (4, 7.0, "count"), (5, None, "share")]
    shown = kpi.display_value(spark.createDataFrame(rows, "metric_no int, value double, unit string")).collect()
    assert [r.display for r in sorted(shown)] == ["13K", "13%", "+5.1%", "7", None]


def test_labels_mark_gaps(spark):
    rows = [("a", 2020, 0.905, False), ("a", 2021, 0.9, True)]
    labelled = kpi.benchmark_label(spark.createDataFrame(
        rows, "request_type string, year smallint, share_within_2019_p90 double, record_gap boolean"))
    assert {r.year: r.label for r in labelled.collect()} == {2020: "91%", 2021: "gap"}
