"""Overdue requests, benchmark changes and standard types against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from caseworks.plans import goals
from caseworks.plans.request_types import standard_types


def test_overdue_requests(spark):
    at = lambda *a: dt.datetime(*a)
    rows = [("1", "goal", "A", at(2025, 3, 7, 23, 0), 2025, False), ("2", "goal", "A", at(2025, 3, 10, 1, 0), 2025, False),
            ("3", "hours", None, at(2025, 3, 11, 11, 30), 2025, False), ("4", "hours", "B", at(2025, 3, 11, 13, 0), 2025, False),
            ("5", "other", "B", at(2020, 1, 1, 0, 0), 2020, False), ("6", "goal", "B", at(2020, 1, 1, 0, 0), 2020, True),
            ("7", "now", "B", at(2025, 3, 10, 0, 0), 2025, False)]
    field = spark.createDataFrame(rows, "request_id string, request_type string, agency string, created_at timestamp_ntz, created_year smallint, is_closed boolean")
    latest = spark.createDataFrame([(at(2025, 3, 12, 12, 0),)], "t timestamp_ntz")
    targets = spark.createDataFrame([("goal", 2), ("now", 0)], "request_type string, los_business_days int")
    benchmark = spark.createDataFrame([("hours", 24.0), ("goal", 1.0)], "request_type string, p90_hours_2019 double")
    integrity = spark.createDataFrame([("hours", 2025, True)], "request_type string, year smallint, record_gap boolean")
    got = {r.request_id: tuple(r)[4:] for r in goals.overdue(field, latest, targets, benchmark, integrity).collect()}
    # Friday to Wednesday are three business days; from Monday it is two, no more than the goal.
    assert got == {"1": ("published", 2.0, 3.0, 1.5, False), "3": ("benchmark", 24.0, 24.5, 24.5 / 24, True), "7": ("published", 0.0, 2.0, None, False)}


def test_benchmark_change(spark, small_dir):
    rng = random.Random(4)
    rows = [(y, t, rng.randint(1, 99), rng.random(), rng.random() < 0.2) for y in range(2019, 2024) for t in "abcdef" if rng.random() < 0.9]
    df = spark.createDataFrame(rows, "year smallint, request_type string, requests long, share_within_2019_p90 double, record_gap boolean")
    good = {(y, t): (n, s) for y, t, n, s, gap in rows if not gap}
    pairs, want = defaultdict(list), {}
    for y, t in good:
        if (y - 1, t) in good:
            pairs[y].append(t)
    for y, types in pairs.items():
        n0, n1 = (sum(good[k, t][0] for t in types) for k in (y - 1, y))
        average0, average1 = (sum(good[k, t][0] * good[k, t][1] for t in types) / n for k, n in ((y - 1, n0), (y, n1)))
        for t in types:
            (r0, s0), (r1, s1) = good[y - 1, t], good[y, t]
            w0, w1 = r0 / n0, r1 / n1
            want[y, t] = (s0, s1, (s1 - s0) * (w0 + w1) / 2, (w1 - w0) * (s0 + s1 - average0 - average1) / 2, average1 - average0)
    got = {(r.year, r.request_type): tuple(r)[2:] for r in goals.benchmark_change(df).collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(v) for k, v in want.items())
    for y in pairs:
        assert sum(v[2] + v[3] for k, v in got.items() if k[0] == y) == pytest.approx(got[y, pairs[y][0]][4])
    sums = defaultdict(float)
    for r in goals.explain_benchmark_change(spark, small_dir).collect():
        sums[r.year, r.total_change] += r.service_effect + r.mix_effect
    assert all(total == pytest.approx(change, abs=1e-9) for (_, change), total in sums.items())


def test_overdue_job(spark, small_dir):
    rows = goals.overdue_requests(spark, small_dir).collect()
    assert rows and len({r.request_id for r in rows}) == len(rows) and all(r.waited > r.goal for r in rows)


def plain_standards(types, least):
    words = {t: " ".join(re.findall(r"[^\W_]+", t)).lower().split() for t in types}
    forms, total = Counter(), sum(types.values())
    for t, n in types.items():
        forms[tuple(words[t])] += n
    standard = {f for f, n in forms.items() if f and n * least >= total}
    name = {f: min((-types[t], t) for t in types if tuple(words[t]) == f)[1] for f in standard}
    result = {}
    for t, n in types.items():
        fits = [f for f in standard if tuple(words[t][:len(f)]) == f]
        result[t] = (name[max(fits, key=len)] if fits else None, n)
    return result


def test_standard_types(spark):
    types = {"Pothole": 50, "pothole ": 50, "POTHOLE!": 2, "Pothole - Main St": 1, "Pothole Repair": 30, "pothole_repair": 4, "Pothole Repair near 5th": 1,
             "Potholes": 1, "---": 30, "": 5, "Árbol caído": 20, "árbol CAÍDO (2)": 1, "(blank)": 10, "x " * 5000: 1, "Graffiti": 1}
    requests = spark.createDataFrame([(t,) for t, n in types.items() for _ in range(n)], "request_type string")
    got = {r.request_type: (r.standard_type, r.requests) for r in standard_types(requests, 20).collect()}
    assert got == plain_standards(types, 20)
    assert standard_types(requests.where("false")).count() == 0
