"""Sketched quantiles and distinct counts against exact ones, whole and after a refresh of one year."""

from __future__ import annotations

import bisect
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caseworks.plans import sketches

SCHEMA = ("created_year smallint, created_month string, request_type string, request_category string, is_field_request boolean, "
          "is_closed boolean, hours_to_close double, incident_address_1 string")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = []
    for i in range(40_000):
        year, kind = rng.choice([2020, 2021, 2021, 2022]), rng.choice(["a", "a", "a", "b"])
        closed = rng.random() < 0.9
        made.append((year, f"{year}-{rng.randint(1, 12):02d}", kind, kind.upper(), rng.random() < 0.8, closed,
                     rng.choice([0.0, rng.expovariate(0.02)]) if closed else None, f"{rng.randint(1, 9000)} Main" if i % 9 else None))
    return made + [(2022, "2022-01", "rare", "R", True, True, 3.5, None)]


def hours_by_group(rows, key):
    groups = defaultdict(list)
    for r in rows:
        if r[4] and r[6] is not None:
            groups[key(r)].append(r[6])
    return {k: sorted(v) for k, v in groups.items()}


def check_quantiles(got, want, key):
    assert {key(r) for r in got} == set(want)
    for r in got:
        values = want[key(r)]
        assert r.closed == len(values)
        for value, share in ((r.p50_hours, 0.5), (r.p90_hours, 0.9)):
            low, high = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
            assert low < high and low / len(values) - 0.01 <= share <= high / len(values) + 0.01 + 1 / len(values)


def check_addresses(got, rows, key):
    want = defaultdict(set)
    for r in rows:
        want[key(r)] |= {r[7]} - {None}
    assert {tuple(g)[:-2]: g.requests for g in got} == {k: sum(key(r) == k for r in rows) for k in want}
    for g in got:
        exact = len(want[tuple(g)[:-2]])
        assert abs(g.addresses - exact) <= (0.05 * exact if exact > 1000 else 50)


def test_any_span_from_stored_months(spark, rows, scratch):
    path = os.path.join(scratch, "sketches")
    requests = spark.createDataFrame(rows, SCHEMA)
    sketches.store_sketches(requests.where("created_year < 2022"), path)
    # The last year comes later, first in part and then whole; other years are not read again.
    for part in (requests.where("created_year = 2022").limit(50), requests.where("created_year = 2022")):
        sketches.store_sketches(part, path)
    times = spark.read.parquet(os.path.join(path, "close_times"))
    got = sketches.quantiles(times, "request_type", "year", p50_hours=0.5, p90_hours=0.9).collect()
    check_quantiles(got, hours_by_group(rows, lambda r: (r[2], r[0])), lambda r: (r.request_type, r.year))
    span = sketches.quantiles(times.where("month between '2020-07' and '2021-06'"), "request_type", p50_hours=0.5, p90_hours=0.9)
    inside = [r for r in rows if "2020-07" <= r[1] <= "2021-06"]
    check_quantiles(span.collect(), hours_by_group(inside, lambda r: r[2]), lambda r: r.request_type)
    addresses = spark.read.parquet(os.path.join(path, "addresses"))
    check_addresses(sketches.distinct_addresses(addresses, "year", "request_category").collect(), rows, lambda r: (r[0], r[3]))
    check_addresses(sketches.distinct_addresses(addresses, "request_category").collect(), rows, lambda r: (r[3],))


def test_jobs_keep_types_and_groups(spark, small_dir):
    times = sketches.approx_percentiles_by_type_year(spark, small_dir)
    assert dict(times.dtypes) == {"request_type": "string", "year": "smallint", "closed": "bigint", "p50_hours": "double", "p90_hours": "double"}
    assert times.count() > 0
    places = sketches.approx_distinct_addresses(spark, small_dir)
    assert dict(places.dtypes) == {"year": "smallint", "request_category": "string", "requests": "bigint", "addresses": "bigint"}
    assert places.where(F.col("addresses") > F.col("requests") + 50).count() == 0
