"""Quantiles and wait percentiles against plain lists, and a large group in several tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from caseworks.operators import ranking


def quantile(values, p):
    at = p * (len(values) - 1)
    low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
    return low + (high - low) * (at - int(at))


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(6)
    return {"large": [rng.choice([0.0, rng.expovariate(0.01), rng.randint(-40, 40) / 4]) for _ in range(4000)],
            None: [rng.random() for _ in range(9)], "one": [2.5], "same": [0.0] * 5, "none": []}


@pytest.fixture(scope="module")
def rows(spark, groups):
    return spark.createDataFrame([(g, i, v) for g, values in groups.items() for i, v in enumerate([*values, None])],
                                 "name string, i int, hours double")


def test_exact_quantiles(rows, groups):
    probs = {"p0": 0.0, "p37": 0.37, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {r.name: r for r in ranking.exact_quantiles(rows, ["name"], "hours", probs, "n").collect()}
    assert set(got) == {g for g, values in groups.items() if values}
    for name, row in got.items():
        assert row.n == len(groups[name])
        assert [row[p] for p in probs] == pytest.approx([quantile(sorted(groups[name]), p) for p in probs.values()])


def test_wait_percentiles(rows, groups):
    got = ranking.wait_percentiles(rows.where("name = 'large'"), ["name"], "hours").where("hours is not null").collect()
    values = groups["large"]
    for r in random.Random(1).sample(got, 300):
        lower, up_to = sum(v < r.hours for v in values), sum(v <= r.hours for v in values)
        assert r.wait_pct == pytest.approx((lower / (len(values) - 1) + up_to / len(values)) / 2)


def test_several_tasks_rank_a_large_group(spark, rows):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = ranking.value_counts_ranked(rows.where("name = 'large'"), ["name"], "hours")
        shares = ranked.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(shares) > 3 and max(r["count"] for r in shares) < 0.5 * sum(r["count"] for r in shares)


def test_only_values_around_a_quantile_are_counted(spark):
    df = spark.range(20_000).select((F.col("id") % 2).alias("g"), (F.col("id") / 7).alias("v"))
    fine = ranking.value_range(F.col("v"), ranking.FINE_RANGES_PER_DOUBLING)
    ranges = df.groupBy("g", fine.alias("_range")).agg(F.count("*").alias("_times"))
    middle = F.floor(F.col("_size") / 2)
    needed = (middle >= F.col("_lower")) & (middle < F.col("_lower") + F.col("_in_range"))
    assert 0 < ranking.value_counts_ranked(df, ["g"], "v", needed=needed, range_counts=ranges).count() < 1_000
    got = ranking.exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, range_counts=ranges)
    want = ranking.exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9})
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
