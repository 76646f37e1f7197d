"""Files that hold rows in order when they are read in sequence."""

from __future__ import annotations

import json
import os
import random

from pyspark.sql import functions as F

from caseworks.operators.ordering import given_order, write_in_order


def in_sequence(path):
    rows, sizes = [], []
    for name in sorted(n for n in os.listdir(path) if n.endswith(".json")):
        with open(os.path.join(path, name)) as f:
            own = [json.loads(line) for line in f]
        rows, sizes = rows + own, sizes + [len(own)]
    return rows, sizes


def test_files_in_order_with_nulls_last_and_a_given_order(spark, scratch):
    rng = random.Random(3)
    days = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    rows = [(i, rng.choice([*days, "?"]), rng.choice([None, *range(50)])) for i in range(5000)]
    df = spark.createDataFrame(rows, "i int, day string, n int").repartition(6)
    order = spark.createDataFrame([(d, k) for k, d in enumerate(days)], "day string, position int")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_in_order(given_order(df, "day", order), scratch, "position", F.desc_nulls_last("n"), "i", format="json")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    got, sizes = in_sequence(scratch)
    want = sorted(rows, key=lambda r: ((days + ["?"]).index(r[1]), r[2] is None, -(r[2] or 0), r[0]))
    assert [(r["i"], r["day"], r.get("n")) for r in got] == want
    assert len(sizes) > 3 and max(sizes) < len(rows) / 2
