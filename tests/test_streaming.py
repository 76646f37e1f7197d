"""Streaming intake: stop, restart and replay give the batch cleaning's rows, each once."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from caseworks.operators import cleaning
from caseworks.session import settings
from caseworks.streaming import intake
from caseworks.tables import Lookups, read_table


def land(df, landing, seq):
    tmp = os.path.join(landing, "_staging", str(seq))
    df.coalesce(1).write.parquet(tmp)
    name = next(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    os.rename(os.path.join(tmp, name), os.path.join(landing, f"{seq:03d}.parquet"))


def run_clean(spark, landing, schema, lookups, out, ckpt):
    intake.start_clean_intake(intake.raw_stream(spark, landing, schema), lookups,
                              out, ckpt).awaitTermination()


def run_daily(spark, out, daily, ckpt):
    intake.start_daily_intake(intake.clean_intake_stream(spark, out), daily, ckpt).awaitTermination()


def test_stream_restart_and_replay(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "raw_requests")
    lookups = Lookups.load(spark, odd_dir)
    years = sorted(r.file_year for r in raw.select("file_year").distinct().collect())
    cut1, cut2 = years[len(years) // 3], years[2 * len(years) // 3]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    daily, dckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "dckpt")

    land(raw.filter(F.col("file_year") < cut1), landing, 0)
    land(raw.filter((F.col("file_year") >= cut1) & (F.col("file_year") < cut2)), landing, 1)
    run_clean(spark, landing, raw.schema, lookups, out, ckpt)
    run_daily(spark, out, daily, dckpt)

    # Later records arrive after a stop; then the last batch's commit is lost,
    # as when a job dies after writing, so restarting replays that batch.
    land(raw.filter(F.col("file_year") >= cut2), landing, 2)
    run_clean(spark, landing, raw.schema, lookups, out, ckpt)
    run_daily(spark, out, daily, dckpt)
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_clean(spark, landing, raw.schema, lookups, out, ckpt)
    run_daily(spark, out, daily, dckpt)

    got = intake.read_clean_intake(spark, out)
    want = cleaning.clean_cases(raw, lookups).select(*intake.INTAKE_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    counts = intake.read_daily_intake(spark, daily)
    day = F.to_date("created_at")
    expected = want.groupBy(day.alias("created_date"), "request_category").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if("is_field_request").alias("field_requests"),
        F.count_if(F.to_date("closed_at") == day).alias("closed_same_day"))
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0

    quarantined = intake.read_quarantine(spark, out)
    unparsed = cleaning.cleaned_records(raw, lookups).filter(F.col("created_at").isNull())
    assert quarantined.count() == unparsed.count()


def test_new_checkpoint_on_an_old_folder_is_an_error(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "raw_requests")
    lookups = Lookups.load(spark, odd_dir)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "clean")
    os.makedirs(landing)
    land(raw.limit(20), landing, 0)
    run_clean(spark, landing, raw.schema, lookups, out, os.path.join(scratch, "ckpt"))
    rows = intake.read_clean_intake(spark, out).count()
    with pytest.raises(StreamingQueryException, match="another stream"):
        run_clean(spark, landing, raw.schema, lookups, out, os.path.join(scratch, "new"))
    run_clean(spark, landing, raw.schema, lookups, out, os.path.join(scratch, "ckpt"))
    assert intake.read_clean_intake(spark, out).count() == rows > 0


def test_seen_records_are_kept_on_disk(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "raw_requests")
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    land(raw.limit(20), landing, 0)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    run_clean(spark, landing, raw.schema, Lookups.load(spark, odd_dir), os.path.join(scratch, "clean"), ckpt)
    assert spark.conf.get(provider) == before
    with open(os.path.join(ckpt, "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_state_has_no_more_stores_than_tasks_run_at_once(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "raw_requests")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "clean")
    os.makedirs(landing)
    land(raw.limit(20), landing, 0)
    slots = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(slots + 9)}):
        run_clean(spark, landing, raw.schema, Lookups.load(spark, odd_dir), out, os.path.join(scratch, "ckpt"))
        run_daily(spark, out, os.path.join(scratch, "daily"), os.path.join(scratch, "dckpt"))
    for checkpoint in ("ckpt", "dckpt"):
        stores = [n for n in os.listdir(os.path.join(scratch, checkpoint, "state", "0")) if n.isdigit()]
        assert len(stores) == slots
