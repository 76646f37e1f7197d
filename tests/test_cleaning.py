"""The cleaned table and its per-rule jobs against the SQL statement of the cleaning rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff_frames, duck_connection
from caseworks import sql_statements
from caseworks.functions.text import clean_text
from caseworks.operators import cleaning
from caseworks.plans import cleaning_jobs, store
from caseworks.tables import Lookups, read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_cases_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = cleaning.clean_cases(read_table(spark, data_dir, "raw_requests"),
                               Lookups.load(spark, data_dir))
    want = duck_connection(data_dir).execute(sql_statements.cleaned_requests_sql()).df()
    columns = [c for c in got.columns if c in want.columns]
    assert set(cleaning.CLEAN_COLUMNS) <= set(columns)
    problems = diff_frames(got.toPandas(), want, columns, rel_tol=1e-9)
    assert not problems, problems


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_exact_repeats_keep_first_copy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = read_table(spark, data_dir, "raw_requests")
    marks = cleaning.mark_exact_duplicates(raw)
    assert marks.count() == raw.count()
    kept = marks.filter("keep")
    assert kept.count() == cleaning.distinct_records(raw).count()
    # Every dropped copy points at a kept copy that comes earlier in file order.
    dropped = marks.filter(~F.col("keep"))
    bad = dropped.filter((F.col("first_file_year") > F.col("file_year"))
                         | ((F.col("first_file_year") == F.col("file_year"))
                            & (F.col("first_row_pos") >= F.col("row_pos"))))
    assert bad.count() == 0


def test_cleaning_log_counts_add_up(spark, odd_dir):
    log = {r.step: r.rows for r in cleaning_jobs.cleaning_log_job(spark, odd_dir).collect()}
    raw_rows = read_table(spark, odd_dir, "raw_requests").count()
    assert log["load"] == raw_rows
    assert log["write"] == raw_rows - log["drop_exact_duplicates"] - log["drop_unparseable_created"]


def test_clean_job_stores_table_and_log(spark, odd_dir, scratch):
    for _ in range(2):
        table = store.clean_requests_job(spark, odd_dir, scratch)
    log = {r.step: r.rows for r in spark.read.json(f"{scratch}/cleaning_log").collect()}
    assert table.count() == log["write"]
    assert dict(table.dtypes)["created_year"] == "smallint"
    assert "created_year=2025" in os.listdir(f"{scratch}/requests")


def plain_marks(rows, columns):
    """(keep, first copy, copies) of each record by its position."""
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[c] or "" for c in columns), []).append((r["file_year"], r["row_pos"]))
    return {at: (at == min(group), *min(group), len(group)) for group in groups.values() for at in group}


@pytest.mark.parametrize("hot_records", [0, 2, 1000])
def test_marks_equal_plain_groups(spark, hot_records):
    values = ["", None, "1", ",", "1,", "a", "a ", "é"]
    rows = [(2019 + i % 3, i, str(i), values[i % 8], values[i // 8 % 8]) for i in range(200)]
    rows += [(2020, 1000 + i, None, "often", "same") for i in range(500)]
    raw = spark.createDataFrame(rows, "file_year smallint, row_pos long, objectid string, agency string, topic string")
    got = {(r.file_year, r.row_pos): tuple(r)[2:] for r in cleaning.mark_exact_duplicates(raw, hot_records).collect()}
    assert got == plain_marks([r.asDict() for r in raw.collect()], ["agency", "topic"])


def test_copies_of_a_frequent_record_are_spread(spark):
    raw = spark.range(4000).selectExpr("cast(2020 as smallint) file_year", "id row_pos", "if(id < 3000, 'often', cast(id as string)) agency")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        marks = cleaning.mark_exact_duplicates(raw).where("copies = 3000")
        tasks = [r["count"] for r in marks.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(tasks) == 3000 and max(tasks) < 1000


def test_stored_log_equals_the_log_of_one_pass(spark, odd_dir, scratch):
    store.clean_requests_job(spark, odd_dir, scratch)
    assert sorted(spark.read.json(f"{scratch}/cleaning_log").select("step_no", "step", "rows").collect()) == sorted(
        cleaning_jobs.cleaning_log_job(spark, odd_dir).select("step_no", "step", "rows").collect())


def test_records_without_copies_are_not_shuffled(spark):
    rows = [(2020, 4, "a", None), (2019, 7, "a", ""), (2019, 7, "a", ""), (2020, 1, "", "a"), (2020, 2, "b", "c"), (2020, 3, None, None)]
    raw = spark.createDataFrame(rows, "file_year smallint, row_pos long, case_summary string, agency string")
    want = [(2019, 7, 3, "a", ""), (2020, 1, 1, "", "a"), (2020, 2, 1, "b", "c"), (2020, 3, 1, "", "")]
    for most in (0, 10):
        assert sorted(map(tuple, cleaning.distinct_records(raw, most).collect())) == want
    single = raw.where("file_year = 2020")
    plan = cleaning.distinct_records(single)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and cleaning.distinct_records(single).count() == 4


def test_many_copies_are_told_by_digests(spark):
    """Extracts that overlap in most records: contents are not shuffled, and the first copies stay."""
    rows = [(2019 + i // 300, i % 300 + 1, str(i), f"type {i % 70}" if i % 7 else None, "" if i % 2 else "b") for i in range(900)]
    raw = spark.createDataFrame(rows, "file_year smallint, row_pos long, objectid string, case_summary string, agency string")
    marks = plain_marks([r.asDict() for r in raw.collect()], ["case_summary", "agency"])
    got = cleaning.distinct_records(raw, 100)
    assert {(r.file_year, r.row_pos): r.copies for r in got.collect()} == {at: m[3] for at, m in marks.items() if m[0]}
    assert sorted(got.collect()) == sorted(cleaning.grouped_records(raw).collect())
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert cleaning.first_copies(raw, 900, max_rows=0) is None


def test_white_space_runs_become_one_space(spark):
    texts = [" a\t\n b\u00a0", "a  b", "\u000b\f\r", "a b", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(clean_text("t"))
    assert [r[0] for r in df.collect()] == ["a b", "a b", None, "a b", None, None]
