"""Row-level cleaning rules on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseworks.functions.labels import matches
from caseworks.functions.places import coordinate_reason, grid_cell, to_finite_double
from caseworks.functions.text import clean_text, normalize_district, normalize_zip, yes_no
from caseworks.functions.timestamps import (business_day_number, hours_between, month_start,
                                            parse_local_timestamp)
from caseworks.operators.cleaning import request_id


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_column(spark, ["  a \t b\n", "   ", None, " x ", "a\r\n\r\nb", "ok"],
                     clean_text)
    assert got == ["a b", None, None, "x", "a b", "ok"]


def test_normalize_zip(spark):
    got = one_column(spark, ["80202-1234", "00000", "8020", None, " 80202", "80203.0", "abcde"],
                     normalize_zip)
    assert got == ["80202", None, None, None, None, "80203", None]


def test_normalize_district(spark):
    got = one_column(spark, ["3.0", "12", "0", "x", "2.5", "11", None, "-1", "7d", "0x1p3"],
                     lambda c: normalize_district(c, 11))
    assert got == [3, None, None, None, None, 11, None, None, None, None]


def test_yes_no(spark):
    assert one_column(spark, ["Y", "N", "y", "", None], yes_no) == [True, False, None, None, None]


def test_parse_local_timestamp(spark):
    values = ["3/26/2021 12:01:28 PM", "03/26/2021 12:01:28 AM", "2021-03-26 13:01:28",
              "2021-03-26T13:01:28", "2021-02-30 10:00:00", "", "abc", None,
              "2021-03-14 02:30:00", "13/01/2021 1:00:00 PM", "2021-03-26 13:01:28 trailing"]
    got = one_column(spark, values, parse_local_timestamp)
    assert got == [
        dt.datetime(2021, 3, 26, 12, 1, 28), dt.datetime(2021, 3, 26, 0, 1, 28),
        dt.datetime(2021, 3, 26, 13, 1, 28), dt.datetime(2021, 3, 26, 13, 1, 28),
        None, None, None, None,
        # A wall-clock time inside a daylight-saving gap is kept as written.
        dt.datetime(2021, 3, 14, 2, 30, 0), None, None,
    ]


def test_usual_times_are_read_by_position(spark):
    """The usual form gives what the general pattern gives for the same time written in another form."""
    usual = ["02/29/2020 12:00:00 AM", "12/31/2021 12:59:59 PM", "01/05/2019 01:02:03 PM", "11/30/2024 11:00:09 AM", "02/30/2020 01:00:00 PM"]
    other = ["2020-02-29 00:00:00", "2021-12-31 12:59:59", "2019-01-05 13:02:03", "2024-11-30 11:00:09", "2020-02-30 13:00:00"]
    got = one_column(spark, usual, parse_local_timestamp)
    assert got == one_column(spark, other, parse_local_timestamp) and got[-1] is None and None not in got[:-1]


def test_patterns_match_as_regular_expressions(spark):
    texts = ["tow truck", "stowed", "trash cart", "carton", "swm cart", "my swm", "signs", "signal", "other", "another", "non-emergency", "a|b", "", None]
    patterns = ["parking|\\btow", "^swm\\b|\\bcart\\b", "\\bsigns?\\b", "^other$|truck", "non.?emergen", "(a|b)x|cart", "[a|b]", "a\\|b", "x|"]
    for pattern in patterns:
        assert one_column(spark, texts, lambda c: matches(c, pattern)) == one_column(spark, texts, lambda c: c.rlike(pattern)), pattern


def test_request_ids_are_padded(spark):
    df = spark.createDataFrame([(2020, 7), (2021, 999_999), (2021, 1_234_567), (2022, 0)], "y smallint, p long")
    assert [r[0] for r in df.select(request_id(F.col("y"), F.col("p"))).collect()] == ["2020-000007", "2021-999999", "2021-1234567", "2022-000000"]


def test_hours_and_month(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 10), dt.datetime(2021, 1, 2, 12, 30)),
         (dt.datetime(2021, 1, 5), dt.datetime(2021, 1, 4)), (dt.datetime(2021, 1, 5), None)],
        "a timestamp_ntz, b timestamp_ntz")
    got = [tuple(r) for r in df.select(hours_between(F.col("a"), F.col("b")),
                                       month_start(F.col("a"))).collect()]
    assert got == [(26.5, dt.datetime(2021, 1, 1)), (-24.0, dt.datetime(2021, 1, 1)),
                   (None, dt.datetime(2021, 1, 1))]


def test_coordinates(spark):
    rows = [("39.7", "-104.9"), ("0", "-104.9"), ("39.7", "39.7"), ("41.0", "-104.9"),
            ("NaN", "-104.9"), ("x", "y"), (None, "-104.9"), ("39.60", "-105.12"), ("39.7f", "-104.9")]
    df = spark.createDataFrame(rows, "lat string, lon string")
    got = [r[0] for r in df.select(coordinate_reason(to_finite_double(F.col("lat")),
                                                     to_finite_double(F.col("lon")))).collect()]
    assert got == ["ok", "missing", "copy", "outside", "missing", "missing", "missing", "ok", "missing"]


def test_grid_cell(spark):
    got = one_column(spark, [39.7501, -104.9874, 0.0025], grid_cell, "double")
    assert [round(x, 6) for x in got] == [39.75, -104.985, 0.005]


def test_business_day_number_matches_counting(spark):
    start = dt.date(2019, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 400)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(business_day_number(F.col("d"), start)).collect()]
    count, want = 0, []
    for d in days:
        count += d.weekday() < 5
        want.append(count)
    assert got == want
