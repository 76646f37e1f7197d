"""Round trip of made-up pages through archives with one gzip member for each record."""

import base64
import glob
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from caseworks.llm.storage import stored
from caseworks.llm.warc import discard_streams, normalise, read_records, write_archives, write_streams

SCHEMA = "page_id long, url string, html string, record_type string"
PAGES = [(5, "http://a", "<p>é</p>", "x"), (2, "http://b", "<p>é</p>", None), (9, None, None, "x"), (7, "http://c\r\nX: y", "", "x"),
         (1, "http://d", "a\r\n\r\nWARC/1.1\r\n" * 3, "x"), (3, "http://e", "long " * 500_000, "x"), (4, "http://f", "long " * 500_000, "x")]


def test_round_trip(spark, scratch):
    folder = f"file://{scratch}/archives"
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), folder)
    first = {}
    for page, _, html, _ in sorted(PAGES):
        first.setdefault(html or "", page)
    want = {}
    for page, _, html, _ in PAGES:
        payload = (html or "").encode()
        kind = ("response", None) if first[html or ""] == page else ("revisit", first[html or ""])
        want[page] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind)
    got = {r.page_id: tuple(r)[1:] for r in read_records(index, folder).collect()}
    assert got == want
    # Any record can be read alone, and the whole file is an ordinary gzip file.
    for r in index.collect():
        with open(f"{scratch}/archives/{r.archive}", "rb") as file:
            file.seek(r.start)
            assert f"<urn:page:{r.page_id}>".encode() in gzip.decompress(file.read(r.length))
    whole = [gzip.open(f).read() for f in glob.glob(f"{scratch}/archives/records-*.warc.gz")]
    assert sum(x.count(b"WARC-Record-ID") for x in whole) == len(PAGES)


def test_normaliser_runs_again_and_in_many_tasks(spark, scratch):
    folder = f"file://{scratch}/archives"
    os.makedirs(f"{scratch}/archives")
    pages = spark.createDataFrame([(i, "http://a", f"<p>{i % 50}</p>", "x") for i in range(200)], SCHEMA).repartition(8)
    streams = stored(write_streams(pages, folder), "streams")
    index = normalise(streams, folder)
    # Spark computes the index anew each time, as it does after an executor is lost.
    for _ in range(2):
        assert sorted(r.page_id for r in index.collect()) == list(range(200))
    assert index.groupBy(F.spark_partition_id()).count().count() > 2
    discard_streams(streams, folder)
    discard_streams(streams, folder)
    assert not glob.glob(f"{scratch}/archives/stream-*")


def test_odd_rows(spark, scratch):
    folder = f"file://{scratch}/archives"
    rows = [(None, None, "same", "x"), (3, None, "same", "x"), (3, None, "same", "x")]
    got = read_records(write_archives(spark.createDataFrame(rows, SCHEMA), folder), folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [
        (0, "revisit", 3), (3, "response", 0), (3, "revisit", 3)]


def test_empty_table(spark, scratch):
    folder = f"file://{scratch}/archives"
    assert read_records(write_archives(spark.createDataFrame([], SCHEMA), folder), folder).count() == 0
