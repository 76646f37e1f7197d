"""The DataFrames of one data folder, built lazily and shared by the metric jobs."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseworks.operators import cleaning
from caseworks.session import SPLIT_METHODS, checkpoint_dir, settings
from caseworks.tables import Lookups, read_table, spread_scan

# Cleaned tables and lookups already built in this process, per Spark session
# and data folder. The cleaned table is written once as Parquet in the
# session's checkpoint folder and read back, so every metric job reads the
# same stored rows instead of re-running the cleaning (a lost executor costs
# a re-read, not a recomputation of the whole lineage), and each job's scan
# reads only its own columns with its filters pushed down.
_SHARED: dict[tuple[str, str, int], dict] = {}
_LOCK = threading.RLock()


def _shared(spark: SparkSession, data_dir: str) -> dict:
    """Tables built from the present files of a folder; new, renamed or missing files start afresh."""
    files = hash(tuple(sorted(read_table(spark, data_dir, "raw_requests").inputFiles())))
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), files)
    with _LOCK:
        return _SHARED.setdefault(key, {})


class CaseData:
    """Input tables of a data folder and the cleaned request table derived from them.

    Every property is a lazy DataFrame (or a small lookup read once); jobs
    compose them, and Spark plans each job as one query. ``requests`` is
    materialised once per session and folder (see above); pass
    ``materialize=False`` to get the plain lazy plan instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return spread_scan(self.table("raw_requests"), "file_year", "row_pos")

    @cached_property
    def lookups(self) -> Lookups:
        shared = _shared(self.spark, self.data_dir)
        if "lookups" not in shared:
            shared["lookups"] = Lookups.load(self.spark, self.data_dir)
        return shared["lookups"]

    def shared_table(self, name: str, build) -> DataFrame:
        """``build()`` written once per session and folder and read back (or the plain plan)."""
        if not self.materialize:
            return build()
        shared = _shared(self.spark, self.data_dir)
        with _LOCK:
            if name not in shared:
                path = os.path.join(checkpoint_dir(self.spark),
                                    f"caseworks-{name}-{uuid.uuid4().hex}")
                with settings(self.spark, SPLIT_METHODS):
                    build().write.mode("errorifexists").option("compression", "zstd").parquet(path)
                shared[name] = self.spark.read.parquet(path)
            return shared[name]

    @contextmanager
    def sharing(self, **tables: DataFrame) -> Iterator[None]:
        """Let all jobs on this folder read the given tables, and build what they share from them."""
        shared = _shared(self.spark, self.data_dir)
        with _LOCK:
            before = dict(shared)
            shared.clear()
            shared.update({k: v for k, v in before.items() if k in ("lookups", "records")}, **tables)
            try:
                yield
            finally:
                shared.clear()
                shared.update(before)

    @cached_property
    def records(self) -> DataFrame:
        """The raw records without exact repeats, each with its number of copies.

        First copies can lie in few of the files, so that their scan is spread like the raw one.
        """
        return spread_scan(self.shared_table("records", lambda: cleaning.distinct_records(self.raw)))

    @cached_property
    def requests(self) -> DataFrame:
        """The cleaned request table (fixed columns)."""
        return self.shared_table("requests", lambda: cleaning.cleaned_requests(self.records, self.lookups))

    def share_requests(self, table: DataFrame) -> None:
        """Let later jobs read a cleaned table that this session has stored, unless they have one."""
        with _LOCK:
            _shared(self.spark, self.data_dir).setdefault("requests", table.select(*cleaning.CLEAN_COLUMNS))

    @property
    def field(self) -> DataFrame:
        return self.requests.filter(F.col("is_field_request"))

    @property
    def field_closed(self) -> DataFrame:
        return self.field.filter(F.col("is_closed") & F.col("hours_to_close").isNotNull())

    @cached_property
    def neighborhoods(self) -> DataFrame:
        return self.table("neighborhoods")
