"""Reading the input tables and the small lookup tables the cleaning rules use."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

# Largest lookup table the library turns into an in-expression map or rule
# list. Lookup tables are configuration (tens of rows); anything larger is a
# data error and is rejected rather than shipped to every task.
MAX_LOOKUP_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder, by name."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan over all task slots when it reads as fewer splits than half of them.

    A table stored as one large row group is read by one task, and every
    row-level step after it runs in that task. Listing a scan's splits plans
    the query without running it; when at least half of the task slots have a
    split (any large table), the scan is returned unchanged, as a shuffle of
    whole rows would cost more than the idle slots.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys) if keys else df.repartition(slots)


def collect_bounded(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list[Row]:
    """Collect a lookup table after proving it has at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lookup table has more than {limit} rows; refusing to collect it")
    return rows


@dataclass(frozen=True)
class Lookups:
    """The cleaning rules, read once on the driver from the lookup tables."""

    status_groups: dict[str, str]
    agency_renames: dict[str, str]
    status_renames: dict[str, str]
    category_rules: list[tuple[int, str, str]]  # (priority, category, pattern)
    agency_fallback: dict[str, str]
    published_targets: dict[str, int]

    @classmethod
    def from_frames(cls, status_labels: DataFrame, label_renames: DataFrame,
                    category_rules: DataFrame, agency_fallback: DataFrame,
                    published_targets: DataFrame | None = None) -> "Lookups":
        renames = collect_bounded(label_renames.select("field", "source_value", "target_value"))
        rules = collect_bounded(category_rules.select("priority", "category", "pattern"))
        targets = {}
        if published_targets is not None:
            targets = {r.request_type: int(r.los_business_days) for r in collect_bounded(
                published_targets.select("request_type", "los_business_days"))}
        return cls(
            status_groups={r.case_status: r.status_group for r in collect_bounded(
                status_labels.select("case_status", "status_group"))},
            agency_renames={r.source_value: r.target_value for r in renames if r.field == "agency"},
            status_renames={r.source_value: r.target_value for r in renames if r.field == "case_status"},
            category_rules=sorted((int(r.priority), r.category, r.pattern) for r in rules),
            agency_fallback={r.agency: r.category for r in collect_bounded(
                agency_fallback.select("agency", "category"))},
            published_targets=targets,
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        def read(name: str) -> DataFrame:
            return read_table(spark, data_dir, name)

        return cls.from_frames(read("status_labels"), read("label_renames"), read("category_rules"),
                               read("agency_fallback"), read("published_targets"))
