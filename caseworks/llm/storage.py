"""Reading the corpus tables and storing intermediate tables on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# While intermediate tables are written, shuffle files go as soon as a query
# ends, and batches for Python tasks are bounded in bytes, so that long texts
# don't add up in a worker.
_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder in spark.checkpoint.dir; a local session without one gets its own."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        folder = "file://" + tempfile.mkdtemp(prefix="caseworks-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


@contextmanager
def writing_settings(spark: SparkSession):
    """Settings of queries that write intermediate tables; earlier ones return afterwards."""
    before = {key: spark.conf.get(key, None) for key in _WRITING}
    for key, value in _WRITING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    with writing_settings(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, column: str, n_values: int, label: str) -> DataFrame:
    """``df`` stored in buckets of ``column``: later steps that group by it need no shuffle of these rows."""
    spark = df.sparkSession
    name = f"{label}_{uuid.uuid4().hex}"
    buckets = min(n_values, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with writing_settings(spark):
        df.write.bucketBy(buckets, column).option("path", f"{shared_folder(spark)}/{name}").saveAsTable(name)
    rows = spark.table(name)
    # The files stay; only their entry in the catalog goes.
    spark.sql(f"DROP TABLE {name}")
    return rows
