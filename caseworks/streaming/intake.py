"""Continuous intake: clean raw extract records as they stream in, and keep daily counts.

Two chained streaming queries, each with its own checkpoint:

* ``start_clean_intake`` reads raw records as a stream. A streaming
  aggregation keyed on the record content keeps, per distinct record, its
  earliest file position and the micro-batch that first saw it. The state
  lives in the state store, so an exact repeat is recognised however far
  apart the copies arrive, and partial aggregation folds hot repeats before
  the shuffle. Each micro-batch's first sightings are cleaned with the same
  column rules as the batch cleaning and written under ``batch_id=N``;
  records whose created time does not parse go to a quarantine folder the
  same way. A replayed batch leaves a finished folder as it is, so a restart
  after a stop neither loses nor doubles rows.
* ``start_daily_intake`` reads the cleaned folder as a stream and keeps
  per-(created_date, request_category) totals in an update-mode
  aggregation. Every micro-batch writes the new totals of the days it
  touched; the current table is the latest version of each day, so late
  records update their own day and a replayed batch writes the same totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseworks.operators import cleaning
from caseworks.session import SPLIT_METHODS, settings
from caseworks.tables import Lookups

# The records seen so far outgrow the executors' memory. Each batch stores its changes only, not the files of the whole state.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}

# Columns of the continuously cleaned request table.
INTAKE_COLUMNS = [
    "request_id", "created_at", "closed_at", "request_type", "request_category",
    "status_group", "channel", "hours_to_close", "is_field_request",
]

# Columns of the running daily counts.
DAILY_COLUMNS = ["created_date", "request_category", "contacts", "field_requests",
                 "closed_same_day"]


def state_per_slot(spark: SparkSession) -> dict[str, str]:
    """Settings that part a stream's state into no more stores than tasks run at once.

    Every batch opens and commits all stores, also those that get few records or none.
    """
    partitions = "spark.sql.shuffle.partitions"
    return {partitions: str(min(int(spark.conf.get(partitions)), spark.sparkContext.defaultParallelism))}


def raw_stream(spark: SparkSession, source_dir: str, schema: StructType,
               max_files_per_trigger: int = 1) -> DataFrame:
    """Raw extract records landing as Parquet files in ``source_dir``, oldest file first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def first_sightings(raw: DataFrame) -> DataFrame:
    """Streaming aggregation: per distinct record, its earliest position and first batch.

    ``current_timestamp()`` is the micro-batch time in a streaming query (and
    is replayed unchanged after a restart), so ``_seen_first == _seen_last``
    marks a record first seen in the batch being written.
    """
    src = cleaning.source_columns(raw)
    raw = raw.withColumn("_batch_time", F.current_timestamp())
    batch_time = F.col("_batch_time")
    return raw.groupBy(cleaning.record_key(raw, src).alias("_key")).agg(
        F.min(cleaning.packed_position(F.col("file_year"), F.col("row_pos"))).alias("_first"),
        F.min(batch_time).alias("_seen_first"),
        F.max(batch_time).alias("_seen_last"),
        F.min_by(batch_time, cleaning.packed_position(F.col("file_year"), F.col("row_pos")))
        .alias("_first_from"),
    )


def _write_once(df: DataFrame, path: str) -> None:
    """Write a batch's folder unless an earlier attempt has finished it.

    A replayed batch has the same rows. Written again they would lie in files
    with new names, which a stream over the folder would count once more.
    """
    context = df.sparkSession.sparkContext
    done = context._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    if not done.getFileSystem(context._jsc.hadoopConfiguration()).exists(done):
        df.write.mode("overwrite").parquet(path)
    else:
        # Read all the same, as Spark wants each batch's state complete.
        df.write.format("noop").mode("overwrite").save()


def _claim(spark: SparkSession, out_dir: str) -> None:
    """Reserve an output folder for the running stream; an error if it holds another stream's batches.

    A stream with a new checkpoint counts its batches from 0 again. Its first
    batches would be taken for those that are already there, and get lost.
    """
    stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(os.path.join(out_dir, "_stream"))
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    owners = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    if not owners:
        files.mkdirs(context._jvm.org.apache.hadoop.fs.Path(folder, stream_id))
    elif owners != [stream_id]:
        raise ValueError(f"{out_dir} holds the batches of another stream; use its checkpoint or a new folder")


def clean_batch(updates: DataFrame, src: list[str], lookups: Lookups) -> DataFrame:
    """Cleaned rows (intake columns plus ``created_ok``) of the records first seen in a batch.

    Records seen before, of which the batch has an earlier copy, are
    ``reordered``.
    """
    reordered = F.col("_seen_first") < F.col("_seen_last")
    rows = updates.filter(~reordered | (F.col("_first_from") == F.col("_seen_last"))).withColumn("reordered", reordered)
    annotated = cleaning.annotate(cleaning.records_from_keys(rows, src, "reordered"), lookups).withColumn(
        "request_id", cleaning.request_id(F.col("file_year"), F.col("row_pos")))
    return annotated.select(*INTAKE_COLUMNS, "file_year", "row_pos",
                            F.col("created_at").isNotNull().alias("created_ok"), "reordered")


def start_clean_intake(raw: DataFrame, lookups: Lookups, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream over a raw record stream (see the module docstring).

    Writes ``out_dir/requests/batch_id=N``, ``out_dir/quarantine/batch_id=N``
    and, for a record whose earlier copy arrived after a later one (arrival
    out of file order), ``out_dir/reordered/batch_id=N``.
    """
    src = cleaning.source_columns(raw)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        _claim(updates.sparkSession, out_dir)
        # Only the few columns of the outputs are kept for the three writes, not the records.
        rows = clean_batch(updates, src, lookups).persist()
        try:
            new = rows.where("not reordered")
            _write_once(new.filter("created_ok").select(*INTAKE_COLUMNS),
                        os.path.join(out_dir, "requests", f"batch_id={batch_id}"))
            _write_once(new.filter(~F.col("created_ok")).drop("created_ok", "reordered"),
                        os.path.join(out_dir, "quarantine", f"batch_id={batch_id}"))
            _write_once(rows.where("reordered").select("file_year", "row_pos"),
                        os.path.join(out_dir, "reordered", f"batch_id={batch_id}"))
        finally:
            rows.unpersist()

    writer = (first_sightings(raw).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with settings(raw.sparkSession, STATE_ON_DISK | SPLIT_METHODS | state_per_slot(raw.sparkSession)):
        return writer.start()


def read_clean_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """The continuously cleaned requests written so far (intake columns)."""
    return spark.read.parquet(os.path.join(out_dir, "requests")).select(*INTAKE_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records set aside because their created time does not parse."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def clean_intake_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned folder as a stream of new batch folders."""
    schema = spark.read.parquet(os.path.join(out_dir, "requests")).schema
    return (spark.readStream.schema(schema)
            .option("basePath", os.path.join(out_dir, "requests"))
            .parquet(os.path.join(out_dir, "requests", "batch_id=*")))


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Per (created_date, request_category): contacts, field requests, same-day closures."""
    created_date = F.to_date(F.col("created_at"))
    cleaned = cleaned.withColumn("_batch_time", F.current_timestamp())
    return cleaned.groupBy(created_date.alias("created_date"), "request_category").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("is_field_request")).alias("field_requests"),
        F.count_if(F.to_date(F.col("closed_at")) == created_date).alias("closed_same_day"),
        F.max("_batch_time").alias("as_of"),
    )


def start_daily_intake(cleaned: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep running daily counts over a stream of cleaned requests.

    Each micro-batch writes the new totals of the days it touched to
    ``out_dir/updates/batch_id=N`` (once, however often it is replayed); ``read_daily_intake`` takes the latest version of every day.
    """

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        _claim(updates.sparkSession, out_dir)
        _write_once(updates, os.path.join(out_dir, "updates", f"batch_id={batch_id}"))

    writer = (daily_totals(cleaned).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with settings(cleaned.sparkSession, state_per_slot(cleaned.sparkSession)):
        return writer.start()


def read_daily_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily counts: the latest written version of each (day, category)."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    latest = F.max_by(F.struct("contacts", "field_requests", "closed_same_day"),
                      F.struct("as_of", "batch_id"))
    return (updates.groupBy("created_date", "request_category").agg(latest.alias("v"))
            .select("created_date", "request_category", "v.*"))
