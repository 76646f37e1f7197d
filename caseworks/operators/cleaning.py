"""Cleaning raw extract records into the request table every metric reads.

All rules are column expressions evaluated inside generated code; the only
shuffle is the exact-repeat removal, which moves a hash of each record and
the whole content only of records that may have copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseworks.functions import labels
from caseworks.functions.places import coordinate_reason, to_finite_double
from caseworks.functions.text import clean_text, normalize_district, normalize_zip, yes_no
from caseworks.functions.timestamps import hours_between, month_start, parse_local_timestamp
from caseworks.session import scratch_path
from caseworks.tables import Lookups

# Columns of a raw record that are not part of its content.
POSITION_COLUMNS = ("file_year", "row_pos")
NON_SOURCE_COLUMNS = ("file_year", "row_pos", "objectid")

# Source columns the cleaned table drops when under this fill rate.
SPARSE_COLUMNS = ("division", "major_area", "type", "topic", "neighborhood")
SPARSE_FILL_THRESHOLD = 0.001

# Upper limits of valid district numbers.
COUNCIL_DISTRICTS = 11
POLICE_DISTRICTS = 7

# Positions are packed as file_year * 2^40 + row_pos so the earliest copy is a
# plain long minimum (keeps the aggregation in the fast hash path).
_POS_SHIFT = 40

# Column order of the cleaned request table.
CLEAN_COLUMNS = [
    "request_id", "file_year", "created_at", "closed_at", "created_date", "created_year",
    "created_month", "created_hour", "created_dow", "hours_to_close", "days_to_close",
    "is_closed", "flag_closed_before_created", "request_type", "request_category",
    "status_group", "channel", "first_call_resolution", "has_location", "is_field_request",
    "incident_address_1", "incident_address_2", "incident_intersection_1",
    "incident_intersection_2", "incident_zip", "customer_zip", "latitude", "longitude",
    "council_district", "police_district", "case_summary", "agency", "case_status",
    "case_source",
]


def source_columns(df: DataFrame) -> list[str]:
    """The content columns of a raw record table (all but position and objectid)."""
    return [c for c in df.columns if c not in NON_SOURCE_COLUMNS]


def _text(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return clean_text(F.col(name))
    return F.lit(None).cast("string")


def annotate(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add every cleaned and derived column to raw records, one row in, one row out.

    Source text columns are replaced by their cleaned text; ``raw_case_summary``
    keeps the original summary. Nothing is dropped here.
    """
    text_cols = [f.name for f in df.schema.fields
                 if f.name not in NON_SOURCE_COLUMNS and f.dataType.typeName() == "string"]
    step1 = df.select(
        *[F.col(c) for c in df.columns if c not in text_cols],
        F.col("case_summary").alias("raw_case_summary") if "case_summary" in df.columns
        else F.lit(None).cast("string").alias("raw_case_summary"),
        *[_text(df, c).alias(c) for c in text_cols],
    )
    step1 = step1.withColumns({
        "agency_text": F.col("agency") if "agency" in text_cols else F.lit(None).cast("string"),
        "case_status_text": (F.col("case_status") if "case_status" in text_cols
                             else F.lit(None).cast("string")),
    })
    agency_hit = labels.lookup(F.col("agency"), lookups.agency_renames)
    status_hit = labels.lookup(F.col("case_status"), lookups.status_renames)
    step2 = step1.withColumns({
        "agency_renamed": agency_hit.isNotNull(),
        "status_renamed": status_hit.isNotNull(),
        "agency": F.coalesce(agency_hit, F.col("agency"), F.lit(labels.UNASSIGNED_AGENCY)),
        "case_status": F.coalesce(status_hit, F.col("case_status")),
        "created_at": parse_local_timestamp(F.col("case_created_dttm")),
        "closed_at": parse_local_timestamp(F.col("case_closed_dttm")),
        "lat_num": to_finite_double(F.col("latitude")),
        "lon_num": to_finite_double(F.col("longitude")),
        "request_type": F.coalesce(F.col("case_summary"), F.lit(labels.BLANK_TYPE)),
    })
    step3 = step2.withColumns({
        "raw_hours": hours_between(F.col("created_at"), F.col("closed_at")),
        "coordinate_reason": coordinate_reason(F.col("lat_num"), F.col("lon_num")),
        "status_group": labels.status_group(F.col("case_status"), lookups.status_groups),
        "request_category": labels.request_category(
            F.col("request_type"), F.col("agency"), lookups.category_rules,
            lookups.agency_fallback),
    })
    ok = F.col("coordinate_reason") == "ok"
    step4 = step3.withColumns({
        "hours_to_close": F.when(F.col("raw_hours") >= 0, F.col("raw_hours")),
        "is_closed": F.col("closed_at").isNotNull(),
        "flag_closed_before_created": F.coalesce(F.col("raw_hours") < 0, F.lit(False)),
        "latitude": F.when(ok, F.col("lat_num")),
        "longitude": F.when(ok, F.col("lon_num")),
        "incident_zip": normalize_zip(F.col("incident_zip_code")),
        "customer_zip": normalize_zip(F.col("customer_zip_code")),
        "council_district": normalize_district(F.col("council_district"), COUNCIL_DISTRICTS),
        "police_district": normalize_district(F.col("police_district"), POLICE_DISTRICTS),
        "channel": labels.channel(F.col("case_source")),
        "first_call_resolution": yes_no(F.col("first_call_resolution")),
        "created_date": F.to_date(F.col("created_at")),
        "created_year": F.year(F.col("created_at")).cast("smallint"),
        "created_month": month_start(F.col("created_at")),
        "created_hour": F.hour(F.col("created_at")).cast("smallint"),
        "created_dow": F.weekday(F.col("created_at")).cast("smallint"),
    })
    step5 = step4.withColumns({
        "days_to_close": F.col("hours_to_close") / F.lit(24.0),
        "has_location": ((F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                         | F.col("incident_address_1").isNotNull()
                         | F.col("incident_intersection_1").isNotNull()),
    })
    return step5.withColumns({
        "is_field_request": F.col("has_location")
        & F.col("status_group").isin(labels.FIELD_STATUS_GROUPS),
    }).withColumn(
        "is_field_closed",
        F.col("is_field_request") & F.col("is_closed") & F.col("hours_to_close").isNotNull())


def request_id(file_year: Column, row_pos: Column) -> Column:
    """``file_year-row_pos`` with the position padded to at least six digits."""
    padded = F.concat(file_year.cast("string"), F.lit("-"), F.lpad(row_pos.cast("string"), 6, "0"))
    usual = file_year.isNotNull() & (row_pos >= 0) & (row_pos < 1_000_000)
    return F.when(usual, padded).otherwise(F.format_string("%d-%06d", file_year.cast("int"), row_pos))


def record_key(df: DataFrame, columns: list[str]) -> Column:
    """The exact content of a record as one array key (blank and null both as '')."""
    return F.array(*[F.coalesce(F.col(c), F.lit("")) for c in columns])


# Records that may have copies and are compared by their whole content; if there are more, digests decide.
MAX_REPEATED_RECORDS = 1_000_000
# Rows of 64 positions each that are sent to every task, some 100 bytes a row.
MAX_POSITION_ROWS = 4_000_000


def distinct_records(raw: DataFrame, max_repeated: int = MAX_REPEATED_RECORDS) -> DataFrame:
    """One row per distinct source record, with its earliest position and copy count.

    Records are equal when every source column is equal, blank equal to null,
    judged on the raw text before any trimming. The earliest copy (lowest
    file_year, then row_pos) gives the position.

    Only hashes of all records are shuffled. A record whose hash occurs once
    has no copy and stays where it is; the others, few in most tables, are
    compared by their whole content. Where many records have copies, as when
    extracts overlap, ``first_copies`` finds those to keep.
    """
    src = source_columns(raw)
    hashed = raw.withColumn("_hash", F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in src]))
    path = scratch_path(raw.sparkSession, f"repeated-{uuid.uuid4().hex}")
    hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").write.parquet(path)
    repeated = raw.sparkSession.read.schema("_hash long, n long").parquet(path)
    records, most_copies = repeated.agg(F.coalesce(F.sum("n"), F.lit(0)), F.max("n")).first()
    if records > max_repeated:
        kept = first_copies(raw, most_copies) if has_unique_positions(raw) else None
        return grouped_records(raw) if kept is None else kept
    repeated = repeated.select("_hash")
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(
        *_position_columns(), F.lit(1).cast("long").alias("copies"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in src])
    return single.unionByName(grouped_records(hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")))


def _position_columns() -> list[Column]:
    return [F.col("file_year").cast("smallint").alias("file_year"), F.col("row_pos").cast("long").alias("row_pos")]


def _row_and_place(position: Column) -> tuple[Column, Column]:
    """The row of 64 positions that a packed position lies in, and its place there."""
    return F.shiftright(position, 6), position.bitwiseAND(F.lit(63)).cast("int")


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def has_unique_positions(raw: DataFrame) -> bool:
    """Whether every record has a position of its own."""
    row, place = _row_and_place(packed_position(F.col("file_year"), F.col("row_pos")))
    rows = raw.groupBy(row.alias("row")).agg(F.bit_or(_bit(place)).alias("taken"), F.count("*").alias("n"))
    return rows.agg(F.sum(F.bit_count("taken")).eqNullSafe(F.sum("n"))).first()[0]


def first_copies(raw: DataFrame, most_copies: int, max_rows: int = MAX_POSITION_ROWS) -> DataFrame | None:
    """The rows of ``distinct_records`` from digests and positions; None if the positions are too scattered.

    No record has more than ``most_copies`` copies, and each has its own position.
    Only digests are shuffled. The positions to keep then go to every task, 64 in
    a row: the k-th bit of the number of copies at each of them is in ``bits[k]``,
    and a position that is not kept has 0 copies.
    """
    spark, src = raw.sparkSession, source_columns(raw)
    position = packed_position(F.col("file_year"), F.col("row_pos"))
    row, place = _row_and_place(F.col("_position"))
    digits = range(int(most_copies).bit_length())
    groups = (raw.select(position.alias("_position"), record_digest(raw, src).alias("_digest"))
              .groupBy("_digest").agg(F.min("_position").alias("_position"), F.count("*").alias("copies")))
    bits = [F.bit_or(F.when(F.getbit("copies", F.lit(k)) == 1, _bit(place)).otherwise(F.lit(0).cast("long"))) for k in digits]
    path = scratch_path(spark, f"first-copies-{uuid.uuid4().hex}")
    groups.groupBy(row.alias("_row")).agg(F.array(*bits).alias("bits")).write.parquet(path)
    kept = spark.read.schema("_row long, bits array<long>").parquet(path)
    if kept.count() > max_rows:
        return None
    row, place = _row_and_place(position)
    copies = sum((F.shiftleft(F.getbit(F.col("bits")[k], place).cast("long"), k) for k in digits), F.lit(0).cast("long"))
    return (raw.withColumn("_row", row).join(F.broadcast(kept), "_row").withColumn("copies", copies).where("copies > 0")
            .select(*_position_columns(), "copies", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in src]))


def grouped_records(raw: DataFrame) -> DataFrame:
    """The rows of ``distinct_records`` from one aggregation keyed on the whole content.

    Partial aggregation folds copies before the shuffle, so a hot record costs
    little, and a single array key keeps the generated code small.
    """
    src = source_columns(raw)
    grouped = raw.groupBy(record_key(raw, src).alias("_key")).agg(
        F.min(packed_position(F.col("file_year"), F.col("row_pos"))).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return records_from_keys(grouped, src, "copies")


def packed_position(file_year: Column, row_pos: Column) -> Column:
    """A record's file position as one long that orders like (file_year, row_pos)."""
    return F.shiftleft(file_year.cast("long"), _POS_SHIFT) + row_pos


def records_from_keys(keyed: DataFrame, src: list[str], *extra: str) -> DataFrame:
    """Records rebuilt from a ``_key`` content array and a packed ``_first`` position."""
    first_year = F.shiftright(F.col("_first"), _POS_SHIFT)
    return keyed.select(
        first_year.cast("smallint").alias("file_year"),
        (F.col("_first") - F.shiftleft(first_year, _POS_SHIFT)).alias("row_pos"),
        *extra,
        *[F.col("_key").getItem(i).alias(c) for i, c in enumerate(src)],
    )


def cleaned_records(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Distinct records with all cleaned columns, unparseable rows still present."""
    return with_clean_columns(distinct_records(raw), lookups)


def with_clean_columns(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Distinct records with all cleaned columns and their request_id."""
    return annotate(records, lookups).withColumn("request_id", request_id(F.col("file_year"), F.col("row_pos")))


def cleaned_requests(records: DataFrame, lookups: Lookups) -> DataFrame:
    """The cleaned request table (fixed columns) from distinct records."""
    return with_clean_columns(records, lookups).filter(F.col("created_at").isNotNull()).select(*CLEAN_COLUMNS)


def clean_cases(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """The cleaned request table (fixed columns), one row per kept record."""
    return cleaned_requests(distinct_records(raw), lookups)


def fill_counts(columns: list[str]) -> list[Column]:
    """The number of records, as ``records``, and of filled values of each sparse column in ``columns``."""
    return [F.count(F.lit(1)).alias("records"),
            *[F.count(F.when(F.col(c) != "", clean_text(F.col(c)))).alias(c) for c in SPARSE_COLUMNS if c in columns]]


def is_sparse(filled: Column, records: Column) -> Column:
    """Whether a column with so many filled values is dropped; without records every one is."""
    return F.coalesce(F.try_divide(filled.cast("double"), records) < SPARSE_FILL_THRESHOLD, F.lit(True))


def sparse_fill_rates(records: DataFrame) -> DataFrame:
    """Fill rate of each sparse column over distinct records (one row per column)."""
    counts = records.agg(*fill_counts(records.columns))
    return counts.select("records", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in counts.columns[1:]])).alias("s")).select(
        "s.column_name", F.try_divide(F.col("s.filled").cast("double"), "records").alias("fill_rate"),
        is_sparse(F.col("s.filled"), F.col("records")).alias("dropped"))


def kept_sparse_columns(raw: DataFrame) -> list[str]:
    """Sparse columns filled often enough to stay in the cleaned table (five numbers collected)."""
    return [r.column_name for r in sparse_fill_rates(distinct_records(raw)).collect() if not r.dropped]


def clean_requests(raw: DataFrame, lookups: Lookups,
                   keep_columns: list[str] | None = None) -> DataFrame:
    """The cleaned request table with the sparse columns that pass the fill-rate rule.

    ``keep_columns`` names the sparse columns to keep; when omitted it is
    measured from the data first (one small aggregation job).
    """
    if keep_columns is None:
        keep_columns = kept_sparse_columns(raw)
    return cleaned_records(raw, lookups).filter(F.col("created_at").isNotNull()).select(
        *CLEAN_COLUMNS, *keep_columns)


# Records looked up without a shuffle because they have the most copies.
HOT_RECORDS = 1_000


def record_digest(df: DataFrame, columns: list[str]) -> Column:
    """32 bytes that tell records apart as ``record_key`` does: a hash of all lengths and texts."""
    texts = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *[F.length(t) for t in texts], *texts), 256))


def mark_exact_duplicates(raw: DataFrame, hot_records: int = HOT_RECORDS) -> DataFrame:
    """Per raw record: whether it survives exact-repeat removal, its group's first copy and size.

    Only a digest of each record is shuffled. The records with the most copies
    go to every task, as a table of at most ``hot_records`` rows, and their
    copies are then dealt out by position, so that no task gets all copies of
    one record.
    """
    position = packed_position(F.col("file_year"), F.col("row_pos"))
    keyed = raw.select("file_year", "row_pos", position.alias("_position"),
                       record_digest(raw, source_columns(raw)).alias("_digest"))
    repeated = (keyed.groupBy("_digest").agg(F.struct(F.min("_position").alias("first"), F.count("*").alias("copies")).alias("_group"))
                .where("_group.copies > 1"))
    hot = repeated.orderBy(F.desc("_group.copies"), "_digest").limit(hot_records).withColumnRenamed("_group", "_hot")
    spread = keyed.join(F.broadcast(hot), "_digest", "left").withColumn(
        "_digest", F.when(F.col("_hot").isNull(), F.col("_digest")).otherwise(F.col("_position").cast("string").cast("binary")))
    group = F.coalesce("_hot", "_group", F.struct(F.col("_position").alias("first"), F.lit(1).cast("long").alias("copies")))
    first_year = F.shiftright(F.col("_found.first"), _POS_SHIFT)
    return spread.join(repeated, "_digest", "left").withColumn("_found", group).select(
        "file_year", "row_pos", (F.col("_position") == F.col("_found.first")).alias("keep"),
        first_year.cast("smallint").alias("first_file_year"),
        (F.col("_found.first") - F.shiftleft(first_year, _POS_SHIFT)).alias("first_row_pos"),
        F.col("_found.copies").alias("copies"))


# Ordered steps of the cleaning log.
LOG_STEPS = [
    ("load", "raw records read from every extract file"),
    ("drop_exact_duplicates", "records equal on every source column dropped, first copy kept"),
    ("trim_text", "kept rows whose request summary changed after white-space clean-up"),
    ("drop_empty_columns", "sparse source columns dropped for a fill rate under 0.1%"),
    ("merge_agency_names", "agency spellings merged into their cleaned name"),
    ("merge_status_labels", "status spellings merged into their cleaned label"),
    ("drop_unparseable_created", "rows dropped because the created time does not parse"),
    ("flag_closed_before_created", "rows flagged: closed before created; duration left null"),
    ("open_cases", "rows without a close time, kept as open"),
    ("zero_duration", "rows closed at the moment they were created"),
    ("null_longitude_copy", "coordinates nulled where longitude repeats latitude"),
    ("null_outside_city", "coordinate pairs nulled as outside the city box"),
    ("zero_coordinates", "rows with a zero or blank latitude or longitude"),
    ("normalize_zip_and_districts", "rows whose ZIP codes and districts were normalised"),
    ("categorize_request_types", "distinct request types mapped to categories"),
    ("define_field_requests", "field requests: located and answered, resolved or open"),
    ("write", "rows written to the cleaned table"),
]


def log_counts(columns: list[str]) -> list[Column]:
    """Counts over cleaned records that the log needs, all but the number of distinct types."""
    kept = F.col("created_at").isNotNull()
    changed = F.col("case_summary").isNotNull() & (F.col("raw_case_summary") != F.col("case_summary"))
    conditions = {
        "trim_text": changed,
        "merge_agency_names": F.col("agency_renamed"),
        "merge_status_labels": F.col("status_renamed"),
        "drop_unparseable_created": ~kept,
        "flag_closed_before_created": kept & F.col("flag_closed_before_created"),
        "open_cases": kept & ~F.col("is_closed"),
        "zero_duration": kept & (F.col("hours_to_close") == 0),
        "null_longitude_copy": kept & (F.col("coordinate_reason") == "copy"),
        "null_outside_city": kept & (F.col("coordinate_reason") == "outside"),
        "zero_coordinates": kept & (F.col("coordinate_reason") == "missing"),
        "define_field_requests": kept & F.col("is_field_request"),
        "write": kept,
    }
    return [F.count(F.lit(1)).alias("records"), *[F.count(c).alias(c) for c in SPARSE_COLUMNS if c in columns],
            F.coalesce(F.sum("copies"), F.lit(0)).alias("load"),
            *[F.count_if(condition).alias(step) for step, condition in conditions.items()]]


def log_from_counts(counts: DataFrame) -> DataFrame:
    """The seventeen rows of the log from one row of ``log_counts`` and ``categorize_request_types``."""
    dropped = [F.when(is_sparse(F.col(c), F.col("records")), 1).otherwise(0) for c in SPARSE_COLUMNS if c in counts.columns]
    values = {
        "drop_exact_duplicates": F.col("load") - F.col("records"),
        "drop_empty_columns": sum(dropped, F.lit(0)),
        "normalize_zip_and_districts": F.col("write"),
    }
    rows = [F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"),
                     (values[step] if step in values else F.col(step)).cast("long").alias("rows"),
                     F.lit(decision).alias("decision"))
            for i, (step, decision) in enumerate(LOG_STEPS, start=1)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def cleaning_log(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Seventeen ordered (step_no, step, rows, decision) rows from one pass over distinct records."""
    records = with_clean_columns(records, lookups)
    types = F.count_distinct(F.when(F.col("created_at").isNotNull(), F.col("request_type")))
    return log_from_counts(records.agg(*log_counts(records.columns), types.alias("categorize_request_types")))
