"""Streaming jobs over arriving leave records and uploads.

First arrivals: a streaming aggregation keyed by the record keeps, in the
state store, each key's least ``received_at`` and the times of the first and
latest micro-batch that carried it (``current_timestamp()`` is the batch's
time in a micro-batch). In update mode a batch emits only the keys it
touched; those whose first batch is this batch are new. State lives in the
state store, partitioned by key, so a hot key is one state entry.

Every job takes a checkpoint folder; restarting with the same folder resumes
after the last committed micro-batch without losing or repeating output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leavewise.operators.cleaning import all_null, cast_integers, derive_period_hours, fill_defaults
from leavewise.schemas import GOLD_COLUMNS, GOLD_KEYS, RECORD_COLUMNS
from leavewise.sources import csv_upload
from leavewise.streaming.sinks import EpochTable, newest_rows


@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint of one streaming job."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"


def _start(df: DataFrame, mode: str, paths: StreamPaths, handler, available_now: bool,
           processing_time: str | None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a micro-batch query. ``state_partitions`` sets how many state
    store partitions a new checkpoint gets (the session's shuffle width
    otherwise): every micro-batch writes one state delta per partition, so a
    small stream wants few and a large one many. The setting is applied only
    while the query starts, which is when the stream copies the session."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint).foreachBatch(handler)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    parts = state_partitions
    if not parts:
        return w.start()
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        return w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def first_arrivals_stream(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``first_received`` and whether the current batch is the key's
    first (``is_new``), from a stateful aggregation in update mode."""
    g = rows.withColumn("_batch_at", F.current_timestamp()).groupBy(*keys).agg(
        F.min("received_at").alias("first_received"),
        F.min("_batch_at").alias("_first_batch"),
        F.max("_batch_at").alias("_this_batch"),
    )
    return g.withColumn("is_new", F.col("_first_batch") == F.col("_this_batch")).drop(
        "_first_batch", "_this_batch"
    )


def clean_record_stream(raw: DataFrame) -> DataFrame:
    """Bronze's row-level cleaning on a stream: empty rows dropped, ids and
    absences as int, null absences 0."""
    rows = raw.where(~all_null(RECORD_COLUMNS))
    return fill_defaults(cast_integers(rows), {"absences": 0})


BRONZE_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("vacation_start", T.DateType()),
        T.StructField("vacation_end", T.DateType()),
        T.StructField("absences", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_received", T.TimestampNTZType()),
    ]
)


def start_bronze_stream(raw_stream: DataFrame, paths: StreamPaths, available_now: bool = False,
                        processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Clean arriving records as bronze does and append each distinct record
    once, at its first arrival, to the ``bronze`` table."""
    firsts = first_arrivals_stream(clean_record_stream(raw_stream), RECORD_COLUMNS)
    table = EpochTable(raw_stream.sparkSession, paths.table("bronze"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch.where("is_new").select(*BRONZE_STREAM_SCHEMA.fieldNames()), epoch_id)

    return _start(firsts, "update", paths, handle, available_now, processing_time, state_partitions)


def read_bronze_stream_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochTable(spark, paths.table("bronze")).read(BRONZE_STREAM_SCHEMA).select(
        *BRONZE_STREAM_SCHEMA.fieldNames()
    )


GOLD_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("total_worked_hours", T.DoubleType()),
        T.StructField("total_absences", T.LongType()),
        T.StructField("avg_hours_per_period", T.DoubleType()),
        T.StructField("max_hours_in_period", T.DoubleType()),
        T.StructField("min_hours_in_period", T.DoubleType()),
    ]
)


def start_gold_stream(raw_stream: DataFrame, paths: StreamPaths, available_now: bool = False,
                      processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the gold totals current as records arrive: silver rows are
    deduplicated in the state store, aggregated per gold key in update mode,
    and each batch appends the new rows of the keys that it changes to ``gold``."""
    silver = derive_period_hours(clean_record_stream(raw_stream)).where(
        F.col("employee_id").isNotNull() & (F.col("hours") >= 0)
    )
    distinct = silver.select(*RECORD_COLUMNS, "hours").dropDuplicates(RECORD_COLUMNS)
    totals = distinct.groupBy(*GOLD_KEYS).agg(
        F.sum("hours").alias("total_worked_hours"),
        F.sum("absences").cast("long").alias("total_absences"),
        F.avg("hours").alias("avg_hours_per_period"),
        F.max("hours").alias("max_hours_in_period"),
        F.min("hours").alias("min_hours_in_period"),
    )
    table = EpochTable(raw_stream.sparkSession, paths.table("gold"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        table.write(batch.select(*GOLD_COLUMNS), epoch_id)

    return _start(totals, "update", paths, handle, available_now, processing_time, state_partitions)


def read_gold_stream_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochTable(spark, paths.table("gold")).newest(GOLD_SCHEMA, GOLD_KEYS)


def _arrival_date() -> Column:
    return F.to_date("received_at").alias("received_date")


VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("received_date", T.DateType()),
        T.StructField("department", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("employees", T.LongType()),
    ]
)


def _start_day_totals(totals: DataFrame, schema: T.StructType, name: str, paths: StreamPaths, available_now: bool,
                      processing_time: str | None, state_partitions: int | None) -> StreamingQuery:
    """Append the totals that each batch changes to the table ``name``, and those
    of days that it completes or, with late arrivals, corrects to ``<name>_closed``.

    A day is complete once a later one was seen. The totals are whole, as the
    state store keeps them, so a batch needs no earlier output except the newest
    day's rows, which the batch before hands over in ``<name>_open``. A replayed
    batch finds the same handover and writes the same rows."""
    spark, keys = totals.sparkSession, _day_keys(schema)
    table, still_open, closed = (EpochTable(spark, paths.table(name + end)) for end in ("", "_open", "_closed"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.select(*schema.fieldNames()).persist()
        try:
            table.write(changed, epoch_id)
            handed = still_open.last(schema, epoch_id).withColumn("_new", F.lit(0))
            known = newest_rows(handed.unionByName(changed.withColumn("_new", F.lit(1))), schema, keys, "_new")
            latest = F.lit(known.agg(F.max("received_date")).first()[0]).cast("date")
            closed.write(known.where(F.col("received_date") < latest), epoch_id)
            still_open.write(known.where(F.col("received_date") == latest), epoch_id)
        finally:
            changed.unpersist()

    return _start(totals, "update", paths, handle, available_now, processing_time, state_partitions)


def _day_keys(schema: T.StructType) -> list[str]:
    return [c for c in ("received_date", "department") if c in schema.fieldNames()]


def start_volume_stream(raw_stream: DataFrame, paths: StreamPaths,
                        available_now: bool = False, processing_time: str | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Running row and distinct-employee counts per arrival day and department,
    in ``volume``; completed days also in ``volume_closed``. No arrival is ever
    too late. The state holds the ids met for each day and department, so one
    entry is at most as large as the department's staff."""
    totals = raw_stream.groupBy(_arrival_date(), "department").agg(
        F.count(F.lit(1)).alias("row_count"), F.size(F.collect_set("employee_id")).cast("long").alias("employees"))
    return _start_day_totals(totals, VOLUME_SCHEMA, "volume", paths, available_now, processing_time, state_partitions)


def read_volume_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochTable(spark, paths.table("volume")).newest(VOLUME_SCHEMA, _day_keys(VOLUME_SCHEMA))


def read_closed_days(spark: SparkSession, paths: StreamPaths, name: str, schema: T.StructType) -> DataFrame:
    """The per-day rows that a monitor emitted once each day was complete."""
    return EpochTable(spark, paths.table(f"{name}_closed")).newest(schema, _day_keys(schema))


QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("received_date", T.DateType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("empty_rows", T.LongType()),
        T.StructField("missing_id", T.LongType()),
        T.StructField("missing_dates", T.LongType()),
        T.StructField("negative_hours", T.LongType()),
    ]
)


def raw_rule_failed() -> Column:
    """The first cleaning rule a raw row fails: 'empty', 'missing_id',
    'missing_dates', 'negative_hours' (null absences taken as 0), or null."""
    days = F.datediff("vacation_end", "vacation_start") + 1 - F.coalesce(F.col("absences"), F.lit(0))
    return (
        F.when(all_null(RECORD_COLUMNS), F.lit("empty"))
        .when(F.col("employee_id").isNull(), F.lit("missing_id"))
        .when(F.col("vacation_start").isNull() | F.col("vacation_end").isNull(), F.lit("missing_dates"))
        .when(days < 0, F.lit("negative_hours"))
    )


def start_quality_stream(raw_stream: DataFrame, paths: StreamPaths,
                         available_now: bool = False, processing_time: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Per arrival day: rows and how many fail each cleaning rule first, in
    ``quality``; completed days also in ``quality_closed``."""
    rows = raw_stream.withColumn("_rule", raw_rule_failed())

    def n(rule: str) -> Column:
        return F.count_if(F.col("_rule") == rule).cast("long")

    g = rows.groupBy(_arrival_date()).agg(
        F.count(F.lit(1)).alias("row_count"), n("empty").alias("empty_rows"), n("missing_id").alias("missing_id"),
        n("missing_dates").alias("missing_dates"), n("negative_hours").alias("negative_hours"),
    )
    return _start_day_totals(g, QUALITY_SCHEMA, "quality", paths, available_now, processing_time, state_partitions)


def read_quality_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochTable(spark, paths.table("quality")).newest(QUALITY_SCHEMA, _day_keys(QUALITY_SCHEMA))


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("vacation_start", T.DateType()),
        T.StructField("vacation_end", T.DateType()),
        T.StructField("absences", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("days_late", T.IntegerType()),
    ]
)


def start_late_alert_stream(raw_stream: DataFrame, paths: StreamPaths, threshold_days: int = 30,
                            available_now: bool = False, processing_time: str | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Alert once per record (as stored, no fill) whose first arrival came
    more than ``threshold_days`` after its period ended."""
    rows = raw_stream.where(F.col("vacation_end").isNotNull() & ~all_null(RECORD_COLUMNS))
    firsts = first_arrivals_stream(rows, RECORD_COLUMNS)
    table = EpochTable(raw_stream.sparkSession, paths.table("alerts"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        late = F.datediff(F.to_date("first_received"), F.col("vacation_end"))
        alerts = batch.where("is_new").select(
            *RECORD_COLUMNS, F.col("first_received").alias("received_at"), late.cast("int").alias("days_late")
        ).where(F.col("days_late") > threshold_days)
        table.write(alerts, epoch_id)

    return _start(firsts, "update", paths, handle, available_now, processing_time, state_partitions)


def read_alert_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochTable(spark, paths.table("alerts")).read(ALERT_SCHEMA).select(*ALERT_SCHEMA.fieldNames())


OVERDRAFT_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("granted_days", T.IntegerType()),
        T.StructField("taken_days", T.LongType()),
        T.StructField("overdrawn_at", T.TimestampNTZType()),
    ]
)
_TAKEN_SCHEMA = T.StructType([OVERDRAFT_SCHEMA["employee_id"], OVERDRAFT_SCHEMA["year"], OVERDRAFT_SCHEMA["taken_days"]])


def start_overdraft_alert_stream(raw_stream: DataFrame, entitlements: DataFrame, paths: StreamPaths,
                                 available_now: bool = False, processing_time: str | None = None,
                                 state_partitions: int | None = None) -> StreamingQuery:
    """Alert once per employee and year, when the days taken by the records
    received so far first exceed the days granted. Records are expected in
    order of arrival. Each batch stores all running totals in ``taken`` for the
    next one, a row for each employee and year; since totals never fall, only the record that carries one over the limit makes an alert, also
    when a batch is replayed."""
    spark, keys = raw_stream.sparkSession, ["employee_id", "year"]
    silver = derive_period_hours(clean_record_stream(raw_stream)).where("employee_id IS NOT NULL AND hours >= 0")
    firsts = first_arrivals_stream(silver, RECORD_COLUMNS)
    taken = EpochTable(spark, paths.table("taken"))
    alerts = EpochTable(spark, paths.table("overdrafts"))
    granted = entitlements.select(*keys, "granted_days")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = derive_period_hours(batch.where("is_new")).groupBy(
            F.col("employee_id").cast("long").alias("employee_id"), F.year("vacation_start").alias("year"), "first_received"
        ).agg(F.sum(F.col("vacation_days") - F.col("absences")).alias("_days"))
        held = taken.last(_TAKEN_SCHEMA, epoch_id)
        before = held.withColumnRenamed("taken_days", "_before")
        so_far = F.sum("_days").over(Window.partitionBy(*keys).orderBy("first_received"))
        rows = new.join(granted, keys).join(before, keys, "left").withColumn(
            "taken_days", F.coalesce("_before", F.lit(0)) + so_far).persist()
        try:
            taken.write(held.unionByName(rows.select(*_TAKEN_SCHEMA.fieldNames())).groupBy(*keys).agg(
                F.max("taken_days").alias("taken_days")), epoch_id)
            crossed = (F.col("taken_days") > F.col("granted_days")) & (
                F.col("taken_days") - F.col("_days") <= F.col("granted_days"))
            alerts.write(rows.where(crossed).withColumnRenamed("first_received", "overdrawn_at").select(
                *OVERDRAFT_SCHEMA.fieldNames()), epoch_id)
        finally:
            rows.unpersist()

    return _start(firsts, "update", paths, handle, available_now, processing_time, state_partitions)


def read_overdraft_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochTable(spark, paths.table("overdrafts")).read(OVERDRAFT_SCHEMA).select(*OVERDRAFT_SCHEMA.fieldNames())


UPLOAD_ROW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(BRONZE_STREAM_SCHEMA.fields[:7])
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_upload_stream(line_stream: DataFrame, paths: StreamPaths, available_now: bool = False,
                        processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Parse uploads as they arrive. Each micro-batch holds whole files; files
    already processed (by name) are skipped, accepted rows go to ``raw``,
    malformed lines and rejected headers to ``quarantine``, and the batch's
    file names to ``files``."""
    spark = line_stream.sparkSession
    raw_t = EpochTable(spark, paths.table("raw"))
    quarantine_t = EpochTable(spark, paths.table("quarantine"))
    files_t = EpochTable(spark, paths.table("files"))
    files_schema = T.StructType([T.StructField("file_name", T.StringType())])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Files of earlier batches only: a replay of this batch must see the
        # same input as its first attempt.
        seen = files_t.read(files_schema, before=epoch_id)
        fresh = batch.join(seen, "file_name", "left_anti").persist()
        classified = csv_upload.classify_lines(fresh)
        raw_t.write(classified.where(F.col("fate") == "accepted").select(
            *UPLOAD_ROW_SCHEMA.fieldNames(), "received_at"), epoch_id)
        quarantine_t.write(classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()),
                           epoch_id)
        files_t.write(fresh.select("file_name").distinct(), epoch_id)
        fresh.unpersist()

    return _start(line_stream, "append", paths, handle, available_now, processing_time, state_partitions)


def read_upload_raw_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Accepted upload rows in the raw leave-records schema, ready for bronze:
    the file's arrival is ``received_at`` and its name ``source_file``."""
    schema = T.StructType(list(UPLOAD_ROW_SCHEMA.fields) + [T.StructField("received_at", T.TimestampNTZType())])
    rows = EpochTable(spark, paths.table("raw")).read(schema)
    return rows.select(
        F.col("employee_id").cast("long").alias("employee_id"), *RECORD_COLUMNS[1:], "received_at",
        F.col("file_name").alias("source_file"),
    )


def read_upload_tables(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    raw = EpochTable(spark, paths.table("raw")).read(UPLOAD_ROW_SCHEMA).select(*UPLOAD_ROW_SCHEMA.fieldNames())
    q = EpochTable(spark, paths.table("quarantine")).read(QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())
    return raw, q
