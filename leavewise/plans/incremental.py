"""Bronze over time: snapshot differences, daily incremental merges and
totals restated as of past months.

A bronze record is in the snapshot of an arrival cut-off exactly when one of
its raw rows arrived by then, i.e. when its first arrival (least received_at
among the raw rows that clean to it) is at or before the cut-off. So every
cut-off view comes from one aggregation of raw rows per record, instead of
one cleaning pass per cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.operators.cleaning import (
    all_null,
    cast_integers,
    derive_period_hours,
    fill_defaults,
)
from leavewise.schemas import RECORD_COLUMNS
from leavewise.sources import storage


def bronze_rows(raw: DataFrame) -> DataFrame:
    """Raw rows cleaned as bronze does, with repeats and their arrivals."""
    rows = raw.where(~all_null(RECORD_COLUMNS))
    return fill_defaults(cast_integers(rows), {"absences": 0})


def first_arrivals(raw: DataFrame) -> DataFrame:
    """One row per bronze record (seven columns, cleaned as bronze does) with
    ``first_received`` and ``first_file``: the earliest raw row's arrival and
    the least file name among rows arriving at that instant."""
    g = bronze_rows(raw).groupBy(*RECORD_COLUMNS).agg(F.min(F.struct("received_at", "source_file")).alias("_first"))
    return g.select(
        *RECORD_COLUMNS,
        F.col("_first.received_at").alias("first_received"),
        F.col("_first.source_file").alias("first_file"),
    )


def _ts(t) -> Column:
    return F.lit(t).cast("timestamp_ntz")


def bronze_snapshot_diff(raw: DataFrame, cutoff_a, cutoff_b) -> DataFrame:
    """Records in exactly one of the bronze snapshots taken at two arrival
    cut-offs: 'added' when only in the later (b), 'removed' when only in a."""
    # What arrived after both cut-offs is in neither snapshot. Without the file's name
    # the least arrival is kept in a hash table, with it the rows would be sorted.
    rows = bronze_rows(raw.where(F.col("received_at") <= F.greatest(_ts(cutoff_a), _ts(cutoff_b))))
    firsts = rows.groupBy(*RECORD_COLUMNS).agg(F.min("received_at").alias("first_received"))
    in_a = F.col("first_received") <= _ts(cutoff_a)
    in_b = F.col("first_received") <= _ts(cutoff_b)
    change = F.when(in_b & ~in_a, F.lit("added")).when(in_a & ~in_b, F.lit("removed"))
    return firsts.select(change.alias("change"), *RECORD_COLUMNS).where(F.col("change").isNotNull())


def department_hours_asof_month(raw: DataFrame, hours_per_day: int = 8) -> DataFrame:
    """Per month of arrivals and department: silver hours and periods as they
    stood at the month's end.

    Each silver record counts from the month of its first arrival onward:
    records are summed per (department, first month), then each such row is
    spread over the months from its first month to the last month of
    arrivals. The spread multiplies aggregated rows only, by the number of
    months.
    """
    firsts = first_arrivals(raw)
    silver = derive_period_hours(firsts, hours_per_day).where(
        F.col("employee_id").isNotNull() & (F.col("hours") >= 0)
    )
    per_first = silver.groupBy("department", F.trunc(F.to_date("first_received"), "month").alias("_m0")).agg(
        F.sum("hours").alias("_h"), F.count(F.lit(1)).alias("_n")
    )
    last_month = raw.agg(F.trunc(F.to_date(F.max("received_at")), "month")).scalar()
    spread = per_first.select(
        "department", "_h", "_n",
        F.explode(F.sequence(F.col("_m0"), last_month, F.expr("INTERVAL 1 MONTH"))).alias("asof_month"),
    )
    return spread.groupBy("asof_month", "department").agg(
        F.sum("_h").alias("total_hours"), F.sum("_n").cast("long").alias("periods")
    )


MERGED_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("vacation_start", T.DateType()),
        T.StructField("vacation_end", T.DateType()),
        T.StructField("absences", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_received", T.TimestampNTZType()),
        T.StructField("first_file", T.StringType()),
    ]
)


def _arrival_day() -> Column:
    """Day of arrival as text; rows without one come last, as 'none'."""
    return F.coalesce(F.date_format(F.to_date("received_at"), "yyyy-MM-dd"), F.lit("none"))


class BronzeMerger:
    """Bronze kept as one table that grows by merging each day's arrivals.

    Layout under ``root``: ``records/`` holds the table, partitioned by the
    month in which each period starts, so a merge reads only the months that its
    batch touches; ``merged/`` is a log of the days
    whose batches have been merged. A batch is cleaned as bronze and only
    records not already in the table are appended (an anti-join on the seven
    columns, nulls equal). The anti-join makes every merge idempotent: a
    re-run, or a run after a stop between the table write and the log write,
    finds the records already present and appends nothing twice. After a stop
    the next run starts at the first day not in the log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records_path = f"{self.root}/records"
        self.log_path = f"{self.root}/merged"

    def merged_days(self) -> set[str]:
        if not storage.exists(self.spark, self.log_path):
            return set()
        return {r.day for r in self.spark.read.schema("day string").parquet(self.log_path).select("day").distinct().collect()}

    def pending_days(self, raw: DataFrame) -> list[str]:
        """Arrival days present in ``raw`` and not yet merged, in date order.
        One row per day reaches the driver."""
        days = raw.select(_arrival_day().alias("d")).distinct()
        done = self.merged_days()
        return sorted(r.d for r in days.collect() if r.d not in done)

    def table(self) -> DataFrame:
        """The merged records; empty before the first merge."""
        if not storage.exists(self.spark, self.records_path):
            return self.spark.createDataFrame([], MERGED_SCHEMA)
        return self._stored().select(*MERGED_SCHEMA.fieldNames())

    def _stored(self) -> DataFrame:
        schema = T.StructType([*MERGED_SCHEMA.fields, T.StructField("start_month", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.records_path)

    def merge(self, raw: DataFrame, days: list[str]) -> None:
        """Merge the batches of ``days`` (yyyy-MM-dd) in one job, then log
        them. Days must come in date order after those already merged."""
        if days:
            self._merge_batch(raw.where(_arrival_day().isin(days)), days)

    def _merge_batch(self, batch: DataFrame, days: list[str]) -> None:
        self._append(self._unmerged(batch), days)

    def _unmerged(self, batch: DataFrame) -> DataFrame:
        """The batch's records that the table doesn't hold yet, with their first arrival."""
        month = F.coalesce(F.date_format("vacation_start", "yyyy-MM"), F.lit("none"))
        new = first_arrivals(batch).withColumn("start_month", month)
        if storage.exists(self.spark, self.records_path):
            months = [r[0] for r in batch.select(month).distinct().collect()]
            existing = self._stored().where(F.col("start_month").isin(months)).select(*[F.col(c).alias(f"_x_{c}") for c in RECORD_COLUMNS])
            cond = None
            for c in RECORD_COLUMNS:
                e = F.col(c).eqNullSafe(F.col(f"_x_{c}"))
                cond = e if cond is None else cond & e
            new = new.join(existing, cond, "left_anti")
        return new

    def _append(self, new: DataFrame, days: list[str]) -> None:
        new.write.mode("append").partitionBy("start_month").parquet(self.records_path)
        log = self.spark.createDataFrame([(d,) for d in days], "day string")
        log.coalesce(1).write.mode("append").parquet(self.log_path)

    def _by_arrival_day(self, raw: DataFrame, days: list[str]) -> DataFrame:
        """The new records of ``days``, each on the day of its first arrival, stored
        in that order: the files' statistics then let a merge read only its own
        days. A large day spans several files. The table is compared once with all
        days together, not again for each merge."""
        new = self._unmerged(raw.where(_arrival_day().isin(days)))
        ordered = new.withColumn("arrival_day", F.date_format("first_received", "yyyy-MM-dd")).repartitionByRange(
            "arrival_day", "first_received", "employee_id").sortWithinPartitions("arrival_day", "start_month")
        return storage.write_and_read(ordered, "arrivals")

    def run(self, raw: DataFrame, days_per_job: int = 60) -> DataFrame:
        """Merge every pending day in date order, ``days_per_job`` days per
        job and return the table. Rows without a day of arrival come last."""
        pending = self.pending_days(raw)
        dated = [d for d in pending if d != "none"]
        if dated:
            arrived = self._by_arrival_day(raw, dated)
            for i in range(0, len(dated), days_per_job):
                days = dated[i:i + days_per_job]
                self._append(arrived.where(F.col("arrival_day").between(days[0], days[-1])).drop("arrival_day"), days)
        self.merge(raw, [d for d in pending if d == "none"])
        return self.table()
