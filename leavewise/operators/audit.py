"""Audits of raw leave records: repeats, identity conflicts, unknown ids,
late arrivals and per-file reconciliation. All are single aggregations over
the raw table (partial aggregation first), plus an anti-join where a lookup
table is involved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.cleaning import all_null
from leavewise.schemas import RECORD_COLUMNS
from leavewise.sources.storage import write_and_read


def exact_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Records received more than once, exactly as stored (no fill): copies,
    distinct files and the first and last arrival."""
    g = raw.groupBy(*RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return g.where(F.col("copies") >= 2)


def employee_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Employee ids seen with two or more names or two or more departments.

    Distinct (id, name) and (id, department) pairs are found first, so a hot id
    reaches ``collect_set`` with one row per distinct spelling, not per record.
    """
    rec = raw.where(F.col("employee_id").isNotNull())
    names = rec.where(F.col("employee_name").isNotNull()).select(
        "employee_id", F.col("employee_name").alias("v"), F.lit("n").alias("k")
    )
    depts = rec.where(F.col("department").isNotNull()).select(
        "employee_id", F.col("department").alias("v"), F.lit("d").alias("k")
    )
    pairs = names.unionByName(depts).distinct()
    g = pairs.groupBy("employee_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("k") == "n", F.col("v")))).alias("names"),
        F.sort_array(F.collect_list(F.when(F.col("k") == "d", F.col("v")))).alias("departments"),
    )
    out = g.select(
        "employee_id",
        F.size("names").cast("long").alias("name_count"),
        F.size("departments").cast("long").alias("department_count"),
        "names",
        "departments",
    )
    return out.where((F.col("name_count") >= 2) | (F.col("department_count") >= 2))


def unknown_employee_records(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Ids in leave records that no registry version has, with their record
    count and first and last period start. Records are aggregated per id
    before the anti-join, so the join sees one row per id."""
    per_id = raw.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("vacation_start").alias("first_start"),
        F.max("vacation_start").alias("last_start"),
    )
    known = registry.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    return per_id.join(known, "employee_id", "left_anti")


def late_arrival_report(raw: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Rows received more than ``threshold_days`` after their period ended,
    per department and month of arrival."""
    late = F.datediff(F.to_date("received_at"), F.col("vacation_end"))
    rows = raw.where(F.col("vacation_end").isNotNull()).select(
        "department",
        F.trunc(F.to_date("received_at"), "month").alias("received_month"),
        late.alias("days_late"),
    ).where(F.col("days_late") > threshold_days)
    return rows.groupBy("department", "received_month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("days_late").cast("int").alias("max_days_late"),
    )


def file_ingest_audit(raw: DataFrame) -> DataFrame:
    """Per source file: rows, empty rows, repeats within the file, distinct
    employees, the span of period starts and the first arrival.

    Two aggregation levels: (file, record) groups count repeats, then the
    file level sums them; both are partial aggregations.
    """
    per_record = raw.groupBy("source_file", *RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("received_at").alias("_first"),
    ).withColumn("_empty", all_null(RECORD_COLUMNS))
    return per_record.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.sum(F.when(F.col("_empty"), F.col("_copies")).otherwise(0)).cast("long").alias("empty_rows"),
        F.sum(F.col("_copies") - 1).cast("long").alias("repeated_rows"),
        F.countDistinct("employee_id").alias("employees"),
        F.min("vacation_start").alias("first_start"),
        F.max("vacation_start").alias("last_start"),
        F.min("_first").alias("first_received"),
    )


def leave_after_termination(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Silver periods starting after the employee's latest registered
    termination date, with the number of days after it."""
    term = registry.where(F.col("termination_date").isNotNull()).groupBy("employee_id").agg(
        F.max("termination_date").alias("termination_date")
    )
    term = write_and_read(term.withColumnRenamed("employee_id", "_tid"), "termination-dates")
    j = silver.join(term, silver.employee_id.cast("long") == term._tid)
    j = j.where(F.col("vacation_start") > F.col("termination_date"))
    return j.select(
        *RECORD_COLUMNS,
        "termination_date",
        F.datediff("vacation_start", "termination_date").alias("days_after"),
    )


def record_status_mismatches(silver: DataFrame, current: DataFrame) -> DataFrame:
    """Per employee id: silver periods whose sent status (trimmed, lower case)
    differs from the employee's current registry status, and how many agree.
    Silver is aggregated per (id, sent status) before the join, so the join
    carries a handful of rows per employee."""
    sent = silver.groupBy(
        F.col("employee_id").cast("long").alias("employee_id"),
        F.lower(F.trim(F.col("status"))).alias("sent_status"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    reg = current.select(F.col("employee_id").alias("_rid"), F.col("status").alias("registry_status"))
    j = sent.join(reg, F.col("employee_id") == F.col("_rid"))
    mismatch = ~F.col("sent_status").eqNullSafe(F.col("registry_status"))
    g = j.groupBy("employee_id", "registry_status").agg(
        F.sum(F.when(mismatch, F.col("_n")).otherwise(0)).cast("long").alias("mismatched_periods"),
        F.sum(F.when(mismatch, 0).otherwise(F.col("_n"))).cast("long").alias("matching_periods"),
    )
    return g.where(F.col("mismatched_periods") > 0)
