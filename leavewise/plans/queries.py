"""Published queries over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables
(``leave_records``, ``leave_csv_lines``, ``employee_registry``,
``departments``, one Parquet table each) and returns a DataFrame. Jobs that
store snapshots or tables write under a fresh folder of the session's
checkpoint root and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from leavewise.operators import (
    approx,
    audit,
    calendar,
    cleaning,
    cover,
    entitlements,
    hierarchy,
    intervals,
    registry,
    spelling,
)
from leavewise.plans import incremental
from leavewise.plans.erasure import erase_former_employees
from leavewise.plans.payroll import settle_payroll
from leavewise.schemas import RECORD_COLUMNS, SILVER_COLUMNS
from leavewise.sources import storage, tables
from leavewise.streaming import jobs as stream_jobs
from leavewise.streaming import sources as stream_sources

# Run date used when a query is run without one.
DEFAULT_RUN_DATE = "20250101"


def silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows, derived from the whole ``leave_records`` table in the same plan."""
    return cleaning.silver_records(tables.leave_records(spark, tables_dir))


# --- layers -----------------------------------------------------------------


def period_hours(spark: SparkSession, tables_dir: str, hours_per_day: int = 8) -> DataFrame:
    """Calendar days and net hours of every bronze period, none dropped."""
    bronze = cleaning.clean_records(tables.leave_records(spark, tables_dir))
    return cleaning.period_rows(bronze, hours_per_day)


def silver_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows silver kept and how many each cleaning rule removed."""
    return cleaning.raw_row_fates(tables.leave_records(spark, tables_dir))


# --- quality ----------------------------------------------------------------


def negative_hours_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze periods with negative net hours, and how many had hours at all."""
    periods = period_hours(spark, tables_dir)
    return periods.agg(
        F.count_if(F.col("hours") < 0).cast("long").alias("negative_rows"),
        F.count("hours").cast("long").alias("checked_rows"),
    )


# --- silver and gold summaries -----------------------------------------------


# --- audits -------------------------------------------------------------------

def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records received more than once, with copies, files and arrivals."""
    return audit.exact_duplicate_groups(tables.leave_records(spark, tables_dir))


def employee_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids that appear with several names or departments."""
    return audit.employee_identity_conflicts(tables.leave_records(spark, tables_dir))


def unknown_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids in leave records that the registry never lists."""
    return audit.unknown_employee_records(
        tables.leave_records(spark, tables_dir), tables.employee_registry(spark, tables_dir)
    )


def leave_after_termination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver periods starting after the employee's registered termination."""
    return audit.leave_after_termination(silver_of(spark, tables_dir), tables.employee_registry(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str, threshold_days: int = 30) -> DataFrame:
    """Rows received long after their period ended, per department and month."""
    return audit.late_arrival_report(tables.leave_records(spark, tables_dir), threshold_days)


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file: rows, empty rows, repeats, employees, period span."""
    return audit.file_ingest_audit(tables.leave_records(spark, tables_dir))


# --- registry -----------------------------------------------------------------

def current_employee_registry(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current registry version of every employee, stored as a table
    replaced on each run; returns the stored rows."""
    path = f"{root or storage.new_work_dir(spark, 'registry')}/current_employee_registry"
    registry.current_employee_registry(tables.employee_registry(spark, tables_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def current_registry_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current registry version of every employee, as a lazy plan (nothing stored)."""
    return registry.current_employee_registry(tables.employee_registry(spark, tables_dir))


def employee_registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every distinct registry version."""
    return registry.employee_registry_history(tables.employee_registry(spark, tables_dir))


def registry_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields changed by each new registry version."""
    return registry.registry_change_log(tables.employee_registry(spark, tables_dir))


def department_hours_by_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver hours per registry department valid when each period started."""
    return registry.department_hours_by_registry(
        silver_of(spark, tables_dir), tables.employee_registry(spark, tables_dir),
        tables.departments(spark, tables_dir),
    )


# --- calendar -----------------------------------------------------------------

def employee_year_leave_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and calendar year: periods touching the year and leave days in it."""
    return calendar.employee_year_leave_days(silver_of(spark, tables_dir))


def weekday_leave_days_by_employee_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and year: covered weekdays and weekend days."""
    return calendar.weekday_leave_days_by_employee_year(silver_of(spark, tables_dir))


def department_month_leave_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and month: leave days taken and distinct employees on leave."""
    return calendar.department_month_leave_days(silver_of(spark, tables_dir))


def daily_on_leave_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employees on leave per day and department."""
    return calendar.daily_on_leave_headcount(silver_of(spark, tables_dir))


def peak_concurrent_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: the largest daily headcount, its first day and how many days reach it."""
    return calendar.peak_concurrent_leave(calendar.daily_on_leave_headcount(silver_of(spark, tables_dir)))


# --- intervals ----------------------------------------------------------------

def overlapping_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver periods sharing a day with another period of the same employee id."""
    return intervals.overlapping_periods(silver_of(spark, tables_dir))


def merged_leave_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's overlapping or back-to-back periods merged into continuous spans."""
    return intervals.merged_leave_spans(silver_of(spark, tables_dir))


def employee_distinct_leave_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: distinct days on leave against summed period days."""
    return intervals.employee_distinct_leave_days(silver_of(spark, tables_dir))


def working_day_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net hours of each silver period counting only weekdays that are no public holiday."""
    return entitlements.working_day_hours(silver_of(spark, tables_dir), current_registry_of(spark, tables_dir),
                                          tables.public_holidays(spark, tables_dir))


def leave_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each period and the employee's previous one, in (start, end) order."""
    return intervals.leave_gaps(silver_of(spark, tables_dir))


def active_employees_without_leave(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Active employees, employed all year, who took no leave in ``year``."""
    return registry.active_employees_without_leave(current_registry_of(spark, tables_dir),
                                                   silver_of(spark, tables_dir), year)


def department_leave_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each registry department's staff on leave in each month."""
    return registry.department_leave_rate_by_month(current_registry_of(spark, tables_dir),
                                                   silver_of(spark, tables_dir))


# --- hierarchies ----------------------------------------------------------------

def org_reporting_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current employee: management-chain depth, top manager and reporting cycles."""
    return hierarchy.org_reporting_depth(current_registry_of(spark, tables_dir))


def manager_team_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manager: direct and indirect reports and the leave hours of the whole team."""
    return hierarchy.manager_team_hours(current_registry_of(spark, tables_dir), silver_of(spark, tables_dir))


def department_tree_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver hours per department and rolled up through the department tree."""
    return hierarchy.department_tree_hours(
        silver_of(spark, tables_dir), current_registry_of(spark, tables_dir), tables.departments(spark, tables_dir)
    )


def department_budget_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave hours of every department tree node and year against the hours planned for its cost centers."""
    return entitlements.department_budget_hours(
        silver_of(spark, tables_dir), current_registry_of(spark, tables_dir), tables.departments(spark, tables_dir),
        tables.leave_budget_lines(spark, tables_dir))


def employee_leave_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave days that each employee has left per year."""
    return entitlements.employee_leave_balance(silver_of(spark, tables_dir), tables.leave_entitlements(spark, tables_dir))


def leave_days_by_grant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which year's granted days each leave uses up, and the days that no grant covers."""
    return entitlements.leave_days_by_grant(silver_of(spark, tables_dir), tables.leave_entitlements(spark, tables_dir))


def manager_leave_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest superior present on each manager's leave days."""
    return cover.manager_leave_cover(current_registry_of(spark, tables_dir), silver_of(spark, tables_dir))


def payroll_leave_settlement(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Leave days to settle per employee and payroll month, stored as one extract for each month."""
    return settle_payroll(tables.leave_records(spark, tables_dir), root or storage.new_work_dir(spark, "payroll"))


def team_absence_days(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Days on which at least ``share`` of a manager's direct reports are away together."""
    return hierarchy.team_absence_days(current_registry_of(spark, tables_dir), silver_of(spark, tables_dir), share)


# --- uploaded CSV files ---------------------------------------------------------


# --- bronze over time -------------------------------------------------------------

# Arrival cut-offs compared when none are given.
DEFAULT_DIFF_CUTOFFS = ("2024-12-31 23:59:59", "2025-06-30 23:59:59")


def bronze_snapshot_diff(spark: SparkSession, tables_dir: str, cutoff_a: str = DEFAULT_DIFF_CUTOFFS[0],
                         cutoff_b: str = DEFAULT_DIFF_CUTOFFS[1]) -> DataFrame:
    """Bronze records added or removed between two arrival cut-offs."""
    return incremental.bronze_snapshot_diff(tables.leave_records(spark, tables_dir), cutoff_a, cutoff_b)


def incremental_bronze_merge(spark: SparkSession, tables_dir: str, root: str | None = None,
                             days_per_job: int = 60) -> DataFrame:
    """Merge every pending day of arrivals into the stored bronze table and
    return the table."""
    merger = incremental.BronzeMerger(spark, root or storage.new_work_dir(spark, "bronze-merge"))
    return merger.run(tables.leave_records(spark, tables_dir), days_per_job)


def department_hours_asof_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department hour totals as they stood at the end of each arrival month."""
    return incremental.department_hours_asof_month(tables.leave_records(spark, tables_dir))


# --- approximate summaries ----------------------------------------------------------

def approx_distinct_employees_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct employees starting leave per department and month."""
    return approx.approx_distinct_employees_by_month(silver_of(spark, tables_dir))


def approx_hours_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net hours per department."""
    return approx.approx_hours_quantiles_by_department(silver_of(spark, tables_dir))


def approx_heavy_employee_ids(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Employee ids carrying at least ``share`` of the raw rows, to plan for skew."""
    return approx.approx_heavy_employee_ids(tables.leave_records(spark, tables_dir), share)


# --- spellings ------------------------------------------------------------------------

def department_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw department spellings grouped by normalized text, with their variants."""
    return spelling.department_name_variants(tables.leave_records(spark, tables_dir))


def normalized_employee_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold totals after normalizing name and department text, so spelling variants merge."""
    return spelling.normalized_employee_hours(silver_of(spark, tables_dir))


def missing_employee_id_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee behind each bronze record that carries no employee id."""
    bronze = cleaning.clean_records(tables.leave_records(spark, tables_dir))
    return spelling.missing_employee_id_matches(bronze, current_registry_of(spark, tables_dir),
                                                tables.departments(spark, tables_dir))


def department_text_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw department spelling mapped to a department of the tree, with the method used."""
    return spelling.department_text_matching(
        tables.leave_records(spark, tables_dir), tables.departments(spark, tables_dir)
    )


# --- streaming ------------------------------------------------------------------------------
# Each function streams the table's files through the job until it has caught
# up (an available-now trigger), then returns the job's output table.

def _table_stream(spark: SparkSession, tables_dir: str, name: str, reader) -> DataFrame:
    """A file stream over table ``name``: its folder when the table is a
    folder of part files, else the single file picked out of ``tables_dir``."""
    path = tables.table_path(tables_dir, name)
    if storage.is_dir(spark, path):
        return reader(spark, path)
    return reader(spark, tables_dir, file_glob=f"{name}.parquet")


def _record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table_stream(spark, tables_dir, "leave_records", stream_sources.leave_record_stream)


def _run(query) -> None:
    """Wait until a streaming job started with an available-now trigger has caught up."""
    query.awaitTermination()


def bronze_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bronze records appended once each, at first arrival, from a stream."""
    paths = stream_jobs.StreamPaths(root or storage.new_work_dir(spark, "bronze-stream"))
    _run(stream_jobs.start_bronze_stream(_record_stream(spark, tables_dir), paths, available_now=True))
    return stream_jobs.read_bronze_stream_table(spark, paths)


def streaming_employee_hours(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Gold totals maintained from a stream of leave records."""
    paths = stream_jobs.StreamPaths(root or storage.new_work_dir(spark, "gold-stream"))
    _run(stream_jobs.start_gold_stream(_record_stream(spark, tables_dir), paths, available_now=True))
    return stream_jobs.read_gold_stream_table(spark, paths)


def received_volume_by_day_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows and distinct employees per arrival day and department, streamed."""
    paths = stream_jobs.StreamPaths(root or storage.new_work_dir(spark, "volume-stream"))
    _run(stream_jobs.start_volume_stream(_record_stream(spark, tables_dir), paths, available_now=True))
    return stream_jobs.read_volume_table(spark, paths)


def stream_quality_monitor(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Raw rows failing each cleaning rule per arrival day, streamed."""
    paths = stream_jobs.StreamPaths(root or storage.new_work_dir(spark, "quality-stream"))
    _run(stream_jobs.start_quality_stream(_record_stream(spark, tables_dir), paths, available_now=True))
    return stream_jobs.read_quality_table(spark, paths)


def late_leave_alerts_stream(spark: SparkSession, tables_dir: str, threshold_days: int = 30,
                             root: str | None = None) -> DataFrame:
    """One alert per record first arriving long after its period ended."""
    paths = stream_jobs.StreamPaths(root or storage.new_work_dir(spark, "alert-stream"))
    _run(stream_jobs.start_late_alert_stream(_record_stream(spark, tables_dir), paths, threshold_days,
                                             available_now=True))
    return stream_jobs.read_alert_table(spark, paths)


def leave_overdraft_alerts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One alert per employee and year whose leave exceeds the days granted, streamed."""
    paths = stream_jobs.StreamPaths(root or storage.new_work_dir(spark, "overdraft-stream"))
    _run(stream_jobs.start_overdraft_alert_stream(
        _record_stream(spark, tables_dir), tables.leave_entitlements(spark, tables_dir), paths, available_now=True))
    return stream_jobs.read_overdraft_table(spark, paths)


def csv_upload_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Typed raw rows parsed from uploads as they arrive, each file once."""
    paths = stream_jobs.StreamPaths(root or storage.new_work_dir(spark, "upload-stream"))
    lines = _table_stream(spark, tables_dir, "leave_csv_lines", stream_sources.csv_line_stream)
    _run(stream_jobs.start_upload_stream(lines, paths, available_now=True))
    return stream_jobs.read_upload_tables(spark, paths)[0]


# --- models -------------------------------------------------------------------------------


def record_status_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose leave records carry a status other than the registry's."""
    return audit.record_status_mismatches(silver_of(spark, tables_dir), current_registry_of(spark, tables_dir))


def department_understaffed_days(spark: SparkSession, tables_dir: str, share: float = 0.1) -> DataFrame:
    """Days on which at least ``share`` of a registry department's employed staff are on leave."""
    return registry.department_understaffed_days(current_registry_of(spark, tables_dir),
                                                 silver_of(spark, tables_dir), share)
