"""Payroll extracts: each leave day settled once, closed months never touched."""

from __future__ import annotations

import datetime as dt
import os

from leavewise.plans.payroll import settle_payroll
from leavewise.sources import storage

SCHEMA = ("employee_id long, employee_name string, department string, vacation_start date, vacation_end date, "
          "absences int, status string, received_at timestamp_ntz")


def _record(employee, start, end, received):
    d = dt.date.fromisoformat
    return employee, "Ana", "TI", d(start), d(end), None, "ativo", dt.datetime.fromisoformat(received)


def _rows(df):
    return sorted((r[0], str(r[1])[:7], str(r[2])[:7], r[3]) for r in df.collect())


def test_late_records_are_settled_later_and_closed_months_stay(spark):
    root = storage.new_work_dir(spark, "payroll")
    early = [_record(1, "2024-01-30", "2024-02-02", "2024-01-10"), _record(2, "2024-02-01", "2024-02-03", "2024-02-20")]
    first = _rows(settle_payroll(spark.createDataFrame(early, SCHEMA), root))
    assert first == [(1, "2024-01", "2024-01", 2), (1, "2024-02", "2024-02", 2), (2, "2024-02", "2024-02", 3)]
    folder = f"{root}/closed/payroll_month=2024-01-01".removeprefix("file:")
    files = {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in os.listdir(folder)}

    # Arrives in March: only the two January days that nothing covered before are new.
    late = [*early, _record(1, "2024-01-28", "2024-01-31", "2024-03-05")]
    second = _rows(settle_payroll(spark.createDataFrame(late, SCHEMA), root))
    assert second == sorted([*first, (1, "2024-03", "2024-01", 2)])
    assert files == {n: os.stat(f"{folder}/{n}").st_mtime_ns for n in os.listdir(folder)}
    assert _rows(settle_payroll(spark.createDataFrame(late, SCHEMA), root)) == second


def test_no_records(spark):
    assert settle_payroll(spark.createDataFrame([], SCHEMA), storage.new_work_dir(spark, "payroll")).count() == 0
