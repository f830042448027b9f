"""Dated snapshots and the CSV report: reruns, older dates, incomplete or
stray entries, and report order; the stored run equals the fused plan."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from leavewise.schemas import RAW_SCHEMA
from leavewise.sources import storage


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_scan_infers_or_enforces_header(spark):
    from leavewise.sources.tables import csv_scan
    from leavewise.schemas import RAW_SCHEMA

    folder = _local(storage.new_work_dir(spark, "csv"))
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write("employee_id,employee_name,department,vacation_start,vacation_end,absences,status\n")
        f.write("1,Ana,Operações,2024-03-01,2024-03-10,,ativo\n")
    inferred = csv_scan(spark, folder)
    r = inferred.first()
    assert (r.employee_id, r.department, r.absences) == (1, "Operações", None)
    assert dict(inferred.dtypes)["vacation_start"] in ("date", "timestamp")
    typed = csv_scan(spark, folder, schema=RAW_SCHEMA).first()
    assert typed.vacation_end == dt.date(2024, 3, 10)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write("employee_name,employee_id,department,vacation_start,vacation_end,absences,status\n")
        f.write("Ana,1,Operações,2024-03-01,2024-03-10,,ativo\n")
    with pytest.raises(Exception):
        csv_scan(spark, folder, schema=RAW_SCHEMA).collect()


def test_parquet_scan_reads_a_table(spark, sf001):
    from leavewise.sources.tables import parquet_scan, table_path

    assert parquet_scan(spark, table_path(sf001, "departments")).count() > 0
