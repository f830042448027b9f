"""Incremental bronze maintenance: day-by-day merges equal one full bronze
pass, re-runs add nothing, and a stopped run resumes where it left off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leavewise.operators.cleaning import clean_records
from leavewise.plans.incremental import BronzeMerger, bronze_snapshot_diff, first_arrivals
from leavewise.schemas import LEAVE_RECORDS_SCHEMA, RECORD_COLUMNS
from leavewise.sources import storage


def _raw(spark):
    # Made-up leave rows: repeats, a null-against-0 pair, an empty row, a
    # missing id and a missing end date, arriving over three days.
    t = dt.datetime
    rows = [
        (1, "A", "TI", dt.date(2024, 3, 1), dt.date(2024, 3, 10), 2, "ativo", t(2024, 3, 1, 9), "f1"),
        (1, "A", "TI", dt.date(2024, 3, 1), dt.date(2024, 3, 10), 2, "ativo", t(2024, 3, 3, 9), "f3"),
        (1, "A", "TI", dt.date(2024, 3, 8), dt.date(2024, 3, 12), None, "ativo", t(2024, 3, 1, 9), "f0"),
        (1, "A", "TI", dt.date(2024, 3, 8), dt.date(2024, 3, 12), 0, "ativo", t(2024, 3, 2, 9), "f2"),
        (None, None, None, None, None, None, None, t(2024, 3, 2, 10), "f2"),
        (None, "B", "RH", dt.date(2024, 1, 1), dt.date(2024, 1, 5), 0, "ativo", t(2024, 3, 2, 11), "f2"),
        (2, "C", None, dt.date(2024, 2, 28), None, 3, "inativo", t(2024, 3, 3, 8), "f3"),
    ]
    return spark.createDataFrame(rows, LEAVE_RECORDS_SCHEMA)


def _rows(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


def test_daily_merges_equal_full_bronze_and_resume(spark):
    raw = _raw(spark)
    root = storage.new_work_dir(spark, "merge-test")
    merger = BronzeMerger(spark, root)
    # Merge only the first day, as if the run stopped after it.
    days = merger.pending_days(raw)
    assert days == ["2024-03-01", "2024-03-02", "2024-03-03"]
    merger.merge(raw, days[:1])
    assert merger.pending_days(raw) == days[1:]
    # Resume one day per job, then re-run a merged day: nothing changes.
    table = merger.run(raw, days_per_job=1)
    merger.merge(raw, days[1:2])
    table = merger.table()
    expected = first_arrivals(raw)
    assert _rows(table) == _rows(expected)
    assert _rows(table.select(*RECORD_COLUMNS)) == _rows(clean_records(raw))
    first = {r.employee_name: r for r in table.where(F.col("vacation_start") == dt.date(2024, 3, 8)).collect()}
    assert first["A"].first_received == dt.datetime(2024, 3, 1, 9) and first["A"].first_file == "f0"


def test_snapshot_diff_law(spark):
    raw = _raw(spark)
    a_cut, b_cut = "2024-03-01 23:59:59", "2024-03-02 23:59:59"
    diff = bronze_snapshot_diff(raw, a_cut, b_cut)
    a = clean_records(raw.where(F.col("received_at") <= F.lit(a_cut).cast("timestamp_ntz")))
    b = clean_records(raw.where(F.col("received_at") <= F.lit(b_cut).cast("timestamp_ntz")))
    added = diff.where("change = 'added'").drop("change")
    removed = diff.where("change = 'removed'").drop("change")
    assert _rows(added) == _rows(b.subtract(a))
    assert _rows(removed) == _rows(a.subtract(b))
    assert b.count() == a.count() + added.count() - removed.count()
    back = bronze_snapshot_diff(raw, b_cut, a_cut)
    assert back.where("change = 'removed'").count() == added.count()
