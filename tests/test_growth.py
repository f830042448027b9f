"""Plans whose cost must not grow faster than the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leavewise.operators import cover, hierarchy, registry
from leavewise.operators.calendar import employee_spans
from leavewise.operators.cleaning import silver_records
from leavewise.plans import incremental
from leavewise.schemas import LEAVE_RECORDS_SCHEMA
from leavewise.sources import storage

DAY = dt.date(2024, 3, 1)


def _raw(spark):
    # People and leave made up for the test: one period each, received on four days.
    rows = [(i, f"P{i}", "TI", DAY, DAY + dt.timedelta(i), 0, "ativo", dt.datetime(2024, 4, 1 + i % 4), "f") for i in range(1, 9)]
    return spark.createDataFrame(rows, LEAVE_RECORDS_SCHEMA)


def _registry(spark):
    # Made up: 1 leads 2 and 3, 2 leads all others.
    rows = [(i, f"P{i}", 7, {1: None, 2: 1, 3: 1}.get(i, 2), dt.date(2020, 1, 1), None, "inativo" if i % 2 else "ativo") for i in range(1, 9)]
    return spark.createDataFrame(rows, "employee_id long, employee_name string, dept_id long, manager_id long, "
                                       "hire_date date, termination_date date, status string")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_merge_does_not_read_the_table_again_for_each_day(spark, monkeypatch):
    found, calls = incremental.first_arrivals, []
    monkeypatch.setattr(incremental, "first_arrivals", lambda rows: calls.append(1) or found(rows))
    merger = incremental.BronzeMerger(spark, storage.new_work_dir(spark, "growth"))
    assert merger.run(_raw(spark), days_per_job=1).count() == 8
    assert len(calls) == 1 and len(merger.merged_days()) == 4


def test_team_days_are_expanded_after_the_last_join(spark):
    plan = _plan(hierarchy.team_absence_days(_registry(spark), silver_records(_raw(spark))))
    assert plan.index("Generate explode") < plan.index("Join")


def test_staffing_merges_leave_before_it_meets_the_staff(spark):
    spans = _plan(employee_spans(silver_records(_raw(spark)), []))
    assert "Aggregate" not in spans[:spans.rindex("Window")]
    plan = _plan(registry.department_understaffed_days(_registry(spark), silver_records(_raw(spark))))
    assert plan.index("Join") < plan.index("lead(_reach")


def test_only_managers_time_lines_are_built(spark, monkeypatch):
    built, seen = cover.presence, []
    monkeypatch.setattr(cover, "presence", lambda current, spans: seen.append(current.count()) or built(current, spans))
    rows = cover.manager_leave_cover(_registry(spark), silver_records(_raw(spark))).collect()
    assert seen == [2]
    assert {(r.manager_id, r.first_day, r.last_day, r.stand_in_id) for r in rows} == {
        (1, DAY, DAY + dt.timedelta(1), None), (2, DAY, DAY + dt.timedelta(1), None), (2, DAY + dt.timedelta(2), DAY + dt.timedelta(2), 1)}


def test_snapshot_diff_sorts_no_rows(spark):
    diff = incremental.bronze_snapshot_diff(_raw(spark), "2024-04-01 12:00:00", "2024-04-02 12:00:00")
    assert "Sort" not in _plan(diff)
    assert diff.groupBy("change").agg(F.count("*")).collect() == [("added", 2)]
