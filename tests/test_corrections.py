"""Hand-worked cases: backfills, odd upload lines, close department spellings,
late arrivals and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from leavewise.operators.cleaning import silver_records
from leavewise.operators.hierarchy import manager_team_hours
from leavewise.operators.spelling import department_text_matching
from leavewise.plans.incremental import BronzeMerger
from leavewise.schemas import LEAVE_RECORDS_SCHEMA
from leavewise.sources import storage

DAY = dt.date(2024, 3, 4)


def record(employee, days=5, start=DAY, received=dt.datetime(2024, 3, 1)):
    return (employee, f"Name {employee}", "Vendas", start, start + dt.timedelta(days - 1), 0, "ativo", received, "f.csv")


def records(spark, *rows):
    return spark.createDataFrame(list(rows), LEAVE_RECORDS_SCHEMA)


# Deliberately odd upload lines with what each must give.
LINES = [
    ('1,"' + 'long ""name"" ' * 8000 + '",Vendas,2024-01-01,2024-01-05,0,ativo', "accepted"),
    ("2 ,A,B,2024-01-01,2024-01-05,0,ativo", "malformed"), ("2\r,A,B,2024-01-01,2024-01-05,0,ativo", "malformed"),
    ("3,A,B,2024-01-01 junk,2024-01-05,0,ativo", "malformed"), ("4,A,B,2024-01-01 10:30,2024-01-05T23:59:59,0,ativo", "accepted"),
    ("5,A,B,2024-01-01,2024-01-05,0,ativo\r", "accepted"), ("99999999999,A,B,,,,", "malformed"),
]


def upload_lines(spark, name="f.csv"):
    header = "employee_id,employee_name,department,vacation_start,vacation_end,absences,status"
    rows = [(name, i + 1, text, dt.datetime(2024, 1, 1)) for i, text in enumerate([header, *[t for t, _ in LINES]])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp_ntz")


@pytest.mark.parametrize("text, name, method", [
    ("Mraketing", "Marketing", "fuzzy"), ("Log.", "Logística", "abbreviation"), ("Armazém", None, "ambiguous"),
    ("Armazém Sul", "Armazém Sul", "exact"), ("Nothing like it", None, "unmatched")])
def test_close_department_spellings(spark, text, name, method):
    names = ["Marketing", "Logística", "Armazém Norte", "Armazém Sul"]
    departments = spark.createDataFrame(list(enumerate(names)), "dept_id long, dept_name string")
    row = department_text_matching(spark.createDataFrame([(text,)], "department string"), departments).first()
    assert (row.dept_name, row.method) == (name, method)


def test_merge_recovers_from_a_stop_in_its_first_write(spark):
    root = storage.new_work_dir(spark, "merge")
    for folder in ("records", "merged"):
        storage.write_text(spark, f"{root}/{folder}/_started", "")
    empty = (None,) * 7 + (dt.datetime(2024, 2, 1), "f.csv")
    raw = records(spark, empty, record(1), record(1, received=dt.datetime(2024, 3, 9)), record(2, received=dt.datetime(2024, 3, 9)))
    for _ in range(2):
        assert BronzeMerger(spark, root).run(raw, days_per_job=1).count() == 2


def test_reporting_trees_with_a_cycle(spark):
    # 1 leads 2 and 3; 3 leads 4. 5 and 6 report to each other, and 7 to 5.
    bosses = {1: None, 2: 1, 3: 1, 4: 3, 5: 6, 6: 5, 7: 5}
    current = spark.createDataFrame(list(bosses.items()), "employee_id long, manager_id long")
    hours = silver_records(records(spark, *[record(i, 1) for i in bosses]))
    found = {r.manager_id: (r.direct_reports, r.all_reports, r.team_hours) for r in manager_team_hours(current, hours).collect()}
    assert found == {1: (2, 3, 24.0), 3: (1, 1, 8.0), 5: (2, 2, 16.0), 6: (1, 2, 16.0)}
