"""Department staffing: leave counts only inside employment, and people
terminated before they were hired never count as staff."""

from __future__ import annotations

import datetime as dt

from leavewise.operators.cleaning import silver_records
from leavewise.operators.registry import department_understaffed_days
from leavewise.schemas import LEAVE_RECORDS_SCHEMA

D = dt.date


def test_understaffed_days_respect_employment(spark):
    # Made-up registry: four people in department 7; one left on 2024-03-03,
    # one has a termination date before the hire date.
    registry = spark.createDataFrame(
        [
            (1, "A", 7, None, D(2020, 1, 1), None, "ativo"),
            (2, "B", 7, None, D(2020, 1, 1), D(2024, 3, 3), "inativo"),
            (3, "C", 7, None, D(2020, 1, 1), None, "ativo"),
            (4, "D", 7, None, D(2024, 5, 1), D(2024, 4, 1), "inativo"),
        ],
        "employee_id bigint, employee_name string, dept_id bigint, manager_id bigint, "
        "hire_date date, termination_date date, status string",
    )
    t = dt.datetime(2024, 1, 1)
    # Made-up leave: B is away 2024-03-01..05 but employed only until 03-02.
    raw = spark.createDataFrame(
        [(2, "B", "X", D(2024, 3, 1), D(2024, 3, 5), 0, "ativo", t, "f"),
         (4, "D", "X", D(2024, 3, 1), D(2024, 3, 1), 0, "ativo", t, "f")],
        LEAVE_RECORDS_SCHEMA,
    )
    got = {(r.leave_date, r.headcount, r.on_leave) for r in
           department_understaffed_days(registry, silver_records(raw), share=0.3).collect()}
    assert got == {(D(2024, 3, 1), 3, 1), (D(2024, 3, 2), 3, 1)}
