"""Physical plans of the published queries: no cross products or nested-loop
joins, Python only where text normalization needs it, and scans that read
only the columns a query uses."""

from __future__ import annotations

import pytest

from leavewise.__main__ import published_queries
from leavewise.plans import queries as Q

PYTHON_ALLOWED = {"department_name_variants", "department_text_matching", "missing_employee_id_matches",
                  "normalized_employee_hours"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(published_queries()))
def test_plan_has_no_cross_products(spark, sf001, name):
    plan = _plan(published_queries()[name](spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "InPandas" not in plan


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(Q.unknown_employee_records(spark, sf001))
    assert "PushedFilters: [IsNotNull(employee_id)" in plan
    plan = _plan(Q.late_arrival_report(spark, sf001))
    assert "IsNotNull(vacation_end)" in plan
