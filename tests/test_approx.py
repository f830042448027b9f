"""Approximate summaries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from leavewise.plans import queries as Q
from tests.helpers import duck_rows


@pytest.fixture(scope="module")
def tables(sf01):
    return sf01


def test_heavy_ids_meet_thresholds(spark, tables):
    _, exact = duck_rows("SELECT employee_id, COUNT(*) FROM leave_records WHERE employee_id IS NOT NULL "
                         "GROUP BY 1", tables)
    counts = dict(exact)
    total = sum(counts.values())
    got = {r.employee_id: r.approx_rows for r in Q.approx_heavy_employee_ids(spark, tables).collect()}
    for i, c in counts.items():
        if c >= 0.01 * total:
            assert i in got
        if c < 0.009 * total:
            assert i not in got
    for i, est in got.items():
        assert abs(est - counts[i]) <= 0.001 * total


def test_day_sketches_union_to_month_estimates(spark, tables):
    from pyspark.sql import functions as F

    from leavewise.operators.approx import employee_sketches_by_day

    silver = Q.silver_of(spark, tables)
    days = employee_sketches_by_day(silver)
    months = days.groupBy("department", F.trunc("vacation_start", "month").alias("start_month")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("employee_sketch")).alias("from_days"))
    direct = Q.approx_distinct_employees_by_month(spark, tables)
    j = months.join(direct, [months.department.eqNullSafe(direct.department),
                             months.start_month == direct.start_month])
    assert j.count() == direct.count()
    assert j.where(F.col("from_days") != F.col("approx_employees")).count() == 0
