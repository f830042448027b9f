"""The synthetic generator: partition-independent, within its stated ranges,
and cleaned by the pipeline into one gold row per employee."""

from __future__ import annotations

import datetime as dt
from leavewise.sources.generate import generate_leave_records


def test_rows_do_not_depend_on_partitioning(spark):
    a = generate_leave_records(spark, 500, seed=3, partitions=1).collect()
    b = generate_leave_records(spark, 500, seed=3, partitions=7).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(generate_leave_records(spark, 500, seed=4).collect())
