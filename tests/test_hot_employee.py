"""Joins on the employee id split the rows of an id that holds many of them."""

from __future__ import annotations

import pytest

from leavewise.plans import queries as Q

# Thresholds small enough for the test tables, and no broadcast joins.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.mark.parametrize("query", [Q.leave_after_termination])
def test_hot_id_is_split(spark, sf01, query):
    expected = query(spark, sf01).count()
    before = {k: spark.conf.get(k, None) for k in SMALL}
    try:
        for k, v in SMALL.items():
            spark.conf.set(k, v)
        found = query(spark, sf01)
        assert len(found.collect()) == expected > 0
        final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "SortMergeJoin(skew=true)" in final and "SortMergeJoin [" not in final
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
