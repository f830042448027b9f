"""Approximate summaries for dashboards and capacity planning.

Distinct counts use mergeable HLL sketches, quantiles use Spark's
Greenwald-Khanna percentile sketch; both are aggregated partially on each
executor and merged after the shuffle, so memory per group is bounded by the
sketch size, not by the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's bucket count: about 0.8% relative standard error.
HLL_LG_K = 14
# Accuracy of percentile sketches: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_employees_by_month(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct employees starting leave per department and month.
    Small groups stay in the sketch's exact list mode."""
    return silver.groupBy("department", F.trunc("vacation_start", "month").alias("start_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_k)).alias("approx_employees")
    )


def employee_sketches_by_day(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per department and start day, a binary HLL sketch of employee ids; the
    sketches union (``hll_union_agg``) into any coarser period without
    rereading the records."""
    return silver.groupBy("department", "vacation_start").agg(
        F.hll_sketch_agg("employee_id", lg_k).alias("employee_sketch")
    )


def approx_hours_quantiles_by_department(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours per department,
    each an hours value that occurs in it, with the exact period count."""
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    g = silver.groupBy("department").agg(F.count(F.lit(1)).alias("periods"), q.alias("_q"))
    return g.select(
        "department", "periods",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_heavy_employee_ids(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Employee ids carrying at least ``share`` of the raw rows with an id.

    Counts per id come from a partial aggregation, which collapses a hot id on
    every executor before the shuffle, so they are exact and cheap; the total
    is a scalar subquery of the same plan.
    """
    rows = raw.where(F.col("employee_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_id = rows.groupBy("employee_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return per_id.where(F.col("approx_rows") >= F.lit(share) * total)
