"""Stored payroll extracts, one for each month of settlement.

``closed/payroll_month=<first day>`` holds the months that are over. They are
written once and never touched again. ``open/`` holds the months that later
arrivals may still change; each run replaces them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.payroll import known_periods, payroll_leave_settlement
from leavewise.sources import storage

_COLUMNS = ["employee_id", "payroll_month", "leave_month", "leave_days"]


def settle_payroll(raw: DataFrame, root: str, as_of: str | None = None) -> DataFrame:
    """Settle the leave days of ``raw`` and store each payroll month's extract
    under ``root``; returns the rows of all extracts.

    ``as_of`` (yyyy-MM-dd, default: the latest arrival) is the date up to which
    all records have arrived; payroll months before its month are closed. Rows
    are staged and each month moves into place as a whole, so a run that
    stopped midway is completed by the next one. Replaced open extracts stay in
    ``_replaced``, where the deployment may clear them.
    """
    spark, run = raw.sparkSession, uuid.uuid4().hex[:12]
    root = root.rstrip("/")
    if as_of is None:
        as_of = str(raw.agg(F.max("received_at").cast("date")).first()[0] or "0001-01-01")
    done = _months(spark, f"{root}/closed")
    rows = payroll_leave_settlement(known_periods(raw))
    schema = rows.schema
    if done:
        rows = rows.where(~F.col("payroll_month").cast("string").isin(done))
    staging = f"{root}/_staging/{run}"
    # One writer for each month, several where a month is large.
    rows.hint("rebalance", "payroll_month").write.partitionBy("payroll_month").parquet(staging)
    new = _months(spark, staging)
    for month in sorted(set(new) | set(_months(spark, f"{root}/open"))):
        name = f"payroll_month={month}"
        if storage.exists(spark, f"{root}/open/{name}"):
            storage.move(spark, f"{root}/open/{name}", f"{root}/_replaced/{run}/{name}")
        if month in new:
            state = "closed" if month < as_of[:7] else "open"
            storage.move(spark, f"{staging}/{name}", f"{root}/{state}/{name}")
    out = spark.createDataFrame([], schema)
    for state in ("closed", "open"):
        if _months(spark, f"{root}/{state}"):
            out = out.unionByName(spark.read.schema(schema).parquet(f"{root}/{state}"))
    return out.select(*_COLUMNS)


def _months(spark, folder: str) -> list[str]:
    return [n.split("=", 1)[1] for n, is_dir in storage.list_dir(spark, folder) if is_dir and n.startswith("payroll_month=")]
