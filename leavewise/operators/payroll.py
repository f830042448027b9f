"""Leave days handed over to payroll, each settled once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.calendar import split_by_month
from leavewise.operators.cleaning import all_null, cast_integers, fill_defaults, period_rows
from leavewise.schemas import RECORD_COLUMNS


def known_periods(raw: DataFrame) -> DataFrame:
    """Silver periods as (employee_id, vacation_start, vacation_end) with
    ``known_at``, the first arrival of a raw row that says so."""
    rows = fill_defaults(cast_integers(raw.where(~all_null(RECORD_COLUMNS)).select(*RECORD_COLUMNS, "received_at")))
    silver = period_rows(rows).where(F.col("employee_id").isNotNull() & (F.col("hours") >= 0))
    return silver.groupBy("employee_id", "vacation_start", "vacation_end").agg(F.min("received_at").alias("known_at"))


def payroll_leave_settlement(periods: DataFrame) -> DataFrame:
    """Per employee, month of settlement and month of leave: the days settled.

    A day is settled in its own month or, if later, in the month in which the
    first period covering it became known. ``periods`` comes from
    ``known_periods``.

    The days of a month are the bits of one number. Periods combine by OR before
    the shuffle, so an employee has at most one row for each pair of months,
    however many periods or days there are; days that an earlier settlement
    holds already are the bits set before.
    """
    months = split_by_month(periods)
    first = F.dayofmonth(F.greatest("vacation_start", "month"))
    last = F.dayofmonth(F.least("vacation_end", F.last_day("month")))
    bit = lambda n: F.pow(F.lit(2.0), n).cast("long")
    masks = months.select(
        "employee_id", F.greatest("month", F.trunc("known_at", "month")).alias("payroll_month"),
        F.col("month").alias("leave_month"), (bit(last) - bit(first - 1)).alias("_days"),
    ).groupBy("employee_id", "payroll_month", "leave_month").agg(F.bit_or("_days").alias("_days"))
    so_far = Window.partitionBy("employee_id", "leave_month").orderBy("payroll_month")
    settled = masks.withColumn("_all", F.bit_count(F.bit_or("_days").over(so_far)))
    days = F.col("_all") - F.lag("_all", 1, 0).over(so_far)
    return settled.select("employee_id", "payroll_month", "leave_month", days.cast("long").alias("leave_days")).where(
        "leave_days > 0")
