"""Leave by calendar unit: years, months and days covered by periods.

A period covers each day from its start to its end inclusive; reversed
periods cover none. Periods are split across years or months by exploding the
(few) units they touch, never their days; day-level counts come from a sweep
line over merged spans, so no intermediate result grows with period length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.periods import covered_days_between, weekend_days_between


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("vacation_end") >= F.col("vacation_start"))


def split_by_year(silver: DataFrame) -> DataFrame:
    """One row per (period, calendar year it touches) with ``year``,
    ``year_start``/``year_end`` clipped bounds and ``days`` covered."""
    df = _valid(silver).withColumn(
        "year", F.explode(F.sequence(F.year("vacation_start"), F.year("vacation_end")))
    )
    lo = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    hi = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    return df.withColumn("year_start", F.greatest(F.col("vacation_start"), lo)).withColumn(
        "year_end", F.least(F.col("vacation_end"), hi)
    ).withColumn("days", F.datediff("year_end", "year_start") + 1)


def split_by_month(silver: DataFrame) -> DataFrame:
    """One row per (period, calendar month it touches) with ``month`` (first
    day) and ``days`` covered in it."""
    months = F.sequence(
        F.trunc("vacation_start", "month"), F.trunc("vacation_end", "month"), F.expr("INTERVAL 1 MONTH")
    )
    df = _valid(silver).withColumn("month", F.explode(months))
    return df.withColumn(
        "days", covered_days_between("vacation_start", "vacation_end", "month", F.last_day("month"))
    )


def employee_year_leave_days(silver: DataFrame) -> DataFrame:
    y = split_by_year(silver)
    return y.groupBy("employee_id", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("periods"), F.sum("days").cast("long").alias("leave_days")
    )


def weekday_leave_days_by_employee_year(silver: DataFrame) -> DataFrame:
    """Per employee and year: covered weekdays (Mon-Fri) and weekend days,
    counted in closed form from each clipped period's bounds."""
    y = split_by_year(silver)
    weekend = weekend_days_between("year_start", "year_end")
    return y.groupBy("employee_id", F.col("year").cast("int").alias("year")).agg(
        F.sum(F.col("days") - weekend).cast("long").alias("weekday_days"),
        F.sum(weekend).cast("long").alias("weekend_days"),
    )


def department_month_leave_days(silver: DataFrame) -> DataFrame:
    m = split_by_month(silver)
    return m.groupBy("department", "month").agg(
        F.sum("days").cast("long").alias("leave_days"),
        F.countDistinct("employee_id").alias("employees"),
    )


def employee_spans(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, employee_id): maximal runs of covered days, merging
    overlapping and back-to-back periods. Columns: keys, employee_id,
    span_start, span_end, periods (rows merged)."""
    p = _valid(periods).groupBy(*keys, "employee_id", "vacation_start", "vacation_end").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*keys, "employee_id").orderBy("vacation_start", "vacation_end")
    before, all_rows = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The rows that begin a span say where the one before it ended, so one sort does
    # and the merged rows need no table of their own.
    p = p.select(
        *keys, "employee_id", "vacation_start", "vacation_end",
        F.max("vacation_end").over(before).alias("_reach"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.max("vacation_end").over(all_rows).alias("_last"), F.sum("_n").over(all_rows).alias("_all"),
    ).where(F.col("_reach").isNull() | (F.datediff("vacation_start", "_reach") > 1))
    return p.select(
        *keys, "employee_id", F.col("vacation_start").alias("span_start"),
        F.coalesce(F.lead("_reach").over(w), "_last").alias("span_end"),
        (F.coalesce(F.lead("_before").over(w), "_all") - F.col("_before")).alias("periods"),
    )


def headcount_runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., from_day, to_day, employees): runs of days with the same number
    of employees covered, by a sweep line. ``spans`` of one employee must not overlap.

    A span adds one employee from its first day and removes it the day after its
    last. The +1/-1 events are summed per key and day, and a running sum per key
    over event days gives the headcount. The running window holds one row per
    event day of a key, bounded by the calendar.
    """
    events = spans.select(*keys, F.inline(F.array(
        F.struct(F.col("span_start").alias("_d"), F.lit(1).alias("_delta")),
        F.struct(F.date_add("span_end", 1).alias("_d"), F.lit(-1).alias("_delta")),
    ))).groupBy(*keys, "_d").agg(F.sum("_delta").alias("_delta"))
    w = Window.partitionBy(*keys).orderBy("_d")
    return events.select(
        *keys, F.col("_d").alias("from_day"), F.date_sub(F.lead("_d").over(w), 1).alias("to_day"),
        F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("employees"),
    ).where(F.col("employees") > 0)


def daily_distinct_employees(periods: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., leave_date, employees): distinct employees covered per key and
    day. Each employee's periods merge into non-overlapping spans, and only runs
    of days with a positive headcount are expanded into days, so the data never
    grows by period length."""
    return headcount_runs(employee_spans(periods, keys), keys).select(
        *keys,
        F.explode(F.sequence("from_day", "to_day")).alias("leave_date"),
        F.col("employees").cast("long").alias("employees"),
    )


def daily_on_leave_headcount(silver: DataFrame) -> DataFrame:
    """Distinct employees on leave per day and department."""
    d = daily_distinct_employees(silver, ["department"])
    return d.select("leave_date", "department", "employees")


def peak_concurrent_leave(headcount: DataFrame) -> DataFrame:
    """Per department: the largest daily headcount, the first day reaching it
    and how many days reach it. The peak is a window maximum per department
    over its days (one row per day, bounded by the calendar), so the
    headcount is computed once."""
    w = Window.partitionBy("department")
    at_peak = headcount.withColumn("peak_employees", F.max("employees").over(w)).where(
        F.col("employees") == F.col("peak_employees")
    )
    return at_peak.groupBy("department", "peak_employees").agg(
        F.min("leave_date").alias("peak_date"), F.count(F.lit(1)).alias("peak_days")
    )
