"""Leave taken against the days and hours planned for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions.periods import inclusive_days, weekend_days_between
from leavewise.operators.hierarchy import ancestor_closure
from leavewise.schemas import HOURS_PER_DAY, RECORD_COLUMNS


def employee_leave_balance(silver: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Per employee and year: days granted, net days taken by periods that
    start in it, and what remains (negative when overdrawn). Years with leave
    but no entitlement have null ``granted_days`` and ``remaining_days``."""
    taken = silver.groupBy(
        F.col("employee_id").cast("long").alias("employee_id"), F.year("vacation_start").alias("year")
    ).agg(F.sum(F.col("vacation_days") - F.col("absences")).alias("_taken"))
    granted = entitlements.select("employee_id", "year", "granted_days")
    return granted.join(taken, ["employee_id", "year"], "full").select(
        "employee_id", "year", "granted_days",
        F.coalesce("_taken", F.lit(0)).cast("long").alias("taken_days"),
        (F.col("granted_days") - F.coalesce("_taken", F.lit(0))).cast("long").alias("remaining_days"),
    )


def leave_days_by_grant(silver: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Per employee, first day of leave and grant: the days that the leave takes
    from the grant and what then remains of it. Days that no grant covers have a
    null ``grant_year``.

    Leave uses up the grants of its year and of earlier years, oldest first, so
    an employee's covered days and granted days run along one common count. With
    T days taken and G days granted so far, the days covered so far are T plus
    the least G - T met up to then (0 at most). Windows hold one row for each
    start day and grant of an employee.
    """
    grants = entitlements.where("granted_days > 0").groupBy("employee_id", "year").agg(
        F.sum("granted_days").cast("long").alias("granted"))
    taken = silver.groupBy(F.col("employee_id").cast("long").alias("employee_id"), "vacation_start").agg(
        F.sum(F.col("vacation_days") - F.col("absences")).cast("long").alias("taken")).where("taken > 0")
    # A year's grant comes before the leave of that year (null start first).
    events = taken.withColumn("year", F.year("vacation_start")).unionByName(grants, allowMissingColumns=True)
    so_far = Window.partitionBy("employee_id").orderBy("year", F.col("vacation_start").asc_nulls_first())
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    events = events.withColumn("_t", total("taken")).withColumn("_g", total("granted"))
    events = events.withColumn("_to", F.col("_t") + F.least(F.lit(0), F.min(
        F.when(F.col("taken").isNotNull(), F.col("_g") - F.col("_t"))).over(so_far)))
    events = events.withColumn("_from", F.coalesce(F.lag("_to").over(so_far), F.lit(0)))
    uses = events.where("taken IS NOT NULL").select("employee_id", "vacation_start", "taken", "_from", "_to")
    given = events.where("granted IS NOT NULL").select(
        "employee_id", F.col("year").alias("grant_year"), (F.col("_g") - F.col("granted")).alias("_begin"), F.col("_g").alias("_end"))
    last = F.least("_to", "_end")
    covered = uses.join(given, "employee_id").where("_from < _end AND _to > _begin").select(
        "employee_id", "vacation_start", "grant_year", (last - F.greatest("_from", "_begin")).alias("days"),
        (F.col("_end") - last).alias("days_left"))
    open_days = F.col("taken") - (F.col("_to") - F.col("_from"))
    uncovered = uses.where(open_days > 0).select(
        "employee_id", "vacation_start", F.lit(None).cast("int").alias("grant_year"), open_days.alias("days"),
        F.lit(None).cast("long").alias("days_left"))
    return covered.unionByName(uncovered)


def department_budget_hours(silver: DataFrame, current: DataFrame, departments: DataFrame,
                            budget_lines: DataFrame) -> DataFrame:
    """Per department and year: leave hours of the department and all below it
    against the hours planned for their cost centers.

    Silver is reduced to one row per employee and year, then per department and
    year, before it meets the department tree. A cost center that several
    departments of a subtree carry counts once there.
    """
    tree = departments.select(F.col("dept_id").alias("node"), F.col("parent_dept_id").alias("parent"))
    within = ancestor_closure(tree).unionByName(tree.select("node", F.col("node").alias("ancestor")))
    per_employee = silver.groupBy(
        F.col("employee_id").cast("long").alias("employee_id"), F.year("vacation_start").alias("year")
    ).agg(F.sum("hours").alias("hours"))
    own = per_employee.join(current.select("employee_id", "dept_id"), "employee_id").groupBy(
        F.col("dept_id").alias("node"), "year"
    ).agg(F.sum("hours").alias("hours"))
    used = within.join(own, "node").groupBy(F.col("ancestor").alias("dept_id"), "year").agg(
        F.sum("hours").alias("_hours"))
    centers = within.join(departments.select(F.col("dept_id").alias("node"), "cost_center"), "node").select(
        F.col("ancestor").alias("dept_id"), "cost_center").distinct()
    planned = budget_lines.groupBy("cost_center", "year").agg(F.sum("planned_hours").alias("planned"))
    budget = centers.join(planned, "cost_center").groupBy("dept_id", "year").agg(
        F.sum("planned").cast("long").alias("budget_hours"))
    hours = F.coalesce("_hours", F.lit(0.0))
    return used.join(budget, ["dept_id", "year"], "full").join(
        departments.select("dept_id", "dept_name"), "dept_id"
    ).select("dept_id", "year", "dept_name", hours.alias("leave_hours"), "budget_hours",
             (hours > F.col("budget_hours")).alias("over_budget"))


def working_day_hours(silver: DataFrame, current: DataFrame, holidays: DataFrame,
                      hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Each silver period with the weekdays in it that are no holiday for the
    employee, and the net hours that they make.

    Weekdays are counted in closed form. Holidays form one short list for
    everyone and one for each department that has its own.
    """
    days = holidays.where(F.dayofweek("holiday_date").between(2, 6))
    everyone = days.where("dept_id IS NULL").agg(F.collect_set("holiday_date")).scalar()
    local = days.where("dept_id IS NOT NULL").groupBy("dept_id").agg(F.collect_set("holiday_date").alias("_local"))
    by_employee = current.join(local, "dept_id").select(F.col("employee_id").alias("_eid"), "_local")
    rows = silver.join(by_employee, F.col("employee_id").cast("long") == F.col("_eid"), "left")
    rows = rows.withColumn("_off", F.array_union(everyone, F.coalesce("_local", F.array().cast("array<date>"))))
    covered = F.size(F.filter("_off", lambda d: d.between(F.col("vacation_start"), F.col("vacation_end"))))
    weekdays = F.greatest(inclusive_days(), F.lit(0)) - weekend_days_between("vacation_start", "vacation_end")
    rows = rows.withColumn("working_days", (weekdays - covered).cast("int"))
    return rows.select(
        *RECORD_COLUMNS, "vacation_days", "hours", "working_days",
        ((F.col("working_days") - F.col("absences")) * hours_per_day).cast("double").alias("working_hours"))
