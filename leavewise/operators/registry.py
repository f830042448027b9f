"""The versioned HR registry: current versions, validity history and change
logs, and attributing leave to the department valid at a date.

Registry versions of one employee are few, so windows partitioned by
employee_id stay small; exact repeated rows are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.schemas import REGISTRY_COLUMNS, REGISTRY_TIE_ORDER, REGISTRY_TRACKED_FIELDS
from leavewise.sources.storage import materialize


def _version_order() -> list[Column]:
    return [F.col("updated_at").asc()] + [F.col(c).asc_nulls_last() for c in REGISTRY_TIE_ORDER]


def registry_versions(registry: DataFrame) -> DataFrame:
    """Distinct registry rows of each employee in version order, with
    ``version`` (1-based), ``valid_from``, ``valid_to`` and ``is_current``."""
    distinct = registry.select(*REGISTRY_COLUMNS).distinct()
    w = Window.partitionBy("employee_id").orderBy(*_version_order())
    return (
        distinct.withColumn("version", F.row_number().over(w).cast("int"))
        .withColumn("valid_from", F.col("updated_at"))
        .withColumn("valid_to", F.lead("updated_at").over(w))
        .withColumn("is_current", F.lead("version").over(w).isNull())
    )


def employee_registry_history(registry: DataFrame) -> DataFrame:
    """One row per distinct registry version with its validity interval."""
    v = registry_versions(registry)
    return v.select(
        "employee_id", "version", "employee_name", "dept_id", "manager_id", "hire_date",
        "termination_date", "status", "valid_from", "valid_to", "is_current",
    )


def current_employee_registry(registry: DataFrame) -> DataFrame:
    """The current version of every employee: among its distinct rows with the
    latest ``updated_at``, the first in tie order; ``ambiguous`` tells whether
    several different rows share that instant."""
    distinct = registry.select(*REGISTRY_COLUMNS).distinct()
    latest = Window.partitionBy("employee_id")
    order = Window.partitionBy("employee_id").orderBy(
        F.col("updated_at").desc(), *[F.col(c).asc_nulls_last() for c in REGISTRY_TIE_ORDER]
    )
    ranked = (
        distinct.withColumn("_latest", F.max("updated_at").over(latest))
        .where(F.col("updated_at") == F.col("_latest"))
        .withColumn("_rn", F.row_number().over(order))
        .withColumn("_n", F.count(F.lit(1)).over(latest))
    )
    return ranked.where(F.col("_rn") == 1).select(
        *REGISTRY_COLUMNS, (F.col("_n") > 1).alias("ambiguous")
    )


def registry_change_log(registry: DataFrame) -> DataFrame:
    """For each version after the first, the tracked fields whose value
    differs from the previous version (null against a value is a change)."""
    v = registry_versions(registry)
    w = Window.partitionBy("employee_id").orderBy("version")
    changes = [
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in REGISTRY_TRACKED_FIELDS
    ]
    out = v.select(
        "employee_id", "version", "updated_at",
        F.filter(F.array(*changes), lambda x: x.isNotNull()).alias("changed_fields"),
    )
    return out.where(F.col("version") > 1)


def department_at_start(silver_by_day: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the dept_id of the registry version valid at the start of each
    row's ``vacation_start`` day (null when none is valid or the id is not
    registered).

    ``silver_by_day`` should already be aggregated to one row per
    (employee_id, vacation_start): the join then touches one row per employee
    and day, however many periods a hot id has. The join is an equi-join on
    employee_id followed by the interval test; an employee's versions are few.
    """
    h = history.select(
        F.col("employee_id").alias("_hid"), "dept_id", "valid_from", "valid_to"
    )
    day = F.col("vacation_start").cast("timestamp_ntz")
    cond = (
        (F.col("employee_id").cast("long") == F.col("_hid"))
        & (F.col("valid_from") <= day)
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    return silver_by_day.join(h, cond, "left").drop("_hid", "valid_from", "valid_to")


def department_hours_by_registry(silver: DataFrame, registry: DataFrame, departments: DataFrame) -> DataFrame:
    """Silver hours per registry department valid when each period started.

    Silver is pre-aggregated per (employee, start day) before the interval
    join; department names come from a join with the department table.
    """
    by_day = silver.groupBy("employee_id", "vacation_start").agg(
        F.count(F.lit(1)).alias("_periods"), F.sum("hours").alias("_hours")
    )
    hist = employee_registry_history(registry)
    attributed = department_at_start(by_day, hist)
    per_dept = attributed.groupBy("dept_id").agg(
        F.sum("_periods").cast("long").alias("periods"), F.sum("_hours").alias("total_hours")
    )
    names = departments.select(F.col("dept_id").alias("_did"), "dept_name")
    return per_dept.join(names, per_dept.dept_id == names._did, "left").select(
        "dept_id", "dept_name", "periods", "total_hours"
    )


def employed_on(current: DataFrame, day: Column) -> Column:
    """True when the employee was hired on or before ``day`` and not
    terminated on or before it."""
    return (F.col("hire_date") <= day) & (
        F.col("termination_date").isNull() | (F.col("termination_date") > day)
    )


def active_employees_without_leave(current: DataFrame, silver: DataFrame, year: int = 2024) -> DataFrame:
    """Current active employees, employed the whole ``year``, with no silver
    period covering any day of it."""
    jan1 = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    dec31 = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    candidates = current.where(
        (F.col("status") == "ativo")
        & (F.col("hire_date") <= jan1)
        & (F.col("termination_date").isNull() | (F.col("termination_date") > dec31))
    )
    on_leave = silver.where(
        (F.col("vacation_end") >= F.col("vacation_start"))
        & (F.col("vacation_start") <= dec31)
        & (F.col("vacation_end") >= jan1)
    ).select(F.col("employee_id").cast("long").alias("_lid")).distinct()
    return candidates.join(on_leave, F.col("employee_id") == F.col("_lid"), "left_anti").select(
        "employee_id", "employee_name", "dept_id", "hire_date"
    )


def _first_month_on_or_after(d: Column) -> Column:
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))


def _last_month_before(d: Column) -> Column:
    return F.add_months(F.trunc(F.date_sub(d, 1), "month"), 0)


def department_leave_rate_by_month(current: DataFrame, silver: DataFrame) -> DataFrame:
    """Per current department and month: staff employed on the month's first
    day, how many of them had a silver period covering a day of the month,
    and the share.

    Headcounts come from +1/-1 events at the months an employee enters and
    leaves the staff, summed by a running window per department over months;
    the month grid of each department is its own range of months exploded,
    so nothing crosses departments with months.
    """
    valid = silver.where(F.col("vacation_end") >= F.col("vacation_start"))
    # The month range is two values; fetching them once keeps every later
    # expression a literal instead of a repeated subquery over silver.
    bounds = valid.agg(
        F.trunc(F.min("vacation_start"), "month").alias("lo"),
        F.trunc(F.max("vacation_end"), "month").alias("hi"),
    ).first()
    if bounds is None or bounds["lo"] is None:
        return current.sparkSession.createDataFrame(
            [], "dept_id bigint, month date, headcount bigint, on_leave bigint, leave_rate double"
        )
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    first = F.greatest(_first_month_on_or_after(F.col("hire_date")), lo)
    last = F.least(
        F.when(F.col("termination_date").isNull(), hi).otherwise(_last_month_before(F.col("termination_date"))),
        hi,
    )
    staff = materialize(current.select(
        F.col("employee_id").alias("_sid"), F.col("dept_id"), first.alias("_from"), last.alias("_to")
    ).where(F.col("_from") <= F.col("_to")))
    events = staff.select("dept_id", F.col("_from").alias("month"), F.lit(1).alias("_delta")).unionByName(
        staff.select("dept_id", F.add_months("_to", 1).alias("month"), F.lit(-1).alias("_delta"))
    ).groupBy("dept_id", "month").agg(F.sum("_delta").alias("_delta"))
    grid = staff.groupBy("dept_id").agg(F.min("_from").alias("_a"), F.max("_to").alias("_b")).select(
        F.col("dept_id").alias("_gd"),
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("_gm"),
    )
    w = Window.partitionBy("_gd").orderBy("_gm").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heads = grid.join(
        events, F.col("_gd").eqNullSafe(F.col("dept_id")) & (F.col("_gm") == F.col("month")), "left"
    ).select(
        F.col("_gd").alias("dept_id"), F.col("_gm").alias("month"),
        F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(w).cast("long").alias("headcount"),
    )
    months = F.sequence(F.trunc("vacation_start", "month"), F.trunc("vacation_end", "month"),
                        F.expr("INTERVAL 1 MONTH"))
    leave_months = valid.select(
        F.col("employee_id").cast("long").alias("_lid"), F.explode(months).alias("_lm")
    ).distinct()
    on_leave = leave_months.join(
        staff, (F.col("_lid") == F.col("_sid")) & (F.col("_lm") >= F.col("_from")) & (F.col("_lm") <= F.col("_to"))
    ).groupBy(F.col("dept_id").alias("_od"), F.col("_lm").alias("_om")).agg(
        F.count(F.lit(1)).alias("on_leave")
    )
    out = heads.where(F.col("headcount") > 0).join(
        on_leave, F.col("dept_id").eqNullSafe(F.col("_od")) & (F.col("month") == F.col("_om")), "left"
    )
    return out.select(
        "dept_id", "month", "headcount",
        F.coalesce(F.col("on_leave"), F.lit(0)).cast("long").alias("on_leave"),
        (F.coalesce(F.col("on_leave"), F.lit(0)) / F.col("headcount")).alias("leave_rate"),
    )


def department_understaffed_days(current: DataFrame, silver: DataFrame, share: float = 0.1) -> DataFrame:
    """Days on which at least ``share`` of a registry department's employed
    staff are on leave.

    Staff are current employees of the department employed that day (hired on
    or before it, not terminated on or before it); leave counts only the days
    of an employee's periods inside that employment. On-leave counts come
    from the sweep line over merged spans; headcounts from a second sweep,
    where hires and terminations are +1/-1 events per department and each
    leave day reads the running sum at its date. Both windows hold rows per
    department and day, bounded by the calendar.
    Columns: dept_id, leave_date, headcount, on_leave, away_share.
    """
    from leavewise.operators.calendar import employee_spans, headcount_runs

    staff = current.select(
        F.col("employee_id").alias("_sid"), "dept_id", "hire_date", "termination_date"
    ).where(F.col("hire_date").isNotNull() & (
        F.col("termination_date").isNull() | (F.col("termination_date") > F.col("hire_date"))))
    spans = employee_spans(silver.select(
        F.col("employee_id").cast("long").alias("employee_id"), "vacation_start", "vacation_end"), [])
    clipped = spans.join(staff, F.col("employee_id") == F.col("_sid")).select(
        "dept_id", F.greatest("span_start", "hire_date").alias("span_start"),
        F.least("span_end", F.date_sub("termination_date", 1)).alias("span_end"),
    ).where("span_end >= span_start")
    on_leave = headcount_runs(clipped, ["dept_id"]).select(
        "dept_id", F.explode(F.sequence("from_day", "to_day")).alias("leave_date"), "employees")
    events = staff.select("dept_id", F.col("hire_date").alias("_day"), F.lit(1).alias("_delta")).unionByName(
        staff.where(F.col("termination_date").isNotNull()).select(
            "dept_id", F.col("termination_date").alias("_day"), F.lit(-1).alias("_delta"))
    ).groupBy("dept_id", "_day").agg(F.sum("_delta").alias("_delta"))
    sweep = events.select("dept_id", "_day", F.lit(0).alias("_kind"), "_delta",
                          F.lit(None).cast("long").alias("on_leave")).unionByName(
        on_leave.select("dept_id", F.col("leave_date").alias("_day"), F.lit(1).alias("_kind"),
                        F.lit(0).cast("long").alias("_delta"), F.col("employees").alias("on_leave"))
    )
    w = Window.partitionBy("dept_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    days = sweep.select(
        "dept_id", "_day", "_kind", "on_leave", F.sum("_delta").over(w).cast("long").alias("headcount")
    ).where(F.col("_kind") == 1)
    return days.where(
        (F.col("headcount") > 0) & (F.col("on_leave") >= F.lit(share) * F.col("headcount"))
    ).select(
        "dept_id", F.col("_day").alias("leave_date"), "headcount", "on_leave",
        (F.col("on_leave") / F.col("headcount")).alias("away_share"),
    )
