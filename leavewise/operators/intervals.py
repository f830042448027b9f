"""Per-employee interval analytics: overlaps, merged spans, gaps and distinct
leave days.

Periods first collapse to distinct (employee_id, start, end) intervals with a
multiplicity. However many records an employee has - the shared pool id holds
a large share of all rows - its distinct intervals are bounded by the calendar
(days in range times period lengths), so per-employee windows run over a
bounded number of rows.

Overlap pairs are found with a bucketed range join: each interval is listed
under every time bucket it covers and matched with intervals *starting* in
that bucket, on (employee_id, bucket). That finds every overlapping pair
(one of the two always starts inside the other) without pairing all intervals
of an employee, and spreads a hot employee across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.calendar import employee_spans
from leavewise.schemas import RECORD_COLUMNS
from leavewise.sources.storage import materialize

# Width of the time buckets of the range join, in days.
DEFAULT_BUCKET_DAYS = 14



def distinct_intervals(silver: DataFrame, covering_only: bool = True) -> DataFrame:
    """(employee_id, vacation_start, vacation_end, n): distinct intervals and
    how many rows carry each; reversed periods dropped when ``covering_only``."""
    df = silver
    if covering_only:
        df = df.where(F.col("vacation_end") >= F.col("vacation_start"))
    return df.groupBy("employee_id", "vacation_start", "vacation_end").agg(
        F.count(F.lit(1)).alias("n")
    )


def overlapping_interval_pairs(intervals: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Every ordered pair (i, j) of different distinct intervals of one
    employee that share a day, with ``shared_days`` and j's multiplicity.

    Columns: employee_id, s, e (interval i), n_j, shared_days.
    """
    def bucket(d):
        return F.floor(F.datediff(d, F.lit("1970-01-01").cast("date")) / F.lit(bucket_days)).cast("long")

    probe = intervals.select(
        "employee_id",
        F.col("vacation_start").alias("s"),
        F.col("vacation_end").alias("e"),
        F.explode(F.sequence(bucket(F.col("vacation_start")), bucket(F.col("vacation_end")))).alias("b"),
    )
    build = intervals.select(
        F.col("employee_id").alias("_emp"),
        F.col("vacation_start").alias("s2"),
        F.col("vacation_end").alias("e2"),
        F.col("n").alias("n2"),
        bucket(F.col("vacation_start")).alias("_b"),
    )
    # j starts inside i: s <= s2 <= e; the pair itself excluded.
    found = probe.join(
        build,
        (F.col("employee_id") == F.col("_emp")) & (F.col("b") == F.col("_b"))
        & (F.col("s2") >= F.col("s")) & (F.col("s2") <= F.col("e"))
        & ~((F.col("s2") == F.col("s")) & (F.col("e2") == F.col("e"))),
    )
    found = found.select(
        "employee_id", "s", "e", "s2", "e2",
        (F.datediff(F.least("e", "e2"), F.greatest("s", "s2")) + 1).alias("shared_days"),
    )
    # Pairs with equal starts are found from both sides; strictly later starts
    # only from the earlier interval, so add their mirror image.
    mirrored = found.where(F.col("s2") > F.col("s")).select(
        "employee_id", F.col("s2").alias("s"), F.col("e2").alias("e"),
        F.col("s").alias("s2"), F.col("e").alias("e2"), "shared_days",
    )
    pairs = found.unionByName(mirrored)
    mult = intervals.select(
        F.col("employee_id").alias("_emp"), F.col("vacation_start").alias("_s"),
        F.col("vacation_end").alias("_e"), F.col("n").alias("n_j"),
    )
    return pairs.join(
        mult,
        (F.col("employee_id") == F.col("_emp")) & (F.col("s2") == F.col("_s")) & (F.col("e2") == F.col("_e")),
    ).select("employee_id", "s", "e", "n_j", "shared_days")


def overlapping_periods(silver: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Silver rows that share a day with another silver row of the same
    employee id: how many other rows they overlap and the most days shared
    with any one of them.

    The distinct-interval table feeds both sides of the range join and the
    per-interval statistics, so it is computed once and materialized.
    """
    intervals = materialize(distinct_intervals(silver))
    pairs = overlapping_interval_pairs(intervals, bucket_days)
    per_interval = pairs.groupBy(
        F.col("employee_id").alias("_pe"), F.col("s").alias("_ps"), F.col("e").alias("_pe2")
    ).agg(F.sum("n_j").alias("_other"), F.max("shared_days").alias("_max_other"))
    stats = intervals.join(
        per_interval,
        (F.col("employee_id") == F.col("_pe")) & (F.col("vacation_start") == F.col("_ps"))
        & (F.col("vacation_end") == F.col("_pe2")),
        "left",
    ).select(
        F.col("employee_id").alias("_emp"), F.col("vacation_start").alias("_s"),
        F.col("vacation_end").alias("_e"), "n", "_other", "_max_other",
    )
    length = F.datediff(F.col("_e"), F.col("_s")) + 1
    stats = stats.select(
        "_emp", "_s", "_e",
        (F.coalesce(F.col("_other"), F.lit(0)) + F.col("n") - 1).cast("long").alias("overlaps"),
        F.when(F.col("n") >= 2, length).otherwise(F.col("_max_other")).cast("int").alias("max_shared_days"),
    ).where(F.col("overlaps") >= 1)
    rows = silver.where(F.col("vacation_end") >= F.col("vacation_start")).select(*RECORD_COLUMNS)
    return rows.join(
        stats,
        (F.col("employee_id") == F.col("_emp")) & (F.col("vacation_start") == F.col("_s"))
        & (F.col("vacation_end") == F.col("_e")),
    ).select(*RECORD_COLUMNS, "overlaps", "max_shared_days")


def merged_leave_spans(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive leave days per employee id: overlapping or
    back-to-back periods join one span. ``periods`` counts the silver rows in
    each span.

    Gaps-and-islands over distinct intervals: ordered by start, a new span
    begins when an interval starts more than a day after every earlier
    interval has ended.
    """
    spans = employee_spans(silver, [])
    return spans.select(
        "employee_id", "span_start", "span_end",
        (F.datediff("span_end", "span_start") + 1).cast("int").alias("span_days"),
        F.col("periods").cast("long").alias("periods"),
    )


def employee_distinct_leave_days(silver: DataFrame) -> DataFrame:
    """Per employee id: periods, summed positive period days and distinct
    calendar days on leave (the total length of its merged spans)."""
    per_emp = silver.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.coalesce(F.sum(F.when(F.col("vacation_days") > 0, F.col("vacation_days"))), F.lit(0))
        .cast("long").alias("summed_days"),
    )
    distinct_days = merged_leave_spans(silver).groupBy(F.col("employee_id").alias("_emp")).agg(
        F.sum("span_days").cast("long").alias("_days")
    )
    return per_emp.join(distinct_days, per_emp.employee_id == distinct_days._emp, "left").select(
        "employee_id", "periods", "summed_days",
        F.coalesce(F.col("_days"), F.lit(0)).cast("long").alias("distinct_days"),
    )


def leave_gaps(silver: DataFrame) -> DataFrame:
    """Each silver row with the end of the employee's previous period (the
    greatest (start, end) pair strictly below its own) and the days between.

    The lag runs over distinct (start, end) pairs per employee, so rows with
    an equal pair get equal values and a hot id's repeats do not reach the
    window.
    """
    pairs = silver.select("employee_id", "vacation_start", "vacation_end").distinct()
    w = Window.partitionBy("employee_id").orderBy("vacation_start", "vacation_end")
    prev = pairs.select(
        F.col("employee_id").alias("_emp"), F.col("vacation_start").alias("_s"),
        F.col("vacation_end").alias("_e"), F.lag("vacation_end").over(w).alias("previous_end"),
    )
    j = silver.join(
        prev,
        (F.col("employee_id") == F.col("_emp")) & (F.col("vacation_start") == F.col("_s"))
        & (F.col("vacation_end") == F.col("_e")),
    )
    return j.select(
        *RECORD_COLUMNS, "previous_end",
        (F.datediff("vacation_start", "previous_end") - 1).cast("int").alias("gap_days"),
    )
