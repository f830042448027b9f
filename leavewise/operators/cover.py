"""Who stands in for managers on leave."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.calendar import employee_spans
from leavewise.sources.storage import materialize

# Bounds of every time line.
FIRST_DAY, LAST_DAY = dt.date(1000, 1, 1), dt.date(9999, 12, 31)


def presence(current: DataFrame, spans: DataFrame) -> DataFrame:
    """Each current employee's whole time line as segments (``from_day``,
    ``to_day``) with ``present``: employed and not on leave."""
    ids = current.select("employee_id")
    away = spans.join(ids, "employee_id").select("employee_id", F.col("span_start").alias("vacation_start"), F.col("span_end").alias("vacation_end"))
    before = current.select("employee_id", F.lit(FIRST_DAY).alias("vacation_start"), F.coalesce(F.date_sub("hire_date", 1), F.lit(LAST_DAY)).alias("vacation_end"))
    after = current.where("termination_date IS NOT NULL").select("employee_id", F.col("termination_date").alias("vacation_start"), F.lit(LAST_DAY).alias("vacation_end"))
    absent = employee_spans(away.unionByName(before).unionByName(after), [])
    following = F.lead("span_start").over(Window.partitionBy("employee_id").orderBy("span_start"))
    both = absent.withColumn("_next", F.coalesce(F.date_sub(following, 1), F.lit(LAST_DAY))).select("employee_id", F.inline(F.array(
        F.struct(F.col("span_start").alias("from_day"), F.col("span_end").alias("to_day"), F.lit(False).alias("present")),
        F.struct(F.date_add("span_end", 1).alias("from_day"), F.col("_next").alias("to_day"), F.lit(True).alias("present")))))
    return both.where("from_day <= to_day")


def manager_leave_cover(current: DataFrame, silver: DataFrame) -> DataFrame:
    """Per manager and run of leave days: the nearest superior who is employed
    and not on leave then, null if there is none.

    All managers' leave spans climb their chains together. A round splits each
    span by the time line of the next superior; only the days on which that one
    is away too climb on, so few rounds handle more than a small rest. A chain
    that comes back to an earlier employee has nobody present and ends: each span
    remembers one employee of its chain, chosen anew after 1, 2, 4, ... steps,
    and stops when it meets that one again.
    """
    # Chains lead through managers only, so nobody else's leave or time line is needed.
    leads = current.where("manager_id <> employee_id").select(F.col("manager_id").alias("employee_id")).distinct()
    leads = materialize(current.select("employee_id", "manager_id", "hire_date", "termination_date").join(leads, "employee_id", "left_semi"))
    away = silver.select(F.col("employee_id").cast("long").alias("employee_id"), "vacation_start", "vacation_end")
    spans = materialize(employee_spans(away.join(leads, "employee_id", "left_semi"), []))
    lines = materialize(presence(leads, spans).join(leads.select("employee_id", "manager_id"), "employee_id").select(
        F.col("employee_id").alias("_e"), "from_day", "to_day", "present", F.col("manager_id").alias("_above")))
    climbing = spans.join(leads, "employee_id").select(
        F.col("employee_id").alias("lead"), F.col("span_start").alias("first_day"), F.col("span_end").alias("last_day"),
        F.col("manager_id").alias("node"), F.col("employee_id").alias("mark"))
    settled, steps, renew = [], 0, 1
    while True:
        steps += 1
        met = climbing.join(lines, (F.col("node") == F.col("_e")) & (F.col("node") != F.col("mark"))
                            & (F.col("first_day") <= F.col("to_day")) & (F.col("last_day") >= F.col("from_day")), "left")
        mark = F.col("node") if steps == renew else F.col("mark")
        renew = renew * 2 if steps == renew else renew
        met = materialize(met.select(
            "lead", F.greatest("first_day", "from_day").alias("first_day"), F.least("last_day", "to_day").alias("last_day"),
            F.when(F.col("present"), F.col("node")).alias("stand_in_id"), F.coalesce(~F.col("present"), F.lit(False)).alias("_on"),
            F.col("_above").alias("node"), mark.alias("mark")))
        settled.append(met.where("NOT _on").select("lead", "first_day", "last_day", "stand_in_id"))
        climbing = met.where("_on").drop("stand_in_id", "_on")
        if not climbing.head(1):
            break
    pieces = reduce(DataFrame.unionByName, settled)
    order = Window.partitionBy("lead").orderBy("first_day")
    same = F.lag("stand_in_id").over(order).eqNullSafe(F.col("stand_in_id")) & (
        F.date_add(F.lag("last_day").over(order), 1) == F.col("first_day"))
    runs = pieces.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(order))
    return runs.groupBy(F.col("lead").alias("manager_id"), "_run").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.first("stand_in_id").alias("stand_in_id")).drop("_run")
