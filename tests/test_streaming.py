"""Streaming jobs give the batch results over the whole stream, also when the
stream is read in several micro-batches and restarted midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from leavewise.operators.cleaning import silver_records
from leavewise.operators.entitlements import employee_leave_balance
from leavewise.plans.incremental import first_arrivals
from leavewise.sources import storage, tables
from leavewise.streaming import jobs, sources

CUTS = ["2000-01-01", "2023-07-01", "2024-03-01", "2024-11-01", "2025-06-01", "2100-01-01"]


def _rows(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def arrivals(spark, sf001):
    """The raw table cut into files by arrival period, oldest first, in two
    folders: the first three files, and all of them."""
    raw = tables.leave_records(spark, sf001)
    root = storage.new_work_dir(spark, "stream-input")
    for i in range(len(CUTS) - 1):
        part = raw.where((F.col("received_at") >= CUTS[i]) & (F.col("received_at") < CUTS[i + 1]))
        part.coalesce(1).write.parquet(f"{root}/arrivals/batch={i:03d}")
    return raw, f"{root}/arrivals"


def _run_in_two_legs(spark, start, folder, **kw):
    """Run a job over the files batch by batch, stopping after three files and
    restarting from the same checkpoint for the rest."""
    paths = jobs.StreamPaths(storage.new_work_dir(spark, "stream-job"))
    first = sources.leave_record_stream(spark, folder, file_glob="part-*", max_files_per_trigger=1)
    q = start(first, paths, processing_time="0 seconds", **kw)
    try:
        while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 3:
            q.awaitTermination(0.5)
            assert q.exception() is None, q.exception()
    finally:
        q.stop()
    rest = sources.leave_record_stream(spark, folder, file_glob="part-*", max_files_per_trigger=1)
    start(rest, paths, available_now=True, **kw).awaitTermination()
    return paths


def test_bronze_stream_emits_each_record_once(spark, arrivals):
    raw, folder = arrivals
    paths = _run_in_two_legs(spark, jobs.start_bronze_stream, folder)
    got = jobs.read_bronze_stream_table(spark, paths)
    expected = first_arrivals(raw).drop("first_file")
    assert got.count() == expected.count()
    assert _rows(got) == _rows(expected)


def test_volume_and_quality_monitors_equal_batch_counts(spark, arrivals):
    raw, folder = arrivals
    paths_vol = _run_in_two_legs(spark, jobs.start_volume_stream, folder)
    vol = jobs.read_volume_table(spark, paths_vol)
    expected = raw.groupBy(F.to_date("received_at").alias("received_date"), "department").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("employee_id").alias("employees"))
    assert _rows(vol) == _rows(expected)
    paths_qual = _run_in_two_legs(spark, jobs.start_quality_stream, folder)
    qual = jobs.read_quality_table(spark, paths_qual)
    assert qual.agg(F.sum("row_count")).first()[0] == raw.count()
    # Every day but the newest was emitted once it was complete, with its final counts.
    closed = jobs.read_closed_days(spark, paths_vol, "volume", jobs.VOLUME_SCHEMA)
    assert closed.count() == closed.select("received_date", "department").distinct().count()
    last = expected.agg(F.max("received_date")).first()[0]
    assert _rows(closed) == _rows(expected.where(F.col("received_date") < last))
    complete = jobs.read_closed_days(spark, paths_qual, "quality", jobs.QUALITY_SCHEMA)
    assert _rows(complete) == _rows(qual.where(F.col("received_date") < last))


def test_late_rows_correct_a_day_that_was_complete(spark):
    # Made-up arrivals: the third batch brings a row of the first day again.
    root = storage.new_work_dir(spark, "late-input")
    days = [["2024-01-01", "2024-01-01"], ["2024-01-02"], ["2024-01-01"], ["2024-01-03"]]
    for i, batch in enumerate(days):
        rows = [(i * 10 + k, "TI" if k else None, f"{d} 10:00:00") for k, d in enumerate(batch)]
        spark.createDataFrame(rows, "employee_id long, department string, at string").selectExpr(
            "employee_id", "'A' AS employee_name", "department", "DATE'2024-01-01' AS vacation_start",
            "DATE'2024-01-05' AS vacation_end", "0L AS absences", "'ativo' AS status",
            "CAST(at AS timestamp_ntz) AS received_at", "'f' AS source_file").coalesce(1).write.parquet(f"{root}/in/b={i}")
    paths = jobs.StreamPaths(f"{root}/job")
    stream = sources.leave_record_stream(spark, f"{root}/in", file_glob="part-*", max_files_per_trigger=1)
    jobs.start_volume_stream(stream, paths, available_now=True).awaitTermination()
    closed = {(str(r.received_date), r.department): (r.row_count, r.employees)
              for r in jobs.read_closed_days(spark, paths, "volume", jobs.VOLUME_SCHEMA).collect()}
    assert closed == {("2024-01-01", None): (2, 2), ("2024-01-01", "TI"): (1, 1), ("2024-01-02", None): (1, 1)}


def test_late_alerts_fire_once(spark, arrivals):
    raw, folder = arrivals
    got = jobs.read_alert_table(spark, _run_in_two_legs(spark, jobs.start_late_alert_stream, folder))
    assert got.groupBy(*got.columns[:7]).count().where("count > 1").count() == 0
    assert got.where(F.col("days_late") <= 30).count() == 0


def test_day_monitors_do_not_depend_on_session_time_zone(spark, arrivals):
    raw, folder = arrivals
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        paths = jobs.StreamPaths(storage.new_work_dir(spark, "stream-job"))
        stream = sources.leave_record_stream(spark, folder, file_glob="part-*")
        jobs.start_volume_stream(stream, paths, available_now=True).awaitTermination()
        vol = jobs.read_volume_table(spark, paths)
        expected = raw.groupBy(F.to_date("received_at").alias("received_date"), "department").agg(
            F.count(F.lit(1)).alias("row_count"), F.countDistinct("employee_id").alias("employees"))
        assert _rows(vol) == _rows(expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_state_partitions_apply_only_to_the_stream(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    paths = jobs.StreamPaths(storage.new_work_dir(spark, "stream-job"))
    stream = sources.leave_record_stream(spark, sf001, file_glob="leave_records.parquet")
    jobs.start_gold_stream(stream, paths, available_now=True, state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = os.path.join(paths.checkpoint.replace("file:", ""), "state", "0")
    assert len([d for d in os.listdir(state) if d.isdigit()]) == 3


def test_overdraft_alerts_across_batches_equal_the_balance(spark, arrivals, sf001):
    raw, folder = arrivals
    entitled = tables.leave_entitlements(spark, sf001)
    start = lambda stream, paths, **kw: jobs.start_overdraft_alert_stream(stream, entitled, paths, **kw)
    got = jobs.read_overdraft_table(spark, _run_in_two_legs(spark, start, folder))
    balance = employee_leave_balance(silver_records(raw), entitled).where("remaining_days < 0")
    assert _rows(got.select("employee_id", "year")) == _rows(balance.select("employee_id", "year"))
    assert got.count() > 0
