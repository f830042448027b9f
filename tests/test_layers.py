"""Bronze, silver and gold on a small edge table that reaches every rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from leavewise.operators.cleaning import clean_records, raw_row_fates, silver_records
from leavewise.schemas import  RAW_SCHEMA

D = dt.date
# Made-up leave rows, one for each cleaning case.
EDGE_ROWS = [
    (1, "A", "TI", D(2024, 3, 1), D(2024, 3, 10), 2, "ativo"),
    (1, "A", "TI", D(2024, 3, 1), D(2024, 3, 10), 2, "ativo"),
    (1, "A", "TI", D(2024, 3, 8), D(2024, 3, 12), None, "ativo"),
    (1, "A", "TI", D(2024, 3, 8), D(2024, 3, 12), 0, "ativo"),
    (1, "A", "RH", D(2024, 6, 3), D(2024, 6, 3), 0, "ativo"),
    (None, None, None, None, None, None, None),
    (None, "B", "RH", D(2024, 1, 1), D(2024, 1, 5), 0, "ativo"),
    (2, "C", "Operações", D(2024, 2, 28), D(2024, 3, 1), 3, "inativo"),
    (3, "D", "RH", D(2024, 5, 1), D(2024, 5, 2), 5, "ativo"),
    (4, "E", "RH", D(2024, 5, 1), None, 0, "ativo"),
    (5, "F", "RH", D(2024, 5, 2), D(2024, 5, 1), 0, "ativo"),
    (6, "G", "RH", D(2024, 5, 10), D(2024, 5, 1), 0, "ativo"),
    (7, "H", None, D(2024, 12, 30), D(2025, 1, 2), -1, "ativo"),
]
EXPECTED_GOLD = [
    (1, "A", "TI", 104.0, 2, 52.0, 64.0, 40.0),
    (7, "H", None, 40.0, -1, 40.0, 40.0, 40.0),
    (1, "A", "RH", 8.0, 0, 8.0, 8.0, 8.0),
    (2, "C", "Operações", 0.0, 3, 0.0, 0.0, 0.0),
    (5, "F", "RH", 0.0, 0, 0.0, 0.0, 0.0),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)


def test_silver_laws(edge):
    silver = silver_records(edge)
    rows = silver.collect()
    assert all(r.hours >= 0 and r.hours == 8 * (r.vacation_days - r.absences) for r in rows)
    assert silver.distinct().count() == silver.count()


def test_cleaning_is_idempotent(edge):
    once = clean_records(edge)
    twice = clean_records(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_every_raw_row_has_one_fate(spark, edge):
    raw = edge.withColumn("received_at", F.lit(dt.datetime(2024, 1, 1))).withColumn("source_file", F.lit("f"))
    fates = {r.reason: r.row_count for r in raw_row_fates(raw).collect()}
    assert fates == {"all_null": 1, "duplicate": 2, "missing_id": 1, "missing_hours": 1,
                     "negative_hours": 2, "kept": 6}


def test_bad_values_raise_or_become_null(spark):
    # Made-up text values, one malformed in each column.
    df = spark.createDataFrame([("abc", "2.7")], "employee_id string, absences string")
    from leavewise.operators.cleaning import cast_integers

    with pytest.raises(Exception):
        cast_integers(df).collect()
    r = cast_integers(df, on_error="null").first()
    assert (r.employee_id, r.absences) == (None, 2)
