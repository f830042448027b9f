"""A distributed generator of synthetic raw leave records.

Every field is drawn from a seeded hash of (seed, field, row id), not from a
random-number stream, so a row's values do not depend on how the rows are
partitioned, and any number of rows can be generated in parallel from
``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Departments the synthetic records are spread over, uniformly.
DEPARTMENTS = ["Financeiro", "RH", "TI", "Marketing", "Operações"]
FIRST_START = "2024-01-01"
# Starts fall on one of this many days from FIRST_START.
START_DAYS = 351
# Periods end 5 to 15 days after they start.
MIN_EXTRA_DAYS = 5
EXTRA_DAY_CHOICES = 11
MAX_ABSENCES = 5
# Percent of employees generated as inactive.
INACTIVE_PERCENT = 5


def seeded_hash(seed: int, field: str, row_id: Column) -> Column:
    """A non-negative 32-bit hash of (seed, field, row id)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def generate_leave_records(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic raw leave records, one employee each (ids from 1000),
    in the raw schema."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    i = F.col("id")

    def h(field: str) -> Column:
        return seeded_hash(seed, field, i)

    start = F.date_add(F.lit(FIRST_START).cast("date"), (h("start") % START_DAYS).cast("int"))
    depts = F.array(*[F.lit(d) for d in DEPARTMENTS])
    return ids.select(
        (i + 1000).cast("int").alias("employee_id"),
        F.concat(F.lit("Emp"), (i + 1000).cast("string")).alias("employee_name"),
        F.element_at(depts, (h("department") % len(DEPARTMENTS)).cast("int") + 1).alias("department"),
        start.alias("vacation_start"),
        F.date_add(start, (F.lit(MIN_EXTRA_DAYS) + h("length") % EXTRA_DAY_CHOICES).cast("int")).alias("vacation_end"),
        (h("absences") % (MAX_ABSENCES + 1)).cast("int").alias("absences"),
        F.when(h("status") % 100 < INACTIVE_PERCENT, F.lit("inativo")).otherwise(F.lit("ativo")).alias("status"),
    )
