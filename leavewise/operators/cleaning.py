"""Bronze and silver cleaning.

Bronze keeps every raw record once: rows with all record columns null are
dropped, a missing absence count becomes 0, exact repeats collapse and the run
date is stamped. Silver derives the period's calendar days and net hours, drops
repeats, rows without an employee, rows without hours and rows with negative
hours, and stamps the run date again.

Every transform is lazy and made of built-in expressions. Both dedups hash on
all record columns, so a hot employee id spreads across partitions, and Spark's
map-side partial aggregation collapses repeated copies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.functions.periods import inclusive_days, net_hours
from leavewise.schemas import HOURS_PER_DAY, PROCESSING_DATE, RECORD_COLUMNS

# Silver's filter rules in the order they are applied; the first that fails
# names the reason a row is dropped.
SILVER_REJECT_REASONS = ["missing_id", "missing_hours", "negative_hours"]
# Every fate of a raw row, in the order rules are applied.
RAW_ROW_FATES = ["all_null", "duplicate"] + SILVER_REJECT_REASONS + ["kept"]


def drop_empty_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop a row only when every listed column (default: all) is null or NaN."""
    cols = list(columns) if columns is not None else None
    return df.dropna(how="all", subset=cols)


def all_null(columns: Iterable[str] = RECORD_COLUMNS) -> Column:
    """True when every listed column is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def cast_integers(df: DataFrame, columns: Iterable[str] = ("absences", "employee_id"),
                  on_error: str = "fail") -> DataFrame:
    """Cast columns to 32-bit int; doubles truncate.

    ``on_error="fail"`` raises on text that is not a number or a value beyond
    32 bits; ``"null"`` turns such values into null (and bronze's fill then
    makes a bad absence count 0).
    """
    out = {}
    for c in columns:
        col = F.col(c)
        if on_error == "null":
            dtype = df.schema[c].dataType
            if isinstance(dtype, T.StringType):
                col = col.try_cast("double")
            out[c] = col.try_cast("int")
        else:
            out[c] = col.cast("int")
    return df.withColumns(out)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace nulls in the given columns (default: absences -> 0); nothing else."""
    return df.fillna(dict(defaults or {"absences": 0}))


def dedup_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep one row per distinct combination of the columns (default: all);
    nulls compare equal."""
    if columns is None:
        return df.distinct()
    return df.dropDuplicates(list(columns))


def stamp_processing_date(df: DataFrame, processing_date: str) -> DataFrame:
    """Set ``processing_date`` to the run date as a yyyyMMdd string, in place
    if the column exists, else appended."""
    _check_run_date(processing_date)
    return df.withColumn(PROCESSING_DATE, F.lit(processing_date))


def _check_run_date(d: str) -> None:
    if not (isinstance(d, str) and len(d) == 8 and d.isdigit()):
        raise ValueError(f"run date must be a yyyyMMdd string, got {d!r}")


def parse_dates(df: DataFrame, columns: Iterable[str] = ("vacation_start", "vacation_end"),
                on_error: str = "fail") -> DataFrame:
    """Turn period bounds into dates. Dates pass through, timestamps drop their
    time of day, text is parsed as yyyy-M-d (a time of day after it is ignored).
    ``on_error="null"`` makes malformed text null instead of raising."""
    out = {}
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.DateType):
            continue
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            out[c] = F.to_date(F.col(c))
        elif on_error == "null":
            out[c] = F.col(c).try_cast("date")
        else:
            out[c] = F.to_date(F.col(c))
    return df.withColumns(out) if out else df


def derive_period_hours(df: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Add ``vacation_days`` (inclusive calendar days) and ``hours`` (net hours,
    double); both null when a date is null, negative values kept."""
    days = inclusive_days("vacation_start", "vacation_end")
    return df.withColumn("vacation_days", days).withColumn(
        "hours", net_hours("vacation_days", "absences", hours_per_day)
    )


def filter_missing_key(df: DataFrame, key: str = "employee_id") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def filter_missing_measure(df: DataFrame, measure: str = "hours") -> DataFrame:
    return df.where(F.col(measure).isNotNull())


def cast_double(df: DataFrame, column: str = "hours") -> DataFrame:
    """Widen a numeric column to double."""
    return df.withColumn(column, F.col(column).cast("double"))


def filter_non_negative(df: DataFrame, measure: str = "hours") -> DataFrame:
    """Keep rows whose measure is >= 0; zero stays, negatives are dropped."""
    return df.where(F.col(measure) >= 0)


def silver_reject_reason(key: str = "employee_id", measure: str = "hours") -> Column:
    """The first silver rule a derived bronze row fails, or null if it is kept."""
    return (
        F.when(F.col(key).isNull(), F.lit("missing_id"))
        .when(F.col(measure).isNull(), F.lit("missing_hours"))
        .when(F.col(measure) < 0, F.lit("negative_hours"))
    )


def clean_records(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Bronze's cleaning without the stamp: the seven record columns, empty
    rows dropped, ids and absences as int, absences filled, repeats removed."""
    df = raw.select(*RECORD_COLUMNS)
    df = drop_empty_rows(df, RECORD_COLUMNS)
    df = cast_integers(df, ("absences", "employee_id"), on_error=on_error)
    df = fill_defaults(df, {"absences": 0})
    return dedup_rows(df)


def to_bronze(raw: DataFrame, processing_date: str, on_error: str = "fail") -> DataFrame:
    """Raw leave records -> bronze rows stamped with the run date.

    Only the seven record columns are carried. Rows with null ids, null or
    reversed dates and negative absences all stay; silver judges them.
    """
    return stamp_processing_date(clean_records(raw, on_error=on_error), processing_date)


def period_rows(bronze: DataFrame, hours_per_day: int = HOURS_PER_DAY, on_error: str = "fail") -> DataFrame:
    """Bronze rows with ``vacation_days`` and ``hours`` derived, none dropped."""
    df = parse_dates(bronze, on_error=on_error)
    return derive_period_hours(df, hours_per_day)


def to_silver(bronze: DataFrame, processing_date: str, hours_per_day: int = HOURS_PER_DAY,
              on_error: str = "fail") -> DataFrame:
    """Bronze rows -> silver rows: derive days and hours, dedup, drop rows with
    no id, no hours or negative hours, restamp with the run date."""
    _check_run_date(processing_date)
    # Repeats go first: derived columns would only be shuffled along.
    df = dedup_rows(parse_dates(bronze, on_error=on_error))
    df = derive_period_hours(df, hours_per_day)
    df = filter_missing_key(df, "employee_id")
    df = filter_missing_measure(df, "hours")
    df = filter_non_negative(df, "hours")
    df = stamp_processing_date(df, processing_date)
    cols = [c for c in df.columns if c not in ("vacation_days", "hours", PROCESSING_DATE)]
    return df.select(*cols, PROCESSING_DATE, "vacation_days", "hours")


def silver_records(raw: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Silver rows straight from raw records, without run-date stamps: the
    input of every analytic job that reads silver."""
    df = period_rows(clean_records(raw), hours_per_day)
    return df.where(F.col("employee_id").isNotNull() & (F.col("hours") >= 0))


def quarantine_rows(bronze: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """The distinct bronze rows silver drops, each with the first rule it fails."""
    df = period_rows(bronze.drop(PROCESSING_DATE), hours_per_day)
    df = df.withColumn("reason", silver_reject_reason())
    return df.where(F.col("reason").isNotNull()).select(
        *RECORD_COLUMNS, "vacation_days", "hours", "reason"
    )


def raw_row_fates(raw: DataFrame, hours_per_day: int = HOURS_PER_DAY) -> DataFrame:
    """Count every raw row under the first rule that removes it.

    One pass: raw rows are grouped by their filled record (all-null rows stay
    unfilled and form one group of their own), a partial aggregation that
    collapses hot records before the shuffle. Each group keeps one survivor,
    judged by silver's rules; its other rows are repeats. Returns
    (reason, row_count) for all six fates, in rule order.
    """
    empty = all_null(RECORD_COLUMNS)
    rows = cast_integers(raw.select(*RECORD_COLUMNS)).withColumn("_empty", empty)
    rows = rows.withColumn(
        "absences", F.when(F.col("_empty"), F.col("absences")).otherwise(F.coalesce("absences", F.lit(0)))
    )
    groups = rows.groupBy(*RECORD_COLUMNS, "_empty").agg(F.count(F.lit(1)).alias("copies"))
    judged = derive_period_hours(groups, hours_per_day).withColumn(
        "reason",
        F.when(F.col("_empty"), F.lit("all_null")).otherwise(F.coalesce(silver_reject_reason(), F.lit("kept"))),
    )
    per_reason = judged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("survivors"), F.sum("copies").alias("copies")
    )
    is_empty = F.col("reason") == "all_null"
    counted = per_reason.select(F.inline(F.array(
        F.struct(F.col("reason"), F.when(is_empty, F.col("copies")).otherwise(F.col("survivors")).alias("n")),
        F.struct(F.lit("duplicate").alias("reason"),
                 F.when(is_empty, F.lit(0)).otherwise(F.col("copies") - F.col("survivors")).alias("n")),
    )))
    spark = raw.sparkSession
    fates = spark.createDataFrame([(r, i) for i, r in enumerate(RAW_ROW_FATES)], "reason string, ord int")
    return (
        fates.join(counted, "reason", "left")
        .groupBy("reason", "ord")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))
        .orderBy("ord")
        .select("reason", "row_count")
    )
