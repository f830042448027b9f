"""File-stream sources of raw leave records and uploaded CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leavewise.schemas import CSV_LINES_SCHEMA, LEAVE_RECORDS_SCHEMA


def _reader(spark: SparkSession, schema, file_glob: str | None, max_files_per_trigger: int | None):
    r = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r


def leave_record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw leave records from Parquet files arriving under ``folder``, in the
    order the files arrive (oldest first)."""
    return _reader(spark, LEAVE_RECORDS_SCHEMA, file_glob, max_files_per_trigger).parquet(folder)


def csv_line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploaded CSV lines (file_name, line_no, line, received_at) from Parquet
    files arriving under ``folder``; every upload arrives whole in one file."""
    return _reader(spark, CSV_LINES_SCHEMA, file_glob, max_files_per_trigger).parquet(folder)
