"""Named Parquet tables in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``. Column pruning and filters of the
    plan built on top reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def leave_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leave_records")


def leave_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leave_csv_lines")


def employee_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employee_registry")


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def leave_entitlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leave_entitlements")


def leave_budget_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leave_budget_lines")


def public_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "public_holidays")


def csv_scan(spark: SparkSession, path: str, schema=None, enforce_header: bool = True) -> DataFrame:
    """Comma-separated UTF-8 text with a header. Without a schema the types are
    inferred (an extra pass over the files); with one, the header is checked
    against it by name unless ``enforce_header`` is False."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", not enforce_header)
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
