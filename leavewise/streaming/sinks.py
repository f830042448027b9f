"""Tables written from micro-batches: one folder of plain Parquet for each batch
id, so that a replayed batch overwrites its own rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.sources import storage

_EPOCH_DIR = re.compile(r"^epoch=(\d+)$")


class EpochTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def read(self, schema=None, before: int | None = None) -> DataFrame:
        """All committed batches (those before batch ``before`` if given);
        empty, with ``schema``, when there are none."""
        epochs = [e for e in _complete_epochs(self.spark, self.path) if before is None or e < before]
        if not epochs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*[f"{self.path}/epoch={e}" for e in epochs])

    def last(self, schema: T.StructType, before: int) -> DataFrame:
        """The rows of the newest batch before batch ``before``; empty if there is none."""
        epochs = [e for e in _complete_epochs(self.spark, self.path) if e < before]
        if not epochs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/epoch={epochs[-1]}")

    def newest(self, schema: T.StructType, keys: list[str]) -> DataFrame:
        """The newest row of each key over all committed batches."""
        epochs = _complete_epochs(self.spark, self.path)
        if not epochs:
            return self.spark.createDataFrame([], schema)
        numbered = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        rows = self.spark.read.schema(numbered).option("basePath", self.path).parquet(
            *[f"{self.path}/epoch={e}" for e in epochs])
        return newest_rows(rows, schema, keys, "epoch")


def _complete_epochs(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in storage.committed_subfolders(spark, path, "epoch="):
        m = _EPOCH_DIR.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def newest_rows(rows: DataFrame, schema: T.StructType, keys: list[str], order: str) -> DataFrame:
    """Of the rows with equal ``keys``, the one with the largest ``order``."""
    columns = schema.fieldNames()
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), order).alias("_row"))
    return newest.select(*[F.col(f"_row.{c}").alias(c) for c in columns])
