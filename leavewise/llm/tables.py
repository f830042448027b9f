"""Stored intermediate tables and Arrow helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.sources.storage import new_work_dir

SLICE_BYTES = 1 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read
    it back. Later plans neither recompute it nor depend on the executors that
    made it, and its measured size lets Spark choose each join's strategy."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, whatever their case."""
    wanted = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])


def sized_slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose rows' sizes add up to about ``limit``
    (one larger row stands alone), so that working memory stays bounded."""
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch holding about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    return sized_slices(batch, sizes, limit)


def with_arrow_columns(df: DataFrame, text: str, fields: list[T.StructField],
                       compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Append columns computed from Arrow batches. ``compute`` gets a slice of
    the rows and returns one array for each field. Columns of ``df`` that have
    the name of a new one are replaced."""
    df = without(df, *[f.name for f in fields])
    schema = T.StructType(df.schema.fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                made = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(part)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made],
                                                 [*part.schema.names, *[f.name for f in fields]])

    return df.mapInArrow(run, schema)


def keyed_rows(df: DataFrame) -> DataFrame:
    """Add ``_row``, a key that stays with each row however often the plan runs:
    file and position for rows read from files. Other rows are stored first."""
    df = without(df, "_row")
    try:
        return df.withColumn("_row", F.concat_ws(":", "_metadata.row_index", "_metadata.file_path"))
    except AnalysisException:
        return stored(with_row_key(df), "keyed-rows")


def with_row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a number that is unique for each row. Store the result before using
    it twice: the number belongs to one evaluation of the plan."""
    return df.withColumn(name, F.monotonically_increasing_id())


def least_count(table: DataFrame, most: int, n: str = "n") -> int:
    """A count that at most ``most`` rows reach, found from their numbers by
    magnitude, so that no task or driver has to rank the rows."""
    level = F.floor(F.log2(n) * 16).alias("level")
    left, least = most, 1 << 62
    for r in table.groupBy(level).agg(F.count("*").alias("held"), F.min(n).alias("least")).orderBy(F.desc("level")).collect():
        left -= r.held
        if left < 0:
            break
        least = r.least
    return least


def hash_bitmap(places: DataFrame, bits: int) -> np.ndarray:
    """Bits of all numbers in the column ``place``, from 0 to ``bits``, as bytes."""
    place = F.col("place") + 1
    out = np.zeros(bits // 8, np.uint8)
    for r in places.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held")).toLocalIterator():
        held = np.frombuffer(bytes(r.held), np.uint8)
        out[(r.part - 1) * len(held):r.part * len(held)] = held
    return out


def in_bitmap(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
