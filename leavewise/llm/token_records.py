"""Token ids in length-delimited binary files with a separate offset index.

A record is an unsigned 64-bit length, the masked checksum of those eight
bytes, the payload, and the masked checksum of the payload. Numbers are
little-endian. The payload is one byte with the width of an id (2 or 4) and
then the ids. A checksum is the CRC-32, rotated right by 15 bits plus
0xA282EAD8, so that the checksum of stored checksums stays meaningful.

The index is a Parquet table with one row for each record; only files that it
names belong to the data, so repeated or lost tasks leave no trace in it."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.tables import text_slices
from leavewise.llm.tokens import encode_with_end
from leavewise.sources.storage import new_work_dir

READ_BYTES = 8 << 20
_FRAME = 16


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray, width: int) -> bytes:
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))])


def unframe(record: memoryview) -> np.ndarray:
    """The ids of one record; raises ValueError if a checksum doesn't match."""
    size, size_sum = struct.unpack_from("<QI", record)
    if masked(record[:8]) != size_sum or len(record) != size + _FRAME:
        raise ValueError("damaged record length")
    payload = record[12:12 + size]
    if masked(payload) != struct.unpack_from("<I", record, 12 + size)[0]:
        raise ValueError("damaged record")
    return np.frombuffer(payload[1:], f"<u{payload[0]}").astype("<u4")


def write_records(docs: DataFrame, vocabulary: str, end_id: int = 0, id_column: str = "doc_id", text: str = "text",
                  root: str | None = None, width: int = 2) -> DataFrame:
    """Encode every text, add ``end_id``, and write the records in ascending
    order of ``id_column`` (nulls first, repeated ids side by side). Returns the
    stored index: ``doc_id``, ``part`` (order of the files), ``file``,
    ``offset``, ``size``, ``n_tokens`` and ``first_token`` (ids before it in its
    file). ``width`` 2 serves vocabularies of up to 65,536 ids. Null text counts
    as empty; an empty table gives an empty index."""
    spark = docs.sparkSession
    root = root or new_work_dir(spark, "token-records")
    content = spark.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, at, tokens = TaskContext.get().partitionId(), None, 0, 0
        store, folder = fs.FileSystem.from_uri(root)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        try:
            for batch in batches:
                for rows in text_slices(batch, "text"):
                    if out is None:
                        store.create_dir(folder, recursive=True)
                        out = store.open_output_stream(f"{folder}/{name}")
                    ids, starts = encode_with_end(content.value, rows.column("text"), end_id)
                    framed = [frame(ids[a:b], width) for a, b in zip(starts[:-1], starts[1:])]
                    out.write(b"".join(framed))
                    sizes, counts = np.fromiter(map(len, framed), np.int64, len(framed)), np.diff(starts)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array([name] * len(sizes)),
                         pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(counts),
                         pa.array(tokens + np.cumsum(counts) - counts)],
                        ["doc_id", "part", "file", "offset", "size", "n_tokens", "first_token"])
                    at, tokens = at + int(sizes.sum()), tokens + int(counts.sum())
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    index = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "doc_id long, part int, file string, offset long, size long, n_tokens long, first_token long")
    index.write.parquet(f"{root}/index")
    return spark.read.schema(index.schema).parquet(f"{root}/index").withColumn("root", F.lit(root))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the rows of an index name, which may be filtered or
    shuffled before. Appends ``ids``, unsigned 32-bit little-endian. Neighbours
    in a file are read with one request."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, files = batch.column("root").to_pylist(), batch.column("file").to_pylist()
            offsets, sizes = batch.column("offset").to_pylist(), batch.column("size").to_pylist()
            at = 0
            while at < batch.num_rows:
                to, end = at + 1, offsets[at] + sizes[at]
                while (to < batch.num_rows and files[to] == files[at] and roots[to] == roots[at] and offsets[to] == end
                       and end + sizes[to] - offsets[at] <= READ_BYTES):
                    end += sizes[to]
                    to += 1
                store, folder = fs.FileSystem.from_uri(roots[at])
                with store.open_input_file(f"{folder}/{files[at]}") as f:
                    data = memoryview(f.read_at(end - offsets[at], offsets[at]))
                ids = [unframe(data[offsets[i] - offsets[at]:][:sizes[i]]).tobytes() for i in range(at, to)]
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])
                at = to

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = index.repartitionByRange(parts, "part", "offset").sortWithinPartitions("part", "offset")
    return spread.mapInArrow(read, index.schema.add("ids", "binary"))


def with_starts(index: DataFrame) -> DataFrame:
    """Append ``start``, the number of ids in all records before each one. The
    running total is taken over one row for each file."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(files, "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before")
