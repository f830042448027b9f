"""Packing documents into training sequences of a fixed number of tokens.

Only how many pieces have which length matters, so the plan is made from that
histogram. Patterns of up to three documents that fill a sequence exactly are
enumerated, their repeat counts fitted to the histogram by non-negative least
squares and rounded down; what remains is packed longest first into the
tightest space. Each piece then finds its place from its rank among the pieces
of its length, which no task has to gather."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.llm.tables import stored, text_slices, without
from leavewise.llm.tokens import encode_with_end

CAPACITY = 2048
#: Lengths that may be the third document of a pattern: the most frequent ones.
THIRD_LENGTHS = 64
FIT_STEPS = 200


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of one to three lengths present in the histogram that add up to
    the capacity, as rows of lengths; 0 stands for no document."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[present > 0]
    third = np.append(0, present[np.argsort(-counts[present], kind="stable")[:THIRD_LENGTHS]])
    second, third = (x.ravel() for x in np.meshgrid(np.append(0, present), third))
    first = capacity - second - third
    fits = (first > 0) & (second >= third) & (first >= second)
    rows = np.stack([first, second, third], axis=1)[fits]
    return rows[counts[rows[:, 0]] > 0]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often to use
    each pattern so that the lengths used come closest to the histogram."""
    target = counts.astype(float)
    target[0] = 0
    wanted = target[patterns].sum(axis=1)
    repeats = np.full(len(patterns), target.sum() / max(1, 2 * len(patterns)))
    for _ in range(FIT_STEPS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        used[0] = 0
        repeats *= wanted / np.maximum(used[patterns].sum(axis=1), 1e-9)
    return repeats


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of the patterns that together place every piece once."""
    left, out = counts.copy(), []
    left[0] = 0
    patterns = exact_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            lengths = Counter(x for x in patterns[k].tolist() if x)
            times = min(int(repeats[k]), *(int(left[x]) // n for x, n in lengths.items()))
            if times:
                out.append((tuple(lengths.elements()), times))
                for x, n in lengths.items():
                    left[x] -= n * times
    open_lengths = np.flatnonzero(left).tolist()
    while open_lengths:
        space, lengths = len(counts) - 1, Counter()
        while k := bisect_right(open_lengths, space):
            while k and left[open_lengths[k - 1]] <= lengths[open_lengths[k - 1]]:
                k -= 1
            if not k:
                break
            length = open_lengths[k - 1]
            more = min(space // length, int(left[length]) - lengths[length])
            lengths[length] += more
            space -= more * length
        times = min(int(left[x]) // n for x, n in lengths.items() if n)
        out.append((tuple((+lengths).elements()), times))
        for x, n in lengths.items():
            left[x] -= n * times
        open_lengths = [x for x in open_lengths if left[x]]
    return out


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: from its
    first rank on, each next piece of that length goes to the next sequence."""
    ranks, rows, sequence = Counter(), [], 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _numbered(pieces: DataFrame, length: str, capacity: int) -> DataFrame:
    """Append ``_part`` and ``_nth``, the rank among that task's pieces of the same length."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch.column(length).to_numpy(zero_copy_only=False)
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(nth)],
                                             [*batch.schema.names, "_part", "_nth"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_nth", T.LongType())])
    return pieces.mapInArrow(number, schema)


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to each row, whose ``length`` is
    between 1 and ``capacity``. Each sequence is filled from 0 without gaps."""
    pieces = without(pieces, "sequence_id", "offset", "_part", "_nth")
    rows = stored(_numbered(pieces.withColumn(length, F.col(length).cast("long")), length, capacity), "numbered-pieces")
    held = rows.groupBy("_part", length).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(length).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = stored(held.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for r in held.groupBy(length).agg(F.sum("n").alias("n")).collect():
        counts[r[0]] = r[1]
    table = slots(plan(counts))
    top = int(counts.max()) + 1
    keys = table[:, 0] * top + table[:, 1]

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in (length, "_nth"))
            rank = rank + batch.column("before").to_numpy(zero_copy_only=False)
            row = table[np.searchsorted(keys, sizes * top + rank, side="right") - 1]
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                                             [*names, "sequence_id", "offset"])

    numbered = rows.join(held.drop("n"), ["_part", length])
    schema = T.StructType([*[numbered.schema[c] for c in names], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 0, id_column: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, width: int = 4) -> DataFrame:
    """Encode every text and add ``end_id``; texts beyond the capacity are cut.
    One row for each piece: ``doc_id``, ``piece``, ``start`` (its text's ids
    before it), ``length`` and ``ids``, unsigned and little-endian with ``width``
    bytes each (2 serves vocabularies of up to 65,536 ids). A null or empty text
    is one piece with the end id alone."""
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, at = encode_with_end(content.value, rows.column("text"), end_id)
                sizes = np.diff(at)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = nth * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                begin = at[:-1][owner] + start
                held = [ids[a:a + n].astype(f"<u{width}").tobytes() for a, n in zip(begin.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner)), pa.array(nth.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(held, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())]))
