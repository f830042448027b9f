"""Removing benchmark passages from training text.

The benchmark's word windows are sorted arrays of hashes that every task gets. Each
training text is reduced to the numbers of the benchmark's own words, stretches
of known words are hashed window by window, and every hash hit is verified word
by word. A benchmark beyond ``MAX_SLICE_BYTES`` is scanned for slice by slice."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.llm.tables import stored, with_arrow_columns
from leavewise.llm.words import PUNCTUATION, split_words

WINDOW = 13
MAX_SLICE_BYTES = 16 << 20
#: Occurrences of equal hashes that are compared word by word at once.
PAIRS_AT_ONCE = 1 << 18
_HITS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class Windows:
    """All windows of some benchmark items as arrays: the items' words as numbers,
    and for each window length the windows' hashes in order, with places and items."""

    def __init__(self, ids: list, texts: list, size: int):
        split = split_words(pa.array(texts, pa.string()), PUNCTUATION)
        encoded = split.words.dictionary_encode()
        self.ids, self.vocabulary = np.array(ids, object), encoded.dictionary
        self.numbers = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1
        self.factors = np.random.default_rng(7).integers(1, 1 << 62, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.windows = {}
        lengths = np.minimum(split.counts, size)
        for n in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == n)
            each = split.counts[own] - n + 1
            at = np.repeat(split.limits[own] - np.cumsum(each) + each, each) + np.arange(each.sum())
            item, hashes = np.repeat(own, each).astype(np.int32), self.hash(self.numbers, at, n)
            order = np.lexsort((item, hashes))
            at, item, hashes = at[order], item[order], hashes[order]
            # A window that an item repeats is held once.
            new = np.ones(len(at), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1]) | ~self.equal(self.numbers, at[1:], at[:-1], n)
            self.windows[n] = hashes[new], at[new].astype(np.int32), item[new]

    def hash(self, numbers: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for k in range(length):
            total += numbers[at + k].astype(np.uint64) * self.factors[k]
        return total

    def equal(self, numbers: np.ndarray, at: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
        """Whether the words from ``at`` are the benchmark's from ``other``."""
        same = np.ones(len(at), bool)
        for k in range(length):
            same &= numbers[at + k] == self.numbers[other + k]
        return same

    def find(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """First words, length and items of the occurrences of windows, some at a
        time. ``ends`` has, for each word, the end of its text."""
        at = np.arange(len(numbers))
        unknown = np.where(numbers == 0, at, len(numbers))
        run = np.minimum(np.minimum.accumulate(unknown[::-1])[::-1], ends) - at
        for length, (hashes, places, items) in self.windows.items():
            starts = np.flatnonzero(run >= length)
            own = self.hash(numbers, starts, length)
            first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            starts, first, each = starts[last > first], first[last > first], (last - first)[last > first]
            limits = np.cumsum(each)
            k = 0
            while k < len(starts):
                to = max(k + 1, int(np.searchsorted(limits, limits[k] - each[k] + PAIRS_AT_ONCE, "right")))
                n = each[k:to]
                window = np.repeat(first[k:to] - np.cumsum(n) + n, n) + np.arange(n.sum())
                start = np.repeat(starts[k:to], n)
                same = self.equal(numbers, start, places[window], length)
                yield start[same], length, items[window[same]]
                k = to


def _scan(docs: DataFrame, text: str, index: Windows) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.LongType())),
              T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", _HITS)]
    earlier = "hit_words" in docs.columns

    def scan(rows: pa.RecordBatch) -> list:
        windows = shared.value
        split = split_words(rows.column(text), PUNCTUATION)
        numbers = pc.fill_null(pc.index_in(split.words, windows.vocabulary), -1).to_numpy(zero_copy_only=False) + 1
        limits, owners = split.limits, split.owners
        covered, named = np.zeros(len(numbers) + 1, np.int64), [np.zeros(0, np.int64)]
        for starts, length, items in windows.find(numbers, limits[1:][owners]):
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + length, -1)
            named.append(np.unique(owners[starts] * len(windows.ids) + items))
        hit = np.cumsum(covered[:-1]) > 0
        names: dict[int, set] = defaultdict(set)
        for key in np.unique(np.concatenate(named)).tolist():
            names[key // len(windows.ids)].add(windows.ids[key % len(windows.ids)])
        if earlier:
            before = rows.column("hit_words")
            each = pc.list_value_length(before).to_numpy(zero_copy_only=False)
            hit[np.repeat(limits[:-1], each) + before.flatten().to_numpy(zero_copy_only=False)] = True
            for d, found in enumerate(rows.column("items").to_pylist()):
                names[d].update(found)
        at = np.flatnonzero(hit)
        counts = np.searchsorted(at, limits).astype(np.int32)
        joined = (np.diff(at) == 1) & (owners[at][1:] == owners[at][:-1])
        opens = at[np.append(True, ~joined)[:len(at)]]
        closes = at[np.append(~joined, True)[-len(at):]] if len(at) else at
        begin, end = (x - split.text_offsets[owners[w]] for x, w in ((split.starts[opens], opens), (split.ends[closes], closes)))
        spans = pa.StructArray.from_arrays([pa.array(begin.astype(np.int64)), pa.array(end.astype(np.int64))], ["start", "end"])
        return [pa.array(split.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(counts), pa.array(at - limits[owners[at]])),
                pa.array([sorted(names[d] - {None}) if d in names else [] for d in range(rows.num_rows)], pa.list_(pa.string())),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, limits).astype(np.int32)), spans)]

    if not earlier:
        return with_arrow_columns(docs, text, fields, scan)
    renamed = with_arrow_columns(docs, text, [T.StructField(f"new_{f.name}", f.dataType) for f in fields], scan)
    names = {f.name for f in fields}
    return renamed.select(*[F.col(f"new_{c}").alias(c) if c in names else F.col(c) for c in docs.columns])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, one_in: int = 20,
                       max_slice_bytes: int = MAX_SLICE_BYTES) -> DataFrame:
    """Append to each row ``n_words``, ``n_hit`` (words inside a benchmark
    window), ``items`` (ids as sorted strings), ``spans`` (hit stretches as byte
    positions in UTF-8) and ``contaminated`` (some word is hit, and at least
    one in ``one_in``). An item shorter than a window is one window; null and
    wordless texts never match. Repeated items count once for each id; the words
    of an item without an id are hit, but ``items`` does not name it."""
    taken = {"n_words", "hit_words", "items", "spans", "n_hit", "contaminated"}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in taken])
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna(subset="text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / max_slice_bytes))
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == k).collect()
        if k:
            docs = stored(docs, "scanned-texts")
        docs = _scan(docs, text, Windows([r.id for r in part], [r.text for r in part], window))
    hit = F.size("hit_words").cast("long")
    return docs.withColumn("n_hit", hit).withColumn(
        "contaminated", (hit > 0) & (hit * one_in >= F.col("n_words"))).drop("hit_words")


def remove_spans(marked: DataFrame, text: str = "text") -> DataFrame:
    """Cut the marked stretches out of each text and keep the rest as it is."""
    data = F.col(text).cast("binary")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.octet_length(data).cast("long")))
    kept = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda s: F.substring(
        data, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")).cast("string"))
    return marked.withColumn(text, F.when(F.size("spans") == 0, F.col(text)).otherwise(F.array_join(kept, "")))
