"""Tokens of two tokenizers aligned on the bytes of the text.

A group is the smallest stretch of text that begins and ends where tokens of
both tokenizers do. Text is tokenized in byte ranges. The tokens that end in a
range are a fragment: an open prefix, which belongs to the group that the range
before left open, closed groups, and an open suffix. A fragment marks the tokens
that end where both tokenizers do, so writing two neighbours one after the other
joins the suffix of one and the prefix of the next. The order of joining does
not matter: the fragments of a long document are joined in several steps, by a
tree of Spark tasks. Most documents are a single range."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.tables import least_count, sized_slices, stored, text_slices, with_row_key
from leavewise.llm.tokens import Encoder, SpacedPieceEncoder, WordEncoder, byte_level_tokens, piece_tokens
from leavewise.llm.words import cut_out, text_bytes

RANGE_BYTES = 1 << 16
FRAGMENTS_JOINED = 16
#: Id pairs whose counts every task holds; others are looked up by a join.
FREQUENT_PAIRS = 500_000
#: Ids of the second tokenizer, and so of any, must be below 2 ** SHIFT.
SHIFT = 20
#: Bytes of ids handled at once.
SLICE_BYTES = 1 << 20
#: Pieces of text whose ids each encoder remembers.
MEMORY_PIECES = 150_000
PARTS = ["a", "a_ends", "b", "b_ends"]
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
SUMMARY = "doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"
FRAGMENT = "_row long, doc_id {}, part int, a binary, a_ends binary, b binary, b_ends binary, differs boolean"


class Tokenizer:
    """An encoder with the bytes of each id."""

    def __init__(self, encoder: WordEncoder, tokens: list[bytes]):
        self.encoder = encoder
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def differing(self, texts: pa.Array, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text are not its bytes."""
        data, text_at = text_bytes(texts)
        _, found, joined = cut_out(self.data, self.starts[ids], self.starts[ids] + self.sizes[ids]).buffers()
        joined = np.frombuffer(joined, np.uint8) if joined is not None else data[:0]
        joined_at = np.frombuffer(found, np.int64)[at]
        if (joined_at == text_at).all() and (joined == data).all():
            return np.zeros(len(texts), bool)
        return np.array([not np.array_equal(data[a:b], joined[c:d])
                         for a, b, c, d in zip(text_at, text_at[1:], joined_at, joined_at[1:])], bool)


@lru_cache(maxsize=1)
def tokenizers(content: str, model: bytes) -> tuple[Tokenizer, Tokenizer]:
    """Both tokenizers, once for each Python worker."""
    return (Tokenizer(Encoder(content, added_as_text=True, memory=MEMORY_PIECES), byte_level_tokens(content)),
            Tokenizer(SpacedPieceEncoder(model, MEMORY_PIECES), piece_tokens(model)))


def byte_ranges(text: bytes, size: int) -> list[tuple[int, int, int, int]]:
    """Begin and end of each range of about ``size`` bytes, and of the stretch
    to tokenize for it, which reaches to the spaces around the range. A range
    never ends in a stretch without such a space that is longer than a range."""
    data = np.frombuffer(text, np.uint8)
    cuts = 1 + np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F))
    cuts = np.concatenate(([0], cuts, [len(data)]))
    limits = [0]
    for at in range(size, len(data), size):
        k = np.searchsorted(cuts, at, "right")
        limits.append(max(limits[-1], at if cuts[min(k, len(cuts) - 1)] - cuts[k - 1] <= size else int(cuts[k])))
    limits = sorted({*limits, len(data)})
    first = cuts[np.searchsorted(cuts, limits[:-1], "right") - 1].tolist()
    return list(zip(limits[:-1], limits[1:], first, cuts[np.searchsorted(cuts, limits[1:])].tolist()))


def fragments(texts: pa.Array, begins: np.ndarray, ends: np.ndarray, pair: tuple[Tokenizer, Tokenizer]) -> list[pa.Array]:
    """For each text the ids and end marks of both tokenizers' tokens that end in
    a range of its bytes (after ``begins``, up to ``ends``), and whether some tokens are not
    the text's bytes; such texts have no tokens."""
    coded = [t.encoder.encode(texts) for t in pair]
    differs = np.logical_or(*[t.differing(texts, *c) for t, c in zip(pair, coded)])
    if differs.any():
        kept = pc.if_else(pa.array(differs), "", texts)
        return [*fragments(kept, begins, ends, pair)[:-1], pa.array(differs)]
    text_at, out = text_bytes(texts)[1], []
    places = [np.cumsum(t.sizes[ids]) for t, (ids, _) in zip(pair, coded)]
    shared = np.zeros(text_at[-1] + 1, np.uint8)
    shared[places[0]] = 1
    shared[places[1]] += 1
    for (ids, at), place in zip(coded, places):
        owner = np.repeat(np.arange(len(texts)), np.diff(at))
        inside = (place > (text_at[:-1] + begins)[owner]) & (place <= (text_at[:-1] + ends)[owner])
        limits = np.concatenate(([0], np.cumsum(np.bincount(owner[inside], minlength=len(texts)))))
        for values in (ids[inside].astype("<u4"), (shared[place[inside]] == 2).astype(np.uint8)):
            out.append(pa.Array.from_buffers(pa.binary(), len(texts), [
                None, pa.py_buffer((limits * values.itemsize).astype(np.int32)), pa.py_buffer(values.tobytes())]))
    return [*out, pa.array(differs)]


def aligned(docs: DataFrame, vocabulary: str, model: bytes, id_column: str, text: str, range_bytes: int) -> DataFrame:
    """One row for each row of ``docs`` with what its groups hold; stored."""
    kind = docs.schema[id_column].dataType.simpleString()
    spaced = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text))).otherwise("")
    rows = with_row_key(docs.select(F.col(id_column).alias("doc_id"), spaced.alias("text")))
    rows = rows.withColumn("long", F.octet_length("text") > range_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in text_slices(batch, "text", 1):
                for key, doc_id, text in zip(row["_row"], row["doc_id"], row["text"].cast(pa.binary()).to_pylist()):
                    for part, (begin, end, first, last) in enumerate(byte_ranges(text, range_bytes)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([key.as_py()]), pa.array([doc_id.as_py()], doc_id.type), pa.array([text[first:last].decode()]),
                             pa.array([part], pa.int32()), pa.array([begin - first]), pa.array([end - first])],
                            ["_row", "doc_id", "text", "part", "begin", "end"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                made = fragments(part["text"], part["begin"].to_numpy(), part["end"].to_numpy(), tokenizers(vocabulary, model))
                yield pa.RecordBatch.from_arrays([part["_row"], part["doc_id"], part["part"], *made],
                                                 ["_row", "doc_id", "part", *PARTS, "differs"])

    def read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ends = pc.binary_length(part["text"]).to_numpy(zero_copy_only=False)
                made = fragments(part["text"], np.zeros(len(ends), np.int64), ends, tokenizers(vocabulary, model))
                yield summary(part["doc_id"], Aligned(pa.RecordBatch.from_arrays(made[:-1], PARTS)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in sized_slices(batch, pc.binary_length(batch["a"]).to_numpy(zero_copy_only=False), SLICE_BYTES):
                yield summary(rows["doc_id"], Aligned(rows))

    whole = rows.where("NOT long").select("doc_id", "text").mapInArrow(read_whole, SUMMARY.format(kind))
    ranges = rows.where("long").drop("long").mapInArrow(
        cut, f"_row long, doc_id {kind}, text string, part int, begin long, end long").repartition("_row", "part")
    joined = join_fragments(stored(ranges.mapInArrow(read, FRAGMENT.format(kind)), "fragments")).select("doc_id", *[
        F.when(F.col("differs"), F.lit(b"")).otherwise(F.col(c)).alias(c) for c in PARTS])
    return stored(whole.unionByName(joined.mapInArrow(summarise, SUMMARY.format(kind))), "alignments")


def join_fragments(parts: DataFrame) -> DataFrame:
    """One fragment for each ``_row``, joined from neighbours in as many steps as needed."""
    last = parts.agg(F.max("part")).first()[0] or 0
    while last:
        ordered = F.array_sort(F.collect_list(F.struct("part", *PARTS)))
        joined = lambda name: F.aggregate(F.col("held"), F.lit(b""), lambda made, x: F.concat(made, x[name]))
        parts = parts.groupBy("_row", F.floor(F.col("part") / FRAGMENTS_JOINED).cast("int").alias("part")).agg(
            F.first("doc_id").alias("doc_id"), ordered.alias("held"), F.max("differs").alias("differs"))
        parts = stored(parts.select("_row", "doc_id", "part", *[joined(c).alias(c) for c in PARTS], "differs"), "fragments")
        last //= FRAGMENTS_JOINED
    return parts


@lru_cache(maxsize=2)
def written_numbers(below: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers below a limit, right-aligned before one free byte, and how many they are."""
    width, numbers = len(str(below)), np.arange(below)
    digits = np.full((below, width + 1), ord("0"), np.uint8)
    digits[:, :width] += (numbers[:, None] // 10 ** np.arange(width - 1, -1, -1) % 10).astype(np.uint8)
    return digits, 1 + np.sum(numbers[:, None] >= 10 ** np.arange(1, width), axis=1).astype(np.int8)


class Aligned:
    """The tokens of some documents, one after another, and their groups."""

    def __init__(self, rows: pa.RecordBatch):
        self.documents = rows.num_rows
        self.ids, self.ends, self.at, self.limits = [], [], [], []
        for name in ("a", "b"):
            sizes = pc.binary_length(rows[name]).to_numpy(zero_copy_only=False) // 4
            self.ids.append(self._values(rows[name], "<u4").astype(np.int64))
            self.ends.append(self._values(rows[f"{name}_ends"], np.uint8).astype(bool))
            self.at.append(np.concatenate(([0], np.cumsum(sizes))))
            self.limits.append(np.concatenate(([0], 1 + np.flatnonzero(self.ends[-1]))))
        #: First group of each document.
        self.groups = np.searchsorted(self.limits[0], self.at[0])
        self.sizes = [np.diff(x) for x in self.limits]

    @staticmethod
    def _values(column: pa.Array, kind: str | type) -> np.ndarray:
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
        return np.frombuffer(data, np.uint8)[at[0]:at[-1]].view(kind) if data is not None else np.zeros(0, kind)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, id pair and number of links of each pair that a document links."""
        (a, b), (first_a, first_b), (n_a, n_b) = self.ids, self.limits, self.sizes
        owner = np.repeat(np.arange(self.documents), np.diff(self.groups))
        links = n_a * n_b
        small = np.flatnonzero(links <= 1024)
        each = links[small]
        step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        group = np.repeat(small, each)
        keys = [(owner[group] << 2 * SHIFT) + (a[first_a[group] + step // n_b[group]] << SHIFT) + b[first_b[group] + step % n_b[group]]]
        times = [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(links > 1024):
            x, p = np.unique(a[first_a[g]:first_a[g + 1]], return_counts=True)
            y, q = np.unique(b[first_b[g]:first_b[g + 1]], return_counts=True)
            keys.append(((owner[g] << 2 * SHIFT) + (x[:, None] << SHIFT) + y).ravel())
            times.append((p[:, None] * q).ravel())
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, which, np.concatenate(times))
        return key >> 2 * SHIFT, key & (1 << 2 * SHIFT) - 1, total

    def digests(self) -> list[str]:
        """SHA-256 of each document's groups, written like ``1,2|3;4|5,6``."""
        kinds, places, marks = [], [], []
        for k, (mark, shift) in enumerate(((ord("|"), 0), (ord(";"), 1))):
            other = self.limits[1 - k]
            group = np.repeat(np.arange(len(self.sizes[k])), self.sizes[k])
            places.append(np.arange(len(self.ids[k])) + other[group + shift])
            marks.append(np.where(self.ends[k], mark, ord(",")).astype(np.uint8))
            kinds.append(self.ids[k])
        total = sum(map(len, kinds))
        ids, ends = np.zeros(total, np.int64), np.zeros(total, np.uint8)
        for place, values, mark in zip(places, kinds, marks):
            ids[place], ends[place] = values, mark
        digits, sizes = written_numbers(1 << int(ids.max(initial=1)).bit_length())
        written, lengths = digits[ids], sizes[ids] + 1
        written[:, -1] = ends
        text = written[np.arange(written.shape[1]) >= written.shape[1] - lengths[:, None]].tobytes()
        at = np.concatenate(([0], np.cumsum(lengths)))[self.at[0] + self.at[1]].tolist()
        return [hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


def summary(doc_ids: pa.Array, held: Aligned) -> pa.RecordBatch:
    """Token, group and link numbers of some documents, the digest of their
    groups, and their different id pairs with the links of each."""
    owner, pair, links = held.pairs()
    limits = pa.array(np.searchsorted(owner, np.arange(len(doc_ids) + 1)).astype(np.int32))
    numbers = [np.diff(held.at[0]), np.diff(held.at[1]), np.diff(held.groups), np.bincount(owner, links, len(doc_ids)).astype(np.int64)]
    lists = [pa.ListArray.from_arrays(limits, pa.array(x)) for x in (pair, links)]
    return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, numbers), pa.array(held.digests(), pa.string()), *lists],
                                      ["doc_id", *NUMBERS, "groups_sha256", "pairs", "links"])


def pair_counts(table: DataFrame) -> DataFrame:
    """``pair``, the number ``n`` of documents that link it, and whether no other
    pair with the same first id has more; stored."""
    counts = table.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    same = Window.partitionBy(F.shiftright("pair", SHIFT))
    return stored(counts.select("pair", "n", (F.col("n") == F.max("n").over(same)).alias("best")), "pair-counts")


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes, id_column: str = "doc_id", text: str = "text",
                     range_bytes: int = RANGE_BYTES, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, tokens of both tokenizers
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens in one
    group), ``n_best`` (links whose id pair is the commonest of its first id),
    ``count_sum`` (over the links, how many documents link the same ids) and
    ``groups_sha256`` (of the groups written like ``1,2|3;4|5,6``).

    ``vocabulary`` is a byte-level one of the ``tokenizers`` library and
    ``model`` a ``sentencepiece`` one; both read a text with one space before
    it. Null and empty texts have no tokens, nor do texts that the tokens do not
    give back byte by byte. Repeated rows count as documents of their own."""
    table = aligned(docs, vocabulary, model, id_column, text, range_bytes)
    counts = pair_counts(table)
    kept = counts.where(F.col("n") >= least_count(counts, frequent_pairs)).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast([np.append(kept[c].to_numpy(), 0) for c in ("pair", "n", "best")])
    kind = table.schema["doc_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            for rows in sized_slices(batch, pc.list_value_length(batch["pairs"]).to_numpy(zero_copy_only=False), SLICE_BYTES // 8):
                owner = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows["pairs"]).to_numpy(zero_copy_only=False))
                pair, links = (rows[c].flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "links"))
                at = np.searchsorted(pairs[:-1], pair)
                known = (pairs[at] == pair) & (at < len(pairs) - 1)
                add = lambda values: pa.array(np.bincount(owner, links * values[at] * known, rows.num_rows).astype(np.int64))
                rare = pa.array(np.concatenate(([0], np.cumsum(np.bincount(owner[~known], minlength=rows.num_rows)))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(rare, pa.array(x[~known])) for x in (pair, links)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("_row", "doc_id", *NUMBERS, "groups_sha256")), *lists, add(best), add(n)],
                    ["_row", "doc_id", *NUMBERS, "groups_sha256", "pairs", "links", "n_best", "count_sum"])

    described = stored(with_row_key(table).mapInArrow(
        look_up, f"_row long, {SUMMARY.format(kind)}, n_best long, count_sum long"), "aligned-documents")
    each = described.select("_row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("_row", "x.*")
    more = each.join(counts, each["pairs"] == counts["pair"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum"))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return described.join(more, "_row", "left").select(
        "doc_id", *NUMBERS, added("n_best", "more_best"), added("count_sum", "more_sum"), "groups_sha256")
