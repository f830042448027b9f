"""Near-duplicate detection with 64-bit SimHash fingerprints.

A fingerprint is cut into pieces. Two that differ in at most ``max_distance``
bits agree in all but that many pieces, so each choice of the remaining pieces
gives a block key that close pairs share. Fingerprints meet on block keys and
the Hamming distance decides. Equal fingerprints count as one throughout."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.llm.components import connected
from leavewise.llm.tables import keyed_rows, stored, with_arrow_columns, with_row_key
from leavewise.llm.words import WHITE_SPACE, split_words, with_spaces

SEED = 42
#: Fingerprints of one block key that are compared at once, at most twice as many.
TILE = 1024
#: Shingles hashed and added up at once.
AT_ONCE = 1 << 14


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """Bit by bit the majority of the XXH64 hashes of each text's word shingles.
    A text with fewer words is one shingle; one without words gives zero."""
    split = split_words(texts, WHITE_SPACE)
    n = len(split.words)
    out = np.zeros(len(split.counts), np.uint64)
    if not n:
        return out
    index, owners, lengths = np.arange(n), split.owners, np.diff(split.offsets)
    begin, end = split.limits[:-1][owners], split.limits[1:][owners]
    heads = np.flatnonzero((end - index >= shingle) | (index == begin))
    tails = np.minimum(heads + shingle, end[heads]) - 1
    spaced, starts = with_spaces(split)
    data, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    owner, starts, ends = owners[heads], starts[heads], starts[tails] + lengths[tails]
    sums = np.zeros((len(out), 64), np.int32)
    for k in range(0, len(heads), AT_ONCE):
        pairs = zip(starts[k:k + AT_ONCE].tolist(), ends[k:k + AT_ONCE].tolist())
        hashes = np.fromiter((digest(data[a:b], SEED) for a, b in pairs), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, first = np.unique(owner[k:k + AT_ONCE], return_index=True)
        sums[texts] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    set_bits = 2 * sums > np.bincount(owner, minlength=len(out))[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Append ``fingerprint``, the 64 bits as a signed integer."""
    return with_arrow_columns(
        docs, text, [T.StructField("fingerprint", T.LongType())],
        lambda rows: [fingerprints_of(rows.column(text), shingle).view(np.int64)])


def _linked(values: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the smallest index that it is connected to."""
    bits = values.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_distance
    labels = np.arange(len(values))
    while True:
        new = np.where(near, labels[None, :], len(values)).min(axis=1)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def close_links(prints: DataFrame, max_distance: int, pieces: int = 6) -> DataFrame:
    """Links ``a``, ``b`` that connect every two of the distinct fingerprints
    which differ in at most ``max_distance`` bits, directly or over others that
    do. A group linked to itself gives one link for each member, not one for
    each pair. Block keys with many members are compared tile by tile."""
    edges = np.linspace(0, 64, pieces + 1).astype(int)
    parts = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, pieces - max_distance)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("choice", "key"))
    shared = stored(keyed.groupBy("choice", "key").count().where("count > 1").select(
        "choice", "key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")), "shared-blocks")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiles = keyed.join(shared, ["choice", "key"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiles = tiles.groupBy("choice", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("fingerprint").alias("members")).select("members")

    def compare(frames):
        for frame in frames:
            found = []
            for members in frame["members"]:
                values = np.sort(np.asarray(members, dtype=np.int64))
                if len(values) == 2:
                    if np.bitwise_count(np.bitwise_xor(*values.view(np.uint64))) <= max_distance:
                        found.append(values.reshape(1, 2))
                    continue
                roots = _linked(values, max_distance)
                moved = roots != np.arange(len(values))
                found.append(np.stack([values[moved], values[roots[moved]]], axis=1))
            yield pd.DataFrame(np.concatenate([np.zeros((0, 2), np.int64), *found]), columns=["a", "b"])

    return tiles.mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_distance: int = 3) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint``,
    ``component_id`` (the smallest id reachable over links, null only if no
    document there has one), ``kept`` (true for exactly one row of a
    component) and ``_row``."""
    keyed = docs if "_row" in docs.columns else with_row_key(docs)
    keyed = keyed.select("_row", F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    prints = stored(with_fingerprints(keyed, "text", shingle).drop("text"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first")
    nodes = stored(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    roots = connected(close_links(nodes.select("fingerprint"), max_distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "rooted-fingerprints")
    lowest = stored(rooted.groupBy("root").agg(F.min("first").alias("lowest")), "components")
    members = stored(rooted.join(lowest, "root").select("fingerprint", "lowest"), "component-members")
    return prints.join(members, "fingerprint").select(
        "doc_id", "fingerprint", F.col("lowest.doc_id").alias("component_id"),
        (F.col("_row") == F.col("lowest._row")).alias("kept"), "_row")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each component, all columns unchanged."""
    keyed = keyed_rows(docs)
    groups = near_duplicate_groups(keyed, id_column, text, shingle, max_distance)
    return keyed.join(groups.where("NOT kept").select("_row"), "_row", "left_anti").drop("_row")
