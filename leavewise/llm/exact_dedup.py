"""Exact deduplication by naming text blocks with integers.

Each text is cut into blocks of a fixed size. The distinct blocks are sorted
within buckets of a 64-bit hash, and a block's name is its bucket and its rank
there, so two blocks share a name only if they are equal, hash collisions
included. Adjacent names are then paired and the pairs named in the same way,
halving the names of each text until one is left: its identity.

Texts are equal when they are identical after each run of white space became
one space. Null counts as empty. Everything runs in Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import keyed_rows, stored, with_row_key

BLOCK_BYTES = 1 << 16


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(data: Column, size: int) -> Column:
    last = F.greatest(F.ceil(F.octet_length(data) / size), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0).cast("long"), last),
                       lambda i: F.substring(data, (i * size + 1).cast("int"), F.lit(size)))


def _ranks(blocks: DataFrame) -> DataFrame:
    """(bucket, block, rank) for each block whose hash bucket holds another
    block too; all others have rank 0. Copies are combined before the shuffle."""
    held = blocks.groupBy("bucket").agg(F.collect_set("block").alias("blocks")).where(F.size("blocks") > 1)
    return stored(held.select("bucket", F.posexplode(F.array_sort("blocks")).alias("rank", "block")), "block-ranks")


def _named(blocks: DataFrame, ranks: DataFrame) -> DataFrame:
    found = blocks.join(ranks, ["bucket", "block"], "left").drop("block")
    return found.withColumn("rank", F.coalesce("rank", F.lit(0)))


def text_identities(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``docs``: ``_row`` (taken from ``docs`` if it has
    one), ``doc_id``, ``text_sha256`` of the normalised text, and ``blocks``,
    ``bucket`` and ``rank``, which together are equal for equal texts only."""
    keyed = docs if "_row" in docs.columns else with_row_key(docs)
    cut = keyed.select("_row", F.col(id_column).alias("doc_id"), normalised(F.col(text)).alias("text")).withColumn(
        "all", _blocks(F.col("text").cast("binary"), block_bytes))
    ranks = _ranks(cut.select(F.explode("all").alias("block")).withColumn("bucket", F.xxhash64("block")))
    first = cut.select("_row", "doc_id", F.sha2("text", 256).alias("text_sha256"), F.size("all").alias("blocks"),
                       F.posexplode("all").alias("at", "block")).withColumn("bucket", F.xxhash64("block"))
    level = stored(_named(first, ranks), "block-names")
    done = level.where("blocks = 1").drop("at")
    texts = level.where("blocks > 1 AND at = 0").select("_row", "doc_id", "text_sha256", "blocks")
    left = level.agg(F.max("blocks")).first()[0] or 1
    if left == 1:
        return done
    level = level.where("blocks > 1").select("_row", "at", "bucket", "rank")
    while left > 1:
        name = F.struct("bucket", "rank")
        pairs = level.groupBy("_row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.struct(F.max(F.when(F.col("at") % 2 == 0, name)).alias("a"),
                     F.max(F.when(F.col("at") % 2 == 1, name)).alias("b")).alias("block"))
        pairs = stored(pairs.withColumn("bucket", F.xxhash64("block")), "name-pairs")
        level = _named(pairs, _ranks(pairs.select("bucket", "block")))
        left = (left + 1) // 2
    return stored(done.unionByName(texts.join(level.drop("at"), "_row")), "text-identities")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id`` (smallest id of
    an equal text; null only if none has an id), ``group_size``, ``kept`` (true
    for exactly one row of a group, also where ids repeat), ``text_sha256`` and
    ``_row``. An empty table gives an empty result."""
    names = ["blocks", "bucket", "rank"]
    rows = text_identities(docs, id_column, text)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"), F.col("_row").alias("keep_row")))
    groups = rows.groupBy(*names).agg(F.count("*").alias("group_size"), first.alias("first")).where("group_size > 1")
    groups = stored(groups.select(*names, "group_size", "first.keep_id", "first.keep_row"), "duplicate-groups")
    alone = F.col("group_size").isNull()
    return rows.join(groups, names, "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_row") == F.col("keep_row"))).alias("kept"), "text_sha256", "_row")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    keyed = keyed_rows(docs)
    dropped = duplicate_groups(keyed, id_column, text).where("NOT kept").select("_row")
    return keyed.join(dropped, "_row", "left_anti").drop("_row")
