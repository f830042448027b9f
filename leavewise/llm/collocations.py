"""Phrases whose words stand together far more often than apart.

All phrases are counted with suffix trees that hold the first four words after
every place in a text. No tree covers the whole corpus: the places are grouped
by the words that they begin with, so that no group has more places than a task
can hold, and each group's tree is built on its own. A phrase is at most as
frequent as its rarest word, so a prefix that ends with its first word within
the budget fits one; prefixes of more frequent words are lengthened. A phrase's
count is the total of the leaves below it. Phrases of such frequent words alone would
have leaves in many groups, so their places are also listed on their own.

A phrase can only be frequent if all its words are, and all pairs and triples of
words in it. Places therefore end before the first rare one. Bitmaps of hashes
tell which are rare (a wrong yes costs time, but changes no count). To find the
frequent pairs and triples, only four bytes of each one's hash are shuffled."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.llm.tables import hash_bitmap, in_bitmap, stored, text_slices
from leavewise.llm.words import WHITE_SPACE, cut_out, split_words, text_bytes, with_spaces

LONGEST = 4
MIN_COUNT = 30
MOST_PHRASES = 2000
#: A phrase goes if a longer one has at least so many hundredths of its places.
ABSORBED_PERCENT = 80
#: Places in a group, which one task holds at a time.
GROUP_PLACES = 100_000
#: Bytes of text within which equal places are counted together.
SLICE_BYTES = 2 << 20
#: Hashes of pairs and triples in a group, which one task holds at a time.
GROUP_HASHES = 8_000_000
BITMAP_BITS = 1 << 24
SEED = 42

#: Marks that end a piece of text; no phrase crosses them.
BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
BETWEEN_WORDS = WHITE_SPACE | BREAKS


class Places(NamedTuple):
    """The words of some texts, one after another."""

    codes: np.ndarray  # of each word in names
    names: pa.Array
    joined: np.ndarray  # whether the next word follows in the same piece
    langs: np.ndarray
    data: np.ndarray  # all words' bytes, each word followed by a space
    starts: np.ndarray  # of each word in data


def read_places(texts: pa.Array, langs: pa.Array) -> tuple[Places, pa.Array]:
    split = split_words(texts, BETWEEN_WORDS)
    n, owners = len(split.words), split.owners
    encoded, known = split.words.dictionary_encode(), pc.fill_null(langs, "und").dictionary_encode()
    pieces = np.cumsum(BREAKS[text_bytes(texts)[0]], dtype=np.int32)[split.starts]
    joined = np.zeros(n, bool)
    joined[:-1] = (pieces[1:] == pieces[:-1]) & (owners[1:] == owners[:-1])
    spaced, starts = with_spaces(split)
    of = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Places(codes, encoded.dictionary, joined, of[owners], spaced, starts), known.dictionary


def word_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Occurrences ``n`` of each word of each language; stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text):
                places, langs = read_places(rows.column(text), rows.column(lang))
                size = max(1, len(places.names))
                found, n = np.unique(places.langs * size + places.codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(found // size)).cast(pa.string()),
                     places.names.take(pa.array(found % size)).cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"])

    counted = docs.select(text, lang).mapInArrow(count, "lang string, phrase string, n long")
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")


def frequent_words(words: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the hashes of all words that some language has ``least`` times."""
    held = words.where(F.col("n") >= least)
    return hash_bitmap(held.select(F.pmod(F.xxhash64("phrase"), F.lit(BITMAP_BITS)).alias("place")), BITMAP_BITS)


def _word_hashes(names: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in names.to_pylist()), np.uint64, len(names))


def _run_lengths(places: Places, hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """How many frequent words, four at most, stand together from each place on (one at least)."""
    kept = in_bitmap(frequent, hashes.view(np.int64) % BITMAP_BITS)[places.codes]
    after = np.zeros(len(kept) + LONGEST, bool)
    after[:len(kept)] = places.joined & kept
    after[:len(kept) - 1] &= kept[1:]
    length, going = np.ones(len(kept), np.int64), np.ones(len(kept), bool)
    for k in range(LONGEST - 1):
        going &= after[k:len(kept) + k]
        length += going
    return length


def _pairs_and_triples(places: Places, langs: pa.Array, hashes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the language with the next two and the next three words from each place on."""
    words, held, found = hashes[places.codes], _word_hashes(langs)[places.langs], []
    for k in range(3):
        held = (held ^ np.roll(words, -k)) * np.uint64(0x9E3779B97F4A7C15)
        held ^= held >> np.uint64(32)
        found.append(held)
    return found[1:]


def frequent_parts(docs: DataFrame, text: str, lang: str, frequent: np.ndarray, least: int, total: int) -> np.ndarray:
    """Bitmap of the hashes of all pairs and triples of words that some language
    has ``least`` times; ``total`` is the number of words. Its size, a power of
    two, grows with their number."""
    spark = docs.sparkSession
    groups = max(-(-2 * total // GROUP_HASHES), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = spark.sparkContext.broadcast(frequent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text, SLICE_BYTES):
                places, langs = read_places(rows.column(text), rows.column(lang))
                hashes = _word_hashes(places.names)
                length = _run_lengths(places, hashes, shared.value)
                two, three = _pairs_and_triples(places, langs, hashes)
                found, n = np.unique(np.concatenate([two[length > 1], three[length > 2]]), return_counts=True)
                # ``least`` copies of one hash settle that it is frequent.
                found = np.repeat(found, np.minimum(n, least))
                group = ((found >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
                first = np.flatnonzero(np.diff(group, prepend=-1))
                limits = pa.array(np.append(first, len(found)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[first]), pa.ListArray.from_arrays(limits, pa.array(found.astype(np.uint32).view(np.int32)))], ["group", "hashes"])

    def often(table: pa.Table) -> pa.Table:
        found, n = np.unique(pc.list_flatten(table["hashes"]).to_numpy(), return_counts=True)
        return pa.table({"hash": found[n >= least].view(np.uint32).astype(np.int64)})

    rows = docs.select(text, lang).mapInArrow(read, "group int, hashes array<int>")
    found = stored(rows.groupBy("group").applyInArrow(often, "hash long"), "frequent-parts")
    bits = 1 << min(32, max(20, (16 * found.count()).bit_length()))
    return hash_bitmap(found.select(F.col("hash").bitwiseAND(bits - 1).alias("place")), bits)


def _without_rare_parts(length: np.ndarray, two: np.ndarray, three: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Run lengths that end before the first pair or triple that ``parts`` lacks."""
    last = np.uint64(8 * len(parts) - 1)

    def held(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        out = np.zeros(len(of) + 1, bool)
        out[:-1][of] = in_bitmap(parts, (hashes[of] & last).astype(np.int64))
        return out

    pairs = held(two, length > 1)
    triples = held(three, (length > 2) & pairs[:-1] & pairs[1:])
    return 1 + pairs[:-1].astype(np.int64) + triples[:-1] + ((length > 3) & triples[:-1] & triples[1:])


def _combined(places: Places, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place for each different beginning of two or more words, and its number."""
    at = np.flatnonzero(length > 1)
    codes, size = places.codes, max(1, len(places.names))
    two = np.full(len(codes) + LONGEST, -1, np.int64)
    linked = np.flatnonzero(length[:-1] > 1) if len(length) else at
    pairs, two[linked] = np.unique(codes[linked] * size + codes[linked + 1], return_inverse=True)
    rest = np.where(length[at] == 4, 1 + size + two[at + 2], 0)
    third = at[length[at] == 3]
    rest[length[at] == 3] = 1 + codes[third + 2]
    key = (places.langs[at] * (len(pairs) + 1) + two[at]) * (1 + size + len(pairs)) + rest
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return at[first], n


def _hot_phrases(places: Places, at: np.ndarray, n: np.ndarray, length: np.ndarray, is_hot: np.ndarray,
                 size: int) -> tuple[np.ndarray, np.ndarray]:
    """One place for each different phrase of ``size`` hot words at the places ``at``, and its number."""
    held = length[at] >= size
    for k in range(size):
        held[held] = is_hot[at[held] + k]
    at, key = at[held], places.langs[at[held]]
    for k in range(size):
        _, word = np.unique(places.codes[at + k], return_inverse=True)
        _, key = np.unique(key * (len(at) + 1) + word, return_inverse=True)
    _, first = np.unique(key, return_index=True)
    return at[first], np.bincount(key, n[held], len(first)).astype(np.int64)


def suffixes(docs: DataFrame, text: str, lang: str, frequent: np.ndarray, hot: list[str], groups: int,
             parts: np.ndarray | None = None) -> DataFrame:
    """``group``, ``lang``, ``words``, ``n`` and ``whole``: beginnings of two to four
    frequent words, counted within each batch, in the group of their prefix. Rows
    marked ``whole`` count for all their words together only: phrases of two or
    three hot words. With ``parts``, the bitmap of ``frequent_parts``, beginnings end
    before the first rare pair or triple."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, hot, parts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, names, common = shared.value
        over = pa.array(names, pa.large_string())
        for batch in batches:
            for rows in text_slices(batch, text, SLICE_BYTES):
                places, langs = read_places(rows.column(text), rows.column(lang))
                hashes = _word_hashes(places.names)
                length = _run_lengths(places, hashes, bits)
                if common is not None:
                    length = _without_rare_parts(length, *_pairs_and_triples(places, langs, hashes), common)
                at, n = _combined(places, length)
                is_hot = pc.is_in(places.names, over).to_numpy(zero_copy_only=False)[places.codes]
                hot_only = range(2, LONGEST)
                rows = [(at, n), *[_hot_phrases(places, at, n, length, is_hot, k) for k in hot_only]]
                whole = np.repeat([False, True], [len(at), sum(len(r[0]) for r in rows[1:])])
                size = np.concatenate([length[at], *[np.full(len(r[0]), k) for k, r in zip(hot_only, rows[1:])]])
                at, n = (np.concatenate([r[i] for r in rows]) for i in range(2))
                prefix, longer = _word_hashes(langs)[places.langs[at]], np.ones(len(at), bool)
                for k in range(LONGEST):
                    word = np.minimum(at + k, len(length) - 1)
                    longer &= k < size
                    prefix = np.where(longer, (prefix ^ hashes[places.codes[word]]) * np.uint64(0x9E3779B97F4A7C15), prefix)
                    longer &= is_hot[word]
                group = (prefix >> np.uint64(20)) % np.uint64(groups)
                last = at + size - 1
                begin, end = places.starts[at], np.append(places.starts, len(places.data))[last + 1] - 1
                words = cut_out(places.data, begin, end).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.astype(np.int32)), langs.take(pa.array(places.langs[at])).cast(pa.string()), words, pa.array(n),
                     pa.array(whole)], ["group", "lang", "words", "n", "whole"])

    return docs.select(text, lang).mapInArrow(read, "group int, lang string, words string, n long, whole boolean")


def _subtree(table: pa.Table, hot: pa.Array, least: int) -> pa.Table:
    """Counts of all frequent phrases in one group. The places of a phrase of hot words
    only may be dealt over other groups too, so it is counted from its whole rows."""
    texts, n, whole = table["words"].combine_chunks(), table["n"].to_numpy(), table["whole"].to_numpy()
    split = pc.split_pattern(texts, " ")
    first, length = split.offsets.to_numpy()[:-1], np.diff(split.offsets.to_numpy())
    coded = split.flatten().dictionary_encode()
    codes, size = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), max(1, len(coded.dictionary))
    is_hot = pc.is_in(coded.dictionary, hot).to_numpy(zero_copy_only=False)
    langs = table["lang"].combine_chunks().dictionary_encode()
    node, alive, partial = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.arange(len(n)), np.ones(len(n), bool)
    found = []
    for depth in range(1, LONGEST + 1):
        go = length[alive] >= depth
        alive, node, partial = alive[go], node[go], partial[go]
        words = codes[first[alive] + depth - 1]
        _, leaf, node = np.unique(node * size + words, return_index=True, return_inverse=True)
        partial = partial & is_hot[words] & (depth < LONGEST)
        counts = ~partial | whole[alive] & (length[alive] == depth)
        totals = np.bincount(node, n[alive] * counts, len(leaf)).astype(np.int64)
        if depth > 1:
            take = np.flatnonzero(totals >= least)
            phrases = [" ".join(s.split(" ", depth)[:depth]) for s in texts.take(pa.array(alive[leaf[take]])).to_pylist()]
            found.append(pa.table([table["lang"].take(pa.array(alive[leaf[take]])), pa.array(phrases, pa.string()), pa.array(totals[take])],
                                  ["lang", "phrase", "n"]))
    return pa.concat_tables(found)


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = MIN_COUNT,
                  group_places: int = GROUP_PLACES) -> tuple[DataFrame, DataFrame]:
    """Two stored tables of ``lang``, ``phrase`` and ``n``: all single words,
    and all phrases of two to four words that occur ``least`` times."""
    spark = docs.sparkSession
    words = word_counts(docs, text, lang)
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = max(-(-total // group_places), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    # At most so many words can be over the budget as there are groups.
    hot = [r[0] for r in words.where(F.col("n") * groups > total).select("phrase").distinct().collect()]
    frequent = frequent_words(words, least)
    rows = suffixes(docs, text, lang, frequent, hot, groups, frequent_parts(docs, text, lang, frequent, least, total))
    over = pa.array(hot, pa.string())
    counted = rows.groupBy("group").applyInArrow(lambda table: _subtree(table, over, least), "lang string, phrase string, n long")
    return words, stored(counted, "phrase-counts")


def _exact(n: Column) -> Column:
    return n.cast("decimal(38,0)")


def _inner_phrases(words: Column) -> Column:
    """All shorter phrases of at least two words inside one."""
    spans = [(a, n) for n in range(2, LONGEST) for a in range(1, LONGEST - n + 2)]
    held = [F.when((F.size(words) > n) & (F.size(words) >= a + n - 1), F.array_join(F.slice(words, a, n), " ")) for a, n in spans]
    return F.array_distinct(F.array_compact(F.array(*held)))


def best_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = MIN_COUNT, most: int = MOST_PHRASES,
                 group_places: int = GROUP_PLACES) -> DataFrame:
    """The ``most`` strongest phrases of each language (null: ``und``).

    Words are split at white space, A-Z lower-cased; phrases of two to four
    words never cross any of ``.,;:!?`` or a line end. Cut in two, a phrase with
    ``a`` places whose parts have ``l`` and ``r`` scores ``2000000 * a / (l + r)``,
    rounded down; the lowest-scoring cut counts, the first of equal ones. Phrases
    that mostly occur inside a longer frequent one are left out. Null and empty
    texts have no words; repeated rows count each time. Other columns are not read."""
    words, phrases = phrase_counts(docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")), least=least,
                                   group_places=group_places)
    singles = words.where(F.col("n") >= least)
    parts = stored(phrases.unionByName(singles), "phrase-parts")
    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), split.alias("words")).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.lit(LONGEST)), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.withColumn("top", _exact(F.col("a")) * 2_000_000).withColumn("below", _exact(F.col("l")) + _exact(F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("top div below").alias("score"), "cut", "l", "r")).alias("best"))
    longer = phrases.where(F.size(split) > 2).select("lang", F.explode(_inner_phrases(split)).alias("phrase"), "n").groupBy(
        "lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact(F.col("longer")) * 100 < _exact(F.col("a")) * ABSORBED_PERCENT))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
