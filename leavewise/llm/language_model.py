"""A hashed maximum-entropy language model over words and their classes.

A word's class is decided by its spelling, so words never seen have one too. The
next word is predicted in two steps. A softmax over the classes sums the weights
of features of the context: the classes of the last two words, each alone (the
first is a skip feature) and both as a hashed pair. It is mixed with how often
each class came after the last word itself: the better a word is known, the less
its class says. Within the class, the word's relative frequency is multiplied by the weight of
the hashed pair of the last word and this one.

The class weights are trained by gradient updates that the tasks compute on the
counts of all contexts. The word weights solve the same equation, expected equal
to observed counts, for one feature at a time, so that joins of counts suffice;
this table has a row for every pair of words that occurs often enough and grows
with the corpus. Tasks hold its most frequent rows and a bitmap of all; what
else a text needs is looked up in groups, to which tasks send packed keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.llm.tables import hash_bitmap, in_bitmap, least_count, stored, text_slices, with_row_key
from leavewise.llm.words import WHITE_SPACE, Words, split_words

CLASSES = 64
END = 0
HASHED_PAIRS = 2048
UPDATES = 25
#: Words whose counts every task holds while scoring.
FREQUENT_WORDS = 150_000
#: Word weights that every task holds while scoring.
FREQUENT_WEIGHTS = 1_000_000
#: Least occurrences of a pair of words (or of a word and a class) with a weight.
LEAST_PAIRS = 4
#: Taken off each pair's count, and how many occurrences the class frequencies count for.
DISCOUNT, PRIOR = 0.6, 4.0
BITMAP_BITS = 1 << 26
#: Tokens within which a task counts equal pairs together.
PAIRS_AT_ONCE = 1 << 22
#: Groups (a power of two, as its logarithm) in which the pairs of all tasks are added up.
PAIR_GROUP_BITS = 10
LOW = (1 << 32) - 1
SPREAD = 2654435761
#: Training tokens for each group of weights while scoring.
TOKENS_OF_A_GROUP = 1 << 21


def word_classes(split: Words) -> np.ndarray:
    """Short words by their spelling, longer ones by their last two bytes."""
    lengths = np.diff(split.offsets)
    if not len(lengths):
        return np.zeros(0, np.int64)
    last = split.offsets[1:] - 1
    key = split.data[last].astype(np.int64)
    for back, most in ((1, 1 << 40), (2, 3)):
        has = (lengths > back) & (lengths <= most)
        key[has] += split.data[last[has] - back].astype(np.int64) << (8 * back)
    return 1 + (key * 2654435761 >> 12) % (CLASSES - 1)


def word_hashes(split: Words) -> np.ndarray:
    """XXH32 of each word. Those under 16 bytes, nearly all, are hashed together."""
    lengths, starts = np.diff(split.offsets), split.offsets[:-1]
    one, two, three, four, five = (np.uint32(x) for x in (2654435761, 2246822519, 3266489917, 668265263, 374761393))
    lanes = np.ndarray(len(split.data) + 1, "<u4", np.concatenate([split.data, np.zeros(4, np.uint8)]), strides=(1,))
    hashes = lengths.astype(np.uint32) + five

    def mix(which: np.ndarray, added: np.ndarray, turn: int, factor: np.uint32) -> None:
        mixed = hashes[which] + added
        hashes[which] = (mixed << np.uint32(turn) | mixed >> np.uint32(32 - turn)) * factor

    for at in (0, 4, 8):
        which = np.flatnonzero((lengths >= at + 4) & (lengths < 16))
        mix(which, lanes[starts[which] + at] * three, 17, four)
    for at in range(3):
        which = np.flatnonzero((lengths % 4 > at) & (lengths < 16))
        mix(which, split.data[starts[which] + lengths[which] // 4 * 4 + at] * five, 11, one)
    hashes = (hashes ^ hashes >> np.uint32(15)) * two
    hashes = (hashes ^ hashes >> np.uint32(13)) * three
    hashes ^= hashes >> np.uint32(16)
    for i in np.flatnonzero(lengths >= 16):
        hashes[i] = xxhash.xxh32_intdigest(split.data[split.offsets[i]:split.offsets[i + 1]])
    return hashes


def word_codes(split: Words) -> np.ndarray:
    """A hash of each word in 32 bits, the lowest six of which are its class.
    Codes below ``CLASSES`` stand for the classes themselves."""
    return np.maximum(word_hashes(split).astype(np.int64) >> 6, 1) << 6 | word_classes(split)


def pair_keys(split: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the words and one end of each text: the last word with this one, the last word
    with this one's class (hashed, as one number each), and the last word's code."""
    n, texts = len(codes), len(split.counts)
    all_codes = np.full(n + texts, END, np.int64)
    all_codes[np.arange(n) + split.owners] = codes
    last = np.concatenate(([END], all_codes[:-1]))
    return last << 32 | all_codes, last << 32 | all_codes % CLASSES, last


def contexts(split: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the words and one end token of each text: the class, the context (the
    classes of the two tokens before, as one number) and the text's number."""
    n, texts = len(split.words), len(split.counts)
    owner = np.concatenate([split.owners, np.arange(texts)])
    classes = np.full(n + texts, END, np.int64)
    classes[np.arange(n) + split.owners] = word_classes(split)
    one = np.concatenate(([END], classes[:-1]))
    two = np.where(one == END, END, np.concatenate(([END], one[:-1])))
    return classes, two * CLASSES + one, np.sort(owner)


def features(context: np.ndarray) -> np.ndarray:
    """Rows of the weight table that are active in each context."""
    pair = 1 + 2 * CLASSES + (context * 2654435761 >> 7) % HASHED_PAIRS
    return np.stack([np.zeros_like(context), 1 + context % CLASSES, 1 + CLASSES + context // CLASSES, pair], axis=1)


def log_probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability in each context."""
    scores = weights[features(context)].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def corpus_counts(docs: DataFrame, text: str) -> DataFrame:
    """Stored counts ``n`` of two kinds: of each ``word`` with its ``code``, and
    of each class (the code) after each ``context`` (where ``word`` is null)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CLASSES ** 3, np.int64)
        names = ["word", "context", "code", "n"]
        for batch in batches:
            for rows in text_slices(batch, text):
                split = split_words(rows.column(text), WHITE_SPACE)
                classes, context, _ = contexts(split)
                cells += np.bincount(context * CLASSES + classes, minlength=len(cells))
                coded = split.words.dictionary_encode()
                which = coded.indices.to_numpy(zero_copy_only=False)
                own = np.zeros(len(coded.dictionary), np.int64)
                own[which] = word_codes(split)
                yield pa.RecordBatch.from_arrays(
                    [coded.dictionary.cast(pa.string()), pa.nulls(len(own), pa.int32()), pa.array(own),
                     pa.array(np.bincount(which, minlength=len(own)))], names)
        at = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(at), pa.string()), pa.array((at // CLASSES).astype(np.int32)),
             pa.array(at % CLASSES), pa.array(cells[at])], names)

    rows = docs.select(text).mapInArrow(count, "word string, context int, code long, n long")
    return stored(rows.groupBy("word", "context", "code").agg(F.sum("n").alias("n")), "corpus-counts")


def train(counts: DataFrame) -> np.ndarray:
    """Weights of all features. Each update adds up, over all contexts, how much
    more often each feature met each class than the model expects. A task returns
    the sums of the features in its own contexts only."""
    spark = counts.sparkSession
    seen = counts.where("word IS NULL").groupBy("context").agg(
        F.collect_list("code").alias("classes"), F.collect_list("n").alias("counts"))
    seen = stored(seen.repartition(8), "class-contexts")
    weights = np.zeros((1 + 2 * CLASSES + HASHED_PAIRS, CLASSES))
    for _ in range(UPDATES):
        shared = spark.sparkContext.broadcast(weights)

        def gradient(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            observed, expected = np.zeros_like(shared.value), np.zeros_like(shared.value)
            for frame in frames:
                context = frame["context"].to_numpy(np.int64)
                met = np.zeros((len(frame), CLASSES))
                for i, (classes, n) in enumerate(zip(frame["classes"], frame["counts"])):
                    met[i, classes] = n
                likely = np.exp(log_probabilities(shared.value, context)) * met.sum(axis=1, keepdims=True)
                for rows in features(context).T:
                    np.add.at(observed, rows, met)
                    np.add.at(expected, rows, likely)
            own = np.flatnonzero(expected.any(axis=1))
            yield pd.DataFrame({"features": [own.tobytes()], "sums": [np.stack([observed[own], expected[own]]).tobytes()]})

        observed, expected = totals = np.zeros((2, *weights.shape))
        for part in seen.mapInPandas(gradient, "features binary, sums binary").collect():
            own = np.frombuffer(part.features, np.int64)
            totals[:, own] += np.frombuffer(part.sums).reshape(2, len(own), CLASSES)
        weights = weights + 0.5 * (observed - expected) / (np.maximum(observed, expected) + 1)
        shared.unpersist()
    return weights


#: What a task sends while scoring, besides the ids: sums of a text, or packed lookups.
SENT = [("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()), ("model", pa.float64()),
        ("size", pa.int32()), ("steps", pa.binary()), ("contexts", pa.binary()), ("rows", pa.binary()), ("words", pa.binary()),
        ("length", pa.int64())]
PACKED_PAIRS = pa.schema([("part", pa.int32()), ("size", pa.int32()), ("steps", pa.binary()), ("n", pa.binary())])


def packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, compressed."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def spread(keys: np.ndarray) -> np.ndarray:
    """Other numbers for pair keys. Their first bits name a group, which has all pairs of
    a last word with the next words of one class. So a group can count both kinds of key,
    and the many next words of a frequent word are dealt over groups."""
    keys = keys.view(np.uint64)
    return (keys >> np.uint64(32)) + keys % np.uint64(CLASSES) * np.uint64(SPREAD) << np.uint64(32) | keys & np.uint64(LOW)


def gathered(numbers: np.ndarray) -> np.ndarray:
    """The pair keys that ``spread`` gave these numbers for."""
    low = numbers & np.uint64(LOW)
    return ((numbers >> np.uint64(32)) - low % np.uint64(CLASSES) * np.uint64(SPREAD) << np.uint64(32) | low).view(np.int64)


def group_limits(numbers: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """Each group among the ascending numbers, its start and its end."""
    groups = (numbers >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return zip(groups[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(groups)])


def added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n[order], first)


def pair_counts(docs: DataFrame, text: str) -> DataFrame:
    """Stored counts ``n`` by ``key`` of all pairs of neighbouring words, and of
    words with the class of the next, that occur often enough.

    Tasks send their distinct pairs as sorted, packed numbers, which take far less
    room than rows."""

    def pack(keys: list[np.ndarray]) -> pa.RecordBatch:
        numbers, n = np.unique(spread(np.concatenate(keys)), return_counts=True)
        return pa.RecordBatch.from_pylist([
            {"part": part, "size": b - a, "steps": packed(np.diff(numbers[a:b], prepend=np.uint64(0))), "n": packed(n[a:b].astype(np.int32))}
            for part, a, b in group_limits(numbers, PAIR_GROUP_BITS)], PACKED_PAIRS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows in text_slices(batch, text):
                split = split_words(rows.column(text), WHITE_SPACE)
                held.append(pair_keys(split, word_codes(split))[0])
                size += len(held[-1])
                if size >= PAIRS_AT_ONCE:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    def add_up(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        numbers, n = added_up(np.concatenate([np.cumsum(unpacked(r["steps"], r["size"], np.uint64)) for r in rows]),
                              np.concatenate([unpacked(r["n"], r["size"], np.int32) for r in rows]).astype(np.int64))
        keys = gathered(numbers)
        kinds, all_n = added_up(keys & ~LOW | keys % CLASSES, n)
        often, all_often = (n >= LEAST_PAIRS) & (keys & LOW != END), all_n >= LEAST_PAIRS
        return pa.table({"key": np.concatenate([keys[often], kinds[all_often]]), "n": np.concatenate([n[often], all_n[all_often]])})

    rows = docs.select(text).mapInArrow(count, "part int, size int, steps binary, n binary")
    return stored(rows.groupBy("part").applyInArrow(add_up, "key long, n long"), "word-pairs")


def last_words(pairs: DataFrame, words: DataFrame, ends: int) -> DataFrame:
    """Stored: for each ``last`` word (or end) that some class follows often enough,
    how many of its occurrences are left to the context (``open``) and the log10 of
    their share (``passed``). Any other word leaves all to the context."""
    seen = words.groupBy(F.col("code").alias("last")).agg(F.sum("n").alias("seen"))
    seen = seen.unionByName(words.sparkSession.range(1).select(F.lit(END).cast("long").alias("last"), F.lit(ends).cast("long").alias("seen")))
    kept = pairs.where(F.col("key").bitwiseAND((1 << 32) - 1) < CLASSES).groupBy(
        F.shiftrightunsigned("key", 32).alias("last")).agg(F.sum(F.col("n") - DISCOUNT).alias("kept"))
    left = F.col("seen") - F.col("kept") + PRIOR
    return stored(kept.join(seen, "last").select("last", left.alias("open"), F.log10(left / (F.col("seen") + PRIOR)).alias("passed")), "last-words")


def word_weights(pairs: DataFrame, words: DataFrame, class_sizes: np.ndarray, lasts: DataFrame | None = None) -> DataFrame:
    """Stored ``key``, ``weight``, ``boost`` and ``n``. A word's probability in its class
    is multiplied by ten to the weight of the last word with its class, and to that of the
    last word with itself if there is one. So the words of a class keep adding up to one.

    A class of probability p in its context has ``p + boost`` times the share that the
    last word leaves to the context. ``lasts`` are the ``last_words``."""
    lasts = last_words(pairs, words, int(class_sizes[END, 0])) if lasts is None else lasts
    low = F.col("key").bitwiseAND((1 << 32) - 1)
    pairs = pairs.select("key", "n", F.shiftrightunsigned("key", 32).alias("last"), low.alias("code"), (low % CLASSES).alias("class"))
    norms = F.array(*[F.lit(float(x)) for x in class_sizes.sum(axis=1) + 1])
    own = words.groupBy("code").agg(F.sum(F.col("n") + 1).alias("held"))
    kinds = pairs.where(F.col("code") < CLASSES).select("last", "class", F.col("key").alias("kind"), F.col("n").alias("all"))
    seen = pairs.where(F.col("code") >= CLASSES).join(own, "code").withColumn(
        "p", F.col("held") / F.element_at(norms, (F.col("class") + 1).cast("int")))
    left = seen.groupBy("last", "class").agg(F.sum(F.col("n") - DISCOUNT).alias("taken"), F.sum("p").alias("p_taken"))
    free = 1 - F.coalesce("p_taken", F.lit(0.0))
    rest = (F.col("all") - F.coalesce("taken", F.lit(0.0)) + PRIOR * free) / ((F.col("all") + PRIOR) * free)
    kinds = stored(kinds.join(left, ["last", "class"], "left").join(lasts.select("last", "open"), "last").withColumn(
        "weight", F.when(free > 1e-6, F.log10(rest)).otherwise(0.0)).withColumn(
        "boost", (F.col("all") - DISCOUNT) / F.col("open")).drop("taken", "p_taken", "open"), "class-weights")
    likely = (F.col("n") - DISCOUNT + PRIOR * F.col("p")) / ((F.col("all") + PRIOR) * F.col("p"))
    found = seen.join(kinds.drop("boost"), ["last", "class"]).select(
        "key", (F.log10(likely) - F.col("weight")).alias("weight"), F.lit(0.0).alias("boost"), "n")
    return stored(found.unionByName(kinds.select(F.col("kind").alias("key"), "weight", "boost", F.col("all").alias("n"))), "word-weights")


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text",
                frequent_words: int = FREQUENT_WORDS,
                frequent_weights: int = FREQUENT_WEIGHTS) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows: one row
    for each, with ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the
    add-one unigram log10 probability) and ``score`` (the model's). Words are
    split at white space, A-Z lower-cased. A null text has only its end token.
    Without training rows all tokens are unknown and equally likely."""
    spark = docs.sparkSession
    held_out = ~F.coalesce(training, F.lit(False))
    docs = docs.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    learned = docs.where("NOT held_out")
    ends = learned.count()
    counts = corpus_counts(learned, "text")
    words = counts.where("word IS NOT NULL").select("word", "code", "n")
    class_sizes = np.zeros((CLASSES, 2))
    class_sizes[END] = ends, ends > 0
    for r in words.groupBy(F.col("code") % CLASSES).agg(F.sum("n"), F.count("*")).collect():
        class_sizes[r[0]] = r[1], r[2]
    total, distinct = class_sizes.sum(axis=0)
    pairs = pair_counts(learned, "text")
    lasts = last_words(pairs, words, ends)
    weights = word_weights(pairs, words, class_sizes, lasts)
    # Each word of a text is the last word of one more token.
    words = stored(words.join(lasts.select(F.col("last").alias("code"), "passed"), "code", "left").select(
        "word", "code", "n", (F.log10(F.col("n") + 1)).alias("log"), F.coalesce("passed", F.lit(0.0)).alias("passed")), "scored-words")
    first = lasts.where(F.col("last") == END).first()
    first = first.passed if first else 0.0
    top = words.where(F.col("n") >= least_count(words, frequent_words)).select("word", "log", "passed").toArrow()
    often = weights.where(F.col("n") >= least_count(weights, frequent_weights)).select("key", "weight", "boost").toArrow().sort_by("key")
    place = F.shiftrightunsigned("key", 6).bitwiseXOR(F.shiftrightunsigned("key", 38)).bitwiseAND(BITMAP_BITS - 1)
    every = np.arange(CLASSES ** 2)
    shared = spark.sparkContext.broadcast((
        top["word"].cast(pa.large_string()).combine_chunks(), top["log"].to_numpy(), top["passed"].to_numpy(),
        np.append(often["key"].to_numpy(), 0), *[np.append(often[c].to_numpy(), 0).astype(np.float32) for c in ("weight", "boost")],
        hash_bitmap(weights.select(place.alias("place")), BITMAP_BITS),
        log_probabilities(train(counts), every).astype(np.float32)))

    # The more text, the more groups, so that the size of each stays the same.
    bits = min(max(int(total) // TOKENS_OF_A_GROUP, 64).bit_length(), 20)
    names = ["_row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "model"]

    def pack(row: int, lookups: list[tuple], words: list[tuple]) -> Iterator[dict]:
        """What a task has to look up, by group: weights by their keys and words by their
        names, each with the place of its text after ``row``."""
        keys, contexts_of, rows = (np.concatenate(x) for x in zip(*lookups))
        numbers = spread(keys)
        order = np.argsort(numbers, kind="stable")
        numbers, contexts_of, rows = numbers[order], contexts_of[order].astype(np.int16), (rows[order] - row).astype(np.int32)
        for part, a, b in group_limits(numbers, bits):
            yield {"part": part, "_row": row, "size": b - a, "steps": packed(np.diff(numbers[a:b], prepend=np.uint64(0))),
                   "contexts": packed(contexts_of[a:b]), "rows": packed(rows[a:b])}
        codes, rows = (np.concatenate(x) for x in list(zip(*words))[:2])
        order = np.argsort(codes, kind="stable")
        rows, held = (rows[order] - row).astype(np.int32), pa.chunked_array([w for _, _, w in words]).take(pa.array(order))
        for part, a, b in group_limits(codes[order].view(np.uint64) << np.uint64(32), bits):
            yield {"part": part, "_row": row, "size": b - a, "rows": packed(rows[a:b]),
                   "words": pa.compress("\n".join(held.slice(a, b - a).to_pylist()).encode(), "zstd", asbytes=True),
                   "length": int(pc.sum(pc.binary_length(held.slice(a, b - a))).as_py()) + b - a - 1}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, word_logs, passed, keys, held, boosts, bitmap, scores = shared.value
        first_row, size, lookups, rare = None, 0, [], []
        for batch in batches:
            schema = pa.schema([("part", pa.int32()), ("_row", pa.int64()), ("doc_id", batch.schema.field("doc_id").type), *SENT])
            for rows in text_slices(batch, "text"):
                n, row = rows.num_rows, rows.column("_row").to_numpy()
                split = split_words(rows.column("text"), WHITE_SPACE)
                classes, context, owner = contexts(split)
                coded = split.words.dictionary_encode()
                which = coded.indices.to_numpy(zero_copy_only=False)
                codes = word_codes(split)
                both = pair_keys(split, codes)
                likely = scores[context, classes]
                model = likely / np.log(10) - np.log10(class_sizes.sum(axis=1) + 1)[classes]
                likely = np.exp(likely)
                for key in (both[0], np.where(both[0] == both[1], -1, both[1])):
                    order = np.argsort(key)
                    at = np.empty(len(key), np.int64)
                    at[order] = np.searchsorted(keys[:-1], key[order])
                    found = (keys[at] == key) & (at < len(keys) - 1)
                    model += (held[at] + np.log10(1 + boosts[at] / likely)) * found
                    rest = ~found & in_bitmap(bitmap, (key >> 6 ^ key >> 38 & (1 << 26) - 1) & BITMAP_BITS - 1) & (key != -1)
                    # Only weights of classes depend on the context.
                    lookups.append((key[rest], np.where((key[rest] & LOW) < CLASSES, context[rest], 0), row[owner[rest]]))
                place = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)[which]
                owners, known = split.owners, place >= 0
                logs = np.bincount(owners[known], word_logs[place[known]], n) + np.log10(ends + 1)
                model = np.bincount(owner, model, n) + np.bincount(owners[known], passed[place[known]], n) + first
                rare.append((codes[~known], row[owners[~known]], split.words.filter(pa.array(~known))))
                made = {"part": row % (1 << bits), "_row": row, "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"),
                        "n_tokens": split.counts + 1, "n_known": np.bincount(owners[known], minlength=n) + int(ends > 0),
                        "logs": logs, "model": model}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name]).cast(f.type) if f.name in made else pa.nulls(n, f.type) for f in schema], schema=schema)
                first_row, size = row[0] if first_row is None else first_row, size + len(owner)
                if size >= PAIRS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist([*pack(int(first_row), lookups, rare)], schema)
                    first_row, size, lookups, rare = None, 0, [], []
        if size:
            yield pa.RecordBatch.from_pylist([*pack(int(first_row), lookups, rare)], schema)

    def look_up(texts: pa.Table, table: pa.Table) -> pa.Table:
        """The texts' own rows, and one for each text with the sums of what it looks up here."""
        scores = shared.value[-1]
        own = texts.filter(pc.is_null(texts["size"])).select(names)
        sent = texts.filter(pc.is_valid(texts["size"])).drop_columns(["doc_id"]).to_pylist()
        weighed, named = table.filter(pc.is_null(table["word"])).sort_by("key"), table.filter(pc.is_valid(table["word"]))
        keys, weight, boost = (np.append(weighed[c].to_numpy(), 0) for c in ("key", "weight", "boost"))
        logs, passed = named["log"].to_numpy(), named["weight"].to_numpy()
        found_rows, sums = [np.zeros(0, np.int64)], [np.zeros((0, 3))]
        for r in sent:
            rows = unpacked(r["rows"], r["size"], np.int32)
            if r["words"] is None:
                key = gathered(np.cumsum(unpacked(r["steps"], r["size"], np.uint64)))
                at = np.searchsorted(keys[:-1], key)
                found = (keys[at] == key) & (at < len(keys) - 1)
                key, at, rows = key[found], at[found], rows[found]
                likely = np.exp(scores[unpacked(r["contexts"], r["size"], np.int16)[found], key % CLASSES])
                parts = (None, None, weight[at] + np.log10(1 + boost[at] / likely))
            else:
                words = pa.array(pa.decompress(r["words"], r["length"], "zstd", asbytes=True).decode().split("\n"))
                at = pc.fill_null(pc.index_in(words, named["word"].combine_chunks()), -1).to_numpy(zero_copy_only=False)
                rows, at = rows[at >= 0], at[at >= 0]
                parts = (np.ones(len(at)), logs[at], passed[at])
            met = np.flatnonzero(np.bincount(rows))
            found_rows.append(r["_row"] + met)
            sums.append(np.stack([np.zeros(len(met)) if p is None else np.bincount(rows, p)[met] for p in parts], axis=1))
        known, more_logs, more = np.concatenate(sums).T
        made = {"_row": np.concatenate(found_rows), "n_known": known.astype(np.int64), "logs": more_logs, "model": more}
        return pa.concat_tables([own, pa.table(
            [pa.array(made[f.name]) if f.name in made else pa.nulls(len(known), f.type) for f in own.schema], schema=own.schema)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = "held_out boolean, n_tokens long, n_known long, logs double, model double"
    sent = with_row_key(docs).mapInArrow(
        score, f"part int, _row long, doc_id {kind}, {sums}, size int, steps binary, contexts binary, rows binary, words binary, length long")
    table = weights.select("key", F.lit(None).cast("string").alias("word"), "weight", "boost", F.lit(0.0).alias("log")).unionByName(
        words.select(F.shiftleft("code", 32).alias("key"), "word", F.col("passed").alias("weight"), F.lit(0.0).alias("boost"), "log"))
    place = (F.shiftrightunsigned("key", 32) + F.col("key").bitwiseAND(CLASSES - 1) * SPREAD).bitwiseAND(LOW)
    table = table.withColumn("part", F.shiftright(place, 32 - bits).cast("int"))
    found = sent.groupBy("part").cogroup(table.groupBy("part")).applyInArrow(look_up, f"_row long, doc_id {kind}, {sums}")
    return stored(found.groupBy("_row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in names[3:]]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("logs") + F.col("model")).alias("score")), "text-scores")
