"""Held-out accuracy of the toxicity grades and the language model."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from leavewise.llm import language_model, toxicity
from leavewise.llm.words import WHITE_SPACE, split_words

CLEAN = [f"word{i}" for i in range(200)]
# Made-up marker words that stand for abuse.
ABUSE = ["zorkish", "blenkish", "grumpfish"]


def made_up_posts(n, seed):
    chance = random.Random(seed)
    for i in range(n):
        words = [chance.choice(CLEAN) for _ in range(chance.randrange(5, 80))]
        toxic = i % 4 == 0
        for _ in range(chance.randrange(1, 4) if toxic else 0):
            words.insert(chance.randrange(len(words)), chance.choice(ABUSE).upper() + ",")
        yield i, " ".join(words), int(toxic)


def test_toxicity_on_held_out_posts(spark):
    rows = list(made_up_posts(800, 1))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9001, None), (9002, "")], "doc_id long, text string").withColumn(
        "severity", F.lit("?"))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(3, None), (5000, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.with_severity(docs, toxicity.fit(docs, labels)).collect()}
    assert all(found[i].toxic == bool(y) for i, _, y in rows[400:])
    assert not found[9001].toxic and not found[9002].toxic
    assert all(math.isclose(r.severity, r.toxic_probability + r.severe_probability) for r in found.values())
    several = [found[i].severity for i, t, y in rows[400:] if y and sum(w.upper() in t for w in ABUSE) >= 2]
    single = [found[i].severity for i, t, y in rows[400:] if y and sum(w.upper() in t for w in ABUSE) == 1]
    assert np.mean(several) > np.mean(single)


def test_without_labels_everything_is_clean(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.with_severity(docs, toxicity.fit(docs, known)).first().toxic is False
    assert toxicity.with_severity(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0


def two_languages(n):
    """Made-up texts in two vocabularies, so that a word tells about the next."""
    chance = random.Random(2)
    for i in range(n):
        ending = chance.choice(["um", "ix"])
        yield i, " ".join(f"{chance.choice('bcdfgh')}{chance.choice('aeiou')}lt{ending}" for _ in range(60))


@pytest.mark.parametrize("frequent", [0, 1000])
def test_language_model_scores(spark, frequent):
    rows = [*two_languages(200), (500, None), (501, "unseen Words  only"), (503, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("?"))
    found = language_model.score_texts(docs, F.col("doc_id") % 4 != 0, frequent_words=frequent,
                                       frequent_weights=frequent).collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = Counter(w for i, t in rows if i % 4 for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(rows)
    for r in found:
        tokens = words(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 4 == 0, len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in found if r.held_out and r.doc_id < 500]
    assert len(found) == len(rows) and all(r.score > r.base_score for r in held_out)


def test_order_of_words_of_one_class_counts(spark):
    """Made-up words with one ending, each of which decides the next."""
    chance, size = random.Random(4), 40
    names = [f"{a}{b}xing" for a in "bcdfg" for b in "aeioumnp"]
    texts = []
    for _ in range(300):
        k = chance.randrange(size)
        texts.append([names[(k + 7 * i) % size] for i in range(30)])
    shuffled = [chance.sample(t, len(t)) for t in texts[200:]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + shuffled)], "doc_id long, text string")
    found = {frequent: {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 200, frequent_weights=frequent).collect()}
             for frequent in (0, 1000)}
    assert all(math.isclose(x, found[0][i], rel_tol=1e-5) for i, x in found[1000].items())
    assert all(found[0][200 + i] > found[0][300 + i] + 20 for i in range(100))


def test_words_of_a_class_add_up_to_one_after_any_word(spark):
    chance = random.Random(8)
    names = ["a", "b", "ab", "xing", "ying", "zing", "ring"]
    docs = spark.createDataFrame([(" ".join(chance.choices(names, [9, 5, 3, 8, 2, 1, 1], k=20)),) for _ in range(60)], "text string")
    words = language_model.corpus_counts(docs, "text").where("word IS NOT NULL")
    held = {r.code: r.n for r in words.collect()}
    sizes = np.zeros((language_model.CLASSES, 2))
    for code, n in held.items():
        sizes[code % language_model.CLASSES] += n, 1
    found = {r.key: r.weight for r in language_model.word_weights(language_model.pair_counts(docs, "text"), words, sizes).collect()}
    classes = [(key >> 32, key % (1 << 32)) for key in found if 0 < key % (1 << 32) < language_model.CLASSES]
    assert len(classes) > 10
    for last, kind in classes:
        own = [(code, n) for code, n in held.items() if code % language_model.CLASSES == kind]
        unseen = 1 / (sizes[kind].sum() + 1)  # what is set aside for words never seen
        weight = lambda code: 10 ** (found[last << 32 | kind] + found.get(last << 32 | code, 0))
        total = sum((n + 1) / (sizes[kind].sum() + 1) * weight(code) for code, n in own) + unseen * 10 ** found[last << 32 | kind]
        assert math.isclose(total, 1, rel_tol=1e-6)


def test_every_last_word_tells_the_next_class(spark):
    """30,000 made-up words of one class and of equal frequency; each is always followed by "aum" or always by "bix"."""
    def text(i, swap):
        return " ".join(f"w{k}xing {'aum' if (k + swap) % 2 else 'bix'}" for k in range(30 * i, 30 * i + 30))
    rows = [(i + 1000 * copy, text(i, 0)) for copy in range(6) for i in range(1000)]
    rows += [(10_000 + i, text(i % 20, i // 20)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {frequent: {r.doc_id: r.score for r in language_model.score_texts(
        docs, F.col("doc_id") < 10_000, frequent_words=frequent, frequent_weights=frequent).where("held_out").collect()} for frequent in (0, 1000)}
    assert all(math.isclose(x, found[0][i], rel_tol=1e-5) for i, x in found[1000].items())
    assert all(found[0][10_000 + i] > found[0][10_020 + i] + 10 for i in range(20))


def test_classes_add_up_to_one_after_any_word(spark):
    chance = random.Random(9)
    docs = spark.createDataFrame([(" ".join(chance.choices(["a", "b", "ab", "xing", "zum"], [9, 5, 3, 8, 1], k=20)),) for _ in range(60)], "text string")
    words = language_model.corpus_counts(docs, "text").where("word IS NOT NULL")
    sizes = np.zeros((language_model.CLASSES, 2))
    sizes[language_model.END] = 60, 1
    for r in words.collect():
        sizes[r.code % language_model.CLASSES] += r.n, 1
    pairs = language_model.pair_counts(docs, "text")
    lasts = language_model.last_words(pairs, words, 60)
    weights = language_model.word_weights(pairs, words, sizes, lasts).collect()
    passed = {r["last"]: r.passed for r in lasts.collect()}
    assert len(passed) == 6
    for last, share in passed.items():
        assert math.isclose(10 ** share * (1 + sum(r.boost for r in weights if (r.key >> 32) % (1 << 32) == last)), 1)


def test_pairs_are_counted_in_full(spark):
    """Made-up words, some of 16 bytes and more or of several scripts."""
    chance = random.Random(3)
    names = ["a", "the", "wörter", "漢字", "a-word-of-16-byte", "x" * 70, "abcdefgh"]
    texts = [" ".join(chance.choices(names, [9, 9, 3, 2, 2, 1, 1], k=chance.randrange(12))) for _ in range(80)] + [None]
    code = lambda w: max(xxhash.xxh32_intdigest(w) >> 6, 1) << 6 | kinds[w]
    split = split_words(pa.array([" ".join(names)]), WHITE_SPACE)
    kinds = dict(zip(names, language_model.word_classes(split).tolist()))
    expected = Counter()
    for text in texts:
        last = language_model.END
        for this in [code(w) for w in (text or "").split()] + [language_model.END]:
            expected.update({last << 32 | this, last << 32 | this % language_model.CLASSES})
            last = this
    signed = lambda key: key - (1 << 64) if key >> 63 else key
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert {r.key: r.n for r in language_model.pair_counts(docs, "text").collect()} == {
        signed(k): n for k, n in expected.items() if n >= language_model.LEAST_PAIRS}


def test_packed_pairs_take_little_room():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 1 << 20)
    numbers = np.sort(language_model.spread(keys))
    assert np.array_equal(np.sort(language_model.gathered(numbers)), np.sort(keys))
    steps = np.diff(numbers, prepend=np.uint64(0))
    data = language_model.packed(steps)
    assert len(data) < 6.5 * len(keys) and np.array_equal(language_model.unpacked(data, len(keys), np.uint64), steps)


def test_class_probabilities_add_up_to_one():
    weights = np.random.default_rng(0).normal(size=(1 + 2 * language_model.CLASSES + language_model.HASHED_PAIRS, language_model.CLASSES))
    p = np.exp(language_model.log_probabilities(weights, np.arange(50)))
    assert np.allclose(p.sum(axis=1), 1)


def test_language_model_on_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
