"""Phrase counts and scores against plain counting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leavewise.llm import collocations
from leavewise.llm.licenses import LOWER, UPPER

A_TO_Z = str.maketrans(UPPER, LOWER)


def expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    frequent = [(key, a) for key, a in counts.items() if a >= least and len(key[1]) > 1]
    longest = Counter()
    for (lang, p), a in frequent:
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longest[lang, p[i:i + k]] = max(longest[lang, p[i:i + k]], a)
    for (lang, p), a in frequent:
        cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        if 100 * longest[lang, p] < 80 * a:
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
            for lang, held in sorted(found.items()) for i, (score, a, p, l, r) in enumerate(sorted(held)[:most])]


def made_up_rows():
    chance = random.Random(5)
    common, rare = ["a", "b", "C", "dé", "\x85", "ﬀ", "the"], [f"r{i}" for i in range(400)]
    for _ in range(300):
        words = chance.choices(common, k=chance.randrange(40)) + chance.choices(rare, k=9)
        chance.shuffle(words)
        yield chance.choice(["x", "y", None]), "".join(w + chance.choice([" ", "  ", "\t", " ", ". ", "\n"]) for w in words)
    yield from [("x", None), (None, ""), ("y", " .,"), ("z", "one two"), ("x", "k l m n " * 3000)]


@pytest.mark.parametrize("group_places", [50, 250_000])
def test_phrases_match_plain_counting(spark, group_places):
    rows = list(made_up_rows())
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("?")).withColumn("words", F.lit(0))
    found = collocations.best_phrases(docs, least=6, most=60, group_places=group_places).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == expected(rows, 6, 60)
    assert len({r.lang for r in found}) == 3
    assert collocations.best_phrases(docs.limit(0)).count() == 0


def test_phrases_of_frequent_words_come_from_one_group(spark):
    """Made-up texts of few words, each over a group's budget: no part counts are handed over."""
    chance = random.Random(6)
    rows = [("x", " ".join(chance.choices("abcdef", k=50))) for _ in range(100)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    words = collocations.word_counts(docs, "text", "lang")
    hot, found = list("abcdef"), Counter()
    parts = collocations.suffixes(docs, "text", "lang", collocations.frequent_words(words, 5), hot, 40)
    over = collocations.pa.array(hot, collocations.pa.string())
    for r in parts.groupBy("group").applyInArrow(
            lambda t: collocations._subtree(t, over, 5), "lang string, phrase string, n long").collect():
        assert r.phrase not in found
        found[r.phrase] = r.n
    counts = Counter(t[i:i + 2 * k - 1] for _, t in rows for k in (2, 3, 4) for i in range(0, len(t) - 2 * k + 2, 2))
    assert found == {p: n for p, n in counts.items() if n >= 5}


def test_places_end_before_rare_pairs(spark):
    """Made-up texts of frequent words in random order, so that nearly all pairs are rare."""
    chance = random.Random(7)
    names = [f"w{i}" for i in range(300)]
    rows = [("x", " ".join(chance.choices(names, k=200)) + ". new york city") for _ in range(60)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    frequent = collocations.frequent_words(collocations.word_counts(docs, "text", "lang"), 20)
    parts = collocations.frequent_parts(docs, "text", "lang", frequent, 20, 60 * 203)
    found = collocations.suffixes(docs, "text", "lang", frequent, [], 4, parts).groupBy("words").sum("n").collect()
    assert {r.words: r[1] for r in found} == {"new york city": 60, "york city": 60}
