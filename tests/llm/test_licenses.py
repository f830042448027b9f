"""License scans against a plain comparison of every block with every notice."""

import math
import random
import re

from pyspark.sql import functions as F

from leavewise.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = str.maketrans(licenses.UPPER, licenses.LOWER)


def words_of(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def expected(text):
    words, places, best = words_of(text), [], {}
    for phrase, label in licenses.PHRASES:
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    step = max(len(words_of(t)) for _, t in licenses.NOTICES)
    for at in range(0, max(1, len(words) - step), step):
        block = set(words[at:at + 2 * step])
        for label, notice in licenses.NOTICES:
            whole = set(words_of(notice))
            share = len(whole & block) / len(whole)
            if len(whole & block) >= math.ceil(licenses.CONTAINMENT * len(whole)):
                best[label] = max(best.get(label, (0, 0)), (share, -at))
    return len(words), sorted(places), sorted((label, share, -at) for label, (share, at) in best.items())


def made_up_texts():
    """Texts made up for this test: fillers around whole, wrapped and damaged notices."""
    chance = random.Random(3)
    notices = [t for _, t in licenses.NOTICES] + ["all rights  reserved", "CC-BY", "GENERAL public. license", "cc by cc by"]
    for i in range(150):
        parts = []
        for _ in range(chance.randrange(4)):
            parts += [chance.choice(["the", "of", "license", "Wort", "é", "under"]) for _ in range(chance.randrange(60))]
            notice = chance.choice(notices).split(" ")
            if chance.random() < 0.4:
                notice.pop(chance.randrange(len(notice)))
            parts += notice
        yield i % 140, chance.choice([" ", "\n", ", "]).join(parts)


def test_every_block_and_place_is_found(spark):
    # U+212A is lower-cased to k by Unicode rules, but is no A-Z.
    rows = [*made_up_texts(), (None, None), (900, ""), (901, "., "), (902, "K All Rights Reserved É " + "word " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("labels", F.lit("?")).withColumn("places", F.lit(1))
    found = licenses.find_licenses(docs).collect()
    plain = lambda r: (r.n_words, sorted((p.start, p.label) for p in r.places), [(m.label, m.containment, m.at) for m in r.matches])
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted([(r.doc_id, plain(r)) for r in found], key=key) == sorted([(i, expected(t)) for i, t in rows], key=key)
    assert any(len(r.matches) > 1 for r in found)
    assert licenses.find_licenses(docs.limit(0)).count() == 0
