"""SimHash groups against fingerprints and links made one by one."""

import random

import pytest
import xxhash

from leavewise.llm import simhash
from leavewise.llm.components import connected

SCHEMA = "doc_id long, text string, fingerprint string"


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, limit=3):
    """Smallest id reachable from each document."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= limit and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def made_up_texts():
    chance = random.Random(3)
    words = [f"w{i}É" for i in range(300)]
    texts = [None, "", "  ", "One", "one", "two words", "TWO\twords", "a a a a a a"]
    for _ in range(12):
        base = [chance.choice(words) for _ in range(400)]
        for _ in range(4):
            copy = list(base)
            copy[chance.randrange(400)] = chance.choice(words)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("tile", [4, 1024])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    texts = made_up_texts()
    found = simhash.near_duplicate_groups(spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], SCHEMA)).collect()
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    labels = components(prints)
    assert {r.doc_id: r.component_id for r in found} == labels
    assert 12 <= len(set(labels.values())) < len(texts)
    assert sorted(r.doc_id for r in found if r.kept) == sorted(set(labels.values()))


def test_every_close_pair_shares_a_block(spark):
    chance = random.Random(5)
    values = []
    for _ in range(60):
        value = chance.getrandbits(64)
        values += [value, value ^ sum(1 << b for b in chance.sample(range(64), 3))]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.close_links(spark.createDataFrame(signed, "fingerprint long"), 3).distinct().count()
    assert links == 60


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(-40, 60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected(chain).collect()}
    assert roots == {**{i: -40 for i in range(-39, 61)}, 101: 100}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d", "x"), (3, "a b c d", "x"), (None, "a b c d", "y"), (5, "q r s t", "z")], SCHEMA)
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(3, "a b c d", "x"), (5, "q r s t", "z")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
