"""Aligned tokenizers against whole texts encoded by both libraries."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leavewise.llm import alignment
from leavewise.llm.tokens import byte_level_tokens, model_bytes, piece_tokens, vocabulary

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts around spaces, marks, other scripts and strings of special tokens.
TEXTS = ["Plain words here, again words.", None, "", " ", "  a  b   ", "don't 'S x\ny \n\n z\t\tq", "日本語 テスト、です。 x", "a▁b c",
         "<|endoftext|> </s> <0x41>", "naïve café  — ok", "x" * 3000 + " y", "\x00\x01 é́", "　 wide　 x", " " * 4000, "long words " * 900,
         "日本" * 2000, "same same", "same same"]


def whole_groups(text):
    first = Tokenizer.from_str(vocabulary(FILES[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=model_bytes(FILES[1]))
    sides = []
    for ids, tokens in ((first.encode(" " + text, add_special_tokens=False).ids, byte_level_tokens(vocabulary(FILES[0]))),
                        (second.encode(text), piece_tokens(model_bytes(FILES[1])))):
        if b"".join(tokens[i] for i in ids) != (" " + text).encode():
            return []
        sides.append((ids, np.cumsum([len(tokens[i]) for i in ids]).tolist()))
    groups, before = [], 0
    for end in sorted(set(sides[0][1]) & set(sides[1][1])):
        groups.append([[i for i, e in zip(*side) if before < e <= end] for side in sides])
        before = end
    return groups


def expected(texts):
    all_groups = [whole_groups(t) if t else [] for t in texts]
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in all_groups]
    documents = Counter(pair for held in links for pair in held)
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(highest.get(a, 0), n)
    for groups, held in zip(all_groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(held.values()),
               sum(k for p, k in held.items() if documents[p] == highest[p[0]]), sum(k * documents[p] for p, k in held.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("range_bytes, frequent", [(1 << 16, 1000), (700, 5), (64, 0)])
def test_alignment_matches_whole_texts(spark, range_bytes, frequent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("part", F.lit("?"))
    read = lambda d: alignment.align_tokenizers(d, vocabulary(FILES[0]), model_bytes(FILES[1]), range_bytes=range_bytes, frequent_pairs=frequent)
    found = read(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(expected(TEXTS))
    assert read(docs.limit(0)).count() == 0


def test_fragments_join_in_any_order():
    pair = alignment.tokenizers(vocabulary(FILES[0]), model_bytes(FILES[1]))
    chance, text = random.Random(1), " unthinkably long-winded wörds, 12345 x"
    size = len(text.encode())
    texts = pa.array([text])
    whole = [x[0].as_py() for x in alignment.fragments(texts, np.array([0]), np.array([size]), pair)[:4]]
    for _ in range(30):
        limits = sorted({0, size, *chance.choices(range(size), k=5)})
        parts = [[x[0].as_py() for x in alignment.fragments(texts, np.array([a]), np.array([b]), pair)[:4]] for a, b in zip(limits, limits[1:])]
        while len(parts) > 1:
            k = chance.randrange(len(parts) - 1)
            parts[k:k + 2] = [[x + y for x, y in zip(parts[k], parts[k + 1])]]
        assert parts == [whole]
