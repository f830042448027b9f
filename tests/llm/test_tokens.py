"""Token ids, record files and packing against the tokenizers library itself."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leavewise.llm import packing, token_records
from leavewise.llm.tokens import Encoder, vocabulary

# Made-up texts around white space, case, accents and special tokens.
TEXTS = ["Plain words here, again words.", None, "", "  ", " a", "a   b \n\n  c  \n", "don't 'S x   y", "É ́x ΑΣ", "a\x1c b",
         "<|endoftext|> no", "x <|endoftext|> y, z", "a  <|EndOfText|>b c", "long " * 3000, "a\tb\r\nc", "　 wide   x"]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def reference_ids(name, text):
    tokenizer = Tokenizer.from_str(vocabulary(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder = Encoder(vocabulary(name))
    for texts in (TEXTS, TEXTS[::-1], [None], []):
        ids, at = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [reference_ids(name, t) for t in texts]


def test_records_round_trip_in_order(spark):
    docs = spark.createDataFrame([(i * 5 % 13, t, "?") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string")
    index = token_records.with_starts(token_records.write_records(docs, vocabulary(FILES[0])))
    found = token_records.read_records(index).orderBy("doc_id").collect()
    start = 0
    for r, (_, text) in zip(found, sorted((i * 5 % 13, t or "") for i, t in enumerate(TEXTS)), strict=True):
        ids = reference_ids(FILES[0], text) + [0]
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens, r.start) == (ids, len(ids), start)
        start += len(ids)
    assert token_records.write_records(docs.limit(0), vocabulary(FILES[0])).count() == 0


def test_damage_is_found():
    record = bytearray(token_records.frame(np.arange(9), 2))
    assert token_records.unframe(memoryview(bytes(record))).tolist() == list(range(9))
    for at in (0, 9, 14, len(record) - 1):
        damaged = record.copy()
        damaged[at] ^= 1
        with pytest.raises((ValueError, struct.error)):
            token_records.unframe(memoryview(bytes(damaged)))


def test_packed_sequences_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, offset string")
    pieces = packing.token_pieces(docs, vocabulary(FILES[1]), capacity=64)
    rows = packing.pack(pieces, capacity=64).collect()
    ids, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length and r.start == 64 * r.piece == len(ids.get(r.doc_id, []))
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: reference_ids(FILES[1], t) + [0] for i, t in enumerate(TEXTS * 3)}
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0] + [p[1] for p in places[:-1]]).tolist() and sum(places[-1]) <= 64
    assert packing.pack(pieces.limit(0), capacity=64).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_tightly(seed):
    chance = np.random.default_rng(seed)
    lengths = np.minimum(chance.lognormal(4 + seed / 2, 1.2, 5000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    patterns = packing.plan(counts)
    placed = np.zeros(2049, int)
    for pattern, times in patterns:
        assert sum(pattern) <= 2048 and times > 0
        np.add.at(placed, list(pattern), times)
    assert (placed == counts).all()
    least = max(-(-lengths.sum() // 2048), (lengths > 1024).sum())
    assert sum(times for _, times in patterns) <= least * 1.02 + 1


def test_checksum_of_ids_is_the_usual_crc32():
    assert token_records.masked(b"123456789") == (((0xCBF43926 >> 15) | (0xCBF43926 << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    assert zlib.crc32(b"123456789") == 0xCBF43926
