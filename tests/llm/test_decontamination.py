"""Benchmark passages against a search word by word."""

import re

import pytest

from leavewise.llm.decontamination import mark_contamination, remove_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = " ".join(f"word{i}" for i in range(20))
# Made-up benchmark items and texts around them.
ITEMS = [(1, LONG), (2, "Short, item!"), (10, LONG), (3, None), (4, "..."), (5, "aa aa aa aa aa aa aa aa aa aa aa aa aa aa")]
TEXTS = ["nothing here", None, "", "...", LONG.upper(), f"before {LONG} after", "so SHORT-item it is, short item", "short other item",
         " ".join(f"word{i}" for i in range(12)), " ".join(f"word{i}" for i in range(3, 16)), "aa " * 30, "x " * 300 + "short item",
         "x " * 38 + "short item", f"é{LONG}", f"é {LONG} short. Item"]


def lower(text):
    return (text or "").encode().lower().decode()


def brute_force(text, size=13):
    words, hit, items = WORD.findall(lower(text)), set(), set()
    for item, content in ITEMS:
        own = WORD.findall(lower(content))
        for k in range(max(1, len(own) - size + 1)) if own else ():
            window = own[k:k + size]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add(str(item))
    return len(words), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("slice_bytes", [16 << 20, 60])
def test_marks_match_brute_force(spark, slice_bytes):
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string")
    found = mark_contamination(docs, benchmark, max_slice_bytes=slice_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == {
        i: brute_force(t) for i, t in enumerate(TEXTS)}


def test_items_without_an_id_are_hit_but_not_named(spark):
    docs = spark.createDataFrame([(1, f"before {LONG}"), (2, "short item")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, LONG), (None, "short item"), (2, "short item")], "item_id long, text string")
    found = mark_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"], r.contaminated) for r in found] == [(20, [], True), (2, ["2"], True)]


def test_spans_are_cut_out_of_the_text(spark):
    docs = spark.createDataFrame([(1, f"é, {LONG}! Ende"), (2, "clean"), (3, None)], "doc_id long, text string")
    marked = mark_contamination(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert [r.text for r in remove_spans(marked).orderBy("doc_id").collect()] == ["é, ! Ende", "clean", None]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "short item")], "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert mark_contamination(docs.limit(0), benchmark).count() == 0
    assert mark_contamination(docs, benchmark.limit(0)).first().contaminated is False
