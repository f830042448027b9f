"""Exact deduplication against grouping in plain Python."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from leavewise.llm import exact_dedup

# Made-up texts: equal after white space is collapsed, block borders, nulls.
TEXTS = ["a b", "a  b", "a\t\n b", " a b", "a b ", "", None, "   ", " ", "x" * 40, "x" * 41, "x" * 16 + "y" * 16, "y" * 16 + "x" * 16,
         "é" * 20, "é" * 20, " ", "ab" * 50, "ab" * 50, "ab" * 49 + "ac"]
SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return {(i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


@pytest.mark.parametrize("block", [16, 1 << 16])
def test_groups_match_plain_grouping(spark, monkeypatch, block):
    monkeypatch.setattr(exact_dedup.text_identities, "__defaults__", ("doc_id", "text", block))
    rows = [(i * 7 % 19, t) for i, t in enumerate(TEXTS)]
    found = exact_dedup.duplicate_groups(spark.createDataFrame([(*r, "?") for r in rows], SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found) and len(found) == len(rows)


def test_blocks_sharing_a_hash_bucket_get_different_names(spark):
    blocks = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "c")], "bucket long, block string")
    named = exact_dedup._named(blocks, exact_dedup._ranks(blocks))
    assert sorted(map(tuple, named.collect())) == [(1, 0), (1, 0), (1, 1), (2, 0)]


def test_one_row_stays_where_ids_repeat_or_are_null(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (None, "b", "z")], SCHEMA)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select("text", "kept").collect()) == [("a", "x"), ("b", "z")]


def test_empty_table(spark):
    assert exact_dedup.duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_main_path_runs_no_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = exact_dedup.duplicate_groups(docs.select("doc_id", F.col("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
