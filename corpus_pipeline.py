"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; its result is
stored and read back as the next stage's documents, so a failed run never
repeats an earlier stage's work within one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leavewise.llm import decontamination, exact_dedup, packing, simhash, toxicity
from leavewise.llm.tables import stored
from leavewise.llm.tokens import vocabulary


def judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """Rows of ``docs`` for which the column ``verdict`` that ``judge`` appends is
    false. Columns other than id and text are renamed meanwhile, so that none clashes."""
    apart = [c if c in ("doc_id", "text") else f"_column{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*apart)).where(f"NOT {verdict}").select(*apart).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged(docs, lambda rows: toxicity.with_severity(rows, model), "toxic")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of close fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a substantial share of benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return judged(docs, lambda rows: decontamination.mark_contamination(rows, benchmark), "contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (two bytes each) of all documents with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), width=2))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
