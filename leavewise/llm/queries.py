"""The text jobs as queries over a folder of input tables: (session, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm import (alignment, collocations, decontamination, exact_dedup, html_extraction, language_model, licenses,
                           packing, simhash, token_records, toxicity, web_archives)
from leavewise.llm.tables import read_documents
from leavewise.llm.tokens import model_bytes, vocabulary
from leavewise.sources.storage import new_work_dir


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, learnt from the labelled ones."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.with_severity(docs, model).drop("text")


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records in order of their ids, and read them back."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    index = token_records.write_records(docs, vocabulary("byte_bpe_50k.json"))
    records = token_records.read_records(token_records.with_starts(index))
    return records.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    groups = simhash.near_duplicate_groups(read_documents(spark, tables_dir, "doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, word window by word window."""
    marked = decontamination.mark_contamination(
        read_documents(spark, tables_dir, "doc_id", "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_documents(spark, tables_dir, "doc_id", "text"), vocabulary("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = html_extraction.with_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one that stays."""
    return exact_dedup.duplicate_groups(read_documents(spark, tables_dir, "doc_id", "text")).drop("_row")


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a language model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(read_documents(spark, tables_dir, "doc_id", "text"), ~held_out)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document. The score is the largest
    part of a notice that stands together, 1 for a whole phrase, 0 for nothing."""
    found = licenses.find_licenses(read_documents(spark, tables_dir, "doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts, phrases, notices = F.col("places.start"), F.col("places.label"), F.col("matches.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(phrases).alias("base_labels"), joined(F.concat(phrases, notices)).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    found = collocations.best_phrases(read_documents(spark, tables_dir, "text", "lang"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return alignment.align_tokenizers(read_documents(spark, tables_dir, "doc_id", "text"), vocabulary("byte_bpe_50k.json"),
                                      model_bytes("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all web pages into archives, and list the records read back from them."""
    packages = web_archives.write_packages(spark.read.parquet(f"{tables_dir}/pages.parquet"), new_work_dir(spark, "page-archives"))
    records = web_archives.read_records(web_archives.record_locations(packages))
    return records.select(web_archives.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          web_archives.page_number("refers_to").alias("refers_to"))
