"""License notices in text, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words, so that any passage as long as
the longest notice lies whole in one block. A block meets a notice if it holds
at least ``containment`` of the notice's different words. The words are put in
one order, rarest first over all texts. Where enough words are shared, one of
a notice's first few is among a block's first few; blocks and notices meet on
those words only, and pairs go on if the lengths and the positions of the
shared word leave room for enough further ones. The words themselves decide.

Everything runs in Spark's own expressions."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leavewise.llm.tables import stored, with_row_key

#: Phrases that name a license or reserve rights, and their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

#: Notices by which works are usually licensed, and their labels.
NOTICES = [
    ("agpl-3.0", "under the terms of the GNU Affero General Public License, version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc0-1.0", "dedicated to the public domain under CC0 1.0 Universal"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

CONTAINMENT = 0.9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    label: str
    words: list[str]  # different ones
    length: int  # of the notice, in words
    need: int  # different words that a block must share


def word_text(text: Column) -> Column:
    """The text's lower-cased words with one space between them. Words are runs
    of digits, letters and characters beyond ASCII; only A-Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.trim(F.regexp_replace(lowered, SEPARATORS, " "))


def bound(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make`` of a value that is computed once, however often ``make`` uses it."""
    return F.element_at(F.transform(F.array(value), make), 1)


def read_notices(spark: SparkSession, notices: list[tuple[str, str]], containment: float) -> list[Notice]:
    """The notices' words, split like those of the texts. Some notice must have words."""
    rows = spark.range(1).select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("label"), F.lit(text).alias("text")) for name, text in notices])).alias("n"))
    words = F.split(word_text(F.col("n.text")), " ")
    held = rows.select("n.label", F.array_distinct(words).alias("words"), F.size(words).alias("length")).collect()
    return [Notice(r.label, r.words, r.length, math.ceil(containment * len(r.words) - 1e-9)) for r in held if r.words != [""]]


def _words(names: list[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")


def _phrase_places(words: Column, phrase: list[str], label: str) -> Column:
    at = F.filter(F.sequence(F.lit(0).cast("long"), (F.size(words) - len(phrase)).cast("long")),
                  lambda i: F.slice(words, (i + 1).cast("int"), len(phrase)) == _words(phrase))
    return F.transform(at, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))


def _places(words: Column, text: Column, phrases: list[tuple[str, str]]) -> Column:
    """Start and label of every place where a phrase's words stand together."""
    none = F.array().cast("array<struct<start:long,label:string>>")
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.concat(none, *[F.when(F.contains(padded, F.lit(f" {phrase} ")), _phrase_places(words, phrase.split(" "), label)).otherwise(none)
                            for phrase, label in phrases])


def _blocks(words: Column, held: Column, notices: list[Notice]) -> Column:
    """Blocks twice as long as the longest notice, one for each of its lengths:
    the number of the first word, and the different words that some notice has.
    There are none if the whole text has too few words of every notice."""
    step = max(n.length for n in notices)
    last = F.greatest(F.ceil(F.size(words) / step) - 2, F.lit(0)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        (i * step).cast("long").alias("at"), F.array_intersect(F.slice(words, i * step + 1, 2 * step), held).alias("words")))
    enough = [F.size(F.array_intersect(held, _words(n.words))) >= n.need for n in notices]
    return F.when(reduce(Column.__or__, enough), blocks)


def scan_texts(docs: DataFrame, notices: list[Notice], phrases: list[tuple[str, str]], text: str) -> DataFrame:
    """``docs`` without its text, with ``n_words``, ``places``, ``held`` (the
    different words that some notice has) and ``blocks``; stored."""
    vocabulary = _words(sorted({w for n in notices for w in n.words}))
    spaced = docs.withColumn("_text", word_text(F.col(text))).drop(text)
    made = bound(F.split("_text", " "), lambda words: bound(F.array_intersect(words, vocabulary), lambda held: F.struct(
        F.when(F.col("_text") == "", F.lit(0)).otherwise(F.size(words)).cast("long").alias("n_words"),
        _places(words, F.col("_text"), phrases).alias("places"), held.alias("held"), _blocks(words, held, notices).alias("blocks"))))
    return stored(spaced.withColumn("_found", made).select(*docs.drop(text).columns, "_found.*"), "license-blocks")


def matching_blocks(scanned: DataFrame, notices: list[Notice]) -> DataFrame:
    """``_row``, ``at``, ``label`` and ``containment`` of each block and notice
    that share enough words; a pair may come more than once."""
    seen = {r[0]: r[1] for r in scanned.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for n in notices for w in n.words}, key=lambda w: (seen.get(w, 0), w))
    least = min(n.need for n in notices)
    # Intersecting the ordered words with a block's puts those in order.
    blocks = scanned.select("_row", F.explode("blocks").alias("b")).select(
        "_row", "b.at", F.array_intersect(_words(order), F.col("b.words")).alias("words")).withColumn("size", F.size("words"))
    starts = blocks.where(F.col("size") >= least).select(
        "*", F.posexplode(F.slice("words", F.lit(1), F.col("size") - (least - 1))).alias("block_at", "word"))
    rows = []
    for n in notices:
        words = sorted(n.words, key=order.index)
        rows += [F.struct(F.lit(w).alias("word"), F.lit(i).alias("notice_at"), F.lit(n.label).alias("label"),
                          F.lit(n.need).alias("need"), _words(words).alias("notice"))
                 for i, w in enumerate(words[:len(words) - n.need + 1])]
    first = scanned.sparkSession.range(1).select(F.inline(F.array(*rows)))
    room = F.least(F.size("notice") - F.col("notice_at"), F.col("size") - F.col("block_at"))
    met = starts.join(first, "word").where((F.col("size") >= F.col("need")) & (room >= F.col("need")))
    shared = F.size(F.array_intersect("words", "notice"))
    return met.where(shared >= F.col("need")).select("_row", "at", "label", (shared / F.size("notice")).alias("containment"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] = NOTICES,
                  phrases: list[tuple[str, str]] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``, ``places``
    (``start`` and ``label`` of each phrase found; words count from 0),
    ``matches`` (``label``, ``containment`` and first word ``at`` of the best
    block for each notice label that some block meets).

    The two lists are held by the driver and by every task. Null, empty and
    wordless texts have no words and find nothing; repeated rows and ids stay
    apart, and other columns of ``docs`` are not read."""
    spark = docs.sparkSession
    known = read_notices(spark, notices, containment)
    keyed = with_row_key(docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")))
    scanned = scan_texts(keyed, known, phrases, "text")
    none = F.array().cast("array<struct<label:string,containment:double,at:long>>")
    best = matching_blocks(scanned, known).groupBy("_row", "label").agg(
        F.max(F.struct("containment", (-F.col("at")).alias("back"))).alias("best"))
    found = best.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct(
        "label", "best.containment", (-F.col("best.back")).alias("at")))).alias("matches"))
    return scanned.drop("held", "blocks").join(found, "_row", "left").drop("_row").withColumn("matches", F.coalesce("matches", none))
