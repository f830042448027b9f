"""Toxicity grades by cumulative-link ordinal regression.

One weighted sum of word features is compared with an increasing threshold for
each grade: P(grade > k) = sigmoid(w . x - t_k). The thresholds share the
weights. Features are all words and word beginnings whose presence differs
between labelled toxic and clean texts by more than chance; the expected severity is the sum of those probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leavewise.llm.tables import stored, text_slices, with_arrow_columns
from leavewise.llm.words import PUNCTUATION, split_words

#: Labelled texts used for fitting, about as many; a hash of their id decides.
SAMPLE_TEXTS = 20_000
#: Letters in the word beginnings that serve as features.
BEGINNINGS = (5, 7)
#: Least G statistic of a feature (chance alone exceeds it about once in 10^7 words).
MIN_ASSOCIATION = 28.0
GRADES = 3


class OrdinalModel(NamedTuple):
    words: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, sums: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold."""
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -50, 50)))


def _forms(words: pa.Array) -> Iterator[pa.Array]:
    """The words themselves, then the beginnings of longer ones, marked by a
    star, which stand for all their endings."""
    yield words
    for letters in BEGINNINGS:
        longer = pc.greater(pc.utf8_length(words), letters)
        star, nothing = (pa.scalar(x, words.type) for x in ("*", ""))
        begin = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, letters), star, nothing)
        yield pc.if_else(longer, begin, pa.scalar(None, begin.type))


def _present(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each feature of the vocabulary that a text has, once."""
    split = split_words(texts, PUNCTUATION)
    coded, owners, size = split.words.dictionary_encode(), split.owners, max(1, len(vocabulary))
    which, pairs = coded.indices.to_numpy(zero_copy_only=False), []
    for form in _forms(coded.dictionary):
        found = pc.fill_null(pc.index_in(form, vocabulary, skip_nulls=True), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        found = found[which] if len(found) else found
        pairs.append((owners * size + found)[found >= 0])
    return np.divmod(np.unique(np.concatenate(pairs)), size)


def _associated_words(sample: DataFrame, text: str) -> list[tuple[str, bool]]:
    """All words with an association beyond chance, and whether it is with toxic
    texts. The sample's size bounds how many there can be."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text):
                split, toxic = split_words(rows.column(text), PUNCTUATION), rows.column("toxic").to_numpy(zero_copy_only=False)
                coded, owners = split.words.dictionary_encode(), split.owners
                for form in _forms(coded.dictionary):
                    names = form.dictionary_encode()
                    code = pc.fill_null(names.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)
                    code, size = code[coded.indices.to_numpy(zero_copy_only=False)], max(1, len(names.dictionary))
                    text_at, name = np.divmod(np.unique((owners * size + code)[code >= 0]), size)
                    by_kind = [np.bincount(name[toxic[text_at] == kind], minlength=len(names.dictionary)) for kind in (True, False)]
                    yield pa.RecordBatch.from_arrays([names.dictionary.cast(pa.string()), *map(pa.array, by_kind)], ["word", "a", "b"])

    totals = sample.groupBy("toxic").count().collect()
    n = {bool(r[0]): r[1] for r in totals}
    a, b, all_a, all_b = F.col("a"), F.col("b"), float(n.get(True, 0)), float(n.get(False, 0))
    if not all_a or not all_b:
        return []
    part = lambda seen, rows, of: F.when(seen > 0, seen * F.log(seen / (rows * of / (all_a + all_b)))).otherwise(0.0)
    has, lacks = a + b, all_a + all_b - a - b
    g = 2 * (part(a, has, all_a) + part(b, has, all_b) + part(all_a - a, lacks, all_a) + part(all_b - b, lacks, all_b))
    counts = sample.mapInArrow(count, "word string, a long, b long").groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    best = counts.withColumn("g", g).where(F.col("g") >= MIN_ASSOCIATION).orderBy(F.desc("g"), "word")
    return [(r.word, r.a / all_a > r.b / all_b) for r in best.collect()]


def _fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, steps: int = 1500,
         penalty: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by full-batch gradient steps with adapted rates."""
    n, cuts = len(grades), GRADES - 1
    over = grades[:, None] > np.arange(cuts)
    rate = np.clip(over.mean(axis=0), 1e-3, 1 - 1e-3)
    start = np.log((1 - rate) / rate)
    # First threshold, then the logarithms of the steps between thresholds, so that they stay in order.
    values = np.concatenate([np.zeros(features), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[features + 1:])
        thresholds = values[features] + np.concatenate(([0.0], np.cumsum(gaps)))
        sums = np.bincount(rows, values[columns], n)
        p = 1 / (1 + np.exp(-np.clip(sums[:, None] - thresholds, -50, 50)))
        # P(grade = k) = p[k-1] - p[k]; its logarithm's slope in each p, times p's own slope.
        edges = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], axis=1)
        share = np.maximum(edges[np.arange(n), grades] - edges[np.arange(n), grades + 1], 1e-9)
        slopes = np.zeros((n, cuts + 2))
        slopes[np.arange(n), grades] += 1 / share
        slopes[np.arange(n), grades + 1] -= 1 / share
        each = slopes[:, 1:-1] * p * (1 - p)
        cut = -each.sum(axis=0)
        gradient = np.concatenate([np.bincount(columns, each.sum(axis=1)[rows], features) - penalty * values[:features],
                                   [cut.sum()], cut[::-1].cumsum()[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values = values + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:features], values[features] + np.concatenate(([0.0], np.cumsum(np.exp(values[features + 1:]))))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id",
        sample_texts: int = SAMPLE_TEXTS) -> OrdinalModel:
    """Fit on about ``sample_texts`` labelled texts, or all if fewer. Labels say whether a text
    is toxic (``toxic`` 0 or 1; null is no label); a toxic text that holds more
    different marker words than the median toxic text has grade 2, others 1.
    Without labels of both kinds the model calls every text clean."""
    known = labels.where("toxic IS NOT NULL").groupBy(id_column).agg((F.max("toxic") > 0).alias("toxic"))
    parts = 1 << 20
    taken = int(parts * min(1.0, sample_texts / max(1, known.count())))
    known = known.where(F.pmod(F.xxhash64(id_column), F.lit(parts)) < taken)
    sample = stored(docs.select(id_column, text).join(known, id_column), "labelled-texts")
    found = _associated_words(sample.select("toxic", text), text)
    words = pa.array([w for w, _ in found], pa.large_string())
    if not found:
        return OrdinalModel(words, np.zeros(0), np.array([50.0] * (GRADES - 1)))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text):
                at, word = _present(rows.column(text), words)
                limits = np.searchsorted(at, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.ListArray.from_arrays(
                    pa.array(limits), pa.array(word.astype(np.int32)))], ["toxic", "words"])

    held = sample.select("toxic", text).mapInArrow(present, "toxic boolean, words array<int>").toPandas()
    rows = np.repeat(np.arange(len(held)), held["words"].map(len))
    columns = np.concatenate([np.zeros(0, np.int64), *held["words"]]).astype(np.int64)
    toxic = held["toxic"].to_numpy(bool)
    markers = np.bincount(rows, np.array([m for _, m in found])[columns], len(held))
    grades = np.where(toxic, 1 + (markers > np.median(markers[toxic])), 0)
    return OrdinalModel(words, *_fit(rows, columns, grades, len(found)))


def with_severity(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Append ``toxic_probability``, ``severe_probability``, ``severity`` (the
    expected grade, 0 to 2) and ``toxic`` (more likely than not). Null and
    empty texts have no features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: pa.RecordBatch) -> list:
        at, word = _present(rows.column(text), shared.value.words)
        p = shared.value.above(np.bincount(at, shared.value.weights[word], rows.num_rows))
        return [p[:, 0], p[:, -1], p.sum(axis=1), p[:, 0] > 0.5]

    names = ["toxic_probability", "severe_probability", "severity"]
    return with_arrow_columns(docs, text, [*[T.StructField(n, T.DoubleType()) for n in names],
                                           T.StructField("toxic", T.BooleanType())], score)
