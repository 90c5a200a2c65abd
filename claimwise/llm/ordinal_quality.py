"""A quality classifier for graded ratings: ordinal regression with cumulative links.

One set of weights over hashed text features places a text on a line; ordered
thresholds cut the line into grades. That gives the chance of every grade, hence
an expected grade and the chance of reaching a wanted one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.arrays import text_chunks, prefix_hashes, span_hashes, word_spans
from claimwise.llm.features import SIZE, Rows, distinct_features, hashed, minimise
from claimwise.llm.tables import documents
from claimwise.llm.toxicity import sparse_rows, training_sample

MAX_TRAINING_DOCUMENTS = 8_000
MIN_CHANCE = 0.5
RIDGE = 1e-5
ENDING = 3
#: The feature of a word that repeats the one before it.
REPEATED = 0

#: Letters by case, digits as one, all of UTF-8's longer characters as one.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[65:91], SHAPE[97:123], SHAPE[48:58], SHAPE[128:] = ord("A"), ord("a"), ord("0"), ord("x")


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features per text, features, values): words, the shapes of their endings and
    words said twice running, as shares of the text, so that its length does not matter."""
    starts, ends, words = word_spans(data, offsets)
    text = np.repeat(np.arange(len(words)), words)
    whole = hashed(span_hashes(prefix_hashes(data), starts, ends))
    shape = hashed(span_hashes(prefix_hashes(SHAPE[data]), np.maximum(starts, ends - ENDING), ends) + np.uint64(1))
    again = np.flatnonzero((whole[1:] == whole[:-1]) & (text[1:] == text[:-1]))
    counts, index, times = distinct_features(np.concatenate((text, text, text[again])),
                                             np.concatenate((whole, shape, np.full(len(again), REPEATED))), len(words))
    return counts, index, times / np.repeat(np.maximum(words, 1), counts)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch["text"]):
            counts, index, value = text_features(data, offsets)
            cuts = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
            yield pa.record_batch([batch["label"].slice(lo, hi - lo), pa.ListArray.from_arrays(cuts, pa.array(index)),
                                   pa.ListArray.from_arrays(cuts, pa.array(value))], ["label", "index", "value"])


class OrdinalModel:
    """Weights shared by all grades and the rising thresholds between the grades."""

    def __init__(self, parameters: np.ndarray):
        self.weights = parameters[:SIZE]
        first, gaps = parameters[SIZE:SIZE + 1], np.exp(parameters[SIZE + 1:])
        self.thresholds = np.cumsum(np.concatenate((first, gaps)))

    def at_most(self, rows: Rows) -> np.ndarray:
        """For each text, the chance of grade k or less in column k; 1 in the last."""
        place = rows.dot(self.weights)
        below = 1 / (1 + np.exp(np.clip(place[:, None] - self.thresholds, -30, 30)))
        return np.concatenate((below, np.ones((rows.n, 1))), axis=1)


def train(rows: Rows, grades: np.ndarray, levels: int) -> OrdinalModel:
    def gradient(at: np.ndarray) -> np.ndarray:
        model = OrdinalModel(at)
        chances = np.concatenate((np.zeros((rows.n, 1)), model.at_most(rows)), axis=1)
        each = np.arange(rows.n)
        low, high = chances[each, grades], chances[each, grades + 1]
        own = np.maximum(high - low, 1e-9) * rows.n
        weights = rows.sum_by_feature((1 - low - high) / rows.n) + RIDGE * model.weights
        cut = (np.bincount(grades, low * 0 - high * (1 - high) / own, levels)[:-1]
               + np.bincount(grades, low * (1 - low) / own, levels)[1:])
        # A threshold moves with the first one and with every gap before it.
        moved = np.cumsum(cut[::-1])[::-1]
        return np.concatenate((weights, moved[:1], moved[1:] * np.exp(at[SIZE + 1:])))

    return OrdinalModel(minimise(gradient, np.zeros(SIZE + levels - 1), steps=150, rate=0.3))


def _graded(shared, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch["text"]):
                chances = model.at_most(Rows(*text_features(data, offsets)))
                expected = (1 - chances[:, :-1]).sum(axis=1)
                yield pa.record_batch([batch["doc_id"].slice(lo, hi - lo), pa.array(expected),
                                       pa.array(1 - chances[:, wanted - 1])], ["doc_id", "expected_grade", "good_chance"])
    return run


def graded_documents(docs: DataFrame, ratings: DataFrame, levels: int, wanted: int = 1, min_chance: float = MIN_CHANCE,
                     max_documents: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, expected_grade, good_chance, kept) of every document.

    ``ratings`` (doc_id, grade from 0 to levels - 1) are what may be learnt from, at
    most ``max_documents`` of them. ``good_chance`` is the chance of grade ``wanted``
    or more; documents with at least ``min_chance`` of it are kept. Null and empty
    texts are graded as texts without words. Repeated rows and null ids stay; an
    empty table gives no rows; other columns are ignored.
    """
    sample = training_sample(ratings, docs, "grade", max_documents)
    examples = sample.mapInArrow(_examples, "label int, index array<long>, value array<double>").toArrow()
    model = train(sparse_rows(examples), examples["label"].to_numpy().astype(np.int64), levels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select("doc_id", "text").mapInArrow(_graded(shared, wanted), "doc_id long, expected_grade double, good_chance double")
            .withColumn("kept", F.col("good_chance") >= min_chance))


def document_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Grades of the ``documents`` table: 0 for poor texts, 1 for good ones that are
    toxic, 2 for good ones. A fifth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").where(~held_out)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    ratings = labels.where("quality is not null").select("doc_id", grade.alias("grade"))
    return (graded_documents(documents(spark, input_dir), ratings, levels=3)
            .select("doc_id", held_out.alias("held_out"), "expected_grade", "good_chance", "kept"))
