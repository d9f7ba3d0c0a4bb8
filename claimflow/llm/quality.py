"""Select documents by a learned grade.

Ratings on an ordered scale train one cumulative-link model: a document's score is the sum of
shared weights of its hashed text features, and ordered thresholds cut the scores into grades.
So the model gives the expected grade and the probability of at least a given grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text import affix_hashes, byte_runs, mix, word_hashes
from claimflow.sources.tables import read_table

FEATURES = 1 << 18
# Rated documents that the fit uses at most; they and their features fit in the driver.
FIT_DOCUMENTS = 20_000
# Features of fewer of them get no weight.
LEAST_DOCUMENTS = 5
# Documents whose features the fit widens to 64 bits at a time.
FIT_BLOCK = 1024


class Model(NamedTuple):
    """``weights`` of the features, and the rising ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probabilities of grade 1 or more, 2 or more, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct features of whole texts by runs of rows: first row, end row, row of each feature
    in the run, features. They are a text's words, how these begin and end, and how much it
    repeats: the share of distinct words and of words that follow themselves, in tenths."""
    for first, end, data, offsets in byte_runs(column):
        words, bounds = word_hashes(data, offsets)
        rows = np.repeat(np.arange(end - first), np.diff(bounds))
        heads, tails = affix_hashes(data, offsets, first=5, last=3)
        found = np.unique(np.concatenate([rows * FEATURES + (x % np.uint64(FEATURES)).astype(np.int64) for x in (words, heads, tails)]))
        counts = np.maximum(np.bincount(rows, minlength=end - first), 1)
        distinct = np.bincount(np.unique(rows * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64)) // FEATURES, minlength=end - first)
        again = np.bincount(rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])], minlength=end - first)
        shares = np.stack([10 * distinct // counts, 20 + 10 * again // counts], axis=1).astype(np.uint64)
        marks = np.arange(end - first)[:, None] * FEATURES + (mix(shares) % np.uint64(FEATURES)).astype(np.int64)
        found = np.unique(np.concatenate([found, marks.ravel()]))
        yield first, end, found // FEATURES, found % FEATURES


def fit(rated: DataFrame, grades: int, steps: int = 150, ridge: float = 1e-4) -> Model:
    """Learn from ``rated``: ``doc_id``, ``text`` and ``grade`` from 0 to ``grades`` - 1.

    Uses all rows, so pass at most ``FIT_DOCUMENTS``. Rows without a grade don't count.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, found in text_features(batch.column(0)):
                lists = np.split(found.astype("<i4"), np.searchsorted(rows, np.arange(1, end - first)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, end - first), pa.array([x.tobytes() for x in lists], pa.binary())], ["grade", "features"])

    rows = rated.where("grade IS NOT NULL").select("text", F.col("grade").cast("int")).mapInArrow(features, "grade int, features binary").toArrow()
    grade = rows["grade"].to_numpy()
    if not len(grade):
        return Model(np.zeros(FEATURES, np.float32), np.zeros(grades - 1))
    lists = [np.frombuffer(x.as_buffer(), "<i4") for chunk in rows["features"].chunks for x in chunk]
    blocks = []
    for first in range(0, len(grade), FIT_BLOCK):
        part = lists[first : first + FIT_BLOCK]
        blocks.append((slice(first, first + len(part)), np.repeat(np.arange(len(part), dtype=np.int32), [len(x) for x in part]), np.concatenate(part)))
    del rows, lists
    common = sum(np.bincount(feature, minlength=FEATURES) for _, _, feature in blocks) >= LEAST_DOCUMENTS
    for i, (at, row, feature) in enumerate(blocks):
        blocks[i] = at, row[common[feature]], feature[common[feature]]

    above = grade[:, None] > np.arange(grades - 1)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    values = np.concatenate([np.zeros(FEATURES), np.log(1 / share - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    # Both cumulative probabilities around a grade, 1 below the lowest and 0 above the highest.
    for step in range(1, steps + 1):
        weights, thresholds = values[:FEATURES], np.maximum.accumulate(values[FEATURES:])
        scores = np.concatenate([np.bincount(row, weights[feature], minlength=len(grade[at])) for at, row, feature in blocks])
        tails = Model(weights, thresholds).tails(scores)
        padded = np.pad(tails, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        at = np.arange(len(grade))
        likely = np.maximum(padded[at, grade] - padded[at, grade + 1], 1e-9)
        slope = padded * (1 - padded)
        by_score = -(slope[at, grade] - slope[at, grade + 1]) / likely
        by_threshold = np.zeros_like(padded)
        by_threshold[at, grade] = slope[at, grade] / likely
        by_threshold[at, grade + 1] -= slope[at, grade + 1] / likely
        by_weight = sum(np.bincount(feature, by_score[at][row], minlength=FEATURES) for at, row, feature in blocks)
        gradient = np.concatenate([by_weight / len(grade) + ridge * weights, by_threshold[:, 1:-1].mean(axis=0)])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return Model(values[:FEATURES].astype(np.float32), np.maximum.accumulate(values[FEATURES:]))


def graded(docs: DataFrame, model: Model, least_grade: int, least_probability: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` (of ``least_grade`` or more) and
    ``selected`` (that is at least ``least_probability``) for every row of ``docs``.

    Whole texts count; null is an empty text. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, found in text_features(batch.column(1)):
                tails = shared.value.tails(np.bincount(rows, shared.value.weights[found], minlength=end - first))
                tail = tails[:, least_grade - 1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(tails.sum(axis=1)), pa.array(tail), pa.array(tail >= least_probability)], ["doc_id", "expected_grade", "tail_probability", "selected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, expected_grade double, tail_probability double, selected boolean")


def label_model(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of three grades from ``labels``: 0 toxic, 1 of low quality, 2 neither.

    Where more than ``FIT_DOCUMENTS`` are labelled, a seeded sample of that size is used.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    sample = labels.select("doc_id", grade.alias("grade")).where("grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    return fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), grades=3)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Grades of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, base, "documents")
    return graded(docs, label_model(docs, read_table(spark, base, "labels")), least_grade=2)
