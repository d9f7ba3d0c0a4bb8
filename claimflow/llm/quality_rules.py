"""Quality rules: plain counts of a text's faults, and how much it resembles trusted texts.

Two multinomials over hashed words and word pairs, one of the trusted documents and one of the
whole corpus, give every word a log-likelihood ratio. A document's score is the sum over its text
for each word it has, and a fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text import byte_runs, mix, word_hashes
from claimflow.sources.tables import read_table

# Words have this many counters, and so have word pairs.
BUCKETS = 1 << 20
# The trusted multinomial is learned from at most so many documents.
TRUSTED_DOCUMENTS = 50_000
# Standard errors by which a log ratio of words, or of word pairs, has to differ from 0 to count:
# copies of a document repeat its pairs more often than chance would.
ERRORS = (1.5, 3.0)
THRESHOLD = -0.01
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed words and word pairs of whole texts by runs of rows: first row, end row, row of each
    in the run, counter of each."""
    for first, end, data, offsets in byte_runs(column):
        words, bounds = word_hashes(data, offsets)
        rows = np.repeat(np.arange(end - first), np.diff(bounds))
        paired = np.flatnonzero(rows[1:] == rows[:-1])
        pairs = mix(words[paired] * np.uint64(0x9E3779B97F4A7C15) + words[paired + 1])
        found = np.concatenate([words % np.uint64(BUCKETS), np.uint64(BUCKETS) + pairs % np.uint64(BUCKETS)])
        yield first, end, np.concatenate([rows, rows[paired]]), found.astype(np.int64)


def learn(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Weights of all counters: the log-likelihood ratio between the trusted documents and all.

    ``trusted`` has one ``doc_id`` for each of at most ``TRUSTED_DOCUMENTS`` rows. Every text of
    ``docs`` (``doc_id``, ``text``) counts as a part of the corpus. A ratio counts as far as its
    counts settle it; without trusted documents all weights are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, good = np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            marked = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, end, rows, found in ngrams(batch.column(0)):
                np.add.at(total, found, 1)
                np.add.at(good, found[marked[first:end][rows]], 1)
        seen = np.flatnonzero(total)
        for part in np.array_split(seen, len(seen) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part]), pa.array(good[part])], ["bucket", "total", "good"])

    flags = F.broadcast(trusted.select(F.col("doc_id").alias("trusted_id")).distinct())
    texts = docs.join(flags, F.col("doc_id") == F.col("trusted_id"), "left").select("text", F.col("trusted_id").isNotNull())
    counts = texts.mapInArrow(count, "bucket long, total long, good long").groupBy("bucket").agg(F.sum("total").alias("total"), F.sum("good").alias("good"))
    # One row for each counter at most.
    counts = counts.select(F.col("bucket").cast("int"), "total", "good").toArrow()
    total, good = np.zeros((2, BUCKETS)), np.zeros((2, BUCKETS))
    total.flat[counts["bucket"].to_numpy()] = counts["total"].to_numpy()
    good.flat[counts["bucket"].to_numpy()] = counts["good"].to_numpy()
    expected = total * good.sum(axis=1, keepdims=True) / np.maximum(total.sum(axis=1, keepdims=True), 1)
    ratio = np.log((good + 0.5) / (expected + 0.5))
    error = np.sqrt(1 / (good + 0.5) + 1 / (expected + 0.5)) * np.array(ERRORS)[:, None]
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - error, 0)).ravel().astype(np.float32)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in runs of ``width`` words that the text holds more than once."""
    if len(words) <= width:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        windows = mix(windows + ids[k : k + len(windows)])
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    steps[starts] += 1
    steps[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The figures named in ``COUNTS`` of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(b"".join(words).decode()), symbols, len(lines) - len(set(lines)), repeated_words(words)


def judged(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (in runs of eight words that
    repeat), ``base_failed`` (under 20 words, or over 30 % of them repeat), ``score`` and ``kept``:
    not failed, and a score of ``threshold`` or more. A null text is empty; an empty text fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            for first, end, rows, found in ngrams(texts):
                counts = np.array([rule_counts(text.as_py()) for text in texts.slice(first, end - first)], np.int64)
                n_words, repeated = counts[:, 0], counts[:, 4]
                score = np.bincount(rows, shared.value[found], minlength=end - first) / np.maximum(n_words, 1)
                failed = (n_words < 20) | (100 * repeated > 30 * n_words)
                columns = [batch.column(0).slice(first, end - first), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    counted = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, f"doc_id long, {counted}, base_failed boolean, score double, kept boolean")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality rules for all ``documents``; those that ``labels`` calls good and not toxic are trusted.

    Where more than ``TRUSTED_DOCUMENTS`` are, a seeded sample of that size is used.
    """
    docs = read_table(spark, base, "documents")
    good = read_table(spark, base, "labels").where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id")
    return judged(docs, learn(docs, good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)))
