"""Group the spellings of a word: find all words one letter apart, and the common form of each.

The vocabulary is counted over all texts. Words that agree in all letters outside a window are one
group; a window halves while its group is large, so no group outgrows one task. Inside a group a
bit-sliced index holds, for every position and letter, the set of words with that letter there. A
word runs along its letters and updates, for all words of the group at once, the sets of those that
agree so far with no error and with one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import saved

LEAST_LENGTH = 7
# Groups of more words are split while their window has several letters.
GROUP = 1024
# Small groups share a bucket of about so many words, and an index.
BUCKET = 1024
COUNTED_WORDS = 500_000


def vocabulary(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 2) -> DataFrame:
    """``word``, ``n``: runs of Latin letters in all texts of ``docs`` (``text``), with A-Z lower-cased.

    Words of fewer letters than ``least_length`` or found less than ``least_count`` times are left out.
    Null texts have no words.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def flush(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).fill_null(b""):
                total.update(runs.findall(text.as_py().lower().decode()))
                if len(total) >= COUNTED_WORDS:
                    yield flush(total)
                    total.clear()
        yield flush(total)

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _windows(words: DataFrame) -> DataFrame:
    """Groups in which every pair of words one letter apart meets: ``key``, ``last`` (the window ends
    where the words do), ``extra`` (the word has a letter more than the group's size), ``middle`` (the
    letters inside the window), ``word`` and ``n``.

    A group of size L holds words of L and of L + 1 letters.
    """
    size = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")
    open_rows = words.select("word", "n", size).select("*", F.lit(0).alias("low"), F.col("size").alias("high"))
    outside = F.xxhash64("size", "low", "high", F.expr("left(word, low)"), F.expr("right(word, size - high)"))
    done = None
    while True:
        keyed = saved(open_rows.withColumn("key", outside), "word_windows")
        sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
        met = keyed.join(sizes, "key")
        large = (F.col("members") > GROUP) & (F.col("high") - F.col("low") > 1)
        small = met.where(~large).select("key", (F.col("high") == F.col("size")).alias("last"), (F.length("word") > F.col("size")).alias("extra"), F.expr("substr(word, low + 1, length(word) - size + high - low)").alias("middle"), "word", "n")
        done = small if done is None else done.union(small)
        open_rows = met.where(large)
        if open_rows.isEmpty():
            return done
        half = F.expr("(low + high) div 2").cast("int")
        halves = F.explode(F.array(F.struct("low", half.alias("high")), F.struct(half.alias("low"), "high"))).alias("half")
        open_rows = open_rows.select("word", "n", "size", halves).select("word", "n", "size", "half.low", "half.high")


def near_sets(middles: list[str], groups: np.ndarray, last: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """For each word, the bit set of the words of its group that differ by exactly one letter.

    ``groups`` numbers the groups in rising order. So that each pair counts once: unless ``last`` is
    set, a letter added behind all others belongs to the next window; two words that have an
    ``extra`` letter meet in groups of their own size.
    """
    count, width = len(middles), -(-len(middles) // 64)
    lengths = np.array([len(m) for m in middles])
    longest = int(lengths.max(initial=0))
    letters = np.zeros((count, longest + 2), np.uint32)
    inside = np.arange(longest + 2) < lengths[:, None]
    letters[inside] = np.frombuffer("".join(middles).encode("utf-32-le"), np.uint32)
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)

    def bits(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), width * 64), bool)
        padded[:, :count] = rows
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def index(position: int) -> np.ndarray:
        """The words with each letter at ``position``; those that end before it are in no set."""
        return bits((codes[:, position] == np.arange(len(alphabet))[:, None]) & inside[:, position])

    starts = np.searchsorted(groups, np.arange(groups[-1] + 2))
    place = np.arange(count)
    exact = bits((place >= starts[:-1, None]) & (place < starts[1:, None]))[groups]
    replaced, inserted, deleted = (np.zeros_like(exact) for _ in range(3))
    ended = bits(lengths == np.arange(longest + 2)[:, None])
    before, here, after = index(0), index(0), index(1)
    result = np.zeros_like(exact)
    for k in range(longest + 1):
        stop = np.flatnonzero(lengths == k)
        if len(stop):
            # What agrees in all letters and has one more adds it at the end.
            added = inserted[stop] | np.where(last[stop, None], exact[stop], np.uint64(0))
            even = np.where(extra[stop, None], np.uint64(0), replaced[stop] & ended[k])
            result[stop] = even | (added & ended[k + 1]) | (deleted[stop] & ended[k - 1])
        if k == longest:
            break
        code = codes[:, k]
        same, ahead = here[code], after[code]
        # An error lies at the first letter that differs, so a pair has one place only.
        wrong = exact & ~same
        inserted = (inserted | wrong) & ahead
        deleted = (deleted & before[code]) | np.where(last[:, None], wrong, wrong & ~ended[k])
        replaced = (replaced & same) | wrong
        exact = exact & same
        before, here, after = here, after, index(k + 2)
    return result


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``words`` (``word``, ``n``) with others one letter apart: ``word``, ``n_near``
    (how many) and ``best``, the one of greatest ``n``, the smallest of several."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("n", "descending"), ("word", "ascending")])
        _, groups = np.unique(table["key"].to_numpy(), return_inverse=True)
        near = near_sets(table["middle"].to_pylist(), groups, table["last"].to_numpy(), table["extra"].to_numpy())
        found = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        rows = np.flatnonzero(found)
        # Words stand in order of preference, so the lowest bit is the best.
        block = np.argmax(near[rows] != 0, axis=1)
        bits = near[rows, block]
        best = 64 * block + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
        return pa.table({"word": table["word"].take(rows), "n_near": found[rows], "form": table["word"].take(best), "form_n": table["n"].take(best)})

    grouped = saved(_windows(words), "word_groups")
    buckets = grouped.count() // BUCKET + 1
    compared = grouped.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket")).applyInArrow(compare, "word string, n_near long, form string, form_n long")
    # The smallest form of the greatest n.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.struct("best.form", (-F.col("best.less")).alias("n")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the ``form`` of each word leads in the end. Forms never form a ring;
    each turn doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word of ``words`` (``word``, ``n``, each word once) with its common spelling.

    A word's ``form`` is the most frequent word that differs by one inserted, deleted or replaced
    letter, the first in code-point order among equals, if it is at least ``ratio`` times as
    frequent, else null; ``form_n`` is its count. ``root`` follows forms to the last. ``n_near``
    counts all words one letter apart.
    """
    words = saved(words, "vocabulary")
    near = saved(near_words(words), "near_words")
    fits = F.col("best.n") >= ratio * F.col("n")
    found = saved(words.join(near, "word", "left").select("word", F.when(fits, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.n")).alias("form_n")), "forms")
    ends = roots(found.where("form IS NOT NULL"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
