"""Score texts with a class-based bigram model.

Exchange clustering assigns words to classes: each word in turn moves to the class that makes the
words around it most likely. The model then predicts a word's class from the class before it, and
the word from its class. Frequent words are clustered by themselves, all others by their ending,
which also gives words that training never saw a class. Absolute discounting leaves each class
some probability for such words.

The corpus is tokenised once, into chunks with a dictionary of their own. Counting is then array
work on chunks; only dictionaries and sums of fixed size are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import saved
from claimflow.llm.text import affix_hashes, byte_runs, word_hashes
from claimflow.sources.tables import read_table

CHUNK_TOKENS = 600_000
CLASSES = 48
# Words clustered by themselves, and groups of endings for all others.
FREQUENT, ENDINGS = 4096, 4096
# The most frequent words serve as contexts by themselves, all others as one.
CONTEXTS = 128
END = np.uint64(1)
CHUNKS = "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, tokens binary, words array<long>, endings array<int>, counts array<int>"


def token_chunks(docs: DataFrame) -> DataFrame:
    """Documents by runs of about ``CHUNK_TOKENS`` tokens, ends included.

    ``words`` has the hash of each distinct token, ``tokens`` places in it as packed 32-bit integers,
    ``endings`` the group of each word's ending and ``counts`` its number in training documents.
    """

    def pack(parts: list, chunk: int) -> pa.RecordBatch:
        ids, held, sizes, hashes, tails = (np.concatenate(x) if k else pa.concat_arrays(x) for k, x in enumerate(zip(*parts)))
        words, first, tokens = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(tokens[~np.repeat(held, sizes)], minlength=len(words))
        row = [pa.array([chunk])] + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, pa.array(held), pa.array(sizes.astype(np.int32)))]
        row.append(pa.array([zstandard.compress(tokens.astype("<u4").tobytes(), 1)], pa.binary()))
        row += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (words.view(np.int64), tails[first].astype(np.int32), counts.astype(np.int32))]
        return pa.RecordBatch.from_arrays(row, ["chunk", "doc_ids", "held_out", "sizes", "tokens", "words", "endings", "counts"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, end, data, offsets in byte_runs(batch.column(1)):
                hashes, bounds = word_hashes(data, offsets)
                _, tails = affix_hashes(data, offsets, first=0, last=3)
                held = batch.column(2).slice(first, end - first).to_numpy(zero_copy_only=False).astype(bool)
                parts.append((batch.column(0).slice(first, end - first), held, np.diff(bounds) + 1, np.insert(hashes, bounds[1:], END), np.insert((tails % np.uint64(ENDINGS)).astype(np.int64), bounds[1:], 0)))
                size += len(hashes) + end - first
                if size >= CHUNK_TOKENS:
                    yield pack(parts, chunk)
                    chunk, parts, size = chunk + 1, [], 0
        if parts:
            yield pack(parts, chunk)

    return docs.select("doc_id", "text", "held_out").mapInArrow(chunks, CHUNKS)


def _places(tokens: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(tokens.as_buffer()), "<u4")


class Units(NamedTuple):
    """What is clustered: the hashes of frequent words, ascending, and their unit numbers by
    falling frequency; the endings of other words follow."""

    words: np.ndarray
    numbers: np.ndarray

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return FREQUENT + endings
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.numbers[at], FREQUENT + endings)


def _summed(chunks: DataFrame, cells: Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]], units: Units, size: int) -> np.ndarray:
    """How often each of ``size`` cells is met in all chunks. ``cells`` gets the unit of each
    training token and of the token before it; a document's first token follows an end."""
    end = int(units.of(np.array([END]).view(np.int64), np.array([0]))[0])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for k in range(len(batch)):
                held, sizes, tokens, words, endings = (batch.column(c)[k] for c in range(5))
                own = units.of(words.values.to_numpy(), endings.values.to_numpy())[_places(tokens)]
                own = own[~np.repeat(held.values.to_numpy(zero_copy_only=False), sizes.values.to_numpy())]
                for met in cells(own, np.concatenate([[end], own[:-1]])[: len(own)]):
                    counts += np.bincount(met, minlength=size)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["cell", "n"])

    # Spark adds up the cells, so a task has one Python process and no sums of other tasks.
    found = chunks.select("held_out", "sizes", "tokens", "words", "endings").mapInArrow(total, "cell long, n long")
    sums = found.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts


def exchange(counts: np.ndarray, classes: int) -> np.ndarray:
    """Cluster units by ``counts``, a row for each unit and a column for each context.

    Starts with the units dealt out by frequency. Each unit in turn leaves its class for the one
    with which the likelihood of all contexts given the classes is highest, until none gains by it.
    """
    gain = lambda x: x * np.log(np.maximum(x, 1))
    place = np.empty(len(counts), np.int64)
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    place[order] = np.arange(len(counts)) % classes
    sums = np.zeros((classes, counts.shape[1]))
    np.add.at(sums, place, counts)
    sizes = sums.sum(axis=1)
    moved = True
    while moved:
        moved = False
        for unit in order:
            used = np.flatnonzero(counts[unit])
            own, size = counts[unit, used], counts[unit].sum()
            if not size:
                continue
            old = place[unit]
            sums[old, used] -= own
            sizes[old] -= size
            there = sums[:, used]
            likely = (gain(there + own) - gain(there)).sum(axis=1) - gain(sizes + size) + gain(sizes)
            best = int(np.argmax(likely))
            # Rounding must not send a unit to and fro.
            if likely[best] - likely[old] <= 1e-9 * abs(likely[old]):
                best = old
            sums[best, used] += own
            sizes[best] += size
            place[unit] = best
            moved |= best != old
    return place


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts under a class bigram model of the training texts.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from all rows that are
    not held out. Other columns are ignored. A text's tokens are its words (A-Z count as a-z) and
    one end; a null text has the end only. Returns for each row ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (of a unigram
    model with one added to each count), ``score`` and ``perplexity``.
    """
    chunks = saved(token_chunks(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))), "token_chunks")
    entries = chunks.select(F.explode(F.arrays_zip("words", "endings", "counts")).alias("entry")).select("entry.*").where("counts > 0")
    vocabulary = saved(entries.groupBy(F.col("words").alias("word")).agg(F.min("endings").alias("ending"), F.sum("counts").alias("n")), "vocabulary")
    n_all, n_words, once, twice = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    hashes = np.array([row["word"] for row in frequent], np.int64)
    units = Units(np.sort(hashes), np.argsort(hashes))

    width = 2 * CONTEXTS

    def contexts(own: np.ndarray, before: np.ndarray) -> Iterator[np.ndarray]:
        yield own * width + np.minimum(before, CONTEXTS - 1)
        yield before * width + CONTEXTS + np.minimum(own, CONTEXTS - 1)

    seen = _summed(chunks, contexts, units, (FREQUENT + ENDINGS) * width).reshape(-1, width)
    classes = exchange(seen, CLASSES)
    pairs = _summed(chunks, lambda own, before: iter([classes[before] * CLASSES + classes[own]]), units, CLASSES**2).reshape(CLASSES, CLASSES)

    # Distinct words of each class: those of each ending, but frequent words by themselves.
    distinct = np.zeros(FREQUENT + ENDINGS)
    for ending, count in vocabulary.groupBy("ending").count().collect():
        distinct[FREQUENT + ending] = count
    distinct[: len(frequent)] = 1
    np.subtract.at(distinct, [FREQUENT + row["ending"] for row in frequent], 1)
    # Above 0 and below 1 also where no word, or every word, occurs once.
    discount = (once + 1) / (once + 2 * twice + 2)
    totals = pairs.sum(axis=0)
    unseen = np.log10(np.where(totals > 0, np.maximum(discount * np.bincount(classes, distinct, CLASSES), discount) / np.maximum(totals, 1), 1))
    moves = np.log10((pairs + 1) / (pairs.sum(axis=1, keepdims=True) + CLASSES))
    sizes = np.log10(np.maximum(totals, 1))
    end = int(units.of(np.array([END]).view(np.int64), np.array([0]))[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids, held, lengths, tokens, words, endings, found, n = (batch.column(c)[k] for c in range(8))
                known = np.zeros(len(words), np.int64)
                if found.is_valid:
                    known[found.values.to_numpy()] = n.values.to_numpy()
                place = _places(tokens)
                own = classes[units.of(words.values.to_numpy(), endings.values.to_numpy())]
                emitted = np.where(known > 0, np.log10(np.maximum(known - discount, 1e-9)) - sizes[own], unseen[own])
                base = np.log10((known + 1) / (n_all + n_words + 1))
                path = own[place]
                steps = moves[np.concatenate([[classes[end]], path[:-1]]), path] + emitted[place]
                lengths = lengths.values.to_numpy().astype(np.int64)
                starts = np.cumsum(lengths) - lengths
                total = np.add.reduceat(steps, starts)
                columns = [ids.values, held.values, pa.array(lengths), pa.array(np.add.reduceat((known > 0)[place].astype(np.int64), starts)), pa.array(np.full(len(lengths), n_all)), pa.array(np.add.reduceat(base[place], starts)), pa.array(total), pa.array(10 ** (-total / lengths))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    places = chunks.select("chunk", F.posexplode("words").alias("place", "word"))
    known = places.join(vocabulary.select("word", "n"), "word").groupBy("chunk").agg(F.collect_list("place").alias("found"), F.collect_list("n").alias("n"))
    ready = chunks.join(known, "chunk", "left").select("doc_ids", "held_out", "sizes", "tokens", "words", "endings", "found", "n")
    return ready.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all ``documents``, a seventh of them held out by a checksum of the id."""
    docs = read_table(spark, base, "documents")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2))
