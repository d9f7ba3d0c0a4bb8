"""Remove passages that an earlier document has too.

A passage is found by its windows of ``WINDOW`` bytes, the beginnings of suffixes. Each window
belongs to one anchor inside it, chosen by content alone, so equal windows meet under equal
anchors. First only the anchors' keys are compared; suffixes are indexed around anchors that
occur more than once. The index is a family of sorted suffix arrays: documents come in batches by
rising id, each batch is sorted and scanned against every level of the family, then becomes a
level itself, and levels of like size merge. A task takes one range of anchors at a time and
splits it by anchor into families of bounded size, of which it holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import saved
from claimflow.llm.text import byte_runs, mix
from claimflow.sources.tables import read_table

WINDOW = 50
ANCHOR = 20
# An anchor is chosen among so many places; one window has it at any of them.
PLACES = WINDOW - ANCHOR + 1
CHUNK_BYTES = 1 << 20
# Text that is hashed at once.
PIECE_BYTES = 1 << 16
# Text whose anchors make one range.
RANGE_BYTES = 4 << 20
# Anchors of one family, unless copies of one anchor are more, and of one batch.
FAMILY_ANCHORS = 50_000
BATCH_ANCHORS = 10_000
_BASE = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(3).integers(1, 2**64, 256, np.uint64)


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes along the last axis, built from runs of 1, 2, 4, ..."""
    power, length, out, done = _BYTES[data], 1, None, 0
    places = data.shape[-1] - size + 1
    while True:
        if size & length:
            part = power[..., done : done + places]
            out = part if out is None else out * np.uint64(pow(_BASE, length, 2**64)) + part
            done += length
        if done == size:
            return mix(out)
        power = power[..., :-length] * np.uint64(pow(_BASE, length, 2**64)) + power[..., length:]
        length *= 2


def window_starts(offsets: np.ndarray) -> np.ndarray:
    """Where windows start that lie within one row, for rows that begin at ``offsets``."""
    counts = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    return np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor in order, how many windows in a row it has, and how far into the first of
    them it lies. A window's anchor is its run of ``ANCHOR`` bytes with the least hash. An anchor
    comes twice if its windows start in two pieces of ``PIECE_BYTES``."""
    ends = [(a, min(a + PIECE_BYTES + WINDOW - 1, len(data))) for a in range(0, max(len(data), 1), PIECE_BYTES)]
    spans, backs = zip(*(_piece_anchors(data[a:b], np.clip(offsets, a, b) - a) for a, b in ends))
    return np.concatenate(spans), np.concatenate(backs)


def _piece_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = window_starts(offsets)
    if not len(starts):
        return np.empty(0, np.uint8), np.empty(0, np.uint8)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    ranked = run_hashes(data, ANCHOR)
    ranked = ranked & ~low | np.arange(len(ranked), dtype=np.uint64)
    length = 1
    while 2 * length <= PLACES:
        ranked = np.minimum(ranked[:-length], ranked[length:])
        length *= 2
    least = np.minimum(ranked[starts], ranked[starts + PLACES - length])
    anchors = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return np.diff(np.append(first, len(anchors))).astype(np.uint8), (anchors - starts)[first].astype(np.uint8)


def anchor_keys(runs: np.ndarray) -> np.ndarray:
    """48-bit keys of anchors, given as rows of ``ANCHOR`` bytes. Anchors have the least hashes of
    their windows, so these are mixed once more; else most keys would fall into the first ranges."""
    parts = [mix(run_hashes(runs[a : a + 5000], ANCHOR)[:, 0]) >> np.uint64(16) for a in range(0, len(runs), 5000)]
    return np.concatenate([np.empty(0, np.uint64), *parts])


_pack = lambda array: zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(array).tobytes())
_unpack = lambda data, dtype: np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype)


def _chunks(docs: DataFrame) -> DataFrame:
    """Runs of documents with their text and anchors, compressed."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, data, offsets in byte_runs(batch.column(1), CHUNK_BYTES):
                spans, backs = find_anchors(data, offsets)
                row = {"chunk": chunk, "doc_ids": batch.column(0).slice(first, end - first).to_pylist(), "sizes": np.diff(offsets), "text": _pack(data), "spans": _pack(spans), "backs": _pack(backs)}
                yield pa.RecordBatch.from_pylist([row], schema)
                chunk += 1

    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("text", pa.binary()), ("spans", pa.binary()), ("backs", pa.binary())])
    return docs.mapInArrow(chunks, "chunk long, doc_ids array<long>, sizes array<long>, text binary, spans binary, backs binary")


class Chunk:
    """A row of ``_chunks`` with its anchors: ``place`` of the document, ``first`` window start,
    ``spans``, ``at`` and the ``keys`` of their bytes."""

    def __init__(self, row: dict) -> None:
        self.offsets = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
        self.data = _unpack(row["text"], np.uint8)
        self.spans = _unpack(row["spans"], np.uint8).astype(np.int64)
        windows = np.cumsum(np.maximum(np.diff(self.offsets) - WINDOW + 1, 0))
        number = np.cumsum(self.spans) - self.spans
        self.place = np.searchsorted(windows, number, "right")
        self.first = self.offsets[self.place] + number - np.concatenate([[0], windows])[self.place]
        self.at = self.first + _unpack(row["backs"], np.uint8)
        runs = sliding_window_view(self.data, ANCHOR)[self.at] if len(self.at) else np.empty((0, ANCHOR), np.uint8)
        self.keys = anchor_keys(runs)


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins in ascending ``keys``, end last."""
    return np.searchsorted(keys, (np.arange(ranges + 1) * (2**48 / ranges)).astype(np.uint64))


def _repeated_keys(chunks: DataFrame, ranges: int) -> DataFrame:
    """``chunk`` and ``flags``: for each range, a bit for each distinct key of the chunk, set if
    another chunk has that key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                distinct = np.unique(Chunk(row).keys)
                cuts = _cuts(distinct, ranges)
                narrow = distinct.view(np.uint8).reshape(-1, 8)[:, :6]
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), row["chunk"])), pa.array([narrow[cuts[k] : cuts[k + 1]].tobytes() for k in used], pa.binary())], ["range", "chunk", "keys"])

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.pad(np.frombuffer(x, np.uint8).reshape(-1, 6), ((0, 0), (0, 2))).view(np.uint64)[:, 0] for x in rows["keys"]]
        together = np.sort(np.concatenate(parts))
        again = np.append(np.unique(together[1:][together[1:] == together[:-1]]), np.uint64(2**64 - 1))
        return pd.DataFrame({"chunk": rows["chunk"], "range": rows["range"], "flags": [np.packbits(again[np.searchsorted(again, part)] == part).tobytes() for part in parts]})

    found = chunks.mapInArrow(keys, "range long, chunk long, keys binary").groupBy("range").applyInPandas(repeated, "chunk long, range long, flags binary")
    return found.groupBy("chunk").agg(F.collect_list(F.struct("range", "flags")).alias("flags"))


class SuffixLevels:
    """Sorted arrays of suffix beginnings, each with the least document that has it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index a batch; return for each suffix whether a smaller document has it too."""
        if not len(hashes):
            return np.empty(0, bool)
        order = np.argsort(hashes, kind="stable")
        hashes, docs = hashes[order], docs[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        first = np.flatnonzero(new)
        own, least = hashes[first], np.minimum.reduceat(docs, first)
        earliest = least.copy()
        for level, level_docs in self.levels:
            at = np.minimum(np.searchsorted(level, own), len(level) - 1)
            same = level[at] == own
            earliest[same] = np.minimum(earliest[same], level_docs[at[same]])
        self.levels.append((own, least))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self.levels[-2:] = [self._merged(*self.levels[-2:])]
        repeated = np.empty(len(order), bool)
        repeated[order] = earliest[np.cumsum(new) - 1] < docs
        return repeated

    @staticmethod
    def _merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Both levels as one. Only what ``one`` lacks is inserted, an array at a time, since a task
        holds most of its memory here."""
        (hashes, docs), (more, more_docs) = one, other
        at = np.searchsorted(hashes, more)
        known = hashes[np.minimum(at, len(hashes) - 1)] == more
        docs[at[known]] = np.minimum(docs[at[known]], more_docs[known])
        at, more, more_docs = at[~known], more[~known], more_docs[~known]
        return np.insert(hashes, at, more), np.insert(docs, at, more_docs)


def _scanned(levels: SuffixLevels, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the windows of some anchors to ``levels``: each window's anchor, its number there, and
    whether a smaller document has it too."""
    spans = part["span"].astype(np.int64)
    row = np.repeat(np.arange(len(part)), spans)
    step = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
    hashes = np.concatenate([run_hashes(part["around"][a : a + 1000], WINDOW) for a in range(0, len(part), 1000)])
    return row, step, levels.add(hashes[row, PLACES - 1 - part["back"].astype(np.int64)[row] + step], part["doc"][row])


def _repeated_windows(chunks: DataFrame, ranges: int) -> DataFrame:
    """``chunk`` and ``found``: packed pairs of a window start and 32 bits, one for each window
    from there on that a document with a smaller id has too."""
    entry = np.dtype([("doc", "<i8"), ("first", "<i4"), ("span", "u1"), ("back", "u1"), ("around", "u1", WINDOW + PLACES - 1)])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                distinct, key = np.unique(chunk.keys, return_inverse=True)
                place = chunk.place
                low, high = np.full(len(distinct), len(chunk.offsets)), np.zeros(len(distinct), np.int64)
                np.minimum.at(low, key, place)
                np.maximum.at(high, key, place)
                again, cuts = low < high, _cuts(distinct, ranges)
                for part in row["flags"] or []:
                    a, b = cuts[part["range"]], cuts[part["range"] + 1]
                    again[a:b] |= np.unpackbits(np.frombuffer(part["flags"], np.uint8), count=b - a).astype(bool)
                chosen = np.flatnonzero(again[key])
                chosen = chosen[np.argsort(key[chosen], kind="stable")]
                ids = np.array([np.iinfo(np.int64).max if x is None else x for x in row["doc_ids"]], np.int64)
                entries = np.empty(len(chosen), entry)
                entries["doc"], entries["first"], entries["span"] = ids[place[chosen]], chunk.first[chosen], chunk.spans[chosen]
                entries["back"] = (chunk.at - chunk.first)[chosen]
                padded = np.pad(chunk.data, (PLACES - 1, WINDOW))
                entries["around"] = sliding_window_view(padded, WINDOW + PLACES - 1)[chunk.at[chosen]]
                bounds = np.searchsorted(key[chosen], cuts)
                used = np.flatnonzero(np.diff(bounds))
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), row["chunk"])), pa.array([_pack(entries[bounds[k] : bounds[k + 1]]) for k in used], pa.binary())], ["range", "chunk", "entries"])

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(x, entry) for x in rows["entries"]]
        sizes, entries = [len(x) for x in parts], np.concatenate(parts)
        del parts
        bits = np.zeros(len(entries), np.uint32)
        families = -(-len(entries) // FAMILY_ANCHORS)
        family = anchor_keys(entries["around"][:, PLACES - 1 : PLACES - 1 + ANCHOR]) % np.uint64(families)
        order = np.lexsort([entries["doc"], family])
        for members in np.split(order, np.searchsorted(family[order], np.arange(1, families, dtype=np.uint64))):
            levels = SuffixLevels()
            for k in range(0, len(members), BATCH_ANCHORS):
                batch = members[k : k + BATCH_ANCHORS]
                row, step, found = _scanned(levels, entries[batch])
                np.bitwise_or.at(bits, batch[row[found]], np.uint32(1) << step[found].astype(np.uint32))
        pairs = np.stack([entries["first"].astype(np.uint32), bits], axis=1)
        ends = np.cumsum(sizes)
        parts = [pairs[a:b][bits[a:b] > 0] for a, b in zip(ends - sizes, ends)]
        return pd.DataFrame({"chunk": rows["chunk"], "found": [_pack(x) for x in parts]})

    found = chunks.mapInArrow(suffixes, "range long, chunk long, entries binary").groupBy("range").applyInPandas(scan, "chunk long, found binary")
    return found.groupBy("chunk").agg(F.collect_list("found").alias("found"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the bytes that any ``WINDOW`` bytes in a row cover which also start in a
    document with a smaller ``doc_id``, whether or not that document keeps them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for each row
    ``doc_id``, ``kept`` (UTF-8 bytes; a cut can fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs). A null text is empty; a null id counts as the
    largest; rows of equal id take nothing from each other.
    """
    chunks = saved(_chunks(docs.select(F.col("doc_id").cast("long"), "text")), "text_chunks")
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda x, y: x + y))).first()[0] or 0
    ranges = -(-size // RANGE_BYTES) or 1
    flags = saved(_repeated_keys(chunks, ranges), "repeated_anchors")
    found = saved(_repeated_windows(chunks.join(flags, "chunk", "left"), ranges), "repeated_windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = _unpack(row["text"], np.uint8)
                pairs = np.concatenate([np.empty((0, 2), np.uint32), *(_unpack(x, np.uint32).reshape(-1, 2) for x in row["found"] or [])])
                k, step = np.nonzero(pairs[:, 1:] >> np.arange(PLACES, dtype=np.uint32) & np.uint32(1))
                starts = pairs[k, 0].astype(np.int64) + step
                change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + WINDOW, minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                ends = np.cumsum(row["sizes"], dtype=np.int64)
                begins = ends - row["sizes"]
                rises = gone & ~np.concatenate([[False], gone[:-1]])
                rises[begins[begins < len(data)]] = gone[begins[begins < len(data)]]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[np.append(begins, len(data))]) for x in (gone, rises))
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(kept, pa.binary()), pa.array(ends - begins), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    marked = chunks.join(found, "chunk", "left").select("doc_ids", "sizes", "text", "found")
    return marked.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Repeated passages of all ``documents``, with a digest of what stays."""
    cleaned = without_repeats(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
