"""Tokenised documents in a compressed binary format.

The ids of all documents form one stream in ascending order of ``doc_id``. A row of the
``segments`` table holds a run of documents: their ids and lengths, the packed blocks of their
stream, and the byte at which each block starts. A block is patched frame-of-reference coded:
the smallest id is subtracted, the rest is packed at the width that holds most of them, and the
few that need more bits follow in an exception list. The ``starts`` table says where in the
stream each part file begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.text import byte_runs
from claimflow.llm.tokenizing import default_tokenizer, text_encoder
from claimflow.session import work_path
from claimflow.sources.tables import read_table

BLOCK = 1024
HEADER = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("ids", "<u2")])
EXCEPTION = np.dtype([("at", "<u2"), ("value", "<u4")])
SEGMENTS = "part int, part_start long, doc_ids array<long>, lengths array<long>, block_starts array<int>, blocks binary"


def pack(ids: np.ndarray, percentile: float = 95) -> tuple[bytes, list[int]]:
    """Code unsigned 32-bit ``ids`` in blocks; return the bytes and where each block starts."""
    size = -len(ids) % BLOCK
    rows = np.concatenate([ids, np.repeat(ids[-1:], size)]).reshape(-1, BLOCK)
    least = rows.min(axis=1, initial=2**32 - 1)
    rows = rows - least[:, None]
    common = np.partition(rows, int(percentile / 100 * (BLOCK - 1)), axis=1)[:, int(percentile / 100 * (BLOCK - 1))]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(int)
    packed = np.empty(len(rows), object)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        whole = np.uint16 if width <= 16 else np.uint32
        bits = np.unpackbits(rows[chosen].astype(whole).view(np.uint8), bitorder="little").reshape(len(chosen), BLOCK, -1)[:, :, :width]
        packed[chosen] = [x.tobytes() for x in np.packbits(bits.reshape(len(chosen), -1), axis=1, bitorder="little")]
    out, starts, at = [], [], 0
    for k, (row, width) in enumerate(zip(rows, widths)):
        large = np.flatnonzero(row >> np.uint32(width)) if width < 32 else []
        patches = np.empty(len(large), EXCEPTION)
        patches["at"], patches["value"] = large, row[large] if len(large) else 0
        count = BLOCK - size if k == len(rows) - 1 else BLOCK
        block = np.array((least[k], width, len(large), count), HEADER).tobytes() + packed[k] + patches.tobytes()
        out.append(block)
        starts.append(at)
        at += len(block)
    return b"".join(out), starts


def unpack(blocks: bytes, starts: list[int]) -> np.ndarray:
    """The ids that ``pack`` coded, or those of the blocks at ``starts`` only."""
    heads = np.array([np.frombuffer(blocks, HEADER, 1, at)[0] for at in starts], HEADER)
    rows = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads["width"]):
        chosen = np.flatnonzero(heads["width"] == width)
        sizes = BLOCK * int(width) // 8
        packed = np.stack([np.frombuffer(blocks, np.uint8, sizes, starts[k] + HEADER.itemsize) for k in chosen])
        whole = np.dtype(np.uint16 if width <= 16 else np.uint32)
        bits = np.zeros((len(chosen), BLOCK, 8 * whole.itemsize), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(chosen), BLOCK, width)
        rows[chosen] = np.packbits(bits.reshape(len(chosen), -1), axis=1, bitorder="little").view(whole)
    for k, head in enumerate(heads):
        patches = np.frombuffer(blocks, EXCEPTION, head["exceptions"], starts[k] + HEADER.itemsize + BLOCK * int(head["width"]) // 8)
        rows[k, patches["at"]] = patches["value"]
    rows += heads["least"][:, None]
    return rows[np.arange(BLOCK) < heads["ids"][:, None]]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the ids below ``path``.

    ``end_id`` follows each document. Null texts are empty; repeated ids and null ids (first in
    order) are documents like others. Other columns are ignored.
    """
    encode = text_encoder(docs.sparkSession, tokenizer)
    end = int(end_id).to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, stop, _, _ in byte_runs(batch.column(1)):
                coded = [ids + end for ids in encode(batch.column(1).slice(first, stop - first))]
                lengths = [len(ids) // 4 for ids in coded]
                blocks, starts = pack(np.frombuffer(b"".join(coded), "<u4"))
                row = {"part": part, "part_start": start, "doc_ids": batch.column(0).slice(first, stop - first).to_pylist(), "lengths": lengths, "block_starts": starts, "blocks": blocks}
                yield pa.RecordBatch.from_pylist([row], schema)
                start += sum(lengths)

    schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int32())), ("blocks", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(f"{path}/segments")
    sizes = docs.sparkSession.read.schema(SEGMENTS).parquet(f"{path}/segments").select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda x, y: x + y).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts.write.parquet(f"{path}/starts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document written below ``path``: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["blocks"], row["block_starts"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    # One row for each part file.
    starts = F.broadcast(spark.read.schema("part int, start long").parquet(f"{path}/starts"))
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments").join(starts, "part")
    placed = segments.select((F.col("start") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "block_starts", "blocks")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the tokens of all ``documents``, read the files back and sum up each document."""
    return written_tokens(read_table(spark, base, "documents"))


def written_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of ``docs`` to the shared folder; place, length and checksum of each
    document as read back."""
    path = work_path(docs.sparkSession, "llm/token_files")
    write_tokens(docs, path, tokenizer or default_tokenizer())
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
