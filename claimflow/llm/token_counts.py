"""Document lengths of flat token files that have no index.

Such a file is nothing but ids of fixed width, with an end-of-document id after each document.
Blocks of it are searched for that id on their own; a prefix scan over the blocks' counts and
last hits then gives documents that cross blocks their start and number. ``file_token_counts``
lets each task read its own blocks, so a file may have any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import saved

BLOCK_IDS = 1 << 20
# Blocks that one task reads, where there are enough for all cores.
TASK_BLOCKS = 16
HITS = pa.schema([("path", pa.string()), ("block", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()), ("hits", pa.list_(pa.int64()))])
HITS_DDL = "path string, block long, first long, n_ids long, hits array<long>"


def _block_hits(path: str, block: int, first: int, ids: np.ndarray, end_id: int) -> pa.RecordBatch:
    hits = np.flatnonzero(ids == end_id) + first
    return pa.RecordBatch.from_pylist([{"path": path, "block": block, "first": first, "n_ids": len(ids), "hits": hits}], HITS)


def separator_hits(files: DataFrame, end_id: int, dtype: str = "<u4", block_ids: int = BLOCK_IDS) -> DataFrame:
    """``path``, ``block``, ``first`` (its first id's place in the file), ``n_ids`` and ``hits``,
    the places in the file at which ``end_id`` stands, for each block of each file."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(content.as_buffer(), dtype) if content.is_valid else np.empty(0, dtype)
                for block, first in enumerate(range(0, len(ids), block_ids)):
                    yield _block_hits(path.as_py(), block, first, ids[first : first + block_ids], end_id)

    return files.select("path", "content").mapInArrow(scan, HITS_DDL)


def _opened(path: str) -> pa.NativeFile:
    """The file at ``path``, as Spark names it, for reading at any place."""
    local = re.sub("^file:(//)?", "", path)
    files, name = FileSystem.from_uri(local if local.startswith("/") else quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
    return files.open_input_file(name)


def range_hits(files: DataFrame, end_id: int, dtype: str = "<u4", block_ids: int = BLOCK_IDS) -> DataFrame:
    """``separator_hits`` of files given by ``path`` and ``length`` in bytes. The blocks are dealt
    out to tasks, each of which reads only its own."""
    width = np.dtype(dtype).itemsize
    size = block_ids * width

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _opened(row["path"]) as file:
                    content = file.read_at(min(size, row["length"] - row["block"] * size), row["block"] * size)
                if len(content) < min(size, row["length"] - row["block"] * size):
                    raise EOFError(f"{row['path']} is shorter than when it was listed")
                yield _block_hits(row["path"], row["block"], row["block"] * block_ids, np.frombuffer(content, dtype), end_id)

    blocks = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("block"))
    n = blocks.count()
    tasks = max(1, min(n, max(files.sparkSession.sparkContext.defaultParallelism, n // TASK_BLOCKS)))
    return blocks.repartition(tasks).mapInArrow(scan, HITS_DDL)


def token_counts(files: DataFrame, end_id: int, dtype: str = "<u4", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Every document of flat token files: ``path``, ``document`` (its number in the file, from
    0), ``start`` and ``n_tokens``, the end id included.

    ``files`` is what Spark's ``binaryFile`` reader returns, so a file may have up to 2 GB; this
    is for stores that only Spark can read, others are for ``file_token_counts``. Ids after the
    last end id are a document of their own that has ``ended`` false; an empty file has no
    documents.
    """
    return _documents(separator_hits(files, end_id, dtype, block_ids))


def file_token_counts(spark: SparkSession, path: str, end_id: int, dtype: str = "<u4", block_ids: int = BLOCK_IDS) -> DataFrame:
    """``token_counts`` of the files at ``path``, of any size, in a file system that all executors
    reach: a shared folder, HDFS or an object store that Arrow knows."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return _documents(range_hits(files, end_id, dtype, block_ids))


def _documents(blocks: DataFrame) -> DataFrame:
    """Documents from the end ids of all blocks. The prefix scan over a file's blocks carries their
    counts and last hits only."""
    blocks = saved(blocks, "end_ids")
    in_order = Window.partitionBy("path").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select("path", "block", F.size("hits").alias("n"), F.array_max("hits").alias("final"))
    scan = sums.select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("final").over(earlier), F.lit(-1)).alias("previous"), F.lead("block").over(in_order).isNull().alias("last"),
    )
    blocks = blocks.join(scan, ["path", "block"])
    stop = F.col("first") + F.col("n_ids") - 1
    open_end = F.col("last") & (F.coalesce(F.array_max("hits"), F.lit(-1)) < stop)
    ends = F.when(open_end, F.concat("hits", F.array(stop))).otherwise(F.col("hits"))
    spans = F.arrays_zip(F.concat(F.array("previous"), "hits").alias("after"), ends.alias("end"))
    found = blocks.select("path", "before", F.size("hits").alias("n_hits"), F.posexplode(spans).alias("k", "span")).where("span.end IS NOT NULL")
    return found.select(
        "path", (F.col("before") + F.col("k")).alias("document"), (F.col("span.after") + 1).alias("start"),
        (F.col("span.end") - F.col("span.after")).alias("n_tokens"), (F.col("k") < F.col("n_hits")).alias("ended"),
    )
