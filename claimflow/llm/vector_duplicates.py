"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the nearest of the
unit vectors along the axes and their opposites. ``HASHES`` of them make a bucket, and each of
``TABLES`` tables has its own rotations. A vector also probes the buckets that it nearly fell
into. Vectors that meet in a bucket which is the own one of either are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.tables import broadcast_if_small, saved
from claimflow.sources.tables import read_table

TABLES, HASHES, NEAREST = 4, 2, 2
PROBES = NEAREST**HASHES
# Larger buckets are compared in pairs of blocks of this many vectors.
BLOCK = 1000
SHARD_ROWS = 50_000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The unscaled Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x


def probed_buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers by vector, table and probe; the first probe is a vector's own bucket."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (TABLES, HASHES, 3, width))
    out = np.empty((len(vectors), TABLES, PROBES), np.int64)
    for table in range(TABLES):
        nearest = []
        for rounds in signs[table]:
            x = padded
            for sign in rounds:
                x = _hadamard(x * sign)
            axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :NEAREST]
            nearest.append(2 * axes + (np.take_along_axis(x, axes, 1) < 0))
        for probe, choice in enumerate(product(range(NEAREST), repeat=HASHES)):
            code = np.full(len(vectors), table)
            for axes, k in zip(nearest, choice):
                code = code * 2 * width + axes[:, k]
            out[:, table, probe] = code
    return out


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``unit`` (scaled to length 1, as bytes of doubles) and ``key``, equal
    for equal vectors of one label. Both are null for vectors that can't link."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, keys = [], []
            for vector, label in zip(batch.column(1), batch.column(2)):
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid and label.is_valid else np.zeros(0)
                most = np.abs(x).max(initial=0)
                usable = 0 < most < np.inf
                x = x / most if usable else x
                units.append((x / np.linalg.norm(x)).tobytes() if usable else None)
                keys.append(blake2b(vector.values.to_numpy(zero_copy_only=False).tobytes() + str(label).encode(), digest_size=16).digest() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(units, pa.binary()), pa.array(keys, pa.binary())], ["vec_id", "label", "unit", "key"])

    return vectors.mapInArrow(scale, "vec_id long, label long, unit binary, key binary")


def _placed(vectors: DataFrame) -> DataFrame:
    """``vectors`` once for each bucket that they probe, with all their ``buckets`` in order."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for _, same in frame.groupby(frame["unit"].str.len()):
                buckets = probed_buckets(np.frombuffer(b"".join(same["unit"]), np.float64).reshape(len(same), -1)).reshape(len(same), -1)
                yield same.assign(buckets=list(buckets))

    placed = vectors.mapInPandas(place, "vec_id long, label long, unit binary, copies long, buckets array<long>")
    return placed.withColumn("bucket", F.explode("buckets"))


def _compare(threshold: float):
    """Links among the vectors of a shard, a set of whole cells."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell", kind="stable").reset_index(drop=True)
        cell, block, bucket = (rows[c].to_numpy() for c in ("cell", "block", "bucket"))
        within, ids, copies = rows["within"].to_numpy(), rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        buckets = np.stack(rows["buckets"]).reshape(len(rows), TABLES, PROBES)
        sizes = rows["unit"].str.len().to_numpy()
        units = np.zeros((len(rows), sizes.max() // 8))
        for size in np.unique(sizes):
            units[sizes == size, : size // 8] = np.frombuffer(b"".join(rows["unit"][sizes == size]), np.float64).reshape(-1, size // 8)
        links, part = np.zeros(len(rows), np.int64), np.arange(len(rows))
        joined = []
        left = np.arange(len(rows))
        for lag in range(1, len(rows)):
            left = left[left + lag < len(rows)]
            left = left[cell[left] == cell[left + lag]]
            if not len(left):
                break
            a = left[(within[left]) | (block[left] != block[left + lag])]
            a = a[(sizes[a] == sizes[a + lag]) & (bucket[a] == bucket[a + lag])]
            a = a[np.einsum("ij,ij->i", units[a], units[a + lag]) >= threshold]
            if not len(a):
                continue
            b = a + lag
            # A pair counts in the first bucket in which it is compared.
            own_a, own_b = buckets[a, :, 0], buckets[b, :, 0]
            none = np.iinfo(np.int64).max
            met = np.minimum(np.where((own_a[:, :, None] == buckets[b]).any(axis=2), own_a, none), np.where((own_b[:, :, None] == buckets[a]).any(axis=2), own_b, none))
            first = met[np.arange(len(a)), (met < none).argmax(axis=1)] == bucket[a]
            a, b = a[first], b[first]
            links += np.bincount(a, copies[b], len(rows)).astype(np.int64) + np.bincount(b, copies[a], len(rows)).astype(np.int64)
            joined.append((a, b))
        if joined:
            a, b = (np.concatenate(x) for x in zip(*joined))
            while (part[a] != part[b]).any():
                low = np.minimum(part[a], part[b])
                np.minimum.at(part, a, low)
                np.minimum.at(part, b, low)
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found], "linked": ids[part[found]]})

    return compare


def vector_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns for
    each row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable, itself included) and ``kept`` (it is that one). A vector that is null, zero
    or has null or non-finite components links with nothing, nor does one without a label.

    Equal vectors count as one with a number of copies. Large buckets are compared block against
    block in different tasks, and only sums and spanning links leave a task.
    """
    units = saved(_unit_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))), "unit_vectors")
    classes = saved(units.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("unit").alias("unit"), F.count("*").alias("copies")), "distinct_vectors")
    placed = saved(_placed(classes.select("vec_id", "label", "unit", "copies")), "buckets")
    crowds = placed.groupBy("label", "bucket").agg(F.count("*").alias("n")).where("n > 1").select("label", "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    shared = placed.join(broadcast_if_small(crowds), ["label", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    cells = shared.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.xxhash64("label", "bucket", F.least("block", "other"), F.greatest("block", "other"))
    shards = max(1, placed.count() // SHARD_ROWS)
    cells = cells.select("vec_id", "copies", "unit", "buckets", "bucket", "block", cell.alias("cell"), (F.col("block") == F.col("other")).alias("within"))
    found = saved(cells.groupBy(F.pmod("cell", F.lit(shards)).alias("shard")).applyInPandas(_compare(threshold), "vec_id long, links long, linked long"), "vector_links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return units.select("vec_id", "key").join(classes, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return vector_duplicates(read_table(spark, base, "embeddings"))
