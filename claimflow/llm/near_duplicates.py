"""Near-duplicate documents: banded MinHash candidates, sifted by odd sketches.

A document is the set of its distinct word shingles. MinHash samples of the set do two jobs:
bands of them bring similar documents together, and an odd sketch, the parity bitmap of all
samples, tells from a population count of two bitmaps' XOR whether a candidate pair can be
similar enough. What remains is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.tables import broadcast_if_small, saved
from claimflow.llm.text import byte_runs, list_column, mix, shingle_hashes
from claimflow.sources.tables import read_table

# 32 bands of 4 samples miss a pair of similarity 0.8 once in 20 million.
BANDS, ROWS = 32, 4
# The sketch takes further samples. Its estimate's standard deviation is 0.014 near 0.8; a pair
# this far under is no link.
SAMPLES, SKETCH_BITS = 1024, 2048
SLACK = 0.065
PAIR_BLOCK = 2000
# Texts with more copies than this are few enough to be broadcast.
COPIES = 1000
_FACTORS = np.random.default_rng(11).integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``shingles``: the sorted distinct shingle hashes of each text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in byte_runs(batch.column(1)):
                values, bounds = shingle_hashes(data, offsets, width)
                rows = [np.unique(values[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
                cuts = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit key of the whole set, odd sketch and band keys of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in byte_runs(batch.column(1)):
                values, bounds = shingle_hashes(data, offsets, width)
                sets = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]
                full = np.flatnonzero(np.diff(bounds))
                keys = [np.array([mix(s).sum(), mix(s * _FACTORS[0]).sum()], np.uint64).tobytes() for s in sets]
                sketch = np.zeros((end - first, SKETCH_BITS // 64), np.int64)
                bands = np.zeros((end - first, BANDS), np.int64)
                if len(full):
                    samples = np.stack([np.minimum.reduceat(values * f, bounds[full]) for f in _FACTORS], axis=1)
                    marked = mix(samples + np.arange(len(_FACTORS), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
                    cells = np.arange(len(full))[:, None] * SKETCH_BITS + marked.astype(np.int64)
                    parity = np.bincount(cells.ravel(), minlength=len(full) * SKETCH_BITS) & 1
                    sketch[full] = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(len(full), -1)
                    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                    for part in np.moveaxis(samples[:, : BANDS * ROWS].reshape(len(full), BANDS, ROWS), 2, 0):
                        band = mix(band * _FACTORS[1] + part)
                    bands[full] = band.view(np.int64)
                columns = [batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), list_column(sketch), list_column(bands)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, sketch array<long>, bands array<long>")


def _may_link(a: Column, b: Column, similarity: float) -> Column:
    """Whether two odd sketches leave it open that the sets reach ``similarity``."""
    samples_apart = 2 * SAMPLES * (1 - max(0.0, similarity - SLACK))
    most = SKETCH_BITS / 2 * (1 - exp(-2 * samples_apart / SKETCH_BITS))
    return sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)) <= int(most)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = saved(shingle_sets(docs.join(ids, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]), "shingle_sets")
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "set_a", "set_b", shared.alias("shared")).where(100 * F.col("shared") >= percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` % of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for each row
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable over links, itself
    included) and ``kept`` (it is that one). A text without words, or null, links with nothing.
    Rows without a doc_id are left out; repeated rows come back repeated.

    Documents of equal sets count as one. In each band group all documents are compared with
    the one that meets most others, as an original does among its copies; only pairs still in
    different components are then compared with each other. Large groups are salted.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    signed = saved(_signatures(docs, width), "signatures")
    classes = saved(signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members")), "equal_sets")
    firsts = saved(signed.where("n_shingles > 0").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "distinct_sets")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = saved(banded.join(sizes, "band"), "band_groups")
    sketch = lambda side: firsts.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"))

    popular = met.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centres = met.join(popular, "doc_id").groupBy("band").agg(F.max(F.struct("company", (-F.col("doc_id")).alias("back"))).alias("top"))
    stars = met.join(centres, "band").select((-F.col("top.back")).alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    stars = saved(stars.join(sketch("b"), "b").join(sketch("a"), "a").where(_may_link(F.col("sketch_a"), F.col("sketch_b"), percent / 100)).select("a", "b"), "candidates")
    links = saved(_confirmed(stars, docs, width, percent), "links")

    groups = connected_components(links)
    placed = met.join(groups, F.col("doc_id") == F.col("id"), "left").select("band", "doc_id", "n", F.coalesce("component_id", "doc_id").alias("part"))
    mixed = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    open_rows = placed.join(mixed, "band").join(firsts.select("doc_id", "sketch", "bands"), "doc_id").withColumn("salts", F.ceil(F.col("n") / PAIR_BLOCK))
    left = open_rows.select("band", F.pmod(F.xxhash64("doc_id"), "salts").alias("salt"), F.col("doc_id").alias("a"), F.col("part").alias("part_a"), F.col("sketch").alias("sketch_a"), F.col("bands").alias("bands_a"))
    right = open_rows.select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), F.col("doc_id").alias("b"), F.col("part").alias("part_b"), F.col("sketch").alias("sketch_b"), F.col("bands").alias("bands_b"))
    # A pair counts in the first band that it shares.
    first = F.coalesce(*(F.when(left.bands_a[k] == right.bands_b[k], left.bands_a[k]) for k in range(BANDS))) == left.band
    across = left.join(right, (left.band == right.band) & (left.salt == right.salt) & (left.part_a < right.part_b) & first & _may_link(left.sketch_a, right.sketch_b, percent / 100))
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(stars, ["a", "b"], "left_anti")
    across = saved(_confirmed(saved(across, "candidates"), docs, width, percent), "links")
    if not across.isEmpty():
        groups = connected_components(links.union(across))

    classes = classes.join(groups, F.col("first_id") == F.col("id"), "left").select("set_key", "members", F.coalesce("component_id", "first_id").alias("component_id"))
    classes = saved(classes, "classes")
    # The documents of a text with very many copies stay where they are.
    large = broadcast_if_small(classes.where(F.col("members") > COPIES).drop("members"))
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    others = found.join(large, "set_key", "left_anti").join(classes.where(F.col("members") <= COPIES).drop("members"), "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.join(large, "set_key").union(others).select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on shingles of four words."""
    return near_duplicates(read_table(spark, base, "documents"), width=4)
