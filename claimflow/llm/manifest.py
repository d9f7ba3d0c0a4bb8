"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is in.

Every source is a tree over its documents in order of their ids, and the sources' roots are the
leaves of one more tree. Where a document stands among those of its source follows from a bitmap of
their ids: the ones set before its own are its rank, so the documents themselves are never sorted.
Nodes are put in slots of arrays by rank, and a task takes an array up several levels at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import broadcast_if_small, saved
from claimflow.operators.ranking import running_totals

ARITY, LEVELS = 3, 7
# Slots of an array: what one node stands for after so many levels.
SLOTS = ARITY**LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "tree long, position long, size long, digest string"
PATHS = "tree long, position long, digest string, path array<string>, subroot string"
PROOFS = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def row_digest(fields: list[str]) -> Column:
    """Hexadecimal SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-``
    for null."""
    texts = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def ranked(entries: DataFrame) -> DataFrame:
    """Leaves in place: ``entries`` (``source``, ``doc_id``, both together once) with ``tree`` (number of
    the source in order, null first), ``size`` (leaves of that tree) and ``position``.

    The bitmap of a tree is held in words of 64 ids, of which only those with a bit set exist, and
    the directory counts the bits before every run of 1024 words.
    """
    sizes = entries.groupBy("source").agg(F.count("*").alias("size"))
    trees = saved(running_totals(sizes, ["source"], tree=F.lit(1), start=F.col("size")), "trees").withColumnRenamed("source", "tree_source")
    placed = entries.join(broadcast_if_small(trees), F.col("source").eqNullSafe(F.col("tree_source"))).drop("source", "tree_source")
    placed = saved(placed.withColumn("word", F.shiftright("doc_id", 6)), "placed")
    words = placed.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, cast(doc_id & 63 AS int)))").alias("bits"))
    words = saved(words.withColumn("chunk", F.shiftright("word", 10)), "id_bitmap")
    directory = running_totals(words.groupBy("tree", "chunk").agg(F.sum(F.bit_count("bits")).alias("n")), ["tree", "chunk"], before=F.col("n")).drop("n")
    earlier = Window.partitionBy("tree", "chunk").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    ranks = words.withColumn("inside", F.coalesce(F.sum(F.bit_count("bits")).over(earlier), F.lit(0))).join(directory, ["tree", "chunk"])
    # With its own bit shifted to the top, what is left are the ids up to it.
    lower = F.expr("bit_count(shiftleft(bits, cast(63 - (doc_id & 63) AS int))) - 1")
    position = F.col("before") - F.col("start") + F.col("inside") + lower
    return placed.join(ranks, ["tree", "word"]).withColumn("position", position).drop("word", "chunk", "bits", "inside", "before", "start")


def blocks(nodes: pa.Table) -> Iterator[tuple[int, int, np.ndarray, list[list[str]]]]:
    """The slot arrays in a table of nodes: tree, number of the array in it, rows of the nodes by slot,
    and the digests of all levels that the array spans."""
    tree, position, size = (nodes[name].to_numpy() for name in ("tree", "position", "size"))
    digests = nodes["digest"].to_pylist()
    keys, first, group = np.unique(np.stack([tree, position // SLOTS], axis=1), axis=0, return_index=True, return_inverse=True)
    counts = np.minimum(SLOTS, size[first] - keys[:, 1] * SLOTS)
    starts = np.cumsum(counts) - counts
    slots = np.empty(len(tree), np.int64)
    slots[starts[group.ravel()] + position % SLOTS] = np.arange(len(tree))
    for (number, block), start, count, total in zip(keys.tolist(), starts, counts, size[first].tolist()):
        rows = slots[start : start + count]
        levels = [[digests[row] for row in rows]]
        while len(levels) <= LEVELS and ARITY ** (len(levels) - 1) < total:
            below = levels[-1]
            levels.append([digest(below[k : k + ARITY]) for k in range(0, len(below), ARITY)])
        yield number, block, rows, levels


def descend(nodes: pa.Table, above: pa.Table) -> Iterator[tuple[int, list[str], str | None]]:
    """Row, path and subroot of each node, given those of the arrays that hold them.

    A path names for each level up to the root what stands left and right of the node in its run.
    """
    known = {(row["tree"], row["position"]): row for row in above.to_pylist()}
    for number, block, rows, levels in blocks(nodes):
        parent = known[number, block]
        paths = [parent["path"]]
        for level in reversed(levels[:-1]):
            runs = [level[k - k % ARITY : k - k % ARITY + ARITY] for k in range(len(level))]
            paths = [["".join(run[: k % ARITY]), "".join(run[k % ARITY + 1 :]), *paths[k // ARITY]] for k, run in enumerate(runs)]
        for row, path in zip(rows.tolist(), paths):
            yield row, path, parent["subroot"]


def folded(leaf: str | None, path: list[str]) -> str | None:
    """The root that follows from a leaf and its path."""
    for left, right in zip(path[::2], path[1::2]) if leaf else ():
        leaf = digest([left, leaf, right])
    return leaf


def _raised(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the levels above them, one for each array of slots, until every tree is one node."""

    def up(table: pa.Table) -> pa.Table:
        rows = [(number, block, -(-table["size"][int(rows[0])].as_py() // SLOTS), levels[-1][0]) for number, block, rows, levels in blocks(table)]
        return pa.table(dict(zip(("tree", "position", "size", "digest"), zip(*rows))))

    levels = [nodes]
    while True:
        levels.append(saved(_dealt(levels[-1], F.expr(f"position div {SLOTS}"), levels[-1].count()).applyInArrow(up, NODES), "nodes"))
        if levels[-1].where("size > 1").isEmpty():
            return levels


def _dealt(nodes: DataFrame, block: Column, count: int):
    """``nodes`` grouped into tasks that hold whole arrays, about one each."""
    return nodes.groupBy(F.pmod(F.xxhash64("tree", block), F.lit(count // SLOTS + 1)).alias("bucket"))


def _described(nodes: DataFrame, paths: DataFrame, describe, schema: str) -> DataFrame:
    count = nodes.count()
    return _dealt(nodes, F.expr(f"position div {SLOTS}"), count).cogroup(_dealt(paths, F.col("position"), count)).applyInArrow(describe, schema)


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    rows, paths, subroots = zip(*descend(nodes, above))
    nodes = nodes.select(["tree", "position", "digest"]).take(pa.array(rows))
    return nodes.append_column("path", pa.array(paths, pa.list_(pa.string()))).append_column("subroot", pa.array(subroots, pa.string()))


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    found = nodes["found"].to_pylist()
    rows, proofs = [], []
    for row, path, subroot in descend(nodes, above):
        rows.append(row)
        proofs.append((subroot, digest(path), folded(found[row], path)))
    nodes = nodes.take(pa.array(rows))
    subroots, proofs, roots = (pa.array(column, pa.string()) for column in zip(*proofs))
    return pa.table({"doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": subroots, "proof_sha256": proofs, "folded_root": roots})


def audit(docs: DataFrame, copy: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Build the manifest of ``docs`` and check the rows of ``copy`` against it.

    Both have ``fields``, ``doc_id`` and ``source`` among them; other columns are ignored. Returns for
    each document of ``docs`` its ``leaf``, the ``subroot`` of its source, the ``root``,
    ``proof_sha256`` (digest of its siblings on the way to the root), ``folded_root`` (the root that
    follows from the row in ``copy`` and these siblings) and ``verified``: whether that is the root.

    Rows are the same document if source and doc_id agree. Repeated ones are one leaf, of the smallest
    digest. A document that ``copy`` lacks has no ``folded_root`` and isn't verified. Rows without a
    doc_id are left out.
    """
    leaf = row_digest(fields)
    key = [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")]
    none = F.lit(None).cast("string")
    both = docs.select(*key, leaf.alias("digest"), none.alias("found")).union(copy.select(*key, none, leaf)).where("doc_id IS NOT NULL")
    entries = saved(both.groupBy("source", "doc_id").agg(F.min("digest").alias("digest"), F.min("found").alias("found")).where("digest IS NOT NULL"), "entries")

    levels = _raised(saved(ranked(entries), "leaves"))
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(levels[-1].count()).cast("long").alias("size"), "digest")
    top = _raised(subroots)
    root = top[-1].first()
    paths = top[-1].select("tree", "position", "digest", F.array().cast("array<string>").alias("path"), none.alias("subroot"))
    for nodes in reversed(top[:-1]):
        paths = saved(_described(nodes, paths, _paths, PATHS), "paths")
    paths = paths.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "digest", "path", F.col("digest").alias("subroot"))
    for nodes in reversed(levels[1:-1]):
        paths = saved(_described(nodes, paths, _paths, PATHS), "paths")
    proofs = _described(levels[0], paths, _proofs, PROOFS).withColumn("root", F.lit(root and root["digest"]).cast("string"))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
