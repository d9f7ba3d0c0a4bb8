"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimflow.llm import manifest
from tests.llm.texts import corpus, sentence

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree long, digest string"


def plain_digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return plain_digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            run = at - at % 3
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 3])))
        nodes, places = [plain_digest(nodes[k : k + 3]) for k in range(0, len(nodes), 3)], [at // 3 for at in places]
    return nodes[0], paths


def plain_audit(rows, copy) -> dict:
    found = {row[:2]: plain_leaf(row) for row in copy}
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted(row for row in rows if row[1] == source)
        trees[source] = own, *plain_tree([plain_leaf(row) for row in own])
    root, above = plain_tree([trees[source][1] for source in sources])
    result = {}
    for source, upper in zip(sources, above):
        own, subroot, paths = trees[source]
        for row, path in zip(own, paths):
            now = found.get(row[:2])
            for left, right in path + upper if now else ():
                now = plain_digest([left, now, right])
            siblings = plain_digest(side for pair in path + upper for side in pair)
            result[row[0]] = (plain_leaf(row), subroot, root, siblings, now, now == root)
    return result


def invented(count: int, sources: int) -> list[tuple]:
    """Rows with gaps between ids, ids far apart and below 0, and nulls in every other column."""
    rows = [(i * 7 % 10007 * (1 if i % 3 else 10**12) - 50, f"s{i % sources}" if i % 5 else None, None if i % 4 else "en", i if i % 6 else None, sentence(i % 50, 3) + "\nend") for i in range(count)]
    unique = {row[0]: row for row in rows}
    return [(*row, 1, "x") for row in unique.values()]


@pytest.mark.parametrize("count, sources", [(1, 1), (80, 4), (6000, 2), (6000, 5000)])
def test_proofs_equal_plain_trees(spark, count, sources):
    """The larger trees, of documents or of sources, exceed one array of slots."""
    rows = invented(count, sources)
    copy = [(*row[:4], row[4].replace("\n", "") if row[0] % 2 else row[4], *row[5:]) for row in rows if row[0] % 11 != 4]
    found = manifest.audit(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(copy, SCHEMA)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found} == plain_audit(rows, copy)
    assert len(found) == len(rows)


def test_odd_texts_repeats_and_missing_ids(spark):
    rows = [(i, "a", None, 1, text, 1, "x") for i, text in corpus()]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_audit(rows, rows)
    repeated = docs.union(docs).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    found = {r.doc_id: tuple(r)[1:] for r in manifest.audit(repeated, docs).collect()}
    assert found == expected and all(row[-1] for row in expected.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.audit(docs, docs).count() == 0
