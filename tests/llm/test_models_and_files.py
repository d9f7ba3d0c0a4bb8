"""Vector duplicates, the quality model, token counts and the pipeline."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from claimflow.llm import mixing, quality, token_counts, vector_duplicates
from tests.llm.texts import documents, sentence


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 48))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 6] + draw.normal(size=48) * 0.1).tolist(), (i % 6) % 3) for i in range(60)]
    rows += [(200 + i, base[7].tolist(), 1) for i in range(4)]
    rows += [(300, None, 1), (301, [0.0] * 48, 1), (302, [float("nan")] * 48, 1), (303, base[0].tolist(), None), (304, [None] * 48, 1), (305, [], 1), (306, [1.0, 2.0], 1)]
    links, parent = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 300]
    for k, (i, v, label) in enumerate(usable):
        for j, w, other in usable[k + 1 :]:
            if label == other and v @ w >= 0.98:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (links[i], root(i), root(i) == i) for i in links}
    assert sum(links.values()) > 100


def rated(n: int, first: int = 0) -> list[tuple[int, str, int]]:
    """Invented texts; the lower grades are marked by words of their own."""
    marks = {0: "awful", 1: "%%%", 2: "fine"}
    return [(first + i, f"{sentence(first + i, 30)} {marks[i % 3]} {sentence(first + i + 5000, 30)}", i % 3) for i in range(n)]


def test_grades_of_held_out_texts(spark):
    schema = "doc_id long, text string, grade int"
    model = quality.fit(spark.createDataFrame(rated(300), schema), grades=3)
    held_out = {r[0]: r[2] for r in rated(90, first=1000)}
    rows = quality.graded(spark.createDataFrame([*rated(90, first=1000), (5, None, None), (6, "", None)], schema), model, least_grade=2).collect()
    right = [abs(r.expected_grade - held_out[r.doc_id]) < 0.5 for r in rows if r.doc_id in held_out]
    assert len(rows) == 92 and np.mean(right) > 0.9
    assert all(r.selected == (r.tail_probability >= 0.5) for r in rows)


def test_counts_stitch_documents_across_blocks(spark):
    contents = {"a": [5, 5, 0, 5, 5, 5, 5, 5, 5, 0, 0, 7], "b": [0], "c": [], "d": [3, 0, 3, 0]}
    files = spark.createDataFrame([(k, bytearray(np.array(v, "<u4").tobytes())) for k, v in contents.items()], "path string, content binary")
    found = token_counts.token_counts(files, end_id=0, block_ids=4).orderBy("path", "document").collect()
    assert [(r.path, r.document, r.start, r.n_tokens, r.ended) for r in found] == [
        ("a", 0, 0, 3, True), ("a", 1, 3, 7, True), ("a", 2, 10, 1, True), ("a", 3, 11, 1, False),
        ("b", 0, 0, 1, True), ("d", 0, 0, 2, True), ("d", 1, 2, 2, True),
    ]


def test_blocks_of_one_file_are_read_by_several_tasks(spark, tmp_path):
    ids = np.array([5, 5, 0, 5, 5, 5, 5, 5, 5, 0, 0, 7], "<u4")
    (tmp_path / "a b%20c.bin").write_bytes(ids.tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    found = token_counts.file_token_counts(spark, str(tmp_path), end_id=0, block_ids=4).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens, r.ended) for r in found] == [(0, 0, 3, True), (1, 3, 7, True), (2, 10, 1, True), (3, 11, 1, False)]
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length")
    assert token_counts.range_hits(files, end_id=0, block_ids=1).selectExpr("spark_partition_id()").distinct().count() > 1


def test_files_over_two_gigabytes_are_counted(spark, tmp_path):
    n = (1 << 29) + 1000
    with open(tmp_path / "large.bin", "wb") as file:  # sparse: all other ids are 0
        for place in (1 << 20, n - 1):
            file.seek(4 * place)
            file.write(np.array([9], "<u4").tobytes())
    found = token_counts.file_token_counts(spark, str(tmp_path), end_id=9).orderBy("document").collect()
    assert [(r.start, r.n_tokens, r.ended) for r in found] == [(0, (1 << 20) + 1, True), ((1 << 20) + 1, n - 1 - (1 << 20), True)]


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.toPandas(), kept.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    mixed = corpus_pipeline.mix_sources(spark, docs, sf001)
    assert mixed.columns == docs.columns


def test_mix_takes_whole_documents_nearest_to_the_target(spark):
    docs = documents(spark, [(i, sentence(i, 20 + 7 * (i % 13))) for i in range(60)] + [(70, None), (71, " ")])
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(r.text == texts[r.doc_id] for r in mixed)
    targets = {r.source: r.target for r in mixing.mixture(docs, weights=[5, 2, 1]).collect()}
    for source, target in targets.items():
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - target) <= 104 / 2 + 1
