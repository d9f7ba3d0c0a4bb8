"""Text operators against plain Python on small invented documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from claimflow.llm import class_model, decontamination, license_scan, mixing, near_duplicates, repeated_passages, token_files
from claimflow.llm.tokenizing import default_tokenizer
from tests.llm.texts import corpus, documents, sentence


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_near_duplicates_equal_all_pairs(spark):
    sets = {}
    for i, text in corpus():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = by_id(near_duplicates.near_duplicates(documents(spark), width=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert sum(root(i) != i for i in sets) >= 10


def test_repeated_passages_equal_window_by_window_removal(spark):
    rows = sorted(corpus())
    owner, expected = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            owner.setdefault(data[k : k + 50], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if owner[data[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = by_id(repeated_passages.without_repeats(documents(spark)))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for i, r in found.items()} == expected
    assert sum(e[1] > 0 for e in expected.values()) >= 15


def test_repeated_passages_of_long_texts(spark):
    import numpy as np

    size = 2 * repeated_passages.PIECE_BYTES + 1000
    shared, other = (bytes(np.random.default_rng(k).integers(97, 123, size, np.uint8)).decode() for k in (1, 2))
    rows = [(1, other[:300] + "1" + shared), (2, "2" + shared + "3" + other[:300] + "4"), (3, other[300:])]
    found = by_id(repeated_passages.without_repeats(documents(spark, rows)))
    assert {i: (bytes(r.kept).decode(), r.n_spans) for i, r in found.items()} == {1: (rows[0][1], 0), 2: ("234", 2), 3: (other[300:], 0)}


def test_ranges_of_anchors_are_of_like_size():
    import numpy as np

    data, offsets = np.random.default_rng(0).integers(0, 256, 400_000, np.uint8), np.array([0, 150_000, 150_010, 400_000])
    spans, backs = repeated_passages.find_anchors(data, offsets)
    pack = repeated_passages._pack
    chunk = repeated_passages.Chunk({"sizes": np.diff(offsets), "text": pack(data), "spans": pack(spans), "backs": pack(backs)})
    sizes = np.diff(repeated_passages._cuts(np.sort(chunk.keys), 50))
    assert sizes.sum() == len(spans) and sizes.max() < 1.5 * sizes.mean(), sizes


def test_suffix_levels_know_the_least_document():
    import numpy as np

    family, draw, seen = repeated_passages.SuffixLevels(), np.random.default_rng(0), {}
    for _ in range(20):
        hashes, docs = draw.integers(0, 300, 100).astype(np.uint64), np.sort(draw.integers(0, 50, 100))
        for h, d in zip(hashes, docs):
            seen[h] = min(d, seen.get(h, d))
        assert family.add(hashes, docs).tolist() == [seen[h] < d for h, d in zip(hashes, docs)]
    assert len(family.levels) < 8


def test_contamination_equals_a_search_for_every_window(spark):
    items = [(1, sentence(3, 60)[:150]), (2, "Two, words!"), (3, None), (4, "..."), (None, sentence(4, 30)), (1, sentence(3, 60)[:150]), (10, sentence(5, 25).upper())]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for i, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9)) if words and i else []:
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(i))
    expected = {}
    for i, text in corpus():
        words, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    ids |= found
        expected[i] = (len(words), len(hit), sorted(ids), bool(hit))
    found = by_id(decontamination.contamination(documents(spark), spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for i, r in found.items()} == expected
    assert sum(e[3] for e in expected.values()) >= 3


def test_proximity_matches_allow_other_order(spark):
    docs = documents(spark, [(1, "x gamma beta alpha y"), (2, "alpha beta gamma"), (3, "alpha x x x x x x x beta gamma")])
    phrases = decontamination.item_phrases(spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string"), 3)
    found = by_id(decontamination.phrase_matches(docs, phrases, slop=4))
    assert {i: [m.exact for m in r.matches][:1] for i, r in found.items()} == {1: [False], 2: [True], 3: []}


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_matches_equal_a_search_of_all_runs(spark, slop):
    draw = random.Random(slop)
    texts = [(i, " ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(1, 25)))) for i in range(60)] + [(100, "a j b c d e f g h i"), (101, None), (102, "")]
    items = [(1, "a b c d e"), (2, "h g"), (3, "a a b"), (4, "a b c d e f g h i j")]
    expected = {}
    for i, text in texts:
        words = (text or "").split()
        runs = lambda n: (set(words[k : k + n]) for k in range(max(1, len(words) - n + 1)))
        expected[i] = {item for item, phrase in items if any(set(phrase.split()) <= run for run in runs(len(phrase.split()) + slop))}
    phrases = decontamination.item_phrases(spark.createDataFrame(items, "item_id long, text string"), 10)
    found = by_id(decontamination.phrase_matches(documents(spark, texts), phrases, slop=slop))
    assert {i: {item for m in r.matches for item in m.item_ids} for i, r in found.items()} == expected and expected[100] == {1, 2, 4} | ({3} & expected[100])


def test_mix_meets_targets_within_a_word(spark):
    docs = documents(spark)
    rows = mixing.mixture(docs, [5, 2, 1]).collect()
    again = mixing.mixture(docs.repartition(7), [5, 2, 1]).collect()
    sizes = {i: len((t or "").encode().split()) for i, t in corpus()}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r.size for r in own)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_excess_over_the_limit_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, [5, 2, 1], 1.5, 2).collect()}
    # a is full at 20; 445 are left for weights 2, 1 and 5, which fills the null source at 200, and b at 2/3 of 245.
    assert targets == pytest.approx({"a": 20, "b": 245 * 2 / 3, "c": 245 / 3, None: 200})


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    rows = [*corpus(), (600, "Don't stop... e.g. it's, <|endoftext|> <|ENDOFTEXT|> ÉCOLE é ΣΑΣ ² 3.14,"), (600, "again")]
    token_files.write_tokens(documents(spark, rows), f"{scratch}/tokens", default_tokenizer())
    found = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    model, texts = Tokenizer.from_file(default_tokenizer()), {}
    for i, text in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        texts.setdefault(i, []).append(b"".join(x.to_bytes(4, "little") for x in ids))
    assert [r.doc_id for r in found] == sorted(i for i, _ in rows)
    assert all(bytes(r.ids) in texts[r.doc_id] for r in found)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]


@pytest.mark.parametrize("high", [1, 2, 50_000, 2**32 - 1])
def test_blocks_round_trip_at_any_width(high):
    import numpy as np

    ids = np.random.default_rng(high).integers(0, high, 5000).astype("<u4")
    ids[::97] = 2**32 - 1
    blocks, starts = token_files.pack(ids)
    assert (token_files.unpack(blocks, starts) == ids).all()
    assert (token_files.unpack(blocks, starts[2:3]) == ids[2048:3072]).all()


def test_unigram_base_and_held_out_gain(spark):
    rows = [(i, sentence(i, 200)) for i in range(120)] + [(500, None), (501, "never-seen"), (502, " ")]
    held = lambda i: i % 5 == 0
    docs = documents(spark, rows).selectExpr("*", "doc_id % 5 = 0 AS held_out")
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if not held(i) for w in words)
    n = sum(counts.values())
    found = by_id(class_model.score_texts(docs))
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words)
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held(i), len(words), sum(counts[w] > 0 for w in words), n)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_unseen_words_score_finitely_when_no_word_is_single(spark):
    """Every training text is there twice."""
    rows = [(i, sentence(i % 30, 50)) for i in range(60)] + [(100, "never-seen words " + sentence(1, 20))]
    found = by_id(class_model.score_texts(documents(spark, rows).selectExpr("*", "doc_id = 100 AS held_out")))
    assert all(-1000 < r.score < 0 for r in found.values()) and found[100].n_known == found[100].n_tokens - 2


def test_tokens_are_stored_packed(spark):
    rows = [(i, sentence(i % 30, 200)) for i in range(60)]
    chunks = class_model.token_chunks(documents(spark, rows).selectExpr("doc_id", "text", "false AS held_out"))
    stored, tokens = chunks.selectExpr("sum(length(tokens))", "sum(aggregate(sizes, 0, (x, y) -> x + y))").first()
    assert 0 < stored < 3 * tokens


def test_suffix_levels_merge_in_little_memory():
    import tracemalloc

    import numpy as np

    draw = np.random.default_rng(1)
    one, other = (np.unique(draw.integers(0, 1_500_000, 900_000).astype(np.uint64)) for _ in range(2))
    docs, more = (draw.integers(0, 99, len(x)) for x in (one, other))
    least = dict(zip(one.tolist(), docs.tolist()))
    for x, doc in zip(other.tolist(), more.tolist()):
        least[x] = min(doc, least.get(x, doc))
    tracemalloc.start()
    found = repeated_passages.SuffixLevels._merged((one, docs), (other, more))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0].tolist() == sorted(least) and found[1].tolist() == [least[x] for x in sorted(least)]
    assert peak < 35 * (len(one) + len(other)), peak / (len(one) + len(other))


def test_exchange_separates_two_languages():
    import numpy as np

    counts = np.zeros((40, 10), int)
    counts[:20, :5], counts[20:, 5:] = 9, 9
    classes = class_model.exchange(counts, 2)
    assert len(set(classes[:20])) == len(set(classes[20:])) == 1 and classes[0] != classes[20]


def test_notices_are_found_inside_texts(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    rows = [(1, sentence(1, 500) + " " + notice + ". " + sentence(2, 500)), (2, "released under the mit license"), (3, sentence(3, 50)), (4, None), (5, ""), (6, "Licensed under the Apache")]
    notices = spark.createDataFrame(license_scan.NOTICES, "license string, text string")
    found = license_scan.license_notices(documents(spark, rows), notices).collect()
    assert {(r.doc_id, r.license, r.containment) for r in found} == {(1, "Apache-2.0", 1.0), (2, "MIT", 1.0)}
    assert license_scan.license_notices(documents(spark, rows), notices.limit(0)).count() == 0


def test_licences_of_one_family_are_told_apart(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING"
    clause = "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    texts = [
        (header.format("program", "General", 2), {"GPL-2.0"}), (header.format("program", "General", 3), {"GPL-3.0"}),
        (header.format("program", "Affero General", 3), {"AGPL-3.0"}), (header.format("program", "Lesser General", 3), {"LGPL-3.0"}),
        (header.format("library", "Lesser General", "2.1"), {"LGPL-2.1"}), (header.format("program", "General", 7), set()),
        (header.format("program", "General", 2) + " " + header.format("program", "General", 3), {"GPL-2.0", "GPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        (bsd.format(""), {"BSD-2-Clause"}), (bsd.format(clause), {"BSD-3-Clause"}),
        (re.sub(r"\d\. R", "* R", bsd.format("")), {"BSD-2-Clause"}), (re.sub(r"\d\. ([RN])", r"(x) \1", bsd.format(clause)), {"BSD-3-Clause"}),
        (bsd[: bsd.index(" 1.")], {"BSD"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE", {"ISC"}),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ]
    rows = [(i, f"{sentence(i, 40)} {text} {sentence(i + 100, 40)}") for i, (text, _) in enumerate(texts)]
    found = {i: set() for i, _ in rows}
    for row in license_scan.license_notices(documents(spark, rows), spark.createDataFrame(license_scan.NOTICES, "license string, text string")).collect():
        found[row.doc_id].add(row.license)
    assert found == {i: expected for i, (_, expected) in enumerate(texts)}


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeated_passages.without_repeats, lambda d: mixing.mixture(d, [1]),
    lambda d: class_model.score_texts(d.selectExpr("*", "false AS held_out")),
    lambda d: decontamination.contamination(d, d.selectExpr("doc_id AS item_id", "text")), token_files.written_tokens,
])
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
