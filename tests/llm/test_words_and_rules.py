"""Quality rules and spelling variants against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from claimflow.llm import quality_rules, spelling_variants
from tests.llm.texts import corpus, documents, sentence


def plain_rules(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_a_plain_count(spark):
    again = sentence(1, 12)
    rows = [*corpus(), (600, f"{again}\n{again}\n{again} \n\n \n"), (601, "a " * 40), (602, "## é <b>*</b> $5 & 10% | x\x85y\x1cz"), (602, None), (None, again)]
    weights = quality_rules.learn(documents(spark, rows), spark.createDataFrame([], "doc_id long"))
    assert not weights.any()
    found = quality_rules.judged(documents(spark, rows), weights).collect()
    counts = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found]
    expected = [(i, *plain_rules(text)) for i, text in rows]
    assert Counter(counts) == Counter(expected)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) == (not r.kept) for r in found)


def test_texts_unlike_the_trusted_are_dropped(spark):
    """Every tenth document holds words that no trusted one has; half of these are held out."""
    rows = [(i, sentence(i, 100) + (" rotten filth" * 3 if i % 10 == 0 else "")) for i in range(600)]
    trusted = spark.createDataFrame([(i,) for i in range(300) if i % 10], "doc_id long")
    docs = documents(spark, rows)
    found = quality_rules.judged(docs, quality_rules.learn(docs, trusted)).collect()
    assert {r.doc_id for r in found if not r.kept} == {i for i, _ in rows if i % 10 == 0}


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("size", [40, spelling_variants.GROUP])
def test_spellings_equal_a_comparison_of_all_pairs(spark, monkeypatch, size):
    """With small groups, windows are split down to single letters."""
    monkeypatch.setattr(spelling_variants, "GROUP", size)
    draw = random.Random(1)
    words = {"".join(draw.choice("aabé") for _ in range(draw.choice([7, 7, 8, 9]))): draw.choice([2, 2, 3, 30, 400]) for _ in range(500)}
    words |= {"x" * 60: 2, "x" * 61: 20, "x" * 62: 200, "abcdefg" * 20: 5}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling_variants.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    expected = {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected and len(found) == len(words)
    assert sum(f is not None for f in form.values()) > 50 and root("x" * 60) == "x" * 62


def test_vocabulary_counts_runs_of_letters(spark):
    rows = [*corpus(), (600, "Straßenbahn ÉCOLES écoles naïveté2naïveté x×÷xabcde Iİıſſſabcdefg"), (600, "Straßenbahn"), (None, "bahnhof Bahnhof")]
    expected = Counter()
    for _, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            expected[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    found = {r.word: r.n for r in spelling_variants.vocabulary(documents(spark, rows)).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert quality_rules.judged(empty, quality_rules.learn(empty, empty.select("doc_id"))).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.vocabulary(empty)).count() == 0
