"""Small invented documents with the odd rows that corpora have."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "té", "vo", "xe", "zu") for b in ("an", "bel", "dor", "fin", "gus", "hi")]


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS).capitalize() if draw.random() < 0.1 else draw.choice(WORDS) for _ in range(n))


def corpus() -> list[tuple[int | None, str | None]]:
    """Plain texts, copies, near copies, a shared passage, and null, empty, blank, short and long
    texts."""
    rows = [(i, sentence(i, 60)) for i in range(40)]
    rows += [(100 + i, sentence(i, 60)) for i in range(5)]
    rows += [(200 + i, sentence(i, 60) + " " + sentence(900 + i, 2)) for i in range(5, 10)]
    rows += [(300 + i, sentence(300 + i, 20) + "\n" + sentence(7000, 30) + "\n" + sentence(400 + i, 20)) for i in range(6)]
    rows += [(500, None), (501, ""), (502, " \t\n "), (503, "one"), (504, "One"), (505, "two words"), (506, "ab" * 3000), (507, sentence(507, 8000))]
    return rows


def documents(spark, rows=None):
    """``rows`` with columns whose names the operators use themselves."""
    rows = corpus() if rows is None else rows
    data = [(i, t, f"s{(i or 0) % 3}" if (i or 0) % 7 else None, i, 1) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, source string, band long, n long")
