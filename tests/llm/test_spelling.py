"""Spelling variants against a comparison of all words, over words made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from forumlake.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether the edit distance is 1, by trying every edit."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain(counts: dict[str, int], times: int) -> set[tuple]:
    out, forms = [], {}
    for w, n in counts.items():
        around = [v for v in counts if near(w, v)]
        form = min(around, key=lambda v: (-counts[v], v), default=None)
        if form is not None and counts[form] >= times * n:
            forms[w] = form
        out.append((w, n, len(around)))
    rows = set()
    for w, n, around in out:
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, n, around, forms.get(w), counts[forms[w]] if w in forms else None, root))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    rng = random.Random(2)
    counts = {"x" * 60: 3, "x" * 59 + "y": 90, "x" * 61: 4, "x" * 30 + "y" * 30: 5, "élanée": 7, "élanee": 70, "élane": 700}
    for _ in range(500):
        counts["".join(rng.choices("etaé", k=rng.randint(3, 7)))] = rng.choice([1, 2, 5, 10, 50, 250, 1250])
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    columns = ["word", "n", "n_near", "form", "form_n", "root"]
    for block in (20_000, 25):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        monkeypatch.setattr(spelling, "LEAF_WORDS", 4 if block == 25 else 128)
        got = spelling.group(words).select(columns).collect()
        assert len(got) == len(counts)
        assert {tuple(r) for r in got} == plain(counts, 5)


def test_counts_of_words(spark):
    texts = ["Straße STRASSE, strasse x1strasse\nÉcole école", None, "", "strasse strasse", "short", "a" * 50_000] * 2
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, word string")
    got = {tuple(r) for r in spelling.count_words(docs, F.col("text"), rarest=2).collect()}
    assert got == {("strasse", 10), ("straße", 2), ("a" * 50_000, 2)}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.group(none).count() == 0
