"""Collocations against a plain count of all phrases, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forumlake.llm import collocations
from forumlake.llm.bitmap import Bitmap

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, rank string"


def plain(rows, rarest: int, most: int) -> list[tuple]:
    """The same result, from a count of every phrase in memory."""
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, found in counts.items():
        often = {p: n for p, n in found.items() if n >= rarest}
        n, scored = totals[lang], []
        inner = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        for p, a in often.items():
            if len(p) > 1 and (p, a) not in inner:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(5)
    common = ["New York", "the the", "on the other hand", "é è", "a\x01 b", "a b c d e f g"]
    rows = [(i, " ".join(rng.choice(common) if rng.random() < 0.3 else rng.choice("abcdefgh") + rng.choice(["", ".", ",\n", "\t"])
                         for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "de", None]), "x") for i in range(300)]
    rows += [(900, None, "en", "x"), (901, "", None, "x"), (902, " .\n", "fr", "x"), (903, "x " * 3000, "en", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for most in (7, 2000):
        got = collocations.find(docs, F.col("text"), F.col("lang"), rarest=12, most=most).collect()
        assert sorted(map(tuple, got)) == plain(rows, 12, most)


def test_scores_of_large_counts_are_exact(spark):
    big = 10**15
    counts = spark.createDataFrame(
        [("en", ["a"], 3 * big), ("en", ["b"], 2 * big), ("en", ["a", "b"], big + 7)], "lang string, words array<string>, n long")
    totals = spark.createDataFrame([("en", 9 * big)], "lang string, total long")
    row = collocations.rank(counts, totals, 10).first()
    assert row.score == 1000 * (big + 7) * 9 * big // (6 * big * big)


def test_no_documents(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert collocations.find(docs, F.col("text"), F.col("lang")).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_spelled(spark):
    words = next(collocations.split_words(pa.array(["a b c d"]), np.zeros(1, dtype=np.uint64)))

    def bitmap(hashes):
        return Bitmap(spark.createDataFrame([(int(h),) for h in hashes.view(np.int64)], "key long"))

    often, pairs = bitmap(words.hashes), bitmap(collocations.pair_hashes(words.hashes))
    longer = {size: key for size, _, key in collocations._phrases(words, often, pairs)}
    assert {size: len(key) for size, key in longer.items()} == {1: 4, 2: 3, 3: 2, 4: 1, 5: 0}
    found = {size: at.tolist() for size, at, _ in collocations._phrases(words, often, pairs, bitmap(longer[3][1:]))}
    assert found == {1: [0, 1, 2, 3], 2: [0, 1, 2], 3: [1], 4: [], 5: []}
