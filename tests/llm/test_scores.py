"""Language, quality and likelihood, learned from small texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forumlake.llm import language, quality, recurrent_lm

WORDS = {"en": "the of and with house water green seven thing which".split(),
         "de": "der die und nicht haus wasser grün sieben ding welche".split()}


def sentence(lang: str, n: int, seed: int) -> str:
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=n))


def test_language_and_odd_rows(spark):
    labelled = [(sentence(k, 30, i), k) for k in WORDS for i in range(40)] + [(None, "en"), ("text", None)]
    train = spark.createDataFrame(labelled, "text string, lang string")
    model = language.fit(train, F.col("text"), F.col("lang"))
    asked = [(sentence("en", 9, 99), "en"), (sentence("de", 9, 99), "de"), ("housing watery", "en"), (None, "und"),
             ("", "und"), ("12 !? 7", "und"), ("½ ² Ⅷ ①", "und")]
    docs = spark.createDataFrame(asked, "text string, want string").withColumn("score", F.lit("another column"))
    for r in docs.select("want", language.predict(docs, F.col("text"), model).alias("p")).collect():
        assert r.p.lang == r.want and 0 <= r.p.score <= 1
    empty = language.fit(train.where("false"), F.col("text"), F.col("lang"))
    assert docs.select(language.predict(docs, F.col("text"), empty).alias("p")).where("p.lang != 'und'").count() == 0


def test_quality_on_held_out_rows(spark):
    def text(i):
        good = sentence("en", 60, i)
        return good if i % 3 else " ".join(w + "%%%" for w in good.split())

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(201, None)], "doc_id long, good int")
    model = quality.fit(docs, "doc_id", "text", labels, "good")
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score(docs, F.col("text"), model)).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)]) > 0.95
    one = quality.fit(docs, "doc_id", "text", labels.where("good = 1"), "good")
    assert docs.select(quality.score(docs, F.col("text"), one).alias("s")).where("s < 0.9").count() == 0


def test_base_score_and_counts_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "SHARED_WORDS", 5)
    texts = [sentence(k, 12, i) for k in WORDS for i in range(20)] + [None, "", "Unseen WORDS unseen", "THE the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, words = recurrent_lm.fit(docs.where("doc_id < 30"), F.col("text"))
    split = [[w for w in (t or "").lower().split()] + [None] for t in texts]
    counts = Counter(w for t in split[:30] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    rows = {r.key: r for r in recurrent_lm.score(docs, F.col("doc_id"), F.col("text"), model, words).collect()}
    assert len(rows) == len(texts) and model.counts.total == total
    for i, t in enumerate(split):
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        assert rows[i].base_score == pytest.approx(want)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(t), sum(counts[w] > 0 for w in t))
        assert np.isfinite(rows[i].score) and rows[i].score < 0


def test_network_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "COPY_TOKENS", 20_000)
    rng = random.Random(5)
    pairs = [("water", "green"), ("house", "seven"), ("thing", "which"), ("and", "with")]
    texts = [(" ".join(w for _ in range(15) for w in rng.choice(pairs)),) for _ in range(4000)]
    docs = spark.createDataFrame(texts, "text string")
    model, words = recurrent_lm.fit(docs, F.col("text"))
    assert model.fitted_tokens == model.counts.total == 4000 * 31
    asked = spark.createDataFrame([(1, "water green house seven"), (2, "water seven house green")], "id long, text string")
    scores = {r.key: r.score for r in recurrent_lm.score(asked, F.col("id"), F.col("text"), model, words).collect()}
    assert scores[1] > scores[2]


def test_repeated_words_are_looked_up_once():
    counts = recurrent_lm.Counts(3, 2, 1, {"green": (7, 2)}, np.ones(1))
    model, asked = recurrent_lm.LanguageModel(counts, None), []
    look_up = model.look_up
    model.look_up = lambda words: asked.extend(words.to_pylist()) or look_up(words)
    first, none, last = model.token_ids(pa.array([" GREEN water\vgreen " * 50, None, "Éa water"]))
    water, other = recurrent_lm.ending("er"), recurrent_lm.ending("Éa")
    assert first.tolist() == [7, water, 7] * 50 + [0] and none.tolist() == [0] and last.tolist() == [other, water, 0]
    assert sorted(asked) == ["green", "water", "Éa"]


def test_network_is_a_distribution_and_carries_its_state():
    size = recurrent_lm.CLASSES * recurrent_lm.PER_CLASS
    net = recurrent_lm.Network(np.full(size, 1 / size))
    rng = np.random.default_rng(0)
    net.fit(rng.integers(0, size, 3000))
    h = rng.normal(size=(1, recurrent_lm.HIDDEN)).astype(np.float32)
    every = net.log_probability(np.repeat(h, size, axis=0), np.arange(size))
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-3)
    texts = [np.append(rng.integers(1, size, n), 0) for n in (0, 3, 100, 31, 32)]
    for text, got in zip(texts, net.score(texts)):
        h, last, total = np.zeros((1, recurrent_lm.HIDDEN), dtype=np.float32), 0, 0.0
        for token in text:
            h = net.step(np.array([last]), h)[0]
            total += net.log_probability(h, np.array([token]))[0]
            last = token
        assert got == pytest.approx(total, rel=1e-4)
