"""Language identification by known words, backing off to character n-grams.

The model holds, for each language, the log frequency of words seen in
labelled texts, and of the character n-grams of those words. A known word is
scored by its own frequencies; an unseen one by those of its longest n-grams
that are known, going down to single letters. A text's language is the one
with the highest sum; the score is its share of the probability.

Fitting reads a bounded sample: about ``rows_per_language`` labelled texts of
each language, chosen by a hash of the text. Word and n-gram counts are
aggregated by Spark; what reaches the driver is bounded by that sample.

Texts that are null or without any letter get the language ``und`` and score
0. Rows without text or language are not learned from. If no row is labelled,
every text gets ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .kept import forget
from .sampling import sample_per_label

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 800
LONGEST_NGRAM = 5
LETTERS = re.compile(r"[^\W\d_]+")

# Words whose scores a worker keeps; beyond that it starts afresh.
REMEMBERED_WORDS = 300_000


def words_of(text: Column) -> Column:
    """The lower-case words of a text: runs of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))


@dataclass
class LanguageModel:
    """Log frequencies by language: of words, and of n-grams by length."""

    languages: list[str]
    words: dict[str, np.ndarray]
    ngrams: dict[str, np.ndarray]

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language, or of its longest known n-grams."""
        if (known := self.words.get(word)) is not None:
            return known
        marked = f"^{word}$"
        for n in range(LONGEST_NGRAM, 0, -1):
            found = [s for i in range(len(marked) - n + 1)
                     if (s := self.ngrams.get(marked[i:i + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def _log_frequencies(counts: pd.DataFrame, key: str, languages: list[str]) -> dict[str, np.ndarray]:
    """Smoothed log frequencies of each key by language."""
    keys, rows = np.unique(counts[key].to_numpy(dtype=object), return_inverse=True)
    table = np.full((len(keys), len(languages)), 0.5)
    np.add.at(table, (rows, counts["_lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()), counts["n"])
    return dict(zip(keys, np.log(table / table.sum(axis=0))))


def fit(docs: DataFrame, text: Column, lang: Column, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the labelled rows of ``docs``."""
    rows = docs.select(text.alias("_text"), lang.alias("_lang")).where("_text is not null and _lang is not null")
    words = (
        sample_per_label(rows, "_lang", F.xxhash64("_text"), rows_per_language)
        .select("_lang", F.explode(words_of(F.col("_text"))).alias("word"))
        .groupBy("_lang", "word").agg(F.count("*").alias("n")).checkpoint(eager=True)
    )
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    sizes = F.array(*[F.lit(n) for n in range(1, LONGEST_NGRAM + 1)])
    pieces = F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))), lambda i: F.substring(marked, i, n))))
    ngrams = (
        words.select("_lang", "n", F.explode(pieces).alias("piece"))
        .groupBy("_lang", "piece").agg(F.sum("n").alias("n")).where("n > 2")
        .withColumn("size", F.length("piece")).toPandas()
    )
    common = words.where("n > 1").toPandas()
    languages = sorted(r["_lang"] for r in words.select("_lang").distinct().collect())
    by_size = {}
    for _, same in ngrams.groupby("size"):
        by_size |= _log_frequencies(same, "piece", languages)
    return LanguageModel(languages, _log_frequencies(common, "word", languages) if len(common) else {}, by_size)


class Scorer:
    """Scores texts by a model, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, max(1, len(model.languages))))

    def _row(self, word: str) -> int:
        row = self.rows[word] = len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.word_scores(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its probability."""
        words = LETTERS.findall((text or "").lower())
        # Numerals such as Ⅷ and ½ stand among the words, but are no letters.
        if not self.model.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        if len(self.rows) > REMEMBERED_WORDS:
            self.rows.clear()
        get = self.rows.get
        rows = [r if (r := get(w)) is not None else self._row(w) for w in words]
        total = self.scores[rows].sum(axis=0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.model.languages[best], float(share[best] / share.sum())


def predict(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """A column ``struct<lang, score>`` for a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []

    @F.arrow_udf("lang string, score double")
    def language_of(texts: pa.Array) -> pa.Array:
        if not scorers:
            forget()
            scorers.append(Scorer(shared.value))
        found = [scorers[0].predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"])

    return language_of(text)
