"""Text quality by pooled word vectors and a small neural network.

Word vectors come from random indexing: every frequent word has a fixed
sparse vector of +1 and -1, and a word's vector is the sum of its neighbours'
fixed vectors. Words outside the vocabulary share the vector of their shape
(capitals, lower case, digits, the punctuation mark). A text is the mean and
the spread of its words' vectors and the likeness of neighbouring words, high
where words repeat; a two-layer network turns that into a
probability, whose temperature is set on rows left out of training.

Fitting reads a bounded sample, about ``rows_per_label`` labelled texts of
each label; counts, vectors and pooled texts are computed by Spark tasks and
only those small tables reach the driver. Scoring reads every text whole.

Null and empty texts are scored like a text of no words. Rows without a label
are not learned from; if fewer than two labels occur, every score is the share
of label 1 (0.5 without labels).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import sample_per_label

ROWS_PER_LABEL = 2000
SIZE = 48
NEIGHBOURS = 2
LEAST_COUNT = 20
POOLED = 2 * SIZE + 1
HIDDEN = 16
WORDS = re.compile(r"\w+|[^\w\s]+")


def shape(word: str) -> str:
    """A rough class for words without a vector of their own."""
    if not word[0].isalpha():
        return "<0>" if word[0].isalnum() else f"<{word[0]}>" if word[0] < "\x7f" else "<?>"
    return "<AA>" if len(word) > 1 and word.isupper() else "<Aa>" if word[0].isupper() else "<aa>"


def fixed_vector(word: str) -> np.ndarray:
    """The sparse random vector of a word: eight places, half of them negative."""
    places = np.random.default_rng(zlib.crc32(word.encode())).choice(SIZE, 8, replace=False)
    vector = np.zeros(SIZE, dtype=np.float32)
    vector[places[:4]], vector[places[4:]] = 1, -1
    return vector


class Vocabulary(dict):
    """Row numbers of words; unknown words get their shape's row, or row 0."""

    def __missing__(self, word: str) -> int:
        return self.get(shape(word), 0)


@dataclass
class QualityModel:
    """Word vectors and the network over pooled texts."""

    vocabulary: Vocabulary
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    offset: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.clip((pooled - self.centre) / self.scale, -8, 8)
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        z = self.logits(pooled) / self.temperature + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def pool(texts: list[str | None], vocabulary: Vocabulary, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and how alike neighbouring words are."""
    out = np.zeros((len(texts), POOLED))
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        if words:
            found = vectors[[vocabulary[w] for w in words]]
            out[i, :SIZE] = found.mean(axis=0)
            out[i, SIZE:-1] = found.std(axis=0)
            out[i, -1] = np.einsum("ij,ij->", found[1:], found[:-1]) / len(found)
    return out


def _vocabulary(rows: DataFrame) -> Vocabulary:
    counts = (
        rows.select(F.explode(F.regexp_extract_all("_text", F.lit(r"([\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+)"), F.lit(1)))
                    .alias("word")).groupBy("word").count().where(F.col("count") >= LEAST_COUNT)
    )
    words = sorted(r["word"] for r in counts.collect())
    shapes = sorted({"<AA>", "<Aa>", "<aa>", "<0>", "<?>", *(f"<{chr(c)}>" for c in range(33, 127))})
    return Vocabulary({w: i for i, w in enumerate(dict.fromkeys(shapes + words))})


def _word_vectors(rows: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Sum of the neighbours' fixed vectors of every word, scaled to length one."""
    fixed = np.stack([fixed_vector(w) for w in vocabulary])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(fixed)
        for batch in batches:
            for text in batch["_text"]:
                ids = np.array([vocabulary[w] for w in WORDS.findall(text)], dtype=np.int64)
                for step in range(1, NEIGHBOURS + 1):
                    np.add.at(total, ids[step:], fixed[ids[:-step]])
                    np.add.at(total, ids[:-step], fixed[ids[step:]])
        seen = np.flatnonzero(np.abs(total).sum(axis=1))
        if len(seen):
            yield pd.DataFrame({"word": seen, "vector": list(total[seen])})

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"word": [key[0]], "vector": [np.sum(np.stack(parts["vector"]), axis=0)]})

    schema = "word long, vector array<float>"
    found = rows.select("_text").mapInPandas(sums, schema).groupBy("word").applyInPandas(add, schema).toPandas()
    vectors = fixed.copy()
    if len(found):
        vectors[found["word"].to_numpy()] = np.stack(found["vector"])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _train(x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01) -> list[np.ndarray]:
    """Two layers fitted by Adam on the log loss, with weight decay."""
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -50, 50))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2],
                  error.sum(keepdims=True)]
        for w, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers


def _log_loss(z: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, z) - y * z))


def fit(docs: DataFrame, doc_id: str, text: str, labels: DataFrame, label: str,
        rows_per_label: int = ROWS_PER_LABEL) -> QualityModel:
    """Learn from the documents that ``labels`` marks 0 or 1; both tables have the column ``doc_id``."""
    marked = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    counts = {r["_label"]: r["count"] for r in marked.groupBy("_label").count().collect()}
    chosen = sample_per_label(marked, "_label", F.xxhash64("_id"), rows_per_label)
    rows = (
        docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), "_id").checkpoint(eager=True)
    )
    vocabulary = _vocabulary(rows)
    vectors = _word_vectors(rows, vocabulary)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            yield pd.DataFrame({"label": batch["_label"], "id": batch["_id"],
                                "pooled": list(pool(list(batch["_text"]), vocabulary, vectors))})

    sample = rows.mapInPandas(pooled, "label int, id long, pooled array<double>").toPandas().sort_values("id")
    if sample["label"].nunique() < 2:
        share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        still = [np.zeros((POOLED, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(vocabulary, vectors, np.zeros(POOLED), np.ones(POOLED), still, 1.0,
                            float(np.log(share / (1 - share))))
    x, y = np.stack(sample["pooled"]), sample["label"].to_numpy(dtype=float)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.clip((x - centre) / scale, -8, 8)
    left_out = np.arange(len(y)) % 5 == 4
    layers = _train(x[~left_out], y[~left_out])
    z = np.tanh(x[left_out] @ layers[0] + layers[1]) @ layers[2] + layers[3]
    temperature = min(np.geomspace(0.5, 8, 33), key=lambda t: _log_loss(z / t, y[left_out]))
    # The sample holds as many rows of either label; the tables may not.
    offset = np.log(counts[1] / counts[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(vocabulary, vectors, centre, scale, layers, float(temperature), float(offset))


def score(docs: DataFrame, text: Column, model: QualityModel) -> Column:
    """Probability of label 1 for a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality_of(texts: pa.Array) -> pa.Array:
        m = shared.value
        return pa.array(m.probability(pool(texts.to_pylist(), m.vocabulary, m.vectors)), pa.float64())

    return quality_of(text)
