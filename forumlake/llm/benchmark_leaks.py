"""Documents that contain benchmark items, also reworded ones.

Items and passages are compared in a latent space: the main directions of the
passages' TF-IDF vectors, by a randomised singular value decomposition. Every
task adds up its share of the sketch, Spark sums the shares by word, and only
the sketch (words of the items by ``DIRECTIONS`` columns) reaches the driver.
Then each document is searched for passages whose cosine with an item is high
enough. Such a passage counts if it holds most of the item's words in order
(longest common subsequence), and enough of the item's answer: its last
sentence, or its last quarter if that is shorter.

Items go to every task, ``ITEMS_AT_ONCE`` at a time; more items take more
passes over the documents. Documents are read whole and never shuffled.

Words are what stands between white space, in lower case. Null or empty texts
contain nothing, and null or empty items are in no document. Items of equal
text are each found. Rows come once per document and item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hash_words

ITEMS_AT_ONCE = 5000
DIRECTIONS = 72
PASSAGE = 40
STEP = 10
COSINE = 0.6
ITEM_SHARE = 0.6
ANSWER_SHARE = 0.5
ANSWER_WORDS = 4


def columns(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary, -1 for others."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, -1)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for w in b.tolist():
        if hit := places.get(w):
            shared = row & hit
            row = ((row + shared) | (row - shared)) & every
    return len(a) - row.bit_count()


def passages(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The passage of each word, passages of ``size`` words following each other, and each text's first one."""
    counts = np.diff(starts)
    first = np.append(0, np.cumsum(-(-counts // size)))
    inside = np.arange(len(words)) - np.repeat(starts[:-1], counts)
    return np.repeat(first[:-1], counts) + inside // size, first


@dataclass
class Items:
    """Benchmark items as hashed words, with where each one's answer begins."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[int]
    vocabulary: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        words = []
        for _, found, starts in hash_words(pa.array(texts, pa.string())):
            words += [found[i:j].copy() for i, j in zip(starts[:-1], starts[1:])]
        answers = []
        for text, row in zip(texts, words):
            last = text.rstrip(" .!?\n").replace("!", ".").replace("?", ".").rpartition(".")[2]
            answers.append(len(row) - max(len(last.split()), min(len(row), max(ANSWER_WORDS, len(row) // 4))))
        return cls(ids, words, answers, np.unique(np.concatenate(words)))


def passage_counts(texts: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """In how many passages each word of the items occurs, and the number of passages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(len(items.vocabulary) + 1, dtype=np.int64), 0
        for batch in batches:
            for _, words, starts in hash_words(batch.column(0)):
                column, (passage, first) = columns(words, items.vocabulary), passages(words, starts, PASSAGE)
                known = column >= 0
                pairs = np.unique(passage[known] * len(items.vocabulary) + column[known])
                found[:-1] += np.bincount(pairs % len(items.vocabulary), minlength=len(items.vocabulary))
                found[-1] += first[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["word", "n"])

    rows = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(items.vocabulary) + 1, dtype=np.int64)
    totals[rows["word"]] = rows["n"]
    return totals[:-1], int(totals[-1])


def latent_words(texts: DataFrame, items: Items) -> np.ndarray:
    """Each word's weighted place in the latent space, one row per word of the items."""
    seen, total = passage_counts(texts, items)
    weight = np.log((total + 1) / (seen + 0.5))
    size = min(DIRECTIONS, len(weight))
    test = np.random.default_rng(11).normal(size=(len(weight), size))
    spread = (test * weight[:, None]).astype(np.float32)
    names = [f"d{i}" for i in range(size)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((len(weight), size))
        for batch in batches:
            for _, words, starts in hash_words(batch.column(0)):
                column, (passage, _) = columns(words, items.vocabulary), passages(words, starts, PASSAGE)
                column, passage = column[column >= 0], passage[column >= 0]
                if not len(column):
                    continue
                _, cuts, which = np.unique(passage, return_index=True, return_inverse=True)
                projected = np.add.reduceat(spread[column], cuts, axis=0)
                order = np.argsort(column, kind="stable")
                used, cuts = np.unique(column[order], return_index=True)
                out[used] += np.add.reduceat(projected[which[order]], cuts, axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(weight))), *(pa.array(c * weight) for c in out.T)], names=["word", *names])

    schema = ", ".join(["word long", *(f"{n} double" for n in names)])
    rows = texts.mapInArrow(sketch, schema).groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    product = np.zeros((len(weight), size))
    product[rows["word"]] = rows[names]
    # The sketch is A'A times the test matrix; this gives the main directions of A from it alone.
    shift = 1e-6 * (np.linalg.norm(product) + 1)
    product += shift * test
    inner = test.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-9 * max(values.max(), 1e-9)))
    directions, sizes, _ = np.linalg.svd(product @ root, full_matrices=False)
    # All directions count alike; otherwise the few commonest words would decide.
    # Those that the passages don't fill hold noise alone and count for nothing.
    scale = np.where(sizes > 0.01 * sizes.max(), 1 / np.maximum(sizes, 1e-12), 0)
    return (directions * scale * weight[:, None]).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


class Search:
    """Finds items in texts by their latent vectors, then word by word."""

    def __init__(self, items: Items, latent: np.ndarray):
        self.items, self.latent = items, latent
        rows = np.array([latent[np.searchsorted(items.vocabulary, w)].sum(axis=0) for w in items.words])
        steps = np.array([max(1, round(len(w) / STEP)) for w in items.words])
        self.groups = [(int(n), np.flatnonzero(steps == n), _unit(rows[steps == n]).T) for n in np.unique(steps)]

    def check(self, words: np.ndarray, item: int, first: int, last: int) -> tuple[float, int, int] | None:
        """Share of the item's words, and the words looked at, if the item is there."""
        asked = self.items.words[item]
        start, end = max(0, first - STEP), min(len(words), last + STEP)
        share = common_subsequence(asked, words[start:end]) / len(asked)
        if share < ITEM_SHARE:
            return None
        answer = asked[self.items.answers[item]:]
        if common_subsequence(answer, words[start:end]) < ANSWER_SHARE * len(answer):
            return None
        return share, start, end

    def run(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Text, item, share and place of every item found."""
        step, first = passages(words, starts, STEP)
        column = columns(words, self.items.vocabulary)
        known = column >= 0
        sums = np.zeros((first[-1] + 1, self.latent.shape[1]), dtype=np.float64)
        if known.any():
            used, cuts = np.unique(step[known], return_index=True)
            sums[used + 1] = np.add.reduceat(self.latent[column[known]], cuts, axis=0)
        sums = np.cumsum(sums, axis=0)
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for length, members, vectors in self.groups:
            end = np.minimum(np.arange(first[-1]) + length, first[text_of + 1])
            near = _unit((sums[end] - sums[:-1]).astype(np.float32))
            for begin in range(0, len(near), 20_000):
                cosine = near[begin:begin + 20_000] @ vectors
                peak = cosine >= COSINE
                # Passages overlap; of those beside each other in a text the nearest is enough.
                texts = text_of[begin:begin + len(cosine)]
                same = (texts[1:] == texts[:-1])[:, None]
                peak[:-1] &= ~(same & (cosine[1:] > cosine[:-1]))
                peak[1:] &= ~(same & (cosine[1:] < cosine[:-1]))
                at, which = np.nonzero(peak)
                for i, m in zip((at + begin).tolist(), which.tolist()):
                    text, item = int(text_of[i]), int(members[m])
                    own = words[starts[text]:starts[text + 1]]
                    place = (i - int(first[text])) * STEP
                    found = self.check(own, item, place, place + length * STEP)
                    if found and found > best.get((text, item), (0.0, 0, 0)):
                        best[text, item] = found
        for (text, item), (share, start, end) in best.items():
            yield text, item, share, start, end


def _find_block(rows: DataFrame, items: Items) -> DataFrame:
    """Items of one block in all documents."""
    shared = rows.sparkSession.sparkContext.broadcast(Search(items, latent_words(rows.select("text"), items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        for batch in batches:
            ids, found = batch.column(0), []
            for first, words, starts in hash_words(batch.column(1)):
                found += [(ids[first + t].as_py(), s.items.ids[i], share, a, b) for t, i, share, a, b in s.run(words, starts)]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)],
                names=["doc_id", "item_id", "share", "first_word", "end_word"])

    return rows.mapInArrow(search, "doc_id long, item_id long, share double, first_word long, end_word long")


def find(docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """Items found in documents: ``doc_id, item_id, share, first_word, end_word``.

    ``share`` is the part of the item's words that occur in order between the two places.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).cast("long").alias("id"), F.trim(item_text).alias("text")).where(
        r"text rlike '[^ \\t\\n\\r\\f\\x0B]'")
    out, block = None, []
    for r in [*asked.toLocalIterator(), None]:
        if r is not None:
            block.append(r)
        if block and (r is None or len(block) == ITEMS_AT_ONCE):
            found = _find_block(rows, Items.of([b["id"] for b in block], [b["text"] for b in block]))
            out, block = found if out is None else out.unionByName(found), []
    if out is None:
        return rows.where("false").selectExpr("id as doc_id", "id as item_id", "0D as share", "id as first_word", "id as end_word")
    return out
