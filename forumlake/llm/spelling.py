"""Spelling variants: words one letter apart, and the form that most texts use.

Letters are dealt into ``GROUPS`` groups, and a word is the row of how many
letters it has of each. One letter more adds one to a count, one letter less
takes one away, and another letter in its place does both. So of two words one
letter apart, the counts of one exceed the other's by one at most and fall
short by one at most.

Words form a trie by these counts, one group a level. A depth-first search
carries the searched words down and drops those that have spent more than a
surplus and a deficit of one; the words of a leaf are compared letter by letter.
Many searched words go down together, in whole arrays.

The first ``SHARED_LEVELS`` levels are spread over the cluster: each task holds
subtries and is sent the words that can reach them, each with what it has left
to spend. A subtrie of many words is cut into blocks, so no task has to hold
more than ``BLOCK_WORDS`` of them at once, however large the vocabulary.

Null and empty texts have no words. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.small import attach_small

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Letters by how often they occur in European languages; dealing them in turn evens out the groups.
BY_FREQUENCY = "etaoinshrdlucmfwypvbgkjqxz"
GROUPS = 32
SHARED_LEVELS = 3
BLOCK_WORDS = 20_000
# Words searched at a time.
SEARCHED_WORDS = 50_000
# Words in a leaf of the trie, and the letters by which they are compared in whole arrays.
LEAF_WORDS = 128
SHORT = 24


def count_words(docs: DataFrame, text: Column, shortest: int = 6, rarest: int = 5) -> DataFrame:
    """Words of all texts with their counts: ``word, n``.

    Words are runs of Latin letters, A to Z in lower case. Those of fewer than
    ``shortest`` letters or ``rarest`` occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                if text:
                    # Lower case of bytes touches A to Z alone.
                    counts.update(RUN.findall(text.encode().lower().decode()))
            words = [w for w in counts if len(w) >= shortest]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

    found = docs.select(text.alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, the word of each, and the words' sizes."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return codes, np.repeat(np.arange(len(words)), sizes), sizes


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has, one row a word."""
    codes, row, _ = letters(words)
    group = codes % GROUPS
    for i, letter in enumerate(BY_FREQUENCY):
        group[codes == ord(letter)] = i % GROUPS
    return np.bincount(row * GROUPS + group, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def word_ends(words: list[str], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last letters of each word, the last ones from the end backwards."""
    codes, row, sizes = letters(words)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    heads, tails = (np.full((len(words), SHORT + 1), padding, dtype=np.uint8) for _ in range(2))
    for ends, at in ((heads, place), (tails, np.repeat(sizes, sizes) - 1 - place)):
        inside = at < SHORT
        ends[row[inside], at[inside]] = codes[inside]
    return heads, tails


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]
    return len(a) < len(b)


class CountTrie:
    """Words by their letter counts, from one level on."""

    def __init__(self, words: list[str], level: int):
        self.words, self.level = words, level
        self.counts, self.ends = letter_counts(words).astype(np.float32), word_ends(words, 0)

    def search(self, words: list[str], surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` and in the trie of all pairs of words one letter apart.

        ``surplus`` and ``deficit`` say what each searched word may still spend.
        """
        counts, ends = letter_counts(words).astype(np.float32), word_ends(words, 1)
        own_sizes, sizes = self.counts.sum(axis=1), counts.sum(axis=1)
        own_squares, squares = (self.counts**2).sum(axis=1), (counts**2).sum(axis=1)
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]

        def compare(node: np.ndarray, left: np.ndarray) -> None:
            # One more, one less or both: the squared distance of the counts is 2 at most, and the sizes differ by 1 at most.
            apart = squares[left][:, None] + own_squares[node] - 2 * counts[left] @ self.counts[node].T
            q, i = np.nonzero(apart <= 2)
            q, i = left[q], node[i]
            longer = np.maximum(sizes[q], own_sizes[i])
            # Padding never matches, so the first difference ends what two words have in common.
            common = sum((a[q] == b[i]).argmin(axis=1) for a, b in zip(ends, self.ends))
            near = (common >= longer - 1) & (np.abs(sizes[q] - own_sizes[i]) <= 1)
            for k in np.flatnonzero(longer > SHORT).tolist():
                near[k] = one_letter_apart(words[q[k]], self.words[i[k]])
            # A word has all of its letters in common with itself.
            same = (sizes[q] == own_sizes[i]) & (common >= 2 * longer)
            near &= ~same
            found.append((q[near], i[near]))

        def descend(node: np.ndarray, level: int, left: np.ndarray, more: np.ndarray, less: np.ndarray) -> None:
            if len(node) <= LEAF_WORDS or level == GROUPS:
                for start in range(0, len(node), LEAF_WORDS):
                    compare(node[start:start + LEAF_WORDS], left)
                return
            here, searched = self.counts[node, level], counts[left, level]
            for count in np.unique(here):
                step = searched - count
                then_more, then_less = more - np.maximum(step, 0), less - np.maximum(-step, 0)
                going = (then_more >= 0) & (then_less >= 0)
                if going.any():
                    descend(node[here == count], level + 1, left[going], then_more[going], then_less[going])

        descend(np.arange(len(self.words)), self.level, np.arange(len(words)), surplus, deficit)
        q, i = (np.concatenate(part) for part in zip(*found))
        return q, i


def _best_near(words: list[str], counts: list[int], searched: pa.Table) -> pa.RecordBatch:
    """Per searched word how many of a subtrie's ``words`` are near, and the most frequent of them."""
    texts, best = searched["word"].to_pylist(), {}
    found = CountTrie(words, SHARED_LEVELS).search(texts, searched["surplus"].to_numpy(), searched["deficit"].to_numpy())
    for q, i in zip(*(places.tolist() for places in found)):
        near, top, form = best.get(q, (0, 0, ""))
        if counts[i] > top or (counts[i] == top and words[i] < form):
            top, form = counts[i], words[i]
        best[q] = near + 1, top, form
    near, top, form = zip(*best.values()) if best else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array([texts[q] for q in best], pa.string()), pa.array(near, pa.int64()), pa.array(top, pa.int64()),
         pa.array(form, pa.string())], names=["word", "n_near", "form_n", "form"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers for all searched words, subtrie by subtrie.

    Rows come by subtrie: first its own words, for which ``surplus`` is null, then the searched ones.
    """
    node, words, counts, waiting = None, [], [], []
    for batch in batches:
        keys = batch.column("node").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)]):
            if start == end:
                continue
            if waiting and (keys[start] != node or sum(map(len, waiting)) >= SEARCHED_WORDS):
                yield _best_near(words, counts, pa.Table.from_batches(waiting))
                waiting = []
            if keys[start] != node:
                node, words, counts = keys[start], [], []
            part = batch.slice(start, end - start)
            own = part.column("surplus").null_count
            words += part.column("word").slice(0, own).to_pylist()
            counts += part.column("n").slice(0, own).to_pylist()
            if own < len(part) and words:
                waiting.append(part.slice(own))
    if waiting:
        yield _best_near(words, counts, pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """For words with others one letter apart: ``word, n_near, form_n, form``; ``form`` is the most frequent of them.

    ``words`` has ``word, n``, each word once.
    """

    @F.arrow_udf("array<int>")
    def top_counts(column: pa.Array) -> pa.Array:
        counts = letter_counts(column.to_pylist())[:, :SHARED_LEVELS].astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * SHARED_LEVELS, counts.ravel())

    rows = words.select("word", "n", top_counts("word").alias("top")).checkpoint(eager=True)
    # Every way to spend a surplus of one and a deficit of one on the shared levels.
    ways = [(i, j) for i in range(-1, SHARED_LEVELS) for j in range(-1, SHARED_LEVELS) if i != j or i < 0]
    reached = F.explode(F.array(*[
        F.struct(F.array(*[F.col("top")[k] - int(k == i) + int(k == j) for k in range(SHARED_LEVELS)]).alias("top"),
                 F.lit(int(i < 0)).alias("surplus"), F.lit(int(j < 0)).alias("deficit"))
        for i, j in ways]))
    searched = rows.select("word", "n", reached.alias("r")).select("word", "n", "r.*")
    blocks = rows.groupBy("top").agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks"))
    own = attach_small(rows, blocks, ["top"]).select(
        F.xxhash64("top", F.pmod(F.hash("word"), "blocks")).alias("node"), "word", "n",
        F.lit(None).cast("int").alias("surplus"), F.lit(None).cast("int").alias("deficit"))
    sent = attach_small(searched, blocks, ["top"]).select(
        "top", "word", "n", "surplus", "deficit", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    ).select(F.xxhash64("top", "block").alias("node"), "word", "n", "surplus", "deficit")
    return (
        own.union(sent).repartition("node").sortWithinPartitions("node", F.col("surplus").asc_nulls_first())
        .mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
        .select("word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))
    )


def group(words: DataFrame, times: int = 5) -> DataFrame:
    """Per word ``word, n, n_near, form, form_n, root``.

    ``n_near`` counts the words one letter apart. ``form`` is the most frequent
    of them (of equals, the first in code-point order) if it occurs at least
    ``times`` as often as the word, else null. ``root`` is where following the
    forms ends, the word itself if it has none. ``words`` has ``word, n``.
    """
    words = words.checkpoint(eager=True)
    usual = F.col("form_n") >= times * F.col("n")
    rows = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")).checkpoint(eager=True)
    # Each round doubles how far a word looks; forms get more frequent all the way, so there is an end.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint(eager=True)
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return rows.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
