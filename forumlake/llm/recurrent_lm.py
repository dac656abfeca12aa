"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts cover every training text. They give the base score, in which
each token counts by its own frequency, and the part of the model that needs
no context: how a rare word shares the probability of its ending.

The network is a gated recurrent unit over tokens. Its output is factored
into classes: first the class of the next token, then the token within the
class. The most frequent words are outputs of their own; the others are
grouped by their last two characters, and a word's share of its group follows
from the counts. The state is carried from window to window, from a document's
first token to its end. Weights are fitted by truncated backpropagation on
every training text: tasks train copies of the network on their own texts, and
after each of ``ROUNDS`` rounds the copies' weights are averaged.

Counts of the ``SHARED_WORDS`` most frequent words go to every task. The other
words of a text are joined with their counts by word, so nothing that grows
with the corpus is broadcast.

Null and empty texts consist of the end token alone. Repeated rows are scored
each. Without training texts every count is zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import number_words

CLASSES, PER_CLASS = 32, 48
ENDINGS = PER_CLASS * 2
OWN_OUTPUTS = CLASSES * PER_CLASS - ENDINGS
END = 0
HIDDEN = 24
WINDOW = 32
SHARED_WORDS = 200_000
ROUNDS = 4
# Tokens that make a copy of the network worthwhile, and those that it reads in one go.
COPY_TOKENS = 1_200_000
STREAM_TOKENS = 300_000
# States whose outputs are weighed at a time, so that they stay in the processor's cache.
BLOCK = 2048
# Tasks that average the copies before the driver does.
AVERAGING_TASKS = 8


def lower_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Numbered words of texts, A to Z in lower case, as ``number_words`` gives them."""
    return number_words(pc.ascii_lower(texts))


def ending(word: str) -> int:
    """Output of a word without one of its own: by its last two characters."""
    return OWN_OUTPUTS + zlib.crc32(word[-2:].encode()) % ENDINGS


def ending_column(word: Column) -> Column:
    """``ending`` as a Spark expression."""
    return (F.crc32(F.right(word, F.lit(2)).cast("binary")) % ENDINGS + OWN_OUTPUTS).cast("int")


@dataclass
class Counts:
    """Totals over all training tokens, and the most frequent words."""

    total: int
    distinct: int
    ends: int
    words: dict[str, tuple[int, int]]
    group_mass: np.ndarray

    def base(self, count: np.ndarray | int) -> np.ndarray:
        """Log10 of a token's smoothed frequency, from its count."""
        return np.log10((np.asarray(count) + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, written over ``x``."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.divide(1, x, out=x)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _chosen_log_softmax(weights: np.ndarray, bias: np.ndarray, h: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each state in ``h`` the log probability of its chosen output alone."""
    x = weights.T @ h.T
    x += bias[:, None]
    x -= x.max(axis=0)
    found = x[chosen, np.arange(len(chosen))]
    return found - np.log(np.exp(x, out=x).sum(axis=0))


class Network:
    """Gated recurrent unit with a class-factored output."""

    def __init__(self, frequency: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        mass = frequency.reshape(CLASSES, PER_CLASS) + 1e-9
        self.w = {
            "inputs": rng.normal(0, 0.1, (CLASSES * PER_CLASS, 3 * HIDDEN)),
            "state": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
            "classes": rng.normal(0, 0.05, (HIDDEN, CLASSES)),
            "class_bias": np.log(mass.sum(axis=1) / mass.sum()),
            "members": rng.normal(0, 0.05, (CLASSES, HIDDEN, PER_CLASS)),
            "member_bias": np.log(mass / mass.sum(axis=1, keepdims=True)),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.w.values()])

    def set_weights(self, row: np.ndarray) -> None:
        """Take over weights that ``weights`` returned."""
        ends = np.cumsum([v.size for v in self.w.values()])
        self.w = {k: part.reshape(v.shape).astype(np.float32)
                  for (k, v), part in zip(self.w.items(), np.split(row, ends[:-1]))}

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state for input tokens ``x`` and states ``h``; with the gates."""
        into, back = self.w["inputs"][x], h @ self.w["state"]
        gates = _sigmoid(into[:, :2 * HIDDEN] + back[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(into[:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
        return new + keep * (h - new), keep, reset, new, back[:, 2 * HIDDEN:]

    def log_probability(self, h: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Natural log probability of each next token ``y`` after its state ``h``."""
        group, member = np.divmod(y, PER_CLASS)
        out = np.empty(len(y), dtype=np.float32)
        for start in range(0, len(y), BLOCK):
            part = slice(start, start + BLOCK)
            out[part] = _chosen_log_softmax(self.w["classes"], self.w["class_bias"], h[part], group[part])
        order = np.argsort(group.astype(np.int8), kind="stable")
        edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            for start in range(edges[c], edges[c + 1], BLOCK):
                rows = order[start:min(start + BLOCK, edges[c + 1])]
                out[rows] += _chosen_log_softmax(self.w["members"][c], self.w["member_bias"][c], h[rows], member[rows])
        return out

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of whole documents, each ending with ``END``.

        Documents of like length run side by side, longest first; each window
        continues from the states that the last one left.
        """
        total = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for start in range(0, len(texts), BLOCK):
            part = order[start:start + BLOCK]
            total[part] = self._score_together([texts[i] for i in part])
        return total

    def _score_together(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scores of documents that are sorted by length, longest first."""
        total = np.zeros(len(texts))
        lengths = np.array([len(t) for t in texts])
        h = np.zeros((len(texts), HIDDEN), dtype=np.float32)
        last = np.full(len(texts), END)
        for start in range(0, int(lengths.max(initial=0)), WINDOW):
            n = int(np.searchsorted(-lengths, -start))
            span = np.full((n, WINDOW), -1)
            for row in range(n):
                part = texts[row][start:start + WINDOW]
                span[row, :len(part)] = part
            h, states = h[:n], []
            for t in range(min(WINDOW, int(lengths[0]) - start)):
                h = self.step(last[:n], h)[0]
                states.append(h)
                last = np.maximum(span[:, t], END)
            seen = span[:, :len(states)].T
            found = seen >= 0
            scores = np.zeros(seen.shape)
            scores[found] = self.log_probability(np.stack(states)[found], seen[found])
            total[:n] += scores.sum(axis=0)
        return total

    def _slopes(self, x: np.ndarray, y: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of one window of ``(time, stream)`` tokens, and the state after it."""
        kept, slopes = [], {k: np.zeros_like(v) for k, v in self.w.items()}
        for t in range(len(x)):
            h = np.where((x[t] == END)[:, None], np.float32(0), h)
            after, *gates = self.step(x[t], h)
            kept.append((h, after, *gates))
            h = after
        states, target = np.concatenate([k[1] for k in kept]), y.ravel()
        group, member = np.divmod(target, PER_CLASS)
        error = np.exp(_log_softmax(states @ self.w["classes"] + self.w["class_bias"]))
        error[np.arange(len(target)), group] -= 1
        slopes["classes"], slopes["class_bias"] = states.T @ error, error.sum(axis=0)
        down = error @ self.w["classes"].T
        for c in np.unique(group):
            rows = np.flatnonzero(group == c)
            error = np.exp(_log_softmax(states[rows] @ self.w["members"][c] + self.w["member_bias"][c]))
            error[np.arange(len(rows)), member[rows]] -= 1
            slopes["members"][c], slopes["member_bias"][c] = states[rows].T @ error, error.sum(axis=0)
            down[rows] += error @ self.w["members"][c].T
        down = down.reshape(len(x), -1, HIDDEN)
        carried, into_all = np.zeros_like(h), np.zeros((*x.shape, 3 * HIDDEN), dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            before, _, keep, reset, new, back = kept[t]
            d = down[t] + carried
            d_new = d * (1 - keep) * (1 - new**2)
            d_keep = d * (before - new) * keep * (1 - keep)
            d_reset = d_new * back * reset * (1 - reset)
            into = np.concatenate([d_keep, d_reset, d_new], axis=1)
            behind = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            into_all[t] = into
            slopes["state"] += before.T @ behind
            carried = (d * keep + behind @ self.w["state"].T) * (x[t] != END)[:, None]
        order = np.argsort(x, axis=None, kind="stable")
        used, first = np.unique(x.ravel()[order], return_index=True)
        slopes["inputs"][used] = np.add.reduceat(into_all.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
        return slopes, h

    def fit(self, stream: np.ndarray, streams: int = 256, rate: float = 0.025) -> None:
        """Truncated backpropagation over a row of documents, cut into parallel streams."""
        streams = max(1, min(streams, len(stream) // (WINDOW + 1)))
        length = (len(stream) - 1) // streams
        x, y = (stream[i:i + streams * length].reshape(streams, length).T for i in (0, 1))
        h = np.zeros((streams, HIDDEN), dtype=np.float32)
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for n, start in enumerate(range(0, length, WINDOW), 1):
            slopes, h = self._slopes(x[start:start + WINDOW], y[start:start + WINDOW], h)
            for k, g in slopes.items():
                g /= streams * WINDOW
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.w[k] -= (rate * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-6)
                              ).astype(np.float32)


@dataclass
class LanguageModel:
    counts: Counts
    network: Network
    fitted_tokens: int = 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Outputs and counts of words; a count of 0 is one that isn't in the shared table."""
        get, none = self.counts.words.get, (-1, 0)
        found = [get(w, none) for w in words.to_pylist()]
        own = np.array([f[0] for f in found], dtype=np.int32)
        ends = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
        by_end = np.array([ending(e) for e in ends.dictionary.to_pylist()], dtype=np.int32)
        return np.where(own < 0, by_end[ends.indices.to_numpy()], own), np.array([f[1] for f in found], dtype=np.int64)

    def token_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Outputs of each text's words, then the end token."""
        for words, numbers, starts in lower_words(texts):
            outputs = self.look_up(words)[0][numbers]
            for a, b in zip(starts[:-1], starts[1:]):
                yield np.append(outputs[a:b], np.int32(END))


def count_words(docs: DataFrame, text: Column) -> tuple[Counts, DataFrame]:
    """Totals and frequent words of all texts, and the table ``word, count``."""
    def count_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, numbers, _ in lower_words(batch.column(0)):
                times = np.bincount(numbers, minlength=len(words))
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(times, pa.int64())], names=["word", "n"])

    words = (docs.select(text.cast("string").alias("text")).mapInArrow(count_some, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("count")).checkpoint(eager=True))
    ends = docs.count()
    sizes = words.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count"))
    least, room = 1 << 62, SHARED_WORDS
    for r in sizes.toLocalIterator():
        room -= r["n"]
        if room < 0:
            break
        least = r["count"]
    common = words.where(F.col("count") >= least).collect()
    common.sort(key=lambda r: (-r["count"], r["word"]))
    shared = {r["word"]: (i if i < OWN_OUTPUTS else -1, r["count"]) for i, r in enumerate(common, 1)}
    row = words.agg(F.sum("count").alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = (row["total"] or 0) + ends, row["distinct"] + (ends > 0)
    counts = Counts(total, distinct, ends, shared, np.zeros(CLASSES * PER_CLASS))
    mass = 10 ** counts.base(0)
    counts.group_mass[OWN_OUTPUTS:] = mass
    groups = words.groupBy(ending_column(F.col("word")).alias("output")).agg(
        F.sum("count").alias("sum"), F.count("*").alias("n")).collect()
    for r in groups:
        counts.group_mass[r["output"]] += (r["sum"] + 0.5 * r["n"]) * 2 * mass
    counts.group_mass[END] = 10 ** counts.base(ends)
    for word, (output, count) in shared.items():
        if output >= 0:
            counts.group_mass[output] = 10 ** counts.base(count)
            counts.group_mass[ending(word)] -= 10 ** counts.base(count)
    counts.group_mass = np.maximum(counts.group_mass, mass)
    return counts, words


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row ``tokens, weights``: the mean of all rows' weights, by their tokens."""
    tokens, total = 0, np.zeros(1)
    for batch in batches:
        for n, row in zip(*(c.to_pylist() for c in batch.columns)):
            tokens, total = tokens + n, total + n * np.frombuffer(row, dtype=np.float32).astype(np.float64)
    if tokens:
        yield pa.RecordBatch.from_arrays(
            [pa.array([tokens], pa.int64()), pa.array([(total / tokens).astype(np.float32).tobytes()], pa.binary())],
            names=["tokens", "weights"])


def train(docs: DataFrame, text: Column, model: LanguageModel) -> None:
    """Fit the network to all ``docs``: copies of it in the tasks, averaged after each round."""
    context, total = docs.sparkSession.sparkContext, model.counts.total
    shared, schema = context.broadcast(model), "tokens long, weights binary"
    rows = docs.select(text.alias("text"))
    # Few texts are read several times; of many, each round reads its part.
    passes = max(1, min(ROUNDS, COPY_TOKENS // total))
    for number in range(passes if passes > 1 else ROUNDS):
        start = context.broadcast(model.network.weights())

        def train_copy(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            network = Network(shared.value.counts.group_mass)
            network.set_weights(start.value)
            stream, size, tokens = [np.array([END])], 0, 0
            for batch in batches:
                for ids in shared.value.token_ids(batch.column(0)):
                    stream.append(ids)
                    size += len(stream[-1])
                    if size >= STREAM_TOKENS:
                        network.fit(np.concatenate(stream))
                        stream, size, tokens = [np.array([END])], 0, tokens + size
            if size:
                network.fit(np.concatenate(stream))
            if tokens + size:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tokens + size], pa.int64()), pa.array([network.weights().tobytes()], pa.binary())],
                    names=["tokens", "weights"])

        part = rows if passes > 1 else rows.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
        copies = part.coalesce(-(-total // COPY_TOKENS)).mapInArrow(train_copy, schema)
        found = copies.repartition(AVERAGING_TASKS).mapInArrow(_average, schema).collect()
        tokens = sum(r["tokens"] for r in found)
        if tokens:
            model.network.set_weights(sum(
                np.frombuffer(r["weights"], dtype=np.float32).astype(np.float64) * (r["tokens"] / tokens) for r in found))
        model.fitted_tokens += tokens


def fit(docs: DataFrame, text: Column) -> tuple[LanguageModel, DataFrame]:
    """Count the words of all ``docs`` and train the network on them."""
    counts, words = count_words(docs, text)
    model = LanguageModel(counts, Network(counts.group_mass))
    if counts.ends:
        train(docs, text, model)
    return model, words


def score(docs: DataFrame, key: Column, text: Column, model: LanguageModel, words: DataFrame) -> DataFrame:
    """Per row its ``key`` and ``n_tokens, n_known, base_score, score``.

    ``words`` is the table of counts that ``fit`` returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ("n_tokens long, n_known long, base_score double, score double, "
              "rare array<struct<word: string, times: long>>")

    @F.arrow_udf(schema)
    def likelihood(texts: pa.Array) -> pa.Array:
        m = shared.value
        c, known, base, network = m.counts, [], [], []
        log_group = np.log10(c.group_mass)
        rare_words, rare_times, offsets, ids = [], [], [0], []
        for words, numbers, starts in lower_words(texts):
            word_outputs, word_counts = m.look_up(words)
            for a, b in zip(starts[:-1], starts[1:]):
                text_words = numbers[a:b]
                outputs = np.append(word_outputs[text_words], np.int32(END))
                found = np.append(word_counts[text_words], c.ends)
                seen = found > 0
                own = outputs < OWN_OUTPUTS
                logs = c.base(found)
                known.append(int(seen.sum()))
                base.append(float(logs[seen].sum()))
                # Within its ending's group, a rare word has its share of the group's mass.
                network.append(float(logs[seen & ~own].sum() - log_group[outputs[~own]].sum()))
                if c.ends == 0:
                    base[-1] += float(c.base(0))
                rare, times = np.unique(text_words[~seen[:-1]], return_counts=True)
                if len(rare):
                    rare_words += words.take(pa.array(rare)).to_pylist()
                    rare_times += times.tolist()
                offsets.append(len(rare_words))
                ids.append(outputs)
        scores = m.network.score(ids) / np.log(10) + np.array(network)
        rare = pa.StructArray.from_arrays(
            [pa.array(rare_words, pa.string()), pa.array(rare_times, pa.int64())], ["word", "times"])
        return pa.StructArray.from_arrays(
            [pa.array([len(i) for i in ids], pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
             pa.array(scores), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare)],
            ["n_tokens", "n_known", "base_score", "score", "rare"])

    keyed = docs.select(key.alias("key"), F.monotonically_increasing_id().alias("row"), likelihood(text).alias("lm"))
    return _with_rare_words(keyed, model.counts, words)


def _with_rare_words(scored: DataFrame, counts: Counts, words: DataFrame) -> DataFrame:
    """Add the words that weren't in the shared table, by their counts."""
    scored = scored.checkpoint(eager=True)
    rare = scored.select("row", F.explode("lm.rare").alias("r")).select("row", "r.word", "r.times")
    size = counts.total + 0.5 * (counts.distinct + 1)
    count = F.coalesce("count", F.lit(0))
    log = F.log10((count + 0.5) / size)
    added = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * log).alias("more_log"))
    known, more = F.coalesce("more_known", F.lit(0)), F.coalesce("more_log", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "key", "lm.n_tokens", (F.col("lm.n_known") + known).alias("n_known"),
        (F.col("lm.base_score") + more).alias("base_score"), (F.col("lm.score") + more).alias("score"))
