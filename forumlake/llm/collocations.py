"""Phrases whose words occur together more often than apart.

The work runs on sorted streams of phrase counts. In prefix order a phrase
comes right after the phrases that it begins with, so one pass over the stream
has the counts of all its first parts at hand, and the next row shows whether
the phrase always goes on in the same way. Suffix order, the same with words
reversed, gives the last parts and what always stands before. Both streams are
then joined in lockstep.

Only phrases that occur often enough are counted as words. Three passes before
find out which can be, from short hashes: first words, then pairs of frequent
words, then longer phrases of frequent pairs. What is frequent enough goes to
the tasks as a bitmap of fixed size. Phrases that share a hash or a bit with a
frequent one are counted, too, and drop out by their counts, so neither ever
changes the result.

Counts are per language. Null texts have no words; repeated rows count as often
as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.topk import top_k_per_group

from .bitmap import Bitmap
from .words import BASE, CHUNK, hash_spans, mix

UNKNOWN = "und"
LONGEST = 5
# The part of a hash that is counted; half of what is shuffled are these keys.
KEY = np.uint64((1 << 40) - 1)

BREAK, SPACE = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
SPACE[[*b" \t"]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of some texts in a row."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    # Number of each word's text, its hash within that text's language, and whether the next word follows in the same piece.
    text: np.ndarray
    hashes: np.ndarray
    joined: np.ndarray


def split_words(texts: pa.Array, langs: np.ndarray) -> Iterator[Words]:
    """Words of many texts, some texts at a time; ``langs`` has a hash of each text's language."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        starts, part = offsets[first:last + 1] - offsets[first], LOWER[data[offsets[first]:offsets[last]]]
        stop = BREAK[part]
        letter = ~(stop | SPACE[part])
        inner = np.append(False, letter[:-1]) if len(letter) else letter
        inner[starts[:-1][starts[:-1] < len(part)]] = False
        begins = np.flatnonzero(letter & ~inner)
        outer = np.append(letter[1:], False) if len(letter) else letter
        outer[starts[1:][starts[1:] > 0] - 1] = False
        ends = np.flatnonzero(letter & ~outer) + 1
        text = first + np.searchsorted(starts, begins, side="right") - 1
        piece = np.cumsum(stop)[begins]
        joined = np.zeros(len(begins), dtype=bool)
        joined[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        yield Words(part, begins, ends, text, mix(hash_spans(part, begins, ends) + langs[text]), joined)
        first = last


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one; the last has none and gets 0."""
    return np.append(mix(hashes[:-1] * np.uint64(BASE) + hashes[1:]), np.uint64(0))[:len(hashes)]


def _texts(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, list[str]]:
    """Texts of a batch, and hashes and names of their languages."""
    langs = batch.column("lang").to_pylist()
    return batch.column("text"), np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.uint64), langs


def _count_hashes(docs: DataFrame, choose: Callable[[Words], np.ndarray]) -> DataFrame:
    """Counts ``key, n`` of the hashes that ``choose`` takes from words in a row; 0 stands for none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hashes, _ = _texts(batch)
            found = [choose(w) for w in split_words(texts, hashes)]
            if found:
                keys = np.concatenate(found)
                keys, n = np.unique(keys[keys != 0] & KEY, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _phrases(w: Words, often: Bitmap, together: Bitmap, longer: Bitmap | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases that may be frequent, by size: the size, each one's first word and its hash.

    The bitmaps have frequent words, pairs and, if known, longer phrases.
    """
    known = often.has(w.hashes)
    goes_on = w.joined & known & together.has(pair_hashes(w.hashes))
    at, key = np.flatnonzero(known), w.hashes[known]
    yield 1, at, key
    for size in range(2, LONGEST + 1):
        going = goes_on[at + size - 2]
        at, key = at[going], key[going]
        key = mix(key * np.uint64(BASE) + w.hashes[at + size - 1])
        if longer and size > 2:
            frequent = longer.has(key)
            at, key = at[frequent], key[frequent]
        yield size, at, key


def count_phrases(docs: DataFrame, text: Column, lang: Column, rarest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words that occur ``rarest`` times or more, and the number of all words.

    Returns ``lang, words, n`` and ``lang, total``.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(text.alias("text"), F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"))

    def frequent(choose: Callable[[Words], np.ndarray]) -> Broadcast:
        return context.broadcast(Bitmap(_count_hashes(rows, choose).where(F.col("n") >= rarest)))

    often = frequent(lambda w: w.hashes)

    def pairs(w: Words) -> np.ndarray:
        known = often.value.has(w.hashes)
        return np.where(w.joined & known & np.append(known[1:], False)[:len(known)], pair_hashes(w.hashes), np.uint64(0))

    together = frequent(pairs)
    longer = frequent(lambda w: np.concatenate([key for size, _, key in _phrases(w, often.value, together.value) if size > 2]))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hashes, langs = _texts(batch)
            for w in split_words(texts, hashes):
                spelled, spelling = pa.array([], pa.string()), np.zeros(len(w.hashes), dtype=np.int64)
                # All words of a language count as its empty phrase.
                of, n = np.unique(w.text, return_counts=True)
                yield _counted(langs, of, spelled, np.zeros((len(of), 0), dtype=np.int64), n)
                for size, at, key in _phrases(w, often.value, together.value, longer.value):
                    if size == 1:
                        # Each distinct word is read from the text once.
                        _, first, spelling[at] = np.unique(key, return_index=True, return_inverse=True)
                        spelled = pa.array([w.data[b:e].tobytes().decode() for b, e in
                                            zip(w.begins[at[first]].tolist(), w.ends[at[first]].tolist())], pa.string())
                    _, chosen, n = np.unique(key, return_index=True, return_counts=True)
                    yield _counted(langs, w.text[at[chosen]], spelled, spelling[at[chosen][:, None] + np.arange(size)], n)

    counts = rows.mapInArrow(spell, "lang string, words array<string>, n long").groupBy("lang", "words").agg(
        F.sum("n").alias("n")).where((F.col("n") >= rarest) | (F.size("words") == 0)).checkpoint(eager=True)
    return counts.where(F.size("words") > 0), counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))


def _counted(langs: list[str], text: np.ndarray, spelled: pa.Array, words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows ``lang, words, n`` of phrases of one size; ``words`` has the place of each word in ``spelled``."""
    starts = np.arange(len(words) + 1, dtype=np.int32) * words.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array([langs[i] for i in text.tolist()], pa.string()),
         pa.ListArray.from_arrays(starts, spelled.take(pa.array(words.ravel()))), pa.array(n)],
        names=["lang", "words", "n"])


def _stream(counts: DataFrame, order: Column, parts: str, goes_on: str) -> DataFrame:
    """The counts in the order of ``order``, with those of each phrase's beginnings and whether it always goes on alike.

    ``parts`` has the counts of the first word, the first two and so on; ``order`` is the phrase's words or their reverse.
    """
    rows = counts.withColumn("_order", order).withColumn("_size", F.size("words"))
    line = Window.partitionBy("lang", F.col("_order")[0]).orderBy("_order")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longer = F.lead("_order").over(line)
    return rows.select(
        "lang", "words", "n",
        F.array(*[F.last(F.when(F.col("_size") == k, F.col("n")), ignorenulls=True).over(so_far)
                  for k in range(1, LONGEST)]).alias(parts),
        F.coalesce((F.lead("n").over(line) == F.col("n")) & (F.slice(longer, F.lit(1), F.col("_size")) == F.col("_order")),
                   F.lit(False)).alias(goes_on))


def rank(counts: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """The best phrases, as ``find`` returns them, from what ``count_phrases`` returns."""
    first = _stream(counts, F.col("words"), "first_parts", "same_after")
    last = _stream(counts, F.reverse("words"), "last_parts", "same_before").select("lang", "words", "last_parts", "same_before")
    rows = (
        first.where((F.size("words") > 1) & ~F.col("same_after")).hint("merge")
        .join(last.where("not same_before"), ["lang", "words"])
        .join(totals, "lang")
    )
    # Products may have 33 digits.
    worst = F.expr("""
        array_min(transform(sequence(1, size(words) - 1), k -> struct(
            (cast(n as decimal(18, 0)) * cast(total as decimal(17, 0)) * 1000BD)
                div (cast(first_parts[k - 1] as decimal(18, 0)) * cast(last_parts[size(words) - k - 1] as decimal(18, 0))) as score,
            k, first_parts[k - 1] as l, last_parts[size(words) - k - 1] as r)))""")
    scored = rows.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"),
                         F.col("total").alias("n"), worst.alias("w"))
    best = top_k_per_group(scored.select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score"), ["lang"],
                           [F.desc("score"), F.desc("a"), F.asc("phrase")], most, ["phrase"])
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def find(docs: DataFrame, text: Column, lang: Column, rarest: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased from A to Z, cut into pieces at punctuation and line
    ends, and the pieces into words at blanks and tabs. Phrases have 2 to
    ``LONGEST`` words and occur ``rarest`` times or more (``a``). Cut in two,
    with parts that occur ``l`` and ``r`` times among ``n`` words, a phrase
    scores 1000 a n / (l r), rounded down; its worst cut counts, of equals the
    first. Phrases that are always part of the same longer one are left out.
    Texts without a language count as ``und``.
    """
    return rank(*count_phrases(docs, text, lang, rarest), most)
