"""Passages that several documents share, by compact windows of min-hashes.

A document is its row of five-word shingles, each with a hash. Every stretch of
text has a smallest shingle. All stretches with the same smallest shingle form
one compact window: the span of that shingle in the Cartesian tree of the
hashes. Whatever two documents share of a passage, some ``RUN`` shingles in a
row agree, and so does the smallest of them. Both documents have a window
around it that is at least that long; there is about one for seven words.

Windows meet by their smallest shingle and by the text before or after it, so
that short common phrases don't bring documents together. They do so at several
distances (``REACHES``): documents that share more with each other than with
the rest of a set have a smaller set of their own further on. In each set, every
document is compared with the first one: a set of n documents takes n
comparisons, however large. The two texts are laid side by side, and a passage
is wherever ``SHORTEST`` words in a row agree in at least 80 % of their shingles. Words that only one text has move the rest against each other;
stretches on both sides of them count as one.

Null and empty texts share nothing. A passage that only one document repeats
isn't shared. Rows without an id are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import rows_with_ids
from .bitmap import Bitmap
from .words import hash_words, mix, shingles

WORD = re.compile(r"[^ \t\n\v\f\r]+")
WORDS = 5
SHORTEST = 50
LEAST = 0.8
SPAN = SHORTEST - WORDS + 1
# Shingles in a row that agree in every passage: of SPAN at most 9 differ, and a changed word takes 4 at least, so
# 37 or more lie in three rows at most. The longest has 13.
RUN = 13
# Distance, in shingles, of the text by which windows meet on either side. A row reaches it on one of them.
NEAR = RUN // 2
# Distances at which the documents of a set are told apart further. Those that agree up to the last share a passage.
REACHES = (14, 22, 30, 38, SPAN - 1)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``size`` values in a row, from each place on."""
    done, out = 1, values.copy()
    while done < size and len(out) > 1:
        step = min(done, size - done)
        out[:-step] = pick(out[:-step], out[step:])
        done += step
    return out


def tree_spans(hashes: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of each text's Cartesian tree that span at least ``least`` places.

    Returns their places and how far each reaches to the left and to the right
    before a smaller hash, or the text's edge. Of equal hashes the left one is
    the smaller.
    """
    counts = np.diff(starts)
    text_start, text_end = np.repeat(starts[:-1], counts), np.repeat(starts[1:], counts)
    # A node spans that much if it is the smallest of some stretch of that length.
    lowest = _sliding(hashes, least, np.minimum)
    lowest[np.arange(len(hashes)) + least > text_end] = 0
    padded = np.append(np.zeros(least - 1, dtype=hashes.dtype), lowest)
    places = np.flatnonzero((_sliding(padded, least, np.maximum)[:len(hashes)] >= hashes) & (hashes > 0))
    own, first, last = hashes[places], text_start[places], text_end[places]
    # Smallest hash of the next 1, 2, 4 ... places; both ends are found by halving steps.
    levels = [hashes]
    while (1 << len(levels)) <= counts.max(initial=1):
        half, level = 1 << (len(levels) - 1), levels[-1].copy()
        np.minimum(level[:-half], levels[-1][half:], out=level[:-half])
        levels.append(level)
    left, right = np.zeros(len(places), dtype=np.int64), np.zeros(len(places), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step, level = 1 << k, levels[k]
        at = places + right + 1
        right += step * ((at + step <= last) & (level[np.minimum(at, len(hashes) - 1)] >= own))
        at = places - left - step
        left += step * ((at >= first) & (level[np.maximum(at, 0)] > own))
    keep = left + right + 1 >= least
    return places[keep], left[keep], right[keep]


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Compact windows of some texts: all shingles, where each text begins, and each window's text, place and value."""
    for first, words, starts in hash_words(texts):
        found, where = shingles(words, starts, WORDS)
        text = np.repeat(np.arange(len(where) - 1), np.diff(where))
        order = mix(found + np.uint64(1))
        at, _, _ = tree_spans(order, where, RUN)
        yield found, where, first + text[at], at, order[at]


def _once(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that a text has once, in order of their hashes, and their places."""
    places = np.argsort(a)
    found = a[places]
    border = np.ones(len(a) + 1, dtype=bool)
    border[1:-1] = found[1:] != found[:-1]
    once = border[:-1] & border[1:]
    return found[once], places[once]


def common_runs(a: np.ndarray, b: np.ndarray, shifts: list[int]) -> list[tuple[int, int, int]]:
    """Runs of equal shingles ``first, end, shift``: place ``i`` of ``a`` equals ``i - shift`` of ``b``.

    Besides the given shifts, those count at which several shingles agree that
    each text has once: where words were put in or left out, the shift changes.
    """
    (x, at), (y, by) = _once(a), _once(b)
    near = np.searchsorted(y, x)
    i = np.flatnonzero(y[np.minimum(near, len(y) - 1)] == x) if len(y) else near[:0]
    moved, times = np.unique(at[i] - by[near[i]], return_counts=True)
    out = []
    for shift in {*shifts, *moved[times >= WORDS].tolist()}:
        start, end = max(0, shift), min(len(a), len(b) + shift)
        if start < end:
            same = np.zeros(end - start + 2, dtype=np.int8)
            same[1:-1] = a[start:end] == b[start - shift:end - shift]
            edges = np.diff(same)
            out += [(start + p, start + q, shift) for p, q in
                    zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())]
    return sorted(out)


def promising(runs: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, int]]:
    """Runs without those that can't add to a passage, in a text of ``size`` shingles.

    Around each place of a passage enough shingles agree at one shift or another.
    """
    agree = np.zeros(size + 1, dtype=np.int64)
    edges = np.array([r[:2] for r in runs], dtype=np.int64).reshape(-1, 2)
    np.add.at(agree, edges[:, 0], 1)
    np.add.at(agree, edges[:, 1], -1)
    sums = np.append(0, np.cumsum(np.cumsum(agree)[:-1] > 0))
    # A passage's first and last shingles may lie up to a fifth of its length apart from the rest.
    span = min(SPAN, size)
    dense = np.zeros(size + 1, dtype=np.int64)
    starts = np.flatnonzero(sums[span:] - sums[:-span] >= (2 * LEAST - 1) * span)
    np.add.at(dense, starts, 1)
    np.add.at(dense, starts + span, -1)
    inside = np.append(0, np.cumsum(np.cumsum(dense)[:-1] > 0))
    out, covered = [], 0
    # Repeated text agrees at very many shifts. What lies within a passage at one of them needs no other.
    order = sorted(zip(runs, (inside[edges[:, 1]] > inside[edges[:, 0]]).tolist()), key=lambda r: (r[0][0], -r[0][1]))
    for run, some in order:
        if some and run[1] > covered:
            out.append(run)
            if run[1] - run[0] >= SPAN:
                covered = run[1]
    return out


def chains(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int, int]]]:
    """Runs that follow each other in both texts, as ``first, end, shift, column``.

    ``column`` is the run's place when both texts are laid side by side, with
    room for words that only one of them has. A gap as long as a passage parts chains.
    """
    done, going = [], []
    for first, end, shift in runs:
        best = None
        still = []
        for chain in going:
            _, last, by, _ = chain[-1]
            if first - last > SPAN:
                done.append(chain)
                continue
            still.append(chain)
            # A word put in beside its like lets runs overlap by a little.
            start = max(first, last, last - by + shift)
            gap = max(start - last, start - shift - (last - by))
            if start - first <= WORDS and start < end and gap <= SPAN and (best is None or gap < best[0]):
                best = gap, start, chain
        going = still
        if best is None:
            going.append([(first, end, shift, 0)])
        else:
            gap, start, chain = best
            before, last, _, column = chain[-1]
            chain.append((start, end, shift, column + last - before + gap))
    return done + going


def common_stretches(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Where two rows of shingles agree: first place and end in one, then in the other."""
    out = []
    for chain in chains(runs):
        first, end, _, column = chain[-1]
        size = column + end - first
        if size < SPAN:
            continue
        same, place, shift_at = np.zeros(size, dtype=bool), np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for first, end, shift, column in chain:
            part = slice(column, column + end - first)
            same[part], place[part], shift_at[part] = True, np.arange(first, end), shift
        sums = np.append(0, np.cumsum(same))
        # The longer stretch bridges a gap between two sides that are each too short alone.
        dense = np.zeros(size + 1, dtype=np.int64)
        for span in (SPAN, 2 * SPAN):
            if size >= span:
                starts = np.flatnonzero(sums[span:] - sums[:-span] >= LEAST * span)
                np.add.at(dense, starts, 1)
                np.add.at(dense, starts + span, -1)
        inside = np.diff(np.concatenate([[0], np.cumsum(dense)[:-1] > 0, [0]]).astype(np.int8))
        for i, j in zip(np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)):
            agreed = i + np.flatnonzero(same[i:j])
            p, q = int(place[agreed[0]]), int(place[agreed[-1]]) + 1
            r, t = p - int(shift_at[agreed[0]]), q - int(shift_at[agreed[-1]])
            if min(q - p, t - r) >= SPAN:
                out.append((p, q, r, t))
    return out


def _shingle_rows(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for _, words, starts in hash_words(texts):
        found, where = shingles(words, starts, WORDS)
        out += [found[i:j] for i, j in zip(where[:-1], where[1:])]
    return out


def joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order, those that overlap as one."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def by_first_holder(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Passages of one document, from spans with the document ``other`` that holds them.

    Spans are joined only if the same document holds them. Those that lie
    within passages of earlier holders are left out.
    """
    holders: dict[int, list[tuple[int, int]]] = {}
    for s in spans:
        holders.setdefault(s["other"], []).append((s["start"], s["end"]))
    out, earlier = [], []
    for other in sorted(holders):
        new = [p for p in joined(holders[other])
               if not any(e["start"] <= p["start"] and p["end"] <= e["end"] for e in earlier)]
        out += [p | {"other": other} for p in new]
        if new:
            earlier = joined([(p["start"], p["end"]) for p in earlier + new])
    return out


def _passages(spans: Column) -> Column:
    """``by_first_holder`` as a column."""

    @F.arrow_udf("array<struct<start: int, end: int, other: bigint>>")
    def passages(rows: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("other", pa.int64())]))
        return pa.array([by_first_holder(s) for s in rows.to_pylist()], kind)

    return passages(spans)


def _shared_words(text: Column, other: Column, shifts: Column) -> Column:
    """Word spans that two texts share, which meet at the given shifts: a column ``struct<own, others>``."""
    spans = "array<struct<start: int, end: int>>"

    @F.arrow_udf(f"own {spans}, others {spans}")
    def shared_words(one: pa.Array, two: pa.Array, moved: pa.Array) -> pa.Array:
        own, others = [], []
        for a, b, by in zip(_shingle_rows(one), _shingle_rows(two), moved.to_pylist()):
            found = common_stretches(promising(common_runs(a, b, by), len(a)))
            own.append(joined([(i, j + WORDS - 1) for i, j, _, _ in found]))
            others.append(joined([(i, j + WORDS - 1) for _, _, i, j in found]))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(own, kind), pa.array(others, kind)], ["own", "others"])

    return shared_words(text, other, shifts)


def _side_keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Both sides of every window: its text, its place there, the key by which it meets others, and the text further on."""
    for found, where, text, at, value in _windows(texts):
        first = np.searchsorted(where, at, side="right") - 1
        for sign in (-1, 1):
            there = at[:, None] + sign * np.array([NEAR, *REACHES])
            within = (there >= where[first][:, None]) & (there < where[first + 1][:, None])
            around = np.where(within, found[np.where(within, there, 0)], np.uint64(0))
            some = within[:, 0]
            key = mix(mix(value[some] + np.uint64(sign + 2)) + around[some, 0])
            yield text[some], (at - where[first])[some], key, around[some, 1:]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, key`` of both sides of every window."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for text, _, key, _ in _side_keys(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array(key.view(np.int64))], names=["id", "key"])


def candidates(docs: DataFrame) -> DataFrame:
    """Pairs of documents to lay side by side: ``id, other, shifts``. ``docs`` has ``id, text``."""
    # Most windows have a key of their own; they don't leave their task.
    repeated = docs.sparkSession.sparkContext.broadcast(Bitmap(
        docs.mapInArrow(_keys, "id long, key long")
        .groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")))
    further = [f"c{i}" for i in range(len(REACHES))]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for text, place, key, around in _side_keys(batch.column(1)):
                some = repeated.value.has(key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text[some]]), pa.array(place[some].astype(np.int32)), pa.array(key[some].view(np.int64)),
                     *[pa.array(c.astype(np.uint16).view(np.int16)) for c in around[some].T]],
                    names=["id", "place", "key", *further])

    # One order serves the sets of every reach, as each lies within the one before.
    met = docs.mapInArrow(meet, "id long, place int, key long, " + ", ".join(f"{c} short" for c in further)).repartition(
        "key").sortWithinPartitions("key", *further)
    firsts = [F.min(F.struct("id", "place")).over(Window.partitionBy("key", *further[:i])) for i in range(len(further) + 1)]
    return (
        met.select("id", "place", F.array_distinct(F.array(*firsts)).alias("firsts"))
        .select("id", "place", F.explode("firsts").alias("f")).where(F.col("id") != F.col("f.id"))
        .groupBy("id", F.col("f.id").alias("other"))
        .agg(F.collect_set((F.col("place") - F.col("f.place")).cast("int")).alias("shifts"))
    )


def find(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Shared passages: ``doc_id, first_word, end_word, first_doc_id``, one row per passage of a document.

    Words are numbered from 0; ``end_word`` is the one after the last.
    ``first_doc_id`` is the smallest id found to hold the passage; it equals
    ``doc_id`` where the passage should stay if it is to be kept once. Passages
    of one document may overlap if their first holders differ; a word should go
    if any passage around it has an earlier holder.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    pairs = candidates(rows).checkpoint(eager=True)
    wanted = pairs.select("id").union(pairs.select("other")).distinct()
    known = rows_with_ids(rows, wanted, "id")
    shared = (
        pairs.join(known, "id")
        .join(known.select(F.col("id").alias("other"), F.col("text").alias("others")), "other")
        .select("id", "other", _shared_words(F.col("text"), F.col("others"), F.col("shifts")).alias("s"))
        .where(F.size("s.own") > 0).checkpoint(eager=True)
    )
    both = shared.select("id", "other", F.explode("s.own").alias("p")).union(
        shared.select("other", "other", F.explode("s.others").alias("p"))).select("id", "p.start", "p.end", "other")
    spans = F.collect_set(F.struct("start", "end", "other"))
    return both.groupBy("id").agg(spans.alias("spans")).select(
        F.col("id").alias("doc_id"), F.explode(_passages(F.col("spans"))).alias("p")).select(
        "doc_id", F.col("p.start").alias("first_word"), F.col("p.end").alias("end_word"),
        F.col("p.other").alias("first_doc_id"))


def cut(text: Column, passages: Column) -> Column:
    """``text`` without the words of ``passages``, an array of ``struct<start, end>``.

    White space around the rest stays as it was, but none is left at either end.
    """

    @F.arrow_udf("string")
    def cut_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, cuts in zip(texts.to_pylist(), spans.to_pylist()):
            if t is not None and cuts:
                words = [m.span() for m in WORD.finditer(t)]
                parts, at = [], 0
                for c in joined([(c["start"], c["end"]) for c in cuts]):
                    parts.append(t[at:words[c["start"]][0]])
                    at = words[c["end"] - 1][1]
                t = "".join([*parts, t[at:]]).strip()
            out.append(t)
        return pa.array(out, pa.string())

    return cut_passages(text, passages)
