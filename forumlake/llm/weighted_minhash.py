"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is its five-word shingles, weighted by how often each occurs
(1 + log of the count). Every shingle sends arrivals to the places of the
signature at the pace of its weight, and a place keeps the shingle that comes
first. Arrivals later than the last place's first one can't count, so most
shingles stop after one or two. Two documents agree in a place with a
probability equal to their probability Jaccard similarity.

Some places are cut into bands; documents with an equal band share a bucket.
All members of a bucket are first compared with one of them, the one that meets
most other documents, first by signature, then exactly by their texts. That
joins most copies into groups. Then all pairs of a bucket's members that are in
different groups are compared by signature, in blocks of bounded size, and those
that may be alike exactly by their texts: first the likeliest pair of any two
groups, then all pairs whose groups are still apart. So no similar pair of a
bucket is left between two groups.

Documents of equal words (but for case and white space) are merged first, and
their number costs nothing. Linked documents form groups through chains; the
smallest id of a group is its label. Documents with a null or empty text are
alike to none. Shorter texts than five words are one shingle. Repeated ids
should be avoided: rows that share one also share its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.graph import connected_components

from .batches import rows_with_ids
from .words import hash_words, mix, shingles

WORDS = 5
LEAST = 0.8
PLACES = 64
ROWS = 4
# Places of the longer signatures that tell which pairs between two groups are worth reading.
LONG = 1024
# Members of a bucket that are compared with each other, or with as many others, at a time.
BLOCK = 10_000


def least_alike(places: int) -> float:
    """Signatures less alike are set aside without reading texts: five standard deviations below the threshold."""
    return LEAST - 5 * (LEAST * (1 - LEAST) / places) ** 0.5


def weigh(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their weights, ordered by text and hash."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], text[at], 1 + np.log(np.diff(np.append(at, len(hashes))))


def signatures(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int,
               places: int = PLACES) -> np.ndarray:
    """ProbMinHash signature of each text, one row of shingle hashes each; ``text`` is in order."""
    best = np.full(texts * places, np.inf)
    winner = np.zeros(texts * places, dtype=np.uint64)
    time, drawn = np.zeros(len(hashes)), hashes
    while len(hashes):
        drawn = mix(drawn + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        place = text * places + (mix(drawn) % np.uint64(places)).astype(np.int64)
        np.minimum.at(best, place, time)
        first = best[place] == time
        winner[place[first]] = hashes[first]
        new = np.append(True, text[1:] != text[:-1])
        latest = best.reshape(texts, places)[text[new]].max(axis=1)
        going = time < latest[np.cumsum(new) - 1]
        hashes, text, weight, time, drawn = (v[going] for v in (hashes, text, weight, time, drawn))
    return winner.reshape(texts, places)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets, given as sorted hashes and weights."""
    keys = np.union1d(a[0], b[0])
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, a[0])] = a[1]
    y[np.searchsorted(keys, b[0])] = b[1]
    with np.errstate(divide="ignore"):
        order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    both = (x > 0) & (y > 0)
    rest_x, past_y = x[::-1].cumsum()[::-1], y.cumsum() - y
    return float((1 / (rest_x[both] / x[both] + past_y[both] / y[both])).sum())


def _weighted(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingles of each text, with weights."""
    out = []
    for _, words, starts in hash_words(texts):
        found, where = shingles(words, starts, WORDS)
        count = len(starts) - 1
        hashes, text, weight = weigh(found, np.repeat(np.arange(count), np.diff(where)))
        cuts = np.searchsorted(text, np.arange(count + 1))
        out += [(hashes[i:j], weight[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    return out


def sign(text: Column) -> Column:
    """``struct<words, check, bands, places>``: two hashes of all words, band keys, short signature."""

    @F.arrow_udf("words long, check long, bands array<long>, places binary")
    def sign_texts(texts: pa.Array) -> pa.Array:
        parts = []
        for _, words, starts in hash_words(texts):
            count = len(starts) - 1
            found, where = shingles(words, starts, WORDS)
            places = signatures(*weigh(found, np.repeat(np.arange(count), np.diff(where))), count)
            bands = np.zeros((count, PLACES // ROWS), dtype=np.uint64)
            for i in range(ROWS):
                bands = mix(bands + places[:, i::ROWS]) + np.arange(PLACES // ROWS, dtype=np.uint64)
            position = (np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))).astype(np.uint64)
            sums = [np.append(np.uint64(0), np.cumsum(mix(words + mix(position + np.uint64(seed)))))
                    for seed in (1, 1 << 40)]
            whole = [s[starts[1:]] - s[starts[:-1]] for s in sums]
            some = np.diff(starts) > 0
            parts.append((some, *whole, bands, places.astype(np.uint8)))
        if not parts:
            return pa.array([], pa.struct([("words", pa.int64()), ("check", pa.int64()),
                                           ("bands", pa.list_(pa.int64())), ("places", pa.binary())]))
        some, words, check, bands, places = (np.concatenate(p) for p in zip(*parts))
        lists = pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1],
                                         bands.ravel().view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(words.view(np.int64), mask=~some), pa.array(check.view(np.int64)), lists,
             pa.array([p.tobytes() for p in places], pa.binary())],
            ["words", "check", "bands", "places"])

    return sign_texts(text)


def _alike(a: Column, b: Column) -> Column:
    """Share of places in which two short signatures agree."""

    @F.arrow_udf("double")
    def agreement(one: pa.Array, other: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), dtype=np.uint8).reshape(-1, PLACES) for v in (one, other))
        return pa.array((x == y).mean(axis=1))

    return agreement(a, b)


def _similarity(a: Column, b: Column) -> Column:
    """Exact probability Jaccard similarity of two text columns."""

    @F.arrow_udf("double")
    def similarity(one: pa.Array, other: pa.Array) -> pa.Array:
        # The same text stands in many pairs.
        texts = pa.concat_arrays([one, other]).dictionary_encode()
        weighted, at = _weighted(texts.dictionary), texts.indices.to_pylist()
        return pa.array([probability_jaccard(weighted[i], weighted[j]) for i, j in zip(at[:len(one)], at[len(one):])],
                        pa.float64())

    return similarity(a, b)


def _long_signature(text: Column) -> Column:
    """A byte for each of ``LONG`` places."""

    @F.arrow_udf("binary")
    def sign_texts(texts: pa.Array) -> pa.Array:
        out = []
        for _, words, starts in hash_words(texts):
            count = len(starts) - 1
            found, where = shingles(words, starts, WORDS)
            places = signatures(*weigh(found, np.repeat(np.arange(count), np.diff(where))), count, LONG)
            out += [p.tobytes() for p in places.astype(np.uint8)]
        return pa.array(out, pa.binary())

    return sign_texts(text)


def _between_groups(members: pa.Table) -> pa.Table:
    """Pairs ``id, other, alike`` of one bucket's members from different groups whose signatures are alike enough.

    ``members`` has ``id, component, part, places``. If they are of two parts, only pairs of one and the other count.
    """
    component = members["component"].to_numpy()
    _, which, sizes = np.unique(component, return_inverse=True, return_counts=True)
    # The largest group comes last: its members need no turn of their own.
    order = np.lexsort((which, sizes[which]))
    ids, part, component = members["id"].to_numpy()[order], members["part"].to_numpy()[order], component[order]
    places = np.frombuffer(b"".join(members["places"].to_pylist()), dtype=np.uint8).reshape(-1, LONG)[order]
    two_parts = part.min() != part.max()
    found = [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)]
    for i in range(len(ids) - sizes.max()):
        others = component[i + 1:] != component[i]
        if two_parts:
            others &= part[i + 1:] != part[i]
        at = i + 1 + np.flatnonzero(others)
        alike = np.count_nonzero(places[at] == places[i], axis=1) / LONG
        at, alike = at[alike >= least_alike(LONG)], alike[alike >= least_alike(LONG)]
        found.append((np.minimum(ids[at], ids[i]), np.maximum(ids[at], ids[i]), alike))
    return pa.table(dict(zip(("id", "other", "alike"), (np.concatenate(v) for v in zip(*found)))))


def _similar(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``id, other``) whose texts are similar."""
    known = rows_with_ids(texts, pairs.select("id").union(pairs.select("other")).distinct(), "id")
    return (
        pairs.join(known, "id").join(known.select(F.col("id").alias("other"), F.col("text").alias("others")), "other")
        .where(_similarity(F.col("text"), F.col("others")) >= LEAST - 1e-9).select("id", "other")
        .checkpoint(eager=True)
    )


def _with_groups(rows: DataFrame, links: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with the group of each id column under a new name; an id without a link is a group of its own."""
    labels = connected_components(links, [], "id", "other")
    for column, name in columns.items():
        rows = rows.join(labels.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left")
        rows = rows.withColumn(name, F.coalesce(name, column))
    return rows


def similar_pairs(texts: DataFrame, signed: DataFrame) -> DataFrame:
    """Links ``id, other`` that connect all similar documents.

    ``texts`` has ``id, text``; ``signed`` has ``id, bands, places``, a row for each distinct text.
    """
    signatures_of = signed.select("id", "places")
    entries = signed.select("id", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = entries.join(sizes, "bucket").checkpoint(eager=True)

    meetings = shared.groupBy("id").agg(F.sum("n").alias("meetings"))
    middle = shared.join(meetings, "id").groupBy("bucket").agg(
        F.max(F.struct("meetings", (-F.col("id")).alias("id"))).alias("most")).select("bucket", (-F.col("most.id")).alias("other"))
    near_middle = (
        shared.join(middle, "bucket").where("id != other").select("id", "other").distinct()
        .join(signatures_of, "id")
        .join(signatures_of.select(F.col("id").alias("other"), F.col("places").alias("others")), "other")
        .where(_alike(F.col("places"), F.col("others")) >= least_alike(PLACES)).select("id", "other").checkpoint(eager=True)
    )
    links = _similar(texts, near_middle)

    grouped = _with_groups(shared, links, {"id": "component"}).checkpoint(eager=True)
    apart = grouped.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    unsettled = grouped.join(apart.select("bucket"), "bucket", "left_semi").checkpoint(eager=True)
    long_signatures = rows_with_ids(texts, unsettled.select("id").distinct(), "id").select(
        "id", _long_signature(F.col("text")).alias("places"))
    parts = F.ceil(F.col("n") / BLOCK)
    members = (
        unsettled.join(long_signatures, "id")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts))
        .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("bucket", F.least("part", "_with").alias("one"), F.greatest("part", "_with").alias("two"),
                "id", "component", "part", "places")
    )
    pairs = (
        members.groupBy("bucket", "one", "two").applyInArrow(_between_groups, "id long, other long, alike double")
        .distinct().join(near_middle.select(F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")),
                         ["id", "other"], "left_anti").checkpoint(eager=True)
    )
    for likeliest in (True, False):
        pairs = _with_groups(pairs.select("id", "other", "alike"), links, {"id": "a", "other": "b"}).where(
            "a != b").checkpoint(eager=True)
        if pairs.isEmpty():
            break
        tried = pairs
        if likeliest:
            tried = pairs.groupBy(F.least("a", "b"), F.greatest("a", "b")).agg(
                F.max(F.struct("alike", "id", "other")).alias("p")).select("p.id", "p.other")
        links = links.unionByName(_similar(texts, tried.select("id", "other")))
    return links


def group(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document ``doc_id, group_id, kept``; ``kept`` marks the smallest id of a group."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = rows.select("id", sign(F.col("text")).alias("s")).select("id", "s.*").checkpoint(eager=True)
    distinct = signed.where("words is not null and id is not null").groupBy("words", "check").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("places").alias("places")
    ).checkpoint(eager=True)
    links = similar_pairs(rows, distinct.select("id", "bands", "places"))
    labels = connected_components(links, [], "id", "other").withColumnRenamed("node", "id")
    per_text = distinct.join(labels, "id", "left").select(
        "words", "check", F.coalesce("component", "id").alias("group_id"))
    return signed.select("id", "words", "check").join(per_text, ["words", "check"], "left").select(
        F.col("id").alias("doc_id"), F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce(F.col("id") == F.col("group_id"), F.lit(True)).alias("kept"))
