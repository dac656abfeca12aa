"""Near-duplicate vectors by product quantisation, with exact links.

Vectors are dealt into lists by their nearest centre, and what remains after
the centre is coded subspace by subspace. Each vector is compared with its own
list and with every list whose border is near enough to hold a neighbour
(``BORDER``). Distances to coded vectors are looked up in small tables; the
coding error of each vector is stored, so a pair is set aside only if it can't
reach the threshold. The rest is decided by the exact cosine in double
precision.

Work is dealt out in cells of bounded size: a crowded list is cut into blocks,
and the vectors visiting a block are dealt over as many tasks as they need.
Tasks return one row for each vector with links, never pairs: its number of
links and one member of its local group. Equal vectors are compared once and
counted as often as they occur.

Centres and codes are fitted on a bounded sample of ``FIT_VECTORS``; every
vector is indexed and looked up. Pairs within one list are all found; of pairs
at the threshold that lie in two lists about one in 400 is missed with vectors
in all directions, and fewer the closer the pair.

Vectors of different sizes are searched apart. Those that are null or all zero,
or that hold null, NaN or infinite components, link with nothing and form their
own group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.graph import connected_components

from .sampling import sample_share

FIT_VECTORS = 12_000
VECTORS_PER_LIST = 1000
MOST_LISTS = 1024
BLOCK = 2000
VISITORS = 8000
SUBSPACE = 8
CODES = 128
# How far beyond the border of another list's cell a neighbour is looked for,
# in standard deviations of a random step of the threshold's length.
BORDER = 2.8


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters of ``x``."""
    rng = np.random.default_rng(5)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = _nearest(x, centres)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(x[order], first, axis=0)
        centres[used] = sums / np.diff([*first, len(x)])[:, None]
    return centres


@dataclass
class Codebook:
    """Centres of the lists, and of each subspace of what remains."""

    centres: np.ndarray
    parts: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> Codebook:
        centres = _means(x, lists)
        rest = x - centres[_nearest(x, centres)]
        parts = np.array_split(np.arange(x.shape[1]), max(1, x.shape[1] // SUBSPACE))
        return cls(centres, parts, [_means(rest[:, p], CODES) for p in parts])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        own = _nearest(x, self.centres)
        rest = x - self.centres[own]
        codes = np.stack([_nearest(rest[:, p], c) for p, c in zip(self.parts, self.codes)], axis=1)
        error = np.sqrt(sum(((rest[:, p] - c[codes[:, i]]) ** 2).sum(axis=1)
                            for i, (p, c) in enumerate(zip(self.parts, self.codes))))
        return own, codes.astype(np.uint8), error

    def later_lists(self, x: np.ndarray, own: np.ndarray, step: float) -> list[np.ndarray]:
        """For each vector the lists after its own whose cells begin within ``step``."""
        far = (self.centres**2).sum(axis=1) - 2 * x @ self.centres.T
        between = np.sqrt(np.maximum(((self.centres[:, None] - self.centres[None]) ** 2).sum(axis=2), 1e-12))
        margin = (far - far[np.arange(len(x)), own][:, None]) / (2 * between[own])
        near = (margin <= step) & (np.arange(len(self.centres)) > own[:, None])
        return [np.flatnonzero(row) for row in near]

    def distances(self, x: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from vectors to the coded vectors of a list, by table lookup."""
        rest = x - self.centres[home]
        total = np.zeros((len(x), len(codes)), dtype=np.float32)
        for i, (p, c) in enumerate(zip(self.parts, self.codes)):
            table = ((rest[:, p][:, None] - c[None]) ** 2).sum(axis=2).astype(np.float32)
            total += table[:, codes[:, i]]
        return total


def _unit(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of length one, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _links(a: np.ndarray, b: np.ndarray, maybe: np.ndarray, least: float) -> np.ndarray:
    """Which of the pairs that ``maybe`` allows have at least this cosine."""
    if maybe.mean() > 0.1:
        return maybe & (a @ b.T >= least)
    found = np.zeros_like(maybe)
    rows, columns = np.nonzero(maybe)
    for i in range(0, len(rows), 20_000):
        r, c = rows[i:i + 20_000], columns[i:i + 20_000]
        found[r, c] = np.einsum("ij,ij->i", a[r], b[c]) >= least
    return found


def _compare(table: pa.Table, book: Codebook, size: int, least: float) -> pa.Table:
    """Links of one cell: among its own vectors and with those that visit it."""
    home = table["home"].to_numpy()
    table = table.take(pa.array(np.argsort(~home, kind="stable")))
    n, ids = int(home.sum()), table["id"].to_numpy()
    times, x = table["times"].to_numpy(), _unit(table["vector"].combine_chunks(), size)
    once = table["chunk"][0].as_py() == 0  # a cell's own pairs are compared by its first task only
    links, group, near = np.zeros(len(x), dtype=np.int64), np.arange(len(x)), np.sqrt(2 - 2 * least) + 1e-6
    if n:
        own, codes, error = book.encode(x[:n])
        bound = ((near + error) ** 2 * (1 + 1e-5) + 1e-5).astype(np.float32)
        for start in range(0 if once else n, len(x), 128):
            rows = np.arange(start, min(start + 128, len(x)))
            maybe = book.distances(x[rows], int(own[0]), codes) <= bound
            maybe &= (rows[:, None] >= n) | (rows[:, None] > np.arange(n))
            found = _links(x[rows], x[:n], maybe, least)
            links[rows] += found @ times[:n]
            links[:n] += times[rows] @ found
            for i in np.flatnonzero(found.any(axis=1)):
                joined = np.unique(np.append(group[:n][found[i]], group[rows[i]]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
    first = np.full(len(x), np.iinfo(np.int64).max)
    np.minimum.at(first, group, ids)
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "other": first[group][some]})


def _link_size(good: DataFrame, size: int, least: float) -> DataFrame:
    """``id, links, component`` of vectors that all have ``size`` components."""
    distinct = good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("times")).checkpoint(eager=True)
    total = distinct.count()
    sample = distinct.where(sample_share(F.xxhash64("vector"), min(1.0, FIT_VECTORS / total))).select("vector")
    lists = max(1, min(MOST_LISTS, total // VECTORS_PER_LIST))
    chosen = sample.toArrow()["vector"].combine_chunks()
    if not len(chosen):
        chosen = distinct.select("vector").limit(1).toArrow()["vector"].combine_chunks()
    book = Codebook.fit(_unit(chosen, size), lists)
    shared = good.sparkSession.sparkContext.broadcast(book)
    step = BORDER * np.sqrt(2 - 2 * least) / np.sqrt(size)

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        x, found = _unit(column, size), []
        for start in range(0, len(x), 2000):
            part = x[start:start + 2000]
            own = _nearest(part, shared.value.centres)
            found += [np.append(o, more) for o, more in zip(own, shared.value.later_lists(part, own, step))]
        return pa.array(found, pa.list_(pa.int32()))

    dealt = distinct.withColumn("lists", cells("vector")).withColumn("list", F.col("lists")[0]).checkpoint(eager=True)
    # A crowded list is cut into blocks; each vector visits the later blocks of its own list, too.
    blocks = dealt.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = dealt.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    visits = (
        own.select("id", "times", "vector", F.col("list").alias("own_list"), F.col("block").alias("own_block"),
                   F.explode("lists").alias("list"))
        .join(blocks, "list").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        .where("list != own_list or block >= own_block")
        .withColumn("home", F.expr("list = own_list and block = own_block"))
    )
    crowds = visits.groupBy("list", "block").agg(
        F.ceil(F.greatest(F.sum(F.when(~F.col("home"), 1).otherwise(0)), F.lit(1)) / VISITORS).cast("int").alias("chunks"))
    tasks = visits.join(crowds, ["list", "block"]).select(
        "list", "block", "id", "times", "vector", "home",
        F.explode(F.when(F.col("home"), F.sequence(F.lit(0), F.col("chunks") - 1))
                  .otherwise(F.array(F.pmod(F.xxhash64("id", F.lit(1)), "chunks").cast("int")))).alias("chunk"))

    def compare(cell: pa.Table) -> pa.Table:
        return _compare(cell, shared.value, size, least)

    found = tasks.groupBy("list", "block", "chunk").applyInArrow(
        compare, "id long, links long, other long").checkpoint(eager=True)
    groups = connected_components(found, [], "id", "other").withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_vector = (
        distinct.join(links, "id", "left").join(groups, "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"))
    )
    return good.join(per_vector, "vector").select("id", "links", "component")


def link(vectors: DataFrame, vec_id: str, vector: str, least: float = 0.9) -> DataFrame:
    """Per vector ``vec_id, n_links, component_id, kept``, for links of cosine ``least`` or more.

    ``component_id`` is the smallest id reachable by links; ``kept`` marks it.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    found = rows.where(~usable).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    for r in rows.where(usable).select(F.size("vector").alias("n")).distinct().collect():
        found = found.unionByName(_link_size(rows.where(usable & (F.size("vector") == r["n"])), r["n"], least))
    return found.select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
