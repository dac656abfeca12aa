"""Connected components of large, possibly skewed graphs, as DataFrame joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edges that are worth a task of their own.
TASK_EDGES = 1_000_000


def undirected_edges(edges: DataFrame, key: list[str], src: str, dst: str) -> DataFrame:
    """Both directions of every edge as ``key..., u, v``, self-loops and repeats removed."""
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    fwd = e.select(*key, F.col(src).alias("u"), F.col(dst).alias("v"))
    back = e.select(*key, F.col(dst).alias("u"), F.col(src).alias("v"))
    return fwd.unionByName(back).distinct()


def _join_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of this task's edges with the smallest node that they connect it to."""
    parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
    if parts:
        ends = np.concatenate([np.concatenate(part) for part in zip(*parts)])
        nodes, at = np.unique(ends, return_inverse=True)
        a, b = np.split(at, 2)
        label = np.arange(len(nodes))
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, np.concatenate([label[a], label[b]]), np.concatenate([low, low]))
            while (label[label] != label).any():
                label = label[label]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], names=["node", "component"])


def connected_components(edges: DataFrame, key: list[str], src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``key`` columns (for example the site) separate graphs that share node
    ids. Each round a node takes the smallest label among its neighbours, and
    passes it on to the node that its old label names, so whole trees of
    labels join at once; then every node jumps to its label's label. Labels
    only fall and always name a node of the same component, and the number of
    rounds grows with the logarithm of the longest chain, whatever the order
    of its ids. Rounds are checkpointed to the shared checkpoint folder. Hubs
    with many edges are handled by partial aggregates and the adaptive
    planner's skew joins.

    Without a ``key``, ids are whole numbers, and each task first joins what its
    own edges connect. A graph of up to ``TASK_EDGES`` edges needs no rounds then.

    Returns ``key..., node, component``.
    """
    if not key:
        ends = edges.select(F.col(src).cast("long").alias("u"), F.col(dst).cast("long").alias("v"))
        ends = ends.where("u != v").checkpoint(eager=True)
        tasks = 1 + ends.count() // TASK_EDGES
        joined = ends.coalesce(tasks).mapInArrow(_join_in_task, "node long, component long").checkpoint(eager=True)
        if tasks == 1:
            return joined
        edges, src, dst = joined, "node", "component"
    e = undirected_edges(edges, key, src, dst).checkpoint(eager=True)
    labels = (
        e.groupBy(*key, "u").agg(F.min("v").alias("_m"))
        .select(*key, F.col("u").alias("node"), F.least("u", "_m").alias("label"))
        .checkpoint(eager=True)
    )
    while True:
        nearby = (
            e.join(labels.select(*key, F.col("node").alias("v"), F.col("label").alias("_lv")), [*key, "v"])
            .groupBy(*key, "u").agg(F.min("_lv").alias("_m"))
            .withColumnRenamed("u", "node")
        )
        offers = labels.join(nearby, [*key, "node"]).select(
            *key, F.explode(F.array(
                F.struct(F.col("node"), F.least("label", "_m").alias("label")),
                F.struct(F.col("label").alias("node"), F.least("label", "_m").alias("label")),
            )).alias("_o")
        )
        lowered = offers.groupBy(*key, F.col("_o.node").alias("node")).agg(F.min("_o.label").alias("label"))
        target = lowered.select(*key, F.col("node").alias("label"), F.col("label").alias("_ll"))
        jumped = (
            lowered.join(target, [*key, "label"], "left")
            .select(*key, "node", F.least("label", F.coalesce("_ll", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = not jumped.join(labels, [*key, "node", "label"], "left_anti").isEmpty()
        labels = jumped
        if not changed:
            return labels.withColumnRenamed("label", "component")
