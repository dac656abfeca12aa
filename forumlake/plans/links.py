"""Duplicate links between questions, gathered into clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.graph import connected_components
from forumlake.tables import read_table, shared_dir

DUPLICATE = 3


def duplicate_question_clusters(postlinks: DataFrame) -> DataFrame:
    """Posts linked as duplicates, directly or through chains, grouped into
    clusters within each site: ``archive_id, post_id, cluster_id`` (the
    smallest post id of the cluster) and ``cluster_size``.

    Link direction is ignored and repeated links count once; a post linked
    only to itself forms no cluster. Cluster sizes are counted by an
    aggregate and joined back, so even one huge cluster is never gathered
    into a single task.
    """
    shared_dir(postlinks.sparkSession)
    links = postlinks.where(F.col("link_type_id") == DUPLICATE)
    labels = connected_components(links, ["archive_id"], "post_id", "related_post_id")
    sizes = labels.groupBy("archive_id", "component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["archive_id", "component"]).select(
        "archive_id",
        F.col("node").alias("post_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def duplicate_question_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_question_clusters(read_table(spark, tables_dir, "postlinks"))
