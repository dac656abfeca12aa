"""Merging a new dump into a stored posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.plans.quality import POST_KEY, VERSION_ORDER, upsert_newer_dump_posts
from forumlake.plans.scans import xml_scan
from forumlake.sources.layers import read_sites, write_sites
from forumlake.tables import read_table, scratch_dir


def merge_posts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Both tables' posts, one row per key, with ``change``: inserted, replaced or kept.

    Each table has one row per key. The version with the later activity wins,
    then more views, then the higher score; the stored one if all are equal.
    One aggregate by key finds winner and change, so nothing is joined.
    """
    both = stored.withColumn("_stored", F.lit(1)).unionByName(incoming.withColumn("_stored", F.lit(0)))
    rest = [c for c in stored.columns if c not in POST_KEY + VERSION_ORDER]
    winners = both.groupBy(*POST_KEY).agg(
        F.max(F.struct(*VERSION_ORDER, "_stored", *rest)).alias("best"), F.max("_stored").alias("known"))
    change = F.when(F.col("best._stored") == 1, "kept").when(F.col("known") == 1, "replaced").otherwise("inserted")
    return winners.select(
        *[F.col(c) if c in POST_KEY else F.col(f"best.{c}").alias(c) for c in stored.columns], change.alias("change"))


def merge_into_stored(incoming: DataFrame, path: str) -> DataFrame:
    """Merge ``incoming`` into the posts table stored by site at ``path``; returns what ``merge_posts`` does.

    The merged rows are written to a folder of their own first, so a run that
    stops halfway leaves the stored table whole, and can be repeated. Sites
    without an inserted or replaced post are not written again.
    """
    spark = incoming.sparkSession
    merged = merge_posts(read_sites(spark, path, incoming.schema), incoming)
    beside = scratch_dir(spark, "posts-merged")
    merged.write.parquet(beside)
    result = spark.read.parquet(beside)
    changed = result.where("change != 'kept'").select(F.col("archive_id").alias("_changed")).distinct()
    write_sites(result.drop("change").join(changed, F.col("archive_id").eqNullSafe(F.col("_changed")), "left_semi"), path)
    return result


def merge_dump_into_stored_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the posts table, then merge the posts of the dump files into it."""
    posts = read_table(spark, tables_dir, "posts")
    nothing = spark.createDataFrame([], posts.schema)
    path = scratch_dir(spark, "posts-stored")
    write_sites(upsert_newer_dump_posts(nothing, posts), path)
    dump = xml_scan(read_table(spark, tables_dir, "dump_rows"), "Posts", scratch_dir(spark, "lines"))
    return merge_into_stored(upsert_newer_dump_posts(nothing, dump.select(posts.columns)), path)
