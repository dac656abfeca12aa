"""A word index of posts, and the best posts for many queries at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import posts as P
from forumlake.operators.topk import top_k_per_group
from forumlake.tables import read_table, run_all, scratch_dir

WORD = r"[\p{L}\p{Nd}]+"
MARKUP = "<[^>]*>|&[A-Za-z][A-Za-z0-9]*;|&#(?:[0-9]+|[xX][0-9A-Fa-f]+);"
# How much repeated words and long posts count.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of letters and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def count_in_posts(found: DataFrame) -> DataFrame:
    """How often each word occurs in each post, counted within the post's own row.

    A post's equal words stand together once they are sorted, so nothing is
    held of other posts.
    """
    ordered = found.where(F.size("words") > 0).withColumn("size", F.size("words")).withColumn("words", F.array_sort("words"))
    starts = F.filter(F.sequence(F.lit(0), F.col("size") - 1),
                      lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1)))
    runs = F.transform("starts", lambda start, n: F.struct(
        F.get("words", start).alias("word"),
        (F.coalesce(F.get("starts", n + 1), "size") - start).cast("long").alias("times")))
    return ordered.withColumn("starts", starts).select("archive_id", "post_id", "size", F.inline(runs))


def write_index(posts: DataFrame, path: str) -> None:
    """Index questions and answers by word.

    ``postings`` has a row for each word of a post with how often it occurs and
    how long the post is. It is sorted by site and word, so a search reads only
    the parts that hold its words. ``words`` has how many posts of a site have
    each word, ``sites`` each site's number of posts and their mean length.
    """
    texts = posts.where(F.col("post_type_id").isin(P.QUESTION, P.ANSWER)).groupBy("archive_id", "id").agg(
        F.max("title").alias("title"), F.max("body").alias("body"))
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.regexp_replace(F.coalesce("body", F.lit("")), MARKUP, " "))
    found = texts.select("archive_id", F.col("id").alias("post_id"), words_of(text).alias("words"))
    run_all([
        lambda: count_in_posts(found).repartitionByRange("archive_id", "word", "post_id")
        .sortWithinPartitions("archive_id", "word").write.parquet(f"{path}/postings"),
        lambda: found.groupBy("archive_id").agg(F.count("*").alias("site_posts"), F.avg(F.size("words")).alias("mean_size"))
        .write.parquet(f"{path}/sites"),
    ])
    posts.sparkSession.read.parquet(f"{path}/postings").groupBy("archive_id", "word").agg(
        F.count("*").alias("posts")).write.parquet(f"{path}/words")


def search(spark: SparkSession, path: str, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best posts for each of ``queries`` (``archive_id, query``), by BM25 within the site.

    Returns ``archive_id, query, place, post_id, score``. Posts without any
    word of a query are not listed; of equal scores the smaller id comes first.
    """
    sites, words, posting = (spark.read.parquet(f"{path}/{name}") for name in ("sites", "words", "postings"))
    n, times = F.col("posts"), F.col("times")
    rarity = F.log(1 + (F.col("site_posts") - n + 0.5) / (n + 0.5))
    wanted = (
        queries.distinct().select("archive_id", "query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
        .join(words, ["archive_id", "word"]).join(sites, "archive_id")
        .select("archive_id", "query", "word", "mean_size", rarity.alias("rarity"))
    )
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / F.col("mean_size")
    scored = posting.join(wanted, ["archive_id", "word"]).groupBy("archive_id", "query", "post_id").agg(
        F.round(F.sum(F.col("rarity") * (SATURATION + 1) * times / (times + SATURATION * length)), 6).alias("score"))
    best = top_k_per_group(scored, ["archive_id", "query"], [F.desc("score"), F.asc("post_id")], most, ["post_id"], rank="place")
    return best.select("archive_id", "query", "place", "post_id", "score")


# ---------------------------------------------------------------- jobs

def post_search_job(spark, tables_dir):
    """Index all posts, then search each site for the names of its tags."""
    path = scratch_dir(spark, "word-index")
    write_index(read_table(spark, tables_dir, "posts"), path)
    tags = read_table(spark, tables_dir, "tags")
    return search(spark, path, tags.select("archive_id", F.col("tag_name").alias("query")))
