"""Data-quality checks over the loaded dump tables.

Dumps arrive with verbatim copies (a site loaded twice), later versions of
rows, answers whose question is gone, stale stored counters and pointers to
posts that do not exist. These jobs find and count such rows so they can be
inspected or repaired before the reports run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import posts as P
from forumlake.operators.dedupe import drop_exact_copies, merge_latest
from forumlake.operators.rows import row_fingerprint
from forumlake.sources.layers import read_sites, write_sites
from forumlake.tables import WAREHOUSE_TABLES, read_table, scratch_dir


# Columns that refer to a post or a user, matched within the same site:
# (table, column, target table).
REFERENCES = [
    ("comments", "post_id", "posts"),
    ("votes", "post_id", "posts"),
    ("posthistory", "post_id", "posts"),
    ("postlinks", "post_id", "posts"),
    ("postlinks", "related_post_id", "posts"),
    ("badges", "user_id", "users"),
    ("comments", "user_id", "users"),
    ("votes", "user_id", "users"),
    ("posthistory", "user_id", "users"),
    ("posts", "owner_user_id", "users"),
]

POST_KEY = ["archive_id", "id"]

# A post's current version: latest activity, then most views, then best score.
VERSION_ORDER = ["last_activity_date", "view_count", "score"]


def duplicate_post_keys(posts: DataFrame) -> DataFrame:
    """Post keys on two or more rows, with their row count and number of
    distinct versions (rows equal in every column count once)."""
    per_version = posts.select(*POST_KEY, row_fingerprint(posts).alias("_fp")).groupBy(
        *POST_KEY, "_fp"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(*POST_KEY)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
        .select(*POST_KEY, F.col("copies").cast("long"), F.col("versions").cast("long"))
    )


def dedupe_posts_exact(posts: DataFrame) -> DataFrame:
    """Posts with verbatim copies removed; differing versions all stay."""
    return drop_exact_copies(posts)


def upsert_newer_dump_posts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge dump rows into a current posts table: one row per key, the
    version with the latest activity winning (then views, then score)."""
    return merge_latest(current, incoming, POST_KEY, VERSION_ORDER)


def orphan_answers(posts: DataFrame) -> DataFrame:
    """Answers whose question is not in the table (or that name none)."""
    answers = (
        posts.where(F.col("post_type_id") == P.ANSWER)
        .groupBy(*POST_KEY)
        .agg(F.min("parent_id").alias("parent_id"))
    )
    questions = (
        posts.where(F.col("post_type_id") == P.QUESTION)
        .select("archive_id", F.col("id").alias("parent_id"))
        .distinct()
    )
    return answers.join(questions, ["archive_id", "parent_id"], "left_anti").select(
        "archive_id", "id", "parent_id"
    )


def answer_count_mismatch(posts: DataFrame) -> DataFrame:
    """Questions whose stored answer counter is null or differs from the
    number of distinct answer ids present, one row per stored value."""
    counters = (
        posts.where(F.col("post_type_id") == P.QUESTION)
        .select(*POST_KEY, "answer_count")
        .distinct()
    )
    counted = (
        posts.where((F.col("post_type_id") == P.ANSWER) & F.col("parent_id").isNotNull())
        .groupBy("archive_id", F.col("parent_id").alias("id"))
        .agg(F.count_distinct("id").alias("counted"))
    )
    joined = counters.join(counted, POST_KEY, "left").select(
        *POST_KEY, "answer_count", F.coalesce("counted", F.lit(0)).cast("long").alias("counted")
    )
    return joined.where(
        F.col("answer_count").isNull() | (F.col("answer_count") != F.col("counted"))
    )


def accepted_answer_check(posts: DataFrame) -> DataFrame:
    """Accepted-answer pointers that do not name an answer of their own question."""
    pointers = (
        posts.where((F.col("post_type_id") == P.QUESTION) & F.col("accepted_answer_id").isNotNull())
        .select(*POST_KEY, "accepted_answer_id")
        .distinct()
    )
    answers = posts.where(F.col("post_type_id") == P.ANSWER).select(
        "archive_id",
        F.col("parent_id").alias("id"),
        F.col("id").alias("accepted_answer_id"),
    )
    return pointers.join(answers, ["archive_id", "id", "accepted_answer_id"], "left_anti")


def negative_wait_answers(posts: DataFrame) -> DataFrame:
    """Answers created before their question, with the wait in whole seconds
    (negative, truncated toward zero)."""
    answers = (
        posts.where(F.col("post_type_id") == P.ANSWER)
        .groupBy(*POST_KEY)
        .agg(F.min("parent_id").alias("parent_id"), F.min("creation_date").alias("answer_time"))
    )
    questions = P.question_keys(posts).withColumnRenamed("id", "parent_id")
    joined = answers.join(questions, ["archive_id", "parent_id"], "inner")
    return joined.where(F.col("answer_time") < F.col("question_time")).select(
        *POST_KEY, "parent_id",
        F.expr("CAST(CAST(answer_time - question_time AS INTERVAL SECOND) AS BIGINT)").alias("wait_seconds"),
    )


def unknown_archive_rows(tables: dict[str, DataFrame], archives: DataFrame) -> DataFrame:
    """Rows per table whose site name has no key in the archives dimension.

    Each table is first reduced to one count per site name, so the lookup
    only ever sees one row per site.
    """
    names = archives.select(F.col("archive_name").alias("archive_id")).distinct()
    parts = []
    for name in WAREHOUSE_TABLES:
        counts = tables[name].groupBy("archive_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.join(names, "archive_id", "left_anti").select(
                F.lit(name).alias("table_name"), "archive_id", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_child_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose post or user reference names no row of the target table in
    the same site, counted per table, column and site.

    Referring rows are first counted per distinct ``(site, value)``, so the
    anti-join moves one row per referenced id instead of every referring row.
    """
    targets = {
        t: tables[t].select("archive_id", F.col("id").alias("_ref")).distinct()
        for t in ("posts", "users")
    }
    parts = []
    for table, column, target in REFERENCES:
        refs = (
            tables[table].where(F.col(column).isNotNull())
            .groupBy("archive_id", F.col(column).alias("_ref"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        orphans = refs.join(targets[target], ["archive_id", "_ref"], "left_anti")
        parts.append(
            orphans.groupBy("archive_id").agg(F.sum("_n").cast("long").alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                "archive_id", "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys_all_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and site: rows, distinct ids, ids on several rows, and
    distinct whole rows beyond one per id (extra versions).

    Whole rows are compared through their fingerprints, and every level is an
    aggregate that combines within tasks before it shuffles.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        per_version = df.select("archive_id", "id", row_fingerprint(df).alias("_fp")).groupBy(
            "archive_id", "id", "_fp"
        ).agg(F.count(F.lit(1)).alias("_n"))
        per_id = per_version.groupBy("archive_id", "id").agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
        )
        per_site = per_id.groupBy("archive_id").agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count("id").alias("ids"),
            F.count(F.when((F.col("_rows") >= 2) & F.col("id").isNotNull(), 1)).alias("repeated_ids"),
            F.sum("_versions").cast("long").alias("_distinct_rows"),
        )
        parts.append(
            per_site.select(
                F.lit(name).alias("table_name"), "archive_id", "rows", "ids", "repeated_ids",
                (F.col("_distinct_rows") - F.col("ids")).alias("extra_versions"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs

def _read_all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in WAREHOUSE_TABLES}


def duplicate_post_keys_job(spark, tables_dir):
    return duplicate_post_keys(read_table(spark, tables_dir, "posts"))


def dedupe_posts_exact_job(spark, tables_dir):
    return dedupe_posts_exact(read_table(spark, tables_dir, "posts"))


def upsert_newer_dump_posts_job(spark, tables_dir):
    """Merge the posts table into an empty current table, write the merged
    table to the shared folder and return it as read back."""
    posts = read_table(spark, tables_dir, "posts")
    current = spark.createDataFrame([], posts.schema)
    merged = upsert_newer_dump_posts(current, posts)
    path = scratch_dir(spark, "posts-current")
    write_sites(merged, path)
    return read_sites(spark, path, posts.schema)


def orphan_answers_job(spark, tables_dir):
    return orphan_answers(read_table(spark, tables_dir, "posts"))


def answer_count_mismatch_job(spark, tables_dir):
    return answer_count_mismatch(read_table(spark, tables_dir, "posts"))


def accepted_answer_check_job(spark, tables_dir):
    return accepted_answer_check(read_table(spark, tables_dir, "posts"))


def negative_wait_answers_job(spark, tables_dir):
    return negative_wait_answers(read_table(spark, tables_dir, "posts"))


def unknown_archive_rows_job(spark, tables_dir):
    return unknown_archive_rows(_read_all(spark, tables_dir), read_table(spark, tables_dir, "archives"))


def orphan_child_rows_job(spark, tables_dir):
    return orphan_child_rows(_read_all(spark, tables_dir))


def duplicate_keys_all_tables_job(spark, tables_dir):
    return duplicate_keys_all_tables(_read_all(spark, tables_dir))
