"""The building blocks of the reports and pipelines, each as a table of its own.

Every block runs over the loaded tables and returns what it computes before
the reports summarise it, so a reader can inspect, for one question or one
answer, the pairs, minimums, waits and weekdays the reports count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import (
    day_boundaries,
    minute_boundaries,
    weekday_name,
    weekday_number,
)
from forumlake.operators import posts as P
from forumlake.operators.transform import union_sites
from forumlake.plans.scans import unpack_archives
from forumlake.sources.layers import read_sites, write_sites
from forumlake.sources.staged import staged_lines
from forumlake.tables import read_table, scratch_dir


def filter_post_type(posts: DataFrame, post_type: int = P.QUESTION) -> DataFrame:
    """Rows of one post type (1 questions, 2 answers)."""
    return posts.where(F.col("post_type_id") == post_type)


def filter_answered(posts: DataFrame) -> DataFrame:
    """Rows whose stored answer counter is positive (a null counter fails)."""
    return posts.where(F.col("answer_count") > 0)


def join_answers_to_questions(posts: DataFrame) -> DataFrame:
    """Every answer row paired with its question's earliest time, as the
    as-written reports pair them: ``archive_id, answer_id, answer_time, question_time``."""
    return P.answer_question_pairs(posts)


def grouped_min(posts: DataFrame) -> DataFrame:
    """Earliest question and answer time per answer id (ids of sites merged)."""
    return P.per_answer_id(posts)


def day_boundaries_table(posts: DataFrame) -> DataFrame:
    """Counted questions with their first answer and the midnights between them."""
    return P.answered_questions(posts).withColumn(
        "days", day_boundaries("question_time", "first_answer_time")
    )


def minute_boundaries_table(posts: DataFrame) -> DataFrame:
    """Counted questions with their first answer and the minute marks between them."""
    return P.answered_questions(posts).withColumn(
        "minutes", minute_boundaries("question_time", "first_answer_time")
    )


def weekday_table(posts: DataFrame) -> DataFrame:
    """Questions with the weekday number (Sunday 1) and name of their earliest time."""
    return P.question_keys(posts).select(
        "archive_id", "id", "question_time",
        weekday_number("question_time").alias("weekday_number"),
        weekday_name("question_time").alias("weekday_name"),
    )


def parquet_round_trip(posts: DataFrame, path: str) -> DataFrame:
    """Posts written as a site-partitioned dataset and read back, columns and types kept."""
    write_sites(posts, path)
    return read_sites(posts.sparkSession, path, posts.schema)


def union_archives(posts: DataFrame) -> DataFrame:
    """Each site's posts with only the columns that site fills, stacked by
    column name: a column a site leaves empty comes back as null there.

    Which columns each site fills is one aggregate with a row per site;
    sites that fill the same columns share one branch of the union.
    """
    data_cols = [c for c in posts.columns if c != "archive_id"]
    filled = posts.groupBy("archive_id").agg(
        *[F.max(F.col(c).isNotNull()).alias(c) for c in data_cols]
    ).collect()
    by_columns: dict[tuple, list] = {}
    for row in filled:
        cols = tuple(c for c in data_cols if row[c])
        by_columns.setdefault(cols, []).append(row.archive_id)
    frames = []
    for cols, sites in sorted(by_columns.items()):
        named = [s for s in sites if s is not None]
        cond = F.col("archive_id").isin(named) if named else F.lit(False)
        if None in sites:
            cond = cond | F.col("archive_id").isNull()
        frames.append(posts.where(cond).select(*cols, "archive_id"))
    return union_sites(frames).select(*posts.columns)


# ---------------------------------------------------------------- jobs

def _posts(spark, tables_dir):
    return read_table(spark, tables_dir, "posts")


def filter_post_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_post_type(_posts(spark, tables_dir))


def filter_answered_job(spark, tables_dir):
    return filter_answered(_posts(spark, tables_dir))


def join_answers_to_questions_job(spark, tables_dir):
    return join_answers_to_questions(_posts(spark, tables_dir))


def grouped_min_job(spark, tables_dir):
    return grouped_min(_posts(spark, tables_dir))


def day_boundaries_job(spark, tables_dir):
    return day_boundaries_table(_posts(spark, tables_dir))


def minute_boundaries_job(spark, tables_dir):
    return minute_boundaries_table(_posts(spark, tables_dir))


def weekday_job(spark, tables_dir):
    return weekday_table(_posts(spark, tables_dir))


def parquet_sink_job(spark, tables_dir):
    return parquet_round_trip(_posts(spark, tables_dir), scratch_dir(spark, "posts-parquet"))


def union_archives_job(spark, tables_dir):
    return union_archives(_posts(spark, tables_dir))


def tag_archive_job(spark, tables_dir):
    """Stage the dump files, then read them back with each line tagged by its site."""
    staging = scratch_dir(spark, "staging")
    unpack_archives(read_table(spark, tables_dir, "dump_rows"), staging).count()
    return staged_lines(spark, staging)
