"""Questions, answers and the links between them in a ``posts`` table.

A post is keyed by ``(archive_id, id)``: ids repeat across sites. Questions
have ``post_type_id`` 1 and answers 2; an answer's ``parent_id`` names its
question within the same site. Tables may hold verbatim copies and later
versions of a row, so most helpers reduce to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUESTION = 1
ANSWER = 2


def answer_question_pairs(posts: DataFrame) -> DataFrame:
    """Answer rows joined to the question rows they point at, as the
    as-written reports pair them.

    Every answer row (type 2) meets every row with its site and
    ``id = parent_id`` whose stored ``answer_count`` is positive; the type of
    that row is not checked, and answers with no such row drop out. Rows are
    not deduplicated.

    Returns ``archive_id, answer_id, answer_time, question_time``. The
    question side is first reduced to one earliest time per key, which keeps
    every minimum the reports take and stops copies from fanning out the join.
    """
    answers = posts.where(F.col("post_type_id") == ANSWER).select(
        "archive_id",
        F.col("id").alias("answer_id"),
        F.col("parent_id").alias("question_id"),
        F.col("creation_date").alias("answer_time"),
    )
    questions = (
        posts.where(F.col("answer_count") > 0)
        .groupBy("archive_id", F.col("id").alias("question_id"))
        .agg(F.min("creation_date").alias("question_time"))
    )
    return answers.join(questions, ["archive_id", "question_id"], "inner").select(
        "archive_id", "answer_id", "answer_time", "question_time"
    )


def per_answer_id(posts: DataFrame) -> DataFrame:
    """Pairs grouped by answer id alone, as the as-written reports do.

    Equal answer ids of different sites fall into one group, and the two
    minimums of a group may come from different sites.
    Returns ``answer_id, question_time, answer_time``.
    """
    return answer_question_pairs(posts).groupBy("answer_id").agg(
        F.min("question_time").alias("question_time"),
        F.min("answer_time").alias("answer_time"),
    )


def per_site_answer(posts: DataFrame) -> DataFrame:
    """Pairs grouped by ``(archive_id, answer_id)``, so ids of different sites stay apart."""
    return answer_question_pairs(posts).groupBy("archive_id", "answer_id").agg(
        F.min("question_time").alias("question_time"),
        F.min("answer_time").alias("answer_time"),
    )


def question_keys(posts: DataFrame, require_counter: bool = False) -> DataFrame:
    """One row per question key with its earliest creation time.

    A question is a key with at least one type-1 row. With ``require_counter``
    it also needs a type-1 row whose stored ``answer_count`` is positive (a
    null counter fails). Returns ``archive_id, id, question_time``.
    """
    rows = posts.where(F.col("post_type_id") == QUESTION)
    aggs = [F.min("creation_date").alias("question_time")]
    if require_counter:
        aggs.append(F.max(F.coalesce(F.col("answer_count") > 0, F.lit(False))).alias("_counted"))
    keys = rows.groupBy("archive_id", "id").agg(*aggs)
    if require_counter:
        keys = keys.where("_counted").drop("_counted")
    return keys


def first_answer_times(posts: DataFrame) -> DataFrame:
    """Earliest answer time per ``(archive_id, question id)`` over type-2 rows.

    Returns ``archive_id, id, first_answer_time``, where ``id`` is the parent.
    """
    return (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .groupBy("archive_id", F.col("parent_id").alias("id"))
        .agg(F.min("creation_date").alias("first_answer_time"))
    )


def answered_questions(posts: DataFrame) -> DataFrame:
    """Questions counted by the intended reports, with their first answer.

    A counted question has a type-1 row with a positive stored counter and at
    least one answer row in its site; copies count once. Both sides are
    aggregated on the join key before the join, so the join reuses their
    partitioning and moves one row per question.
    Returns ``archive_id, id, question_time, first_answer_time``.
    """
    return question_keys(posts, require_counter=True).join(
        first_answer_times(posts), ["archive_id", "id"], "inner"
    )


def answer_counts(posts: DataFrame) -> DataFrame:
    """Every question key with the number of distinct answer ids it has.

    Returns ``archive_id, id, question_time, answers`` (0 when none).
    """
    answer_ids = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .select("archive_id", F.col("parent_id").alias("id"), F.col("id").alias("answer_id"))
        .groupBy("archive_id", "id")
        .agg(F.count_distinct("answer_id").alias("answers"))
    )
    return (
        question_keys(posts)
        .join(answer_ids, ["archive_id", "id"], "left")
        .select(
            "archive_id",
            "id",
            "question_time",
            F.coalesce(F.col("answers"), F.lit(0)).cast("long").alias("answers"),
        )
    )
