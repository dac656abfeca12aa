"""The four answer reports, as written and as intended.

As written, the latency and weekday reports take one observation per
*answer id*: every answer row is paired with its question through a join
that only keeps questions whose stored ``answer_count`` is positive, and the
pairs are grouped by the answer's id alone, so equal ids of different sites
merge. The weekday report counts groups rather than fast answers and labels
weekdays two days late. These are kept as they are, because they are the
numbers such reports have always shown.

The intended forms take one observation per *question*: its earliest time
and its first answer, within its own site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import (
    day_boundaries,
    minute_boundaries,
    shifted_weekday_name,
    weekday_name,
    weekday_number,
)
from forumlake.functions.numeric import flag, rounded_percentage
from forumlake.operators import posts as P
from forumlake.operators.stats import summarise, trim_upper
from forumlake.tables import read_table, shared_dir

# The as-written trimmed report cuts waits at a fixed mean + 2 deviations,
# with a mean of 70 days and a deviation of 242 days taken from an earlier run.
FIXED_MEAN_DAYS = 70
FIXED_DEVIATION_DAYS = 242
FIXED_K = 2

# The one-hour line of the fast-answer report, in minute boundaries.
FAST_MINUTES = 60

# Deviations above the mean at which the intended trimmed report cuts.
TRIM_K = 2.0


# ---------------------------------------------------------------- as written

def answer_latency(posts: DataFrame) -> DataFrame:
    """Max, sample deviation and truncated mean of day boundaries from
    question to answer, one observation per answer id across all sites."""
    waits = P.per_answer_id(posts).select(
        day_boundaries("question_time", "answer_time").alias("timespent")
    )
    return summarise(waits, "timespent", integer_mean=True)


def answer_latency_trimmed(posts: DataFrame, mean_days: int = FIXED_MEAN_DAYS,
                           deviation_days: int = FIXED_DEVIATION_DAYS,
                           k: int = FIXED_K) -> DataFrame:
    """``answer_latency`` over waits strictly below the fixed cut-off
    ``mean_days + k * deviation_days`` (554 days); negative waits stay."""
    waits = P.per_answer_id(posts).select(
        day_boundaries("question_time", "answer_time").alias("timespent")
    )
    kept = waits.where(F.col("timespent") < F.lit(mean_days + k * deviation_days))
    return summarise(kept, "timespent", integer_mean=True)


def share_columns() -> list:
    """Aggregates of the answered-share report over question rows."""
    return [
        F.sum(flag(F.col("answer_count") > 0)).alias("posts_answered"),
        F.sum(flag(F.col("accepted_answer_id").isNotNull())).alias("posts_answered_accepted"),
        F.count(F.lit(1)).alias("posts_total"),
        F.count("id").alias("_ids"),
    ]


def share_percentages(df: DataFrame, keys: list[str]) -> DataFrame:
    """Finish share aggregates with the two rounded percentages."""
    return df.select(
        *keys,
        F.col("posts_answered").cast("long").alias("posts_answered"),
        F.col("posts_answered_accepted").cast("long").alias("posts_answered_accepted"),
        F.col("posts_total").cast("long").alias("posts_total"),
        rounded_percentage("posts_answered", "_ids").alias("posts_answered_percentage"),
        rounded_percentage("posts_answered_accepted", "_ids").alias(
            "posts_accepted_answer_percentage"
        ),
    )


def answered_share(posts: DataFrame) -> DataFrame:
    """Counts and percentages of question rows with a positive stored answer
    counter and with an accepted answer. Every question row counts, copies
    included; percentages divide by the rows that have an id."""
    agg = posts.where(F.col("post_type_id") == P.QUESTION).agg(*share_columns())
    return share_percentages(agg, [])


def answers_by_weekday(posts: DataFrame) -> DataFrame:
    """Answer-id groups counted by the weekday number of their question,
    labelled the way a name function labels a bare number (two days late).

    Every group counts: the one-hour test of the original report counts a
    0/1 flag that is never null, so it has no effect.
    """
    groups = P.per_answer_id(posts).select(
        weekday_number("question_time").alias("d"),
        flag(minute_boundaries("question_time", "answer_time") < FAST_MINUTES).alias("fast"),
    )
    return (
        groups.groupBy("d")
        .agg(F.count("fast").alias("nr_of_questions"))
        .select(shifted_weekday_name("d").alias("day_of_week"), "nr_of_questions")
        .orderBy(F.desc("nr_of_questions"), "day_of_week")
    )


# ---------------------------------------------------------------- intended

def question_waits(posts: DataFrame) -> DataFrame:
    """Counted questions with their day-boundary wait to the first answer.

    Returns ``archive_id, id, question_time, first_answer_time, wait``.
    """
    return P.answered_questions(posts).withColumn(
        "wait", day_boundaries("question_time", "first_answer_time")
    )


def first_answer_latency(posts: DataFrame) -> DataFrame:
    """Max, sample deviation and mean of day boundaries from each counted
    question to its first answer."""
    return summarise(question_waits(posts), "wait")


def first_answer_latency_trimmed(posts: DataFrame, k: float = TRIM_K) -> DataFrame:
    """``first_answer_latency`` over waits strictly below mean + k sample
    deviations of all waits; all stay when the deviation is null or zero.

    The waits (one row per question) are checkpointed, so the statistics and
    the trimmed summary read them instead of joining posts twice.
    """
    shared_dir(posts.sparkSession)
    waits = question_waits(posts).select("wait").checkpoint(eager=True)
    return summarise(trim_upper(waits, "wait", k), "wait")


def fast_answers_by_weekday(posts: DataFrame, minutes: int = FAST_MINUTES) -> DataFrame:
    """Per weekday of the question, the counted questions whose first answer
    came within ``minutes`` minute boundaries (earlier answers count as fast).
    Weekdays with questions but no fast ones show 0."""
    q = P.answered_questions(posts).select(
        weekday_name("question_time").alias("day_of_week"),
        flag(minute_boundaries("question_time", "first_answer_time") < minutes).alias("fast"),
    )
    return (
        q.groupBy("day_of_week")
        .agg(F.sum("fast").cast("long").alias("nr_of_questions"))
        .orderBy(F.desc("nr_of_questions"), "day_of_week")
    )


# ---------------------------------------------------------------- jobs

def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def answer_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_latency(_posts(spark, tables_dir))


def answer_latency_trimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_latency_trimmed(_posts(spark, tables_dir))


def answered_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answered_share(_posts(spark, tables_dir))


def answers_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers_by_weekday(_posts(spark, tables_dir))


def first_answer_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_answer_latency(_posts(spark, tables_dir))


def first_answer_latency_trimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_answer_latency_trimmed(_posts(spark, tables_dir))


def fast_answers_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fast_answers_by_weekday(_posts(spark, tables_dir))
