"""The answer reports broken down by site, year, weekday, hour and tag, and
other per-question analyses of ``posts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.dates import day_boundaries, minute_boundaries, weekday_name
from forumlake.functions.numeric import flag, rounded_percentage
from forumlake.functions.tags import tag_names
from forumlake.operators import posts as P
from forumlake.operators.stats import summarise, summary_columns, trim_upper_by, trim_until_stable
from forumlake.plans.reports import (
    FAST_MINUTES,
    TRIM_K,
    question_waits,
    share_columns,
    share_percentages,
)
from forumlake.tables import read_table, shared_dir

# Accuracy of the approximate percentiles: rank error at most 1/accuracy of the count.
PERCENTILE_ACCURACY = 10_000

# Target relative standard deviation of the approximate distinct count.
DISTINCT_RSD = 0.01


def answered_share_by_archive(posts: DataFrame) -> DataFrame:
    """The answered-share report for each site."""
    agg = posts.where(F.col("post_type_id") == P.QUESTION).groupBy("archive_id").agg(
        *share_columns()
    )
    return share_percentages(agg, ["archive_id"])


def answered_share_by_year(posts: DataFrame) -> DataFrame:
    """The answered-share report for each calendar year of question rows."""
    agg = (
        posts.where(F.col("post_type_id") == P.QUESTION)
        .withColumn("year", F.year("creation_date"))
        .groupBy("year")
        .agg(*share_columns())
    )
    return share_percentages(agg, ["year"])


def first_answer_latency_by_archive(posts: DataFrame) -> DataFrame:
    """First-answer latency of counted questions, per site."""
    return summarise(question_waits(posts), "wait", by=["archive_id"], count_as="questions")


def first_answer_latency_by_year(posts: DataFrame) -> DataFrame:
    """First-answer latency of counted questions, per year the question was asked."""
    waits = question_waits(posts).withColumn("year", F.year("question_time"))
    return summarise(waits, "wait", by=["year"], count_as="questions")


def first_answer_latency_trimmed_by_archive(posts: DataFrame, k: float = TRIM_K) -> DataFrame:
    """First-answer latency per site after cutting waits at the site's own
    mean + k sample deviations; ``questions`` counts the kept waits."""
    shared_dir(posts.sparkSession)
    waits = question_waits(posts).select("archive_id", "wait").checkpoint(eager=True)
    kept = trim_upper_by(waits, "wait", k, ["archive_id"])
    return summarise(kept, "wait", by=["archive_id"], count_as="questions")


def answer_latency_by_archive(posts: DataFrame) -> DataFrame:
    """The as-written latency report per site, with answers grouped by site
    and answer id so that equal ids of different sites stay apart."""
    waits = P.per_site_answer(posts).select(
        "archive_id", day_boundaries("question_time", "answer_time").alias("timespent")
    )
    return waits.groupBy("archive_id").agg(
        F.count("timespent").alias("answers"), *summary_columns("timespent", integer_mean=True)
    )


def fast_answers_by_weekday_by_archive(posts: DataFrame, minutes: int = FAST_MINUTES) -> DataFrame:
    """Per site and weekday of the question: counted questions and how many
    were first answered within ``minutes`` minute boundaries."""
    q = P.answered_questions(posts).select(
        "archive_id",
        weekday_name("question_time").alias("day_of_week"),
        flag(minute_boundaries("question_time", "first_answer_time") < minutes).alias("fast"),
    )
    return q.groupBy("archive_id", "day_of_week").agg(
        F.count("fast").alias("questions"), F.sum("fast").cast("long").alias("nr_of_questions")
    )


def accepted_answer_latency(posts: DataFrame) -> DataFrame:
    """Per site, day boundaries from a question to its accepted answer.

    Only pointers naming an answer of that very question count; when a
    question's rows name several, the smallest id is taken. The stored answer
    counter is not read.
    """
    pointers = (
        posts.where((F.col("post_type_id") == P.QUESTION) & F.col("accepted_answer_id").isNotNull())
        .select("archive_id", "id", "accepted_answer_id")
        .distinct()
    )
    answers = (
        posts.where((F.col("post_type_id") == P.ANSWER) & F.col("parent_id").isNotNull())
        .groupBy("archive_id", F.col("id").alias("accepted_answer_id"), F.col("parent_id").alias("id"))
        .agg(F.min("creation_date").alias("answer_time"))
    )
    accepted = (
        pointers.join(answers, ["archive_id", "id", "accepted_answer_id"], "inner")
        .groupBy("archive_id", "id")
        .agg(F.min(F.struct("accepted_answer_id", "answer_time")).alias("first"))
        .select("archive_id", "id", F.col("first.answer_time").alias("answer_time"))
    )
    waits = P.question_keys(posts).join(accepted, ["archive_id", "id"], "inner").select(
        "archive_id", day_boundaries("question_time", "answer_time").alias("wait")
    )
    return summarise(waits, "wait", by=["archive_id"], count_as="questions")


def answers_per_question_histogram(posts: DataFrame) -> DataFrame:
    """How many questions have 0, 1, 2, ... answers actually in the table."""
    return P.answer_counts(posts).groupBy("answers").agg(F.count(F.lit(1)).alias("questions"))


def unanswered_questions(posts: DataFrame) -> DataFrame:
    """Questions with no answer row in the table, whatever their stored counter says."""
    answered = (
        posts.where(F.col("post_type_id") == P.ANSWER)
        .select("archive_id", F.col("parent_id").alias("id"))
    )
    return (
        P.question_keys(posts)
        .join(answered, ["archive_id", "id"], "left_anti")
        .select("archive_id", "id", F.col("question_time").alias("creation_date"))
    )


def questions_by_weekday_hour(posts: DataFrame) -> DataFrame:
    """Distinct questions by weekday and hour of day they were asked."""
    return (
        P.question_keys(posts)
        .select(weekday_name("question_time").alias("day_of_week"),
                F.hour("question_time").alias("hour"))
        .groupBy("day_of_week", "hour")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def answered_share_by_tag(posts: DataFrame) -> DataFrame:
    """Per site and tag: distinct questions carrying the tag, how many have an
    answer row, and that share as a rounded percentage.

    A question's tags are the union over its rows; both stored tag formats
    are read. Questions without tags drop out.
    """
    tagged = (
        posts.where(F.col("post_type_id") == P.QUESTION)
        .select("archive_id", "id", F.explode(tag_names("tags")).alias("tag"))
        .distinct()
    )
    answered = (
        posts.where(F.col("post_type_id") == P.ANSWER)
        .select("archive_id", F.col("parent_id").alias("id"))
        .distinct()
        .withColumn("_answered", F.lit(1))
    )
    counts = (
        tagged.join(answered, ["archive_id", "id"], "left")
        .groupBy("archive_id", "tag")
        .agg(F.count(F.lit(1)).alias("questions"),
             F.count("_answered").alias("answered"))
    )
    return counts.select(
        "archive_id", "tag", "questions", "answered",
        rounded_percentage("answered", "questions").alias("answered_percentage"),
    )


def approx_first_answer_latency_quantiles(posts: DataFrame,
                                          accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per site, approximate median and 90th percentile of minutes from a
    counted question to its first answer, with the exact question count.

    The percentiles come from a mergeable sketch, so a site of any size is
    summarised without sorting its waits in one task.
    """
    waits = P.answered_questions(posts).select(
        "archive_id",
        minute_boundaries("question_time", "first_answer_time").alias("wait_minutes"),
    )
    q = F.percentile_approx("wait_minutes", [0.5, 0.9], accuracy)
    return (
        waits.groupBy("archive_id")
        .agg(F.count(F.lit(1)).alias("questions"), q.alias("_p"))
        .select("archive_id", "questions",
                F.col("_p")[0].cast("long").alias("p50_minutes"),
                F.col("_p")[1].cast("long").alias("p90_minutes"))
    )


def approx_distinct_answerers_by_archive(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per site, the exact number of answers and an estimate of how many
    distinct users wrote them (a HyperLogLog++ sketch, ``rsd`` relative
    standard deviation).

    The exact count and the sketch are two aggregates per site, joined on
    the site: computed together, Spark would keep a sketch per answer id.
    """
    answers = posts.where(F.col("post_type_id") == P.ANSWER)
    exact = answers.select("archive_id", "id").distinct().groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("answers")
    )
    sketch = answers.groupBy("archive_id").agg(
        F.approx_count_distinct("owner_user_id", rsd).cast("double").alias("answerers")
    )
    return exact.join(sketch, "archive_id").select("archive_id", "answers", "answerers")


def iterative_trimmed_latency(posts: DataFrame, k: float = TRIM_K) -> DataFrame:
    """Trim first-answer waits at mean + k sample deviations until a round
    removes nothing, then summarise what is left.

    The per-question waits are checkpointed once to the shared checkpoint
    folder; every round is a single aggregate over them.
    """
    shared_dir(posts.sparkSession)
    waits = question_waits(posts).select("wait").checkpoint(eager=True)
    kept, rounds = trim_until_stable(waits, "wait", k)
    return kept.agg(
        F.lit(rounds).cast("int").alias("rounds"),
        F.count("wait").alias("observations"),
        *summary_columns("wait"),
    )


# ---------------------------------------------------------------- jobs

def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def answered_share_by_archive_job(spark, tables_dir):
    return answered_share_by_archive(_posts(spark, tables_dir))


def answered_share_by_year_job(spark, tables_dir):
    return answered_share_by_year(_posts(spark, tables_dir))


def first_answer_latency_by_archive_job(spark, tables_dir):
    return first_answer_latency_by_archive(_posts(spark, tables_dir))


def first_answer_latency_by_year_job(spark, tables_dir):
    return first_answer_latency_by_year(_posts(spark, tables_dir))


def first_answer_latency_trimmed_by_archive_job(spark, tables_dir):
    return first_answer_latency_trimmed_by_archive(_posts(spark, tables_dir))


def answer_latency_by_archive_job(spark, tables_dir):
    return answer_latency_by_archive(_posts(spark, tables_dir))


def fast_answers_by_weekday_by_archive_job(spark, tables_dir):
    return fast_answers_by_weekday_by_archive(_posts(spark, tables_dir))


def accepted_answer_latency_job(spark, tables_dir):
    return accepted_answer_latency(_posts(spark, tables_dir))


def answers_per_question_histogram_job(spark, tables_dir):
    return answers_per_question_histogram(_posts(spark, tables_dir))


def unanswered_questions_job(spark, tables_dir):
    return unanswered_questions(_posts(spark, tables_dir))


def questions_by_weekday_hour_job(spark, tables_dir):
    return questions_by_weekday_hour(_posts(spark, tables_dir))


def answered_share_by_tag_job(spark, tables_dir):
    return answered_share_by_tag(_posts(spark, tables_dir))


def approx_first_answer_latency_quantiles_job(spark, tables_dir):
    return approx_first_answer_latency_quantiles(_posts(spark, tables_dir))


def approx_distinct_answerers_by_archive_job(spark, tables_dir):
    return approx_distinct_answerers_by_archive(_posts(spark, tables_dir))


def iterative_trimmed_latency_job(spark, tables_dir):
    return iterative_trimmed_latency(_posts(spark, tables_dir))
