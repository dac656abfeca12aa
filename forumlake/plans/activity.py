"""Further answer and activity reports over the loaded dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.tags import tag_names
from forumlake.operators import posts as P
from forumlake.operators.dedupe import latest_per_key
from forumlake.operators.stats import summarise
from forumlake.operators.topk import top_k_per_group
from forumlake.plans.quality import VERSION_ORDER
from forumlake.plans.reports import question_waits
from forumlake.tables import read_table

UP_VOTE, DOWN_VOTE = 2, 3


def question_tags(posts: DataFrame) -> DataFrame:
    """Distinct ``(archive_id, id, tag)`` over question rows, both tag formats read."""
    return (
        posts.where(F.col("post_type_id") == P.QUESTION)
        .select("archive_id", "id", F.explode(tag_names("tags")).alias("tag"))
        .distinct()
    )


def answer_latency_by_tag(posts: DataFrame) -> DataFrame:
    """First-answer latency of counted questions per site and tag.

    A question counts under every tag it carries; questions without tags
    are not counted. Shows which topics wait longest for a first answer.
    """
    waits = question_waits(posts).select("archive_id", "id", "wait")
    tagged = waits.join(question_tags(posts), ["archive_id", "id"])
    return summarise(tagged, "wait", by=["archive_id", "tag"], count_as="questions")


def monthly_activity_by_archive(posts: DataFrame, comments: DataFrame,
                                votes: DataFrame) -> DataFrame:
    """Per site and calendar month: distinct questions and answers created,
    distinct comments and votes cast. Copies count once; ``month`` is the
    first day of the month, taken from the times as stored."""
    def monthly(df: DataFrame, where, name: str) -> DataFrame:
        rows = df.where(where) if where is not None else df
        return (
            rows.select("archive_id", "id",
                        F.trunc(F.to_date(F.col("creation_date")), "month").alias("month"))
            .groupBy("archive_id", "id").agg(F.min("month").alias("month"))
            .groupBy("archive_id", "month").agg(F.count(F.lit(1)).alias(name))
        )

    parts = [
        monthly(posts, F.col("post_type_id") == P.QUESTION, "questions"),
        monthly(posts, F.col("post_type_id") == P.ANSWER, "answers"),
        monthly(comments, None, "comments"),
        monthly(votes, None, "votes"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, ["archive_id", "month"], "full")
    return out.select(
        "archive_id", "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("questions", "answers", "comments", "votes")],
    )


def score_vote_agreement_by_archive(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per site: questions and answers, how many have up or down votes, and
    for how many the stored score of the current version equals up votes
    minus down votes. Vote copies count once."""
    current = latest_per_key(
        posts.where(F.col("post_type_id").isin(P.QUESTION, P.ANSWER))
        .select("archive_id", "id", "last_activity_date", "view_count", "score"),
        ["archive_id", "id"], VERSION_ORDER,
    ).select("archive_id", "id", "score")
    tally = (
        votes.where(F.col("vote_type_id").isin(UP_VOTE, DOWN_VOTE))
        .select("archive_id", "id", "post_id", "vote_type_id").distinct()
        .groupBy("archive_id", F.col("post_id").alias("id"))
        .agg((F.count(F.when(F.col("vote_type_id") == UP_VOTE, 1))
              - F.count(F.when(F.col("vote_type_id") == DOWN_VOTE, 1))).alias("vote_score"))
    )
    joined = current.join(tally, ["archive_id", "id"], "left")
    return joined.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("vote_score").alias("voted"),
        F.count(F.when(F.coalesce(F.col("vote_score"), F.lit(0)) == F.col("score"), 1)).alias("agree"),
    )


TOP_ANSWERERS = 10


def top_answerers_by_archive(posts: DataFrame, k: int = TOP_ANSWERERS) -> DataFrame:
    """Per site, the ``k`` users with the most answers (distinct answer ids),
    with how many of them their question accepted; ties go to the smaller
    user id. Deleted users (no owner) are not ranked."""
    answers = (
        posts.where((F.col("post_type_id") == P.ANSWER) & F.col("owner_user_id").isNotNull())
        .select("archive_id", "id", "owner_user_id", "parent_id").distinct()
    )
    accepted = (
        posts.where((F.col("post_type_id") == P.QUESTION) & F.col("accepted_answer_id").isNotNull())
        .select("archive_id", F.col("id").alias("parent_id"), F.col("accepted_answer_id").alias("id"))
        .distinct().withColumn("_accepted", F.lit(1))
    )
    per_user = (
        answers.join(accepted, ["archive_id", "parent_id", "id"], "left")
        .groupBy("archive_id", "owner_user_id", "id")
        .agg(F.max("_accepted").alias("_accepted"))
        .groupBy("archive_id", "owner_user_id")
        .agg(F.count(F.lit(1)).alias("answers"), F.count("_accepted").alias("accepted"))
    )
    ranked = top_k_per_group(
        per_user, ["archive_id"], [F.desc("answers"), F.asc("owner_user_id")], k,
        spread=["owner_user_id"],
    )
    return ranked.select("archive_id", F.col("rank").cast("int"), "owner_user_id",
                         "answers", "accepted")


# ---------------------------------------------------------------- jobs

def answer_latency_by_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_latency_by_tag(read_table(spark, tables_dir, "posts"))


def monthly_activity_by_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_activity_by_archive(read_table(spark, tables_dir, "posts"),
                                       read_table(spark, tables_dir, "comments"),
                                       read_table(spark, tables_dir, "votes"))


def top_answerers_by_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_answerers_by_archive(read_table(spark, tables_dir, "posts"))


def score_vote_agreement_by_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_vote_agreement_by_archive(read_table(spark, tables_dir, "posts"),
                                           read_table(spark, tables_dir, "votes"))
