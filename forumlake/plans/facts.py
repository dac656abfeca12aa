"""Tables for analysis: question facts, waiting curves, user cohorts, and texts of the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.functions.tags import tag_names
from forumlake.operators import posts as P
from forumlake.plans.activity import DOWN_VOTE, UP_VOTE
from forumlake.sources.layers import read_sites, write_sites
from forumlake.tables import read_table, scratch_dir

# Revision types that set a post's title, body and tags: first text, edit, rollback.
TITLE_REVISIONS, BODY_REVISIONS, TAG_REVISIONS = [1, 4, 7], [2, 5, 8], [3, 6, 9]

# The account that stands for a site's community as a whole.
COMMUNITY_USER = -1


def question_facts(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """One row per question with its tags, answers, acceptance, comments and votes.

    A question is a key with a type-1 row; copies and versions of a row count
    once. Every side is aggregated by question before it is joined.
    """
    rows = posts.where(F.col("post_type_id") == P.QUESTION)
    questions = rows.groupBy("archive_id", "id").agg(
        F.min("creation_date").alias("creation_date"),
        F.max("view_count").alias("view_count"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(F.collect_set("tags"), tag_names)))).alias("tags"),
    )
    # Answers and the questions' pointers to accepted ones meet in one group per answer.
    answers = posts.where((F.col("post_type_id") == P.ANSWER) & F.col("id").isNotNull()).select(
        "archive_id", F.col("parent_id").alias("id"), F.col("id").alias("answer"),
        F.lit(True).alias("exists"), F.lit(False).alias("accepted"), "creation_date")
    pointers = rows.where("accepted_answer_id is not null").select(
        "archive_id", "id", F.col("accepted_answer_id").alias("answer"),
        F.lit(False).alias("exists"), F.lit(True).alias("accepted"),
        F.lit(None).cast("timestamp_ntz").alias("creation_date"))
    answered = (
        answers.unionByName(pointers).groupBy("archive_id", "id", "answer")
        .agg(F.max("exists").alias("exists"), F.max("accepted").alias("accepted"),
             F.min("creation_date").alias("creation_date"))
        .where("exists").groupBy("archive_id", "id")
        .agg(F.count("*").alias("answers"), F.min("creation_date").alias("first_answer_date"),
             F.max("accepted").alias("has_accepted"))
    )
    commented = (
        comments.select("archive_id", "post_id", F.col("id").alias("comment")).distinct()
        .groupBy("archive_id", F.col("post_id").alias("id")).agg(F.count("comment").alias("comments"))
    )
    voted = (
        votes.where(F.col("vote_type_id").isin(UP_VOTE, DOWN_VOTE))
        .select("archive_id", "post_id", "vote_type_id", F.col("id").alias("vote")).distinct()
        .groupBy("archive_id", F.col("post_id").alias("id")).agg(
            F.count(F.when(F.col("vote_type_id") == UP_VOTE, F.col("vote"))).alias("up_votes"),
            F.count(F.when(F.col("vote_type_id") == DOWN_VOTE, F.col("vote"))).alias("down_votes"))
    )
    joined = questions
    for side in (answered, commented, voted):
        joined = joined.join(side, ["archive_id", "id"], "left")

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return joined.select(
        "archive_id", "id", "creation_date", "view_count", "tags", number("answers"), "first_answer_date",
        F.coalesce("has_accepted", F.lit(False)).alias("has_accepted"),
        number("comments"), number("up_votes"), number("down_votes"))


def question_waiting_curve(posts: DataFrame) -> DataFrame:
    """Per site, the estimated share of questions still waiting after each number of days.

    The Kaplan-Meier estimate: a question without an answer counts as waiting
    until its site's latest post, and as unknown from then on. Questions are
    counted per day before anything is gathered by site, so what a window
    sorts is bounded by the calendar.
    """
    waits = P.question_keys(posts).join(P.first_answer_times(posts), ["archive_id", "id"], "left").groupBy(
        "archive_id", F.to_date("question_time").alias("asked"), F.to_date("first_answer_time").alias("replied")
    ).agg(F.count("*").alias("n"))
    latest = posts.groupBy("archive_id").agg(F.to_date(F.max("creation_date")).alias("latest"))
    days = F.greatest(F.date_diff(F.coalesce("replied", "latest"), F.col("asked")), F.lit(0))
    per_day = waits.join(latest, "archive_id").where("asked is not null").groupBy(
        "archive_id", days.alias("days")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("replied").isNotNull(), F.col("n")).otherwise(0)).alias("answered"))
    site = Window.partitionBy("archive_id")
    return (
        per_day.withColumn("at_risk", F.sum("n").over(site.orderBy(F.desc("days"))))
        .where("answered > 0")
        .withColumn("waiting_share", F.product(1 - F.col("answered") / F.col("at_risk")).over(site.orderBy("days")))
        .select("archive_id", "days", "at_risk", "answered", "waiting_share")
    )


def user_retention_by_cohort(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per site and month of first contribution, the users who contribute in each later month.

    Posts and comments are contributions; those of nobody and of the community
    account don't count. Each user keeps a set of months, bounded by the calendar.
    """
    def contributions(table: DataFrame, user: str) -> DataFrame:
        month = F.year("creation_date") * 12 + F.month("creation_date") - 1
        return table.where((F.col(user) != COMMUNITY_USER) & F.col("creation_date").isNotNull()).select(
            "archive_id", F.col(user).alias("user_id"), month.alias("month"))

    months = (
        contributions(posts, "owner_user_id").unionByName(contributions(comments, "user_id"))
        .groupBy("archive_id", "user_id").agg(F.collect_set("month").alias("months"))
        .select("archive_id", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    )
    active = months.groupBy("archive_id", "first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count("*").alias("active_users"))
    cohort = Window.partitionBy("archive_id", "first")
    return active.select(
        "archive_id", F.expr("make_date(first div 12, first % 12 + 1, 1)").alias("cohort_month"), "months_later",
        "active_users", F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(cohort).alias("cohort_users"))


def post_text_as_of(posthistory: DataFrame, moment: str = "2020-01-01 00:00:00") -> DataFrame:
    """Title, body and tags of every post as they stood at ``moment``, from its revisions.

    The latest revision of each kind up to then counts, of equally late ones
    that of the greatest id; null where a post has none. The moment is compared with times as stored.
    """
    kind = F.col("post_history_type_id")
    revisions = posthistory.where(
        (F.col("creation_date") <= F.lit(moment).cast("timestamp_ntz")) & F.col("text").isNotNull()
        & kind.isin(TITLE_REVISIONS + BODY_REVISIONS + TAG_REVISIONS))

    def latest(kinds: list[int]) -> Column:
        return F.max(F.when(kind.isin(kinds), F.struct("creation_date", "id", "text")))["text"]

    return revisions.groupBy("archive_id", "post_id").agg(
        latest(TITLE_REVISIONS).alias("title"), latest(BODY_REVISIONS).alias("body"),
        latest(TAG_REVISIONS).alias("tags"), F.max("creation_date").alias("revised_at"))


# ---------------------------------------------------------------- jobs

def question_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the question facts by site and read them back."""
    facts = question_facts(*(read_table(spark, tables_dir, t) for t in ("posts", "comments", "votes")))
    path = scratch_dir(spark, "question-facts")
    write_sites(facts, path)
    return read_sites(spark, path, facts.schema)


def question_waiting_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_waiting_curve(read_table(spark, tables_dir, "posts"))


def user_retention_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention_by_cohort(read_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "comments"))


def post_text_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_text_as_of(read_table(spark, tables_dir, "posthistory"))
