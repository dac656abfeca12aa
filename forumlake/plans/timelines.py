"""What happened in which order: comments and the revisions under them, and visits of users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.running import running_max
from forumlake.plans.facts import BODY_REVISIONS, COMMUNITY_USER
from forumlake.tables import read_table


def comments_by_revision(comments: DataFrame, posthistory: DataFrame) -> DataFrame:
    """The version of its post that each comment was written under.

    Per distinct comment its post's latest body revision up to then
    (``revision_id, revision_date``, null if there is none) and how many came
    later. Of revisions at the same time, the one with the greatest id counts.
    """
    revisions = posthistory.where(F.col("post_history_type_id").isin(BODY_REVISIONS) & F.col("text").isNotNull()).select(
        "archive_id", "id", "post_id", "creation_date").dropDuplicates(["archive_id", "id"])
    said = comments.select("archive_id", "id", "post_id", "creation_date").distinct()
    events = revisions.withColumn("is_comment", F.lit(False)).union(said.withColumn("is_comment", F.lit(True)))
    revision = F.when(~F.col("is_comment"), F.struct("creation_date", "id"))
    so_far = running_max(events, ["archive_id", "post_id"], F.to_date("creation_date"), ["creation_date", "is_comment"], revision)
    totals = revisions.groupBy("archive_id", "post_id").agg(F.count("*").alias("revisions"))
    return so_far.where("is_comment").join(totals, ["archive_id", "post_id"], "left").select(
        "archive_id", F.col("id").alias("comment_id"), "post_id", "creation_date",
        F.col("running.id").alias("revision_id"), F.col("running.creation_date").alias("revision_date"),
        F.coalesce(F.col("revisions") - F.col("seen"), F.lit(0)).alias("later_edits"))


def user_sessions(posts: DataFrame, comments: DataFrame, posthistory: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits of users, rebuilt from what they wrote.

    A visit ends when its user writes nothing for ``pause_minutes``. Returns
    its first and last action and how many different posts, comments and
    revisions it has.
    """
    kinds = {"posts": (posts, "owner_user_id"), "comments": (comments, "user_id"), "revisions": (posthistory, "user_id")}
    actions = reduce(DataFrame.union, [
        rows.where(F.col(user) != COMMUNITY_USER).select(
            "archive_id", F.col(user).alias("user_id"), F.col("creation_date").alias("at"), F.lit(kind).alias("kind"), "id")
        for kind, (rows, user) in kinds.items()]).distinct()
    user, day = ["archive_id", "user_id"], F.to_date("at")
    # Actions at the same time share a visit, so their order doesn't matter.
    timed = running_max(actions, user, day, ["at"], F.col("at"), with_own=False).drop("seen")
    pause = F.expr(f"make_dt_interval(0, 0, {int(pause_minutes)}, 0)")
    begins = F.when(F.col("before").isNull() | (F.col("at") >= F.col("before") + pause), F.col("at"))
    visits = running_max(timed.withColumnRenamed("running", "before"), user, day, ["at", F.col("before").asc_nulls_first()], begins)
    return visits.groupBy(*user, F.col("running").alias("started_at")).agg(
        F.max("at").alias("ended_at"),
        *[F.count_distinct(F.when(F.col("kind") == kind, F.col("id"))).alias(kind) for kind in kinds])


# ---------------------------------------------------------------- jobs

def comments_by_revision_job(spark, tables_dir):
    return comments_by_revision(read_table(spark, tables_dir, "comments"), read_table(spark, tables_dir, "posthistory"))


def user_sessions_job(spark, tables_dir):
    return user_sessions(*[read_table(spark, tables_dir, t) for t in ("posts", "comments", "posthistory")])
