"""Who answers whom: the standing of users, and the groups that answer each other most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators import posts as P
from forumlake.operators.graph import connected_components
from forumlake.plans.facts import COMMUNITY_USER
from forumlake.tables import read_table, shared_dir

DAMPING = 0.85
# Largest error of a user's standing, as a share of it.
PRECISION = 1e-4


def answer_links(posts: DataFrame) -> DataFrame:
    """Each answer with its question and both users: ``archive_id, question, answer, asker, answerer``.

    Answers to oneself and users who are unknown or stand for the community are left out.
    """
    def side(kind: int, question: str, user: str, *more: str) -> DataFrame:
        rows = posts.where((F.col("post_type_id") == kind) & (F.col("owner_user_id") != COMMUNITY_USER))
        return rows.select("archive_id", F.col(question).alias("question"), F.col("owner_user_id").alias(user),
                           *[F.col(c).alias("answer") for c in more]).distinct()

    asked, answered = side(P.QUESTION, "id", "asker"), side(P.ANSWER, "parent_id", "answerer", "id")
    return asked.join(answered, ["archive_id", "question"]).where("asker != answerer")


def answerer_rank(posts: DataFrame) -> DataFrame:
    """Standing of users by whom they answer: ``archive_id, user_id, answers, standing``.

    PageRank within each site, where askers pass their standing on to those who
    answer them. Users who never ask spread theirs over the whole site.
    """
    shared_dir(posts.sparkSession)
    links = answer_links(posts).groupBy("archive_id", "asker", "answerer").agg(F.count("*").alias("links"))
    asked = links.groupBy("archive_id", "asker").agg(F.sum("links").alias("all_links"))
    flows = links.join(asked, ["archive_id", "asker"]).select(
        "archive_id", "asker", "answerer", "links", (F.col("links") / F.col("all_links")).alias("share")).checkpoint(eager=True)
    users = (
        flows.select("archive_id", F.explode(F.array(
            F.struct(F.col("asker").alias("user_id"), F.lit(0).alias("links"), F.lit(True).alias("asks")),
            F.struct(F.col("answerer").alias("user_id"), "links", F.lit(False).alias("asks")))).alias("u"))
        .groupBy("archive_id", "u.user_id").agg(F.sum("u.links").alias("answers"), F.max("u.asks").alias("asks"))
    )
    sizes = users.groupBy("archive_id").agg(F.count("*").alias("users"))
    ranks = users.join(sizes, "archive_id").withColumn("standing", 1 / F.col("users")).checkpoint(eager=True)
    while True:
        received = flows.join(ranks.select("archive_id", F.col("user_id").alias("asker"), "standing"), ["archive_id", "asker"]).groupBy(
            "archive_id", F.col("answerer").alias("user_id")).agg(F.sum(F.col("standing") * F.col("share")).alias("received"))
        idle = ranks.groupBy("archive_id").agg(F.sum(F.when(~F.col("asks"), F.col("standing")).otherwise(0)).alias("idle"))
        standing = (1 - DAMPING) / F.col("users") + DAMPING * (F.coalesce("received", F.lit(0)) + F.col("idle") / F.col("users"))
        after = ranks.join(received, ["archive_id", "user_id"], "left").join(idle, "archive_id").select(
            "archive_id", "user_id", "answers", "asks", "users", standing.alias("standing"),
            F.abs(standing - F.col("standing")).alias("moved")).checkpoint(eager=True)
        # What is still to move is at most this multiple of the last move, and no standing is below (1 - DAMPING) / users.
        left = F.sum("moved") * DAMPING / (1 - DAMPING)
        unsettled = after.groupBy("archive_id").agg((left > PRECISION * (1 - DAMPING) / F.first("users")).alias("go_on")).where("go_on")
        ranks = after.drop("moved")
        if unsettled.isEmpty():
            return ranks.select("archive_id", "user_id", "answers", "standing")


def core_communities(posts: DataFrame) -> DataFrame:
    """The most tightly knit users of each site: ``archive_id, user_id, partners, core, community_id``.

    Partners are users of whom one answered the other. A user's ``core`` is the
    greatest k for which a set of users exists that holds the user and gives
    each member k partners within it. Users of their site's greatest core who
    are connected form a community, named by its smallest user id.
    """
    shared_dir(posts.sparkSession)
    links = answer_links(posts)
    pairs = links.select("archive_id", F.explode(F.array(
        F.struct(F.col("asker").alias("user_id"), F.col("answerer").alias("partner")),
        F.struct(F.col("answerer").alias("user_id"), F.col("asker").alias("partner")))).alias("p")
    ).select("archive_id", "p.*").distinct().checkpoint(eager=True)
    cores = pairs.groupBy("archive_id", "user_id").agg(F.count("*").alias("partners")).withColumn(
        "core", F.col("partners")).checkpoint(eager=True)
    down = Window.partitionBy("archive_id", "user_id").orderBy(F.desc("theirs")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        # A core can't exceed the greatest h for which h partners may have a core of h. Counting the partners of
        # each core first keeps users with very many partners small.
        theirs = cores.select("archive_id", F.col("user_id").alias("partner"), F.col("core").alias("theirs"))
        bounds = (
            pairs.join(theirs, ["archive_id", "partner"]).groupBy("archive_id", "user_id", "theirs").agg(F.count("*").alias("n"))
            .withColumn("h", F.least("theirs", F.sum("n").over(down)))
            .groupBy("archive_id", "user_id").agg(F.max("h").alias("h"))
        )
        after = cores.join(bounds, ["archive_id", "user_id"]).select(
            "archive_id", "user_id", "partners", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("fell")
        ).checkpoint(eager=True)
        cores = after.drop("fell")
        if after.where("fell").isEmpty():
            break
    top = cores.groupBy("archive_id").agg(F.max("core").alias("core"))
    inner = cores.join(top, ["archive_id", "core"], "left_semi").select("archive_id", "user_id")
    near = pairs.join(inner, ["archive_id", "user_id"], "left_semi").join(
        inner.withColumnRenamed("user_id", "partner"), ["archive_id", "partner"], "left_semi")
    groups = connected_components(near, ["archive_id"], "user_id", "partner").select(
        "archive_id", F.col("node").alias("user_id"), F.col("component").alias("community_id"))
    return cores.join(groups, ["archive_id", "user_id"], "left").select(
        "archive_id", "user_id", "partners", F.col("core").cast("int").alias("core"), "community_id")


# ---------------------------------------------------------------- jobs

def answerer_rank_job(spark, tables_dir):
    return answerer_rank(read_table(spark, tables_dir, "posts"))


def core_communities_job(spark, tables_dir):
    return core_communities(read_table(spark, tables_dir, "posts"))
