"""Tags that questions often carry together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.tags import tag_names
from forumlake.operators import posts as P
from forumlake.tables import read_table, shared_dir


def frequent_tag_sets(posts: DataFrame, least_share: float = 0.01, least_questions: int = 2) -> DataFrame:
    """Sets of two or more tags that many questions of a site carry: ``archive_id, tags, questions, share, lift``.

    A set is frequent if ``least_share`` of the site's questions, and
    ``least_questions`` at least, carry all of its tags. Sets grow by one tag a
    round, and only those that were frequent grow on. ``lift`` compares their
    share with what it would be if the tags came independently.
    """
    shared_dir(posts.sparkSession)
    rows = posts.where(F.col("post_type_id") == P.QUESTION)
    sites = rows.select("archive_id", "id").distinct().groupBy("archive_id").agg(F.count("*").alias("all_questions"))
    carried = rows.select("archive_id", "id", F.explode(tag_names(F.col("tags"))).alias("tag")).where("tag != ''").distinct()

    def frequent(sets: DataFrame, column: str) -> DataFrame:
        return sets.groupBy("archive_id", column).agg(F.count("*").alias("questions")).join(sites, "archive_id").where(
            (F.col("questions") >= least_questions) & (F.col("questions") / F.col("all_questions") >= least_share))

    singles = frequent(carried, "tag").withColumn("tag_share", F.col("questions") / F.col("all_questions")).checkpoint(eager=True)
    tags = carried.join(singles.select("archive_id", "tag"), ["archive_id", "tag"], "left_semi").checkpoint(eager=True)
    held = tags.select("archive_id", "id", F.array("tag").alias("tags"))
    found = None
    while True:
        # Sets are in order, so each is reached from the one without its last tag alone.
        longer = held.join(tags, ["archive_id", "id"]).where(F.col("tag") > F.element_at("tags", -1)).select(
            "archive_id", "id", F.concat("tags", F.array("tag")).alias("tags"))
        often = frequent(longer, "tags").checkpoint(eager=True)
        found = often if found is None else found.union(often)
        if often.isEmpty():
            break
        held = longer.join(often.select("archive_id", "tags"), ["archive_id", "tags"], "left_semi").checkpoint(eager=True)
    alone = found.select("archive_id", "tags", F.explode("tags").alias("tag")).join(
        singles.select("archive_id", "tag", "tag_share"), ["archive_id", "tag"]).groupBy("archive_id", "tags").agg(
        F.product("tag_share").alias("expected"))
    share = F.col("questions") / F.col("all_questions")
    return found.join(alone, ["archive_id", "tags"]).select(
        "archive_id", "tags", "questions", share.alias("share"), (share / F.col("expected")).alias("lift"))


# ---------------------------------------------------------------- jobs

def frequent_tag_sets_job(spark, tables_dir):
    return frequent_tag_sets(read_table(spark, tables_dir, "posts"))
