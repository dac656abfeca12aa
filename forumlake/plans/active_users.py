"""Different users active in any period, from small stored summaries of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.plans.facts import COMMUNITY_USER
from forumlake.tables import read_table, scratch_dir

# A summary has up to 2**14 registers, for a standard error of 0.8 %; few users take a few bytes.
SUMMARY_SIZE = 14


def contributions(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Who wrote something on which day: ``archive_id, day, user_id``."""
    sides = [(posts, "owner_user_id"), (comments, "user_id")]
    one, two = (rows.where(F.col(user) != COMMUNITY_USER).select(
        "archive_id", F.to_date("creation_date").alias("day"), F.col(user).alias("user_id")) for rows, user in sides)
    return one.union(two)


def add_days(active: DataFrame, path: str) -> None:
    """Store a summary of the users of each site and day.

    New days are added without reading old ones. Adding a day again, whole or
    in part, is harmless: summaries of the same users count them once.
    """
    active.groupBy("archive_id", "day").agg(F.hll_sketch_agg("user_id", F.lit(SUMMARY_SIZE)).alias("users")).write.mode(
        "append").parquet(path)


def active_users(spark: SparkSession, path: str, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated number of different users in each period, first and last day included.

    Reads only the stored summaries: ``archive_id, first_day, last_day, active_users``.
    """
    wanted = spark.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    days = wanted.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return spark.read.parquet(path).join(days, "day").groupBy("archive_id", "first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("active_users"))


def years_by_month(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """The twelve calendar months that end with each month from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    start = [dt.date(m // 12, m % 12 + 1, 1) for m in range(months.start - 11, months.stop + 1)]
    return [(start[i], start[i + 12] - dt.timedelta(days=1)) for i in range(len(months))]


# ---------------------------------------------------------------- jobs

def active_users_any_period_job(spark, tables_dir):
    """Store the summaries of all days, then count the users of every twelve months."""
    path = scratch_dir(spark, "active-users")
    add_days(contributions(read_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "comments")), path)
    return active_users(spark, path, years_by_month(dt.date(2010, 12, 1), dt.date(2024, 3, 1)))
