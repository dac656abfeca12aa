"""Small hand-built tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

POSTS_SCHEMA = (
    "id bigint, post_type_id int, accepted_answer_id bigint, parent_id bigint, "
    "creation_date timestamp_ntz, score int, view_count int, body string, "
    "owner_user_id bigint, owner_display_name string, last_editor_user_id bigint, "
    "last_edit_date timestamp_ntz, last_activity_date timestamp_ntz, title string, "
    "tags string, answer_count int, comment_count int, favorite_count int, "
    "closed_date timestamp_ntz, community_owned_date timestamp_ntz, "
    "content_license string, archive_id string"
)

COLUMNS = [c.split()[0] for c in POSTS_SCHEMA.split(", ")]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# (archive_id, id, post_type_id, parent_id, accepted_answer_id, answer_count, creation_date)
# with the case each row exercises.
SMALL_POSTS = [
    ("a", 1, 1, None, 2, 2, "2024-01-07 23:50:00"),    # Sunday question, two answers
    ("a", 2, 2, 1, None, None, "2024-01-08 00:10:00"),  # 20 minutes later, one midnight
    ("a", 3, 2, 1, None, None, "2024-01-10 12:00:00"),  # second answer
    ("a", 4, 1, None, None, 1, "2024-01-08 10:00:59"),  # Monday question
    ("a", 5, 2, 4, None, None, "2024-01-08 11:00:00"),  # 59m01s later, 60 minute marks
    ("a", 6, 1, None, None, 0, "2024-01-09 09:00:00"),  # counter says unanswered
    ("a", 7, 2, 99, None, None, "2024-01-09 10:00:00"), # orphan answer
    ("a", 8, 1, None, None, 1, "2022-01-01 00:00:00"),  # Saturday question
    ("a", 9, 2, 8, None, None, "2023-07-09 00:00:00"),  # exactly 554 days later
    ("a", 10, 5, None, None, None, "2024-01-09 11:00:00"),  # neither question nor answer
    ("a", 11, 2, 6, None, None, "2024-01-09 09:05:00"), # hidden by the stale counter
    ("b", 1, 1, None, 2, 1, "2024-01-10 08:00:00"),     # Wednesday question, second site
    ("b", 2, 2, 1, None, None, "2024-01-10 08:30:00"),  # answer id shared with site a
    ("b", 3, 1, None, None, None, "2024-01-11 08:00:00"),  # null counter
]


def small_posts(spark: SparkSession) -> DataFrame:
    rows = []
    for archive, pid, ptype, parent, accepted, count, created in SMALL_POSTS:
        row = dict.fromkeys(COLUMNS)
        row.update(
            archive_id=archive, id=pid, post_type_id=ptype, parent_id=parent,
            accepted_answer_id=accepted, answer_count=count, creation_date=ts(created),
            last_activity_date=ts(created), score=0,
        )
        rows.append(tuple(row[c] for c in COLUMNS))
    return spark.createDataFrame(rows, POSTS_SCHEMA)
