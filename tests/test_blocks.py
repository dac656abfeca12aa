"""Building-block tables against their expected-result SQL."""

from __future__ import annotations

import pytest

from forumlake.plans import blocks as BL
from forumlake.tables import read_table

JOBS = {
    "filter_post_type": BL.filter_post_type_job,
    "filter_answered": BL.filter_answered_job,
    "join_answers_to_questions": BL.join_answers_to_questions_job,
    "day_boundaries": BL.day_boundaries_job,
    "minute_boundaries": BL.minute_boundaries_job,
    "weekday": BL.weekday_job,
    "parquet_sink": BL.parquet_sink_job,
    "union_archives": BL.union_archives_job,
    "tag_archive": BL.tag_archive_job,
}


def test_union_fills_missing_columns(spark, sf01):
    posts = read_table(spark, sf01, "posts")
    a = posts.where("archive_id = 'anvilcraft'").drop("content_license")
    b = posts.where("archive_id = 'brinelore'")
    from forumlake.operators.transform import union_sites
    out = union_sites([a, b])
    assert out.count() == a.count() + b.count()
    assert out.where("archive_id = 'anvilcraft' AND content_license IS NOT NULL").count() == 0
