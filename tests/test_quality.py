"""Data-quality checks against expected-result SQL and their own properties."""

from __future__ import annotations

import pytest

from forumlake.plans import quality as Q
from tests.fixtures import small_posts, ts
from tests.oracle import assert_same

JOBS = {
    "duplicate_post_keys": Q.duplicate_post_keys_job,
    "dedupe_posts_exact": Q.dedupe_posts_exact_job,
    "upsert_newer_dump_posts": Q.upsert_newer_dump_posts_job,
    "orphan_answers": Q.orphan_answers_job,
    "answer_count_mismatch": Q.answer_count_mismatch_job,
    "accepted_answer_check": Q.accepted_answer_check_job,
    "negative_wait_answers": Q.negative_wait_answers_job,
    "unknown_archive_rows": Q.unknown_archive_rows_job,
    "orphan_child_rows": Q.orphan_child_rows_job,
    "duplicate_keys_all_tables": Q.duplicate_keys_all_tables_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, tables_dir), tables_dir, name)


def test_dedupe_is_idempotent(spark, odd_dir):
    once = Q.dedupe_posts_exact_job(spark, odd_dir)
    assert once.count() == Q.dedupe_posts_exact(once).count()


def test_merge_with_itself_changes_nothing(spark, odd_dir):
    merged = Q.upsert_newer_dump_posts_job(spark, odd_dir)
    again = Q.upsert_newer_dump_posts(merged, merged)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_merge_prefers_latest_activity_then_views(spark):
    posts = small_posts(spark)
    base = posts.where("archive_id = 'a' AND id = 1")
    newer = base.selectExpr(*[
        "timestamp_ntz'2025-01-01 00:00:00' AS last_activity_date" if c == "last_activity_date"
        else ("7 AS score" if c == "score" else c) for c in base.columns
    ])
    more_views = base.selectExpr(*["5 AS view_count" if c == "view_count" else c for c in base.columns])
    merged = Q.upsert_newer_dump_posts(base, newer.unionByName(more_views)).collect()
    assert len(merged) == 1 and merged[0].score == 7
    merged2 = Q.upsert_newer_dump_posts(base, more_views).collect()
    assert merged2[0].view_count == 5


def test_negative_wait_truncates_toward_zero(spark):
    posts = small_posts(spark)
    q = posts.where("archive_id = 'a' AND id = 4")
    early = posts.where("archive_id = 'a' AND id = 5").selectExpr(*[
        "timestamp_ntz'2024-01-08 10:00:57.500' AS creation_date" if c == "creation_date" else c
        for c in posts.columns
    ])
    rows = Q.negative_wait_answers(q.unionByName(early)).collect()
    # 10:00:59 to 10:00:57.5 is -1.5 seconds
    assert [(r.id, r.parent_id, r.wait_seconds) for r in rows] == [(5, 4, -1)]
    assert ts("2024-01-08 10:00:59")
