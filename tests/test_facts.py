"""Tables for analysis against their expected-result SQL."""

from __future__ import annotations

import pytest

from forumlake.plans import facts
from tests.oracle import assert_same

JOBS = {
    "post_text_as_of": facts.post_text_as_of_job,
    "question_facts": facts.question_facts_job,
    "question_waiting_curve": facts.question_waiting_curve_job,
    "user_retention_by_cohort": facts.user_retention_by_cohort_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, tables_dir), tables_dir, name)


def test_waiting_curve_by_hand(spark):
    from tests.fixtures import small_posts

    got = facts.question_waiting_curve(small_posts(spark)).where("archive_id = 'a'").orderBy("days").collect()
    # Site a: waits of 0, 0, 1 and 554 days, all answered.
    assert [(r.days, r.at_risk, r.answered) for r in got] == [(0, 4, 2), (1, 2, 1), (554, 1, 1)]
    assert [r.waiting_share for r in got] == [0.5, 0.25, 0.0]
