"""Reports on the hand-built posts table, against hand-derived results."""

from __future__ import annotations

import pytest

from forumlake.plans import reports as R
from tests.fixtures import small_posts


@pytest.fixture(scope="module")
def posts(spark):
    return small_posts(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_answer_latency_as_written(posts):
    # answer ids 1..: id 2 merges across sites (min times), gaps 1, 3, 0, 554
    r = one(R.answer_latency(posts))
    assert r.maximum_time_days == 554
    assert r.standard_deviation_days == pytest.approx(276.3361, abs=1e-4)
    assert r.mean_time_days == 139


def test_answer_latency_trimmed_fixed_cutoff(posts):
    r = one(R.answer_latency_trimmed(posts))
    assert r.maximum_time_days == 3
    assert r.standard_deviation_days == pytest.approx(1.5275, abs=1e-4)
    assert r.mean_time_days == 1


def test_answered_share(posts):
    r = one(R.answered_share(posts))
    assert (r.posts_answered, r.posts_answered_accepted, r.posts_total) == (4, 2, 6)
    assert r.posts_answered_percentage == 66.67
    assert r.posts_accepted_answer_percentage == 33.33


def test_answered_share_without_questions(spark, posts):
    r = one(R.answered_share(posts.where("post_type_id = 2")))
    assert r.posts_total == 0
    assert r.posts_answered is None and r.posts_answered_percentage is None


def test_answers_by_weekday_as_written(posts):
    rows = [tuple(r) for r in R.answers_by_weekday(posts).collect()]
    assert rows[0] == ("Tuesday", 2)
    assert sorted(rows[1:]) == [("Monday", 1), ("Wednesday", 1)]


def test_first_answer_latency(posts):
    r = one(R.first_answer_latency(posts))
    assert r.maximum_time_days == 554
    assert r.standard_deviation_days == pytest.approx(276.8337, abs=1e-4)
    assert r.mean_time_days == pytest.approx(138.75)


def test_first_answer_latency_trimmed(posts):
    r = one(R.first_answer_latency_trimmed(posts, k=2))
    assert r.maximum_time_days == 554
    r1 = one(R.first_answer_latency_trimmed(posts, k=1))
    assert r1.maximum_time_days == 1
    assert r1.standard_deviation_days == pytest.approx(0.5774, abs=1e-4)
    assert r1.mean_time_days == pytest.approx(1 / 3)


def test_fast_answers_by_weekday(posts):
    rows = {r.day_of_week: r.nr_of_questions for r in R.fast_answers_by_weekday(posts).collect()}
    assert rows == {"Sunday": 1, "Wednesday": 1, "Monday": 0, "Saturday": 0}


def test_empty_input_gives_nulls(posts):
    empty = posts.where("false")
    for fn in (R.answer_latency, R.first_answer_latency, R.first_answer_latency_trimmed):
        r = one(fn(empty))
        assert r.maximum_time_days is None and r.mean_time_days is None
