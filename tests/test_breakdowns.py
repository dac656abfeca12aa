"""Breakdown reports against expected-result SQL, and the approximate and iterative
reports against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from forumlake.plans import breakdowns as B
from forumlake.plans import reports as R
from tests.fixtures import small_posts

JOBS = {
    "answered_share_by_archive": B.answered_share_by_archive_job,
    "answered_share_by_year": B.answered_share_by_year_job,
    "first_answer_latency_by_archive": B.first_answer_latency_by_archive_job,
    "first_answer_latency_by_year": B.first_answer_latency_by_year_job,
    "first_answer_latency_trimmed_by_archive": B.first_answer_latency_trimmed_by_archive_job,
    "fast_answers_by_weekday_by_archive": B.fast_answers_by_weekday_by_archive_job,
    "accepted_answer_latency": B.accepted_answer_latency_job,
    "answers_per_question_histogram": B.answers_per_question_histogram_job,
    "unanswered_questions": B.unanswered_questions_job,
    "questions_by_weekday_hour": B.questions_by_weekday_hour_job,
    "answered_share_by_tag": B.answered_share_by_tag_job,
}


def _waits_minutes(tables_dir):
    sql = """
    WITH q AS (SELECT archive_id, id, min(creation_date) qt FROM posts WHERE post_type_id = 1
               GROUP BY ALL HAVING bool_or(coalesce(answer_count > 0, false))),
         a AS (SELECT archive_id, parent_id id, min(creation_date) ft FROM posts
               WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY ALL)
    SELECT archive_id, (epoch(date_trunc('minute', ft)) - epoch(date_trunc('minute', qt))) / 60 AS m,
           date_diff('day', CAST(qt AS DATE), CAST(ft AS DATE)) AS d
    FROM q JOIN a USING (archive_id, id)
    """
    import duckdb
    import os
    con = duckdb.connect()
    con.execute(f"CREATE VIEW posts AS SELECT * FROM '{os.path.join(tables_dir, 'posts.parquet')}'")
    return con.execute(sql).df()


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_quantiles_within_rank_bound(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    waits = _waits_minutes(tables_dir)
    got = {r.archive_id: r for r in B.approx_first_answer_latency_quantiles_job(spark, tables_dir).collect()}
    assert set(got) == set(waits.archive_id)
    for site, g in waits.groupby("archive_id"):
        values = np.sort(g.m.to_numpy())
        n = len(values)
        r = got[site]
        assert r.questions == n
        for p, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(p * n)
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo <= hi, "value not among the waits"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1e-9


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_distinct_answerers_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    import duckdb
    import os
    con = duckdb.connect()
    exact = dict(con.execute(f"""SELECT archive_id, count(DISTINCT owner_user_id) FROM
        '{os.path.join(tables_dir, 'posts.parquet')}' WHERE post_type_id = 2 GROUP BY 1""").fetchall())
    answers = dict(con.execute(f"""SELECT archive_id, count(DISTINCT id) FROM
        '{os.path.join(tables_dir, 'posts.parquet')}' WHERE post_type_id = 2 GROUP BY 1""").fetchall())
    rows = B.approx_distinct_answerers_by_archive_job(spark, tables_dir).collect()
    assert {r.archive_id for r in rows} == set(exact)
    for r in rows:
        assert r.answers == answers[r.archive_id]
        assert abs(r.answerers - exact[r.archive_id]) <= 0.05 * exact[r.archive_id]


def _iterate(waits, k=2.0):
    w = np.asarray(waits, dtype=float)
    rounds = 0
    while len(w) >= 2:
        m, s = w.mean(), w.std(ddof=1)
        if s == 0:
            break
        kept = w[w < m + k * s]
        if len(kept) == len(w):
            break
        w, rounds = kept, rounds + 1
    return rounds, w


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_iterative_trim_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rounds, kept = _iterate(_waits_minutes(tables_dir).d.to_numpy())
    r = B.iterative_trimmed_latency_job(spark, tables_dir).collect()[0]
    assert r.rounds == rounds
    assert r.observations == len(kept)
    assert r.maximum_time_days == int(kept.max())
    assert r.mean_time_days == pytest.approx(kept.mean())
    assert r.standard_deviation_days == pytest.approx(kept.std(ddof=1))


def test_iterative_trim_on_small_table(spark):
    posts = small_posts(spark)
    r = B.iterative_trimmed_latency(posts, k=1.0).collect()[0]
    # waits 1, 0, 554, 0: one round removes 554, then 1 >= 1/3 + 0.577 goes too
    rounds, kept = _iterate([1, 0, 554, 0], k=1.0)
    assert (r.rounds, r.observations) == (rounds, len(kept))


def test_breakdowns_agree_with_totals(spark, sf01):
    per_site = B.answered_share_by_archive_job(spark, sf01).toPandas()
    total = R.answered_share_job(spark, sf01).collect()[0]
    assert per_site.posts_total.sum() == total.posts_total
    assert per_site.posts_answered.sum() == total.posts_answered
