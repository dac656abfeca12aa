"""Further reports against their expected-result SQL."""

from __future__ import annotations

import pytest

from forumlake.plans import activity as A
from tests.oracle import assert_same

JOBS = {
    "answer_latency_by_tag": A.answer_latency_by_tag_job,
    "monthly_activity_by_archive": A.monthly_activity_by_archive_job,
    "score_vote_agreement_by_archive": A.score_vote_agreement_by_archive_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, tables_dir), tables_dir, name)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_top_answerers_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(A.top_answerers_by_archive_job(spark, tables_dir), tables_dir, "top_answerers_by_archive")


def test_top_k_with_one_hot_group(spark):
    from pyspark.sql import functions as F

    from forumlake.operators.topk import top_k_per_group
    # one group holds most rows; ranking must match a plain sort
    rows = [("hot", i, (i * 7919) % 1000) for i in range(5000)] + [("cold", i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, user bigint, n bigint")
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("user")], 20, spread=["user"], buckets=8)
    want = sorted((r for r in rows if r[0] == "hot"), key=lambda r: (-r[2], r[1]))[:20]
    hot = sorted((r.rank, r.user, r.n) for r in got.collect() if r.g == "hot")
    assert [(u, n) for _, u, n in hot] == [(u, n) for _, u, n in want]
    assert sorted(r.user for r in got.collect() if r.g == "cold") == list(range(5))
