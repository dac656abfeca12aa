"""Duplicate clusters against reachability SQL and hand-built graphs."""

from __future__ import annotations

import pytest

from forumlake.plans import links as LK
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(LK.duplicate_question_clusters_job(spark, tables_dir), tables_dir,
                "duplicate_question_clusters")


def test_chain_hub_self_loop_and_sites(spark):
    rows = [
        # a chain 10-9-8-...-1 in site s, given in mixed directions, one link repeated
        *[("s", i, i + 1, 3) for i in range(1, 10, 2)],
        *[("s", i + 1, i, 3) for i in range(2, 10, 2)],
        ("s", 1, 2, 3),
        # a hub 100 with spokes, plus a self-link that forms nothing on its own
        *[("s", 100, 200 + i, 3) for i in range(5)],
        ("s", 300, 300, 3),
        # same ids in another site stay apart; a plain link (type 1) is ignored
        ("t", 1, 2, 3), ("t", 2, 5, 1),
    ]
    links = spark.createDataFrame(rows, "archive_id string, post_id bigint, related_post_id bigint, link_type_id int")
    got = {(r.archive_id, r.post_id): (r.cluster_id, r.cluster_size)
           for r in LK.duplicate_question_clusters(links).collect()}
    assert all(got[("s", i)] == (1, 10) for i in range(1, 11))
    assert got[("s", 100)] == (100, 6) and got[("s", 204)] == (100, 6)
    assert ("s", 300) not in got
    assert got[("t", 1)] == (1, 2) and got[("t", 2)] == (1, 2) and ("t", 5) not in got
    assert len(got) == 10 + 6 + 2
