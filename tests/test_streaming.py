"""Streaming queries, stopped and restarted, against their batch forms."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forumlake.plans import breakdowns as B
from forumlake.plans import quality as Q
from forumlake.streaming import ingest as SI
from forumlake.streaming import reports as SR
from forumlake.streaming.runner import read_result, run_available
from forumlake.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(df, folder, part):
    """Drop one arrival batch of rows into the landing folder as new files."""
    df.coalesce(1).write.mode("append").parquet(folder)


def arrivals(df, n=3):
    """The rows split into ``n`` batches by a hash, so order is mixed within sites."""
    h = F.abs(F.xxhash64(*df.columns)) % n
    return [df.where(h == i) for i in range(n)]


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def posts_case(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, read_table(spark, tables_dir, "posts")


def _landing(tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    return folder


def test_answered_share_stream_with_restart(spark, posts_case, tmp_path):
    tables_dir, posts = posts_case
    landing, result, ck = _landing(tmp_path), str(tmp_path / "result"), str(tmp_path / "ck")
    parts = arrivals(posts)
    land(parts[0], landing, 0)
    run_available(SR.stream_answered_share_by_archive(spark, landing, result, ck, posts.schema))
    land(parts[1], landing, 1)
    land(parts[2], landing, 2)
    run_available(SR.stream_answered_share_by_archive(spark, landing, result, ck, posts.schema))
    run_available(SR.stream_answered_share_by_archive(spark, landing, result, ck, posts.schema))
    got = read_result(spark, result, SR.SHARE_SCHEMA)
    assert same(got, B.answered_share_by_archive(posts))


def test_first_answer_latency_stream_answers_before_questions(spark, posts_case, tmp_path):
    tables_dir, posts = posts_case
    landing, result, ck = _landing(tmp_path), str(tmp_path / "result"), str(tmp_path / "ck")
    answers, others = posts.where("post_type_id = 2"), posts.where("post_type_id <> 2")
    land(answers, landing, 0)
    run_available(SR.stream_first_answer_latency_by_archive(spark, landing, result, ck, posts.schema))
    land(others, landing, 1)
    run_available(SR.stream_first_answer_latency_by_archive(spark, landing, result, ck, posts.schema))
    got = read_result(spark, result, SR.LATENCY_SCHEMA).collect()
    want = B.first_answer_latency_by_archive(posts).collect()
    key = lambda r: r.archive_id
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert (g.archive_id, g.questions, g.maximum_time_days) == (w.archive_id, w.questions, w.maximum_time_days)
        assert g.mean_time_days == pytest.approx(w.mean_time_days)
        assert (g.standard_deviation_days is None) == (w.standard_deviation_days is None)
        if g.standard_deviation_days is not None:
            assert g.standard_deviation_days == pytest.approx(w.standard_deviation_days)


def test_dedupe_stream_drops_late_copies(spark, posts_case, tmp_path):
    tables_dir, posts = posts_case
    landing, out, ck = _landing(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck")
    parts = arrivals(posts)
    land(parts[0], landing, 0)
    run_available(SI.stream_dedupe_posts(spark, landing, out, ck, posts.schema))
    land(parts[1], landing, 1)
    land(parts[2].unionByName(parts[0]), landing, 2)
    run_available(SI.stream_dedupe_posts(spark, landing, out, ck, posts.schema))
    run_available(SI.stream_dedupe_posts(spark, landing, out, ck, posts.schema))
    got = read_result(spark, out, posts.schema)
    assert same(got, Q.dedupe_posts_exact(posts))


def test_stream_ingest_matches_python_parser(spark, sf01, tmp_path):
    import datetime as dt
    import xml.etree.ElementTree as ET

    from forumlake.functions.names import snake_case
    from forumlake.schemas import BRONZE_TYPES, bronze_schema
    from tests.test_dump import good_row_line, load_lines

    types = {c: repr(t) for c, t in BRONZE_TYPES["Posts"]}

    def typed(v, t):
        if t in ("LongType()", "IntegerType()"):
            return int(v)
        if t == "TimestampNTZType()":
            return dt.datetime.fromisoformat(v)
        return v

    want, bad = [], 0
    for (site, member), lines in load_lines(sf01).items():
        if member != "Posts.xml":
            continue
        for i, (_, line) in enumerate(lines):
            text = line.rstrip("\r")
            text = text[1:] if i == 0 and text.startswith("﻿") else text
            if not text.lstrip(" \t").startswith("<row"):
                continue
            if not good_row_line(text):
                bad += 1
                continue
            rec = dict.fromkeys(types)
            for a, v in ET.fromstring(text.strip()).attrib.items():
                rec[snake_case(a)] = typed(v, types[snake_case(a)])
            rec["archive_id"] = site
            want.append(rec)
    dump = read_table(spark, sf01, "dump_rows")
    root = tmp_path
    for q in SI.stream_ingest_posts(spark, sf01 + "/dump_rows.parquet", str(root / "b"),
                                    str(root / "q"), str(root / "ck"), dump.schema):
        run_available(q)
    got = [r.asDict() for r in read_result(spark, str(root / "b"), bronze_schema("Posts"))
           .select(*bronze_schema("Posts").fieldNames()).collect()]
    key = lambda r: (r["archive_id"], r["id"], str(r["last_activity_date"]), r["score"] or 0)
    assert sorted(got, key=key) == sorted(want, key=key)
    assert read_result(spark, str(root / "q"), SI.QUARANTINE_SCHEMA).count() == bad


@pytest.mark.parametrize("incremental", [False, True])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_first_answer_latency_stream_retracts_changed_waits(spark, request, which, incremental,
                                                           tmp_path):
    tables_dir = request.getfixturevalue(which)
    posts = read_table(spark, tables_dir, "posts")
    landing, result, ck = _landing(tmp_path), str(tmp_path / "result"), str(tmp_path / "ck")
    # latest rows first: answers that come later are earlier, so waits shrink
    late_first = F.col("creation_date") >= F.lit("2018-01-01").cast("timestamp_ntz")
    for i, part in enumerate([posts.where(late_first), *arrivals(posts.where(~late_first), 2)]):
        land(part, landing, i)
        run_available(SR.stream_first_answer_latency_by_archive(
            spark, landing, result, ck, posts.schema, incremental=incremental))
    run_available(SR.stream_first_answer_latency_by_archive(
        spark, landing, result, ck, posts.schema, incremental=incremental))
    got = {r.archive_id: r for r in read_result(spark, result, SR.LATENCY_SCHEMA).collect()}
    want = {r.archive_id: r for r in B.first_answer_latency_by_archive(posts).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.questions, g.maximum_time_days) == (w.questions, w.maximum_time_days)
        assert g.mean_time_days == pytest.approx(w.mean_time_days)
        if w.standard_deviation_days is None:
            assert g.standard_deviation_days is None
        else:
            assert g.standard_deviation_days == pytest.approx(w.standard_deviation_days, rel=1e-9)
