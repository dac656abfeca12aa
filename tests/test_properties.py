"""Properties: results independent of session zone and partitioning, and the
date functions against plain Python on random times."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumlake.functions.dates import (
    day_boundaries,
    minute_boundaries,
    shifted_weekday_name,
    weekday_name,
    weekday_number,
)
from forumlake.functions.names import snake_case
from forumlake.plans import breakdowns as B
from forumlake.plans import reports as R
from forumlake.tables import read_table

ZONED = [R.answer_latency, R.answers_by_weekday, R.first_answer_latency, R.fast_answers_by_weekday,
         B.questions_by_weekday_hour, B.first_answer_latency_by_year, B.answered_share_by_year]


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("fn", ZONED, ids=lambda f: f.__name__)
def test_same_result_in_any_zone_and_partitioning(spark, odd_dir, fn):
    posts = read_table(spark, odd_dir, "posts")
    base = _rounded(fn(posts).collect())
    conf = spark.conf
    old_zone, old_parts = conf.get("spark.sql.session.timeZone"), conf.get("spark.sql.shuffle.partitions")
    try:
        for zone, parts in (("America/Los_Angeles", "3"), ("Asia/Kolkata", "17")):
            conf.set("spark.sql.session.timeZone", zone)
            conf.set("spark.sql.shuffle.partitions", parts)
            assert _rounded(fn(posts.repartition(5)).collect()) == base
    finally:
        conf.set("spark.sql.session.timeZone", old_zone)
        conf.set("spark.sql.shuffle.partitions", old_parts)


times = st.datetimes(min_value=dt.datetime(2009, 12, 25), max_value=dt.datetime(2024, 4, 5))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=200, max_size=200))
def test_date_functions_match_python(spark, pairs):
    # plus pairs straddling midnight and a daylight-saving change in some zones
    pairs = pairs + [
        (dt.datetime(2024, 1, 7, 23, 30, 59), dt.datetime(2024, 1, 8, 0, 30, 0)),
        (dt.datetime(2024, 3, 10, 1, 59, 59, 999000), dt.datetime(2024, 3, 10, 3, 0, 0)),
        (dt.datetime(2024, 1, 8, 10, 0, 59), dt.datetime(2024, 1, 8, 11, 0, 0)),
    ]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(
        "a", "b", day_boundaries("a", "b").alias("d"), minute_boundaries("a", "b").alias("m"),
        weekday_number("a").alias("n"), weekday_name("a").alias("w"),
        shifted_weekday_name(weekday_number("a")).alias("s"),
    ).collect()
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    for r in rows:
        a, b = r.a, r.b
        assert r.d == (b.date() - a.date()).days
        fa, fb = a.replace(second=0, microsecond=0), b.replace(second=0, microsecond=0)
        assert r.m == int((fb - fa).total_seconds() // 60)
        assert r.n == (a.isoweekday() % 7) + 1
        assert r.w == names[a.weekday()]
        assert r.s == names[(dt.date(1900, 1, 1) + dt.timedelta(days=r.n)).weekday()]


@given(st.text(alphabet="AbcDEfGHiJ_1", min_size=1, max_size=12))
def test_snake_case_is_idempotent(name):
    assert snake_case(snake_case(name)) == snake_case(name)
