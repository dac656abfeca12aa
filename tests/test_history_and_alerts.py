"""Stored histories, answer alerts and tag sets, over small tables made up for the tests and against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from forumlake.plans import history, tag_sets
from forumlake.streaming import alerts
from forumlake.streaming.runner import read_result, run_available

KEY = ["site", "id"]
DATES = [dt.date(2020, 12, 31), dt.date(2021, 12, 31), dt.date(2022, 12, 31)]


def test_versions_of_rows(spark, tmp_path):
    dumps = [
        [("a", 1, 5, None), ("a", 2, 0, "x"), ("b", 1, 7, "y")],
        [("a", 1, 5, None), ("a", 2, 1, "x"), ("a", 3, 3, "z")],
        [("a", 1, 5, "n"), ("a", 2, 1, "x"), ("b", 1, 7, "y")],
    ]
    a, b, c = DATES
    want = {("a", 1, 5, None, a, c), ("a", 1, 5, "n", c, None), ("a", 2, 0, "x", a, b), ("a", 2, 1, "x", b, None),
            ("b", 1, 7, "y", a, b), ("b", 1, 7, "y", c, None), ("a", 3, 3, "z", b, c)}
    path = str(tmp_path / "history")
    frames = [spark.createDataFrame(d, "site string, id long, n long, name string") for d in dumps]
    for date, dump in zip(DATES, frames):
        history.apply_dump(dump, path, KEY, date)
    assert {tuple(r) for r in history.read_history(spark, path).collect()} == want
    history.apply_dump(frames[-1], path, KEY, DATES[-1])
    assert sorted(map(str, history.read_history(spark, path).collect())) == sorted(
        map(str, spark.createDataFrame(list(want), history.read_history(spark, path).schema).collect()))


def test_a_stop_midway_is_made_good(spark, tmp_path):
    path = str(tmp_path / "history")
    frames = [spark.createDataFrame([("a", 1, n)], "site string, id long, n long") for n in (1, 2)]
    history.apply_dump(frames[0], path, KEY, DATES[0])
    before = history.read_history(spark, path).collect()
    history.apply_dump(frames[1], path, KEY, DATES[1])
    os.remove(os.path.join(path, f"open/as_of={DATES[1]}/_SUCCESS"))
    assert history.read_history(spark, path).collect() == before
    history.apply_dump(frames[1], path, KEY, DATES[1])
    assert history.read_history(spark, path).count() == 2


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-{text}")


POSTS = [
    # (delivery, id, type, parent, time)
    (0, 1, 1, None, at("01 10:00:30")), (0, 2, 2, 1, at("01 10:59:59.999")),  # in time
    (0, 3, 1, None, at("01 10:00:30")), (0, 4, 2, 3, at("01 11:00:00")),      # one minute mark too late
    (0, 5, 2, 6, at("01 09:00:00")), (1, 6, 1, None, at("03 10:00:00")),      # answered before it was asked
    (0, 7, 1, None, at("01 23:30:00")), (1, 8, 2, 7, at("02 00:10:00")),      # answered in the next delivery
    (0, 9, 1, None, at("01 23:40:00")), (1, 10, 2, 9, at("02 00:40:00")),     # too late in the next delivery
    (0, 9, 1, None, at("01 23:40:00")),                                       # a copy
    (1, 11, 1, None, at("03 11:00:20")), (1, 12, 5, None, at("03 12:00:00")),  # due at the very last post
    (1, 13, 1, None, at("03 11:01:00")),                                      # not due yet
    (0, 14, 2, None, at("01 12:00:00")),                                      # an answer to nothing
]


def test_alerts(spark, tmp_path):
    schema = "archive_id string, id long, post_type_id int, parent_id long, creation_date timestamp_ntz"
    source, out, checkpoint = (str(tmp_path / p) for p in ("posts", "alerts", "checkpoint"))
    for delivery in (0, 1):
        rows = [("s", *p[1:]) for p in POSTS if p[0] == delivery]
        posts = spark.createDataFrame(rows, schema)
        posts.write.mode("append").parquet(source)
        for _ in range(2):
            run_available(alerts.stream_answer_alerts(spark, source, out, checkpoint, posts.schema))
    got = sorted((r.id, r.creation_date, r.alert_at) for r in read_result(spark, out, alerts.ALERTS).collect())
    assert got == [(3, at("01 10:00:30"), at("01 11:00:00")), (9, at("01 23:40:00"), at("02 00:40:00")),
                   (11, at("03 11:00:20"), at("03 12:00:00"))]


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_frequent_tag_sets(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    tags = defaultdict(lambda: defaultdict(set))
    for p in pq.read_table(os.path.join(tables_dir, "posts.parquet"), columns=["archive_id", "id", "post_type_id", "tags"]).to_pylist():
        if p["post_type_id"] == 1:
            tags[p["archive_id"]][p["id"]] |= set(re.findall(r"[^<>|]+", p["tags"] or ""))
    want = {}
    for site, questions in tags.items():
        counts = Counter(s for t in questions.values() for n in range(1, len(t) + 1) for s in itertools.combinations(sorted(t), n))
        n = len(questions)
        want |= {(site, s): (c, c / n, c / n / math.prod(counts[t,] / n for t in s))
                 for s, c in counts.items() if len(s) > 1 and c >= 2 and c / n >= 0.01}
    got = tag_sets.frequent_tag_sets_job(spark, tables_dir).collect()
    assert len(got) == len(want) > 10
    for r in got:
        questions, share, lift = want[r.archive_id, tuple(r.tags)]
        assert r.questions == questions and math.isclose(r.share, share) and math.isclose(r.lift, lift)


class KeptState:
    """State of one group of questions, at a watermark of three hours."""

    exists, hasTimedOut, timeout = False, False, None

    def getCurrentWatermarkMs(self):
        return 180 * alerts.MINUTE

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, time):
        self.timeout = time


def test_one_call_watches_many_questions():
    minute, state = alerts.MINUTE, KeptState()
    rows = pd.DataFrame({"id": [1, 2, 2, 3, 4], "asked": [minute, minute, None, 170 * minute, None],
                         "answered": [None, None, 5 * minute, None, minute]})
    found = list(alerts.watch_questions(("a", 0), iter([rows]), state))
    assert [f.to_dict("records") for f in found] == [
        [{"archive_id": "a", "id": 1, "asked": minute, "alert": 61 * minute}]]
    assert state.timeout == 230 * minute - 2
    # Settled questions stay so when their rows come again.
    assert list(alerts.watch_questions(("a", 0), iter([rows]), state)) == []
