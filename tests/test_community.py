"""Comments by revision, visits, standing, cores, search and active users against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from forumlake.operators.running import running_max
from forumlake.plans import active_users, search, standing, timelines
from forumlake.tables import read_table


@pytest.fixture(params=["sf01", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def rows(tables_dir, table, *columns):
    return pq.read_table(os.path.join(tables_dir, f"{table}.parquet"), columns=list(columns)).to_pylist()


def test_comments_by_revision(spark, tables_dir):
    revisions = defaultdict(set)
    for r in rows(tables_dir, "posthistory", "archive_id", "id", "post_id", "creation_date", "post_history_type_id", "text"):
        if r["post_history_type_id"] in (2, 5, 8) and r["text"] is not None:
            revisions[r["archive_id"], r["post_id"]].add((r["creation_date"], r["id"]))
    want = set()
    for r in rows(tables_dir, "comments", "archive_id", "id", "post_id", "creation_date"):
        around = revisions[r["archive_id"], r["post_id"]]
        date, revision = max((v for v in around if v[0] <= r["creation_date"]), default=(None, None))
        want.add((*r.values(), revision, date, sum(v[0] > r["creation_date"] for v in around)))
    got = timelines.comments_by_revision_job(spark, tables_dir).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_user_sessions(spark, tables_dir):
    actions = defaultdict(set)
    for kind, (table, user) in enumerate([("posts", "owner_user_id"), ("comments", "user_id"), ("posthistory", "user_id")]):
        for r in rows(tables_dir, table, "archive_id", user, "creation_date", "id"):
            if r[user] not in (None, -1):
                actions[r["archive_id"], r[user]].add((r["creation_date"], kind, r["id"]))
    want = set()
    for user, done in actions.items():
        visit = []
        for action in [*sorted(done), None]:
            if visit and (action is None or action[0] - visit[-1][0] >= dt.timedelta(minutes=30)):
                ids = [len({a[2] for a in visit if a[1] == k}) for k in range(3)]
                want.add((*user, visit[0][0], visit[-1][0], *ids))
                visit = []
            visit.append(action)
    got = timelines.user_sessions_job(spark, tables_dir).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_a_pause_of_exactly_the_limit_ends_a_visit(spark):
    at = [dt.datetime(2024, 1, 1, 23, 50) + dt.timedelta(minutes=m) for m in (0, 0, 29, 59, 88)]
    posts = spark.createDataFrame([("a", 1, t, i) for i, t in enumerate(at)],
                                  "archive_id string, owner_user_id long, creation_date timestamp_ntz, id long")
    none = posts.where("false").withColumnRenamed("owner_user_id", "user_id")
    got = timelines.user_sessions(posts, none, none).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.posts) for r in got] == [(at[0], at[2], 3), (at[3], at[4], 2)]


def answer_links(tables_dir):
    posts = rows(tables_dir, "posts", "archive_id", "id", "post_type_id", "parent_id", "owner_user_id")
    asked = defaultdict(set)
    for p in posts:
        if p["post_type_id"] == 1 and p["owner_user_id"] not in (None, -1):
            asked[p["archive_id"], p["id"]].add(p["owner_user_id"])
    return {(p["archive_id"], p["parent_id"], p["id"], a, p["owner_user_id"]) for p in posts
            if p["post_type_id"] == 2 and p["owner_user_id"] not in (None, -1)
            for a in asked[p["archive_id"], p["parent_id"]] if a != p["owner_user_id"]}


def test_answerer_rank(spark, tables_dir):
    want = {}
    links = answer_links(tables_dir)
    for site in {x[0] for x in links}:
        pairs = [(a, b) for s, _, _, a, b in links if s == site]
        users = sorted({u for p in pairs for u in p})
        place, n = {u: i for i, u in enumerate(users)}, len(users)
        flow = np.zeros((n, n))
        for a, b in pairs:
            flow[place[b], place[a]] += 1
        asks = flow.sum(axis=0)
        flow = np.where(asks > 0, flow / np.maximum(asks, 1), 1 / n)
        exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
        answers = Counter(b for _, b in pairs)
        want |= {(site, u): (answers[u], exact[i]) for u, i in place.items()}
    got = standing.answerer_rank_job(spark, tables_dir).collect()
    assert len(got) == len(want)
    for r in got:
        answers, exact = want[r.archive_id, r.user_id]
        assert r.answers == answers and math.isclose(r.standing, exact, rel_tol=1e-4)


def cores(near: dict) -> dict:
    """The core of each user, by taking out users with the fewest partners."""
    near, out, k = {u: set(v) for u, v in near.items()}, {}, 0
    while near:
        u = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[u]))
        out[u] = k
        for v in near.pop(u):
            near[v].discard(u)
    return out


def core_rows(near_by_site: dict) -> set:
    want = set()
    for site, near in near_by_site.items():
        core = cores(near)
        inner = {u for u in core if core[u] == max(core.values())}
        group = {}
        for u in sorted(inner):
            todo = [u] if u not in group else []
            while todo:
                v = todo.pop()
                if v not in group:
                    group[v] = u
                    todo += near[v] & inner
        want |= {(site, u, len(near[u]), core[u], group.get(u)) for u in near}
    return want


def test_core_communities(spark, tables_dir):
    near = defaultdict(lambda: defaultdict(set))
    for site, _, _, a, b in answer_links(tables_dir):
        near[site][a].add(b)
        near[site][b].add(a)
    got = standing.core_communities_job(spark, tables_dir).collect()
    assert len(got) == len({(r.archive_id, r.user_id) for r in got})
    assert {tuple(r) for r in got} == core_rows(near)


def test_cores_of_a_dense_graph(spark):
    rng = np.random.default_rng(3)
    near, posts = defaultdict(lambda: defaultdict(set)), []
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, 60, (500, 2)) ** 2 // 60 if a != b} | {(100, 101), (101, 102)}
    for i, (a, b) in enumerate(sorted(pairs)):
        near["s"][a].add(b)
        near["s"][b].add(a)
        posts += [("s", 2 * i, 1, None, a), ("s", 2 * i + 1, 2, 2 * i, b)]
    table = spark.createDataFrame(posts, "archive_id string, id long, post_type_id int, parent_id long, owner_user_id long")
    assert {tuple(r) for r in standing.core_communities(table).collect()} == core_rows(near)


def test_post_search(spark, tables_dir):
    texts = defaultdict(lambda: ["", ""])
    for p in rows(tables_dir, "posts", "archive_id", "id", "post_type_id", "title", "body"):
        if p["post_type_id"] in (1, 2):
            t = texts[p["archive_id"], p["id"]]
            t[:] = max(t[0], p["title"] or ""), max(t[1], p["body"] or "")
    word = re.compile(r"[^\W_]+")
    sites = defaultdict(dict)
    for (site, post), (title, body) in texts.items():
        body = re.sub(r"<[^>]*>|&[A-Za-z][A-Za-z0-9]*;|&#[0-9]+;", " ", body)
        sites[site][post] = Counter(w.lower() for w in word.findall(f"{title} {body}"))
    want = {}
    for t in rows(tables_dir, "tags", "archive_id", "tag_name"):
        posts = sites[t["archive_id"]]
        mean = sum(c.total() for c in posts.values()) / max(1, len(posts))
        scores = Counter()
        for w in {w.lower() for w in word.findall(t["tag_name"])}:
            holders = {p: c for p, c in posts.items() if w in c}
            n = len(holders)
            for p, c in holders.items():
                scores[p] += math.log(1 + (len(posts) - n + 0.5) / (n + 0.5)) * 2.2 * c[w] / (
                    c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        best = sorted((-round(s, 6), p) for p, s in scores.items())[:10]
        want |= {(t["archive_id"], t["tag_name"], i): (p, -s) for i, (s, p) in enumerate(best, 1)}
    got = search.post_search_job(spark, tables_dir).collect()
    assert len(got) == len(want) > 100
    for r in got:
        post, score = want[r.archive_id, r.query, r.place]
        assert r.post_id == post and abs(r.score - score) < 2e-6


def test_words_are_counted_without_holding_other_posts(spark):
    found = spark.createDataFrame([("s", 1, ["b", "a", "b"]), ("s", 1, ["a"]), (None, 2, []), (None, 3, ["c"])],
                                  "archive_id string, post_id long, words array<string>")
    counted = search.count_in_posts(found)
    assert sorted(map(tuple, counted.collect()), key=str) == [
        ("s", 1, 1, "a", 1), ("s", 1, 3, "a", 1), ("s", 1, 3, "b", 2), (None, 3, 1, "c", 1)]
    assert "Aggregate" not in counted._jdf.queryExecution().executedPlan().toString()


def test_active_users(spark, tables_dir):
    active = defaultdict(set)
    for table, user in (("posts", "owner_user_id"), ("comments", "user_id")):
        for r in rows(tables_dir, table, "archive_id", user, "creation_date"):
            if r[user] not in (None, -1):
                active[r["archive_id"]].add((r["creation_date"].date(), r[user]))
    periods = active_users.years_by_month(dt.date(2010, 12, 1), dt.date(2024, 3, 1))
    assert (periods[0], periods[-1], len(periods)) == (
        (dt.date(2010, 1, 1), dt.date(2010, 12, 31)), (dt.date(2023, 4, 1), dt.date(2024, 3, 31)), 160)
    want = {(s, a, b): len(u) for s, days in active.items() for a, b in periods if (u := {u for d, u in days if a <= d <= b})}
    got = {(r.archive_id, r.first_day, r.last_day): r.active_users
           for r in active_users.active_users_any_period_job(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_days_added_twice_count_once(spark, tmp_path):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    active = spark.range(20_000).selectExpr("'a' archive_id", "if(id < 12000, date'2024-01-01', date'2024-01-02') day", "id % 15000 user_id")
    path = str(tmp_path / "days")
    for part in ("day = date'2024-01-01'", "day = date'2024-01-02'", "user_id < 5000"):
        active_users.add_days(active.where(part), path)
    both, one = active_users.active_users(spark, path, [(days[0], days[1]), (days[1], days[1])]).orderBy("first_day").collect()
    assert abs(both.active_users - 15_000) < 750 and abs(one.active_users - 8_000) < 400


def test_running_values_cross_slices(spark):
    table = spark.createDataFrame([(None, 1, 5), (None, 2, None), (None, 12, 3), (None, 25, None), ("b", 1, None), ("b", 30, 1)],
                                  "g string, t int, v int")
    got = running_max(table, ["g"], (table.t / 10).cast("int"), ["t"], table.v).orderBy("g", "t").collect()
    assert [(r.running, r.seen) for r in got] == [(5, 1), (5, 1), (5, 2), (5, 2), (None, 0), (1, 1)]


def test_no_posts(spark, sf01):
    posts = read_table(spark, sf01, "posts").where("false")
    assert standing.answerer_rank(posts).count() == 0
    assert standing.core_communities(posts).count() == 0
