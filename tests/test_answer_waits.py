"""The reports as written, against a plain-Python computation over the same rows."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from forumlake.plans import blocks, breakdowns, reports
from forumlake.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def groups(request, spark, data_root):
    """The folder, and per (site, answer id) the earliest question and answer time."""
    folder = f"{data_root}/{request.param}"
    rows = read_table(spark, folder, "posts").select(
        "archive_id", "id", "post_type_id", "parent_id", "answer_count", "creation_date").collect()
    asked = defaultdict(list)
    for r in rows:
        if (r.answer_count or 0) > 0:
            asked[r.archive_id, r.id].append(r.creation_date)
    found = defaultdict(lambda: ([], []))
    for r in rows:
        if r.post_type_id == 2 and None not in (r.archive_id, r.parent_id) and (r.archive_id, r.parent_id) in asked:
            found[r.archive_id, r.id][0].extend(t for t in asked[r.archive_id, r.parent_id] if t)
            found[r.archive_id, r.id][1].extend([r.creation_date] if r.creation_date else [])
    return folder, found


def across_sites(found):
    merged = defaultdict(lambda: ([], []))
    for (_, answer), (questions, answers) in found.items():
        merged[answer][0].extend(questions)
        merged[answer][1].extend(answers)
    return {k: (min(q, default=None), min(a, default=None)) for k, (q, a) in merged.items()}


def waits(pairs):
    return [(a.date() - q.date()).days for q, a in pairs if q and a]


def summary(days):
    return max(days), statistics.stdev(days), int(sum(days) / len(days))


def test_latency_and_trimmed_latency(spark, groups):
    folder, found = groups
    days = waits(across_sites(found).values())
    assert tuple(reports.answer_latency_job(spark, folder).first()) == pytest.approx(summary(days))
    kept = [d for d in days if d < 554]
    assert tuple(reports.answer_latency_trimmed_job(spark, folder).first()) == pytest.approx(summary(kept))


def test_weekdays_are_labelled_two_days_late(spark, groups):
    folder, found = groups
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    counts = defaultdict(int)
    for question, _ in across_sites(found).values():
        if question:
            counts[names[(question.weekday() + 2) % 7]] += 1
    got = {r.day_of_week: r.nr_of_questions for r in reports.answers_by_weekday_job(spark, folder).collect()
           if r.day_of_week}
    assert sum(got.values()) == sum(counts.values())
    assert sorted(got.values()) == sorted(counts.values())


def test_latency_by_site(spark, groups):
    folder, found = groups
    days = defaultdict(list)
    for (site, _), (questions, answers) in found.items():
        days[site] += waits([(min(questions, default=None), min(answers, default=None))])
    got = {r[0]: tuple(r)[1:] for r in breakdowns.answer_latency_by_archive_job(spark, folder).collect()}
    for site, d in days.items():
        assert got[site][:2] == (len(d), max(d, default=None))
        if len(d) > 1:
            assert got[site][2:] == pytest.approx(summary(d)[1:])


def test_earliest_times_per_answer_id(spark, groups):
    folder, found = groups
    assert blocks.grouped_min_job(spark, folder).count() == len(across_sites(found))
