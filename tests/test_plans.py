"""Physical plans of the reports: filters reach the scan, unused text columns
are never read, and no join compares all pairs."""

from __future__ import annotations

import re

import pytest

from forumlake.plans import activity as A
from forumlake.plans import breakdowns as B
from forumlake.plans import quality as Q
from forumlake.plans import reports as R
from forumlake.tables import read_table

REPORTS = [
    R.answer_latency, R.answer_latency_trimmed, R.answered_share, R.answers_by_weekday,
    R.first_answer_latency, R.fast_answers_by_weekday, B.answered_share_by_archive,
    B.first_answer_latency_by_archive, B.answer_latency_by_archive,
    B.fast_answers_by_weekday_by_archive, B.accepted_answer_latency,
    B.answers_per_question_histogram, B.unanswered_questions, B.questions_by_weekday_hour,
    B.answered_share_by_tag, B.approx_first_answer_latency_quantiles,
    B.approx_distinct_answerers_by_archive, Q.orphan_answers, Q.answer_count_mismatch,
    Q.accepted_answer_check, Q.negative_wait_answers, A.answer_latency_by_tag,
]

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("fn", REPORTS, ids=lambda f: f.__name__)
def test_report_plan(spark, sf01, fn):
    plan = formatted(fn(read_table(spark, sf01, "posts")))
    assert not any(op in plan for op in ALL_PAIRS)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas, "no Parquet scan"
    for schema in schemas:
        for text_column in ("body:", "title:", "owner_display_name:", "content_license:"):
            assert text_column not in schema, f"{fn.__name__} reads {text_column}"
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    uses_type = [p for p in pushed if "post_type_id" in p]
    if fn not in (B.approx_distinct_answerers_by_archive,):
        assert uses_type or any("answer_count" in p for p in pushed), pushed


def test_question_and_answer_sides_aggregate_before_join(spark, sf01):
    conf = spark.conf
    old = conf.get("spark.sql.autoBroadcastJoinThreshold")
    conf.set("spark.sql.adaptive.enabled", "false")
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = R.first_answer_latency(read_table(spark, sf01, "posts"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.adaptive.enabled", "true")
        conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # each side is shuffled once, by its aggregation on (site, id); the
    # sort-merge join reuses that partitioning and adds no shuffle of its own
    assert "SortMergeJoin" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(archive_id", plan)) == 2
    assert plan.count("partial_min(creation_date") == 2
