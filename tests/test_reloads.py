"""Which dump lines are well-formed, and what reloading leaves behind."""

from __future__ import annotations

from xml.etree import ElementTree

import pytest

from forumlake.operators import graph
from forumlake.operators.graph import connected_components
from forumlake.plans import ingest, quality, warehouse
from forumlake.sources.dump import classify_lines, dump_files, parse_rows
from tests.fixtures import small_posts

SCHEMA = "archive_name string, member string, line_no bigint, line string"

# Row lines made up for these tests; some are broken on purpose.
LINES = [
    '<row Id="1" Text="a b\u0085c" />',
    '<row Id="1" /><row Id="2" />',
    '<row Id="1" /> <row Id="2" Text="x &amp; y" />',
    "<row Id='1' Text='say \"so\"' />",
    '<row Id="1" /> a & b />',
    '<row Id="1" /><row Id="2" Text="a & b" />',
    '<row Id="1" Text="cut short',
    '<row Id="1" Id="2" />',
    '<row Id="1" Text="a < b" />',
    "<row />",
]


def dump(spark, files):
    """Dump lines of ``{(site, kind): [row lines]}``."""
    rows = []
    for (site, kind), lines in files.items():
        whole = ['<?xml version="1.0" encoding="utf-8"?>', f"<{kind.lower()}>", *lines, f"</{kind.lower()}>"]
        rows += [(site, f"{kind}.xml", n, line) for n, line in enumerate(whole)]
    return spark.createDataFrame(rows, SCHEMA)


def test_lines_are_judged_like_an_xml_parser(spark):
    lines = classify_lines(dump(spark, {(str(i), "Badges"): [x] for i, x in enumerate(LINES)}))
    files = {r.archive_name: r for r in dump_files(lines).collect()}
    parsed = parse_rows(lines.where("good_row"), ["Id", "Text"]).select("archive_name", "_attrs.Id", "_attrs.Text").collect()
    for i, line in enumerate(LINES):
        try:
            want = [(e.get("Id"), e.get("Text")) for e in ElementTree.fromstring(f"<badges>{line}</badges>")]
        except ElementTree.ParseError:
            assert not files[str(i)].well_formed, line
            continue
        assert files[str(i)].well_formed and files[str(i)].rows == len(want), line
        assert [(r.Id, r.Text) for r in parsed if r.archive_name == str(i)] == want, line


def ids(spark, root, kind):
    return sorted((r.archive_id, r.id) for r in ingest.read_bronze(spark, root, kind).collect())


def test_a_rejected_file_leaves_no_old_rows(spark, tmp_path):
    root = str(tmp_path / "bronze")
    ingest.ingest_dumps_to_bronze(dump(spark, {("a", "Badges"): ['<row Id="1" />'], ("b", "Badges"): ['<row Id="2" />']}), root)
    report = ingest.ingest_dumps_to_bronze(dump(spark, {("a", "Badges"): ['<row Id="3" & />']}), root).collect()
    assert [(r.status, r.row_count) for r in report] == [("rejected", 0)]
    assert ids(spark, root, "Badges") == [("b", 2)]


def test_resuming_another_dump_reloads_every_kind(spark, tmp_path):
    root = str(tmp_path / "bronze")
    old, new = ({("a", k): [f'<row Id="{n}" />'] for k in ("Badges", "Votes")} for n in (1, 2))
    ingest.ingest_dumps_to_bronze(dump(spark, old), root)
    ingest.ingest_dumps_to_bronze(dump(spark, new), root, kinds=["Badges"])
    ingest.ingest_dumps_to_bronze(dump(spark, new), root, resume=True)
    assert ids(spark, root, "Badges") == ids(spark, root, "Votes") == [("a", 2)]


def test_a_stop_within_a_write_is_redone(spark, tmp_path, monkeypatch):
    root, lines = str(tmp_path / "bronze"), dump(spark, {("a", k): ['<row Id="1" />'] for k in ("Badges", "Votes")})

    def stop(*args, **kwargs):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "write_text_file", stop)
        with pytest.raises(InterruptedError):
            ingest.ingest_dumps_to_bronze(lines, root)
    ingest.ingest_dumps_to_bronze(lines, root, resume=True)
    assert ids(spark, root, "Badges") == ids(spark, root, "Votes") == [("a", 1)]


def test_overwriting_a_site_without_questions_empties_it(spark, tmp_path):
    answers = small_posts(spark).where("archive_id = 'a' or post_type_id = 2")
    out = warehouse.overwrite_archive_partition(answers, str(tmp_path / "posts"), "b")
    assert {r.archive_id for r in out.select("archive_id").distinct().collect()} == {"a"}


def test_a_second_load_reports_its_own_rows(spark, tmp_path):
    archives = spark.createDataFrame([(1, "a"), (2, "b")], "archive_id bigint, archive_name string")
    silver = {"posts": small_posts(spark)}
    first, second = (
        sorted(map(tuple, warehouse.load_warehouse(silver, archives, str(tmp_path)).collect())) for _ in range(2))
    assert first == second == [("posts", 1, 11), ("posts", 2, 3)]


def test_negative_waits_ignore_the_session_time_zone(spark):
    # Made-up posts around a change to summer time in Los Angeles.
    posts = spark.sql("""
        SELECT 'a' archive_id, 1L id, 1 post_type_id, null parent_id, 1 answer_count, timestamp_ntz'2024-03-10 03:10:00' creation_date
        UNION ALL SELECT 'a', 2L, 2, 1L, null, timestamp_ntz'2024-03-10 02:30:00'""")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.wait_seconds for r in quality.negative_wait_answers(posts).collect()] == [-2400]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_chains_form_one_component(spark):
    chain = [1, *range(300, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a bigint, b bigint")
    out = connected_components(edges, [], "a", "b").collect()
    assert len(out) == 300 and {r.component for r in out} == {1}


def test_components_found_in_several_tasks_are_joined(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 100)
    chain = [*range(1, 301), 1000, 1001]
    edges = spark.createDataFrame([e for e in zip(chain, chain[1:]) if e != (300, 1000)], "a bigint, b bigint").repartition(5)
    out = {r.node: r.component for r in connected_components(edges, [], "a", "b").collect()}
    assert out == {n: 1 if n <= 300 else 1000 for n in chain}


def test_small_graphs_take_few_jobs(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (6, 6), (None, 7)], "a bigint, b bigint")
    spark.sparkContext.setJobGroup("small graph", "")
    try:
        out = connected_components(edges, [], "a", "b").collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, out)) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small graph")) <= 6
