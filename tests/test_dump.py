"""Dump ingest and scans against a brute-force reading of each file with
Python's own XML parser, plus round trips through the written layers."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from forumlake.functions.names import snake_case
from forumlake.plans import ingest as I
from forumlake.tables import read_table


def load_lines(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "dump_rows.parquet")).to_pylist()
    files = defaultdict(list)
    for r in t:
        files[(r["archive_name"], r["member"])].append((r["line_no"], r["line"]))
    return {k: sorted(v) for k, v in files.items()}


def good_row_line(text: str) -> bool:
    t = text.strip(" \t")
    if not (t.startswith("<row") and t.endswith("/>")):
        return False
    try:
        ET.fromstring(t)
        return True
    except ET.ParseError:
        return False


def brute_force(tables_dir):
    """(archive, member) -> (well_formed, [(line_no, attrs)], bad_lines, first_bad)."""
    out = {}
    for key, lines in load_lines(tables_dir).items():
        cleaned = [(n, l.rstrip("\r")) for n, l in lines]
        content = "\n".join(l for _, l in cleaned)
        if content.startswith("﻿"):
            content = content[1:]
        try:
            root = ET.fromstring(content)
            ok = True
        except ET.ParseError:
            ok = False
        rows, bad = [], []
        for i, (n, l) in enumerate(cleaned):
            text = l[1:] if i == 0 and l.startswith("﻿") else l
            s = text.strip(" \t")
            if s.startswith("<?xml") or (s.startswith("<") and not s.startswith("<row") and s.endswith(">")
                                         and " " not in s and "=" not in s):
                continue
            if good_row_line(text):
                rows.append((n, dict(ET.fromstring(text.strip()).attrib)))
            else:
                bad.append(n)
        if ok:
            assert len(rows) == len(root), key
        out[key] = (ok, rows if ok else [], len(bad), min(bad) if bad else None)
    return out


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, brute_force(tables_dir)


def test_ingest_report_matches_brute_force(spark, case, tmp_path):
    tables_dir, expected = case
    dump = read_table(spark, tables_dir, "dump_rows")
    got = {(r.archive_name, r.table_name + ".xml"): r
           for r in I.ingest_dumps_to_bronze(dump, str(tmp_path / "bronze")).collect()}
    assert set(got) == set(expected)
    for key, (ok, rows, _, _) in expected.items():
        r = got[key]
        assert r.status == ("loaded" if ok else "rejected"), key
        assert r.row_count == len(rows), key
        cols = sorted({snake_case(a) for _, attrs in rows for a in attrs} | {"archive_id"}) if ok else []
        assert list(r.columns) == cols, key


def test_quarantine_matches_brute_force(spark, case, tmp_path):
    tables_dir, expected = case
    dump = read_table(spark, tables_dir, "dump_rows")
    got = {(r.archive_name, r.member): (r.bad_lines, r.first_bad_line_no)
           for r in I.quarantine_malformed_dump_files(dump, str(tmp_path / "q")).collect()}
    want = {k: (b, f) for k, (ok, _, b, f) in expected.items() if not ok}
    assert got == want
    quarantined = spark.read.parquet(str(tmp_path / "q"))
    lines = load_lines(tables_dir)
    assert quarantined.count() == sum(len(lines[k]) for k in want)


def _typed(value: str, dtype: str):
    if dtype in ("LongType()", "IntegerType()"):
        return int(value)
    if dtype == "TimestampNTZType()":
        return dt.datetime.fromisoformat(value)
    if dtype == "BooleanType()":
        return value.lower() == "true"
    return value


def test_one_site_reload_leaves_other_sites(spark, sf01, tmp_path):
    dump = read_table(spark, sf01, "dump_rows")
    root = str(tmp_path / "bronze")
    I.ingest_dumps_to_bronze(dump, root, kinds=["Comments"]).count()
    before = sorted(tuple(r) for r in I.read_bronze(spark, root, "Comments").collect())
    site = I._busiest_site(dump)
    report = I.ingest_dumps_to_bronze(dump, root, sites=[site], kinds=["Comments"]).collect()
    assert {r.archive_name for r in report} == {site}
    after = sorted(tuple(r) for r in I.read_bronze(spark, root, "Comments").collect())
    assert after == before


def test_resume_equals_one_run(spark, sf01, tmp_path):
    dump = read_table(spark, sf01, "dump_rows")
    one = str(tmp_path / "one")
    full = I.ingest_dumps_to_bronze(dump, one)
    full_rows = sorted(tuple(r) for r in full.collect())
    two = str(tmp_path / "two")
    I.ingest_dumps_to_bronze(dump, two, kinds=["Badges", "Posts"]).count()
    resumed = sorted(tuple(r) for r in I.ingest_dumps_to_bronze(dump, two, resume=True).collect())
    assert resumed == full_rows
    for table in ("Posts", "Votes", "Badges"):
        a, b = I.read_bronze(spark, one, table), I.read_bronze(spark, two, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_does_not_double(spark, sf01, tmp_path):
    dump = read_table(spark, sf01, "dump_rows")
    root = str(tmp_path / "bronze")
    I.ingest_dumps_to_bronze(dump, root, kinds=["Votes"]).count()
    n = I.read_bronze(spark, root, "Votes").count()
    I.ingest_dumps_to_bronze(dump, root, kinds=["Votes"]).count()
    assert I.read_bronze(spark, root, "Votes").count() == n


XML_SAMPLE = (
    "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>\r\n<posts>\r\n"
    "  <row Id=\"1\" PostTypeId=\"1\" AnswerCount=\"1\" CreationDate=\"2024-01-07T23:50:00.123\" "
    "Body=\" &lt;p&gt;é &amp; b&#xA;c&lt;/p&gt; \" Title=\"\" Tags=\"&lt;glue&gt;\" />\r\n"
    "  <row Id=\"2\" PostTypeId=\"2\" ParentId=\"1\" CreationDate=\"2024-01-08T00:10:00.000\" Body=\"x\" />\r\n"
    "</posts>\r\n"
)


def _dump_of(spark, site, member, text):
    rows = [(site, member, i + 1, l) for i, l in enumerate(text.split("\n")) if l != ""]
    return spark.createDataFrame(rows, "archive_name string, member string, line_no bigint, line string")


def test_bare_ampersand_rejects_the_file(spark, tmp_path):
    # a made-up file whose middle row carries an unescaped ampersand
    broken = XML_SAMPLE.replace('Body="x"', 'Body="a & b"')
    dump = _dump_of(spark, "s", "Posts.xml", broken).unionByName(
        _dump_of(spark, "t", "Posts.xml", XML_SAMPLE))
    report = {r.archive_name: r for r in I.ingest_dumps_to_bronze(dump, str(tmp_path / "b")).collect()}
    assert report["s"].status == "rejected" and report["s"].row_count == 0
    assert report["t"].status == "loaded" and report["t"].row_count == 2
    assert {r.archive_id for r in I.read_bronze(spark, str(tmp_path / "b"), "Posts").collect()} == {"t"}


@pytest.mark.parametrize("name,job", [
    ("schema_drift_by_archive", I.schema_drift_by_archive_job),
])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, name, job, which):
    from tests.oracle import assert_same
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, name)


@pytest.mark.parametrize("name,column", [
    ("Id", "id"), ("PostTypeId", "post_type_id"), ("RevisionGUID", "revision_guid"),
    ("HTMLBody", "htmlbody"), ("Sha1Hash", "sha1_hash"), ("Post_Id", "post__id"),
    ("already_snake", "already_snake"), ("TagBased", "tag_based"),
])
def test_snake_case_rule(spark, name, column):
    from forumlake.functions.names import snake_case_column
    assert snake_case(name) == column
    assert snake_case(snake_case(name)) == column
    got = spark.createDataFrame([(name,)], "a string").select(snake_case_column("a")).first()[0]
    assert got == column
