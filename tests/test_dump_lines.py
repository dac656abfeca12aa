"""Forms of dump files that XML allows or forbids, against Python's XML parser. All files are made up for the tests."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest

from forumlake.plans import ingest
from forumlake.sources.dump import classify_lines

ROW = '<row Id="1" Text="a &amp; b" />'
FILES = {
    "plain": ["<badges>", ROW, "</badges>"],
    "many on a line": ["<badges>", ROW * 3000, "</badges>"],
    "end tag": ["<badges>", '<row Id="1"></row>', '<row Id="2"> </row>', "</badges>"],
    "comments": ["<!-- one --><!-- - two -->", "<badges>", '<!-- <row Id="9"/> -->', ROW + "<!-- x -->", "</badges>", "<!-- last -->"],
    "declaration after comment": ["<!-- one -->", '<?xml version="1.0"?>', "<badges>", "</badges>"],
    "root attribute": ['<?xml version="1.0" encoding="utf-8"?>', '<badges site="x>y">', ROW, "</badges>"],
    "root attribute twice": ['<badges site="x" site="y">', ROW, "</badges>"],
    "root and row": ["<badges>" + ROW, ROW + "</badges>"],
    "one line": ['<?xml version="1.0"?><badges>' + ROW + "</badges>"],
    "empty root": ["<badges/>"],
    "empty root and row": ["<badges/>", ROW],
    "comment in value": ["<badges>", '<row Id="<!-- 1 -->" />', "</badges>"],
    "two hyphens": ["<badges>", "<!-- a -- b -->", "</badges>"],
    "bare ampersand": ["<badges>", '<row Id="a & b" />', "</badges>"],
    "cut short": ["<badges>", '<row Id="1" Text="a', "</badges>"],
    "attribute twice": ["<badges>", '<row Id="1" Id="2" />', "</badges>"],
    "no end": ["<badges>", ROW],
    "other end": ["<badges>", ROW, "</tags>"],
    "text": ["<badges>", ROW, "text", "</badges>"],
    "row outside": ["<badges>", "</badges>", ROW],
    "two roots": ["<badges>", "</badges>", "<badges>", "</badges>"],
    "blank": ["", ""],
}


def dump(spark, files, member="Badges.xml"):
    rows = [(name, member, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "archive_name string, member string, line_no long, line string")


def parsed(lines):
    # Text between elements is no error to the parser, but such a file isn't a dump.
    try:
        root = ET.fromstring("\n".join(lines))
    except ET.ParseError:
        return None
    return None if (root.text or "").strip() or any((r.tail or "").strip() for r in root) else [dict(r.attrib) for r in root]


def test_files_are_judged_as_the_parser_does(spark, tmp_path):
    report = {r.archive_name: r for r in ingest.ingest_dumps_to_bronze(dump(spark, FILES), str(tmp_path / "bronze")).collect()}
    bronze = ingest.read_bronze(spark, str(tmp_path / "bronze"), "Badges").groupBy("archive_id").count()
    counts = {r.archive_id: r["count"] for r in bronze.collect()}
    for name, lines in FILES.items():
        want = parsed(lines)
        assert report[name].status == ("rejected" if want is None else "loaded"), name
        assert report[name].row_count == counts.get(name, 0) == len(want or []), name
        assert report[name].columns == sorted({"archive_id"} | {k.lower() for r in want for k in r} if want is not None else []), name


def test_a_single_row_is_told_from_several(spark):
    lines = [ROW, "  " + ROW + "  ", ROW + ROW, '<row Id="1"></row>', ROW + "<!-- x -->", "<row/>", '<row Id="1"']
    got = classify_lines(dump(spark, {"a": lines})).orderBy("line_no").collect()
    assert [r.single_row for r in got] == [True, True, False, False, False, True, False]
    assert [r.elements for r in got] == [1, 1, 2, 1, 1, 1, 0]


def test_lines_that_break_a_file(spark, tmp_path):
    lines = ["<badges>", ROW, ROW + ROW, "", '<row Id="1"', "</badges>"]
    row = ingest.quarantine_malformed_dump_files(dump(spark, {"a": lines}), str(tmp_path / "quarantine")).first()
    assert (row.bad_lines, row.first_bad_line_no) == (3, 3)
