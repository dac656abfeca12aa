"""Hand-built odd rows: nulls, empty strings, look-alike values and colliding names."""

from __future__ import annotations

import pytest

from forumlake.plans import ingest as I
from forumlake.plans import quality as Q
from tests.fixtures import small_posts


def _variants(spark):
    base = small_posts(spark).where("archive_id = 'a' AND id = 1")

    def with_title(value):
        return base.selectExpr(*[f"{value} AS title" if c == "title" else c for c in base.columns])

    return [
        with_title("CAST(NULL AS STRING)"),
        with_title("CAST(NULL AS STRING)"),   # a verbatim copy: nulls equal nulls
        with_title("''"),                      # empty is not null
        with_title("'~'"),                     # a value that looks like a null mark
        with_title("' Title'"),                # surrounding space kept
        with_title("'TITLE'"),
        with_title("'title'"),                 # case kept
    ]


def test_versions_and_copies_of_one_key(spark):
    frames = _variants(spark)
    posts = frames[0]
    for f in frames[1:]:
        posts = posts.unionByName(f)
    r = Q.duplicate_post_keys(posts).collect()
    assert [(x.copies, x.versions) for x in r] == [(7, 6)]
    assert Q.dedupe_posts_exact(posts).count() == 6
    all_tables = {t: posts.limit(0) for t in Q.WAREHOUSE_TABLES}
    all_tables["posts"] = posts
    row = Q.duplicate_keys_all_tables({t: (df if t == "posts" else df.select("id", "archive_id"))
                                       for t, df in all_tables.items()}).where(
        "table_name = 'posts'").collect()[0]
    assert (row.rows, row.ids, row.repeated_ids, row.extra_versions) == (7, 1, 1, 5)


def test_upsert_picks_one_row_per_key_with_null_views(spark):
    frames = _variants(spark)
    posts = frames[0]
    for f in frames[1:]:
        posts = posts.unionByName(f)
    merged = Q.upsert_newer_dump_posts(posts.limit(0), posts).collect()
    assert len(merged) == 1


def test_colliding_attribute_names_fail_the_ingest(spark, tmp_path):
    # a made-up file whose attributes PostId and postId both map to post_id
    lines = [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<comments>",
        '  <row Id="1" PostId="2" />',
        '  <row Id="2" postId="3" />',
        "</comments>",
    ]
    dump = spark.createDataFrame([("s", "Comments.xml", i + 1, l) for i, l in enumerate(lines)],
                                 "archive_name string, member string, line_no bigint, line string")
    with pytest.raises(ValueError):
        I.ingest_dumps_to_bronze(dump, str(tmp_path / "b")).collect()


def test_empty_and_rowless_files(spark, tmp_path):
    lines = [
        ("s", "Tags.xml", 1, '<?xml version="1.0" encoding="utf-8"?>'),
        ("s", "Tags.xml", 2, "<tags>"),
        ("s", "Tags.xml", 3, "</tags>"),
        # no declaration and a root that does not close: not well-formed
        ("t", "Tags.xml", 1, "<tags>"),
        ("t", "Tags.xml", 2, '  <row Id="1" TagName="x" />'),
    ]
    dump = spark.createDataFrame(lines, "archive_name string, member string, line_no bigint, line string")
    report = {r.archive_name: r for r in I.ingest_dumps_to_bronze(dump, str(tmp_path / "b")).collect()}
    assert (report["s"].status, report["s"].row_count, list(report["s"].columns)) == ("loaded", 0, ["archive_id"])
    assert (report["t"].status, report["t"].row_count) == ("rejected", 0)
    q = {r.archive_name: r for r in I.quarantine_malformed_dump_files(dump, str(tmp_path / "q")).collect()}
    assert set(q) == {"t"} and q["t"].bad_lines == 0 and q["t"].first_bad_line_no is None
