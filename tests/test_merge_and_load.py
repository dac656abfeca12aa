"""Merging dumps, loading databases and refining folders, against plain Python."""

from __future__ import annotations

import pytest

from forumlake.plans import merge, refine
from forumlake.tables import WAREHOUSE_TABLES, read_table
from tests.fixtures import COLUMNS, POSTS_SCHEMA, ts


def _post(spark, *rows):
    return spark.createDataFrame(
        [tuple((dict.fromkeys(COLUMNS) | r)[c] for c in COLUMNS) for r in rows], POSTS_SCHEMA)


def test_merge_tells_what_changed(spark, tmp_path):
    early, late = ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")
    row = {"archive_id": "a", "last_activity_date": early, "score": 1, "title": "old"}
    stored = _post(spark, {**row, "id": 1}, {**row, "id": 2}, {**row, "id": 3}, {**row, "id": 4})
    dump = _post(
        spark,
        {**row, "id": 1, "title": "new"},  # a tie: the stored row stays
        {**row, "id": 2, "last_activity_date": late, "title": None},  # replaced whole
        {**row, "id": 3, "view_count": 0, "title": "new"},  # a null count is lowest
        {**row, "id": 5},
    )
    path = str(tmp_path / "posts")
    merge.write_sites(stored, path)
    got = {r.id: (r.change, r.title) for r in merge.merge_into_stored(dump, path).collect()}
    assert got == {1: ("kept", "old"), 2: ("replaced", None), 3: ("replaced", "new"), 4: ("kept", "old"),
                   5: ("inserted", "old")}
    again = merge.merge_into_stored(dump, path).collect()
    assert {r.id: (r.change, r.title) for r in again} == {i: ("kept", t) for i, (_, t) in got.items()}


def test_only_changed_sites_are_written_again(spark, tmp_path):
    sites = {"a": "a", "b": "b", None: "__HIVE_DEFAULT_PARTITION__"}
    path = tmp_path / "posts"
    merge.write_sites(_post(spark, *({"archive_id": s, "id": i} for s in sites for i in (1, 2))), str(path))

    def files():
        return {s: {f.name for f in (path / f"archive_id={folder}").glob("*.parquet")} for s, folder in sites.items()}

    before = files()
    merge.merge_into_stored(_post(spark, {"archive_id": "b", "id": 3}, {"archive_id": None, "id": 3}), str(path))
    after = files()
    assert before["a"] and after["a"] == before["a"]
    assert after["b"].isdisjoint(before["b"]) and after[None].isdisjoint(before[None])
    stored = merge.read_sites(spark, str(path), _post(spark).schema).select("archive_id", "id").collect()
    assert len(stored) == 8
    assert {tuple(r) for r in stored} == {("a", 1), ("a", 2), *((s, i) for s in ("b", None) for i in (1, 2, 3))}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_merge_dump_job(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = merge.merge_dump_into_stored_posts_job(spark, tables_dir)
    assert got.count() == got.select("archive_id", "id").distinct().count()
    keys = read_table(spark, tables_dir, "posts").select("archive_id", "id").distinct()
    assert got.where("change != 'inserted'").count() == keys.count()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_folder_without_repeated_rows(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r.table_name: r for r in refine.dedupe_folder_to_silver_job(spark, tables_dir).collect()}
    assert set(got) == {*WAREHOUSE_TABLES, "archives"}
    for name, r in got.items():
        rows = [tuple(x) for x in read_table(spark, tables_dir, name).collect()]
        assert (r.rows_in, r.rows_out) == (len(rows), len(set(rows))), name
