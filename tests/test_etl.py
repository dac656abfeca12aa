"""Transform chain, bronze to silver, warehouse load and database round trips."""

from __future__ import annotations

import pytest

from forumlake.operators.transform import apply_steps, remove_columns, snake_case_columns
from forumlake.plans import refine as RF
from forumlake.plans import warehouse as W
from forumlake.plans.ingest import ingest_dumps_to_bronze
from forumlake.tables import read_table
from tests.fixtures import small_posts


def test_refine_keeps_types_and_order(spark, sf01):
    posts = read_table(spark, sf01, "posts")
    silver = RF.refine_posts_to_silver_job(spark, sf01)
    want = [f for f in posts.schema.fields if f.name not in ("body", "title", "tags")]
    assert [(f.name, f.dataType) for f in silver.schema.fields] == [(f.name, f.dataType) for f in want]


def test_remove_columns_checks_names(spark):
    posts = small_posts(spark)
    assert remove_columns(posts, []).columns == posts.columns
    with pytest.raises(ValueError):
        remove_columns(posts, ["ID"])
    with pytest.raises(ValueError):
        remove_columns(posts, ["no_such_column"])


def test_steps_run_in_order(spark):
    posts = small_posts(spark)
    out = apply_steps(posts, [lambda df: df.where("post_type_id = 1"), lambda df: remove_columns(df, ["post_type_id"])])
    assert "post_type_id" not in out.columns and out.count() == 6
    assert apply_steps(posts, []).columns == posts.columns


def test_snake_case_rename_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "PostId int, Post_Id int")
    assert snake_case_columns(df.select("PostId")).columns == ["post_id"]
    df2 = spark.createDataFrame([(1, 2)], "PostId int, postId int")
    with pytest.raises(ValueError):
        snake_case_columns(df2)


def test_lookup_keeps_rows_and_nulls_unknown(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    archives = read_table(spark, odd_dir, "archives")
    out = W.lookup_archive_key(posts, archives)
    assert out.count() == posts.count()
    assert out.columns == posts.columns
    names = {r.archive_name for r in archives.collect()}
    unknown = posts.where(~posts.archive_id.isin(list(names)) | posts.archive_id.isNull()).count()
    assert out.where("archive_id IS NULL").count() == unknown > 0


def test_repeated_site_name_fails(spark, sf01):
    archives = read_table(spark, sf01, "archives")
    doubled = archives.unionByName(archives.limit(1))
    with pytest.raises(ValueError):
        W.lookup_archive_key(read_table(spark, sf01, "posts"), doubled)


def test_append_twice_doubles(spark, sf01, tmp_path):
    rows = W.warehouse_posts(spark, sf01)
    root = str(tmp_path / "wh")
    W.append_table(rows, root, "posts")
    n = W.read_warehouse(spark, root, "posts").count()
    W.append_table(rows, root, "posts")
    assert W.read_warehouse(spark, root, "posts").count() == 2 * n


def test_later_site_lacking_a_column_reads_null(spark, sf01, tmp_path):
    rows = W.warehouse_posts(spark, sf01)
    root = str(tmp_path / "wh")
    W.append_table(rows.where("archive_id = 1"), root, "posts")
    W.append_table(rows.where("archive_id = 2").drop("content_license"), root, "posts")
    back = W.read_warehouse(spark, root, "posts")
    assert back.where("archive_id = 2 AND content_license IS NOT NULL").count() == 0
    assert back.count() == rows.where("archive_id IN (1, 2)").count()


def test_refine_folder_and_whole_run(spark, sf01, tmp_path):
    dump = read_table(spark, sf01, "dump_rows")
    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    report = ingest_dumps_to_bronze(dump, bronze).collect()
    loaded = {}
    for r in report:
        loaded[r.table_name] = loaded.get(r.table_name, 0) + r.row_count
    folder = {r.table_name: r for r in RF.refine_folder(spark, bronze, silver).collect()}
    assert {t: r.rows for t, r in folder.items()} == {t: n for t, n in loaded.items()}
    assert "body" not in folder["Posts"].columns and "archive_id" in folder["Posts"].columns
    etl = W.run_dump_etl(dump, read_table(spark, sf01, "archives"), str(tmp_path / "etl"))
    per_table = {}
    for r in etl.collect():
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.rows
    assert per_table == {t.lower(): n for t, n in loaded.items() if n}
