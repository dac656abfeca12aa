"""Bronze to silver: run DataFrame steps over site-partitioned datasets.

The dump ETL drops free-text columns on the way to silver, with one drop
list per table. The steps run over one dataset (one table) or over every
dataset of a folder; the silver dataset is written partitioned by site,
replacing only the sites present.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators.dedupe import drop_exact_copies
from forumlake.operators.transform import Step, apply_steps, remove_columns
from forumlake.plans.ingest import ingest_dumps_to_bronze, read_bronze
from forumlake.schemas import SILVER_DROPS
from forumlake.sources.layers import read_sites, write_sites
from forumlake.tables import DUMP_TABLES, WAREHOUSE_TABLES, read_table, run_all, scratch_dir


def drop_steps(table: str) -> list[Step]:
    """What a dump table goes through from bronze to silver: its drop list. Other tables stay whole."""
    return [partial(remove_columns, cols=SILVER_DROPS.get(table, []))]


def refine(df: DataFrame, steps: list[Step], silver_path: str) -> DataFrame:
    """Apply ``steps`` to ``df``, write silver by site, return it as read back."""
    out = apply_steps(df, steps)
    write_sites(out, silver_path)
    return read_sites(df.sparkSession, silver_path, out.schema)


def list_datasets(spark: SparkSession, folder: str) -> list[str]:
    """Names of the datasets directly in ``folder``: folders not starting with ``_`` or ``.``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def refine_folder(spark: SparkSession, bronze_root: str, silver_root: str,
                  steps: list[Step] | None = None,
                  table: str | None = None) -> DataFrame:
    """Refine every dataset of ``bronze_root`` (or just ``table``) into ``silver_root``.

    ``steps`` run on every table, whatever its kind; by default each dump
    table's drop list does. Returns one row per silver table: ``table_name, rows,
    columns`` (sorted, ``archive_id`` included).
    """
    names = [table] if table else list_datasets(spark, bronze_root)

    def one(name: str) -> tuple:
        silver = refine(read_bronze(spark, bronze_root, name), drop_steps(name) if steps is None else steps,
                        f"{silver_root.rstrip('/')}/{name}")
        return (name, silver.count(), sorted(silver.columns))

    rows = run_all([partial(one, n) for n in names])
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns array<string>")


def dedupe_folder(spark: SparkSession, bronze_root: str, silver_root: str) -> DataFrame:
    """Drop repeated rows from every dataset of ``bronze_root``, whatever its kind, into ``silver_root``.

    Rows equal in all columns become one. Returns ``table_name, rows_in,
    rows_out, columns`` per dataset.
    """
    def one(name: str) -> tuple:
        rows = spark.read.parquet(f"{bronze_root.rstrip('/')}/{name}")
        target = f"{silver_root.rstrip('/')}/{name}"
        apply_steps(rows, [drop_exact_copies]).write.mode("overwrite").parquet(target)
        return name, rows.count(), spark.read.parquet(target).count(), sorted(rows.columns)

    found = run_all([partial(one, n) for n in list_datasets(spark, bronze_root)])
    return spark.createDataFrame(found, "table_name string, rows_in bigint, rows_out bigint, columns array<string>")


# ---------------------------------------------------------------- jobs

def _refine_job(spark: SparkSession, tables_dir: str, source: str, table: str) -> DataFrame:
    df = read_table(spark, tables_dir, source)
    return refine(df, drop_steps(table), scratch_dir(spark, f"silver-{source}"))


def refine_posts_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "posts", "Posts")


def refine_users_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "users", "Users")


def refine_comments_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "comments", "Comments")


def refine_posthistory_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "posthistory", "PostHistory")


def refine_badges_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "badges", "Badges")


def refine_votes_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "votes", "Votes")


def refine_postlinks_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "postlinks", "PostLinks")


def refine_tags_to_silver_job(spark, tables_dir):
    return _refine_job(spark, tables_dir, "tags", "Tags")


def refine_folder_to_silver_job(spark, tables_dir):
    """Ingest the dump files to bronze, then refine the whole bronze folder."""
    bronze = scratch_dir(spark, "bronze")
    ingest_dumps_to_bronze(read_table(spark, tables_dir, "dump_rows"), bronze).count()
    return refine_folder(spark, bronze, scratch_dir(spark, "silver"))


def dedupe_folder_to_silver_job(spark, tables_dir):
    """Place the dump tables and the archives in a bronze folder, then drop repeated rows from all of them."""
    bronze = scratch_dir(spark, "bronze")
    run_all([partial(read_table(spark, tables_dir, n).write.parquet, f"{bronze}/{n}")
             for n in [*WAREHOUSE_TABLES, "archives"]])
    return dedupe_folder(spark, bronze, scratch_dir(spark, "silver"))


def silver_from_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The given tables as silver: each without its drop list (no write)."""
    by_lower = {t.lower(): t for t in DUMP_TABLES}
    return {
        name: apply_steps(read_table(spark, tables_dir, name), drop_steps(by_lower[name]))
        for name in WAREHOUSE_TABLES
    }
