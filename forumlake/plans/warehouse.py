"""Silver to warehouse: replace site names by their key and append.

Each silver table is appended to the warehouse table named by its
lower-cased file stem (``posthistory``, not ``post_history``). The site name
in ``archive_id`` is replaced by the key the ``archives`` dimension gives it;
a name missing there loads with a null key and the row is kept. Appending is
not idempotent: loading the same silver data twice doubles it.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from forumlake.operators.small import BROADCAST_MAX_ROWS
from forumlake.plans.ingest import ingest_dumps_to_bronze
from forumlake.operators.transform import apply_steps
from forumlake.plans.refine import drop_steps, list_datasets, refine_folder, silver_from_tables
from forumlake.schemas import BRONZE_TYPES, SILVER_DROPS, bronze_schema
from forumlake.sources.archives import archive_lines
from forumlake.sources.layers import empty_sites, read_sites, write_sites
from forumlake.tables import read_table, run_all, scratch_dir


def check_unique_names(archives: DataFrame) -> None:
    """Fail when the dimension holds a site name twice: the lookup would multiply rows."""
    dup = archives.groupBy("archive_name").count().where("count > 1").limit(5).collect()
    if dup:
        raise ValueError(f"archives repeats site names: {[r.archive_name for r in dup]}")


def site_keys(archives: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The dimension as a ``_site -> _key`` lookup, checked for repeated names.

    Within ``max_rows`` it is collected once, checked on the driver and built
    as a local table that joins through a broadcast; a larger dimension is
    checked by an aggregate and joined as it is.
    """
    keys = archives.select(
        F.col("archive_name").alias("_site"), F.col("archive_id").cast("long").alias("_key")
    )
    rows = keys.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        check_unique_names(archives)
        return keys
    names = [r._site for r in rows]
    if len(set(names)) != len(names):
        seen, dup = set(), set()
        for n in names:
            (dup if n in seen else seen).add(n)
        raise ValueError(f"archives repeats site names: {sorted(dup, key=str)[:5]}")
    return F.broadcast(archives.sparkSession.createDataFrame(rows, keys.schema))


def lookup_archive_key(df: DataFrame, archives: DataFrame | None = None,
                       keys: DataFrame | None = None) -> DataFrame:
    """Replace the site name in ``archive_id`` by its dimension key (bigint).

    Names match exactly; an unknown name gives null and the row stays. Other
    columns keep their names, types and order. The dimension is checked for
    repeated names and joined through a size-checked broadcast, so the large
    table is never shuffled by site. ``keys`` from ``site_keys`` can be
    shared by many tables.
    """
    if keys is None:
        keys = site_keys(archives)
    joined = df.withColumnRenamed("archive_id", "_site").join(keys, ["_site"], "left")
    return joined.select(
        *[F.col("_key").alias("archive_id") if c == "archive_id" else F.col(f"`{c}`")
          for c in df.columns]
    )


def append_table(df: DataFrame, warehouse_root: str, name: str) -> None:
    """Append rows to the warehouse table ``name``, creating it if absent."""
    df.write.mode("append").parquet(f"{warehouse_root.rstrip('/')}/{name}")


def read_warehouse(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(f"{warehouse_root.rstrip('/')}/{name}")


def load_warehouse(silver: dict[str, DataFrame], archives: DataFrame,
                   warehouse_root: str) -> DataFrame:
    """Append each silver table under its lower-case name with the key lookup.

    Returns the rows this call appended per ``(table_name, archive_id)``.
    """
    keys = site_keys(archives)
    run_all([partial(lambda n: append_table(lookup_archive_key(silver[n], keys=keys),
                                            warehouse_root, n.lower()), name)
             for name in sorted(silver)])
    parts = []
    for name in sorted(silver):
        per_site = silver[name].groupBy("archive_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            lookup_archive_key(per_site, keys=keys).groupBy("archive_id").agg(F.sum("rows").alias("rows"))
            .select(F.lit(name.lower()).alias("table_name"), F.col("archive_id").cast("long"), "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def load_silver_folder(spark: SparkSession, silver_root: str, archives: DataFrame,
                       warehouse_root: str) -> DataFrame:
    """Load every silver dataset of a folder, all sites of a table in one append."""
    def read(name: str) -> DataFrame:
        fallback = None
        if name in BRONZE_TYPES:
            fallback = T.StructType([f for f in bronze_schema(name).fields
                                     if f.name not in SILVER_DROPS[name]])
        return read_sites(spark, f"{silver_root.rstrip('/')}/{name}", fallback=fallback)

    names = list_datasets(spark, silver_root)
    silver = dict(zip([n.lower() for n in names], run_all([partial(read, n) for n in names])))
    return load_warehouse(silver, archives, warehouse_root)


# ---------------------------------------------------------------- jobs

WAREHOUSE_POSTS_COLUMNS = [
    "id", "post_type_id", "accepted_answer_id", "parent_id", "creation_date", "score",
    "view_count", "owner_user_id", "owner_display_name", "last_editor_user_id", "last_edit_date",
    "last_activity_date", "answer_count", "comment_count", "favorite_count", "closed_date",
    "community_owned_date", "content_license", "archive_id",
]


def warehouse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver posts with the site key: what one load appends to ``posts``."""
    posts = apply_steps(read_table(spark, tables_dir, "posts"), drop_steps("Posts"))
    return lookup_archive_key(posts, read_table(spark, tables_dir, "archives"))


def load_warehouse_posts_job(spark, tables_dir):
    root = scratch_dir(spark, "warehouse")
    append_table(warehouse_posts(spark, tables_dir), root, "posts")
    return read_warehouse(spark, root, "posts").select(*WAREHOUSE_POSTS_COLUMNS)


def load_warehouse_job(spark, tables_dir):
    return load_warehouse(silver_from_tables(spark, tables_dir),
                          read_table(spark, tables_dir, "archives"),
                          scratch_dir(spark, "warehouse"))


def run_dump_etl(dump_rows: DataFrame, archives: DataFrame, root: str) -> DataFrame:
    """The whole run: dump lines to bronze, silver and an empty warehouse under ``root``.

    What became of each dump file is written to ``ingest_report`` there.
    Returns the warehouse rows per ``(table_name, archive_id)``.
    """
    spark = dump_rows.sparkSession
    site_keys(archives)
    bronze, silver, warehouse = (f"{root.rstrip('/')}/{layer}" for layer in
                                 ("bronze", "silver", "warehouse"))
    ingest_dumps_to_bronze(dump_rows, bronze).write.mode("overwrite").parquet(f"{root.rstrip('/')}/ingest_report")
    refine_folder(spark, bronze, silver).count()
    return load_silver_folder(spark, silver, archives, warehouse)


def run_dump_etl_job(spark, tables_dir):
    return run_dump_etl(read_table(spark, tables_dir, "dump_rows"),
                        read_table(spark, tables_dir, "archives"), scratch_dir(spark, "etl"))


def overwrite_archive_partition(posts: DataFrame, path: str, site: str) -> DataFrame:
    """Write posts partitioned by site, then rewrite one site's partition with
    only its questions; other sites stay as written. Returns the dataset."""
    write_sites(posts, path)
    questions = posts.where((F.col("archive_id") == site) & (F.col("post_type_id") == 1))
    write_sites(questions, path)
    if questions.isEmpty():
        empty_sites(posts, path, [site])
    return read_sites(posts.sparkSession, path, posts.schema)


def overwrite_archive_partition_job(spark, tables_dir, site: str | None = None):
    posts = read_table(spark, tables_dir, "posts")
    if site is None:
        site = (posts.groupBy("archive_id").count().orderBy(F.desc("count"), "archive_id")
                .first()["archive_id"])
    return overwrite_archive_partition(posts, scratch_dir(spark, "posts-by-site"), site)


def run_archives_etl(spark: SparkSession, archive_paths: str | list[str], archives: DataFrame,
                     root: str) -> DataFrame:
    """The whole run starting from dump archives (``.zip``, ``.tar*``):
    unpack on the executors, then bronze, silver and warehouse under ``root``.
    Returns the warehouse rows per ``(table_name, archive_id)``."""
    return run_dump_etl(archive_lines(spark, archive_paths), archives, root)
