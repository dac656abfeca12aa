"""Dump files to bronze: parse, type, rename, tag with the site, write.

The ingest runs in three steps over the dump lines:

1. *stage* - classify every line once and write the result, partitioned by
   file kind, to a staging folder. This is the only pass over the raw lines.
2. *check* - aggregate each file's lines into its shape and validity. Files
   that are not well-formed XML are rejected whole.
3. *load* - per file kind, parse the row lines of good files, type the
   columns, rename them to snake_case, add ``archive_id`` and write a bronze
   dataset partitioned by site, replacing only the sites being loaded.

After a kind's data commits, a marker for each of its sites goes to the
manifest folder, with a fingerprint of the file it was loaded from. A run with
``resume=True`` skips files whose marker has the fingerprint of its own input,
so a run stopped at any point and started again ends as one uninterrupted run:
what was stopped before its marker is redone, and its partitions are replaced,
not added to.
"""

from __future__ import annotations

import uuid
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.functions.names import snake_case_column
from forumlake.operators.small import BROADCAST_MAX_ROWS, attach_small
from forumlake.schemas import BRONZE_TYPES, SILVER_DROPS, bronze_schema, column_type
from forumlake.sources.archives import archive_lines, archive_name_of
from forumlake.sources.dump import (
    FILE_KEY,
    classify_lines,
    dump_files,
    parse_rows,
    snake_names,
    typed_value,
)
from forumlake.sources.layers import (
    empty_sites,
    read_sites,
    read_text_file,
    remove_folder,
    write_sites,
    write_text_file,
)
from forumlake.tables import DUMP_TABLES, read_table, run_all, scratch_dir

REPORT_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
])


def stage_lines(dump_rows: DataFrame, staging_path: str) -> DataFrame:
    """Classify every dump line once, write it partitioned by file kind to a new
    folder ``staging_path``, read it back.

    Only the cleaned text is kept, not the raw line as well, so staging holds
    the dump's text once.
    """
    lines = classify_lines(dump_rows).drop("line")
    lines.write.mode("errorifexists").partitionBy("member").parquet(staging_path)
    # Without lines there is no file to read the columns from.
    return dump_rows.sparkSession.read.schema(lines.schema).parquet(staging_path)


def file_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The per-file ingest report: status, bronze rows and the columns they carry."""
    carried = (
        lines.where("good_row")
        .select(*FILE_KEY, F.explode("attributes").alias("attribute"))
        .distinct()
        .groupBy(*FILE_KEY)
        .agg(F.collect_set(snake_case_column("attribute")).alias("_cols"))
    )
    loaded = F.col("well_formed")
    return files.join(carried, FILE_KEY, "left").select(
        "archive_name",
        "table_name",
        F.when(loaded, "loaded").otherwise("rejected").alias("status"),
        F.when(loaded, F.col("rows")).otherwise(0).cast("long").alias("row_count"),
        F.when(loaded, F.array_sort(F.array_union(
            F.coalesce(F.col("_cols"), F.array().cast("array<string>")), F.array(F.lit("archive_id"))
        ))).otherwise(F.array().cast("array<string>")).alias("columns"),
    )


def bronze_columns(table: str, attributes: list[str]) -> list[tuple[str | None, str]]:
    """(attribute, column) pairs for a kind's bronze dataset.

    Declared columns come first, in declared order: those that rows carry, and
    those that the way to silver drops by name, null where no row carries
    them (their attribute is ``None``); all of them if no row was loaded.
    Undeclared attributes follow by name as strings.
    """
    names = snake_names(attributes)
    by_column = {c: a for a, c in names.items()}
    if "archive_id" in by_column:
        raise ValueError(f"{table}: an attribute maps to the reserved column archive_id")
    needed = SILVER_DROPS.get(table, [])
    every = [c for c, _ in BRONZE_TYPES.get(table, [])]
    declared = [c for c in every if not by_column or c in by_column or c in needed]
    extra = sorted(c for c in by_column if c not in every)
    return [(by_column.get(c), c) for c in declared + extra]


def load_kind(lines: DataFrame, good_files: DataFrame, table: str, attributes: list[str],
              bronze_path: str, without_rows: list[str], broadcast_files: bool = True) -> None:
    """Parse, type and write the bronze dataset of one file kind.

    ``good_files`` is the table of well-formed files, built on the driver
    from file metadata; it is broadcast when its size allows. ``without_rows``
    names the sites whose earlier rows go, with none in their place.
    """
    member = f"{table}.xml"
    rows = lines.where((F.col("member") == member) & F.col("good_row"))
    good = good_files.where(F.col("member") == member)
    if broadcast_files:
        good = F.broadcast(good)
    rows = rows.join(good, FILE_KEY)
    pairs = bronze_columns(table, attributes)
    parsed = parse_rows(rows, [a for a, _ in pairs if a is not None])
    typed = parsed.select(
        *[typed_value(F.col("_attrs")[a] if a is not None else F.lit(None).cast("string"), column_type(table, c)).alias(c)
          for a, c in pairs],
        F.col("archive_name").alias("archive_id"),
    )
    write_sites(typed, bronze_path)
    empty_sites(typed, bronze_path, without_rows)


def ingest_dumps_to_bronze(dump_rows: DataFrame, bronze_root: str, sites: list[str] | None = None,
                           kinds: list[str] | None = None, resume: bool = False) -> DataFrame:
    """Ingest dump lines into one bronze dataset per file kind under ``bronze_root``.

    ``sites`` limits the run to those site names (other sites' partitions are
    left as they are); ``kinds`` to those file kinds (``Posts``, ...). The
    kinds are written side by side; each file's completion marker is written
    after its data commits. Each site's partition of a kind is replaced, also by
    nothing if its file is now rejected or holds no rows. Returns the per-file
    report: ``archive_name, table_name, status, row_count, columns``.
    """
    spark = dump_rows.sparkSession
    root = bronze_root.rstrip("/")
    if sites is not None:
        dump_rows = dump_rows.where(F.col("archive_name").isin(list(sites)))
    if kinds is not None:
        dump_rows = dump_rows.where(F.col("member").isin([f"{t}.xml" for t in kinds]))
    staging = f"{root}/_staging/run-{uuid.uuid4().hex[:12]}"
    lines = stage_lines(dump_rows, staging)
    prints = {(r.archive_name, r.member): f"{r.lines}-{r.mixed}" for r in lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no", "text")).alias("mixed")).collect()}
    files = dump_files(lines.select(*FILE_KEY, "line_no", "kind", "good", "root_name", "end_name", "good_row",
                                    "single_row", "elements", "has_bom"))
    # One row per file: metadata, small even for thousands of sites.
    file_rows = files.collect()
    files = spark.createDataFrame(file_rows, files.schema)
    report = file_report(lines, files).collect()
    good_keys = [(r.archive_name, r.member) for r in file_rows if r.well_formed]
    small = len(good_keys) <= BROADCAST_MAX_ROWS
    sites_of: dict[str, list[str]] = {}
    for r in file_rows:
        sites_of.setdefault(r.table_name, []).append(r.archive_name)

    attrs_by_member: dict[str, list[str]] = {}
    for r in (lines.where("good_row").select("member", F.explode("attributes").alias("a"))
              .distinct().collect()):
        attrs_by_member.setdefault(r.member, []).append(r.a)

    wanted = list(kinds or DUMP_TABLES)
    if kinds is None:
        wanted += sorted(t for t in sites_of if t not in wanted)
    wanted = [t for t in wanted if t in sites_of]

    def load(table: str) -> None:
        def marker(site: str) -> str:
            return f"{root}/_manifest/{table}/{quote(str(site), safe='')}"

        member = f"{table}.xml"
        todo = [r for r in file_rows if r.table_name == table and not (
            resume and read_text_file(spark, marker(r.archive_name)) == prints[r.archive_name, r.member])]
        if not todo:
            return
        todo_sites = {r.archive_name for r in todo}
        good_files = spark.createDataFrame(
            [(s, m) for s, m in good_keys if m == member and s in todo_sites], "archive_name string, member string")
        load_kind(lines, good_files, table, attrs_by_member.get(member, []), f"{root}/{table}",
                  [r.archive_name for r in todo if not (r.well_formed and r.rows)], broadcast_files=small)
        for r in todo:
            write_text_file(spark, marker(r.archive_name), prints[r.archive_name, r.member])

    run_all([partial(load, t) for t in wanted])
    remove_folder(spark, staging)
    return spark.createDataFrame([r for r in report if r.table_name in wanted], REPORT_SCHEMA)


def quarantine_malformed_dump_files(dump_rows: DataFrame, quarantine_path: str) -> DataFrame:
    """Files that are not well-formed XML, with the lines that break them.

    The rejected files' lines are written to ``quarantine_path`` (partitioned
    by site, replacing only those sites' earlier quarantine) so they can be
    inspected and repaired; nothing is loaded from them. Returns ``archive_name, member, bad_lines, first_bad_line_no``.
    """
    lines = classify_lines(dump_rows)
    files = dump_files(lines)
    rejected = files.where(~F.col("well_formed")).select(*FILE_KEY, "bad_lines", "first_bad_line_no")
    rejected_lines = attach_small(dump_rows, rejected.select(*FILE_KEY), FILE_KEY)
    write_sites(rejected_lines.select("archive_name", "member", "line_no", "line"),
                quarantine_path, partition="archive_name")
    return rejected


def schema_drift_by_archive(dump_rows: DataFrame) -> DataFrame:
    """Per file kind and attribute, in how many sites' files it occurs, out
    of the sites that have a file of that kind with row lines."""
    lines = classify_lines(dump_rows).where(F.col("kind") == "row")
    per_site = lines.select("member", "archive_name", F.explode("attributes").alias("attribute")) \
        .distinct()
    totals = lines.select("member", "archive_name").distinct().groupBy("member") \
        .agg(F.count(F.lit(1)).alias("archives_total"))
    counts = per_site.groupBy("member", "attribute").agg(F.count(F.lit(1)).alias("archives"))
    return counts.join(totals, "member").select("member", "attribute", "archives", "archives_total")


# ---------------------------------------------------------------- jobs

def _busiest_site(dump_rows: DataFrame) -> str:
    """The site with the most dump lines, ties to the smallest name."""
    top = (dump_rows.groupBy("archive_name").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "archive_name").first())
    return top["archive_name"]


def ingest_dumps_to_bronze_job(spark, tables_dir):
    dump_rows = read_table(spark, tables_dir, "dump_rows")
    return ingest_dumps_to_bronze(dump_rows, scratch_dir(spark, "bronze"))


def ingest_one_archive_job(spark, tables_dir, site: str | None = None):
    dump_rows = read_table(spark, tables_dir, "dump_rows")
    site = site or _busiest_site(dump_rows)
    return ingest_dumps_to_bronze(dump_rows, scratch_dir(spark, "bronze"), sites=[site])


def resume_bronze_ingest_job(spark, tables_dir):
    """An ingest stopped after half of the file kinds, then run again with resume."""
    dump_rows = read_table(spark, tables_dir, "dump_rows")
    root = scratch_dir(spark, "bronze")
    ingest_dumps_to_bronze(dump_rows, root, kinds=DUMP_TABLES[:4]).count()
    return ingest_dumps_to_bronze(dump_rows, root, resume=True)


def quarantine_malformed_dump_files_job(spark, tables_dir):
    dump_rows = read_table(spark, tables_dir, "dump_rows")
    return quarantine_malformed_dump_files(dump_rows, scratch_dir(spark, "quarantine"))


def schema_drift_by_archive_job(spark, tables_dir):
    return schema_drift_by_archive(read_table(spark, tables_dir, "dump_rows"))


def read_bronze(spark: SparkSession, bronze_root: str, table: str,
                schema: T.StructType | None = None) -> DataFrame:
    """A bronze dataset across all sites, columns merged; a dump table with no
    data files reads as empty with its declared columns."""
    fallback = bronze_schema(table) if table in BRONZE_TYPES else None
    return read_sites(spark, f"{bronze_root.rstrip('/')}/{table}", schema, fallback=fallback)


def ingest_archive(spark: SparkSession, archive_path: str, bronze_root: str) -> DataFrame:
    """Ingest one site's dump archive into bronze, replacing only that site's
    partitions; the site is the archive's file name up to its first dot."""
    lines = archive_lines(spark, archive_path)
    return ingest_dumps_to_bronze(lines, bronze_root, sites=[archive_name_of(archive_path)])
