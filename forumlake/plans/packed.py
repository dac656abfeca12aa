"""From packed dumps held in a table to lines, and all the way to the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.plans import reports
from forumlake.plans.warehouse import check_unique_names, read_warehouse, run_dump_etl
from forumlake.sources.archives import packed_lines
from forumlake.tables import read_table, scratch_dir


def stacked(report: DataFrame, name: str, item: str | None = None) -> DataFrame:
    """A report as rows of ``report, item, value``.

    A report of one row gives a row per column. With ``item`` that column
    names the rows, and the other one holds their values.
    """
    if item:
        value = next(c for c in report.columns if c != item)
        pairs = report.select(F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))
    else:
        pairs = report.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in report.columns
        ])).alias("p")).select("p.*")
    return pairs.select(F.lit(name).alias("report"), "item", "value")


def run_archives_to_reports(dump_archives: DataFrame, archives: DataFrame, root: str) -> DataFrame:
    """Unpack, load bronze, silver and warehouse under ``root``, then run the reports as written.

    A site may come in several archives: each is loaded as a source of its
    own, named by file and site, and all of them get the site's key. Archives
    that can't be unpacked and rejected files are in the log and in
    ``ingest_report``. Returns ``report, item, value``.
    """
    root = root.rstrip("/")
    check_unique_names(archives)
    source = F.concat_ws("-", "file_id", "archive_name")
    lines, _ = packed_lines(dump_archives, f"{root}/lines")
    keys = dump_archives.select("archive_name", source.alias("source")).distinct().join(archives, "archive_name").select(
        "archive_id", F.col("source").alias("archive_name"))
    run_dump_etl(lines.withColumn("archive_name", source).drop("file_id"), keys, root).count()
    posts = read_warehouse(dump_archives.sparkSession, f"{root}/warehouse", "posts")
    return reduce(DataFrame.unionByName, [
        stacked(reports.answer_latency(posts), "answer_latency"),
        stacked(reports.answer_latency_trimmed(posts), "answer_latency_trimmed"),
        stacked(reports.answered_share(posts), "answered_share"),
        stacked(reports.answers_by_weekday(posts), "answers_by_weekday", item="day_of_week"),
    ])


# ---------------------------------------------------------------- jobs

def archive_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packed_lines(read_table(spark, tables_dir, "dump_archives"), scratch_dir(spark, "lines"))[0]


def run_archives_to_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_archives_to_reports(read_table(spark, tables_dir, "dump_archives"),
                                   read_table(spark, tables_dir, "archives"), scratch_dir(spark, "archives-run"))
