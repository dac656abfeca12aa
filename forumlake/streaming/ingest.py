"""Streaming ingest of dump lines and deduplication of posts rows.

Both write through Spark's file sink, which records every committed batch
in the sink's own log: after a restart from the checkpoint a batch is
never committed twice, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.operators.rows import row_fingerprint
from forumlake.schemas import bronze_schema, dump_attribute
from forumlake.sources.dump import classify_lines, parse_rows, typed_value
from forumlake.streaming.runner import read_result, read_stream, run_available, schema_of
from forumlake.tables import scratch_dir

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("archive_name", T.StringType()),
])


def typed_rows(lines: DataFrame, table: str) -> DataFrame:
    """Good row lines of one kind parsed into its declared bronze columns."""
    schema = bronze_schema(table)
    fields = [f for f in schema.fields if f.name != "archive_id"]
    attrs = {f.name: dump_attribute(f.name) for f in fields}
    parsed = parse_rows(lines, list(attrs.values()))
    return parsed.select(
        *[typed_value(F.col("_attrs")[attrs[f.name]], f.dataType).alias(f.name) for f in fields],
        F.col("archive_name").alias("archive_id"),
    )


def stream_ingest_posts(spark: SparkSession, source: str, bronze_path: str, quarantine_path: str,
                        checkpoint: str, schema: T.StructType | None = None):
    """Start the streaming ingest of Posts.xml lines arriving at ``source``.

    Each row line that is one complete, well-formed element becomes a bronze
    posts row (appended, partitioned by site); any other row line goes to
    the quarantine table with its site, file and line number. Declaration
    and root lines are skipped. Returns the two started queries.
    """
    lines = classify_lines(read_stream(spark, source, schema or schema_of(spark, source)))
    rows = lines.where((F.col("member") == "Posts.xml") & (F.col("kind") == "row"))
    good = typed_rows(rows.where("single_row"), "Posts")
    bad = rows.where(~F.col("single_row")).select("member", "line_no", "line", "archive_name")
    q1 = (good.writeStream.format("parquet").partitionBy("archive_id")
          .option("checkpointLocation", f"{checkpoint}/rows").option("path", bronze_path)
          .trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").partitionBy("archive_name")
          .option("checkpointLocation", f"{checkpoint}/quarantine").option("path", quarantine_path)
          .trigger(availableNow=True).start())
    return q1, q2


def stream_dedupe_posts(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        schema: T.StructType | None = None):
    """Start a query that passes each distinct posts row once, however late its copy comes.

    The state holds each distinct row's key and 12-byte fingerprint rather
    than the row, and is never expired, so a copy arriving any time later is
    dropped. Keys without an ``archive_id``/``id`` pair are keyed by the
    fingerprint alone.
    """
    posts = read_stream(spark, source, schema or schema_of(spark, source))
    keyed = posts.withColumn("_fp", row_fingerprint(posts))
    key = [c for c in ("archive_id", "id") if c in posts.columns]
    unique = keyed.dropDuplicates([*key, "_fp"]).drop("_fp")
    return (unique.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ---------------------------------------------------------------- jobs

def stream_ingest_posts_job(spark, tables_dir):
    root = scratch_dir(spark, "stream-ingest")
    bronze = f"{root}/bronze/Posts"
    for q in stream_ingest_posts(spark, f"{tables_dir.rstrip('/')}/dump_rows.parquet", bronze,
                                 f"{root}/quarantine", f"{root}/checkpoint"):
        run_available(q)
    return read_result(spark, bronze, bronze_schema("Posts")).select(*bronze_schema("Posts").fieldNames())


def stream_dedupe_posts_job(spark, tables_dir):
    root = scratch_dir(spark, "stream-dedupe")
    source = f"{tables_dir.rstrip('/')}/posts.parquet"
    schema = schema_of(spark, source)
    run_available(stream_dedupe_posts(spark, source, f"{root}/posts", f"{root}/checkpoint", schema))
    return read_result(spark, f"{root}/posts", schema)
