"""Starting streaming queries over Parquet sources and running them to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forumlake.sources.layers import path_exists


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a pattern that matches only that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet rows arriving at ``path``, with exactly the
    columns of ``schema`` (folder names in the landing area add none)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_path(spark, path)).select(*schema.fieldNames())


def schema_of(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_writer(result_path: str, finish):
    """A ``foreachBatch`` function writing ``finish(batch)`` to its own folder
    per trigger, ``batch_id=<n>``; a trigger replayed after a restart writes
    the same folder again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id:020d}")
    return write


def latest_batch(spark: SparkSession, result_path: str, before: int | None = None) -> str | None:
    """The newest complete batch folder of a table written per trigger, or the
    newest one older than batch ``before``."""
    if not path_exists(spark, result_path):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(result_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if before is not None and int(name[len("batch_id="):]) >= before:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(name)
    return f"{result_path}/{max(done)}" if done else None


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current result of a query: the newest batch of a per-trigger result
    table, or the rows of an append sink (empty with ``schema`` before the
    first batch)."""
    latest = latest_batch(spark, path)
    if latest is not None:
        return spark.read.schema(schema).parquet(latest)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
