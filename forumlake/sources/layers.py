"""Site-partitioned Parquet datasets: the bronze, silver and warehouse layers."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

PARTITION = "archive_id"


def write_sites(df: DataFrame, path: str, partition: str = PARTITION) -> None:
    """Write ``df`` partitioned by site, replacing only the sites it holds.

    Partitions of other sites already at ``path`` stay as they are, so one
    site can be reloaded without touching the rest. The write commits as one
    job: a failed run leaves the earlier partitions in place. Each site's rows
    are brought together first, so that a site has few files; a large site is
    split over several tasks.
    """
    (
        df.hint("rebalance", partition).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def empty_sites(df: DataFrame, path: str, sites: list[str], partition: str = PARTITION) -> None:
    """Replace what earlier runs wrote for these sites by an empty file with the columns of ``df``.

    Sites without a partition at ``path`` stay without one.
    """
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not sites or not fs.exists(folder):
        return
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    written = {unquote(n.partition("=")[2]): n for n in names if n.startswith(f"{partition}=")}
    nothing = spark.createDataFrame([], df.drop(partition).schema).coalesce(1)
    for site in sites:
        if site in written:
            nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{written[site]}")


def read_sites(spark: SparkSession, path: str, schema: T.StructType | None = None,
               partition_type: T.DataType = T.StringType(),
               fallback: T.StructType | None = None) -> DataFrame:
    """Read a site-partitioned dataset with its sites' columns merged.

    Sites written at different times may differ in columns; a column missing
    at a site reads as null there. The site column is read with its declared
    type, never inferred, so a site name is never taken for a number. With
    ``schema`` the columns come back in that order and types; without it the
    columns of all files are merged; when there are no data files to merge,
    ``fallback`` gives the schema.
    """
    if schema is None:
        try:
            schema = spark.read.option("mergeSchema", "true").parquet(path).schema
        except AnalysisException:
            if fallback is None:
                raise
            schema = fallback
    fields = [f for f in schema.fields if f.name != PARTITION]
    part = next((f for f in schema.fields if f.name == PARTITION), None)
    full = T.StructType(fields + [T.StructField(PARTITION, part.dataType if part else partition_type)])
    df = spark.read.schema(full).parquet(path)
    return df.select(*[f.name for f in schema.fields]) if part else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run, such as its staging."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or manifest) through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def finished_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the folders ``column=value`` at ``path`` whose write has ended."""
    if not path_exists(spark, path):
        return []
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = hadoop(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith(f"{column}=")]
    return [unquote(f.getName().partition("=")[2]) for f in found if fs.exists(hadoop(f, "_SUCCESS"))]
