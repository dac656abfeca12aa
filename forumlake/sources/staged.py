"""Reading staged dump files back as lines tagged with their site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def staged_lines(spark: SparkSession, staging_path: str) -> DataFrame:
    """Lines of the staged dump files under ``staging_path``, each tagged with
    its site and file from the folders it was read from.

    Staged files live at ``<staging>/archive_name=<site>/member=<file>/``.
    Site and file names are read as strings, never inferred, and only line
    feeds end a line, so carriage returns stay as stored. A byte-order mark
    opening a file is dropped by the reader; it is not content.
    """
    schema = "value string, archive_name string, member string"
    return spark.read.schema(schema).option("lineSep", "\n").text(staging_path).select(
        "archive_name", "member", F.col("value").alias("line")
    )
