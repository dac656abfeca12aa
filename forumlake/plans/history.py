"""Earlier values of rows, kept from successive dumps of the same table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.sources.layers import finished_partitions


def apply_dump(dump: DataFrame, path: str, key: list[str], date: dt.date) -> None:
    """Take the dump of ``date`` into the history at ``path``.

    ``dump`` has each ``key`` once. A row whose other columns changed, or that
    the dump lacks, closes; new and changed rows open. Closed versions are
    written once, under the date that closed them, and never read again here.
    Applying the newest dump again, also after a stop midway, replaces what its
    first run wrote. Dumps are applied in the order of their dates.
    """
    spark, values = dump.sparkSession, [c for c in dump.columns if c not in key]
    earlier = [d for d in finished_partitions(spark, f"{path}/open", "as_of") if d < str(date)]
    if earlier:
        known = spark.read.parquet(f"{path}/open/as_of={max(earlier)}")
    else:
        known = dump.limit(0).withColumn("valid_from", F.lit(None).cast("date"))
    old = known.select(*key, F.struct(*values).alias("_old"), "valid_from")
    both = old.join(dump.select(*key, F.struct(*values).alias("_new")), key, "full")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    closed = both.where(F.col("_old").isNotNull() & ~same).select(*key, "_old.*", "valid_from")
    current = both.where(F.col("_new").isNotNull()).select(
        *key, "_new.*", F.when(same, F.col("valid_from")).otherwise(F.lit(date)).alias("valid_from"))
    # The open versions count as the dump's only once all is written.
    closed.write.mode("overwrite").parquet(f"{path}/closed/valid_to={date}")
    current.write.mode("overwrite").parquet(f"{path}/open/as_of={date}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions, with ``valid_from`` and ``valid_to``, the date of the first dump that no longer had them."""
    last = max(finished_partitions(spark, f"{path}/open", "as_of"))
    current = spark.read.parquet(f"{path}/open/as_of={last}")
    closed = spark.read.schema(current.schema.add("valid_to", "date")).parquet(f"{path}/closed")
    return closed.where(F.col("valid_to") <= last).unionByName(current.withColumn("valid_to", F.lit(None).cast("date")))
