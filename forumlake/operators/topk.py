"""Top rows per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets each group is split into for the first round of ranking.
TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread: list[str], rank: str = "rank",
                    buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` (a total order), ranked 1..k.

    A group may hold a third of all rows, so it is first split into
    ``buckets`` by a hash of the ``spread`` columns and ranked within each
    bucket; the overall top ``k`` lie among the buckets' top ``k``, so the
    second ranking sees at most ``buckets * k`` rows per group. Exact: no row
    that belongs in the result is dropped.
    """
    bucket = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    second = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank, F.row_number().over(second)).where(F.col(rank) <= k)
