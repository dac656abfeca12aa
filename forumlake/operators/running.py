"""Running values along long groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(rows: DataFrame, group: list[str], slice_of: Column, order: list[str], value: Column,
                with_own: bool = True) -> DataFrame:
    """Add ``running``, the largest ``value`` so far in each ``group``, and ``seen``, how many values that were.

    Null values don't count; ``with_own`` says whether a row's own value does.
    ``slice_of`` cuts a group into slices that follow each other in ``order``,
    such as days. Rows are sorted within a slice only, and what earlier slices
    hold comes from one summary row for each, so a group may have any size.
    """
    sliced = rows.withColumn("_slice", slice_of).withColumn("_value", value)
    inner = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_own else -1)
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*group, "_slice").agg(F.max("_value").alias("_max"), F.count("_value").alias("_n")).select(
        *[F.col(c).alias(f"_g_{c}") for c in group], F.col("_slice").alias("_g_slice"),
        F.max("_max").over(before).alias("_earlier"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in [*((c, f"_g_{c}") for c in group), ("_slice", "_g_slice")]]
    return (
        sliced.withColumn("_own", F.max("_value").over(inner)).withColumn("_count", F.count("_value").over(inner))
        .join(slices, same)
        .select(*rows.columns, F.greatest("_own", "_earlier").alias("running"), (F.col("_count") + F.col("_before")).alias("seen"))
    )
