"""Summaries of wait columns, plain, trimmed and iteratively trimmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.numeric import truncated_mean
from forumlake.operators.small import attach_small


def summary_columns(wait: str, integer_mean: bool = False) -> list[Column]:
    """Maximum, sample standard deviation and mean of ``wait``.

    The deviation is null under two values. ``integer_mean`` gives the mean
    truncated toward zero as a bigint instead of a double.
    """
    mean = truncated_mean(wait) if integer_mean else F.avg(wait)
    return [
        F.max(wait).cast("int").alias("maximum_time_days"),
        F.stddev_samp(wait).alias("standard_deviation_days"),
        mean.alias("mean_time_days"),
    ]


def summarise(df: DataFrame, wait: str, by: list[str] | None = None,
              integer_mean: bool = False, count_as: str | None = None) -> DataFrame:
    """One summary row overall, or one per group of ``by``."""
    cols = summary_columns(wait, integer_mean)
    if count_as:
        cols = [F.count(wait).alias(count_as)] + cols
    if by:
        return df.groupBy(*by).agg(*cols)
    return df.agg(*cols)


def _keep_below(wait: str, mean: Column, sd: Column, k: float) -> Column:
    """Strictly below ``mean + k * sd``; everything stays when sd is null or zero."""
    return sd.isNull() | (sd == 0) | (F.col(wait) < mean + F.lit(k) * sd)


def trim_upper(df: DataFrame, wait: str, k: float) -> DataFrame:
    """Rows whose ``wait`` is below the mean plus ``k`` sample deviations of all waits.

    The two statistics are one row, computed first and applied as literals.
    """
    stats = df.agg(F.avg(wait).alias("m"), F.stddev_samp(wait).alias("s")).first()
    m, s = stats["m"], stats["s"]
    if s is None or s == 0:
        return df
    return df.where(F.col(wait) < F.lit(m) + F.lit(k) * F.lit(s))


def trim_upper_by(df: DataFrame, wait: str, k: float, by: list[str]) -> DataFrame:
    """``trim_upper`` with the mean and deviation taken within each group of ``by``.

    The statistics have one row per group. They are attached through a
    broadcast when their row count is small, else through a shuffle join.
    """
    stats = df.groupBy(*by).agg(F.avg(wait).alias("_m"), F.stddev_samp(wait).alias("_s"))
    joined = attach_small(df, stats, by)
    return joined.where(_keep_below(wait, F.col("_m"), F.col("_s"), k)).drop("_m", "_s")


def trim_until_stable(waits: DataFrame, wait: str, k: float) -> tuple[DataFrame, int]:
    """Trim at ``mean + k * sd`` repeatedly until a round removes nothing.

    A round only ever lowers the cut-off (values at or above the new cut-off
    are removed, and a round that would raise it removes nothing), so the
    waits left after any round are ``waits`` below the latest cut-off. Each
    round is therefore one small aggregate over the same input, which the
    caller should have cut from its lineage. Stops when a round removes
    nothing or the deviation is null or zero; every other round removes rows,
    so the rounds end by themselves.
    Returns the remaining waits and the number of rounds that removed rows.
    """
    def stats_of(df: DataFrame):
        return df.agg(F.count(wait).alias("n"), F.avg(wait).alias("m"),
                      F.stddev_samp(wait).alias("s")).first()

    current, rounds = waits, 0
    stats = stats_of(current)
    while True:
        n, m, s = stats["n"], stats["m"], stats["s"]
        if s is None or s == 0:
            break
        trimmed = current.where(F.col(wait) < F.lit(m + k * s))
        new_stats = stats_of(trimmed)
        if new_stats["n"] == n:
            break
        rounds += 1
        current, stats = trimmed, new_stats
    return current, rounds
