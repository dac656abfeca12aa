"""Collapsing copies and versions of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row: rows equal in every column (nulls equal) collapse.

    Copies are removed inside each task before the shuffle, so a row loaded
    many times costs little more than one.
    """
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (nulls lowest), then
    by the remaining columns, so the winner does not depend on row order
    unless rows are equal.

    A ``max`` over a struct of the ordering columns followed by the whole row
    is a mergeable aggregate: each task keeps its best row per key before the
    shuffle, so a key with very many versions never gathers them in one place.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*key).agg(best).select(
        *[F.col(c) if c in key else F.col(f"_best.{c}").alias(c) for c in df.columns]
    )


def merge_latest(current: DataFrame, incoming: DataFrame, key: list[str],
                 order: list[str]) -> DataFrame:
    """Merge ``incoming`` rows into ``current`` by ``key``: new keys are
    inserted and a key's row is replaced by any later version."""
    return latest_per_key(current.unionByName(incoming), key, order)
