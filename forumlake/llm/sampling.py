"""Bounded, repeatable samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1_000_003


def sample_share(key: Column, share: float | Column) -> Column:
    """True for about this share of rows, always the same ones: those whose hashed key is small."""
    return F.pmod(key, F.lit(BUCKETS)) / BUCKETS < share


def sample_per_label(rows: DataFrame, label: str, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, chosen by a hashed key."""
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.where(F.lit(False))
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[label], per_label / r["count"])])
    return rows.where(sample_share(key, shares[F.col(label)]))
