"""Whole-row identity: fingerprints and exact copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 96-bit fingerprint of all (or the given) columns of a row.

    Two of Spark's built-in hashes (64-bit xxHash and 32-bit Murmur3) run
    over the column values themselves, with no strings built, plus a mask of
    which columns are null: the hashes skip nulls, and the mask keeps
    ``(null, 'a')`` apart from ``('a', null)``. Equal rows (nulls equal) get
    equal fingerprints. Grouping by fingerprint shuffles 12 bytes per row
    instead of the row, which matters for tables with long text columns;
    callers group by the row's key as well, so a miscount would need two
    different versions of one key to collide in both hashes at once.
    """
    names = columns or df.columns
    masks = []
    for start in range(0, len(names), 62):
        chunk = names[start:start + 62]
        masks.append(sum(F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(chunk)))
    values = [F.col(c) for c in names] + masks
    return F.struct(F.xxhash64(*values).alias("h64"), F.hash(*values).alias("h32"))
