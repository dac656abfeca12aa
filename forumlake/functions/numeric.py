"""Numeric expressions with exact, session-independent semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (a null predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def rounded_percentage(part: str, whole: str) -> Column:
    """``100 * part / whole`` rounded to 2 decimals, halves away from zero.

    Computed in exact integer arithmetic on non-negative counts, so a value
    such as 1.005 rounds up even though its nearest double lies below it.
    Null when ``whole`` is zero or null.
    """
    return F.expr(
        f"CASE WHEN `{whole}` > 0 "
        f"THEN ((CAST(`{part}` AS BIGINT) * 20000 + `{whole}`) div (2 * `{whole}`)) / 100D "
        "END"
    )


def truncated_mean(column: str) -> Column:
    """Mean of an integer column truncated toward zero, as a bigint.

    This is how an integer ``AVG`` behaves in some SQL dialects. Null when
    there are no values.
    """
    return F.expr(f"sum(`{column}`) div count(`{column}`)")
