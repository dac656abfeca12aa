"""DataFrame steps between layers, and lists of them run in order."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.names import snake_case

Step = Callable[[DataFrame], DataFrame]


def remove_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the named columns. Names match exactly, case included, and a name
    the frame lacks is an error; an empty list changes nothing.

    The remaining columns are selected by exact name, so no other column is
    lost to case-insensitive matching.
    """
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop columns {missing}: not in {df.columns}")
    drop = set(cols)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the snake_case rule; two names mapping alike is an error."""
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after renaming: {df.columns}")
    return df.toDF(*names)


def apply_steps(df: DataFrame, steps: list[Step]) -> DataFrame:
    """Run DataFrame functions one after the other, as one lazy plan."""
    return reduce(DataFrame.transform, steps, df)


def union_sites(frames: list[DataFrame]) -> DataFrame:
    """Stack the tables of several sites by column name; a column one site
    lacks is null in its rows."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
