"""Joining a small table to a large one without moving the large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is shipped to every task. Lookup tables here
# hold one row per site or per file, a few columns wide.
BROADCAST_MAX_ROWS = 10_000


def attach_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` onto ``big`` by ``on``, broadcasting ``small`` only after its size is checked.

    ``small`` is computed once, up to ``max_rows + 1`` rows. Within the bound
    those rows are broadcast, so ``big`` is never shuffled by a key that may be
    skewed (one site may hold a third of all rows). Beyond it, an ordinary
    shuffle join runs and the adaptive planner splits skewed partitions.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return big.join(small, on, how)
    spark = big.sparkSession
    local = spark.createDataFrame(rows, small.schema)
    return big.join(F.broadcast(local), on, how)
