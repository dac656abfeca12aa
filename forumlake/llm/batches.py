"""How texts reach Python tasks, and how those of some ids are picked out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.tables import shared_dir

# Ids sent to every task at most, 8 bytes each.
SHARED_IDS = 500_000


def prepare(spark: SparkSession, texts_at_once: int = 1000) -> None:
    """Find the shared checkpoint folder, and hand texts to Python so many at a time.

    Texts may be long; small batches keep a worker's memory bounded.
    """
    shared_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", texts_at_once)


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among ``ids``, a table of that one column without repeats.

    Few ids are sent to the rows, so that texts nobody asks for aren't
    shuffled; more than ``SHARED_IDS`` are joined.
    """
    few = ids.limit(SHARED_IDS + 1).count() <= SHARED_IDS
    return rows.join(F.broadcast(ids) if few else ids, column, "left_semi")
