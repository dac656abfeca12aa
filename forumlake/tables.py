"""Reading the dump tables and finding room for job output.

Tables live as one Parquet dataset per name under a folder. Jobs that write
(bronze, silver, warehouse, staging, checkpoints) put their output below the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The eight tables of a site's dump, by their file stem.
DUMP_TABLES = [
    "Badges",
    "Comments",
    "PostHistory",
    "PostLinks",
    "Posts",
    "Tags",
    "Users",
    "Votes",
]

# Warehouse table names: the dump tables' file stems in lower case.
WAREHOUSE_TABLES = [t.lower() for t in DUMP_TABLES]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet datasets, e.g. ``posts``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local master with no folder configured, one is created and set, so
    that tests and single-machine runs work; a cluster must name its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="forumlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_all(tasks, max_workers: int = 8) -> list:
    """Run independent Spark jobs at the same time and return their results in order.

    Each task is a function of no arguments that submits its own jobs. Spark
    schedules jobs from several threads side by side, so a small table's
    write need not wait for a large one's. The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
