"""Answer reports kept current while posts rows arrive as a stream.

Rows may arrive in any order and at any delay, copies included; an answer
may come before its question or years after it. Nothing is dropped as late:
the state holds one small row per site or per question, and each trigger
writes the whole result from the state into a batch folder of its own, so a
replayed trigger after a restart writes the same result again instead of
counting twice, and readers never see a half-written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.operators.posts import ANSWER, QUESTION
from forumlake.plans.reports import share_columns, share_percentages
from forumlake.streaming.runner import (
    batch_writer,
    latest_batch,
    read_result,
    read_stream,
    run_available,
    schema_of,
)
from forumlake.tables import scratch_dir

SHARE_SCHEMA = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("posts_answered", T.LongType()),
    T.StructField("posts_answered_accepted", T.LongType()),
    T.StructField("posts_total", T.LongType()),
    T.StructField("posts_answered_percentage", T.DoubleType()),
    T.StructField("posts_accepted_answer_percentage", T.DoubleType()),
])

LATENCY_SCHEMA = T.StructType([
    T.StructField("archive_id", T.StringType()),
    T.StructField("questions", T.LongType()),
    T.StructField("maximum_time_days", T.IntegerType()),
    T.StructField("standard_deviation_days", T.DoubleType()),
    T.StructField("mean_time_days", T.DoubleType()),
])


def stream_answered_share_by_archive(spark: SparkSession, source: str, result_path: str,
                                     checkpoint: str, schema: T.StructType | None = None):
    """Start the per-site answered-share report over posts arriving at ``source``.

    The running sums per site are the query's state; each trigger writes the
    full per-site result to a new batch folder under ``result_path``
    (``read_result`` gives the newest). Returns the started query.
    """
    posts = read_stream(spark, source, schema or schema_of(spark, source))
    sums = posts.where(F.col("post_type_id") == QUESTION).groupBy("archive_id").agg(*share_columns())

    write = batch_writer(result_path, lambda batch: share_percentages(batch, ["archive_id"]))
    return (sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


# Days since 1970-01-01 of a zone-free time: waits only need calendar dates,
# and the earliest date of some times is the date of the earliest time.
def _day(ts):
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))


WAIT_DELTA_SCHEMA = "archive_id string, wait int, delta int"
QUESTION_STATE_SCHEMA = "q_day int, counted boolean, a_day int"


def question_events(posts: DataFrame) -> DataFrame:
    """Question and answer rows as events keyed by the question: its day, its
    counter flag, or an answer's day."""
    is_q = F.col("post_type_id") == QUESTION
    is_a = F.col("post_type_id") == ANSWER
    return posts.where(is_q | (is_a & F.col("parent_id").isNotNull())).select(
        "archive_id",
        F.when(is_q, F.col("id")).otherwise(F.col("parent_id")).alias("id"),
        F.when(is_q, _day(F.col("creation_date"))).alias("q_day"),
        F.when(is_q, F.coalesce(F.col("answer_count") > 0, F.lit(False))).alias("counted"),
        F.when(is_a, _day(F.col("creation_date"))).alias("a_day"),
    )


def _min(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return min(a, b)


def _wait(q_day, counted, a_day):
    if counted and q_day is not None and a_day is not None:
        return int(a_day - q_day)
    return None


def track_question(key, batches, state):
    """Fold a question's new events into its state and emit how its wait changed:
    ``-1`` for the wait it had, ``+1`` for the wait it has now."""
    import pandas as pd

    q_day, counted, a_day = state.get if state.exists else (None, False, None)
    before = _wait(q_day, counted, a_day)
    for pdf in batches:
        qs, cs, as_ = pdf["q_day"].dropna(), pdf["counted"].dropna(), pdf["a_day"].dropna()
        if len(qs):
            q_day = _min(q_day, int(qs.min()))
        if len(cs):
            counted = bool(counted or cs.astype(bool).any())
        if len(as_):
            a_day = _min(a_day, int(as_.min()))
    state.update((q_day, counted, a_day))
    after = _wait(q_day, counted, a_day)
    rows = []
    if before != after:
        if before is not None:
            rows.append((key[0], before, -1))
        if after is not None:
            rows.append((key[0], after, 1))
    yield pd.DataFrame(rows, columns=["archive_id", "wait", "delta"]).astype(
        {"wait": "int32", "delta": "int32"})


def wait_deltas(posts: DataFrame) -> DataFrame:
    """Changes to the per-site multiset of first-answer waits, as questions and
    answers arrive in any order."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    return question_events(posts).groupBy("archive_id", "id").applyInPandasWithState(
        track_question, WAIT_DELTA_SCHEMA, QUESTION_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout,
    )


def fold_histogram(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add wait deltas to a ``(archive_id, wait, questions)`` histogram."""
    change = deltas.groupBy("archive_id", "wait").agg(F.sum("delta").cast("long").alias("_d"))
    if previous is None:
        merged = change.select("archive_id", "wait", F.col("_d").alias("questions"))
    else:
        merged = previous.join(change, ["archive_id", "wait"], "full").select(
            "archive_id", "wait",
            (F.coalesce("questions", F.lit(0)) + F.coalesce("_d", F.lit(0))).alias("questions"),
        )
    return merged.where(F.col("questions") != 0)


def latency_from_histogram(hist: DataFrame) -> DataFrame:
    """Per-site count, maximum, sample deviation and mean of waits from their histogram."""
    w = F.col("wait").cast("double")
    agg = hist.groupBy("archive_id").agg(
        F.sum("questions").alias("n"),
        F.max("wait").alias("maximum_time_days"),
        F.sum(F.col("questions") * w).alias("s1"),
        F.sum(F.col("questions") * w * w).alias("s2"),
    )
    mean = F.col("s1") / F.col("n")
    var = (F.col("s2") - F.col("s1") * mean) / (F.col("n") - 1)
    return agg.select(
        "archive_id",
        F.col("n").cast("long").alias("questions"),
        F.col("maximum_time_days").cast("int"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("standard_deviation_days"),
        mean.alias("mean_time_days"),
    )


def question_state(posts: DataFrame) -> DataFrame:
    """Per question key: earliest question day, whether a question row has a
    positive counter, and earliest answer day, from rows in any order."""
    events = question_events(posts)
    return events.groupBy("archive_id", "id").agg(
        F.min("q_day").alias("q_day"),
        F.max("counted").alias("counted"),
        F.min("a_day").alias("a_day"),
    )


def latency_from_state(state: DataFrame) -> DataFrame:
    """Per-site first-answer latency from the whole per-question state."""
    waits = state.where(
        F.col("counted") & F.col("q_day").isNotNull() & F.col("a_day").isNotNull()
    ).select("archive_id", (F.col("a_day") - F.col("q_day")).alias("wait"))
    return waits.groupBy("archive_id").agg(
        F.count("wait").alias("questions"),
        F.max("wait").cast("int").alias("maximum_time_days"),
        F.stddev_samp("wait").alias("standard_deviation_days"),
        F.avg("wait").alias("mean_time_days"),
    )


def stream_first_answer_latency_by_archive(spark: SparkSession, source: str, result_path: str,
                                           checkpoint: str, schema: T.StructType | None = None,
                                           incremental: bool = False):
    """Start the per-site first-answer latency report over posts arriving at ``source``.

    Each question's state is its earliest question day, counter flag and
    earliest answer day, so its wait is right whichever of its rows comes
    first, however late. Two ways to keep the result:

    - default: the state is a built-in streaming aggregate (all on the JVM);
      every trigger summarises the whole state. Fast per row; each trigger's
      work grows with the number of questions.
    - ``incremental=True``: the state lives in ``applyInPandasWithState`` and a
      trigger moves only the waits that changed, folding them into a per-site
      histogram of waits (bounded by the calendar, not the data). Each
      trigger's work follows the changes, at a Python cost per changed
      question, which suits long-running streams with small triggers.

    Results go to a folder per trigger under ``result_path``. Returns the
    started query.
    """
    posts = read_stream(spark, source, schema or schema_of(spark, source))
    if not incremental:
        return (question_state(posts).writeStream.outputMode("complete")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(batch_writer(result_path, latency_from_state))
                .trigger(availableNow=True).start())

    hist_root = f"{result_path.rstrip('/')}/_histogram"

    def write(deltas: DataFrame, batch_id: int) -> None:
        previous_path = latest_batch(spark, hist_root, before=batch_id)
        previous = spark.read.schema("archive_id string, wait int, questions long") \
            .parquet(previous_path) if previous_path else None
        hist_path = f"{hist_root}/batch_id={batch_id:020d}"
        fold_histogram(previous, deltas).write.mode("overwrite").parquet(hist_path)
        hist = spark.read.schema("archive_id string, wait int, questions long").parquet(hist_path)
        latency_from_histogram(hist).write.mode("overwrite") \
            .parquet(f"{result_path.rstrip('/')}/batch_id={batch_id:020d}")

    return (wait_deltas(posts).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


# ---------------------------------------------------------------- jobs

def _run(spark: SparkSession, tables_dir: str, start, schema: T.StructType) -> DataFrame:
    root = scratch_dir(spark, "stream")
    result = f"{root}/result"
    run_available(start(spark, f"{tables_dir.rstrip('/')}/posts.parquet", result, f"{root}/checkpoint"))
    return read_result(spark, result, schema)


def stream_answered_share_by_archive_job(spark, tables_dir):
    return _run(spark, tables_dir, stream_answered_share_by_archive, SHARE_SCHEMA)


def stream_first_answer_latency_by_archive_job(spark, tables_dir):
    return _run(spark, tables_dir, stream_first_answer_latency_by_archive, LATENCY_SCHEMA)
