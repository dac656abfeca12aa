"""Alerts for questions that are still without an answer after an hour, as posts arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forumlake.operators import posts as P
from forumlake.streaming.runner import read_stream, schema_of

MINUTE = 60_000
WAIT = 60 * MINUTE
# Groups in which each site's questions are watched; a call for each question would take far longer.
PARTS = 32
SETTLED, NEVER = np.iinfo(np.int64).min, np.iinfo(np.int64).max
ALERTS = T.StructType([
    T.StructField("archive_id", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("creation_date", T.TimestampNTZType()), T.StructField("alert_at", T.TimestampNTZType()),
])


def to_millis(time: str) -> Column:
    """Milliseconds since 1970 of a time without zone, whatever the session's zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), F.col(time))
    return F.unix_date(F.to_date(time)).cast("long") * 86_400_000 + F.floor(seconds * 1000).cast("long")


def from_millis(column: str) -> Column:
    return F.expr(f"timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, cast({column} as decimal(15, 0)) / 1000)")


def earliest(ids: np.ndarray, asked: np.ndarray, answered: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id once, in order, with the earliest of its times."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[first], np.minimum.reduceat(asked[order], first), np.minimum.reduceat(answered[order], first)


def watch_questions(key: tuple, batches: Iterator, state: GroupState) -> Iterator:
    """Keep the times and earliest answers of some questions of a site until they are answered in time or due.

    The state holds a row of numbers each for ids, times and answers; a settled question's time is ``SETTLED``.
    """
    import pandas as pd

    known = [np.frombuffer(v, dtype=np.int64) for v in state.get] if state.exists else [np.zeros(0, dtype=np.int64)] * 3
    if not state.hasTimedOut:
        new = [[rows["id"].to_numpy(np.int64), *(rows[name].astype("Int64").fillna(NEVER).to_numpy(np.int64)
                                                 for name in ("asked", "answered"))] for rows in batches]
        known = [np.concatenate(v) for v in zip(known, *new)]
    if not len(known[0]):
        return
    ids, asked, answered = earliest(*known)
    waiting = (asked != SETTLED) & (asked != NEVER)
    alert_at = np.where(waiting, asked, 0) // MINUTE * MINUTE + WAIT
    in_time = waiting & (answered < alert_at)
    # The watermark is a millisecond behind the latest post, and a timeout must lie before it.
    timeout = alert_at - 2
    due = waiting & ~in_time & (timeout < state.getCurrentWatermarkMs())
    state.update(tuple(v.tobytes() for v in (ids, np.where(in_time | due, SETTLED, asked), answered)))
    still = waiting & ~in_time & ~due
    if still.any():
        state.setTimeoutTimestamp(int(timeout[still].min()))
    if due.any():
        yield pd.DataFrame({"archive_id": pd.Series([key[0]] * int(due.sum()), dtype=object), "id": ids[due],
                            "asked": asked[due], "alert": alert_at[due]})


def answer_alerts(posts: DataFrame) -> DataFrame:
    """Questions without an answer within 60 minute boundaries, once that time has passed.

    ``posts`` is a stream in order of creation. Answers dated before their
    question count as in time, so the time of the earliest one is kept until
    the question comes. Of a question that was answered in time, or whose alert
    is raised, only a mark stays: its rows may come again with a later date.
    """
    asks, time = F.col("post_type_id") == P.QUESTION, to_millis("creation_date")
    timed = posts.withColumn("at", F.timestamp_millis(time)).withWatermark("at", "1 millisecond")
    # Posts of any type move time on. A condition without the time would be applied before the watermark sees them.
    question = F.when(asks, F.col("id")).when(F.col("post_type_id") == P.ANSWER, F.col("parent_id"))
    events = timed.where(F.when(F.col("at").isNotNull(), question.isNotNull())).select(
        "archive_id", question.alias("id"), F.when(asks, time).alias("asked"), F.when(~asks, time).alias("answered"), "at")
    found = events.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS))).groupBy("archive_id", "part").applyInPandasWithState(
        watch_questions, "archive_id string, id long, asked long, alert long",
        "ids binary, asked binary, answered binary", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("archive_id", "id", from_millis("asked").alias("creation_date"), from_millis("alert").alias("alert_at"))


def stream_answer_alerts(spark: SparkSession, source: str, alerts_path: str, checkpoint: str,
                         schema: T.StructType | None = None):
    """Start the alerts for posts arriving at ``source``; each is written once, also across restarts."""
    posts = read_stream(spark, source, schema or schema_of(spark, source))
    return (answer_alerts(posts).writeStream.format("parquet").option("path", alerts_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
