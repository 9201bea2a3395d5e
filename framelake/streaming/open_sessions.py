"""Sessions kept in a streaming job's state, and a look into that state after the job has stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.plans.profiles import DEFAULT_SESSION_GAP, joined_sessions, session_buckets
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION
from framelake.streaming.jobs import await_all, drop_copies

DEFAULT_STOP = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def keep_sessions(stream: DataFrame, checkpoint: str, gap: dt.timedelta = DEFAULT_SESSION_GAP, copy_horizon: str | None = None) -> None:
    """Read what is there into the state saved at ``checkpoint``, and go on from it when run again.

    The state holds a summary per (topic, key) and stretch of time one gap wide, so records
    may come in any order; and each position seen, within ``copy_horizon`` if given.
    """
    keyed = drop_copies(stream.where(F.col("key").isNotNull()).select(*POSITION, "key", "timestamp"), copy_horizon)
    writer = session_buckets(keyed, gap).writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    await_all(writer.trigger(availableNow=True).start())


def saved_sessions(spark: SparkSession, checkpoint: str, gap: dt.timedelta = DEFAULT_SESSION_GAP) -> DataFrame:
    """All sessions in the state of a stopped job, which stays as it is."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    summaries = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", summaries).load(checkpoint)
    values = [F.col(f"value.{x}").alias(name) for x, name in (("min", "_lo"), ("max", "_hi"), ("count", "_n"))]
    return joined_sessions(state.select("key.topic", "key.key", "key._b", *values), gap)


def open_sessions_at_stop(spark: SparkSession, data_dir: str, gap: dt.timedelta = DEFAULT_SESSION_GAP, stop: dt.datetime = DEFAULT_STOP,
                          run_dir: str | None = None) -> DataFrame:
    """Keys that were in the middle of a session when a streaming job stopped,
    taken from the state it saved: their last record came less than ``gap`` before ``stop``."""
    checkpoint = workspace.sub(run_dir or workspace.new_run_dir(spark, "sessions"), "checkpoint")
    keep_sessions(tables.stream_envelopes(spark, data_dir).where(F.col("timestamp") < F.lit(stop)), checkpoint, gap)
    still_open = saved_sessions(spark, checkpoint, gap).where(F.col("session_end") > F.lit(stop - gap))
    return still_open.select("topic", "key", "session_start", F.col("session_end").alias("last_seen"), "records")
