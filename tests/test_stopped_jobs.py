"""Streaming jobs that are stopped, looked into and restarted."""

import os

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from framelake.plans import profiles, publish
from framelake.sources import tables
from framelake.streaming import counter_feed, open_sessions


def test_open_sessions_come_from_the_saved_state(spark, odd, scratch):
    stop, gap = open_sessions.DEFAULT_STOP, profiles.DEFAULT_SESSION_GAP
    env = tables.read_envelopes(spark, odd)
    read = profiles.sessions(env.where(F.col("timestamp") < F.lit(stop)), gap).where(F.col("session_end") > F.lit(stop - gap))
    got = open_sessions.open_sessions_at_stop(spark, odd)
    assert got.columns == ["topic", "key", "session_start", "last_seen", "records"]
    assert_same_rows(rows_of_spark(got.withColumnRenamed("last_seen", "session_end")), rows_of_spark(read))
    assert read.count() > 0


def test_a_job_goes_on_after_a_look_into_its_state(spark, odd, scratch):
    env, feed, saved = tables.read_envelopes(spark, odd), os.path.join(scratch, "feed"), os.path.join(scratch, "saved")
    for rest in (0, 1):  # each key's records are spread over both parts, out of order
        env.where(F.col("offset") % 2 == rest).write.mode("append").parquet(feed)
        open_sessions.keep_sessions(tables.stream_envelope_archive(spark, feed), saved)
        expected = profiles.sessions(spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(feed))
        assert_same_rows(rows_of_spark(open_sessions.saved_sessions(spark, saved)), rows_of_spark(expected))


def test_counter_records_land_once_though_both_sides_are_stopped(spark, odd, scratch):
    n = 3000
    got = counter_feed.counter_feed_round_trip(spark, odd, n, run_dir=os.path.join(scratch, "run")).collect()
    partitions = {bytes(r.key).decode(): r.partition for r in publish.publish_counter_sequence(spark, odd, n).collect()}
    assert sorted(map(tuple, got)) == sorted((str(k), f"Message getData {k + 1}", partitions[str(k)]) for k in range(n))
