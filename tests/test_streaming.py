"""Streaming jobs: the final result after stopping and restarting at batch
boundaries equals one batch computation over the whole log."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from framelake.plans import decode_jobs, log_jobs
from framelake.sources import tables
from framelake.streaming import jobs as streaming


@pytest.fixture(scope="module")
def split_log(spark, odd, tmp_path_factory):
    """The odd log written as six files; copies of a position land in
    different files, so they arrive in different micro-batches."""
    root = str(tmp_path_factory.mktemp("split-log"))
    env = tables.read_envelopes(spark, odd)
    env.repartition(6, F.col("timestamp")).write.parquet(os.path.join(root, "all"))
    files = sorted(f for f in os.listdir(os.path.join(root, "all")) if f.endswith(".parquet"))
    assert len(files) >= 2
    return root, files


def _stage(root, files, upto, name):
    """A source folder holding the first ``upto`` files (hard links)."""
    src = os.path.join(root, name)
    os.makedirs(src, exist_ok=True)
    for f in files[:upto]:
        dst = os.path.join(src, f)
        if not os.path.exists(dst):
            os.link(os.path.join(root, "all", f), dst)
    return src


def _run_twice(spark, split_log, scratch, name, job):
    """Run ``job(stream, run_dir)`` on half the files, then again on all."""
    root, files = split_log
    run = os.path.join(scratch, "run")
    src = _stage(root, files, len(files) // 2, name)
    job(tables.stream_envelope_archive(spark, src, max_files_per_trigger=1), run)
    src = _stage(root, files, len(files), name)
    return job(tables.stream_envelope_archive(spark, src, max_files_per_trigger=1), run)


def test_event_struct_restart(spark, odd, split_log, scratch):
    catalog = decode_jobs.load_catalog(spark, odd)
    out = _run_twice(spark, split_log, scratch, "events", lambda s, run: streaming.land_event_struct(s, catalog, run))
    got = rows_of_spark(spark.read.parquet(out).select("Event.id", "Event.message"))
    batch = decode_jobs.decode_records(tables.read_envelopes(spark, odd), catalog, 3).where(F.col("error").isNull())
    assert_same_rows(got, rows_of_spark(batch.select("id", "message")))
    codec = spark.read.parquet(out).inputFiles()[0]
    assert codec.endswith(".gz.parquet")


def test_archive_restart_and_replay(spark, odd, split_log, scratch):
    out = _run_twice(spark, split_log, scratch, "archive", lambda s, run: streaming.archive(s, run))
    env = tables.read_envelopes(spark, odd)
    assert_same_rows(rows_of_spark(spark.read.parquet(out)), rows_of_spark(env))
    # The archive replays as a stream through another job with the same result.
    replay = streaming.dedupe_stream(tables.stream_envelope_archive(spark, out), os.path.join(scratch, "replay"))
    assert_same_rows(rows_of_spark(spark.read.parquet(replay)), rows_of_spark(log_jobs.dedupe(env)))


def test_stream_dedupe_across_batches(spark, odd, split_log, scratch):
    out = _run_twice(spark, split_log, scratch, "dedupe", lambda s, run: streaming.dedupe_stream(s, run))
    expected = log_jobs.dedupe(tables.read_envelopes(spark, odd))
    assert_same_rows(rows_of_spark(spark.read.parquet(out)), rows_of_spark(expected))


def test_foreach_batch_replay_adds_nothing(spark, odd, split_log, scratch):
    catalog = decode_jobs.load_catalog(spark, odd)
    out = _run_twice(spark, split_log, scratch, "batches", lambda s, run: streaming.write_batches(s, catalog, run))
    got = spark.read.parquet(out)
    batch = decode_jobs.decode_records(tables.read_envelopes(spark, odd), catalog, 2).where(F.col("error").isNull())
    assert_same_rows(rows_of_spark(got.select("id", "message")), rows_of_spark(batch.select("id", "message")))
    assert got.select("batch_id").distinct().count() > 1
    # Restarting with no new input runs no batch and adds no rows.
    root, files = split_log
    again = streaming.write_batches(
        tables.stream_envelope_archive(spark, os.path.join(root, "batches"), max_files_per_trigger=1), catalog,
        os.path.join(scratch, "run"),
    )
    assert spark.read.parquet(again).count() == got.count()


def test_minute_counts_restart(spark, odd, split_log, scratch):
    out = _run_twice(spark, split_log, scratch, "minutes", lambda s, run: streaming.minute_counts(s, run))
    got = streaming.latest_per_key(spark.read.parquet(out), ["topic", "window_start"])
    env = log_jobs.dedupe(tables.read_envelopes(spark, odd))
    batch = env.groupBy("topic", F.window("timestamp", "1 minute").alias("w")).agg(F.count("*").alias("records"))
    batch = batch.select("topic", "w.start", "w.end", "records")
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch))


def test_error_rates_match_batch(spark, odd, scratch):
    from framelake.plans import profiles

    got = streaming.error_rate_per_minute_stream(spark, odd, run_dir=os.path.join(scratch, "rates"))
    outcomes = profiles.decode_outcomes(
        tables.read_envelopes(spark, odd), decode_jobs.load_catalog(spark, odd),
        tables.read_topic_configs(spark, odd), tables.read_schemas(spark, odd),
    ).where(F.col("value").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    batch = outcomes.groupBy("topic", F.window("timestamp", "1 minute").alias("w")).agg(
        F.count("*").alias("records"), F.count(F.when(F.col("outcome") != "ok", 1)).alias("errors")
    ).select("topic", "w.start", "records", "errors", (F.col("errors") / F.col("records")).alias("rate"))
    assert_same_rows(rows_of_spark(got.select("topic", "window_start", "records", "errors", "error_rate")), rows_of_spark(batch))


def test_message_text_files(spark, sf0001, scratch):
    catalog = decode_jobs.load_catalog(spark, sf0001)
    text_dir, lines_dir = streaming.land_text(tables.stream_envelopes(spark, sf0001), catalog, os.path.join(scratch, "t"), sep="\n")
    lines = spark.read.parquet(lines_dir).collect()
    assert all(r.console_line == "received: " + r.message for r in lines)
    raw = b"".join(
        open(os.path.join(d, f), "rb").read()
        for d, _, fs in os.walk(text_dir) for f in sorted(fs) if f.endswith(".txt")
    )
    assert raw.count(b"\n") == sum(r.message.count("\n") + 1 for r in lines)
    assert len(raw) == sum(len(r.message.encode("utf-8")) + 1 for r in lines)


def test_json_landing_reads_back(spark, sf0001, scratch):
    got = streaming.land_json_records(spark, sf0001, run_dir=os.path.join(scratch, "j"))
    batch = decode_jobs.decode_by_id(spark, sf0001).where(F.col("error").isNull()).select("id", "message")
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch))


def test_dedupe_with_a_copy_horizon(spark, odd, split_log, scratch):
    """With a horizon wider than the log's time span, bounded-state dedupe
    drops the same copies as the exact one."""
    out = _run_twice(spark, split_log, scratch, "horizon",
                     lambda s, run: streaming.dedupe_stream(s, run, copy_horizon="30 days"))
    expected = log_jobs.dedupe(tables.read_envelopes(spark, odd))
    assert_same_rows(rows_of_spark(spark.read.parquet(out)), rows_of_spark(expected))


def test_watermarked_minute_counts_drop_late_rows(spark, scratch):
    import datetime as dt

    # Made-up envelopes: two batches, the second holding a row far behind
    # the watermark and a row for a new minute.
    t0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

    def rows(offsets_and_minutes):
        return [(b"k", b"v", "topic", 0, o, t0 + dt.timedelta(minutes=m), 0) for o, m in offsets_and_minutes]

    src = os.path.join(scratch, "src")
    first = rows([(0, 0), (1, 0), (2, 1), (3, 30)])
    second = rows([(4, 2), (5, 45), (5, 45)])  # minute 2 is late; offset 5 is redelivered
    spark.createDataFrame(first, tables.ENVELOPE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(second, tables.ENVELOPE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "b"))
    files = sorted(os.path.join(src, d, f) for d in ("a", "b") for f in os.listdir(os.path.join(src, d)) if f.endswith(".parquet"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    run = os.path.join(scratch, "run")
    outs = []
    for f in files:
        os.link(f, os.path.join(feed, os.path.basename(os.path.dirname(f)) + "-" + os.path.basename(f)))
        outs.append(streaming.minute_counts_watermarked(tables.stream_envelope_archive(spark, feed), run))
    got = {(r.window_start.minute, r.records) for r in spark.read.parquet(outs[-1]).collect()}
    # Minutes 0, 1 and 30 close once the watermark passes 45 - 10 minutes;
    # the late row for minute 2 is dropped; minute 45 is still open.
    assert got == {(0, 2), (1, 1), (30, 1)}
