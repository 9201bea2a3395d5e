"""Republishing a topic under another topic's schema, against plain Python."""

import os
import threading
import time

import brute_avro as BA
from compare import assert_same_rows, norm, rows_of_spark
from framelake.sources import tables
from framelake.streaming import jobs
from test_decoding import Brute
from test_jobs import murmur2_plain

WHITE_SPACE = " \t\n\r\f\v"


def varint(x: int) -> bytes:
    x, out = (x << 1 ^ x >> 63) & (1 << 64) - 1, bytearray()
    while x > 0x7F:
        out.append(x & 0x7F | 0x80)
        x >>= 7
    return bytes([*out, x])


def text(x: str) -> bytes:
    return varint(len(x.encode())) + x.encode()


def republished(spark, data_dir):
    """(published, refused) positions of the first topic, row by row."""
    out, refused = [], []
    for env, _, rec, err in Brute(spark, data_dir).decode(None):
        if env.topic != "topic":
            continue
        if env.value is None:
            number, value = BA.strict_decimal((bytes(env.key) if env.key is not None else b"").decode(errors="replace")), None
        elif err:
            refused.append((env.partition, env.offset, err))
            continue
        else:
            number = rec["id"] if isinstance(rec["id"], int) else BA.strict_decimal(rec["id"].strip(WHITE_SPACE))
        if number is None:
            refused.append((env.partition, env.offset, "bad_id"))
            continue
        if env.value is not None:
            tag = rec.get("tag")
            value = bytes([0, 0, 0, 0, 5]) + text(rec["message"]) + varint(number) + text(rec.get("source", "unknown")) + (varint(0) if tag is None else varint(1) + text(tag))
        key = str(number).encode()
        out.append((env.partition, env.offset, "evolved", key, value, (murmur2_plain(key) & 0x7FFFFFFF) % 10))
    return [sorted((tuple(map(norm, x)) for x in rows), key=repr) for rows in (out, refused)]


def test_republished_rows(spark, odd, sf0001, scratch):
    for data_dir in (odd, sf0001):
        published, refused = republished(spark, data_dir)
        run = os.path.join(scratch, os.path.basename(data_dir))
        got = jobs.republish_topic_stream(spark, data_dir, run_dir=run)
        assert got.columns == ["source_partition", "source_offset", "topic", "key", "value", "partition"]
        assert published and refused
        assert_same_rows(rows_of_spark(got), published)
        assert_same_rows(rows_of_spark(spark.read.parquet(os.path.join(run, "quarantine")).drop("batch_id")), refused)
        # A restart resumes from the checkpoint and adds nothing.
        assert_same_rows(rows_of_spark(jobs.republish_topic_stream(spark, data_dir, run_dir=run)), published)


def test_continuous_run_until_stopped(spark, odd, scratch):
    trigger, failures = {"processingTime": "1 second"}, []

    def serve() -> None:
        try:
            jobs.republish_topic_stream(spark, odd, run_dir=scratch, trigger=trigger)
        except Exception as error:
            failures.append(error)

    job = threading.Thread(target=serve)
    job.start()
    commits = os.path.join(scratch, "checkpoints", "published", "commits", "0")
    end = time.time() + 120
    while not os.path.exists(commits) and job.is_alive() and time.time() < end:
        time.sleep(0.5)
    assert job.is_alive() and os.path.exists(commits)
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert not job.is_alive() and not failures
    assert_same_rows(rows_of_spark(spark.read.parquet(os.path.join(scratch, "published")).drop("batch_id")), republished(spark, odd)[0])


def test_envelopes_with_the_latest_schema(spark, odd):
    rows = [(e, rec, err) for e, _, rec, err in Brute(spark, odd).decode(3) if e.topic == "topic"]
    expected = [(e.key, rec and (rec["id"], rec["message"]), e.topic, e.partition, e.offset, e.timestamp, e.timestampType, err) for e, rec, err in rows]
    got = jobs.land_envelope_latest_schema(spark, odd)
    assert got.columns == [*tables.ENVELOPE_COLUMNS, "error"]
    assert_same_rows(rows_of_spark(got), sorted((tuple(map(norm, x)) for x in expected), key=repr))
