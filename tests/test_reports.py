"""Reports checked against straightforward Python or DuckDB recomputation."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from compare import assert_same_rows, norm, rows_of_spark
from framelake.plans import decode_jobs, landing, profiles
from framelake.sources import tables
from test_jobs import murmur2_plain


def test_key_partition_conflicts(spark, odd):
    got = {(r.topic, bytes(r.key)): r for r in profiles.key_partition_conflicts(spark, odd).collect()}
    parts = {r.topic: r.partitions for r in tables.read_topic_configs(spark, odd).collect()}
    seen = defaultdict(lambda: defaultdict(set))
    for e in tables.read_envelopes(spark, odd).collect():
        if e.key is not None:
            seen[(e.topic, bytes(e.key))][e.partition].add(e.offset)
    expected = {k: v for k, v in seen.items() if len(v) >= 2}
    assert set(got) == set(expected)
    for k, by_part in expected.items():
        r = got[k]
        want = (murmur2_plain(k[1]) & 0x7FFFFFFF) % parts[k[0]]
        assert list(r.partitions) == sorted(by_part)
        assert r.records == sum(len(v) for v in by_part.values())
        assert r.expected_partition == want
        assert r.stray_records == sum(len(v) for p, v in by_part.items() if p != want)


def test_landing_vs_log_counts(spark, odd):
    got = rows_of_spark(landing.landing_vs_log_counts(spark, odd))
    dupes = {r.file_path for r in landing.json_landing_duplicate_files(spark, odd).collect()}
    landed = defaultdict(int)
    for r in landing.json_landing_ingest(spark, odd).collect():
        if r.error is None and r.file_path not in dupes:
            landed[r.id] += 1
    logged = defaultdict(int)
    for r in decode_jobs.decode_by_id(spark, odd).where(F.col("error").isNull()).dropDuplicates(["topic", "partition", "offset"]).collect():
        logged[r.id] += 1
    ids = set(landed) | set(logged)
    exp = sorted(((i, landed[i], logged[i], landed[i] - logged[i]) for i in ids), key=repr)
    assert_same_rows(got, exp)


def test_project_flatten_matches_evolved_decode(spark, odd):
    got = rows_of_spark(decode_jobs.project_flatten(spark, odd))
    ev = {(r.topic, r.partition, r.offset): r for r in decode_jobs.decode_evolved(spark, odd).collect()}
    exp = []
    for e in tables.read_envelopes(spark, odd).collect():
        if e.value is None:
            continue
        r = ev[(e.topic, e.partition, e.offset)]
        if r.error is not None:
            continue
        key_text = None if e.key is None else bytes(e.key).decode("utf-8", errors="replace")
        exp.append(tuple(norm(x) for x in (e.topic, e.partition, e.offset, e.timestamp, key_text, r.message, r.id, r.source, r.tag)))
    assert_same_rows(got, sorted(exp, key=repr))


def test_backfill_is_a_restricted_decode(spark, odd):
    lo = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    mid = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    whole = decode_jobs.backfill_by_timestamp(spark, odd, lo, hi)
    a = decode_jobs.backfill_by_timestamp(spark, odd, lo, mid)
    b = decode_jobs.backfill_by_timestamp(spark, odd, mid, hi)
    assert_same_rows(rows_of_spark(a.unionByName(b)), rows_of_spark(whole))
    env = tables.read_envelopes(spark, odd).select("topic", "partition", "offset", "timestamp")
    ref = decode_jobs.decode_by_id(spark, odd).join(env.dropDuplicates(["topic", "partition", "offset"]), ["topic", "partition", "offset"])
    ref = ref.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    copies = tables.read_envelopes(spark, odd).where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    assert whole.count() == copies.where(F.col("value").isNotNull()).count()
    got_set = {tuple(r) for r in rows_of_spark(whole.select("topic", "partition", "offset", "id", "message", "error"))}
    ref_set = {tuple(r) for r in rows_of_spark(ref.select("topic", "partition", "offset", "id", "message", "error"))}
    assert got_set == ref_set


def test_message_size_stats(spark, odd):
    got = {(r.topic, r.schema_id): r for r in decode_jobs.message_size_stats(spark, odd).collect()}
    typed = decode_jobs.decode_to_json(spark, odd).dropDuplicates(["topic", "partition", "offset"]).collect()
    import json

    groups = defaultdict(list)
    for r in typed:
        groups[(r.topic, r.schema_id)].append(json.loads(r.json)["message"])
    assert set(got) == set(groups)
    for k, msgs in groups.items():
        sizes = [len(m.encode("utf-8")) for m in msgs]
        r = got[k]
        assert (r.records, r.min_bytes, r.max_bytes) == (len(sizes), min(sizes), max(sizes))
        assert abs(r.avg_bytes - sum(sizes) / len(sizes)) < 1e-9
        assert r.empty_messages == sum(1 for s in sizes if s == 0)
        assert r.multiline_messages == sum(1 for m in msgs if "\n" in m or "\r" in m)


def test_id_presence_across_topics(spark, odd):
    got = rows_of_spark(decode_jobs.id_presence_across_topics(spark, odd))
    typed = decode_jobs.project_typed(spark, odd).where(~F.col("cast_failed")).dropDuplicates(["topic", "partition", "offset"])
    counts = defaultdict(lambda: [0, 0])
    for r in typed.collect():
        counts[r.id][0 if r.topic == "topic" else 1] += 1
    exp = sorted(((i, a, b, a > 0 and b > 0) for i, (a, b) in counts.items()), key=repr)
    assert_same_rows(got, exp)


def _python_verdict(line: str):
    """(id, message, error) for a landed line by Python's JSON parser,
    with the non-standard NaN and Infinity literals rejected."""
    import json

    def reject(_name):
        raise ValueError("not standard JSON")

    try:
        doc = json.loads(line, parse_constant=reject)
    except ValueError:
        return None, None, "not_json"
    if not isinstance(doc, dict):
        return None, None, "not_json"
    ident = doc.get("id")
    if type(ident) is not int or not -(2**63) <= ident < 2**63:
        return None, None, "bad_id"
    message = doc.get("message")
    if not isinstance(message, str):
        return None, None, "bad_message"
    return ident, message, None


def test_json_landing_ingest_matches_python_json(spark, odd, sf001):
    for data_dir in (sf001, odd):
        got = rows_of_spark(landing.json_landing_ingest(spark, data_dir))
        exp = sorted(
            (tuple(norm(x) for x in (r.file_path, r.line_no, *_python_verdict(r.line))) for r in
             tables.read_table(spark, data_dir, "json_landing").collect()),
            key=repr,
        )
        assert_same_rows(got, exp)
