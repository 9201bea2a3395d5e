"""Batch jobs without reference SQL: brute-force and law checks."""

import datetime as dt
import os

from pyspark.sql import functions as F

import brute_avro as BA
from compare import assert_same_rows, duckdb_rows, rows_of_spark
from framelake.functions.kafka import default_partition, murmur2
from framelake.plans import decode_jobs, inspect, landing, log_jobs, profiles, publish
from framelake.sources import keyed, tables


def murmur2_plain(data: bytes) -> int:
    length, m = len(data), 0x5BD1E995
    h = (0x9747B28C ^ length) & 0xFFFFFFFF
    for i in range(length // 4):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> 24
        k = (k * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rest, base = length % 4, length & ~3
    if rest >= 3:
        h ^= data[base + 2] << 16
    if rest >= 2:
        h ^= data[base + 1] << 8
    if rest >= 1:
        h ^= data[base]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    return h ^ (h >> 15)


def test_murmur2_matches_plain_python(spark):
    keys = [b"", b"0", b"4242", b"04242", b"12345", "é世😀".encode(), bytes(range(40)), b" 4242", b"id-4242"]
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    got = df.select("k", murmur2(F.col("k")).alias("h"), default_partition(F.col("k"), 10).alias("p")).collect()
    for r in got:
        exp = murmur2_plain(bytes(r.k))
        assert r.h == exp and r.p == (exp & 0x7FFFFFFF) % 10


def test_fingerprints(spark, sf001):
    rows = {r.schema_id: r for r in inspect.schema_fingerprints(spark, sf001).collect()}
    assert rows[2].fingerprint_hex == "2C6ADAB1A1B50986"
    assert rows[4].fingerprint_hex != rows[5].fingerprint_hex
    assert " " not in rows[5].canonical_form and "doc" not in rows[5].canonical_form
    assert rows[2].canonical_form.startswith('{"name":"com.example.MessageEventAvro","type":"record"')


def test_compatibility_matrix(spark, sf001):
    got = {(r.writer_id, r.reader_id): r.can_read for r in inspect.schema_compatibility_matrix(spark, sf001).collect()}
    assert len(got) == 16
    false_pairs = {(2, 3), (3, 2), (3, 4), (3, 5), (4, 3), (5, 3)}
    assert {k for k, v in got.items() if not v} == false_pairs


def test_project_strings_law(spark, sf001):
    rows = inspect.project_strings(spark, sf001).collect()
    env = {(e.topic, e.partition, e.offset): e for e in tables.read_envelopes(spark, sf001).collect()}
    for r in rows:
        v = env[(r.topic, r.partition, r.offset)].value
        if v is None:
            assert r.value_text is None
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            continue
        assert r.value_text.encode("utf-8") == bytes(v)


def test_offset_gaps_across_buckets(spark):
    # Made-up positions with gaps inside and across small offset buckets.
    present = [0, 1, 2, 5, 6, 9, 10, 11, 30, 31, 64, 65, 66, 100]
    rows = [("t", 0, o) for o in present] + [("t", 0, 5), ("t", 1, 7), ("t", 1, 9)]
    env = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in log_jobs.offset_gaps(env, width=8).collect())
    expected = []
    for p, offs in ((0, sorted(set(present))), (1, [7, 9])):
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                expected.append(("t", p, a + 1, b - 1, b - a - 1))
    assert got == sorted(expected)


def test_late_records_across_buckets(spark, odd):
    small = log_jobs.late_records(tables.read_envelopes(spark, odd), width=64)
    assert_same_rows(rows_of_spark(small), duckdb_rows(odd, log_jobs.LATE_RECORD_REPORT_SQL))


def test_upsert_slicing_law(spark, odd, scratch):
    catalog = decode_jobs.load_catalog(spark, odd)
    env = tables.read_envelopes(spark, odd)
    one = os.path.join(scratch, "one")
    whole = log_jobs.live_rows(spark.read.parquet(log_jobs.merge_slice(spark, one, env, catalog)))
    two = os.path.join(scratch, "two")
    cut = F.col("timestamp") < F.lit(dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc))
    log_jobs.merge_slice(spark, two, env.where(~cut), catalog)
    log_jobs.merge_slice(spark, two, env.where(cut), catalog)
    last = log_jobs.merge_slice(spark, two, env.where(cut), catalog)  # a slice merged twice
    assert_same_rows(rows_of_spark(log_jobs.live_rows(spark.read.parquet(last))), rows_of_spark(whole))


def test_upsert_goes_on_in_a_new_session_and_after_a_failed_merge(spark, odd, scratch):
    catalog = decode_jobs.load_catalog(spark, odd)
    env = tables.read_envelopes(spark, odd)
    table = os.path.join(scratch, "it's a table")
    whole = log_jobs.live_rows(spark.read.parquet(log_jobs.merge_slice(spark, os.path.join(scratch, "whole"), env, catalog)))
    even = F.col("offset") % 2 == 0
    first = log_jobs.merge_slice(spark, table, env.where(even), catalog, buckets=3)
    # A new session's catalog does not know the folder.
    spark.sql(f"DROP TABLE {keyed._entry(first)}")
    os.mkdir(os.path.join(table, "v=1-buckets=3"))  # what a merge leaves that fails at once
    last = log_jobs.merge_slice(spark, table, env.where(~even), catalog, buckets=5)
    assert os.path.basename(last) == "v=2-buckets=3"
    assert_same_rows(rows_of_spark(log_jobs.live_rows(spark.read.parquet(last))), rows_of_spark(whole))


def test_upsert_brute_force(spark, sf001):
    got = rows_of_spark(log_jobs.upsert_latest_by_id(spark, sf001))
    dec = {(r.topic, r.partition, r.offset): r for r in decode_jobs.decode_by_id(spark, sf001).collect()}
    best = {}
    for e in tables.read_envelopes(spark, sf001).collect():
        pos = (e.topic, e.partition, e.offset)
        if e.value is None:
            text = None if e.key is None else bytes(e.key).decode("utf-8", errors="replace")
            ident = BA.strict_decimal(text)
            if ident is None:
                continue
            event = (e.timestamp, *pos, True, None)
        else:
            r = dec[pos]
            if r.error is not None:
                continue
            ident, event = r.id, (e.timestamp, *pos, False, r.message)
        if ident not in best or event[:4] > best[ident][:4]:
            best[ident] = event
    from compare import norm

    exp = sorted((tuple(norm(x) for x in (i, ev[5], ev[1], ev[2], ev[3], ev[0])) for i, ev in best.items() if not ev[4]), key=repr)
    assert_same_rows(got, exp)


# Made-up landed lines covering each verdict.
LANDED = [
    ('{"id":1,"message":"a"}', 1, "a", None),
    ('  {"id": -2 , "message" : "b\\u00e9"}  ', -2, "bé", None),
    ('{"id":"3","message":"c"}', None, None, "bad_id"),
    ('{"id":4242.0,"message":"c"}', None, None, "bad_id"),
    ('{"id":4.2e3,"message":"c"}', None, None, "bad_id"),
    ('{"id":99999999999999999999,"message":"c"}', None, None, "bad_id"),
    ('{"ID":5,"message":"c"}', None, None, "bad_id"),
    ('{"id":null,"message":"c"}', None, None, "bad_id"),
    ('{"id":6}', None, None, "bad_message"),
    ('{"id":6,"message":null}', None, None, "bad_message"),
    ('{"id":6,"message":7}', None, None, "bad_message"),
    ('{"id":7,"message":"x","extra":[1,2]}', 7, "x", None),
    ('{"id":8,"message":"y"', None, None, "not_json"),
    ('', None, None, "not_json"),
    ("{'id':9,'message':'z'}", None, None, "not_json"),
    ('[{"id":1,"message":"a"}]', None, None, "not_json"),
    ('{"id":1,"message":"a"} trailing', None, None, "not_json"),
    ('{"id":1,"message":"a"},{"id":2}', None, None, "not_json"),
    ('not json at all', None, None, "not_json"),
    ('{"id":9223372036854775807,"message":"max"}', 9223372036854775807, "max", None),
    # A name that comes twice is still JSON; the last value counts.
    ('{"id":1,"id":2,"message":"m"}', 2, "m", None),
    ('{"id":1,"message":"m","message":5}', None, None, "bad_message"),
    ('{"id":1,"extra":{"a":1,"a":2},"message":"m"}', 1, "m", None),
    ('{"id":{"a":1,"a":2},"message":"m"}', None, None, "bad_id"),
    ('{"id":1,"message":"m","mark":"q"}', 1, "m", None),
    ('{"id":1,"message":"m"},{"mark":"q"}', None, None, "not_json"),
    ('{"id":1,"extra":NaN,"message":"m"}', None, None, "not_json"),
]


def test_json_landing_ingest_cases(spark):
    lines = spark.createDataFrame([("f", i, line) for i, (line, *_rest) in enumerate(LANDED)], "file_path string, line_no int, line string")
    got = {r.line_no: (r.id, r.message, r.error) for r in landing.parse_landed_lines(lines).collect()}
    for i, (_, ident, message, error) in enumerate(LANDED):
        assert got[i] == (ident, message, error), LANDED[i][0]


def test_duplicate_files_found_at_larger_scale(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = rows_of_spark(landing.json_landing_duplicate_files(spark, data_dir))
    assert len(got) > 0
    assert_same_rows(got, duckdb_rows(data_dir, landing.JSON_LANDING_DUPLICATE_FILES_SQL))


def test_approx_distinct_within_bound(spark, sf001):
    got = profiles.approx_distinct_keys_per_day(spark, sf001).collect()
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(sf001, """
        SELECT topic, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT key), count(*)
        FROM envelopes WHERE key IS NOT NULL GROUP BY ALL""")}
    assert len(got) == len(exact)
    for r in got:
        keys, rows = exact[(r.topic, r.day.isoformat())]
        assert abs(r.approx_keys - keys) <= 0.05 * keys and r.exact_rows == rows


def test_percentiles_rank_error(spark, sf001):
    got = profiles.approx_value_size_percentiles(spark, sf001).collect()
    sizes = {}
    for r in duckdb_rows(sf001, """SELECT DISTINCT topic, partition, "offset", octet_length(value) FROM envelopes
                                   WHERE value IS NOT NULL"""):
        sizes.setdefault(r[0], []).append(r[3])
    for r in got:
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.positions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_error_summary_brute_force(spark, odd):
    got = {tuple(r[:4]): r[4] for r in profiles.decode_error_summary(spark, odd).collect()}
    assert sum(got.values()) == tables.read_envelopes(spark, odd).select("topic", "partition", "offset").distinct().count()
    dlq = publish.route_to_dead_letter(spark, odd)
    routed = sum(v for (topic, frame, sid, outcome), v in got.items() if outcome not in ("ok", "tombstone"))
    assert dlq.count() == routed
    assert dlq.where(F.col("key").isNotNull() & (F.col("partition") != default_partition(F.col("key"), 3))).count() == 0


def test_publish_outbox_round_trip(spark, odd):
    catalog = decode_jobs.load_catalog(spark, odd)
    schemas = BA.load_schemas([r.asDict() for r in tables.read_schemas(spark, odd).collect()])
    published = {r.outbox_seq: r for r in publish.publish_outbox(spark, odd).collect()}
    checked = {r.outbox_seq: r for r in publish.require_fields(spark, odd).collect()}
    outbox = {r.outbox_seq: r for r in tables.read_table(spark, odd, "outbox").collect()}
    assert set(published) == {s for s, r in checked.items() if r.valid}
    latest = {"topic": 3, "evolved": 5}
    for seq, p in published.items():
        o = outbox[seq]
        value = bytes(p.value)
        sid = int.from_bytes(value[1:5], "big")
        assert value[0] == 0 and sid == latest[o.target_topic]
        rec, err = BA.decode_body(schemas[sid], value[5:])
        assert err is None
        ident = int(o.id.strip(" "))
        assert bytes(p.key) == str(ident).encode()
        assert rec["message"] == o.message
        assert str(rec["id"]) == str(ident)
        if sid == 5:
            assert rec["source"] == (o.source if o.source is not None else "unknown") and rec["tag"] is None
        assert p.partition == (murmur2_plain(bytes(p.key)) & 0x7FFFFFFF) % 10


def test_counter_sequence_and_restart(spark, sf0001, scratch):
    target = os.path.join(scratch, "counter")
    first = publish.publish_counter(spark, sf0001, 3, target)
    rows = sorted(first.collect(), key=lambda r: int(bytes(r.key)))
    assert bytes(rows[0].key) == b"0"
    assert bytes(rows[0].value).hex().upper() == "0000000003" + "0230224D65737361676520676574446174612031"
    again = publish.publish_counter(spark, sf0001, 2, target)
    keys = sorted(int(bytes(r.key)) for r in again.collect())
    assert keys == [0, 1, 2, 3, 4]
    for r in again.collect():
        assert r.partition == (murmur2_plain(bytes(r.key)) & 0x7FFFFFFF) % 10


def test_append_json_batches_equals_single_decode(spark, odd, scratch):
    got = landing.append_json_batches(spark, odd, runs=3, out_dir=os.path.join(scratch, "a"))
    batch = decode_jobs.decode_by_id(spark, odd).where(F.col("error").isNull()).select("id", "message")
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch))


def test_delivery_check_brute_force(spark, sf001):
    got = {r.outbox_seq: (r.matches, r.delivered) for r in publish.outbox_delivery_check(spark, sf001).collect()}
    typed = decode_jobs.typed_records(tables.read_envelopes(spark, sf001), decode_jobs.load_catalog(spark, sf001), "key")
    index = {}
    for r in typed.dropDuplicates(["topic", "partition", "offset"]).collect():
        if r.key is not None:
            index[(r.topic, bytes(r.key), r.message)] = index.get((r.topic, bytes(r.key), r.message), 0) + 1
    valid = {r.outbox_seq for r in publish.require_fields(spark, sf001).collect() if r.valid}
    assert set(got) == valid
    for o in tables.read_table(spark, sf001, "outbox").collect():
        if o.outbox_seq in valid:
            n = index.get((o.target_topic, str(int(o.id.strip(" "))).encode(), o.message), 0)
            assert got[o.outbox_seq] == (n, n > 0)


def test_quarantine_splits(spark, odd, scratch):
    env = tables.read_envelopes(spark, odd)
    trusted, bad = log_jobs.split_valid_envelopes(env, tables.read_topic_configs(spark, odd))
    assert trusted.count() + env.join(bad.select("topic", "partition", "offset"), ["topic", "partition", "offset"]).count() == env.count()
    good_dir, bad_dir = landing.ingest_landing(spark, odd, os.path.join(scratch, "ingest"))
    lines = tables.read_table(spark, odd, "json_landing").count()
    good, quarantined = spark.read.parquet(good_dir), spark.read.parquet(bad_dir)
    assert good.count() + quarantined.count() == lines
    assert quarantined.where(F.col("error").isNull()).count() == 0
    assert good.schema["id"].dataType.typeName() == "long"
