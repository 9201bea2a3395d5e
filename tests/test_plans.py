"""Physical-plan properties the jobs rely on at scale."""

import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import with_topic_reader
from framelake.plans import decode_jobs, log_jobs, profiles, publish
from framelake.sources import tables
from framelake.streaming import jobs as streaming


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_adds_no_shuffle_and_no_python(spark, sf001):
    cores = spark.sparkContext.defaultParallelism
    env = tables.read_envelopes(spark, sf001).repartition(cores * 2)
    base = _plan(env.select("offset"))
    dec = decoding.decode(env, decode_jobs.load_catalog(spark, sf001), 2)
    plan = _plan(dec.df.select("offset", dec.field("id"), dec.field("message"), dec.error))
    assert plan.count("Exchange") == base.count("Exchange")
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decode_looks_at_the_frame_header_once(spark):
    """However many schemas the catalog has; a longer first step would not be compiled by the JVM."""
    text = '{"type": "record", "name": "R%d", "fields": [{"name": "id", "type": "long"}, {"name": "message", "type": "string"}]}'
    catalog = SchemaCatalog.from_rows([{"schema_id": i, "subject": f"s{i}", "version": 1, "schema_json": text % i} for i in range(1, 31)])
    body = b"\x0e\x02a"
    prints = {i: bytes.fromhex(x) for x, i in catalog.by_fingerprint().items()}
    values = {
        b"\0\0\0\0\x1e" + body: (7, None), b"\xc3\x01" + prints[30] + body: (7, None), b"\0\0\0\0\x1f" + body: (None, "unknown_schema"),
        b"\xc3\x01" + bytes(8) + body: (None, "unknown_schema"), b"\0\0\0\0": (None, "bad_frame"), b"\xc3\x01" + bytes(7): (None, "bad_frame"),
        b"\xc3\x02" + bytes(9): (None, "bad_frame"), b"": (None, "bad_frame"), None: (None, None),
    }
    dec = decoding.decode(spark.createDataFrame([(v,) for v in values], "value binary"), catalog, 30)
    rows = dec.df.select("value", dec.field("id").alias("id"), dec.error.alias("error"))
    assert {None if r.value is None else bytes(r.value): (r.id, r.error) for r in rows.collect()} == values
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("substr(value#") < 10


def test_filters_before_decode_reach_the_scan(spark, sf001):
    env = tables.read_envelopes(spark, sf001).where(F.col("topic") == "evolved")
    dec = decoding.decode(env, decode_jobs.load_catalog(spark, sf001), 5)
    plan = dec.df.select("offset", dec.error)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,evolved)]" in plan


def test_reader_schemas_are_attached_without_a_shuffle_of_the_log(spark):
    env = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 4)], "topic string, offset bigint")
    configs = spark.createDataFrame([("a", "a-value"), ("b", None)], "topic string, value_subject string")
    schemas = spark.createDataFrame([(1, "a-value", 1), (2, "a-value", 2)], "schema_id int, subject string, version int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the settings looked large
    try:
        rows = with_topic_reader(env, configs, schemas)
        assert sorted((r.offset, r.reader_id) for r in rows.collect()) == [(1, 2), (2, None), (3, None), (4, None)]
        assert "hashpartitioning(topic" not in _plan(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_top_keys_limit_runs_before_the_shuffle(spark, sf001):
    plan = _plan(profiles.top_keys(tables.read_envelopes(spark, sf001), 10))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_landed_events_are_gzip_in_the_footer(spark, sf0001, scratch):
    out = streaming.land_event_struct(
        tables.stream_envelopes(spark, sf0001), decode_jobs.load_catalog(spark, sf0001), os.path.join(scratch, "gz")
    )
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".parquet")]
    assert files
    for f in files:
        pf = pq.ParquetFile(f)
        assert pf.schema_arrow.names == ["Event"]
        assert [c.name for c in pf.schema_arrow.field("Event").type] == ["id", "message"]
        if pf.metadata.num_row_groups:
            assert pf.metadata.row_group(0).column(0).compression == "GZIP"


def _shuffled(df) -> set[str]:
    """Names of the columns that enter a shuffle."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    lists = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert lists
    return {re.sub(r"#\d+L?$", "", column) for found in lists for column in found.split(", ")}


def test_reports_do_not_shuffle_messages(spark, sf0001):
    assert not {"key", "value", "message"} & _shuffled(decode_jobs.message_size_stats(spark, sf0001))
    assert not {"key", "value"} & _shuffled(log_jobs.envelope_validation(spark, sf0001))
    assert "value_hex" not in _shuffled(publish.reencode_to_latest_schema(spark, sf0001))


def _steps_above(plan: str, leaf: str) -> list[str]:
    """The steps between a plan's root and the scan that holds ``leaf``."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if leaf in line)
    depth = [len(re.match(r"[\s:+-]*", line)[0]) for line in lines]
    steps, least = [], depth[at]
    for i in range(at, -1, -1):
        if depth[i] < least:
            steps.append(lines[i])
            least = depth[i]
    return steps


def test_merging_a_slice_does_not_shuffle_the_table(spark, odd, scratch):
    env, catalog = tables.read_envelopes(spark, odd), decode_jobs.load_catalog(spark, odd)
    table = os.path.join(scratch, "latest")
    log_jobs.merge_slice(spark, table, env, catalog, buckets=5)
    _, state, _ = log_jobs.latest_version(spark, table)
    merged = log_jobs.merge_latest(state, log_jobs.upsert_events(env, catalog))
    steps = _steps_above(merged._jdf.queryExecution().executedPlan().toString(), "Bucketed: true")
    assert any("SortMergeJoin" in step for step in steps) and not any("Exchange" in step for step in steps)
