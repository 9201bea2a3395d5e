"""Writing every Avro type, and jobs over nested and linked records, against plain Python."""

import datetime as dt
import json
import os
import struct

import pytest
from pyspark.sql import functions as F

import brute_avro
from framelake.functions import avro_schema, binary
from framelake.operators import decoding, encoding
from framelake.operators.catalog import SchemaCatalog
from framelake.plans import decode_jobs, nested_jobs, publish
from framelake.sources import tables

ITEM = {"type": "record", "name": "Item", "fields": [{"name": "sku", "type": "string"}, {"name": "weight", "type": ["null", "double"]}]}
EVERYTHING = {
    "type": "record",
    "name": "Everything",
    "fields": [
        {"name": "flag", "type": "boolean"},
        {"name": "small", "type": "int"},
        {"name": "big", "type": "long"},
        {"name": "single", "type": "float"},
        {"name": "double", "type": "double"},
        {"name": "text", "type": "string"},
        {"name": "raw", "type": "bytes"},
        {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["A", "B"]}},
        {"name": "code", "type": {"type": "fixed", "name": "Code", "size": 3}},
        {"name": "items", "type": {"type": "array", "items": ITEM}},
        {"name": "lists", "type": {"type": "map", "values": {"type": "array", "items": "long"}}},
        {"name": "inner", "type": ["null", {"type": "record", "name": "Inner", "fields": [{"name": "tags", "type": {"type": "map", "values": "string"}}]}]},
    ],
}


def catalog_of(*schemas):
    return SchemaCatalog.from_rows([{"schema_id": 50 + k, "subject": s["name"], "version": 1, "schema_json": json.dumps(s)} for k, s in enumerate(schemas)])


def single(x):
    return struct.unpack("<f", struct.pack("<f", x))[0]


def made_up_records():
    base = dict(flag=True, small=-7, big=2**63 - 1, single=single(1.1), double=-0.0, text="é\n", raw=b"\0\xff", kind="B", code=b"abc", items=[], lists={}, inner=None)
    return [
        base,
        base | dict(flag=False, small=-(2**31), big=-(2**63), single=float("inf"), double=5e-324, text="", raw=b"", kind="A"),
        base | dict(items=[{"sku": f"s{i}", "weight": None if i % 2 else i / 3} for i in range(70)], lists={"z": [1, -300], "a": [], "é": [2**40]}, inner={"tags": {"b": "1", "B": "2"}}),
        base | dict(small=64, big=0, double=1.7976931348623157e308, single=-single(1e-40), text="x" * 5000),
    ]


def test_every_type_is_written_and_read(spark):
    catalog = catalog_of(EVERYTHING)
    node = catalog.node(50)
    rows = made_up_records()
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"i int, r {avro_schema.spark_type(node).simpleString()}")
    written = frame.select("i", encoding.registry_framed(catalog, 50, {f["name"]: F.col("r")[f["name"]] for f in node["fields"]}).alias("value"))
    got = {r.i: bytes(r.value) for r in written.collect()}
    assert got == {i: b"\0" + (50).to_bytes(4, "big") + brute_avro.write_value(EVERYTHING, r) for i, r in enumerate(rows)}
    dec = decoding.decode(written, catalog, 50)
    read = dec.df.orderBy("i").select(dec.error.alias("e"), dec.record().alias("r")).collect()
    assert [r.e for r in read] == [None] * len(rows)
    assert [r.r.asDict(recursive=True) for r in read] == [{k: bytearray(v) if isinstance(v, bytes) else v for k, v in r.items()} for r in rows]


def test_numbers_of_every_length_are_written(spark):
    numbers = sorted({s * 2**k + d for k in range(63) for s in (1, -1) for d in (-1, 0, 1)} | {2**63 - 1, -(2**63)})
    written = spark.createDataFrame([(n,) for n in [*numbers, None]], "n long").select("n", binary.long_bytes(F.col("n")).alias("bytes"))
    assert {r.n: r.bytes and bytes(r.bytes) for r in written.collect()} == {n: brute_avro.write_long(n) for n in numbers} | {None: None}
    union = [{"type": "fixed", "name": f"F{i}", "size": 1} for i in range(70)]
    last = F.struct(*[F.lit(b"x" if i == 69 else None).cast("binary").alias(f"member{i}") for i in range(70)])
    assert bytes(spark.range(1).select(encoding.encode_value(avro_schema.parse(union), last)).first()[0]) == brute_avro.write_long(69) + b"x"
    # A number that stands in the plan again for each possible byte makes code that the JVM doesn't compile.
    assert written._jdf.queryExecution().optimizedPlan().toString().count("n#") < 20


def test_values_that_cannot_be_written_give_null(spark):
    node = avro_schema.parse(EVERYTHING)
    types = {f["name"]: f["type"] for f in node["fields"]}
    row = spark.range(1).select(
        encoding.encode_value(types["kind"], F.lit("C")), encoding.encode_value(types["code"], F.lit(b"ab")), encoding.encode_value("double", F.lit(None).cast("double")),
        encoding.encode_value({"type": "array", "items": "long"}, F.array(F.lit(1), F.lit(None).cast("long"))), encoding.encode_value(types["items"], F.lit(None).cast("array<struct<sku:string,weight:double>>")),
    ).first()
    assert list(row) == [None] * 5


DATED = {"type": "record", "name": "Dated", "fields": [{"name": "id", "type": "long"}]}
DEFAULTS = [
    {"name": "at", "type": {"type": "long", "logicalType": "timestamp-millis"}, "default": 86_400_000},
    {"name": "day", "type": {"type": "int", "logicalType": "date"}, "default": 1},
    {"name": "raw", "type": "bytes", "default": "ÿ"},
    {"name": "in", "type": {"type": "record", "name": "In", "fields": [{"name": "n", "type": "long"}]}, "default": {"n": 3}},
]


@pytest.mark.parametrize("more", [[], [{"name": "list", "type": {"type": "array", "items": "string"}, "default": ["a"]}]])
def test_defaults_follow_their_type(spark, more):
    """With an array the reader goes through Python, without one through column expressions."""
    catalog = catalog_of(DATED, {**DATED, "fields": DATED["fields"] + DEFAULTS + more})
    value = b"\0" + (50).to_bytes(4, "big") + b"\x02"
    dec = decoding.decode(spark.createDataFrame([(bytearray(value),)], "value binary"), catalog, 51)
    row = dec.df.select(dec.error.alias("e"), dec.record().alias("r"), F.unix_micros(dec.record()["at"]).alias("at")).first()
    assert row.e is None and row["at"] == 86_400_000_000
    assert row.r["day"] == dt.date(1970, 1, 2) and bytes(row.r["raw"]) == b"\xff" and row.r["in"]["n"] == 3


@pytest.mark.parametrize("more", [b"", b"\x00"])
def test_odd_timestamps_and_counts_end_no_job(spark, more):
    """The second form has an array behind the timestamp, so it is read in Python."""
    fields = [{"name": "at", "type": {"type": "long", "logicalType": k}} for k in ("timestamp-micros", "timestamp-millis")]
    fields += [{"name": "nothing", "type": {"type": "array", "items": "null"}}] if more else []
    catalog = catalog_of({"type": "record", "name": "At", "fields": [dict(f, name=f"{f['name']}{i}") for i, f in enumerate(fields)]})
    head = b"\0" + (50).to_bytes(4, "big")
    micros, day = brute_avro.write_long(2**62), brute_avro.write_long(86_400_000)
    values = [head + micros + day + more, head + day + micros + more]
    if more:
        values.append(head + day + day + brute_avro.write_long(2**62))
    dec = decoding.decode(spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, value binary"), catalog, 50)
    rows = dec.df.orderBy("i").select(dec.error.alias("e"), F.unix_micros(dec.field("at0")).alias("at")).collect()
    assert [(r.e, r["at"]) for r in rows] == [(None, 2**62)] + [("malformed_body", None)] * (len(values) - 1)


def test_unrelated_schemas_do_not_stop_publishing(spark, sf0001):
    other = {"type": "record", "name": "Other", "fields": [{"name": "id", "type": "long"}, {"name": "x", "type": "double", "default": 0.5}, {"name": "needed", "type": "string"}]}
    rows = [r.asDict() for r in tables.read_schemas(spark, sf0001).collect()]
    more = SchemaCatalog.from_rows([*rows, {"schema_id": 60, "subject": "other-value", "version": 1, "schema_json": json.dumps(other)}])
    configs, schemas = tables.read_topic_configs(spark, sf0001), tables.read_schemas(spark, sf0001)
    checked = publish.check_outbox(tables.read_table(spark, sf0001, "outbox"), configs)
    alone, together = (publish.frame_outbox(checked, c, configs, schemas) for c in (SchemaCatalog.from_rows(rows), more))
    assert together.exceptAll(alone).isEmpty() and together.count() == alone.count()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_snapshot_has_each_shipments_last_record(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    schemas = brute_avro.load_schemas(tables.read_table(spark, data_dir, "nested_schemas").collect())
    env = nested_jobs.read_nested_log(spark, data_dir)
    catalog = decode_jobs.nested_catalog(spark, data_dir)
    dec = decoding.decode(env, catalog, 23)
    last = {}
    for r in dec.df.select("topic", "partition", "key", "offset", F.col("value").isNull().alias("gone"), dec.error.alias("e"), dec.record().alias("r")).collect():
        if r.key is not None and r.e is None:
            key = (r.topic, r.partition, bytes(r.key))
            last[key] = max(last.get(key, (-1, None)), (r.offset, None if r.gone else r.r.asDict(recursive=True)), key=lambda x: x[0])
    expected = {k: (offset, b"\0\0\0\0\x17" + brute_avro.write_value(schemas[23], record)) for k, (offset, record) in last.items() if record}
    run = os.path.join(scratch, "run")
    got = nested_jobs.publish_shipment_snapshot(spark, data_dir, run_dir=run)
    assert {(r.topic, r.partition, bytes(r.key)): (r.offset, bytes(r.value)) for r in got.collect()} == expected
    again = nested_jobs.latest_records(got, catalog, 23)
    assert again.exceptAll(got.select(again.columns)).isEmpty() and again.count() == len(expected)
    assert spark.read.parquet(f"{run}/quarantine").count() == dec.df.where(dec.error.isNotNull()).count()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_route_stops(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    catalog = decode_jobs.nested_catalog(spark, data_dir)
    env = nested_jobs.read_nested_log(spark, data_dir)
    header = b"\0\0\0\0\x18"
    stops = [b"\x02a\x02"] * 50_000  # a made-up route of many stops
    long = spark.createDataFrame([(None, bytearray(header + b"".join(stops) + b"\x02b\x00"), "long", 0, 1, dt.datetime(2026, 3, 1), 1)] * 2, tables.ENVELOPE_SCHEMA)
    got = nested_jobs.decode_chains(env.unionByName(long), catalog, "route-value").collect()
    expected = {("long", 0, 1): ["a"] * 50_000 + ["b"]}
    faults = {}
    for r in env.where("value is not null").collect():
        value = bytes(r.value)
        if value[:5] == header or value[:10] == b"\xc3\x01" + catalog.entries[24].fingerprint:
            body, at, found = value[5:] if value[0] == 0 else value[10:], 0, []
            try:
                while True:
                    stop, at = brute_avro.read_value("string", body, at)
                    found.append(stop)
                    branch, at = brute_avro.read_long(body, at)
                    if branch not in (0, 1):
                        raise brute_avro.Malformed
                    if branch == 0:
                        break
                error = None if at == len(body) else "trailing_bytes"
            except brute_avro.Malformed:
                error = "malformed_body"
            (faults if error else expected)[r.topic, r.partition, r.offset] = error or found
    assert {(r.topic, r.partition, r.offset): [x.stop for x in r.records] for r in got if r.error is None} == expected
    assert {(r.topic, r.partition, r.offset): r.error for r in got if r.error} == faults
    flat = nested_jobs.flatten_route_stops(spark, data_dir, run_dir=os.path.join(scratch, "run"))
    assert flat.count() == sum(map(len, expected.values())) - 50_001
