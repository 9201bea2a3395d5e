"""Decoding jobs checked against a plain-Python Avro reader over every row of
the regular and the odd tables, plus golden bodies and frame cases."""

import json

import pytest
from pyspark.sql import functions as F

import brute_avro as BA
from compare import assert_same_rows, norm, rows_of_spark
from framelake.functions import avro_schema
from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.plans import decode_jobs, publish
from framelake.sources import tables


class Brute:
    """Expected decode results computed row by row in Python."""

    def __init__(self, spark, data_dir):
        rows = [r.asDict() for r in tables.read_schemas(spark, data_dir).collect()]
        self.catalog = SchemaCatalog.from_rows(rows)
        self.schemas = BA.load_schemas(rows)
        self.values = set(self.catalog.value_schemas)
        self.fps = {e.fingerprint_hex: i for i, e in self.catalog.value_schemas.items()}
        self.env = tables.read_envelopes(spark, data_dir).collect()

    def writer_of(self, v: bytes, lenient=False):
        """(writer id, body, error) from the frame."""
        fr = BA.frame_of(v)
        if fr == "registry":
            sid = int.from_bytes(v[1:5], "big")
            return (sid if sid in self.values else None), v[5:], (None if sid in self.values else "unknown_schema")
        if fr == "single_object":
            w = self.fps.get(v[2:10].hex().upper())
            return w, v[10:], (None if w is not None else "unknown_schema")
        if lenient and len(v) > 0 and not (v[0] == 0 or v[:2] == b"\xc3\x01"):
            return 2, v, None
        return None, None, "bad_frame"

    def resolve(self, w, r, body):
        """(record as reader r, error); r None means the writer's own schema."""
        if r is not None and not avro_schema.can_read(self.catalog.node(w), self.catalog.node(r)):
            return None, "incompatible_schema"
        rec, err = BA.decode_body(self.schemas[w], body)
        if err:
            return None, err
        if r is None:
            return rec, None
        out = {}
        for f in self.catalog.node(r)["fields"]:
            out[f["name"]] = rec[f["name"]] if f["name"] in rec else f.get("default")
        return out, None

    def decode(self, reader, lenient=False):
        out = []
        for e in self.env:
            v = e.value
            if v is None:
                out.append((e, None, None, None))
                continue
            w, body, err = self.writer_of(bytes(v), lenient)
            if err:
                out.append((e, w, None, err))
                continue
            rec, err = self.resolve(w, reader, body)
            out.append((e, w, rec, err))
        return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def brute(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, Brute(spark, data_dir)


def test_decode_by_id(spark, brute):
    data_dir, b = brute
    exp = [
        tuple(norm(x) for x in (e.topic, e.partition, e.offset, rec and rec["id"], rec and rec["message"], err))
        for e, w, rec, err in b.decode(2) if e.value is not None
    ]
    assert_same_rows(rows_of_spark(decode_jobs.decode_by_id(spark, data_dir)), sorted(exp, key=repr))


def test_decode_evolved(spark, brute):
    data_dir, b = brute
    exp = []
    for e, w, rec, err in b.decode(5):
        if e.value is None:
            continue
        vals = [rec[k] if rec else None for k in ("message", "id", "source", "tag")]
        exp.append(tuple(norm(x) for x in (e.topic, e.partition, e.offset, *vals, err)))
    assert_same_rows(rows_of_spark(decode_jobs.decode_evolved(spark, data_dir)), sorted(exp, key=repr))


def test_decode_lenient(spark, brute):
    data_dir, b = brute
    exp = []
    for e, w, rec, err in b.decode(2, lenient=True):
        raw = None if e.value is None else bytes(e.value).hex().upper()
        exp.append(tuple(norm(x) for x in (e.topic, e.partition, e.offset, rec and rec["id"], rec and rec["message"], err, raw)))
    assert_same_rows(rows_of_spark(decode_jobs.decode_lenient(spark, data_dir)), sorted(exp, key=repr))


def test_decode_unframed(spark, brute):
    data_dir, b = brute
    exp = []
    for e in b.env:
        if e.value is None:
            continue
        rec, err = BA.decode_body(b.schemas[3], bytes(e.value)[5:], check_trailing=False)
        exp.append(tuple(norm(x) for x in (e.topic, e.partition, e.offset, rec and rec["id"], rec and rec["message"], err)))
    assert_same_rows(rows_of_spark(decode_jobs.decode_unframed(spark, data_dir)), sorted(exp, key=repr))


def test_decode_to_json(spark, brute):
    data_dir, b = brute
    exp = sorted(
        ((e.topic, e.partition, e.offset, w, json.dumps(rec, sort_keys=True)) for e, w, rec, err in b.decode(None)
         if e.value is not None and err is None),
        key=repr,
    )
    got = decode_jobs.decode_to_json(spark, data_dir).collect()
    got = sorted(((r.topic, r.partition, r.offset, r.schema_id, json.dumps(json.loads(r.json), sort_keys=True)) for r in got), key=repr)
    assert got == exp
    assert all(" " not in r.json.replace('" ', "").split('"')[0] for r in decode_jobs.decode_to_json(spark, data_dir).limit(50).collect())


def test_project_typed(spark, brute):
    data_dir, b = brute
    exp = []
    for e, w, rec, err in b.decode(None):
        if e.value is None or err:
            continue
        rid = rec["id"]
        failed = False
        if isinstance(rid, str):
            rid = BA.strict_decimal(rid.strip(" \t\n\r\f\v"))
            failed = rid is None
        exp.append(tuple(norm(x) for x in (e.topic, e.partition, e.offset, rid, rec["message"], failed)))
    assert_same_rows(rows_of_spark(decode_jobs.project_typed(spark, data_dir)), sorted(exp, key=repr))


def test_key_id_mismatch(spark, brute):
    data_dir, b = brute
    seen = {}
    for e, w, rec, err in b.decode(None):
        if e.value is None or err or e.key is None:
            continue
        id_text = rec["id"] if isinstance(rec["id"], str) else str(rec["id"])
        key_text = bytes(e.key).decode("utf-8", errors="replace")
        if key_text != id_text:
            seen[(e.topic, e.partition, e.offset)] = (key_text, id_text)
    exp = sorted((tuple(norm(x) for x in (*k, *v)) for k, v in seen.items()), key=repr)
    assert_same_rows(rows_of_spark(decode_jobs.key_id_mismatch(spark, data_dir)), exp)


def test_single_object_reframe_round_trip(spark, brute):
    """Decoding the re-framed value gives the record the original gives."""
    data_dir, b = brute
    got = publish.encode_single_object(spark, data_dir).collect()
    by_pos = {(e.topic, e.partition, e.offset): (w, rec) for e, w, rec, err in b.decode(None) if e.value is not None and err is None}
    registry = {k for k, (w, rec) in by_pos.items()}
    assert len(got) == sum(1 for e in b.env if e.value is not None and BA.frame_of(bytes(e.value)) == "registry"
                           and (e.topic, e.partition, e.offset) in registry)
    for r in got:
        v = bytes.fromhex(r.value_hex)
        w, rec = by_pos[(r.topic, r.partition, r.offset)]
        assert v[:2] == b"\xc3\x01" and b.fps[v[2:10].hex().upper()] == w
        assert BA.decode_body(b.schemas[w], v[10:]) == (rec, None)


def test_reencode_to_latest_schema(spark, brute):
    """Decoding value_hex with the latest schema gives what decode_evolved gives."""
    data_dir, b = brute
    got = publish.reencode_to_latest_schema(spark, data_dir).collect()
    expected = {(e.topic, e.partition, e.offset): rec for e, w, rec, err in b.decode(5)
                if e.topic == "evolved" and e.value is not None and err is None}
    assert {(r.topic, r.partition, r.offset) for r in got} == set(expected)
    for r in got:
        v = bytes.fromhex(r.value_hex)
        assert v[:5] == bytes.fromhex("0000000005")
        assert BA.decode_body(b.schemas[5], v[5:]) == (expected[(r.topic, r.partition, r.offset)], None)


# Golden bodies: (writer schema id, record, body hex).
GOLDEN = [
    (3, {"id": "0", "message": "Message getData 1"}, "0230224D65737361676520676574446174612031"),
    (2, {"id": 0, "message": "Message getData 1"}, "00224D65737361676520676574446174612031"),
    (2, {"id": 1, "message": "a"}, "020261"),
    (2, {"id": -1, "message": "a"}, "010261"),
    (2, {"id": 63, "message": "a"}, "7E0261"),
    (2, {"id": 64, "message": "a"}, "80010261"),
    (2, {"id": 9223372036854775807, "message": "a"}, "FEFFFFFFFFFFFFFFFF010261"),
    (2, {"id": -9223372036854775808, "message": "a"}, "FFFFFFFFFFFFFFFFFF010261"),
    (2, {"id": 1, "message": ""}, "0200"),
    (2, {"id": 1, "message": "a\nb"}, "0206610A62"),
    (2, {"id": 64, "message": "é世😀"}, "800112C3A9E4B896F09F9880"),
    (4, {"message": "a", "id": 1, "source": "x"}, "0261020278"),
]


@pytest.fixture(scope="module")
def catalog(spark, sf0001):
    return SchemaCatalog.from_table(tables.read_schemas(spark, sf0001))


def test_golden_encode(spark, catalog):
    from framelake.operators import encoding

    for sid, rec, body in GOLDEN:
        node = catalog.node(sid)
        df = spark.createDataFrame([tuple(rec[f["name"]] for f in node["fields"])], [f["name"] for f in node["fields"]])
        cols = {f["name"]: F.col(f["name"]) for f in node["fields"]}
        got = df.select(F.hex(encoding.registry_framed(catalog, sid, cols))).first()[0]
        assert got == "00" + sid.to_bytes(4, "big").hex().upper() + body


def _decode_values(spark, catalog, values, reader):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    dec = decoding.decode(df, catalog, reader)
    names = [f["name"] for f in catalog.node(reader)["fields"]]
    rows = dec.df.select("i", *[dec.field(n).alias(n) for n in names], dec.error.alias("error")).collect()
    return {r.i: r for r in rows}


def test_golden_decode(spark, catalog):
    for sid, rec, body in GOLDEN:
        framed = bytes.fromhex("00" + sid.to_bytes(4, "big").hex() + body)
        r = _decode_values(spark, catalog, [framed], sid)[0]
        assert r.error is None
        assert {k: r[k] for k in rec} == rec


def test_single_object_golden(spark, catalog):
    assert catalog.entries[2].fingerprint_hex == "2C6ADAB1A1B50986"
    r = _decode_values(spark, catalog, [bytes.fromhex("C3012C6ADAB1A1B50986020261")], 2)[0]
    assert (r.id, r.message, r.error) == (1, "a", None)


# Bad and mismatched bodies, made up for the test and framed under the writer id:
# (writer, reader, body hex, expected).
BAD_BODIES = [
    (2, 2, "020461", "malformed_body"),
    (2, 2, "FF", "malformed_body"),
    (2, 2, "FFFFFFFFFFFFFFFFFFFFFF", "malformed_body"),
    (2, 2, "0201", "malformed_body"),
    (2, 2, "020261FFFF", "trailing_bytes"),
    (2, 2, "0000000002020261", "trailing_bytes"),
    (2, 2, "0230224D65737361676520676574446174612031", "malformed_body"),
    (2, 2, "02303C616161616161616161616161616161616161616161616161616161616161", "trailing_bytes"),
    (3, 2, "02300261", "incompatible_schema"),
    (2, 3, "020261", "incompatible_schema"),
]


def test_bad_bodies(spark, catalog):
    for writer, reader, body, expected in BAD_BODIES:
        framed = bytes.fromhex("00" + writer.to_bytes(4, "big").hex() + body)
        assert _decode_values(spark, catalog, [framed], reader)[0].error == expected, body


def test_resolution_cases(spark, catalog):
    ok = _decode_values(spark, catalog, [bytes.fromhex("0000000002020261"), bytes.fromhex("00000000040261020278")], 4)
    assert (ok[0].message, ok[0].id, ok[0].source, ok[0].error) == ("a", 1, "unknown", None)
    assert (ok[1].message, ok[1].id, ok[1].source) == ("a", 1, "x")
    two = _decode_values(spark, catalog, [bytes.fromhex("00000000040261020278"), bytes.fromhex("0000000002" + "0202FF")], 2)
    assert (two[0].id, two[0].message, two[0].error) == (1, "a", None)
    assert (two[1].message, two[1].error) == ("�", None)


def test_frame_cases(spark, catalog):
    # Deliberately broken frames, made up for the test.
    values = [None, b"", bytes.fromhex("000000"), bytes.fromhex("0100000002020261"), bytes.fromhex("0000000063020261"),
              bytes.fromhex("0000000002")]
    got = _decode_values(spark, catalog, values, 2)
    assert [got[i].error for i in range(len(values))] == [
        None, "bad_frame", "bad_frame", "bad_frame", "unknown_schema", "malformed_body"
    ]
    assert got[0].id is None and got[0].message is None


# A made-up schema with the remaining primitive and logical types.
WIDE_SCHEMA = json.dumps({
    "type": "record", "name": "Wide", "namespace": "test",
    "fields": [
        {"name": "f", "type": "float"},
        {"name": "d", "type": "double"},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}},
        {"name": "ms", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "us", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "flag", "type": "boolean"},
        {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["A", "B", "C"]}},
        {"name": "raw", "type": {"type": "fixed", "name": "Three", "size": 3}},
        {"name": "n", "type": "int"},
    ],
})


def _zigzag_varint(x: int) -> bytes:
    z = (x << 1) ^ (x >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        if z < 0x80:
            out.append(z)
            return bytes(out)
        out.append((z & 0x7F) | 0x80)
        z >>= 7


def test_wide_types_decode(spark):
    import datetime as dt
    import math
    import struct

    catalog = SchemaCatalog.from_rows([{"schema_id": 10, "subject": "wide-value", "version": 1, "schema_json": WIDE_SCHEMA}])
    cases = [
        (3.25, 1.5, 0, 0, 0, True, 0, b"abc", 0),
        (-0.0, -2.25, 19000, 1_700_000_000_123, 1_700_000_000_123_456, False, 2, b"\x00\xff\x10", -5),
        (1e-45, 5e-324, -1, -1, -1, True, 1, b"xyz", 2**31 - 1),
        (float("inf"), float("-inf"), 1, 1, 1, False, 0, b"\x01\x02\x03", -(2**31)),
        (float("nan"), 1.7976931348623157e308, 2, 2, 2, True, 1, b"qqq", 7),
        (1.17549435e-38, 2.2250738585072014e-308, 3, 3, 3, False, 2, b"aaa", 8),
    ]
    values = []
    for f, d, day, ms, us, flag, kind, raw, n in cases:
        body = (struct.pack("<f", f) + struct.pack("<d", d) + _zigzag_varint(day) + _zigzag_varint(ms)
                + _zigzag_varint(us) + bytes([1 if flag else 0]) + _zigzag_varint(kind) + raw + _zigzag_varint(n))
        values.append(bytes.fromhex("000000000A") + body)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    dec = decoding.decode(df, catalog, 10)
    names = ["f", "d", "day", "ms", "us", "flag", "kind", "raw", "n"]
    rows = {r.i: r for r in dec.df.select("i", *[dec.field(x).alias(x) for x in names], dec.error.alias("error")).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for i, (f, d, day, ms, us, flag, kind, raw, n) in enumerate(cases):
        r = rows[i]
        assert r.error is None
        want_f = struct.unpack("<f", struct.pack("<f", f))[0]
        assert (math.isnan(r.f) and math.isnan(want_f)) or (r.f == want_f and math.copysign(1, r.f) == math.copysign(1, want_f))
        assert r.d == d or (math.isnan(r.d) and math.isnan(d))
        assert r.day == dt.date(1970, 1, 1) + dt.timedelta(days=day)
        assert r.ms == epoch + dt.timedelta(milliseconds=ms)
        assert r.us == epoch + dt.timedelta(microseconds=us)
        assert (r.flag, r.kind, bytes(r.raw), r.n) == (flag, "ABC"[kind], raw, n)
    # Truncated inside the double: malformed.
    short = spark.createDataFrame([(0, values[0][:9])], "i int, value binary")
    assert decoding.decode(short, catalog, 10).df.select(decoding.ERROR).first()[0] == "malformed_body"


def test_many_versions_of_one_layout(spark):
    """Writers with the same field types share a decode program, each with its own field names."""
    def row(schema_id, *names):
        fields = [{"name": n, "type": t} for n, t in zip(names, ("long", "string"))]
        schema = {"type": "record", "name": "R", "fields": fields}
        return {"schema_id": schema_id, "subject": "s-value", "version": schema_id, "schema_json": json.dumps(schema)}

    few = SchemaCatalog.from_rows([row(1, "id", "message")])
    many = SchemaCatalog.from_rows([row(1, "id", "message"), row(2, "number", "id"), *(row(i, "id", f"text{i}") for i in range(3, 60))])
    values = spark.createDataFrame([(bytearray([0, 0, 0, 0, i, 6, 2, 0x41]),) for i in (1, 2, 59)], "value binary")
    dec = decoding.decode(values, many, None)
    got = {r[0]: json.loads(r[1]) for r in dec.df.select(dec.writer_id, dec.writer_json()).collect()}
    assert got == {1: {"id": 3, "message": "A"}, 2: {"number": 3, "id": "A"}, 59: {"id": 3, "text59": "A"}}
    assert len(dec.df.columns) == len(decoding.decode(values, few, None).df.columns)
