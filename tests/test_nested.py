"""Records with arrays, maps and inner records against the plain Python reader."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_avro
from framelake.functions import avro_schema
from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.plans import decode_jobs
from framelake.sources import tables


def resolved(value, reader):
    """A value as the fields of ``reader`` hold it, missing ones defaulted, as nested tuples."""
    if isinstance(reader, list):
        return None if value is None else resolved(value, next(t for t in reader if t != "null"))
    kind = reader if isinstance(reader, str) else reader["type"]
    if kind == "record":
        return tuple(resolved(value.get(f["name"], f.get("default")), f["type"]) for f in reader["fields"])
    if kind == "array":
        return tuple(resolved(x, reader["items"]) for x in value)
    if kind == "map":
        return tuple(sorted((k, resolved(x, reader["values"])) for k, x in value.items()))
    if isinstance(kind, (dict, list)):
        return resolved(value, kind)
    return float(value) if kind in ("float", "double") and value is not None else value


def plain(value):
    if isinstance(value, dict):
        return tuple(sorted((k, plain(x)) for k, x in value.items()))
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_nested_values(spark, request, which):
    data_dir = request.getfixturevalue(which)
    schemas = brute_avro.load_schemas(tables.read_table(spark, data_dir, "nested_schemas").collect())
    prints = {avro_schema.schema_fingerprint(r["schema_json"]): r["schema_id"] for r in tables.read_table(spark, data_dir, "nested_schemas").collect()}
    expected = Counter()
    for r in tables.read_table(spark, data_dir, "nested_log").where("value is not null").collect():
        value, frame = bytes(r.value), brute_avro.frame_of(bytes(r.value))
        writer = int.from_bytes(value[1:5], "big") if frame == "registry" else prints.get(value[2:10])
        record = None
        if frame == "none":
            error = "bad_frame"
        elif writer not in schemas:
            error = "unknown_schema"
        elif schemas[writer]["name"] != schemas[23]["name"]:
            error = "incompatible_schema"
        else:
            record, error = brute_avro.decode_body(schemas[writer], value[5:] if frame == "registry" else value[10:])
        fields = resolved(record, schemas[23]) if error is None else (None,) * len(schemas[23]["fields"])
        expected[r.topic, r.partition, r.offset, *fields, error] += 1
    got = Counter(plain(tuple(r)) for r in decode_jobs.decode_nested_values(spark, data_dir).collect())
    assert got == expected


def test_other_schemas_of_a_catalog_do_not_matter(spark, sf0001):
    rows = [r.asDict() for n in ("schemas", "nested_schemas") for r in tables.read_table(spark, sf0001, n).collect()]
    env = tables.read_envelopes(spark, sf0001)
    alone, together = decode_jobs.load_catalog(spark, sf0001), SchemaCatalog.from_rows(rows)
    assert decode_jobs.records_as_json(env, together).exceptAll(decode_jobs.records_as_json(env, alone)).isEmpty()
    assert decode_jobs.records_as_json(env, alone).count() == decode_jobs.records_as_json(env, together).count()


def test_own_schema_of_nested_records(spark, sf0001):
    env = spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(tables.table_path(sf0001, "nested_log"))
    dec = decoding.decode(env, decode_jobs.nested_catalog(spark, sf0001), None)
    rows = dec.df.where(F.col("value").isNotNull()).select(dec.writer_id.alias("w"), dec.error.alias("e"), dec.writer_json().alias("json")).collect()
    assert {r.e for r in rows if r.w == 24} <= {"incompatible_schema"}
    assert all((r.json is None) == (r.e is not None) for r in rows)
    assert any('"parcels":[{' in r.json for r in rows if r.json)
