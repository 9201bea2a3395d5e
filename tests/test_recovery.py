"""Finding writers of unframed records, against trying every schema in plain Python."""

import os

import pytest

import brute_avro
from framelake.functions import avro_schema
from framelake.plans import recovery
from framelake.sources import tables


def texts_are_valid(schema, body):
    """Whether a body that fits has no invalid UTF-8, by reading its texts as bytes."""
    as_bytes = lambda t: "bytes" if t == "string" else [as_bytes(b) for b in t] if isinstance(t, list) else t
    record, _ = brute_avro.decode_body({**schema, "fields": [{**f, "type": as_bytes(f["type"])} for f in schema["fields"]]}, body)
    try:
        return all(v.decode() is not None for v in record.values() if isinstance(v, bytes))
    except UnicodeDecodeError:
        return False


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_all_fits_are_found(spark, request, scratch, which):
    data_dir = request.getfixturevalue(which)
    rows = tables.read_schemas(spark, data_dir).collect()
    schemas = {i: s for i, s in brute_avro.load_schemas(rows).items() if isinstance(s, dict) and s["type"] == "record"}
    prints = {avro_schema.schema_fingerprint(r["schema_json"]) for r in rows if r["schema_id"] in schemas}
    expected, lost = {}, set()
    for r in tables.read_envelopes(spark, data_dir).where("value is not null").collect():
        value, frame, place = bytes(r.value), brute_avro.frame_of(bytes(r.value)), (r.topic, r.partition, r.offset)
        if (frame == "registry" and int.from_bytes(value[1:5], "big") in schemas) or (frame == "single_object" and value[2:10] in prints):
            continue
        lost.add(place)
        headers = [5] if value[:1] == b"\0" else [10] if value[:2] == b"\xc3\x01" else [0, 5]
        for header in headers:
            for i, schema in schemas.items():
                if len(value) >= header:
                    record, error = brute_avro.decode_body(schema, value[header:])
                    if error is None and texts_are_valid(schema, value[header:]):
                        expected[(*place, header, i)] = (str(record["id"]), record["message"])
    run = os.path.join(scratch, "run")
    got = recovery.recover_unknown_writers(spark, data_dir, run_dir=run).collect()
    assert {(r.topic, r.partition, r.offset, r.header_bytes, r.schema_id): (r.id, r.message) for r in got} == expected and len(got) == len(expected)
    fits = {}
    for key in expected:
        fits[key[:3]] = fits.get(key[:3], 0) + 1
    assert all(r.fits == fits[r.topic, r.partition, r.offset] for r in got)
    assert spark.read.parquet(f"{run}/recovered").count() == sum(n == 1 for n in fits.values())
    assert {tuple(r) for r in spark.read.parquet(f"{run}/quarantine").collect()} == {(*p, fits.get(p, 0)) for p in lost if fits.get(p, 0) != 1}
