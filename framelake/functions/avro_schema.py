"""Avro schema model used to plan decoders and encoders.

Schemas arrive as JSON text from the schema catalog.  Everything here runs
once per catalog entry while a job is being planned; none of it touches data
rows.  The functions follow the Avro specification:

* ``parse`` normalises a schema into plain dicts with full names,
* ``canonical_form`` gives the Parsing Canonical Form,
* ``fingerprint64`` gives the CRC-64-AVRO fingerprint used by single-object
  frames,
* ``resolve`` applies the schema resolution rules (reader against writer).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Logical types decoded to Spark's date and timestamp types, by base type.
LOGICAL_TYPES = {"int": ("date",), "long": ("timestamp-millis", "timestamp-micros")}

# Milliseconds on either side of 1970 that Spark's timestamps, counted in microseconds, can hold.
MOST_MILLIS = (2**63 - 1) // 1000

# Attributes kept by the Parsing Canonical Form, in the order the
# specification prescribes.
CANONICAL_ATTRIBUTES = ("name", "type", "fields", "symbols", "items", "values", "size")

# Seed of the CRC-64-AVRO fingerprint (the empty fingerprint).
CRC64_AVRO_EMPTY = 0xC15D213AA4D7A795


def _crc64_table() -> list[int]:
    table = []
    for i in range(256):
        fp = i
        for _ in range(8):
            fp = (fp >> 1) ^ (CRC64_AVRO_EMPTY & -(fp & 1))
        table.append(fp)
    return table


_CRC64_TABLE = _crc64_table()


def fingerprint64(data: bytes) -> int:
    """CRC-64-AVRO fingerprint of ``data`` as an unsigned 64-bit integer."""
    fp = CRC64_AVRO_EMPTY
    for b in data:
        fp = (fp >> 8) ^ _CRC64_TABLE[(fp ^ b) & 0xFF]
    return fp


def fingerprint_bytes(data: bytes) -> bytes:
    """The fingerprint as the 8 little-endian bytes written in a frame."""
    return fingerprint64(data).to_bytes(8, "little")


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def parse(schema: Any, namespace: str | None = None, names: dict | None = None) -> Any:
    """Normalise a schema (JSON text or decoded JSON) to dicts with full names.

    Primitive types become bare strings; named types carry their full name
    in ``name``; references to named types are replaced by the definition.
    """
    if names is None:
        names = {}
    if isinstance(schema, str):
        text = schema.strip()
        if text.startswith(("{", "[", '"')):
            return parse(json.loads(text), namespace, names)
        if text in PRIMITIVES:
            return text
        full = _full_name(text, namespace)
        if full in names:
            return names[full]
        if text in names:
            return names[text]
        raise ValueError(f"unknown Avro type {text!r}")
    if isinstance(schema, list):
        return {"type": "union", "branches": [parse(b, namespace, names) for b in schema]}
    if not isinstance(schema, dict):
        raise ValueError(f"not an Avro schema: {schema!r}")
    kind = schema["type"]
    if isinstance(kind, (dict, list)):
        return parse(kind, namespace, names)
    if kind in ("record", "error", "enum", "fixed"):
        ns = schema.get("namespace", namespace)
        full = _full_name(schema["name"], ns)
        ns = full.rsplit(".", 1)[0] if "." in full else None
        if kind == "enum":
            node = {"type": "enum", "name": full, "symbols": list(schema["symbols"])}
            if "default" in schema:
                node["default"] = schema["default"]
            names[full] = node
            return node
        if kind == "fixed":
            node = {"type": "fixed", "name": full, "size": int(schema["size"])}
            names[full] = node
            return node
        node = {"type": "record", "name": full, "fields": []}
        names[full] = node
        for f in schema["fields"]:
            field = {"name": f["name"], "type": parse(f["type"], ns, names)}
            if "default" in f:
                field["default"] = f["default"]
            if f.get("aliases"):
                field["aliases"] = list(f["aliases"])
            node["fields"].append(field)
        return node
    if kind == "array":
        return {"type": "array", "items": parse(schema["items"], namespace, names)}
    if kind == "map":
        return {"type": "map", "values": parse(schema["values"], namespace, names)}
    if kind in PRIMITIVES:
        if schema.get("logicalType") in LOGICAL_TYPES.get(kind, ()):
            return {"type": kind, "logicalType": schema["logicalType"]}
        return kind
    full = _full_name(kind, namespace)
    if full in names:
        return names[full]
    raise ValueError(f"unknown Avro type {kind!r}")


def canonical_form(schema_json: str) -> str:
    """Parsing Canonical Form of a schema given as JSON text."""
    return _canonical(parse(schema_json), set())


def _canonical(node: Any, seen: set) -> str:
    if isinstance(node, str):
        return json.dumps(node, ensure_ascii=False)
    kind = node["type"]
    if kind in PRIMITIVES:
        return json.dumps(kind)
    if kind == "union":
        return "[" + ",".join(_canonical(b, seen) for b in node["branches"]) + "]"
    if kind in ("record", "enum", "fixed"):
        if node["name"] in seen:
            return json.dumps(node["name"], ensure_ascii=False)
        seen.add(node["name"])
    parts = []
    for attr in CANONICAL_ATTRIBUTES:
        if attr not in node:
            continue
        value = node[attr]
        if attr == "fields":
            body = ",".join(
                '{"name":' + json.dumps(f["name"], ensure_ascii=False) + ',"type":' + _canonical(f["type"], seen) + "}"
                for f in value
            )
            parts.append('"fields":[' + body + "]")
        elif attr in ("items", "values"):
            parts.append(f'"{attr}":' + _canonical(value, seen))
        elif attr == "symbols":
            parts.append('"symbols":[' + ",".join(json.dumps(s, ensure_ascii=False) for s in value) + "]")
        elif attr == "size":
            parts.append(f'"size":{int(value)}')
        else:
            parts.append(f'"{attr}":' + json.dumps(value, ensure_ascii=False))
    return "{" + ",".join(parts) + "}"


def schema_fingerprint(schema_json: str) -> bytes:
    """Little-endian CRC-64-AVRO fingerprint of a schema's canonical form."""
    return fingerprint_bytes(canonical_form(schema_json).encode("utf-8"))


# Writer type -> reader types it may be promoted to, per the specification.
PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


def type_name(node: Any) -> str:
    return node if isinstance(node, str) else node["type"]


def _names_match(w: dict, r: dict) -> bool:
    return w["name"] == r["name"]


def can_read(writer: Any, reader: Any, above: tuple = ()) -> bool:
    """Whether data written with ``writer`` resolves to ``reader``.

    ``above`` holds the pairs of records that the two are part of; records that
    contain themselves come back to one of them.
    """
    wt, rt = type_name(writer), type_name(reader)
    if wt == "union":
        return all(can_read(b, reader, above) for b in writer["branches"])
    if rt == "union":
        return any(can_read(writer, b, above) for b in reader["branches"])
    if wt in PRIMITIVES and rt in PRIMITIVES:
        return wt == rt or rt in PROMOTIONS.get(wt, ())
    if wt != rt:
        return False
    if wt == "record":
        if not _names_match(writer, reader):
            return False
        if any(writer is w and reader is r for w, r in above):
            return True
        above = (*above, (writer, reader))
        wfields = {f["name"]: f for f in writer["fields"]}
        for rf in reader["fields"]:
            wf = _writer_field(wfields, rf)
            if wf is None:
                if "default" not in rf:
                    return False
            elif not can_read(wf["type"], rf["type"], above):
                return False
        return True
    if wt == "enum":
        return _names_match(writer, reader) and (
            set(writer["symbols"]) <= set(reader["symbols"]) or "default" in reader
        )
    if wt == "fixed":
        return _names_match(writer, reader) and writer["size"] == reader["size"]
    if wt == "array":
        return can_read(writer["items"], reader["items"], above)
    if wt == "map":
        return can_read(writer["values"], reader["values"], above)
    return False


def _writer_field(wfields: dict, rf: dict) -> dict | None:
    if rf["name"] in wfields:
        return wfields[rf["name"]]
    for alias in rf.get("aliases", ()):
        if alias in wfields:
            return wfields[alias]
    return None


@dataclass(frozen=True)
class FieldPlan:
    """How one reader field is filled from a writer record."""

    name: str
    writer_index: int | None  # index of the writer field, None when defaulted
    default: Any = None


def resolve(writer: dict, reader: dict) -> list[FieldPlan] | None:
    """Field-by-field plan for reading ``writer`` records as ``reader``.

    Returns None when the pair does not resolve.
    """
    if not can_read(writer, reader):
        return None
    index = {f["name"]: i for i, f in enumerate(writer["fields"])}
    plans = []
    for rf in reader["fields"]:
        wi = index.get(rf["name"])
        if wi is None:
            for alias in rf.get("aliases", ()):
                if alias in index:
                    wi = index[alias]
                    break
        plans.append(FieldPlan(rf["name"], wi, rf.get("default")))
    return plans


def logical_type(node: Any) -> str | None:
    return node.get("logicalType") if isinstance(node, dict) else None


def spark_type(node: Any) -> T.DataType:
    """Spark type a decoded Avro value lands in."""
    kind = type_name(node)
    logical = logical_type(node)
    if logical == "date":
        return T.DateType()
    if logical in ("timestamp-millis", "timestamp-micros"):
        return T.TimestampType()
    simple = {
        "null": T.NullType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "float": T.FloatType(),
        "double": T.DoubleType(),
        "bytes": T.BinaryType(),
        "string": T.StringType(),
        "enum": T.StringType(),
        "fixed": T.BinaryType(),
    }
    if kind in simple:
        return simple[kind]
    if kind == "union":
        non_null = [b for b in node["branches"] if type_name(b) != "null"]
        if len(non_null) == 1:
            return spark_type(non_null[0])
        return T.StructType([T.StructField(f"member{i}", spark_type(b)) for i, b in enumerate(non_null)])
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in node["fields"]])
    if kind == "array":
        return T.ArrayType(spark_type(node["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(node["values"]))
    raise ValueError(f"unsupported Avro type {kind}")
