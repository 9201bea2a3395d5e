"""Encoding rows as framed Avro values with Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.functions import avro_schema
from framelake.functions.binary import int_be_hex, long_bytes, string_bytes
from framelake.functions.defaults import default_column
from framelake.operators.catalog import SchemaCatalog

REGISTRY_MAGIC_HEX = "00"
SINGLE_OBJECT_MAGIC_HEX = "C301"


def registry_header(schema_id: int) -> Column:
    """Registry frame header: magic byte 00, then the id as 4 big-endian bytes."""
    return F.unhex(F.lit(REGISTRY_MAGIC_HEX + int_be_hex(schema_id, 4)))


def single_object_header(catalog: SchemaCatalog, schema_id: int) -> Column:
    """Single-object header: C3 01, then the schema's 8-byte fingerprint."""
    return F.unhex(F.lit(SINGLE_OBJECT_MAGIC_HEX + catalog.entries[schema_id].fingerprint_hex))


def _union_index(i: int) -> Column:
    """The varint of a branch's place, worked out while planning."""
    number, digits = 2 * i, ""
    while number > 0x7F:
        number, digits = number >> 7, f"{digits}{number & 0x7F | 0x80:02X}"
    return F.unhex(F.lit(f"{digits}{number:02X}"))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _joined(parts: Column) -> Column:
    """An array of byte strings as one; null if any of them is."""
    whole = lambda x: F.unhex(F.array_join(F.transform(x, F.hex), ""))
    return _bind(parts, lambda x: F.when(F.forall(x, lambda part: part.isNotNull()), whole(x)))


def _block(count: Column, items: Column) -> Column:
    """Items of an array or map as one block with its count, then the count of 0 that ends them."""
    return F.when(count == 0, F.unhex(F.lit("00"))).otherwise(F.concat(long_bytes(count), _joined(items), F.unhex(F.lit("00"))))


def _ieee_bytes(value: Column, kind: str) -> Column:
    """A float or double as its IEEE 754 bytes, lowest first."""
    owner, method, size = ("Float", "floatToIntBits", 4) if kind == "float" else ("Double", "doubleToLongBits", 8)
    bits = F.java_method(F.lit(f"java.lang.{owner}"), F.lit(method), value.cast(kind)).cast("bigint")
    digits = F.right(F.lpad(F.hex(bits), 16, "0"), F.lit(2 * size))
    lowest_first = lambda x: F.unhex(F.concat(*(F.substring(x, 2 * k + 1, 2) for k in reversed(range(size)))))
    return F.when(value.isNotNull(), _bind(digits, lowest_first))


def _encode_union(branches: list, value: Column) -> Column:
    """The branch's index and its value.  Spark holds a union of several types as a struct with one member for each."""
    null_at = next((i for i, b in enumerate(branches) if avro_schema.type_name(b) == "null"), None)
    others = [(i, b) for i, b in enumerate(branches) if avro_schema.type_name(b) != "null"]
    if len(others) == 1:
        members = [value]
    else:
        members = [value[f"member{k}"] for k in range(len(others))]
    written = None
    for member, (i, branch) in zip(members, others):
        own = F.concat(_union_index(i), encode_value(branch, member))
        written = F.when(member.isNotNull(), own) if written is None else written.when(member.isNotNull(), own)
    nothing = F.lit(None).cast("binary") if null_at is None else _union_index(null_at)
    return nothing if written is None else written.otherwise(nothing)


def encode_value(node: Any, value: Column) -> Column:
    """Avro binary encoding of ``value`` written with ``node``; null when
    the value cannot be written (a null for a non-null type, or no symbol of an enum).

    Equal values give equal bytes: numbers take their shortest form, an array or
    map is one block, and a map's entries are in the order of their keys.
    """
    kind, logical = avro_schema.type_name(node), avro_schema.logical_type(node)
    if logical == "date":
        return long_bytes(F.unix_date(value))
    if logical:
        return long_bytes((F.unix_millis if logical == "timestamp-millis" else F.unix_micros)(value))
    if kind in ("long", "int"):
        return long_bytes(value)
    if kind in ("float", "double"):
        return _ieee_bytes(value, kind)
    if kind == "string":
        return string_bytes(value)
    if kind == "bytes":
        return F.concat(long_bytes(F.octet_length(value)), value)
    if kind == "fixed":
        return F.when(F.octet_length(value) == node["size"], value)
    if kind == "enum":
        place = F.array_position(F.array(*map(F.lit, node["symbols"])), value)
        return F.when(place > 0, long_bytes(place - 1))
    if kind == "boolean":
        return F.when(value, F.unhex(F.lit("01"))).when(~value, F.unhex(F.lit("00")))
    if kind == "null":
        return F.when(value.isNull(), F.unhex(F.lit("")))
    if kind == "union":
        return _encode_union(node["branches"], value)
    if kind == "record":
        return encode_record(node, {f["name"]: value[f["name"]] for f in node["fields"]})
    if kind == "array":
        return F.when(value.isNotNull(), _block(F.size(value), F.transform(value, lambda x: encode_value(node["items"], x))))
    if kind == "map":
        entry = lambda k: F.concat(string_bytes(k), encode_value(node["values"], value[k]))
        return F.when(value.isNotNull(), _block(F.size(value), F.transform(F.array_sort(F.map_keys(value)), entry)))
    raise ValueError(f"unknown Avro type {kind!r}")


def encode_record(node: dict, fields: dict[str, Column]) -> Column:
    """Body of a record: its fields in schema order.  A field missing from
    ``fields`` takes its default; without a default the body is null."""
    parts = []
    for f in node["fields"]:
        if f["name"] in fields:
            value = fields[f["name"]]
        elif "default" in f:
            value = default_column(f["type"], f["default"])
        else:
            return F.lit(None).cast("binary")
        parts.append(encode_value(f["type"], value))
    return F.concat(*parts) if parts else F.unhex(F.lit(""))


def field_values_for(node: dict, available: dict[str, Column]) -> dict[str, Column]:
    """Cast available columns to the types the writer schema declares."""
    out = {}
    for f in node["fields"]:
        if f["name"] not in available:
            continue
        t = avro_schema.spark_type(f["type"])
        out[f["name"]] = available[f["name"]].cast(t)
    return out


def registry_framed(catalog: SchemaCatalog, schema_id: int, fields: dict[str, Column]) -> Column:
    node = catalog.node(schema_id)
    return F.concat(registry_header(schema_id), encode_record(node, field_values_for(node, fields)))
