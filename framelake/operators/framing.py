"""Frame headers of log values.

Two framings carry the writer schema in front of an Avro body:

* registry frame: byte ``00``, then the schema id as 4 big-endian bytes;
* single-object frame: bytes ``C3 01``, then the 8-byte little-endian
  CRC-64-AVRO fingerprint of the writer schema.

Anything else is unframed.  These are pure column expressions: splitting a
frame never shuffles and never leaves the JVM.  Functions that take a ``kind``
can be given a column of :func:`frame_kind`, so that the header is looked at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.functions.binary import byte_at, lit_int, uint_be

REGISTRY = "registry"
SINGLE_OBJECT = "single_object"
UNFRAMED = "none"

REGISTRY_HEADER_BYTES = 5
SINGLE_OBJECT_HEADER_BYTES = 10
REGISTRY_MAGIC = 0x00
SINGLE_OBJECT_MAGIC = (0xC3, 0x01)

_MAX_LEN = 2**31 - 1


def is_registry(value: Column) -> Column:
    return (F.octet_length(value) >= REGISTRY_HEADER_BYTES) & (byte_at(value, 1) == REGISTRY_MAGIC)


def is_single_object(value: Column) -> Column:
    return (
        (F.octet_length(value) >= SINGLE_OBJECT_HEADER_BYTES)
        & (byte_at(value, 1) == SINGLE_OBJECT_MAGIC[0])
        & (byte_at(value, 2) == SINGLE_OBJECT_MAGIC[1])
    )


def starts_like_frame(value: Column) -> Column:
    """Starts with a frame's magic bytes, whatever its length."""
    return (byte_at(value, 1) == REGISTRY_MAGIC) | (
        (byte_at(value, 1) == SINGLE_OBJECT_MAGIC[0]) & (byte_at(value, 2) == SINGLE_OBJECT_MAGIC[1])
    )


def frame_kind(value: Column) -> Column:
    """'registry', 'single_object' or 'none'; null for a null value."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(is_registry(value), F.lit(REGISTRY))
        .when(is_single_object(value), F.lit(SINGLE_OBJECT))
        .otherwise(F.lit(UNFRAMED))
    )


def magic_byte(value: Column) -> Column:
    return byte_at(value, 1)


def registry_schema_id(value: Column, kind: Column | None = None) -> Column:
    """Schema id of a registry frame, as an unsigned 32-bit integer."""
    return F.when(is_registry(value) if kind is None else kind == REGISTRY, uint_be(value, 2, 4))


def fingerprint_hex(value: Column, kind: Column | None = None) -> Column:
    """Writer fingerprint of a single-object frame, upper-case hex in wire order."""
    return F.when(is_single_object(value) if kind is None else kind == SINGLE_OBJECT, F.hex(value.substr(lit_int(3), lit_int(8))))


def tail(value: Column, start: int) -> Column:
    """Bytes from 1-based ``start`` to the end (empty when shorter)."""
    return value.substr(lit_int(start), lit_int(_MAX_LEN))


def body(value: Column, kind: Column | None = None) -> Column:
    """Bytes after the frame header; the whole value when unframed."""
    return (
        F.when(is_registry(value) if kind is None else kind == REGISTRY, tail(value, REGISTRY_HEADER_BYTES + 1))
        .when(is_single_object(value) if kind is None else kind == SINGLE_OBJECT, tail(value, SINGLE_OBJECT_HEADER_BYTES + 1))
        .otherwise(value)
    )
