"""A plain-Python Avro reader, written independently of the library, used by
the tests as a brute-force check of the Spark decoders."""

from __future__ import annotations

import json
import struct


class Malformed(Exception):
    pass


def _signed64(x: int) -> int:
    x &= (1 << 64) - 1
    return x - (1 << 64) if x >= 1 << 63 else x


def read_long(b: bytes, i: int) -> tuple[int, int]:
    acc, shift, count = 0, 0, 0
    while True:
        if i >= len(b) or count >= 10:
            raise Malformed()
        x = b[i]
        i += 1
        count += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if x < 0x80:
            break
    acc &= (1 << 64) - 1
    return _signed64((acc >> 1) ^ -(acc & 1)), i


def read_value(t, b: bytes, i: int):
    if isinstance(t, list):
        idx, i = read_long(b, i)
        if not 0 <= idx < len(t):
            raise Malformed()
        return read_value(t[idx], b, i)
    if isinstance(t, dict):
        if t["type"] in ("array", "map"):
            items = []
            while True:
                n, i = read_long(b, i)
                if n == 0:
                    return (items if t["type"] == "array" else dict(items)), i
                if n < 0:
                    _, i = read_long(b, i)
                for _ in range(abs(n)):
                    if t["type"] == "map":
                        key, i = read_value("string", b, i)
                        item, i = read_value(t["values"], b, i)
                        items.append((key, item))
                    else:
                        item, i = read_value(t["items"], b, i)
                        items.append(item)
        if t["type"] == "record":
            out = {}
            for f in t["fields"]:
                out[f["name"]], i = read_value(f["type"], b, i)
            return out, i
        t = t["type"]
    if t == "null":
        return None, i
    if t in ("int", "long"):
        return read_long(b, i)
    if t in ("boolean", "float", "double"):
        form = {"boolean": "<?", "float": "<f", "double": "<d"}[t]
        size = struct.calcsize(form)
        if i + size > len(b):
            raise Malformed()
        return struct.unpack(form, b[i : i + size])[0], i + size
    if t in ("string", "bytes"):
        n, i = read_long(b, i)
        if n < 0 or i + n > len(b):
            raise Malformed()
        raw = b[i : i + n]
        return (raw.decode("utf-8", errors="replace") if t == "string" else raw), i + n
    raise NotImplementedError(t)


def decode_body(schema: dict, body: bytes, check_trailing: bool = True):
    """(record, error) for a body written with ``schema``."""
    try:
        rec, end = read_value(schema, body, 0)
    except Malformed:
        return None, "malformed_body"
    if check_trailing and end != len(body):
        return None, "trailing_bytes"
    return rec, None


def write_long(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def write_value(t, value) -> bytes:
    """A value's shortest encoding, with map entries in the order of their keys."""
    if isinstance(t, list):
        at = next(i for i, b in enumerate(t) if (b == "null") == (value is None))
        return write_long(at) + write_value(t[at], value)
    kind = t if isinstance(t, str) else t["type"]
    if isinstance(kind, (dict, list)):
        return write_value(kind, value)
    if kind == "record":
        return b"".join(write_value(f["type"], value[f["name"]]) for f in t["fields"])
    if kind in ("array", "map"):
        pairs = sorted((k.encode(), x) for k, x in value.items()) if kind == "map" else value
        items = [write_value("bytes", k) + write_value(t["values"], x) for k, x in pairs] if kind == "map" else [write_value(t["items"], x) for x in pairs]
        return (write_long(len(items)) if items else b"") + b"".join(items) + b"\0"
    if kind in ("int", "long"):
        return write_long(value)
    if kind in ("string", "bytes"):
        raw = value.encode() if kind == "string" else value
        return write_long(len(raw)) + raw
    if kind == "enum":
        return write_long(t["symbols"].index(value))
    return {"null": lambda: b"", "fixed": lambda: value, "boolean": lambda: bytes([value]), "float": lambda: struct.pack("<f", value), "double": lambda: struct.pack("<d", value)}[kind]()


def frame_of(value: bytes | None):
    if value is None:
        return None
    if len(value) >= 5 and value[0] == 0:
        return "registry"
    if len(value) >= 10 and value[0] == 0xC3 and value[1] == 0x01:
        return "single_object"
    return "none"


def load_schemas(rows) -> dict[int, dict]:
    return {int(r["schema_id"]): json.loads(r["schema_json"]) for r in rows}


def strict_decimal(text: str):
    """The signed 64-bit integer written as '-'? then ASCII digits, else None."""
    import re

    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None
