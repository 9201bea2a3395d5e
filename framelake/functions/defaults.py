"""Default values of Avro fields, which schemas state as JSON, as Spark columns."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.functions.avro_schema import logical_type, spark_type, type_name


def default_column(node: Any, default: Any) -> Column:
    """The column that a field of type ``node`` holds where it takes its default."""
    kind, wanted = type_name(node), spark_type(node)
    if default is None:
        return F.lit(None).cast(wanted)
    if kind == "union":  # a union's default is of its first branch
        value = default_column(node["branches"][0], default)
        members = [b for b in node["branches"] if type_name(b) != "null"]
        if len(members) < 2:
            return value
        return F.struct(value.alias("member0"), *(F.lit(None).cast(spark_type(b)).alias(f"member{k}") for k, b in enumerate(members[1:], 1)))
    if kind == "record":
        return F.struct(*(default_column(f["type"], default.get(f["name"], f.get("default"))).alias(f["name"]) for f in node["fields"]))
    if kind == "array":
        return F.array(*(default_column(node["items"], x) for x in default)).cast(wanted)
    if kind == "map":
        entries = [part for k, x in default.items() for part in (F.lit(k), default_column(node["values"], x))]
        return F.create_map(*entries).cast(wanted)
    if kind in ("bytes", "fixed"):
        return F.lit(default.encode("latin-1"))
    logical = logical_type(node)
    if logical == "date":
        return F.date_from_unix_date(F.lit(default))
    if logical:
        return (F.timestamp_millis if logical == "timestamp-millis" else F.timestamp_micros)(F.lit(default).cast("bigint"))
    return F.lit(float(default) if kind in ("float", "double") else default).cast(wanted)
