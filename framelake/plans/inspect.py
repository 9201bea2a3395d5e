"""Looking at the log without decoding it, and at the schema catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions import avro_schema
from framelake.operators import framing
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import key_text
from framelake.sources import tables


def split_frames(env: DataFrame) -> DataFrame:
    """Frame header fields and body of every non-tombstone value, unchecked."""
    v = F.col("value")
    kind = framing.frame_kind(v)
    return env.where(v.isNotNull()).select(
        "topic",
        "partition",
        "offset",
        kind.alias("frame"),
        framing.magic_byte(v).alias("magic"),
        framing.registry_schema_id(v).alias("schema_id"),
        framing.fingerprint_hex(v).alias("fingerprint_hex"),
        F.hex(framing.body(v)).alias("body_hex"),
    )


def frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log value into frame kind, magic byte, schema id or
    fingerprint, and body, without consulting the schema catalog."""
    return split_frames(tables.read_envelopes(spark, data_dir))


def lookup_schemas(env: DataFrame, schemas: DataFrame) -> DataFrame:
    """Attach the catalog entry named by each registry frame (stream-static
    join against the catalog, broadcast once its size is checked)."""
    v = F.col("value")
    framed = env.where(framing.is_registry(v)).select(
        "topic", "partition", "offset", framing.registry_schema_id(v).alias("schema_id")
    )
    catalog = (
        schemas.select(F.col("schema_id").cast("bigint").alias("schema_id"), "subject", "version", "schema_json")
    )
    return framed.join(catalog, "schema_id", "left").select(
        "topic", "partition", "offset", "schema_id", "subject", "version", "schema_json"
    )


def schema_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry-framed record with the subject, version and schema text
    its frame's schema id names (nulls for ids the catalog lacks)."""
    return lookup_schemas(tables.read_envelopes(spark, data_dir), tables.read_schemas(spark, data_dir))


def _by_schema_id(values: dict) -> Column:
    """A literal map from schema id to a per-schema value."""
    pairs = []
    for k, v in values.items():
        pairs += [F.lit(k), v]
    return F.create_map(*pairs) if pairs else F.create_map()


def fingerprint_schemas(schemas: DataFrame) -> DataFrame:
    """Parsing Canonical Form and CRC-64-AVRO fingerprint of each schema.

    The catalog is read once while planning (its size is checked, as for
    decoding); each schema's form and fingerprint are attached to its row.
    """
    catalog = SchemaCatalog.from_table(schemas)
    forms = {}
    for i, e in catalog.entries.items():
        form = avro_schema.canonical_form(e.schema_json)
        fp = avro_schema.fingerprint_bytes(form.encode("utf-8")).hex().upper()
        forms[i] = F.struct(F.lit(form).alias("canonical_form"), F.lit(fp).alias("fingerprint_hex"))
    fp_col = F.element_at(_by_schema_id(forms), F.col("schema_id"))
    out = schemas.select("schema_id", fp_col.alias("fp"))
    return out.select("schema_id", "fp.canonical_form", "fp.fingerprint_hex")


def schema_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical form and 64-bit fingerprint of every catalog schema: the
    lookup key of single-object frames."""
    return fingerprint_schemas(tables.read_schemas(spark, data_dir))


def compatibility_matrix(schemas: DataFrame) -> DataFrame:
    """Whether each ordered (writer, reader) pair of record schemas resolves.

    The catalog is read once while planning (its size is checked); each
    writer row gets its verdict against every record reader, so no join is
    needed.
    """
    catalog = SchemaCatalog.from_table(schemas)
    records = [i for i, e in sorted(catalog.entries.items()) if e.is_record]
    verdicts = {
        w: F.array(*[
            F.struct(F.lit(r).cast("int").alias("reader_id"), F.lit(catalog.can_read(w, r)).alias("can_read"))
            for r in records
        ])
        for w in records
    }
    checked = schemas.where(F.col("schema_id").isin(records)).select(
        F.col("schema_id").alias("writer_id"), F.explode(F.element_at(_by_schema_id(verdicts), F.col("schema_id"))).alias("c")
    )
    return checked.select("writer_id", "c.reader_id", "c.can_read")


def schema_compatibility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ordered pair of record schemas, whether data written with
    the first can be read with the second under Avro's resolution rules."""
    return compatibility_matrix(tables.read_schemas(spark, data_dir))


def strings_view(env: DataFrame) -> DataFrame:
    """Keys and raw values as UTF-8 text, invalid bytes replaced."""
    return env.select(
        "topic", "partition", "offset", key_text(F.col("key")).alias("key_text"), key_text(F.col("value")).alias("value_text")
    )


def project_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's key and raw value viewed as text, for eyeballing a
    topic without decoding it."""
    return strings_view(tables.read_envelopes(spark, data_dir))


# The same results stated as DuckDB SQL (tables registered as views under their names).

FRAME_SPLIT_SQL = """
WITH v AS (
  SELECT topic, partition, "offset", hex(value) AS h, octet_length(value) AS n FROM envelopes WHERE value IS NOT NULL
), k AS (
  SELECT *, CASE WHEN n >= 5 AND substr(h, 1, 2) = '00' THEN 'registry'
                 WHEN n >= 10 AND substr(h, 1, 4) = 'C301' THEN 'single_object'
                 ELSE 'none' END AS frame
  FROM v
)
SELECT topic, partition, "offset", frame,
  CASE WHEN n > 0 THEN ('0x' || substr(h, 1, 2))::INTEGER END AS magic,
  CASE WHEN frame = 'registry' THEN ('0x' || substr(h, 3, 8))::BIGINT END AS schema_id,
  CASE WHEN frame = 'single_object' THEN substr(h, 5, 16) END AS fingerprint_hex,
  CASE WHEN frame = 'registry' THEN substr(h, 11) WHEN frame = 'single_object' THEN substr(h, 21) ELSE h END AS body_hex
FROM k
"""

SCHEMA_LOOKUP_SQL = """
WITH f AS (
  SELECT topic, partition, "offset", ('0x' || substr(hex(value), 3, 8))::BIGINT AS schema_id
  FROM envelopes WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
)
SELECT f.topic, f.partition, f."offset", f.schema_id, s.subject, s.version, s.schema_json
FROM f LEFT JOIN schemas s ON s.schema_id = f.schema_id
"""
