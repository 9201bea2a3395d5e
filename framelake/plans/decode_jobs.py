"""Batch decoding of the log into typed records, and reports over them.

Every job here is a chain of narrow projections over the envelopes (the
decode) followed, where a report needs it, by one aggregation.  Reports that
count log positions drop redelivered copies after decoding and after
projecting down to the few columns they need, so the shuffle carries only
those columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.kafka import decimal_id, strip_ascii_whitespace
from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions, key_text
from framelake.sources import tables, workspace

POSITION = ["topic", "partition", "offset"]

# Reader schema of the typed consumers: (id long, message string).
TYPED_READER = 2
# Latest version of the evolved subject: (message, id long, source, tag).
EVOLVED_READER = 5
# Schema the envelope job assumed for every body: (id string, message string).
STRING_ID_SCHEMA = 3


def load_catalog(spark: SparkSession, data_dir: str) -> SchemaCatalog:
    return SchemaCatalog.from_table(tables.read_schemas(spark, data_dir))


def decode_records(env: DataFrame, catalog: SchemaCatalog, reader_id: int = TYPED_READER) -> DataFrame:
    """Decode every non-tombstone value into ``reader_id``: id, message, error."""
    dec = decoding.decode(env, catalog, reader_id)
    return dec.df.where(F.col("value").isNotNull()).select(
        *POSITION, dec.field("id").alias("id"), dec.field("message").alias("message"), dec.error.alias("error")
    )


def decode_by_id(spark: SparkSession, data_dir: str, reader_id: int = TYPED_READER) -> DataFrame:
    """Decode every log value with the writer schema its frame names,
    resolved into one reader schema, with an error name for failures."""
    return decode_records(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), reader_id)


def decode_into_evolved(env: DataFrame, catalog: SchemaCatalog, reader_id: int = EVOLVED_READER) -> DataFrame:
    dec = decoding.decode(env, catalog, reader_id)
    fields = [f["name"] for f in catalog.node(reader_id)["fields"]]
    return dec.df.where(F.col("value").isNotNull()).select(
        *POSITION, *[dec.field(n).alias(n) for n in fields], dec.error.alias("error")
    )


def decode_evolved(spark: SparkSession, data_dir: str, reader_id: int = EVOLVED_READER) -> DataFrame:
    """Migrate every record, whatever its writer version, into the latest
    evolved reader schema: fields matched by name, extras dropped, missing
    ones defaulted."""
    return decode_into_evolved(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), reader_id)


def nested_catalog(spark: SparkSession, data_dir: str) -> SchemaCatalog:
    return SchemaCatalog.from_table(tables.read_table(spark, data_dir, "nested_schemas"))


def decode_nested_values(spark: SparkSession, data_dir: str, subject: str = "shipment-value") -> DataFrame:
    """Decode a log whose records hold arrays, maps and inner records into the
    latest version of their subject, with an error name for failures."""
    catalog = nested_catalog(spark, data_dir)
    env = spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(tables.table_path(data_dir, "nested_log"))
    return decode_into_evolved(env, catalog, catalog.latest(subject))


def decode_skipping_header(env: DataFrame, catalog: SchemaCatalog, schema_id: int = STRING_ID_SCHEMA) -> DataFrame:
    """Drop five bytes unchecked and read the rest with one schema; leftover
    bytes are ignored, so a body written with another schema may give
    plausible but different values."""
    dec = decoding.decode(env, catalog, schema_id, framing_mode=decoding.SKIP_HEADER, fixed_schema=schema_id)
    fields = [f["name"] for f in catalog.node(schema_id)["fields"]]
    return dec.df.where(F.col("value").isNotNull()).select(
        *POSITION, *[dec.field(n).alias(n) for n in fields], dec.error.alias("error")
    )


def decode_unframed(spark: SparkSession, data_dir: str, schema_id: int = STRING_ID_SCHEMA) -> DataFrame:
    """The unchecked envelope decode: skip the five-byte header whatever it
    holds and read the body with one given schema."""
    return decode_skipping_header(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), schema_id)


def decode_tolerantly(env: DataFrame, catalog: SchemaCatalog, reader_id: int = TYPED_READER) -> DataFrame:
    """Accept registry frames, single-object frames or bare bodies; never
    fail; keep the raw bytes and an error name."""
    dec = decoding.decode(env, catalog, reader_id, framing_mode=decoding.LENIENT, bare_schema=reader_id)
    return dec.df.select(
        *POSITION,
        dec.field("id").alias("id"),
        dec.field("message").alias("message"),
        dec.error.alias("error"),
        F.hex("value").alias("raw_hex"),
    )


def decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant ingestion of every row, tombstones included: decoded values
    or an error name, with the raw bytes kept as hex."""
    return decode_tolerantly(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))


def records_as_json(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    dec = decoding.decode(env, catalog, None)
    return dec.df.where(dec.ok).select(*POSITION, dec.writer_id.alias("schema_id"), dec.writer_json().alias("json"))


def decode_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable record, read with its own writer schema, as compact
    JSON text of all its fields."""
    return records_as_json(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))


def flatten_records(env: DataFrame, catalog: SchemaCatalog, reader_id: int = EVOLVED_READER) -> DataFrame:
    dec = decoding.decode(env, catalog, reader_id)
    fields = [f["name"] for f in catalog.node(reader_id)["fields"]]
    return dec.df.where(dec.ok).select(
        *POSITION,
        "timestamp",
        key_text(F.col("key")).alias("key_text"),
        *[dec.field(n).alias(n) for n in fields],
    )


def project_flatten(spark: SparkSession, data_dir: str, reader_id: int = EVOLVED_READER) -> DataFrame:
    """Records in the latest evolved reader schema with their fields lifted
    to top-level columns beside the envelope metadata and key text."""
    return flatten_records(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), reader_id)


def typed_id(dec: decoding.Decoded) -> tuple[Column, Column]:
    """(id as a long, whether that was impossible) of records read with their
    own writer schemas.  A long id is kept; a string id is trimmed of ASCII
    white space and parsed as a signed 64-bit decimal."""
    long_id = dec.writer_field_of_kind("id", ("long", "int"), "bigint")
    text_id = dec.writer_field_of_kind("id", ("string",))
    parsed = decimal_id(strip_ascii_whitespace(text_id))
    is_text = text_id.isNotNull()
    return F.when(is_text, parsed).otherwise(long_id), is_text & parsed.isNull()


def typed_records(env: DataFrame, catalog: SchemaCatalog, *extra: str) -> DataFrame:
    """Decodable records conformed to (id long, message string), with
    ``cast_failed`` set for string ids that are not numbers."""
    dec = decoding.decode(env, catalog, None)
    number, failed = typed_id(dec)
    return dec.df.where(dec.ok).select(
        *POSITION, *extra, number.alias("id"), dec.writer_field("message", "string").alias("message"), failed.alias("cast_failed")
    )


def project_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable record conformed to the typed shape (id long,
    message string), string ids cast leniently and failed casts flagged."""
    return typed_records(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))


DEFAULT_BACKFILL_FROM = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
DEFAULT_BACKFILL_TO = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def backfill(env: DataFrame, catalog: SchemaCatalog, from_ts, to_ts, reader_id: int = TYPED_READER) -> DataFrame:
    """The live decode restricted to from_ts <= timestamp < to_ts.  The time
    filter sits on the scan, so Parquet statistics skip row groups."""
    window = env.where((F.col("timestamp") >= F.lit(from_ts)) & (F.col("timestamp") < F.lit(to_ts)))
    dec = decoding.decode(window, catalog, reader_id)
    return dec.df.where(F.col("value").isNotNull()).select(
        *POSITION,
        "timestamp",
        dec.field("id").alias("id"),
        dec.field("message").alias("message"),
        dec.error.alias("error"),
    )


def backfill_by_timestamp(
    spark: SparkSession, data_dir: str, from_ts=DEFAULT_BACKFILL_FROM, to_ts=DEFAULT_BACKFILL_TO, out_dir: str | None = None
) -> DataFrame:
    """Re-decode a past time range of the log in one batch run, landing the
    same rows the live decoding job lands, and return the landed rows."""
    out = backfill(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), from_ts, to_ts)
    target = out_dir or workspace.sub(workspace.new_run_dir(spark, "backfill"), "landing")
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def key_id_mismatches(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    dec = decoding.decode(env.where(F.col("key").isNotNull()), catalog, None)
    id_text = F.coalesce(dec.writer_field_of_kind("id", ("string",)), dec.writer_field_of_kind("id", ("long", "int"), "string"))
    rows = dec.df.where(dec.ok).select(*POSITION, key_text(F.col("key")).alias("key_text"), id_text.alias("id_text"))
    # Copies are equal, so only the mismatches among them need the shuffle.
    return distinct_positions(rows.where(F.col("key_text") != F.col("id_text")), "key_text", "id_text")


def key_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose message key is not exactly the text of the id inside
    the record (no trimming or case folding)."""
    return key_id_mismatches(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))


def message_sizes(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    dec = decoding.decode(env, catalog, None)
    message = dec.writer_field("message", "string")
    # Measured before copies are dropped, so that no message is shuffled.
    rows = dec.df.where(dec.ok).select(
        *POSITION,
        dec.writer_id.alias("schema_id"),
        F.octet_length(message).cast("bigint").alias("n"),
        message.rlike("[\\n\\r]").alias("multiline"),
    )
    sized = distinct_positions(rows, "schema_id", "n", "multiline")
    return sized.groupBy("topic", "schema_id").agg(
        F.count("*").alias("records"),
        F.min("n").alias("min_bytes"),
        F.max("n").alias("max_bytes"),
        F.avg("n").alias("avg_bytes"),
        F.count(F.when(F.col("n") == 0, 1)).alias("empty_messages"),
        F.count(F.when(F.col("multiline"), 1)).alias("multiline_messages"),
    )


def message_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded message sizes per topic and writer schema: counts, byte
    range and mean, empty and multi-line messages."""
    return message_sizes(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))


def typed_positions(env: DataFrame, catalog: SchemaCatalog, *cols: str) -> DataFrame:
    """Typed records with a usable integer id, one per log position."""
    typed = typed_records(env, catalog, "timestamp").where(~F.col("cast_failed"))
    return distinct_positions(typed, *cols)


def id_reuse(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    rows = typed_positions(env, catalog, "id", "message", "timestamp")
    # Two-level aggregation: (id, message) first, so a hot id spreads over
    # many message groups before the per-id merge.
    per_message = rows.groupBy("id", "message").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    out = per_message.groupBy("id").agg(
        F.sum("n").alias("records"),
        F.count("*").alias("distinct_messages"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )
    return out.where(F.col("distinct_messages") >= 2)


def id_reuse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity ids carrying more than one distinct message, as when a
    producer's counter restarts and reuses ids."""
    return id_reuse(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))


def id_presence(env: DataFrame, catalog: SchemaCatalog, topics: tuple[str, str] = ("topic", "evolved")) -> DataFrame:
    rows = typed_positions(env, catalog, "id")
    first, second = topics
    out = rows.groupBy("id").agg(
        F.count(F.when(F.col("topic") == first, 1)).alias("topic_records"),
        F.count(F.when(F.col("topic") == second, 1)).alias("evolved_records"),
    )
    out = out.where((F.col("topic_records") > 0) | (F.col("evolved_records") > 0))
    return out.withColumn("in_both", (F.col("topic_records") > 0) & (F.col("evolved_records") > 0))


def id_presence_across_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each entity id, its record counts on each of the two topics and
    whether both carry it."""
    return id_presence(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))
