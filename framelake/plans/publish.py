"""Producing framed records: the counter producer, the outbox publisher,
re-framing, re-encoding and the dead-letter router.

Publishing writes ``topic, key, value, partition`` rows.  With the Kafka
connector on the class path they go to a topic; otherwise (and in tests) to
an offline stand-in Parquet folder with the same columns.  Partitions are
the default producer's: murmur2 of the key bytes, sign bit cleared, modulo
the topic's partition count, so equal keys stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.functions.avro_schema import spark_type, type_name
from framelake.functions.defaults import default_column
from framelake.functions.kafka import decimal_id, default_partition, strip_spaces
from framelake.operators import decoding, encoding, framing
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import (
    distinct_positions,
    key_text,
    latest_reader_id,
    topic_partitions,
    topic_readers,
)
from framelake.plans.decode_jobs import load_catalog, typed_id
from framelake.plans.profiles import decode_outcomes
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION

PUBLISHED_COLUMNS = ["topic", "key", "value", "partition"]


def publish(df: DataFrame, target: str, *, kafka_servers: str | None = None, mode: str = "append") -> None:
    """Publish ``topic, key, value`` rows to Kafka, or write them with their
    partition to the stand-in folder ``target``."""
    if kafka_servers:
        df.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    df.write.mode(mode).parquet(target)


# ---------------------------------------------------------------------------
# Counter producer.

COUNTER_MESSAGE_PREFIX = "Message getData "
COUNTER_SCHEMA = 3


def counter_records(spark: SparkSession, catalog: SchemaCatalog, n: int, partitions: int, topic: str = "topic", start: int = 0) -> DataFrame:
    """Records k = start .. start+n-1: id text k, message one ahead of it,
    keyed by the id text and framed under the string-id schema."""
    return framed_counters(spark.range(start, start + n), catalog, partitions, topic)


def framed_counters(seq: DataFrame, catalog: SchemaCatalog, partitions: int, topic: str, *extra: str | Column) -> DataFrame:
    """The counter record of each ``id`` in ``seq``, which may be a stream."""
    id_text = F.col("id").cast("string")
    message = F.concat(F.lit(COUNTER_MESSAGE_PREFIX), (F.col("id") + 1).cast("string"))
    key = id_text.cast("binary")
    value = encoding.registry_framed(catalog, COUNTER_SCHEMA, {"id": id_text, "message": message})
    return seq.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"), default_partition(key, partitions).alias("partition"), *extra)


def next_counter_start(spark: SparkSession, target: str) -> int:
    """Where a restarted producer continues: one past the largest id published."""
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0
    done = spark.read.parquet(target)
    top = done.select(F.max(F.col("key").cast("string").cast("bigint"))).first()[0]
    return 0 if top is None else int(top) + 1


def publish_counter(spark: SparkSession, data_dir: str, n: int, target: str, topic: str = "topic") -> DataFrame:
    catalog = load_catalog(spark, data_dir)
    partitions = topic_partitions(tables.read_topic_configs(spark, data_dir), topic)
    start = next_counter_start(spark, target)
    publish(counter_records(spark, catalog, n, partitions, topic, start), target)
    return spark.read.parquet(target).select(*PUBLISHED_COLUMNS)


def publish_counter_sequence(spark: SparkSession, data_dir: str, n: int | None = None, topic: str = "topic") -> DataFrame:
    """Generate the producer's counter records (as many as the log holds
    records unless ``n`` is given), key them by id, frame them under the
    string-id schema and assign partitions; returns the published rows."""
    if n is None:
        n = tables.read_envelopes(spark, data_dir).count()
    target = workspace.sub(workspace.new_run_dir(spark, "counter"), "published")
    return publish_counter(spark, data_dir, n, target, topic)


# ---------------------------------------------------------------------------
# Outbox.

OUTBOX_REASONS = ("unknown_topic", "missing_id", "bad_id", "missing_message")


def check_outbox(outbox: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Outbox rows with ``valid``, ``reason`` (first failing check) and the
    id parsed as a signed 64-bit integer."""
    configured = (
        topic_configs.where(F.col("value_subject").isNotNull()).select(F.col("topic").alias("target_topic"), F.lit(True).alias("_known"))
    )
    rows = outbox.join(configured, "target_topic", "left")
    stripped = strip_spaces(F.col("id"))
    parsed = decimal_id(stripped)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_topic"))
        .when(F.col("id").isNull() | (stripped == ""), F.lit("missing_id"))
        .when(parsed.isNull(), F.lit("bad_id"))
        .when(F.col("message").isNull(), F.lit("missing_message"))
    )
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).withColumn("id_value", parsed).drop("_known")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check outbox rows before publishing: target topic configured, id
    present and a 64-bit decimal, message present; a verdict and the first
    failing reason per row."""
    checked = check_outbox(tables.read_table(spark, data_dir, "outbox"), tables.read_topic_configs(spark, data_dir))
    return checked.select("outbox_seq", "valid", "reason")


def frame_outbox(checked: DataFrame, catalog: SchemaCatalog, topic_configs: DataFrame, schemas: DataFrame) -> DataFrame:
    """Valid outbox rows framed under their topic's latest value schema."""
    readers = topic_readers(topic_configs, schemas).withColumnRenamed("topic", "target_topic")
    parts = topic_configs.select(F.col("topic").alias("target_topic"), F.col("partitions").alias("_parts"))
    valid = checked.where(F.col("valid")).join(readers, "target_topic", "left").join(parts, "target_topic", "left")
    key_text = F.col("id_value").cast("string")
    available = {
        "id": F.col("id_value"),
        "message": F.col("message"),
        "source": F.coalesce(F.col("source"), F.lit("unknown")),
        "tag": F.lit(None).cast("string"),
    }
    value: Column | None = None
    # Only what some topic is written under; other schemas of the catalog may need fields that the outbox lacks.
    subjects = [r["value_subject"] for r in topic_configs.select("value_subject").distinct().collect()]
    for w in sorted({catalog.latest(subject) for subject in subjects} & set(catalog.value_schemas)):
        node = catalog.node(w)
        fields = {}
        for f in node["fields"]:
            if f["name"] in available:
                col = available[f["name"]]
                if f["name"] == "id" and _is_string(f["type"]):
                    col = key_text
                fields[f["name"]] = col
        framed = encoding.registry_framed(catalog, w, fields)
        cond = F.col("reader_id") == w
        value = F.when(cond, framed) if value is None else value.when(cond, framed)
    value = F.lit(None).cast("binary") if value is None else value
    key = key_text.cast("binary")
    return valid.select(
        "outbox_seq",
        F.col("target_topic").alias("topic"),
        key.alias("key"),
        value.alias("value"),
        default_partition(key, F.col("_parts")).alias("partition"),
    )


def _is_string(node) -> bool:
    return type_name(node) == "string"


def publish_outbox(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate outbox rows, quarantine rejected ones with their reason,
    frame valid ones under their topic's latest value schema, key and
    partition them, and publish; returns the published rows."""
    run = workspace.new_run_dir(spark, "outbox")
    target = target or workspace.sub(run, "published")
    configs = tables.read_topic_configs(spark, data_dir)
    checked = check_outbox(tables.read_table(spark, data_dir, "outbox"), configs).persist()
    checked.where(~F.col("valid")).select("outbox_seq", "reason").write.mode("append").parquet(workspace.sub(run, "rejected"))
    framed = frame_outbox(checked, load_catalog(spark, data_dir), configs, tables.read_schemas(spark, data_dir))
    publish(framed, target)
    checked.unpersist()
    return spark.read.parquet(target).select("outbox_seq", *PUBLISHED_COLUMNS)


def delivery_check(outbox: DataFrame, topic_configs: DataFrame, env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """For each valid outbox row, how many log positions on its target topic
    carry its key and message."""
    valid = check_outbox(outbox, topic_configs).where(F.col("valid")).select(
        "outbox_seq", F.col("target_topic").alias("topic"), F.col("id_value").cast("string").cast("binary").alias("key"), "message"
    )
    dec = decoding.decode(env.where(F.col("key").isNotNull()), catalog, None)
    logged = dec.df.where(dec.ok).select(*POSITION, "key", dec.writer_field("message", "string").alias("message"))
    per_record = distinct_positions(logged, "key", "message").groupBy("topic", "key", "message").agg(F.count("*").alias("matches"))
    joined = valid.join(per_record, ["topic", "key", "message"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return joined.select("outbox_seq", "topic", matches.alias("matches"), (matches > 0).alias("delivered"))


def outbox_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid outbox row, whether the log holds a record with the
    same key and message on its target topic."""
    return delivery_check(
        tables.read_table(spark, data_dir, "outbox"),
        tables.read_topic_configs(spark, data_dir),
        tables.read_envelopes(spark, data_dir),
        load_catalog(spark, data_dir),
    )


def retry_groups(outbox: DataFrame) -> DataFrame:
    rows = outbox.where(F.col("id").isNotNull() & F.col("message").isNotNull())
    groups = rows.groupBy("id", "message").agg(
        F.min("outbox_seq").alias("first_seq"),
        F.max("outbox_seq").alias("last_seq"),
        F.count("*").alias("rows"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return groups.where(F.col("rows") >= 2).select(
        "first_seq", "last_seq", "rows", "id", "message", "first_created", "last_created"
    )


def outbox_retry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows queued more than once with the same id and message, as
    producer retries leave them."""
    return retry_groups(tables.read_table(spark, data_dir, "outbox"))


# ---------------------------------------------------------------------------
# Re-framing and re-encoding.


def single_object_reframe(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Registry-framed records that decode cleanly, re-framed with their
    writer schema's fingerprint and the original body bytes."""
    registry = env.where(framing.is_registry(F.col("value")))
    dec = decoding.decode(registry, catalog, None)
    header = None
    for w in catalog.value_schemas:
        h = encoding.single_object_header(catalog, w)
        cond = dec.writer_id == w
        header = F.when(cond, h) if header is None else header.when(cond, h)
    value = F.concat(header, framing.body(F.col("value")))
    return dec.df.where(dec.ok).select(*POSITION, F.hex(value).alias("value_hex"))


def encode_single_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-frame each valid registry-framed record as a single-object value
    carrying its schema fingerprint, so readers need no registry."""
    return single_object_reframe(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))


def reencode_latest(env: DataFrame, catalog: SchemaCatalog, topic_configs: DataFrame, topic: str = "evolved") -> DataFrame:
    """Records of ``topic`` that decode into the latest version of its
    subject, written again under that version."""
    latest = latest_reader_id(catalog, topic_configs, topic)
    dec = decoding.decode(env.where(F.col("topic") == topic), catalog, latest)
    fields = {f["name"]: dec.field(f["name"]) for f in catalog.node(latest)["fields"]}
    value = encoding.registry_framed(catalog, latest, fields)
    rows = distinct_positions(dec.df.where(dec.ok).select(*POSITION, "key", value.alias("framed")), "key", "framed")
    return rows.select(*POSITION, "key", F.hex("framed").alias("value_hex"))


def reencode_to_latest_schema(spark: SparkSession, data_dir: str, topic: str = "evolved") -> DataFrame:
    """Rewrite every decodable record of a topic under the latest version
    of its subject, defaults filled, as new registry-framed values."""
    return reencode_latest(
        tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), tables.read_topic_configs(spark, data_dir), topic
    )


def _carried(dec: decoding.Decoded, field: dict) -> Column:
    """The record's own value of ``field``, or its default where the writer has no such field."""
    kind = spark_type(field["type"])
    own = dec.writer_field(field["name"], kind)
    if "default" not in field:
        return own
    having = [w for w, columns in dec.writer_fields.items() if field["name"] in columns]
    return F.when(dec.writer_id.isin(having), own).otherwise(default_column(field["type"], field["default"]))


def retyped_records(env: DataFrame, catalog: SchemaCatalog, reader_id: int, topic: str, partitions: int) -> DataFrame:
    """Each row of ``env`` as it is to be published on ``topic``, or the reason why it can't be.

    Records are written again under ``reader_id`` with their ids as numbers, which
    also become their keys.  Tombstones keep their null value; their key must be a
    number.  Reasons are the decode errors, ``bad_id`` for ids and tombstone keys
    that are not 64-bit integers, and ``missing_field`` if a field without a
    default has no value.
    """
    dec = decoding.decode(env, catalog, None)
    fields = catalog.node(reader_id)["fields"]
    deleted = F.col("value").isNull()
    number = F.when(deleted, decimal_id(key_text(F.col("key")))).otherwise(typed_id(dec)[0])
    read = dec.df.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), deleted.alias("deleted"),
        dec.error.alias("error"), number.alias("number"), F.struct(*[_carried(dec, f).alias(f["name"]) for f in fields if f["name"] != "id"]).alias("rest"),
    )
    values = {f["name"]: F.col("number") if f["name"] == "id" else F.col("rest")[f["name"]] for f in fields}
    framed = F.when(~F.col("deleted"), encoding.registry_framed(catalog, reader_id, values))
    keyed = read.select("*", F.col("number").cast("string").cast("binary").alias("new_key"), framed.alias("new_value"))
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("number").isNull(), F.lit("bad_id"))
        .when(~F.col("deleted") & F.col("new_value").isNull(), F.lit("missing_field"))
    )
    return keyed.select(
        "source_partition", "source_offset", F.lit(topic).alias("topic"), F.col("new_key").alias("key"), F.col("new_value").alias("value"),
        default_partition(F.col("new_key"), partitions).alias("partition"), reason.alias("reason"),
    )


# ---------------------------------------------------------------------------
# Dead letters.

DEAD_LETTER_TOPIC = "topic-dlq"


def dead_letters(env: DataFrame, catalog: SchemaCatalog, topic_configs: DataFrame, schemas: DataFrame, dlq_partitions: int) -> DataFrame:
    """Log positions the topic's current reader cannot decode, unchanged,
    with the error name and a dead-letter partition."""
    rows = decode_outcomes(env, catalog, topic_configs, schemas)
    routed = rows.where(F.col("value").isNotNull() & (F.col("outcome") != "ok"))
    routed = distinct_positions(routed, "key", "value", "outcome")
    by_key = default_partition(F.col("key"), dlq_partitions)
    spread = F.pmod(F.xxhash64(*POSITION), F.lit(dlq_partitions)).cast("int")
    return routed.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        "value",
        F.col("outcome").alias("error"),
        F.when(F.col("key").isNotNull(), by_key).otherwise(spread).alias("partition"),
    )


def route_to_dead_letter(spark: SparkSession, data_dir: str, dlq_topic: str = DEAD_LETTER_TOPIC, target: str | None = None) -> DataFrame:
    """Send every record its topic's current reader cannot decode to the
    dead-letter topic, unchanged, with the error name; returns what was
    published."""
    configs = tables.read_topic_configs(spark, data_dir)
    out = dead_letters(
        tables.read_envelopes(spark, data_dir),
        load_catalog(spark, data_dir),
        configs,
        tables.read_schemas(spark, data_dir),
        topic_partitions(configs, dlq_topic),
    )
    target = target or workspace.sub(workspace.new_run_dir(spark, "dead-letter"), dlq_topic)
    out.write.mode("append").parquet(target)
    return spark.read.parquet(target)


# The same results stated as DuckDB SQL (tables registered as views under their names).

REQUIRE_FIELDS_SQL = """
WITH c AS (SELECT topic FROM topic_configs WHERE value_subject IS NOT NULL),
r AS (
  SELECT o.outbox_seq,
    CASE WHEN c.topic IS NULL THEN 'unknown_topic'
         WHEN o.id IS NULL OR trim(o.id, ' ') = '' THEN 'missing_id'
         WHEN NOT regexp_full_match(trim(o.id, ' '), '-?[0-9]+') OR TRY_CAST(trim(o.id, ' ') AS BIGINT) IS NULL THEN 'bad_id'
         WHEN o.message IS NULL THEN 'missing_message' END AS reason
  FROM outbox o LEFT JOIN c ON c.topic = o.target_topic
)
SELECT outbox_seq, reason IS NULL AS valid, reason FROM r
"""

OUTBOX_RETRY_GROUPS_SQL = """
SELECT min(outbox_seq) AS first_seq, max(outbox_seq) AS last_seq, count(*) AS rows, id, message,
       min(created_at) AT TIME ZONE 'UTC' AS first_created, max(created_at) AT TIME ZONE 'UTC' AS last_created
FROM outbox WHERE id IS NOT NULL AND message IS NOT NULL
GROUP BY id, message HAVING count(*) >= 2
"""
