"""Structured Streaming jobs over the log.

Each job reads the log as a stream (an archive folder replayed by the file
source here; the Kafka source in production, same envelope), transforms it
with the same column expressions as the batch jobs, and writes with a
checkpoint so that a restart resumes without loss or duplicates.  Runs use
``trigger(availableNow=True)``: everything available is processed in
micro-batches and the query stops, which serves backfills and tests; pass
``trigger={"processingTime": "30 seconds"}`` for a continuous job.

Sinks are Spark's file sinks (exactly-once through their commit log) or
``foreachBatch`` writers that overwrite a folder named after the batch id,
so a replayed batch replaces its earlier output instead of duplicating it.
Undecodable rows go to a quarantine folder with their position and error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import latest_reader_id, topic_partitions, with_topic_reader
from framelake.plans.decode_jobs import load_catalog, nested_catalog
from framelake.plans.publish import publish, retyped_records
from framelake.sources import tables, workspace
from framelake.sources.tables import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, POSITION

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path else writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries to stop and raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger=None, **options) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    return _start(writer, trigger, path)


def _current(catalog: SchemaCatalog | Callable[[], SchemaCatalog]) -> SchemaCatalog:
    return catalog() if callable(catalog) else catalog


# ---------------------------------------------------------------------------
# Landing jobs.

PINNED_READER = 3


def land_decoded(stream: DataFrame, catalog, reader_id: int, fields, run: str, name: str, write, trigger=None) -> None:
    """Land decoded records and quarantine failures from one micro-batch pass.

    ``catalog`` may be a function that reads the schemas afresh; it is called for
    each micro-batch, so records under a schema registered after the start are
    decoded too.  ``fields`` gives the columns to land, ``write`` puts them into
    folders named after the batch, replacing them when a batch is replayed.
    """
    quarantine = workspace.sub(run, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dec = decoding.decode(batch, _current(catalog), reader_id)
        rows = dec.df.where(F.col("value").isNotNull()).select(F.struct(*POSITION).alias("_at"), dec.error.alias("_error"), *fields(dec)).persist()
        folder = f"batch_id={batch_id}"
        write(rows.where(F.col("_error").isNull()).drop("_at", "_error"), folder)
        failed = rows.where(F.col("_error").isNotNull()).select("_at.*", F.col("_error").alias("error"))
        failed.write.mode("overwrite").parquet(workspace.sub(quarantine, folder))
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", workspace.sub(run, "checkpoints", name))
    await_all(_start(writer, trigger))


def land_event_struct(stream: DataFrame, catalog, run: str, reader_id: int = PINNED_READER, trigger=None) -> str:
    """``Event`` structs as gzip Parquet, all in one folder, each micro-batch's files exactly once."""
    out = workspace.sub(run, "events")

    def write(rows: DataFrame, folder: str) -> None:
        files = lambda path: rows.write.mode("overwrite").option("compression", "gzip").parquet(path)
        workspace.land_once(rows.sparkSession, files, out, folder.replace("=", "-"))

    land_decoded(stream, catalog, reader_id, lambda dec: [dec.record(reader_id).alias("Event")], run, "events", write, trigger)
    return out


def land_event_struct_gzip(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Stream the log, decode each value by its frame's writer schema into
    the pinned string-id reader, and land one struct column ``Event`` as
    gzip Parquet; returns the landed rows."""
    run = run_dir or workspace.new_run_dir(spark, "event-struct")
    out = land_event_struct(tables.stream_envelopes(spark, data_dir, max_files_per_trigger), lambda: load_catalog(spark, data_dir), run, trigger=trigger)
    return spark.read.parquet(out)


PARCEL_READER = 22


def parcel_rows(shipments: DataFrame) -> DataFrame:
    """One flat row per parcel; shipments without parcels give none."""
    receiver = [F.col("receiver.name").alias("receiver_name"), F.col("receiver.country").alias("country")]
    each = shipments.select(*POSITION, "timestamp", "shipment_id", *receiver, F.posexplode("parcels").alias("place", "parcel"))
    number = (F.col("place") + 1).alias("parcel_no")
    return each.select(*POSITION, "timestamp", "shipment_id", "receiver_name", "country", number, "parcel.sku", "parcel.quantity", "parcel.weight", "parcel.fragile")


def land_parcels(stream: DataFrame, catalog, run: str, reader_id: int = PARCEL_READER, trigger=None) -> str:
    """Parcels of a nested shipment log as gzip Parquet, one folder per micro-batch."""
    out = workspace.sub(run, "parcels")

    def fields(dec: decoding.Decoded) -> list:
        return [*POSITION, "timestamp", *[dec.field(n).alias(n) for n in ("shipment_id", "receiver", "parcels")]]

    def write(rows: DataFrame, folder: str) -> None:
        parcel_rows(rows).write.mode("overwrite").option("compression", "gzip").parquet(workspace.sub(out, folder))

    land_decoded(stream, catalog, reader_id, fields, run, "parcels", write, trigger)
    return out


def land_shipment_parcels(spark: SparkSession, data_dir: str, run_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Stream the nested shipment log while new schema versions get registered
    and land one flat row per parcel; returns the landed rows.

    Runs once over what is there; with ``trigger={"processingTime": "30 seconds"}``
    it goes on until it is stopped."""
    run = run_dir or workspace.new_run_dir(spark, "shipment-parcels")
    stream = tables.stream_envelopes(spark, data_dir, table="nested_log")
    out = land_parcels(stream, lambda: nested_catalog(spark, data_dir), run, trigger=trigger)
    return spark.read.parquet(out).drop("batch_id")


def land_envelopes(stream: DataFrame, catalog, reader_id: int, run: str, trigger=None) -> str:
    """Envelopes with their decoded values, or an error name, one folder per micro-batch."""
    out = workspace.sub(run, "envelopes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dec = decoding.decode(batch, _current(catalog), reader_id)
        rows = dec.df.select(
            "key", dec.record(reader_id).alias("value"), "topic", "partition", "offset", "timestamp", "timestampType",
            dec.error.alias("error"),
        )
        rows.write.mode("overwrite").parquet(workspace.sub(out, f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", workspace.sub(run, "checkpoints", "envelopes"))
    await_all(_start(writer, trigger))
    return out


def land_envelope_latest_schema(spark: SparkSession, data_dir: str, topic: str = "topic", run_dir: str | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Stream one topic, decode values into the version of its value subject
    that is the latest at the start (frame checked), keep the envelope
    columns and land them as Parquet; returns the landed rows."""
    reader = latest_reader_id(load_catalog(spark, data_dir), tables.read_topic_configs(spark, data_dir), topic)
    run = run_dir or workspace.new_run_dir(spark, "envelope-latest")
    stream = tables.stream_envelopes(spark, data_dir).where(F.col("topic") == topic)
    return spark.read.parquet(land_envelopes(stream, lambda: load_catalog(spark, data_dir), reader, run, trigger)).drop("batch_id")


TYPED_READER = 2
TYPED_JSON_SCHEMA = "id bigint, message string"


def _typed_fields(dec: decoding.Decoded) -> list:
    return [dec.field("id").alias("id"), dec.field("message").alias("message")]


def land_json(stream: DataFrame, catalog, run: str, trigger=None) -> str:
    """Typed records as JSON Lines, one folder per micro-batch."""
    out = workspace.sub(run, "records")

    def write(rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").json(workspace.sub(out, folder))

    land_decoded(stream, catalog, TYPED_READER, _typed_fields, run, "records", write, trigger)
    return out


def land_json_records(spark: SparkSession, data_dir: str, run_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Stream the log, decode into the typed reader (id long, message
    string) and land JSON Lines files of the data fields; returns the
    files read back."""
    run = run_dir or workspace.new_run_dir(spark, "json-records")
    out = land_json(tables.stream_envelopes(spark, data_dir), lambda: load_catalog(spark, data_dir), run, trigger)
    return spark.read.schema(TYPED_JSON_SCHEMA).json(out).select("id", "message")


DEFAULT_PREFIX = "received: "
DEFAULT_LINE_SEPARATOR = "\n"


def land_text(stream: DataFrame, catalog, run: str, prefix: str = DEFAULT_PREFIX, sep: str = DEFAULT_LINE_SEPARATOR,
              echo: Callable[[str], None] | None = None, trigger=None) -> tuple[str, str]:
    """Messages as UTF-8 text lines and prefixed console lines.

    Each micro-batch writes its text files and its console lines into
    folders named after the batch id, replacing them when a batch is
    replayed.  Executors also call ``echo``, if given, with each console line.
    """
    text_dir, lines_dir = workspace.sub(run, "text"), workspace.sub(run, "console")

    def write(rows: DataFrame, folder: str) -> None:
        rows.select("message").write.mode("overwrite").option("lineSep", sep).text(workspace.sub(text_dir, folder))
        lines = rows.withColumn("console_line", F.concat(F.lit(prefix), F.col("message")))
        lines.write.mode("overwrite").parquet(workspace.sub(lines_dir, folder))
        if echo:
            lines.select("console_line").foreach(lambda r: echo(r.console_line))

    land_decoded(stream, catalog, TYPED_READER, lambda dec: [dec.field("message").alias("message")], run, "text", write, trigger)
    return text_dir, lines_dir


def land_message_text(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX, sep: str = DEFAULT_LINE_SEPARATOR,
                      run_dir: str | None = None, echo: Callable[[str], None] | None = print) -> DataFrame:
    """Stream the log, decode into the typed reader, write each message as
    a line of UTF-8 text and print it on the executors' consoles with a fixed
    prefix; returns (message, console_line) per landed record."""
    run = run_dir or workspace.new_run_dir(spark, "message-text")
    _, lines = land_text(tables.stream_envelopes(spark, data_dir), lambda: load_catalog(spark, data_dir), run, prefix, sep, echo)
    return spark.read.parquet(lines).select("message", "console_line")


def archive(stream: DataFrame, run: str, trigger=None) -> str:
    out = workspace.sub(run, "archive")
    await_all(_file_sink(stream.select(*ENVELOPE_COLUMNS), out, workspace.sub(run, "checkpoints", "archive"), trigger=trigger))
    return out


def archive_raw_envelopes(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Copy the log, undecoded, into a Parquet archive that can be replayed
    as a stream; returns the archive read back."""
    run = run_dir or workspace.new_run_dir(spark, "archive")
    out = archive(tables.stream_envelopes(spark, data_dir), run)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


PartitionCode = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def write_batches(stream: DataFrame, catalog, run: str, trigger=None, code: PartitionCode | None = None, columns: str = TYPED_JSON_SCHEMA) -> str:
    """Decoded records written per micro-batch under ``batch_id=<id>``.

    ``code`` runs on each partition of a batch: it gets the records (id, message) and gives what is
    to be written, in ``columns``.  What it gives is committed for the whole batch at once, so a
    failure in any partition leaves nothing, and the batch is run again.
    """
    out = workspace.sub(run, "batches")

    def write(rows: DataFrame, folder: str) -> None:
        rows = rows if code is None else rows.mapInArrow(code, columns)
        rows.write.mode("overwrite").parquet(workspace.sub(out, folder))

    land_decoded(stream, catalog, TYPED_READER, _typed_fields, run, "batches", write, trigger)
    return out


def foreach_batch_idempotent(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None, code: PartitionCode | None = None,
                             columns: str = TYPED_JSON_SCHEMA) -> DataFrame:
    """Run the caller's ``code`` on each partition of each micro-batch of decoded
    records, writing what it gives to the batch's own folder so a replayed batch
    replaces its output; returns every batch's rows with their batch id.
    Without ``code`` the records are written as they are."""
    run = run_dir or workspace.new_run_dir(spark, "foreach-batch")
    out = write_batches(tables.stream_envelopes(spark, data_dir, max_files_per_trigger), lambda: load_catalog(spark, data_dir), run, code=code, columns=columns)
    return spark.read.parquet(out).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def republish(stream: DataFrame, catalog, reader_id: int, topic: str, partitions: int, run: str, trigger=None,
              kafka_servers: str | None = None) -> tuple[str, str]:
    """Publish a stream's records on ``topic`` under one schema; returns the
    folders of what was published and of what could not be.

    Without ``kafka_servers`` each micro-batch has its own folder, which a
    replay replaces.  A topic may get a replayed batch's records twice, as from
    any Kafka sink of Spark.
    """
    out, quarantine = workspace.sub(run, "published"), workspace.sub(run, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = retyped_records(batch, _current(catalog), reader_id, topic, partitions).persist()
        folder = f"batch_id={batch_id}"
        publish(rows.where(F.col("reason").isNull()).drop("reason"), workspace.sub(out, folder), kafka_servers=kafka_servers, mode="overwrite")
        refused = rows.where(F.col("reason").isNotNull()).select("source_partition", "source_offset", "reason")
        refused.write.mode("overwrite").parquet(workspace.sub(quarantine, folder))
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", workspace.sub(run, "checkpoints", "published"))
    await_all(_start(writer, trigger))
    return out, quarantine


def republish_topic_stream(spark: SparkSession, data_dir: str, source: str = "topic", target: str = "evolved", run_dir: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Stream one topic and publish its records on another under that topic's
    latest schema, string ids turned into numbers, so that typed consumers can
    read them; returns what was published.

    Runs once over what is there; with ``trigger={"processingTime": "30 seconds"}``
    it goes on until it is stopped."""
    configs = tables.read_topic_configs(spark, data_dir)
    reader = latest_reader_id(load_catalog(spark, data_dir), configs, target)
    run = run_dir or workspace.new_run_dir(spark, "republish")
    stream = tables.stream_envelopes(spark, data_dir).where(F.col("topic") == source)
    out, _ = republish(stream, lambda: load_catalog(spark, data_dir), reader, target, topic_partitions(configs, target), run, trigger)
    return spark.read.parquet(out).drop("batch_id")


# ---------------------------------------------------------------------------
# Streaming aggregates.
#
# The exact jobs keep every position seen (to drop redelivered copies that
# may arrive at any time) and every window's count in the state store; use
# the RocksDB state store provider for large state.  Each micro-batch emits
# the windows it changed; they are written under the batch id, and the
# current value of a window is the one from its latest batch.

def _changelog_sink(df: DataFrame, run: str, name: str, trigger=None) -> tuple[StreamingQuery, str]:
    out = workspace.sub(run, name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(workspace.sub(out, f"batch_id={batch_id}"))

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", workspace.sub(run, "checkpoints", name)
    )
    return _start(writer, trigger), out


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current value of each key in a changelog: its row of the latest batch."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def drop_copies(stream: DataFrame, copy_horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies of a log position from a stream.

    Without ``copy_horizon`` every position seen is kept in the state store,
    so a copy arriving at any time is dropped (exact, state grows with the
    log).  With a horizon such as ``"3 days"``, copies are dropped when they
    arrive within that much event time of the first occurrence, and state
    older than the watermark is evicted, which bounds the state.
    """
    if copy_horizon is None:
        return stream.dropDuplicates(POSITION)
    return stream.withWatermark("timestamp", copy_horizon).dropDuplicatesWithinWatermark(POSITION)


def minute_counts(stream: DataFrame, run: str, trigger=None, copy_horizon: str | None = None) -> str:
    deduped = drop_copies(stream.select(*POSITION, "timestamp"), copy_horizon)
    counts = deduped.groupBy("topic", F.window("timestamp", "1 minute").alias("w")).agg(F.count("*").alias("records"))
    counts = counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    q, out = _changelog_sink(counts, run, "minute_counts", trigger)
    await_all(q)
    return out


def minute_counts_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Records per topic in one-minute windows of record time, maintained as
    the log streams in, every row counted however late; returns the final
    counts."""
    run = run_dir or workspace.new_run_dir(spark, "minute-counts")
    out = minute_counts(tables.stream_envelopes(spark, data_dir), run)
    return latest_per_key(spark.read.parquet(out), ["topic", "window_start"])


DEFAULT_WATERMARK = "10 minutes"


def minute_counts_watermarked(stream: DataFrame, run: str, delay: str = DEFAULT_WATERMARK, trigger=None) -> str:
    """Windows are emitted once, when the watermark passes their end; rows
    arriving after that are dropped, and state for closed windows (and for
    the positions seen in them) is evicted."""
    marked = stream.select(*POSITION, "timestamp").withWatermark("timestamp", delay)
    deduped = marked.dropDuplicates([*POSITION, "timestamp"])
    counts = deduped.groupBy("topic", F.window("timestamp", "1 minute").alias("w")).agg(F.count("*").alias("records"))
    counts = counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")
    out = workspace.sub(run, "minute_counts")
    await_all(_file_sink(counts, out, workspace.sub(run, "checkpoints", "minute_counts"), trigger=trigger))
    return out


def minute_counts_with_watermark(spark: SparkSession, data_dir: str, delay: str = DEFAULT_WATERMARK, run_dir: str | None = None) -> DataFrame:
    """Records per topic per minute window, each window emitted once when
    the event-time watermark passes it, later rows dropped; returns the
    emitted windows."""
    run = run_dir or workspace.new_run_dir(spark, "minute-counts-watermark")
    return spark.read.parquet(minute_counts_watermarked(tables.stream_envelopes(spark, data_dir), run, delay))


def dedupe_stream(stream: DataFrame, run: str, trigger=None, copy_horizon: str | None = None) -> str:
    out = workspace.sub(run, "positions")
    deduped = drop_copies(stream, copy_horizon).select(*POSITION, "key", "value", "timestamp", "timestampType")
    await_all(_file_sink(deduped, out, workspace.sub(run, "checkpoints", "positions"), trigger=trigger))
    return out


def stream_dedupe_positions(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop redelivered copies from the log as it streams, emitting each log
    position once, even across micro-batches and restarts."""
    run = run_dir or workspace.new_run_dir(spark, "stream-dedupe")
    out = dedupe_stream(tables.stream_envelopes(spark, data_dir, max_files_per_trigger), run)
    return spark.read.parquet(out)


def error_rates(stream: DataFrame, catalog, topic_configs: DataFrame, schemas: DataFrame, run: str, trigger=None) -> str:
    with_reader = with_topic_reader(stream.where(F.col("value").isNotNull()), topic_configs, schemas)
    dec = decoding.decode(with_reader, catalog, F.col("reader_id"))
    rows = dec.df.select(*POSITION, "timestamp", dec.error.isNotNull().alias("failed")).dropDuplicates(POSITION)
    counts = rows.groupBy("topic", F.window("timestamp", "1 minute").alias("w")).agg(
        F.count("*").alias("records"), F.count(F.when(F.col("failed"), 1)).alias("errors")
    )
    counts = counts.select("topic", F.col("w.start").alias("window_start"), "records", "errors")
    q, out = _changelog_sink(counts, run, "error_rates", trigger)
    await_all(q)
    return out


def error_rate_per_minute_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per topic and minute of record time, how many records fail to decode
    under the topic's current reader schema; returns the final rates."""
    run = run_dir or workspace.new_run_dir(spark, "error-rates")
    out = error_rates(
        tables.stream_envelopes(spark, data_dir),
        load_catalog(spark, data_dir),
        tables.read_topic_configs(spark, data_dir),
        tables.read_schemas(spark, data_dir),
        run,
    )
    final = latest_per_key(spark.read.parquet(out), ["topic", "window_start"])
    return final.withColumn("error_rate", F.col("errors") / F.col("records"))


# The same results stated as DuckDB SQL (tables registered as views under their names): the
# final results equal the same work done in one batch.

ARCHIVE_RAW_ENVELOPES_SQL = """
SELECT key, value, topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, "timestampType" FROM envelopes
"""

STREAM_DEDUPE_POSITIONS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp AT TIME ZONE 'UTC' AS timestamp, "timestampType"
FROM envelopes
"""

MINUTE_COUNTS_STREAM_SQL = """
SELECT topic, date_trunc('minute', timestamp AT TIME ZONE 'UTC') AS window_start,
       date_trunc('minute', timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       count(DISTINCT (partition, "offset")) AS records
FROM envelopes GROUP BY ALL
"""
