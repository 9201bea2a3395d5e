"""A counter producer that runs until it is stopped, and a consumer that lands its records meanwhile."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import topic_partitions
from framelake.plans.decode_jobs import load_catalog
from framelake.plans.publish import COUNTER_SCHEMA, framed_counters
from framelake.sources import tables, workspace
from framelake.sources.tables import ENVELOPE_COLUMNS

LANDED = "id string, message string, partition int"
BATCH_SECONDS = 0.5


def _append(rows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Add each micro-batch to ``folder`` exactly once, until stopped."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=f"{BATCH_SECONDS} seconds").start(folder)


def start_producer(spark: SparkSession, catalog: SchemaCatalog, topic: str, partitions: int, run: str, rows_per_batch: int) -> StreamingQuery:
    """Publish counter records to the archive folder ``topic`` of ``run``; a restart continues the sequence.

    A record's place in the sequence is its offset, so offsets rise within each partition.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    seq = ticks.select(F.col("value").alias("id"), "timestamp")
    records = framed_counters(seq, catalog, partitions, topic, F.col("id").alias("offset"), "timestamp", F.lit(0).alias("timestampType"))
    return _append(records.select(*ENVELOPE_COLUMNS), workspace.sub(run, "topic"), workspace.sub(run, "checkpoints", "producer"))


def start_consumer(spark: SparkSession, catalog: SchemaCatalog, run: str) -> StreamingQuery:
    """Land the decoded records of the archive folder that the producer fills."""
    dec = decoding.decode(tables.stream_envelope_archive(spark, workspace.sub(run, "topic")), catalog, COUNTER_SCHEMA)
    rows = dec.df.where(dec.ok).select(dec.field("id").alias("id"), dec.field("message").alias("message"), "partition")
    return _append(rows, workspace.sub(run, "landed"), workspace.sub(run, "checkpoints", "consumer"))


def _wait(reached: Callable[[], bool], *running: StreamingQuery) -> None:
    while not reached():
        for query in running:
            if not query.isActive:
                raise query.exception() or RuntimeError("a query stopped by itself")
        time.sleep(BATCH_SECONDS / 2)


def _rows(spark: SparkSession, folder: str, schema) -> DataFrame | None:
    """What was written to ``folder`` so far, in finished micro-batches."""
    return spark.read.schema(schema).parquet(folder) if workspace.exists(spark, workspace.sub(folder, "_spark_metadata")) else None


def round_trip(spark: SparkSession, catalog: SchemaCatalog, topic: str, partitions: int, n: int, run: str, stops: int = 1) -> DataFrame:
    """Run both sides, stop and restart them ``stops`` times on the way, until the first ``n`` records have landed."""
    published, landed = workspace.sub(run, "topic"), workspace.sub(run, "landed")

    def sent() -> int:
        rows = _rows(spark, published, tables.ENVELOPE_SCHEMA)
        return -1 if rows is None else rows.count()

    def arrived() -> int:
        rows = _rows(spark, landed, LANDED)
        return 0 if rows is None else rows.where(F.col("id").cast("bigint") < n).count()

    for k in range(1, stops + 2):
        producer = start_producer(spark, catalog, topic, partitions, run, max(1, n // (20 * (stops + 1))))
        running = [producer]
        try:
            _wait(lambda: sent() >= 0, producer)
            running.append(start_consumer(spark, catalog, run))
            goal = n * k // (2 * stops + 1)
            _wait((lambda: arrived() >= n) if k > stops else (lambda: sent() >= goal), *running)
        finally:
            for query in running:
                query.stop()
    return _rows(spark, landed, LANDED).where(F.col("id").cast("bigint") < n)


def counter_feed_round_trip(spark: SparkSession, data_dir: str, n: int = 100_000, topic: str = "topic", run_dir: str | None = None) -> DataFrame:
    """Run the counter producer and a landing consumer side by side, stop and
    restart both, and return the first ``n`` records as they landed."""
    run = run_dir or workspace.new_run_dir(spark, "counter-feed")
    partitions = topic_partitions(tables.read_topic_configs(spark, data_dir), topic)
    return round_trip(spark, load_catalog(spark, data_dir), topic, partitions, n, run)
