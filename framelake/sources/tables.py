"""Readers for the log archive, the schema catalog and the other tables.

The log is read as Spark's Kafka source delivers it: an envelope of
``key, value, topic, partition, offset, timestamp, timestampType``.  An
archived log is a Parquet folder with that schema; it can be read as a batch
or replayed as a stream.  A live topic is read with the Kafka source, whose
rows have the same envelope.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

POSITION = ["topic", "partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived log as a batch DataFrame with the envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir, "envelopes"))


def read_envelope_archive(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet archive of envelopes at ``path`` as a batch DataFrame."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_envelope_archive(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a Parquet archive of envelopes (a file or folder) as a stream.

    New files dropped into a folder are picked up by later micro-batches,
    which makes an archive folder behave like a topic.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_envelopes(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, table: str = "envelopes") -> DataFrame:
    """The archived log ``table`` of ``data_dir`` replayed as a stream.

    The table may be one file or a folder of files.  A file stream source takes
    a plain path for a folder, but a pattern for either, so the table's path is
    given as a pattern that only it matches.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_path(data_dir, f"{table[:-1]}[{table[-1]}]"))


def stream_topic(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """A live topic through Spark's Kafka source (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(*ENVELOPE_COLUMNS)
    )


def read_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schemas")


def read_topic_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_configs")
