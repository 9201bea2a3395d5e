"""Small building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.operators.catalog import SchemaCatalog
from framelake.sources.tables import POSITION

def distinct_positions(env: DataFrame, *cols: str) -> DataFrame:
    """One row per log position (topic, partition, offset).

    Redelivered copies are equal in every column, so keeping any one of them
    is exact.  Only the requested columns travel through the shuffle, and
    the partial aggregate drops copies before it.
    """
    keep = list(dict.fromkeys([*POSITION, *cols]))
    return env.select(*keep).dropDuplicates(POSITION)


def latest_schema_per_subject(schemas: DataFrame) -> DataFrame:
    """(subject, schema_id) of each subject's highest version."""
    return schemas.groupBy("subject").agg(F.max_by("schema_id", F.struct("version", "schema_id")).alias("schema_id"))


def topic_readers(topic_configs: DataFrame, schemas: DataFrame) -> DataFrame:
    """(topic, reader_id): the latest value schema configured for each topic.

    Marked for broadcast.  Spark takes the size of a join for the product of its sides, and would
    shuffle the log by topic: a few tasks would get, and decode, all of it.
    """
    latest = latest_schema_per_subject(schemas).withColumnRenamed("subject", "value_subject")
    readers = (
        topic_configs.select("topic", "value_subject")
        .join(latest, "value_subject", "left")
        .select("topic", F.col("schema_id").cast("bigint").alias("reader_id"))
    )
    return F.broadcast(readers)


def with_topic_reader(env: DataFrame, topic_configs: DataFrame, schemas: DataFrame) -> DataFrame:
    """Attach each record's reader schema id from its topic's settings."""
    readers = topic_readers(topic_configs, schemas)
    return env.join(readers, "topic", "left")


def latest_reader_id(catalog: SchemaCatalog, topic_configs: DataFrame, topic: str) -> int:
    """Static reader for one topic: the highest version of its value subject.

    Fetched once when the job starts, as a registry client would.
    """
    row = topic_configs.where(F.col("topic") == topic).select("value_subject").limit(2).collect()
    if len(row) != 1 or row[0]["value_subject"] is None:
        raise ValueError(f"topic {topic!r} has no configured value subject")
    rid = catalog.latest(row[0]["value_subject"])
    if rid is None:
        raise ValueError(f"subject {row[0]['value_subject']!r} has no schema")
    return rid


def key_text(key: Column) -> Column:
    """Key bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(key.cast("string"))


def topic_partitions(topic_configs: DataFrame, topic: str) -> int:
    row = topic_configs.where(F.col("topic") == topic).select("partitions").limit(2).collect()
    if len(row) != 1:
        raise ValueError(f"topic {topic!r} is not configured")
    return int(row[0]["partitions"])
