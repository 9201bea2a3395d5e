"""What was known about an entity at which time.

An id may own a third of the log, so no window runs over all of an id's events.
Events are cut into hours; windows look inside an hour, and one row per id and
hour carries what came before into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.operators.catalog import SchemaCatalog
from framelake.operators import decoding
from framelake.operators.common import distinct_positions
from framelake.plans.decode_jobs import EVOLVED_READER, load_catalog, typed_records
from framelake.plans.log_jobs import upsert_events
from framelake.sources import tables, workspace


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", F.date_trunc("hour", "timestamp"))


def _with_neighbour(events: DataFrame, name: str, value: Column, later: bool) -> DataFrame:
    """``value`` (never null) of the id's event just before, or just after, each event."""
    towards = F.desc if later else F.asc
    nearest = F.min_by if later else F.max_by
    inside = Window.partitionBy("id", "hour").orderBy(towards("timestamp"))
    across = Window.partitionBy("id").orderBy(towards("hour"))
    hours = events.groupBy("id", "hour").agg(nearest(value, "timestamp").alias("edge"))
    carried = hours.select("id", "hour", F.lag("edge").over(across).alias("carried"))
    found = events.withColumn("inside", F.lag(value).over(inside)).join(carried, ["id", "hour"])
    return found.withColumn(name, F.coalesce("inside", "carried")).drop("inside", "carried")


def message_periods(events: DataFrame) -> DataFrame:
    """(id, message, valid_from, valid_to) from the upserts and deletes of ids.

    Of events at one moment the last by position counts.  An event that leaves
    the id's state as it was is skipped, so each one left ends the one before.
    """
    spark = events.sparkSession
    last = events.groupBy("id", "timestamp").agg(F.max(F.struct("topic", "partition", "offset", "deleted", "message")).alias("e"))
    moments = _with_hour(last.select("id", "timestamp", "e.deleted", "e.message"))
    moments = workspace.stored(spark, moments, "entity-moments")
    state = F.struct("deleted", "message")
    told = _with_neighbour(moments, "before", state, later=False)
    changes = told.where(~F.col("before").eqNullSafe(state)).drop("before")
    changes = workspace.stored(spark, changes, "entity-changes")
    periods = _with_neighbour(changes, "valid_to", F.col("timestamp"), later=True).where(~F.col("deleted"))
    return periods.select("id", "message", F.col("timestamp").alias("valid_from"), "valid_to")


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each entity's message changed over time: one row per period in
    which it held one message, open at the end if it still does."""
    return message_periods(upsert_events(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir)))


def join_as_of(left: DataFrame, right: DataFrame, rank: list[str], values: list[str]) -> DataFrame:
    """``left`` with the struct ``match``: the row of ``right`` with the same id
    that was the latest at the left row's timestamp, or null.

    Both have ``id`` and ``timestamp``.  Of rows at one moment the highest by
    ``rank`` matches.
    """
    known = F.struct("timestamp", *rank, *values)
    own = F.struct(*left.columns)
    right = _with_hour(right).select("id", "timestamp", "hour", known.alias("known"))
    both = _with_hour(left).select("id", "timestamp", "hour", own.alias("own")).unionByName(right, allowMissingColumns=True)
    inside = Window.partitionBy("id", "hour").orderBy("timestamp")  # rows of the same moment see each other
    across = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # An hour with left rows only has no knowledge of its own but needs what came before.
    hours = both.groupBy("id", "hour").agg(F.max("known").alias("known"))
    carried = hours.select("id", "hour", F.max("known").over(across).alias("carried"))
    seen = both.withColumn("inside", F.max("known").over(inside)).where(F.col("own").isNotNull())
    return seen.join(carried, ["id", "hour"]).select("own.*", F.coalesce("inside", "carried").alias("match"))


def enriched_records(env: DataFrame, catalog: SchemaCatalog, topic: str, by_topic: str) -> DataFrame:
    """Records of ``topic`` with the source and tag that ``by_topic`` had last given for their id."""
    typed = typed_records(env.where(F.col("topic") == topic), catalog, "timestamp").where(~F.col("cast_failed"))
    records = distinct_positions(typed, "timestamp", "id", "message").drop("topic")
    dec = decoding.decode(env.where(F.col("topic") == by_topic), catalog, EVOLVED_READER)
    given = dec.df.where(dec.ok).select("topic", "partition", "offset", "timestamp", *[dec.field(n).alias(n) for n in ("id", "source", "tag")])
    given = distinct_positions(given, "timestamp", "id", "source", "tag")
    return join_as_of(records, given, ["partition", "offset"], ["source", "tag"]).select(
        "partition", "offset", "timestamp", "id", "message", "match.source", "match.tag", F.col("match.timestamp").alias("matched_at")
    )


def enrich_topic_as_of(spark: SparkSession, data_dir: str, topic: str = "topic", by_topic: str = "evolved") -> DataFrame:
    """Each record of one topic with the source and tag that the evolved topic
    had last given for the same id at that moment, if any."""
    return enriched_records(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), topic, by_topic)
