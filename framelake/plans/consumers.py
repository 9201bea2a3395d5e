"""How far consumer groups are behind the archived log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.sources import tables
from framelake.sources.tables import POSITION

PARTITION = ["topic", "partition"]
# Offsets are counted in stretches of 2**20, so no task sorts a whole partition.
STRETCH_BITS = 20


def _stretch(offset: str) -> Column:
    return F.shiftright(offset, STRETCH_BITS)


def committed_positions(commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, position): the offset of each group's last commit, which may be null."""
    last = F.max_by("offset", F.struct("committed_at", "commit_seq"))
    return commits.groupBy("group_id", *PARTITION).agg(last.alias("position"))


def offsets_from(positions: DataFrame, held: DataFrame) -> DataFrame:
    """For each (topic, partition, position) the number of offsets in ``held`` at or above the position.

    ``held`` has one row per log position.  Stretches above a position count as
    a whole; only the stretch in which it lies is looked at offset by offset.
    """
    marks = positions.select(*PARTITION, F.col("position").alias("offset")).distinct().withColumn("stretch", _stretch("offset"))
    held = held.select(*POSITION, _stretch("offset").alias("stretch"))
    stretches = held.select(*PARTITION, "stretch", F.lit(1).alias("n")).unionByName(marks.select(*PARTITION, "stretch", F.lit(0).alias("n")))
    higher = Window.partitionBy(*PARTITION).orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    above = stretches.groupBy(*PARTITION, "stretch").agg(F.sum("n").alias("n")).select(*PARTITION, "stretch", F.sum("n").over(higher).alias("above"))
    near = held.join(marks.select(*PARTITION, "stretch").distinct(), [*PARTITION, "stretch"], "left_semi").withColumn("n", F.lit(1))
    inside = Window.partitionBy(*PARTITION, "stretch").orderBy(F.desc("offset"))  # rows of equal offset count for each other
    counted = near.unionByName(marks.withColumn("n", F.lit(0))).withColumn("inside", F.sum("n").over(inside)).where("n = 0")
    return counted.join(above, [*PARTITION, "stretch"]).select(
        *PARTITION, F.col("offset").alias("position"), (F.col("inside") + F.coalesce("above", F.lit(0))).alias("pending")
    )


def consumer_lag(commits: DataFrame, env: DataFrame) -> DataFrame:
    """Position, end and distance of every partition that a group reads or should read."""
    positions = committed_positions(commits)
    held = env.select(*POSITION).distinct()
    ends = held.groupBy(*PARTITION).agg(F.max("offset").alias("latest_offset"), F.count("*").alias("all_offsets"))
    subscribed = commits.select("group_id", "topic").distinct().join(ends.select(*PARTITION), "topic")
    wanted = subscribed.select("group_id", *PARTITION).unionByName(positions.select("group_id", *PARTITION)).distinct()
    pending = offsets_from(positions.where(F.col("position").isNotNull()), held)
    rows = wanted.join(positions, ["group_id", *PARTITION], "left").join(ends, PARTITION, "left").join(pending, [*PARTITION, "position"], "left")
    unread = F.when(F.col("position").isNull(), F.col("all_offsets")).otherwise(F.col("pending"))
    return rows.select(
        "group_id", *PARTITION, "position", "latest_offset",
        (F.col("latest_offset") + 1 - F.col("position")).alias("lag"),
        F.coalesce(unread, F.lit(0)).cast("bigint").alias("pending"),
    )


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's committed position in each topic partition, how
    far it lies behind the archive's end, and how many records wait there.

    The last commit decides, even if an earlier one was higher.  Partitions of
    a group's topics on which it never committed are listed without a position."""
    return consumer_lag(tables.read_table(spark, data_dir, "committed_offsets"), tables.read_envelopes(spark, data_dir))


# The same result stated as DuckDB SQL (tables registered as views under their names).

CONSUMER_LAG_REPORT_SQL = """
WITH p AS (
  SELECT group_id, topic, partition, "offset" AS position FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at DESC, commit_seq DESC) AS rn
    FROM committed_offsets
  ) WHERE rn = 1
), e AS (SELECT DISTINCT topic, partition, "offset" AS o FROM envelopes),
w AS (
  SELECT group_id, topic, partition FROM p
  UNION SELECT p.group_id, e.topic, e.partition FROM (SELECT DISTINCT group_id, topic FROM p) p JOIN e ON e.topic = p.topic
)
SELECT w.group_id, w.topic, w.partition, any_value(p.position) AS position, max(e.o) AS latest_offset,
       max(e.o) + 1 - any_value(p.position) AS lag,
       count(e.o) FILTER (WHERE p.position IS NULL OR e.o >= p.position) AS pending
FROM w LEFT JOIN p ON p.group_id = w.group_id AND p.topic = w.topic AND p.partition = w.partition
LEFT JOIN e ON e.topic = w.topic AND e.partition = w.partition
GROUP BY w.group_id, w.topic, w.partition
"""
