"""Topics restored from the archive: records with new gapless offsets, and consumer positions to match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.plans.consumers import PARTITION, committed_positions, offsets_from
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION

# Offsets are numbered in stretches of 2**16, so no task sorts a whole partition.
STRETCH_BITS = 16
STRETCH = [*PARTITION, "stretch"]


def renumbered(env: DataFrame) -> DataFrame:
    """Each log position once, ``offset`` counted from 0 without gaps in its partition and the old one in ``source_offset``.

    The numbers of offsets held before each stretch are taken from positions alone.
    Whole records are then shuffled once, by ranges, so they come out in offset order.
    """
    env = env.withColumn("stretch", F.shiftright("offset", STRETCH_BITS))
    sizes = env.select(*POSITION, "stretch").distinct().groupBy(*STRETCH).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*PARTITION).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*STRETCH, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    starts = workspace.stored(env.sparkSession, starts, "stretches")
    inside = Window.partitionBy(*STRETCH).orderBy("offset")
    rows = env.join(starts, STRETCH).repartitionByRange(*STRETCH)
    ranked = rows.withColumn("place", F.dense_rank().over(inside)).withColumn("previous", F.lag("offset").over(inside))
    first = ranked.where("previous is null or previous <> offset")
    kept = [c for c in env.columns if c not in (*POSITION, "stretch")]
    return first.select(*PARTITION, (F.col("start") + F.col("place") - 1).alias("offset"), F.col("offset").alias("source_offset"), *kept)


def translated_positions(commits: DataFrame, env: DataFrame) -> DataFrame:
    """Where each consumer group reads on after the restore: the number of archived offsets below its position."""
    positions = committed_positions(commits)
    held = env.select(*POSITION).distinct()
    waiting = offsets_from(positions.where(F.col("position").isNotNull()), held)
    ends = held.groupBy(*PARTITION).agg(F.count("*").alias("all_offsets"))
    rows = positions.join(waiting, [*PARTITION, "position"], "left").join(ends, PARTITION, "left")
    below = F.coalesce("all_offsets", F.lit(0)) - F.coalesce("pending", F.lit(0))
    return rows.select("group_id", *PARTITION, F.when(F.col("position").isNotNull(), below).alias("position"))


def restore(env: DataFrame, commits: DataFrame, folder: str) -> tuple[str, str]:
    """Write the restored records and the groups' new positions; returns both folders."""
    records, positions = workspace.sub(folder, "records"), workspace.sub(folder, "positions")
    renumbered(env).write.parquet(records)
    translated_positions(commits, env).write.parquet(positions)
    return records, positions


def restore_topic_from_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restore archived topics after a loss: records get new gapless offsets in
    their old order, and each consumer group a position from which it finds the
    same unread records as before; returns the restored records."""
    folder = out_dir or workspace.new_run_dir(spark, "restore")
    records, _ = restore(tables.read_envelopes(spark, data_dir), tables.read_table(spark, data_dir, "committed_offsets"), folder)
    columns = [*POSITION, "source_offset", "key", "value", "timestamp", "timestampType"]
    return spark.read.parquet(records).select(*columns)
