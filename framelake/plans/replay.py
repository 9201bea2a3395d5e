"""Unread records of consumer groups, read from the archive in batches that record how far each group got.

A batch's records and the groups' new positions become visible together, by one
manifest.  A run that is stopped anywhere therefore goes on at the exact offset, and
no group gets a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions
from framelake.plans.consumers import PARTITION, committed_positions
from framelake.plans.decode_jobs import TYPED_READER, load_catalog
from framelake.plans.restore import renumbered
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION
from framelake.sources.versions import VersionedTables

READER = ["group_id", *PARTITION]
UNREAD = "group_id string, topic string, partition int, offset bigint, timestamp timestamp, key binary, id bigint, message string, error string"


def reading_positions(commits: DataFrame, dataset: VersionedTables) -> DataFrame:
    """Where each group reads on: after what it got in earlier batches, or else at its last commit.

    Partitions without a position are left out, as a group without one starts at the end.
    """
    starts = committed_positions(commits).where(F.col("position").isNotNull())
    recorded = dataset.read().get("positions")
    if recorded is None:
        return starts
    reached = recorded.groupBy(*READER).agg(F.max("position").alias("reached"))
    return starts.join(reached, READER, "left").select(*READER, F.coalesce("reached", "position").alias("position"))


def batch_bounds(env: DataFrame, positions: DataFrame, limit: int | None) -> DataFrame:
    """(topic, partition, batch, first, last): the offsets that each batch reads of each partition.

    Only partitions with something to read have rows.  A batch holds ``limit`` log records at
    most, shared equally among these partitions, but at least one of each.
    """
    lowest = positions.groupBy(*PARTITION).agg(F.min("position").alias("lowest"))
    unread = env.select(*POSITION).join(lowest, PARTITION).where("offset >= lowest").select(*POSITION)
    if limit is None:
        return unread.groupBy(*PARTITION).agg(F.lit(0).cast("bigint").alias("batch"), F.min("offset").alias("first"), F.max("offset").alias("last"))
    share = max(1, limit // max(1, unread.select(*PARTITION).distinct().count()))
    batch = F.floor(F.col("offset") / share).alias("batch")
    return renumbered(unread).groupBy(*PARTITION, batch).agg(F.min("source_offset").alias("first"), F.max("source_offset").alias("last"))


def read_batch(env: DataFrame, catalog: SchemaCatalog, positions: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each group's unread records within ``bounds``, decoded once for all groups."""
    edges = bounds.agg(F.min("first"), F.max("last")).first()
    near = env.where(F.col("offset").between(*edges))  # reaches the scan
    wanted = near.join(bounds, PARTITION).where("offset between first and last").select(*env.columns)
    dec = decoding.decode(wanted, catalog, TYPED_READER)
    present = F.col("value").isNotNull()
    read = {"id": dec.field("id"), "message": dec.field("message"), "error": dec.error}
    rows = dec.df.select(*POSITION, "timestamp", "key", *[F.when(present, c).alias(name) for name, c in read.items()])
    once = distinct_positions(rows, "timestamp", "key", *read)
    return once.join(positions, PARTITION).where("offset >= position").select("group_id", *POSITION, "timestamp", "key", *read)


def replay(env: DataFrame, commits: DataFrame, catalog: SchemaCatalog, dataset: VersionedTables, limit: int | None = None, most_batches: int | None = None) -> int:
    """Give every group what it has not read yet, up to the archive's end now; returns the number of batches.

    With ``most_batches`` it stops after so many, and the next run goes on from there.
    """
    spark = dataset.spark
    positions = workspace.stored(spark, reading_positions(commits, dataset), "positions")
    bounds = workspace.stored(spark, batch_bounds(env, positions, limit), "bounds")
    last = bounds.agg(F.max("batch")).first()[0]
    batches = 0 if last is None else last + 1
    batches = batches if most_batches is None else min(batches, most_batches)
    done = len(dataset.runs())
    for k in range(batches):
        part = bounds.where(F.col("batch") == k)
        run = dataset.begin(f"{done + k:012d}")
        run.write("records", read_batch(env, catalog, positions, part))
        reached = F.greatest("position", F.col("last") + 1).alias("position")
        run.write("positions", positions.join(part, PARTITION).select(*READER, reached))
        if not run.commit():
            raise RuntimeError("another run is replaying into the same folder")
    return batches


def replay_unread_records(spark: SparkSession, data_dir: str, limit: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Every consumer group's unread records, decoded, from its committed
    position in each partition to the archive's end.

    ``limit`` bounds the log records per batch.  A repeated run with the same
    ``out_dir`` adds only what has arrived since."""
    dataset = VersionedTables(spark, out_dir or workspace.new_run_dir(spark, "replay"))
    replay(tables.read_envelopes(spark, data_dir), tables.read_table(spark, data_dir, "committed_offsets"), load_catalog(spark, data_dir), dataset, limit)
    return dataset.read().get("records", spark.createDataFrame([], UNREAD))
