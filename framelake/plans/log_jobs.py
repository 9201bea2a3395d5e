"""Maintenance jobs over the archived log: copies, compaction, tombstones,
offset completeness, lateness and envelope checks.

Scale notes.  A single key may carry a third of a topic, and a single topic
partition may be huge, so nothing here runs a window over all rows of a key
or of a partition:

* per-key results are aggregates (``max`` of a struct ordered by offset),
  which combine map-side before the shuffle;
* scans along a partition's offsets (gaps, running maxima) cut the offsets
  into fixed-width buckets, run the window inside each bucket, and stitch
  buckets together through one summary row per bucket.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.functions.kafka import decimal_id
from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions, key_text
from framelake.sources import keyed, tables, workspace
from framelake.sources.tables import ENVELOPE_COLUMNS, POSITION

# Width of the offset buckets used to split a partition's offset scan.
OFFSET_BUCKET = 1 << 20


def dedupe(env: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical."""
    return env.dropDuplicates(POSITION).select(*POSITION, "key", "value", "timestamp", "timestampType")


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived log without redelivered copies: exactly one row per log
    position, all columns unchanged."""
    return dedupe(tables.read_envelopes(spark, data_dir))


def compact(env: DataFrame) -> DataFrame:
    """What log compaction leaves: per (topic, partition, key) the record at
    the highest offset, unless it is a tombstone."""
    latest = (
        env.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max(F.struct("offset", "value", "timestamp")).alias("last"))
    )
    return latest.where(F.col("last.value").isNotNull()).select(
        "topic", "partition", "key", "last.offset", "last.value", "last.timestamp"
    )


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log: the latest record of each key in each topic
    partition, with keys whose latest record is a tombstone dropped."""
    return compact(tables.read_envelopes(spark, data_dir))


def tombstones(env: DataFrame) -> DataFrame:
    keyed = distinct_positions(
        env.where(F.col("key").isNotNull()).select(*POSITION, "key", F.col("value").isNull().alias("deleted")),
        "key",
        "deleted",
    )
    per_key = keyed.groupBy("topic", "partition", "key").agg(
        F.max(F.struct("offset", "deleted")).alias("last"),
        F.count(F.when(~F.col("deleted"), 1)).alias("live_before"),
    )
    return per_key.where(F.col("last.deleted")).select(
        "topic", "partition", "key", F.col("last.offset").alias("tombstone_offset"), "live_before"
    )


def tombstoned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys deleted by a tombstone (their latest record has a null value),
    with the number of live records they had before it."""
    return tombstones(tables.read_envelopes(spark, data_dir))


# ---------------------------------------------------------------------------
# Latest message per entity id, merged slice by slice.

# Versions written before tables had buckets are named by their number alone.
VERSION_FOLDER = re.compile(r"v=(\d+)(?:-buckets=(\d+))?")
UPSERT_STATE_COLUMNS = ["id", "timestamp", "topic", "partition", "offset", "deleted", "message"]


def upsert_events(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Upserts (decoded records) and deletes (tombstones keyed by a decimal
    id) of entity ids, in the state table's columns."""
    dec = decoding.decode(env, catalog, 2)
    upserts = dec.df.where(dec.ok).select(
        dec.field("id").alias("id"), "timestamp", *POSITION, F.lit(False).alias("deleted"),
        dec.field("message").alias("message"),
    )
    deletes = env.where(F.col("value").isNull()).select(
        decimal_id(key_text(F.col("key"))).alias("id"), "timestamp", *POSITION, F.lit(True).alias("deleted"),
        F.lit(None).cast("string").alias("message"),
    ).where(F.col("id").isNotNull())
    return upserts.unionByName(deletes)


def merge_latest(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """Merge events into the per-id state: the event last in
    (timestamp, topic, partition, offset) order wins.

    Deletes stay in the state as markers so that merging slices in any
    order, or a slice twice, gives the same table.  The events are
    aggregated first, so a hot id is combined map-side, and then joined: a
    state that is laid out by id is not shuffled.
    """
    row = F.struct(*UPSERT_STATE_COLUMNS[1:])
    last = events.groupBy("id").agg(F.max(row).alias("new"))
    if state is None:
        return last.select("id", "new.*")
    # Stored first, as the planner would trace the join's key back through the whole decode.
    last = workspace.stored(events.sparkSession, last, "upsert-slice")
    both = state.select("id", row.alias("old")).join(last, "id", "full_outer")
    return both.select("id", F.greatest("old", "new").alias("last")).select("id", "last.*")


def live_rows(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).select("id", "message", "topic", "partition", "offset", "timestamp")


def merge_slice(spark: SparkSession, table_dir: str, env_slice: DataFrame, catalog: SchemaCatalog, buckets: int | None = None) -> str:
    """Merge one slice of the log into the id-keyed table at ``table_dir``.

    Each merge writes a new version folder next to the previous ones and
    returns its path; earlier versions are left for readers in flight.  The
    table lies in buckets by id, so a merge shuffles the slice alone.
    ``buckets`` counts for a table's first version (by default the session's
    number of shuffle partitions); later ones keep it.
    """
    version, state, kept = latest_version(spark, table_dir)
    buckets = kept or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = workspace.sub(table_dir, f"v={version + 1}-buckets={buckets}")
    keyed.write(merge_latest(state, upsert_events(env_slice, catalog)), target, "id", buckets)
    return target


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, DataFrame | None, int | None]:
    """(highest version number in use, rows of the last complete version, its
    buckets).  A merge that failed leaves a number that is not used again."""
    folders = {}
    for name in workspace.names(spark, table_dir):
        if found := VERSION_FOLDER.fullmatch(name):
            folders[int(found[1])] = (workspace.sub(table_dir, name), int(found[2] or 0))
    complete = [v for v, (path, _) in folders.items() if workspace.exists(spark, workspace.sub(path, "_SUCCESS"))]
    if not complete:
        return max(folders, default=-1), None, None
    path, buckets = folders[max(complete)]
    state = keyed.read(spark, path, "id", buckets) if buckets else spark.read.parquet(path)
    return max(folders), state, buckets or None


def upsert_latest_by_id(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Maintain a table of each entity id's latest decoded message, merged
    from the log with tombstones as deletes; re-running a merged slice
    changes nothing."""
    from framelake.plans.decode_jobs import load_catalog

    table_dir = table_dir or workspace.sub(workspace.new_run_dir(spark, "upsert"), "latest_by_id")
    target = merge_slice(spark, table_dir, tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))
    return live_rows(spark.read.parquet(target))


# ---------------------------------------------------------------------------
# Partition summaries and offset scans.


def partition_summary(env: DataFrame) -> DataFrame:
    per_position = env.groupBy(*POSITION).agg(
        F.count("*").alias("n"),
        F.max(F.col("value").isNull().cast("int")).alias("tomb"),
        F.max(F.col("key").isNull().cast("int")).alias("nokey"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
    )
    return per_position.groupBy("topic", "partition").agg(
        F.count("*").alias("positions"),
        (F.sum("n") - F.count("*")).alias("copies"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("tomb").cast("bigint").alias("tombstones"),
        F.sum("nokey").cast("bigint").alias("null_keys"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: positions held, redelivered copies, offset
    range, tombstones, null keys and time range."""
    return partition_summary(tables.read_envelopes(spark, data_dir))


def _bucketed(positions: DataFrame, width: int) -> DataFrame:
    return positions.withColumn("_bucket", F.floor(F.col("offset") / F.lit(width)).cast("bigint"))


def offset_gaps(env: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of offsets missing inside each partition's range."""
    pos = _bucketed(env.select(*POSITION).dropDuplicates(POSITION), width)
    in_bucket = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    with_next = pos.withColumn("_next", F.lead("offset").over(in_bucket))
    buckets = pos.groupBy("topic", "partition", "_bucket").agg(F.min("offset").alias("_lo"))
    following = Window.partitionBy("topic", "partition").orderBy("_bucket")
    bucket_next = buckets.withColumn("_next_bucket_lo", F.lead("_lo").over(following)).select(
        "topic", "partition", "_bucket", "_next_bucket_lo"
    )
    # Only the last offset of each bucket needs the next bucket's first one.
    lasts = with_next.where(F.col("_next").isNull()).join(bucket_next, ["topic", "partition", "_bucket"], "left")
    lasts = lasts.select(*POSITION, F.col("_next_bucket_lo").alias("_next"))
    inner = with_next.where(F.col("_next").isNotNull()).select(*POSITION, "_next")
    nexts = inner.unionByName(lasts)
    gaps = nexts.where(F.col("_next") > F.col("offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing from the archive inside each topic
    partition's offset range, to check the archive's completeness."""
    return offset_gaps(tables.read_envelopes(spark, data_dir))


DEFAULT_ALLOWED_LATENESS = dt.timedelta(minutes=10)


def late_records(env: DataFrame, allowed: dt.timedelta = DEFAULT_ALLOWED_LATENESS, width: int = OFFSET_BUCKET) -> DataFrame:
    """Positions whose timestamp is more than ``allowed`` behind the largest
    timestamp seen at lower offsets of the same partition."""
    pos = _bucketed(distinct_positions(env, "timestamp"), width)
    before = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = pos.withColumn("_local_max", F.max("timestamp").over(before))
    buckets = pos.groupBy("topic", "partition", "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_carried", F.max("_bucket_max").over(earlier)).select(
        "topic", "partition", "_bucket", "_carried"
    )
    joined = local.join(carried, ["topic", "partition", "_bucket"], "left")
    prior = F.greatest("_local_max", "_carried")
    lateness = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    out = joined.select(*POSITION, "timestamp", prior.alias("prior_max_ts"), lateness.alias("lateness_us"))
    limit_us = int(allowed / dt.timedelta(microseconds=1))
    return out.where(F.col("lateness_us") > limit_us)


def late_record_report(spark: SparkSession, data_dir: str, allowed: dt.timedelta = DEFAULT_ALLOWED_LATENESS) -> DataFrame:
    """Records whose timestamp is well behind what their partition had
    already shown at lower offsets."""
    return late_records(tables.read_envelopes(spark, data_dir), allowed)


# ---------------------------------------------------------------------------
# Envelope checks.

ENVELOPE_PROBLEMS = ("unknown_topic", "partition_out_of_range", "negative_offset", "bad_timestamp_type", "conflicting_copy")


def validate_envelopes(env: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Problems of each log position against the envelope schema and the
    topic settings; positions without problems give no row."""
    # Copies are compared by hash, so that no key or value is shuffled.  The hash passes
    # over nulls; which columns are null is therefore hashed too.
    whole = F.xxhash64(*ENVELOPE_COLUMNS, *[F.col(c).isNull() for c in ENVELOPE_COLUMNS])
    per_position = env.groupBy(*POSITION).agg(
        (F.min(whole) != F.max(whole)).alias("conflict"),
        F.max((~F.coalesce(F.col("timestampType").isin(0, 1), F.lit(False))).cast("int")).alias("bad_tt"),
    )
    configs = topic_configs.select("topic", F.col("partitions").alias("_parts"))
    checked = per_position.join(configs, "topic", "left")
    problems = F.array_compact(
        F.array(
            F.when(F.col("_parts").isNull(), F.lit("unknown_topic")),
            F.when(
                F.col("_parts").isNotNull() & ~F.col("partition").between(0, F.col("_parts") - 1),
                F.lit("partition_out_of_range"),
            ),
            F.when(F.col("offset") < 0, F.lit("negative_offset")),
            F.when(F.col("bad_tt") == 1, F.lit("bad_timestamp_type")),
            F.when(F.col("conflict"), F.lit("conflicting_copy")),
        )
    )
    out = checked.select(*POSITION, problems.alias("problems"))
    return out.where(F.size("problems") > 0)


def envelope_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived log positions that break the envelope schema or the topic
    settings, each with the list of its problems."""
    return validate_envelopes(tables.read_envelopes(spark, data_dir), tables.read_topic_configs(spark, data_dir))


def split_valid_envelopes(env: DataFrame, topic_configs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trusted rows, quarantined positions with their problems)."""
    bad = validate_envelopes(env, topic_configs)
    return env.join(bad.select(*POSITION), POSITION, "left_anti"), bad


# The same results stated as DuckDB SQL (tables registered as views under their names).

DEDUPE_REDELIVERED_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp AT TIME ZONE 'UTC' AS timestamp, "timestampType"
FROM envelopes
"""

LATEST_VALUE_PER_KEY_SQL = """
SELECT topic, partition, key, "offset", value, timestamp AT TIME ZONE 'UTC' AS timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
  FROM envelopes WHERE key IS NOT NULL
) WHERE rn = 1 AND value IS NOT NULL
"""

TOMBSTONED_KEYS_SQL = """
WITH p AS (
  SELECT DISTINCT topic, partition, "offset", key, value IS NULL AS deleted FROM envelopes WHERE key IS NOT NULL
)
SELECT topic, partition, key, max("offset") AS tombstone_offset,
       count(*) FILTER (WHERE NOT deleted) AS live_before
FROM p GROUP BY topic, partition, key HAVING arg_max(deleted, "offset")
"""

PARTITION_OFFSET_SUMMARY_SQL = """
WITH p AS (
  SELECT topic, partition, "offset", count(*) AS n, bool_or(value IS NULL) AS tomb, bool_or(key IS NULL) AS nokey,
         min(timestamp) AS ts
  FROM envelopes GROUP BY topic, partition, "offset"
)
SELECT topic, partition, count(*) AS positions, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE tomb) AS tombstones, count(*) FILTER (WHERE nokey) AS null_keys,
       min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM p GROUP BY topic, partition
"""

OFFSET_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" AS o FROM envelopes),
n AS (SELECT *, lead(o) OVER (PARTITION BY topic, partition ORDER BY o) AS nx FROM p)
SELECT topic, partition, o + 1 AS gap_start, nx - 1 AS gap_end, nx - o - 1 AS missing FROM n WHERE nx > o + 1
"""

LATE_RECORD_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM envelopes),
m AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM p
)
SELECT topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, prior AT TIME ZONE 'UTC' AS prior_max_ts,
       epoch_us(prior) - epoch_us(timestamp) AS lateness_us
FROM m WHERE epoch_us(prior) - epoch_us(timestamp) > 600000000
"""

ENVELOPE_VALIDATION_SQL = """
WITH g AS (
  SELECT topic, partition, "offset",
         count(DISTINCT coalesce(hex(key), '~') || '|' || coalesce(hex(value), '~') || '|'
               || CAST(epoch_us(timestamp) AS VARCHAR) || '|' || CAST("timestampType" AS VARCHAR)) > 1 AS conflict,
         bool_or("timestampType" NOT IN (0, 1)) AS bad_tt
  FROM envelopes GROUP BY topic, partition, "offset"
), c AS (
  SELECT g.*, t.partitions FROM g LEFT JOIN topic_configs t ON t.topic = g.topic
), p AS (
  SELECT topic, partition, "offset", list_filter([
    CASE WHEN partitions IS NULL THEN 'unknown_topic' END,
    CASE WHEN partitions IS NOT NULL AND (partition < 0 OR partition > partitions - 1) THEN 'partition_out_of_range' END,
    CASE WHEN "offset" < 0 THEN 'negative_offset' END,
    CASE WHEN bad_tt THEN 'bad_timestamp_type' END,
    CASE WHEN conflict THEN 'conflicting_copy' END], lambda x: x IS NOT NULL) AS problems
  FROM c
)
SELECT * FROM p WHERE len(problems) > 0
"""
