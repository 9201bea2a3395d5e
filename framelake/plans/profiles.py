"""Reports over the log: decode outcomes, schema roll-outs, throughput,
partition balance, busy keys, retention, sessions and sketches.

Every report counts log positions, so redelivered copies are dropped first,
after projecting to the handful of columns the report needs.  Per-key work
is aggregated (combined map-side) before any shuffle by key, and windows
only ever run over aggregated rows whose number per window partition is
bounded (top-k candidates, time buckets of one key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.functions.kafka import default_partition
from framelake.operators import decoding, framing
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions, with_topic_reader
from framelake.sources import tables
from framelake.sources.tables import POSITION

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_floor(ts: Column, micros: int) -> Column:
    """Timestamp truncated to a whole number of ``micros`` since the epoch."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("bigint") * micros)


def decode_outcomes(env: DataFrame, catalog: SchemaCatalog, topic_configs: DataFrame, schemas: DataFrame) -> DataFrame:
    """Per log row: frame, writer schema id and outcome under the topic's
    current reader ('tombstone', 'ok' or an error name)."""
    with_reader = with_topic_reader(env, topic_configs, schemas)
    dec = decoding.decode(with_reader, catalog, F.col("reader_id"))
    v = F.col("value")
    schema_id = F.when(dec.frame == framing.REGISTRY, framing.registry_schema_id(v)).otherwise(dec.writer_id)
    outcome = F.when(v.isNull(), F.lit("tombstone")).when(dec.error.isNull(), F.lit("ok")).otherwise(dec.error)
    return dec.df.select(
        *POSITION, "timestamp", "key", "value", dec.frame.alias("frame"), schema_id.alias("schema_id"),
        outcome.alias("outcome"),
    )


def error_summary(env: DataFrame, catalog: SchemaCatalog, topic_configs: DataFrame, schemas: DataFrame) -> DataFrame:
    rows = decode_outcomes(env, catalog, topic_configs, schemas).select(*POSITION, "frame", "schema_id", "outcome")
    return (
        distinct_positions(rows, "frame", "schema_id", "outcome")
        .groupBy("topic", "frame", "schema_id", "outcome")
        .agg(F.count("*").alias("records"))
    )


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions counted by topic, frame kind, writer schema id and
    decode outcome under each topic's current reader schema."""
    from framelake.plans.decode_jobs import load_catalog

    return error_summary(
        tables.read_envelopes(spark, data_dir),
        load_catalog(spark, data_dir),
        tables.read_topic_configs(spark, data_dir),
        tables.read_schemas(spark, data_dir),
    )


def schema_usage(env: DataFrame) -> DataFrame:
    v = F.col("value")
    rows = env.where(v.isNotNull()).select(
        *POSITION,
        utc_day(F.col("timestamp")).alias("day"),
        framing.frame_kind(v).alias("frame"),
        framing.registry_schema_id(v).alias("schema_id"),
        F.octet_length(v).cast("bigint").alias("n"),
    )
    return (
        distinct_positions(rows, "day", "frame", "schema_id", "n")
        .groupBy("topic", "day", "frame", "schema_id")
        .agg(F.count("*").alias("records"), F.sum("n").alias("value_bytes"))
    )


def schema_usage_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which writer schemas appear on each topic per UTC day, with record
    and byte counts, to follow schema roll-outs."""
    return schema_usage(tables.read_envelopes(spark, data_dir))


def partition_conflicts(env: DataFrame, topic_configs: DataFrame) -> DataFrame:
    keyed = distinct_positions(env.where(F.col("key").isNotNull()), "key")
    per_partition = keyed.groupBy("topic", "key", "partition").agg(F.count("*").alias("n"))
    per_key = per_partition.groupBy("topic", "key").agg(
        F.sort_array(F.collect_list("partition")).alias("partitions"),
        F.sum("n").alias("records"),
        F.collect_list(F.struct("partition", "n")).alias("_counts"),
    )
    conflicts = per_key.where(F.size("partitions") >= 2)
    configs = topic_configs.select("topic", F.col("partitions").alias("_parts"))
    with_parts = conflicts.join(configs, "topic", "left")
    expected = default_partition(F.col("key"), F.col("_parts"))
    out = with_parts.withColumn("expected_partition", expected)
    stray = F.aggregate(
        F.filter("_counts", lambda c: c["partition"] != F.col("expected_partition")),
        F.lit(0).cast("bigint"),
        lambda acc, c: acc + c["n"],
    )
    return out.select("topic", "key", "partitions", "records", "expected_partition", stray.alias("stray_records"))


def key_partition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys seen in more than one partition of a topic, with the partition
    the default producer would choose and how many records stray from it."""
    return partition_conflicts(tables.read_envelopes(spark, data_dir), tables.read_topic_configs(spark, data_dir))


def throughput(env: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    rows = env.select(
        *POSITION,
        utc_floor(F.col("timestamp"), bucket_micros).alias("hour"),
        F.col("value").isNull().alias("tomb"),
        F.coalesce(F.octet_length("key"), F.lit(0)).cast("bigint").alias("kb"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("vb"),
    )
    return (
        distinct_positions(rows, "hour", "tomb", "kb", "vb")
        .groupBy("topic", "hour")
        .agg(
            F.count("*").alias("records"),
            F.count(F.when(F.col("tomb"), 1)).alias("tombstones"),
            F.sum("kb").alias("key_bytes"),
            F.sum("vb").alias("value_bytes"),
        )
    )


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, tombstones and key and value bytes per topic per UTC hour
    of record timestamp."""
    return throughput(tables.read_envelopes(spark, data_dir))


def skew(env: DataFrame, topic_configs: DataFrame) -> DataFrame:
    counts = distinct_positions(env).groupBy("topic", "partition").agg(F.count("*").alias("present"))
    configs = topic_configs.select("topic", F.col("partitions").alias("_parts"))
    configured = configs.select("topic", "_parts", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("partition"))
    topics_seen = counts.select("topic").distinct()
    configured = configured.join(topics_seen, "topic", "left_semi")
    present = counts.join(configs, "topic", "inner")
    grid = configured.select("topic", "partition", "_parts").unionByName(present.select("topic", "partition", "_parts")).distinct()
    rows = grid.join(counts, ["topic", "partition"], "left").withColumn("records", F.coalesce("present", F.lit(0)).cast("bigint"))
    totals = rows.groupBy("topic").agg(F.sum("records").alias("_total"))
    rows = rows.join(totals, "topic")
    return rows.select(
        "topic",
        "partition",
        "records",
        (F.col("records") / F.col("_total")).alias("share"),
        (F.col("records") / (F.col("_total") / F.col("_parts"))).alias("ratio_to_mean"),
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly each topic's records spread over its configured
    partitions, empty partitions included."""
    return skew(tables.read_envelopes(spark, data_dir), tables.read_topic_configs(spark, data_dir))


def key_counts(env: DataFrame) -> DataFrame:
    """Distinct positions per (topic, key), null keys ignored."""
    keyed = distinct_positions(env.where(F.col("key").isNotNull()), "key")
    return keyed.groupBy("topic", "key").agg(F.count("*").alias("records"))


def top_keys(env: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest keys per topic.  The rank filter lets Spark keep only a
    partial top-k per task before the per-topic shuffle."""
    ranked = key_counts(env).withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key")))
    )
    return ranked.where(F.col("rank") <= k).select("topic", F.col("rank").cast("int"), "key", "records")


def top_keys_per_topic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the busiest keys of each topic by record count and return the
    top k (ties broken by key bytes)."""
    return top_keys(tables.read_envelopes(spark, data_dir), k)


def retention(env: DataFrame, topic_configs: DataFrame, as_of=None) -> DataFrame:
    if as_of is None:
        as_of = env.agg(F.max("timestamp")).first()[0]
    policies = topic_configs.where((F.col("cleanup_policy") == "delete") & F.col("retention_ms").isNotNull()).select(
        "topic", "retention_ms"
    )
    rows = distinct_positions(env, "timestamp").join(policies, "topic")
    cutoff = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.col("retention_ms") * 1000
    expired = F.unix_micros(F.col("timestamp")) < cutoff
    return rows.groupBy("topic", "partition").agg(
        F.count(F.when(expired, 1)).alias("expired"), F.count(F.when(~expired, 1)).alias("retained")
    )


def retention_expired_records(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per topic partition, how many records a time-based retention policy
    would already have deleted at ``as_of`` (default: the newest record)."""
    return retention(tables.read_envelopes(spark, data_dir), tables.read_topic_configs(spark, data_dir), as_of)


DEFAULT_SESSION_GAP = dt.timedelta(minutes=30)


def sessions(env: DataFrame, gap: dt.timedelta = DEFAULT_SESSION_GAP) -> DataFrame:
    """Activity sessions of each (topic, key), split by quiet gaps.

    Timestamps are cut into buckets one gap wide.  Two records in the same
    bucket are less than a gap apart, so only a bucket's first record can
    open a session, and whether it does depends only on the previous
    non-empty bucket's last record.  Rows are therefore aggregated to one
    summary per (topic, key, bucket) before any window runs, which keeps a
    hot key from piling its rows into one task.
    """
    keyed = distinct_positions(env.where(F.col("key").isNotNull()), "key", "timestamp")
    return joined_sessions(session_buckets(keyed, gap), gap)


def session_buckets(keyed: DataFrame, gap: dt.timedelta) -> DataFrame:
    """First and last timestamp and number of records per (topic, key) and stretch of time one gap wide."""
    bucket = F.floor(F.unix_micros(F.col("timestamp")) / _micros(gap)).cast("bigint")
    return keyed.withColumn("_b", bucket).groupBy("topic", "key", "_b").agg(
        F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"), F.count("*").alias("_n")
    )


def _micros(gap: dt.timedelta) -> int:
    return int(gap / dt.timedelta(microseconds=1))


def joined_sessions(buckets: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Sessions from the summaries that ``session_buckets`` makes with the same gap."""
    order = Window.partitionBy("topic", "key").orderBy("_b")
    prev_hi = F.lag("_hi").over(order)
    starts = buckets.withColumn(
        "_start",
        F.when(prev_hi.isNull() | (F.unix_micros(F.col("_lo")) - F.unix_micros(prev_hi) >= _micros(gap)), 1).otherwise(0),
    )
    numbered = starts.withColumn(
        "_session", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("topic", "key", "_session").agg(
        F.min("_lo").alias("session_start"), F.max("_hi").alias("session_end"), F.sum("_n").alias("records")
    ).select("topic", "key", "session_start", "session_end", "records")


def session_activity_per_key(spark: SparkSession, data_dir: str, gap: dt.timedelta = DEFAULT_SESSION_GAP) -> DataFrame:
    """Each key's records grouped into activity sessions separated by
    quiet gaps of at least ``gap`` of record time."""
    return sessions(tables.read_envelopes(spark, data_dir), gap)


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_KEYS_RSD = 0.01


def distinct_keys_per_day(env: DataFrame, rsd: float = DISTINCT_KEYS_RSD) -> DataFrame:
    keyed = env.where(F.col("key").isNotNull())
    return keyed.groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"), F.count("*").alias("exact_rows")
    )


def approx_distinct_keys_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys per topic per UTC day, estimated with a fixed-memory
    HyperLogLog++ sketch merged across tasks."""
    return distinct_keys_per_day(tables.read_envelopes(spark, data_dir))


# Accuracy of the quantile sketch: rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def value_size_percentiles(env: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    sized = distinct_positions(env.where(F.col("value").isNotNull()).select(*POSITION, F.octet_length("value").alias("size")), "size")
    q = F.percentile_approx(F.col("size").cast("bigint"), [0.5, 0.9, 0.99], accuracy)
    out = sized.groupBy("topic").agg(F.count("*").alias("positions"), q.alias("_q"))
    return out.select("topic", "positions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_value_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of value size per topic from a
    mergeable quantile sketch with rank error below one percent."""
    return value_size_percentiles(tables.read_envelopes(spark, data_dir))


HOT_KEY_SHARE = 0.01


def hot_keys(env: DataFrame, threshold: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys carrying at least ``threshold`` of their topic's keyed positions.

    Counts are aggregated map-side, so the shuffle holds one row per
    distinct key per task; the counts reported are exact, which is within
    any error bound.
    """
    counts = key_counts(env)
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_n"))
    joined = counts.join(totals, "topic")
    hot = joined.where(F.col("records") >= F.lit(threshold) * F.col("_n"))
    return hot.select(
        "topic", "key", F.col("records").cast("double").alias("approx_records"),
        (F.col("records") / F.col("_n")).alias("approx_share"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str, threshold: float = HOT_KEY_SHARE) -> DataFrame:
    """Heavy-hitter keys of each topic: every key with at least one percent
    of the topic's records, with its count and share."""
    return hot_keys(tables.read_envelopes(spark, data_dir), threshold)


# The same results stated as DuckDB SQL (tables registered as views under their names).

SCHEMA_USAGE_BY_TOPIC_DAY_SQL = """
WITH p AS (
  SELECT DISTINCT topic, partition, "offset", CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         hex(value) AS h, octet_length(value) AS n
  FROM envelopes WHERE value IS NOT NULL
), f AS (
  SELECT *, CASE WHEN n >= 5 AND substr(h, 1, 2) = '00' THEN 'registry'
                 WHEN n >= 10 AND substr(h, 1, 4) = 'C301' THEN 'single_object' ELSE 'none' END AS frame
  FROM p
)
SELECT topic, day, frame, CASE WHEN frame = 'registry' THEN ('0x' || substr(h, 3, 8))::BIGINT END AS schema_id,
       count(*) AS records, CAST(sum(n) AS BIGINT) AS value_bytes
FROM f GROUP BY ALL
"""

HOURLY_THROUGHPUT_SQL = """
WITH p AS (
  SELECT DISTINCT topic, partition, "offset", date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour,
         value IS NULL AS tomb, coalesce(octet_length(key), 0) AS kb, coalesce(octet_length(value), 0) AS vb
  FROM envelopes
)
SELECT topic, hour, count(*) AS records, count(*) FILTER (WHERE tomb) AS tombstones,
       CAST(sum(kb) AS BIGINT) AS key_bytes, CAST(sum(vb) AS BIGINT) AS value_bytes
FROM p GROUP BY topic, hour
"""

PARTITION_SKEW_SQL = """
WITH c AS (SELECT topic, partition, count(DISTINCT "offset") AS records FROM envelopes GROUP BY topic, partition),
t AS (SELECT topic, partitions FROM topic_configs WHERE topic IN (SELECT topic FROM c)),
grid AS (
  SELECT topic, unnest(range(partitions)) AS partition, partitions FROM t
  UNION
  SELECT c.topic, c.partition, t.partitions FROM c JOIN t ON t.topic = c.topic
),
r AS (SELECT g.topic, g.partition, g.partitions, coalesce(c.records, 0) AS records
      FROM grid g LEFT JOIN c ON c.topic = g.topic AND c.partition = g.partition),
tot AS (SELECT topic, sum(records) AS total FROM r GROUP BY topic)
SELECT r.topic, CAST(r.partition AS INTEGER) AS partition, CAST(r.records AS BIGINT) AS records,
       r.records / tot.total AS share, r.records / (tot.total / r.partitions) AS ratio_to_mean
FROM r JOIN tot ON tot.topic = r.topic
"""

TOP_KEYS_PER_TOPIC_SQL = """
WITH c AS (
  SELECT topic, key, count(DISTINCT (partition, "offset")) AS records FROM envelopes WHERE key IS NOT NULL GROUP BY topic, key
), r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM c)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, records FROM r WHERE rank <= 10
"""

RETENTION_EXPIRED_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM envelopes),
a AS (SELECT max(timestamp) AS as_of FROM envelopes),
j AS (
  SELECT p.topic, p.partition, epoch_us(p.timestamp) < epoch_us(a.as_of) - c.retention_ms * 1000 AS expired
  FROM p JOIN topic_configs c ON c.topic = p.topic AND c.cleanup_policy = 'delete' AND c.retention_ms IS NOT NULL
  CROSS JOIN a
)
SELECT topic, partition, count(*) FILTER (WHERE expired) AS expired, count(*) FILTER (WHERE NOT expired) AS retained
FROM j GROUP BY topic, partition
"""

SESSION_ACTIVITY_PER_KEY_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", key, timestamp FROM envelopes WHERE key IS NOT NULL),
o AS (SELECT *, lag(timestamp) OVER (PARTITION BY topic, key ORDER BY timestamp) AS prev FROM p),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) >= 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY topic, key ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT topic, key, min(timestamp) AT TIME ZONE 'UTC' AS session_start, max(timestamp) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS records
FROM s GROUP BY topic, key, sid
"""

APPROX_HOT_KEYS_SQL = """
WITH c AS (
  SELECT topic, key, count(DISTINCT (partition, "offset")) AS r FROM envelopes WHERE key IS NOT NULL GROUP BY topic, key
), t AS (SELECT topic, sum(r) AS n FROM c GROUP BY topic)
SELECT c.topic, c.key, CAST(c.r AS DOUBLE) AS approx_records, c.r / t.n AS approx_share
FROM c JOIN t ON t.topic = c.topic WHERE c.r >= 0.01 * t.n
"""
