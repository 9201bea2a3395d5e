"""Publishing the outbox hour by hour, and stopping when too much of an hour is refused."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.operators.catalog import SchemaCatalog
from framelake.plans.decode_jobs import load_catalog
from framelake.plans.publish import check_outbox, frame_outbox
from framelake.sources import tables, workspace
from framelake.sources.versions import VersionedTables

#: An hour may have this percentage of its rows refused.
DEFAULT_LIMIT = 10
HOUR_MICROS = 3_600_000_000


def hour_number(timestamp: Column) -> Column:
    """Hours since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(timestamp) / HOUR_MICROS)


def hourly_counts(checked: DataFrame) -> DataFrame:
    """(number, queued, refused) for each hour of checked outbox rows."""
    return checked.groupBy(hour_number(F.col("created_at")).alias("number")).agg(F.count(F.lit(1)).alias("queued"), F.count_if(~F.col("valid")).alias("refused"))


def publish_hours(outbox: DataFrame, topic_configs: DataFrame, schemas: DataFrame, catalog: SchemaCatalog, dataset: VersionedTables, limit: float = DEFAULT_LIMIT) -> DataFrame:
    """Publish the hours up to the first in which more than ``limit`` percent of the rows are refused.

    Returns (hour, queued, refused, sent, status) for every hour.  An hour's published records and its
    quarantined rows are committed together in ``dataset``, so a later run goes on with the hour that
    stopped this one, and sends nothing twice wherever it had failed.
    """
    checked = check_outbox(outbox, topic_configs)
    done = [int(x) for x in dataset.runs()]
    hours = workspace.stored(dataset.spark, hourly_counts(checked), "outbox-hours")
    waiting = hours.where(~F.col("number").isin(done))
    stop = waiting.where(100 * F.col("refused") > limit * F.col("queued")).agg(F.min("number")).first()[0]
    ready = waiting if stop is None else waiting.where(F.col("number") < stop)

    rows = checked.withColumn("number", hour_number(F.col("created_at"))).join(ready.select("number"), "number", "left_semi").persist()
    parts = {
        "published": frame_outbox(rows, catalog, topic_configs, schemas).join(rows.select("outbox_seq", "number"), "outbox_seq"),
        "quarantine": rows.where(~F.col("valid")).select("outbox_seq", "reason", "number"),
    }
    written = workspace.sub(dataset.folder, "data", f"hours-{uuid.uuid4().hex[:12]}")
    for name, part in parts.items():
        part.hint("rebalance", "number").write.partitionBy("number").parquet(workspace.sub(written, name))
    rows.unpersist()
    # One number per hour: a year has 8,760.
    for number in sorted(r["number"] for r in ready.select("number").collect()):
        run = dataset.begin(str(number))
        for name in parts:
            folder = workspace.sub(written, name, f"number={number}")
            if workspace.exists(dataset.spark, folder):
                run.add(name, folder)
        run.commit()

    later = F.lit(False) if stop is None else F.col("number") > stop
    status = F.when(F.col("number").isin(done), "sent").when(F.lit(stop is not None) & (F.col("number") == F.lit(stop)), "stopped").when(later, "waiting").otherwise("sent")
    told = hours.withColumn("status", status)
    sent = F.when(F.col("status") == "sent", F.col("queued") - F.col("refused")).otherwise(0).cast("bigint")
    return told.select(F.timestamp_seconds(F.col("number") * 3600).alias("hour"), "queued", "refused", sent.alias("sent"), "status")


def publish_outbox_gated(spark: SparkSession, data_dir: str, limit: float = DEFAULT_LIMIT, run_dir: str | None = None) -> DataFrame:
    """Publish the outbox hour by hour, count what is sent and refused, and
    stop before an hour of which too much is refused; returns the counts and
    what became of each hour."""
    dataset = VersionedTables(spark, run_dir or workspace.new_run_dir(spark, "outbox-gated"))
    return publish_hours(
        tables.read_table(spark, data_dir, "outbox"), tables.read_topic_configs(spark, data_dir), tables.read_schemas(spark, data_dir),
        load_catalog(spark, data_dir), dataset, limit,
    )
