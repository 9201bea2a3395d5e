"""Jobs over records with inner structure: snapshots of the current state, and chains of linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.operators import decoding, encoding, framing, nested
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions
from framelake.plans.decode_jobs import nested_catalog
from framelake.plans.publish import publish
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION


def read_nested_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(tables.table_path(data_dir, "nested_log"))


def latest_records(rows: DataFrame, catalog: SchemaCatalog, schema_id: int) -> DataFrame:
    """(topic, partition, key, offset, value): each key's last record, written again under ``schema_id``.

    ``rows`` are log rows that decode, and tombstones; keys whose last row is a tombstone are left out.
    Only one framed value per key and task goes through the shuffle; records are decoded after it.
    """
    keyed = rows.where("key is not null").groupBy("topic", "partition", "key")
    last = keyed.agg(F.max("offset").alias("offset"), F.max_by("value", "offset").alias("value")).where("value is not null")
    dec = decoding.decode(last, catalog, schema_id)
    names = [f["name"] for f in catalog.node(schema_id)["fields"]]
    read = dec.df.select("topic", "partition", "key", "offset", *(dec.field(n).alias(f"_{n}") for n in names))
    return read.select("topic", "partition", "key", "offset", encoding.registry_framed(catalog, schema_id, {n: F.col(f"_{n}") for n in names}).alias("value"))


def publish_shipment_snapshot(spark: SparkSession, data_dir: str, subject: str = "shipment-value", run_dir: str | None = None) -> DataFrame:
    """Publish each shipment's current state as one record under the latest
    schema of its subject, so that new consumers needn't read the whole log;
    returns what was published.  Undecodable rows are quarantined."""
    catalog = nested_catalog(spark, data_dir)
    latest = catalog.latest(subject)
    run = run_dir or workspace.new_run_dir(spark, "snapshot")
    dec = decoding.decode(read_nested_log(spark, data_dir), catalog, latest)
    rows = dec.df.select(*POSITION, "key", "value", dec.error.alias("error")).persist()
    rows.where("error is not null").select(*POSITION, "error").write.parquet(workspace.sub(run, "quarantine"))
    target = workspace.sub(run, "published")
    publish(latest_records(rows.where("error is null"), catalog, latest), target)
    rows.unpersist()
    return spark.read.parquet(target)


def decode_chains(env: DataFrame, catalog: SchemaCatalog, subject: str) -> DataFrame:
    """Linked records of ``subject`` as arrays: one row per log position whose frame names a schema of it.

    A record that may hold the next one of its type has no Spark type, but all records of
    such a chain do together: ``records`` is an array of them in the reader's fields but
    the link, or null with an ``error`` name.  Chains may have any length.
    """
    reader = catalog.node(catalog.latest(subject))
    if nested.link_of(reader) is None:
        raise ValueError(f"the records of {subject!r} are not linked to each other")
    writers = [i for i, e in catalog.value_schemas.items() if e.subject == subject]
    rows = env.withColumn("writer", decoding.frame_writer(F.col("value"), catalog)).where(F.col("writer").isin(writers))
    rows = distinct_positions(rows, "timestamp", "writer", "value").withColumn("body", framing.body(F.col("value")))
    error, records = F.lit(decoding.INCOMPATIBLE_SCHEMA), F.lit(None)
    for w in writers:
        node = catalog.node(w)
        if nested.link_of(node) is None or not catalog.can_read(w, catalog.latest(subject)):
            continue
        own = F.col("writer") == w
        rows = rows.withColumn(f"read_{w}", nested.chain_reader(node, reader)(F.when(own, F.col("body"))))
        read = F.col(f"read_{w}")
        fault = F.when(read.isNull(), decoding.MALFORMED_BODY).when(read["next"] <= F.octet_length("body"), decoding.TRAILING_BYTES)
        error = F.when(own, fault).otherwise(error)
        records = F.when(own, read["record"]).otherwise(records)
    return rows.select(*POSITION, "timestamp", error.alias("error"), records.alias("records")).withColumn("records", F.when(F.col("error").isNull(), F.col("records")))


def flatten_route_stops(spark: SparkSession, data_dir: str, subject: str = "route-value", run_dir: str | None = None) -> DataFrame:
    """Decode routes, whose stops are records that hold the next one, into one
    flat row per stop; returns the stored stops.  Undecodable routes are quarantined."""
    run = run_dir or workspace.new_run_dir(spark, "route-stops")
    routes = decode_chains(read_nested_log(spark, data_dir), nested_catalog(spark, data_dir), subject).persist()
    routes.where("error is not null").select(*POSITION, "error").write.parquet(workspace.sub(run, "quarantine"))
    stops = routes.select(*POSITION, "timestamp", F.posexplode("records").alias("place", "record"))
    target = workspace.sub(run, "stops")
    stops.select(*POSITION, "timestamp", (F.col("place") + 1).alias("stop_no"), "record.stop").write.parquet(target)
    routes.unpersist()
    return spark.read.parquet(target)
