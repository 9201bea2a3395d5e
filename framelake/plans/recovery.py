"""Finding out which schema wrote a record whose frame is missing, damaged or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.operators import decoding, framing
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions
from framelake.plans.decode_jobs import load_catalog
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION


def unread_values(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """(topic, partition, offset, value): each log position whose frame leads to no schema of the catalog."""
    lost = F.col("value").isNotNull() & decoding.frame_writer(F.col("value"), catalog).isNull()
    return distinct_positions(env.where(lost), "value")


def fitting_schemas(values: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """One row for each way in which a value can be read: its body is exactly one record of a catalog schema.

    What looks like a frame is taken off.  Other values are tried whole and without the five
    bytes that a damaged frame would take.  ``fits`` counts the ways of a value; none is preferred.
    """
    value, size = F.col("value"), F.octet_length("value")
    registry = framing.byte_at(value, 1) == framing.REGISTRY_MAGIC
    framed = F.coalesce(framing.starts_like_frame(value), F.lit(False))
    header = F.when(framed & registry, F.array(F.lit(5))).when(framed, F.array(F.lit(10))).otherwise(F.array(F.lit(0), F.lit(5)))
    read = values.select(*POSITION, "value", F.explode(header).alias("header_bytes")).where(size >= F.col("header_bytes"))
    body = F.col("value").substr(F.col("header_bytes") + 1, size)
    tried = read.select(*POSITION, "header_bytes", body.alias("body"), F.explode(F.lit(list(catalog.value_schemas)).cast("array<int>")).alias("schema_id"))
    # Each schema is tried by framing the body as its own.
    tried = tried.withColumn("value", F.concat(F.unhex(F.concat(F.lit("00"), F.lpad(F.hex("schema_id"), 8, "0"))), "body"))
    dec = decoding.decode(tried, catalog, None, strict_text=True)
    found = dec.df.where(dec.ok).select(*POSITION, "header_bytes", "schema_id", dec.writer_field("id", "string").alias("id"), dec.writer_field("message", "string").alias("message"))
    return found.withColumn("fits", F.count(F.lit(1)).over(Window.partitionBy(*POSITION)))


def recover_unknown_writers(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Recover log records whose frame is missing, damaged or unknown, by
    finding the catalog schemas that can have written their bodies; returns all fits.

    Records with one fit are stored as recovered; the other values are quarantined
    with their number of fits."""
    run = run_dir or workspace.new_run_dir(spark, "recovery")
    catalog = load_catalog(spark, data_dir)
    values = unread_values(tables.read_envelopes(spark, data_dir), catalog).persist()
    path = workspace.sub(run, "fits")
    fitting_schemas(values, catalog).write.parquet(path)
    fits = spark.read.parquet(path)
    fits.where("fits = 1").drop("fits").write.parquet(workspace.sub(run, "recovered"))
    counted = values.select(*POSITION).join(fits.select(*POSITION, "fits").distinct(), POSITION, "left")
    counted.select(*POSITION, F.coalesce("fits", F.lit(0)).alias("fits")).where("fits != 1").write.parquet(workspace.sub(run, "quarantine"))
    values.unpersist()
    return fits
