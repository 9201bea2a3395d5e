"""Schemas registered while a stream runs."""

import os

from compare import assert_same_rows, rows_of_spark
from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.plans.decode_jobs import nested_catalog
from framelake.sources import tables
from framelake.streaming import jobs


def test_schema_registered_between_batches(spark, sf0001, scratch):
    log = spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(tables.table_path(sf0001, "nested_log"))
    rows = [r.asDict() for r in tables.read_table(spark, sf0001, "nested_schemas").collect()]
    newest = decoding.decode(log, nested_catalog(spark, sf0001), 22).writer_id.eqNullSafe(23)
    dec = decoding.decode(log, nested_catalog(spark, sf0001), 22)
    archive = os.path.join(scratch, "log")
    for late in (False, True):
        part = dec.df.where(newest if late else ~newest).select(*tables.ENVELOPE_COLUMNS)
        part.coalesce(1).write.mode("append").parquet(archive)
    calls = []

    def registered() -> SchemaCatalog:
        calls.append(1)
        return SchemaCatalog.from_rows([r for r in rows if len(calls) > 1 or r["schema_id"] != 23])

    stream = tables.stream_envelope_archive(spark, archive, max_files_per_trigger=1)
    out = jobs.land_parcels(stream, registered, os.path.join(scratch, "run"))
    got = rows_of_spark(spark.read.parquet(out).drop("batch_id"))
    whole = dec.df.where(dec.ok).select(*tables.POSITION, "timestamp", *[dec.field(n).alias(n) for n in ("shipment_id", "receiver", "parcels")])
    assert len(calls) == 2 and got
    assert_same_rows(got, rows_of_spark(jobs.parcel_rows(whole)))
    assert_same_rows(got, rows_of_spark(jobs.land_shipment_parcels(spark, sf0001)))
