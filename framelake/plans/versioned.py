"""The log landed in daily runs, as tables of which every version can be read."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.operators import decoding
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import distinct_positions
from framelake.plans.decode_jobs import TYPED_READER, load_catalog
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION
from framelake.sources.versions import VersionedTables

DEFAULT_AS_OF = dt.date(2026, 3, 7)


def _day(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def land_days(env: DataFrame, catalog: SchemaCatalog, dataset: VersionedTables) -> list[str]:
    """Land each log position once, as a deletion, a record or a reject, in one run per UTC day; returns the new runs.

    Days that have landed before are left alone.  All others are decoded and written together, and
    then committed one by one, each in all its tables at once.
    """
    landed = [dt.date.fromisoformat(x) for x in dataset.runs()]
    new = env.where(F.col("timestamp") >= F.lit(dt.datetime.combine(max(landed), dt.time(), dt.timezone.utc))) if landed and _gapless(landed) else env
    new = new.withColumn("run_date", _day(F.col("timestamp"))).where(~F.col("run_date").isin(landed))
    dec = decoding.decode(new, catalog, TYPED_READER)
    read = dec.df.select(*POSITION, "run_date", "key", F.col("value").isNull().alias("deleted"), dec.field("id").alias("id"), dec.field("message").alias("message"), dec.error.alias("error"))
    rows = distinct_positions(read, "run_date", "key", "deleted", "id", "message", "error").withColumn("day", F.col("run_date")).persist()
    place = ["day", "run_date", *POSITION, "key"]
    parts = {
        "deletes": rows.where("deleted").select(*place),
        "records": rows.where("not deleted and error is null").select(*place, "id", "message"),
        "rejects": rows.where("error is not null").select(*place, "error"),
    }
    written = workspace.sub(dataset.folder, "data", f"days-{uuid.uuid4().hex[:12]}")
    for name, part in parts.items():
        # Few files for a small day and several for a large one.
        part.hint("rebalance", "day").write.partitionBy("day").parquet(workspace.sub(written, name))
    rows.unpersist()
    columns = {name: part.drop("day").schema for name, part in parts.items()}
    held = {name: {dt.date.fromisoformat(x.removeprefix("day=")) for x in workspace.names(dataset.spark, workspace.sub(written, name)) if x.startswith("day=")} for name in parts}
    done = []
    for day in sorted(set().union(*held.values())):
        run = dataset.begin(day.isoformat())
        for name in parts:
            if day in held[name]:
                run.add(name, workspace.sub(written, name, f"day={day}"), columns[name])
        if run.commit():
            done.append(run.name)
    return done


def _gapless(days: list[dt.date]) -> bool:
    return (max(days) - min(days)).days + 1 == len(days)


def landed_rows(dataset: VersionedTables, as_of: dt.date | None = None) -> DataFrame:
    """All tables together, as they were after the run of ``as_of``."""
    columns = {"id": "bigint", "message": "string", "error": "string"}
    parts = []
    for name, rows in dataset.read(as_of and as_of.isoformat()).items():
        held = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
        parts.append(rows.select(F.lit(name).alias("table_name"), "run_date", *POSITION, "key", *held))
    if not parts:
        return dataset.spark.createDataFrame([], "table_name string, run_date date, topic string, partition int, offset bigint, key binary, id bigint, message string, error string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def land_versioned_tables(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Land the log in one run per day, which readers see in all tables or in
    none, merge the small files, and return the tables as they were after the
    run of ``as_of``."""
    dataset = VersionedTables(spark, out_dir or workspace.new_run_dir(spark, "versioned"))
    land_days(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir), dataset)
    dataset.merge()
    return landed_rows(dataset, as_of)
