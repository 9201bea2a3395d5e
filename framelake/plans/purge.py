"""Deletions carried over from the log to the landed JSON files."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelake.functions.kafka import decimal_id
from framelake.operators.catalog import SchemaCatalog
from framelake.operators.common import key_text
from framelake.plans.decode_jobs import load_catalog, typed_records
from framelake.sources import tables, workspace
from framelake.sources.tables import POSITION

LINE = ["file_path", "line_no"]


class _Members(list):
    """A JSON object as its (name, value) pairs, repeated names included."""


def _number(text: str) -> Decimal | None:
    try:
        return Decimal(text)
    except InvalidOperation:  # an exponent that no integer of 64 bits has
        return None


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def ids_of_line(line: str | None) -> list[int] | None:
    """The 64-bit integers in members named id, in any case, as numbers or text; None if the line isn't one JSON object.

    An object nested too deeply to be read counts as none.
    """
    try:
        members = json.loads(line or "", object_pairs_hook=_Members, parse_int=_number, parse_float=_number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, _Members):
        return None
    ids = set()
    for name, value in members:
        if name.lower() != "id":
            continue
        if isinstance(value, str):
            text = value.strip(" \t\n\r\f\v")
            value = _number(text) if re.fullmatch("-?[0-9]+", text) else None
        if isinstance(value, Decimal) and -(2**63) <= value < 2**63 and value == int(value):
            ids.add(int(value))
    return sorted(ids)


@F.pandas_udf(T.ArrayType(T.LongType()))
def line_ids(lines: pd.Series) -> pd.Series:
    return pd.Series([ids_of_line(x) for x in lines], dtype=object)


def deleted_ids(env: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """Ids whose last event in (timestamp, topic, partition, offset) order is a tombstone keyed by the id.

    They are stored first: filters on the id that a later join brings must not reach the decode.
    """
    written = typed_records(env, catalog, "timestamp").select("id", "timestamp", *POSITION, F.lit(False).alias("deleted"))
    gone = env.where(F.col("value").isNull()).select(decimal_id(key_text(F.col("key"))).alias("id"), "timestamp", *POSITION, F.lit(True).alias("deleted"))
    events = written.unionByName(gone)
    last = events.groupBy("id").agg(F.max_by("deleted", F.struct("timestamp", *POSITION)).alias("deleted"))
    return workspace.stored(env.sparkSession, last.where("deleted"), "deleted-ids").where("id is not null")


def line_actions(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """(file_path, line_no, action): 'remove' lines about ``deleted`` ids, 'review' what isn't one JSON object, 'keep' the rest."""
    read = lines.select(*LINE, line_ids("line").alias("ids"))
    each = read.select(*LINE, F.col("ids").isNull().alias("odd"), F.explode_outer("ids").alias("id"))
    found = each.join(deleted.select("id", "deleted"), "id", "left").groupBy(*LINE).agg(F.max("odd").alias("odd"), F.max("deleted").alias("deleted"))
    return found.select(*LINE, F.when(F.col("odd"), "review").when(F.col("deleted"), "remove").otherwise("keep").alias("action"))


def purge(lines: DataFrame, deleted: DataFrame, folder: str) -> str:
    """Write the landed files anew under ``folder`` without lines about deleted ids; returns the folder of all lines' actions.

    Each file has a folder under ``files``, whose parts hold its lines in order.  Lines to
    review stay in the files and are listed under ``review``.
    """
    spark = lines.sparkSession
    actions = workspace.sub(folder, "actions")
    line_actions(lines, deleted).write.parquet(actions)
    decided = spark.read.parquet(actions)
    kept = lines.select(*LINE, "line").join(decided.where("action = 'remove'"), LINE, "left_anti")
    ordered = kept.repartitionByRange(*LINE).sortWithinPartitions(*LINE)
    ordered.select("file_path", "line").write.partitionBy("file_path").text(workspace.sub(folder, "files"))
    decided.where("action = 'review'").select(*LINE).write.parquet(workspace.sub(folder, "review"))
    return actions


def purge_deleted_from_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove every landed JSON line about an entity that the log has deleted,
    and list the lines that can't be judged; returns what was done with each line."""
    folder = out_dir or workspace.new_run_dir(spark, "purge")
    deleted = deleted_ids(tables.read_envelopes(spark, data_dir), load_catalog(spark, data_dir))
    return spark.read.parquet(purge(tables.read_table(spark, data_dir, "json_landing"), deleted, folder))
