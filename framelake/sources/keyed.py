"""Parquet folders laid out in buckets by a key.

Joins and groupings by the key read such a folder without a shuffle.  Spark
takes the layout from its catalog, so each folder has an entry there, named
after its path; a session that doesn't know the folder yet makes the entry anew.
A folder is written once and never changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _entry(path: str) -> str:
    return f"keyed_{hashlib.md5(path.encode()).hexdigest()}"


def write(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``rows`` to the new folder ``path``."""
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(_entry(path))


def read(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The rows at ``path``, which ``write`` laid out by the same key and buckets."""
    if not spark.catalog.tableExists(_entry(path)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {_entry(path)} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(_entry(path))
