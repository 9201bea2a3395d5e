"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from framelake.sources.workspace import new_run_dir


def save(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage, so a table used several times is computed once, and
    gives the planner its real size, so that only small tables get broadcast.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
