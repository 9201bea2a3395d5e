"""Folders a job writes to: outputs, checkpoints and quarantines.

Jobs that land data or keep streaming state write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), read from the session.  Only
when the session names none (a local run or a test) is a private folder made
and registered as the checkpoint folder.  Every run gets fresh sub-folders,
because a new checkpoint over an old output folder would skip batches.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.master.split("[")[0] == "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="framelake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return _join(checkpoint_root(spark), "framelake", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that what uses it
    several times computes it once, also after an executor is lost."""
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def sub(path: str, *parts: str) -> str:
    return _join(path, *parts)


def _files(spark: SparkSession, path: str):
    """Hadoop's path object and the file system that holds it, so that any store works."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    at, files = _files(spark, path)
    return files.exists(at)


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files in the folder ``path``."""
    at, files = _files(spark, path)
    return files.getContentSummary(at).getLength()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if there is no such folder."""
    at, files = _files(spark, path)
    return [x.getPath().getName() for x in files.listStatus(at)] if files.exists(at) else []


def land_once(spark: SparkSession, write: Callable[[str], None], folder: str, name: str) -> None:
    """Put what ``write`` writes into the flat ``folder``, exactly once for each ``name``.

    ``write`` gets a folder that readers of ``folder`` don't see.  Only when all of it is there are the
    files moved.  A repetition after a failure writes again what was not finished, and else
    just moves the remaining files.
    """
    staged = sub(folder, "_staged", name)
    if not exists(spark, sub(staged, "_SUCCESS")):
        write(staged)
    at, files = _files(spark, staged)
    for status in files.listStatus(at):
        file = status.getPath()
        if not file.getName().startswith(("_", ".")):
            target = spark._jvm.org.apache.hadoop.fs.Path(sub(folder, f"{name}-{file.getName()}"))
            if not files.rename(file, target):
                raise OSError(f"could not move {file} to {target}")


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small file in place as a whole, unless there is one; tells whether it was put."""
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    at, files = _files(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = files.create(at)
    stream.write(bytearray(text.encode()))
    stream.close()
    target, _ = _files(spark, path)
    rename = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    try:
        # Unlike a file system's own rename, this never replaces a file.
        context.rename(files.makeQualified(at), files.makeQualified(target), spark.sparkContext._gateway.new_array(rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        files.delete(at, False)
        return False
    return True
