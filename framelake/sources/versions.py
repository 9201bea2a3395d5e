"""Tables that runs write together, so that readers see a whole run or nothing of it.

A run writes its tables into folders of its own and then puts one small file, the
manifest, in place.  Readers look only into folders that manifests name, so a run that
fails or is repeated leaves nothing behind that anyone reads.  Files are never changed:
every earlier version can still be read, also after small files were merged.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from framelake.sources import workspace

MANIFEST = "run string, merged boolean, tables map<string,string>, columns map<string,string>"
#: Merging makes files of about this size.
FILE_BYTES = 128 << 20


class Run:
    """One run: any number of writes, which :meth:`commit` makes visible together."""

    def __init__(self, dataset: VersionedTables, name: str, merged: bool = False):
        self.dataset, self.name, self.merged = dataset, name, merged
        self.tables: dict[str, str] = {}
        self.columns: dict[str, str] = {}
        self._folder = workspace.sub(dataset.folder, "data", f"{name}-{uuid.uuid4().hex[:12]}")

    def write(self, table: str, rows: DataFrame) -> None:
        path = workspace.sub(self._folder, table)
        rows.write.parquet(path)
        self.add(table, path, rows.schema)

    def add(self, table: str, path: str, columns: StructType | None = None) -> None:
        """Take a folder that was written for this run as a part of a larger write.

        Readers find its columns in the manifest, or else have to look into its files."""
        self.tables[table] = path
        if columns is not None:
            self.columns[table] = columns.toNullable().json()

    def commit(self) -> bool:
        """False if another attempt at this run was committed before; then this one counts for nothing."""
        kind = "merged" if self.merged else "run"
        manifest = {"run": self.name, "merged": self.merged, "tables": self.tables, "columns": self.columns}
        return workspace.create_text(self.dataset.spark, workspace.sub(self.dataset.folder, "manifests", f"{kind}-{self.name}.json"), json.dumps(manifest))


class VersionedTables:
    """The tables of one folder.  Runs have names that sort in their order, such as dates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _manifests(self) -> list[dict]:
        path = workspace.sub(self.folder, "manifests")
        if not workspace.exists(self.spark, path):
            return []
        return [r.asDict() for r in self.spark.read.schema(MANIFEST).option("pathGlobFilter", "*.json").json(path).collect()]

    def runs(self) -> list[str]:
        return sorted(m["run"] for m in self._manifests() if not m["merged"])

    def begin(self, run: str) -> Run:
        return Run(self, run)

    def _folders(self, as_of: str | None) -> dict[str, list[tuple[str, str | None]]]:
        """The folders that hold each table as it was after the run ``as_of``, with their columns if the run noted them."""
        seen = [m for m in self._manifests() if as_of is None or m["run"] <= as_of]
        start = max((m["run"] for m in seen if m["merged"]), default="")
        used = [m for m in seen if (m["merged"] and m["run"] == start) or (not m["merged"] and m["run"] > start)]
        names = sorted({name for m in used for name in m["tables"]})
        return {name: [(m["tables"][name], (m["columns"] or {}).get(name)) for m in used if name in m["tables"]] for name in names}

    def read(self, as_of: str | None = None) -> dict[str, DataFrame]:
        """All tables as they were after the run ``as_of``, or as they are now.

        What is read is settled here, so the tables agree with each other whatever is committed later.
        """
        return {name: _together(self.spark, folders) for name, folders in self._folders(as_of).items()}

    def merge(self, files: int | None = None) -> bool:
        """Write each table of all runs so far anew, for this version and later ones: in ``files`` files,
        or in as many as keep each, and the task that writes it, near ``FILE_BYTES``.

        Readers that are under way keep their files, and earlier versions theirs.
        """
        runs = self.runs()
        if not runs:
            return False
        merged = Run(self, runs[-1], merged=True)
        for name, folders in self._folders(runs[-1]).items():
            size = sum(workspace.size(self.spark, path) for path, _ in folders)
            merged.write(name, _together(self.spark, folders).coalesce(files or max(1, -(-size // FILE_BYTES))))
        return merged.commit()


def _together(spark: SparkSession, folders: list[tuple[str, str | None]]) -> DataFrame:
    # Runs may have been written with different columns, so each is read with its own.
    schemas = [StructType.fromJson(json.loads(columns)) if columns else spark.read.parquet(path).schema for path, columns in folders]
    if all(s == schemas[0] for s in schemas):
        return spark.read.schema(schemas[0]).parquet(*[path for path, _ in folders])
    parts = [spark.read.schema(s).parquet(path) for s, (path, _) in zip(schemas, folders)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
