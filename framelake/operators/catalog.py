"""The schema catalog: which writer schemas exist and how they relate.

A registry holds schemas by id under subjects, each with versions.  Jobs read
the catalog table once while planning, as a registry client would fetch
schemas at start-up, and turn it into column expressions.  The catalog is
metadata, not data: its size is checked before it is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from framelake.functions import avro_schema

# Subjects named "<topic>-key" hold key schemas, never value records.
KEY_SUBJECT_SUFFIX = "-key"


@dataclass(frozen=True)
class SchemaEntry:
    schema_id: int
    subject: str
    version: int
    schema_json: str
    node: Any = field(compare=False)
    fingerprint: bytes = field(compare=False)

    @property
    def is_record(self) -> bool:
        return isinstance(self.node, dict) and self.node.get("type") == "record"

    @property
    def fingerprint_hex(self) -> str:
        return self.fingerprint.hex().upper()

    @property
    def fields(self) -> list[dict]:
        return self.node["fields"] if self.is_record else []


class SchemaCatalog:
    """Schemas by id, with the lookups a decoder needs."""

    def __init__(self, entries: list[SchemaEntry]):
        self.entries = {e.schema_id: e for e in entries}

    @classmethod
    def from_rows(cls, rows) -> "SchemaCatalog":
        entries = []
        for r in rows:
            node = avro_schema.parse(r["schema_json"])
            fp = avro_schema.schema_fingerprint(r["schema_json"])
            entries.append(SchemaEntry(int(r["schema_id"]), r["subject"], int(r["version"]), r["schema_json"], node, fp))
        return cls(entries)

    @classmethod
    def from_table(cls, schemas: DataFrame) -> "SchemaCatalog":
        rows = schemas.select("schema_id", "subject", "version", "schema_json").collect()
        return cls.from_rows([r.asDict() for r in rows])

    @property
    def value_schemas(self) -> dict[int, SchemaEntry]:
        """Record schemas a value frame may name (key subjects excluded)."""
        return {
            i: e
            for i, e in sorted(self.entries.items())
            if e.is_record and not e.subject.endswith(KEY_SUBJECT_SUFFIX)
        }

    def by_fingerprint(self) -> dict[str, int]:
        """Fingerprint hex (wire order) -> schema id, for value schemas."""
        out: dict[str, int] = {}
        for i, e in self.value_schemas.items():
            out.setdefault(e.fingerprint_hex, i)
        return out

    def latest(self, subject: str) -> int | None:
        """Id of the highest version registered under ``subject``."""
        candidates = [e for e in self.entries.values() if e.subject == subject]
        if not candidates:
            return None
        return max(candidates, key=lambda e: (e.version, e.schema_id)).schema_id

    def can_read(self, writer_id: int, reader_id: int) -> bool:
        w, r = self.entries.get(writer_id), self.entries.get(reader_id)
        if w is None or r is None:
            return False
        return avro_schema.can_read(w.node, r.node)

    def readers_of(self, writer_id: int) -> list[int]:
        return [r for r in self.value_schemas if self.can_read(writer_id, r)]

    def node(self, schema_id: int) -> dict:
        return self.entries[schema_id].node
