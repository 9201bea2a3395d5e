"""Exact deduplication that keeps heavily copied texts out of the shuffle.

Texts are compared by the SHA-256 digest of their bytes after lower-casing A-Z.
Misra-Gries summaries find the digests that many rows share.  Their exact
counts and winners fit in a bounded table, which is broadcast so that those rows
are settled where they are read.  All other digests are grouped by an ordinary
shuffle, in which no group can then be large.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm.store import save
from framelake.sources.tables import read_table

#: Counters of a summary, and rows of the broadcast table at most.
COUNTERS = 1024


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest) of every row; a null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            found = [hashlib.sha256((x.as_py() or b"").lower()).digest() for x in texts]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(digest, "doc_id bigint, digest binary")


def _trim(counts: dict[bytes, int], counters: int) -> dict[bytes, int]:
    if len(counts) <= counters:
        return counts
    cut = int(np.partition(np.fromiter(counts.values(), np.int64), -counters - 1)[-counters - 1])
    return {k: n - cut for k, n in counts.items() if n > cut}


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, with every one that more than 2 / (counters + 1) of all rows share.

    Each partition keeps a Misra-Gries summary; the summaries' counts are added up.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            for x in batch["digest"].value_counts():
                key = x["values"].as_py()
                counts[key] = counts.get(key, 0) + x["counts"].as_py()
            counts = _trim(counts, counters)
        shared = {k: n for k, n in counts.items() if n > 0}
        yield pa.record_batch([pa.array(list(shared), pa.binary()), pa.array(list(shared.values()), pa.int64())], ["digest", "seen"])

    summed = digests.select("digest").mapInArrow(summarise, "digest binary, seen bigint").groupBy("digest").agg(F.sum("seen").alias("seen"))
    return summed.where("seen > 1").orderBy(F.desc("seen"), "digest").limit(counters).select("digest")


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs``.

    ``keep_id`` is the largest doc_id among the rows of equal text.  Rows that
    repeat a whole document, id included, share one decision.  A row without a
    doc_id is kept only if no row of its text has one.  Other columns of
    ``docs`` are not read.
    """
    digests = save(text_digests(docs), "digests")
    winner = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = F.broadcast(frequent_digests(digests, counters))
    heavy = F.broadcast(save(digests.join(candidates, "digest").groupBy("digest").agg(*winner), "heavy"))
    rest = digests.join(heavy, "digest", "left_anti")
    settled = digests.join(heavy, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*winner), "digest"))
    return settled.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`copy_groups` keeps, with all their columns; one of each row that comes twice."""
    kept = copy_groups(docs).where("kept").groupBy(F.col("doc_id").alias("_kept")).agg(F.count(F.lit(1)).alias("_n"))
    kept = save(kept, "kept-ids")
    own = docs["doc_id"].eqNullSafe(F.col("_kept"))
    once = docs.join(kept.where("_n = 1"), own, "left_semi")
    # Few ids come twice, so only their texts are shuffled.
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    repeated = docs.join(kept.where("_n > 1"), own, "left_semi").withColumn("_text", lower).dropDuplicates(["doc_id", "_text"]).drop("_text")
    return once.unionByName(repeated)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    groups = copy_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
