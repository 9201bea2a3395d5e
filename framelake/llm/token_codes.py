"""Token id files in which any token can be read without decoding its neighbours.

Ids are stored as directly addressable codes.  An id's lowest byte lies in the
first level; a bit per entry tells whether the id goes on in the next level,
where its next byte lies at the place given by the number of such bits before
it.  A rank directory holds that number for every 512 entries, so one read per
level finds an id.

A table has one row per segment: whole documents in ascending doc_id, about
``SEGMENT_TOKENS`` ids.  Spark writes and reads the segments as Parquet, so the
files can lie in any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from framelake.llm import tokens
from framelake.llm.store import save
from framelake.sources.tables import read_table

SEGMENT_TOKENS = 1 << 20
#: Bytes of text that one task encodes and writes, about.
TASK_BYTES = 32 << 20
_RANKED = 64  # bytes of a continuation bitmap between two entries of its rank directory

SEGMENTS = "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, levels array<binary>, more array<binary>, ranks array<binary>"
_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), *((x, pa.list_(pa.binary())) for x in ("levels", "more", "ranks"))])


def write_codes(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """(levels, continuation bitmaps, rank directories) of unsigned integers."""
    levels, more, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append((rest & 0xFF).astype(np.uint8).tobytes())
        on = rest > 0xFF
        bits = np.packbits(on, bitorder="little")
        bits = np.append(bits, np.zeros(-len(bits) % _RANKED, np.uint8))
        counts = np.bitwise_count(bits).reshape(-1, _RANKED).sum(axis=1, dtype=np.uint32)
        more.append(bits.tobytes())
        ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).tobytes())
        rest = rest[on] >> 8
        if not len(rest):
            return levels, more, ranks


def read_codes(levels: list[bytes], more: list[bytes], ranks: list[bytes], places: np.ndarray) -> np.ndarray:
    """The ids at ``places``, in any order."""
    out = np.zeros(len(places), np.uint32)
    at, own = np.asarray(places, np.int64), np.arange(len(places))
    for k, level in enumerate(levels):
        out[own] |= np.frombuffer(level, np.uint8)[at].astype(np.uint32) << np.uint32(8 * k)
        bits = np.frombuffer(more[k], np.uint8)
        on = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
        at, own = at[on], own[on]
        if not len(at):
            break
        # Set bits before a place: those up to its directory entry, then up to its byte, then in it.
        # Only the part of the bitmap that the places span is counted.
        block = at // (8 * _RANKED)
        first = block.min()
        spanned = bits[first * _RANKED : (block.max() + 1) * _RANKED]
        within = np.cumsum(np.bitwise_count(spanned).reshape(-1, _RANKED), axis=1, dtype=np.uint32)
        byte = (at >> 3) % _RANKED
        before = np.where(byte > 0, within[block - first, np.maximum(byte, 1) - 1], 0)
        partial = np.bitwise_count(bits[at >> 3] & ((1 << (at & 7)) - 1).astype(np.uint8))
        at = np.frombuffer(ranks[k], np.uint32)[block].astype(np.int64) + before + partial
    return out


def encode_segments(docs: DataFrame, vocabulary: str, partitions: int) -> DataFrame:
    """Segments of the token ids of all ``docs``, in ascending doc_id over parts and segments.

    A null text counts as empty: its only id is the end id.  Rows without a
    doc_id come first.  Repeated rows are written as often as they come.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, owners, held, n = 0, [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "segment": segment, "doc_ids": owners, "lengths": [len(x) for x in held], "n_tokens": len(ids)}
            return pa.RecordBatch.from_pylist([row | dict(zip(("levels", "more", "ranks"), write_codes(ids)))], _ARROW)

        for batch in batches:
            part, ids = batch["part"][0].as_py(), batch["doc_id"].to_pylist()
            for k in range(0, len(ids), 256):
                for owner, own in zip(ids[k : k + 256], tokens.tokenizer(vocabulary).encode(batch["text"].slice(k, 256))):
                    owners.append(owner)
                    held.append(own)
                    n += len(own)
                    if n >= SEGMENT_TOKENS:
                        yield close()
                        segment, owners, held, n = segment + 1, [], [], 0
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SEGMENTS)


def read_documents(segments: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from segments: ids as little-endian unsigned 32-bit integers, ``start`` the ids of all documents before."""
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))

    def running(column: str, w: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = parts.select("part", running("part_tokens", Window.orderBy("part")).alias("part_start"))
    sizes = segments.select("part", "segment", "n_tokens").withColumn("before", running("n_tokens", Window.partitionBy("part").orderBy("segment")))
    starts = sizes.join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("before")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x = batch.slice(row, 1).to_pylist()[0]
                lengths = np.array(x["lengths"], np.int64)
                ids = read_codes(x["levels"], x["more"], x["ranks"], np.arange(x["n_tokens"]))
                to = np.cumsum(lengths)
                own = [i.tobytes() for i in np.split(ids, to[:-1])]
                yield pa.record_batch([pa.array(x["doc_ids"], pa.int64()), pa.array(x["start"] + to - lengths), pa.array(lengths), pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return segments.join(starts, ["part", "segment"]).select("start", "doc_ids", "lengths", "n_tokens", "levels", "more", "ranks").mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_tokens(segments: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, place, id) for the single tokens that ``wanted`` names by doc_id and place, from 0.

    Only their segments are opened, and nothing else in them is decoded.  Places
    outside a document and unknown documents give no row, repeated wishes one, and a
    repeated document one for each copy.
    """
    rows = segments.select("part", "segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("n", "doc"))
    before = Window.partitionBy("part", "segment").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    documents = rows.select("part", "segment", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.lengths").alias("length"), F.coalesce(F.sum("doc.lengths").over(before), F.lit(0)).alias("first"))
    wishes = wanted.select(F.col("doc_id").cast("bigint"), F.col("place").cast("bigint")).distinct()
    found = documents.join(wishes, "doc_id").where("place >= 0 and place < length")
    # A segment's list is no longer than the segment itself.
    lists = found.groupBy("part", "segment").agg(F.collect_list("doc_id").alias("owners"), F.collect_list("place").alias("places"), F.collect_list(F.col("first") + F.col("place")).alias("at"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                ids = read_codes(x["levels"], x["more"], x["ranks"], np.array(x["at"], np.int64))
                yield pa.record_batch([pa.array(x["owners"], pa.int64()), pa.array(x["places"], pa.int64()), pa.array(ids.astype(np.int64))], ["doc_id", "place", "id"])

    return segments.join(lists, ["part", "segment"]).select("owners", "places", "at", "levels", "more", "ranks").mapInArrow(read, "doc_id bigint, place bigint, id bigint")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in token id files, read back from the files."""
    docs = read_table(spark, data_dir, "documents")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = save(encode_segments(docs, tokens.vocabulary_path(), max(1, -(-size // TASK_BYTES))), "token-ids")
    return read_documents(segments).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
