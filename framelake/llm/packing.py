"""Training sequences of a fixed length, filled with document pieces.

Each document's ids are cut into full sequences and a rest.  Pieces are dealt
at random into groups, and each group is packed by itself: largest piece first,
each into the first sequence with room, which a tournament tree of the free
room finds in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm import tokens
from framelake.llm.store import save
from framelake.sources.tables import read_table

SEQUENCE = 4096
#: Documents whose pieces one task packs, on average.
GROUP = 5000


def cut_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, ids) of every piece of every row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit integers.  A null text counts as
    empty; its one piece is the end id.
    """
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part, rows = batch.slice(k, 256), []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokens.tokenizer(vocabulary).encode(part["text"])):
                    for start in range(0, len(ids), size):
                        own = ids[start : start + size].tobytes()
                        rows.append((doc_id, start, len(own) // 4, zlib.crc32(own), len(ids), own))
                yield pa.record_batch([pa.array(x, kind) for x, (_, kind) in zip(zip(*rows), kinds)], [name for name, _ in kinds])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary")


def first_fit_decreasing(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in it) of each length."""
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [size] * (2 * leaves)  # a node has the larger room of its two children; the root is 1
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, size - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, documents: int, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` (unique, with gaps) and ``offset``.

    ``documents`` is how many documents the pieces come from; it sets the
    number of groups.  Each sequence's pieces lie end to end from offset 0.
    """
    groups = -(-max(1, documents) // GROUP)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "start"], kind="stable")
        bins, offsets = first_fit_decreasing(pdf["length"].to_numpy(), size)
        return pdf.drop(columns="_group").assign(sequence_id=(int(pdf["_group"].iloc[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(fit, f"{columns}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = save(cut_pieces(docs, tokens.vocabulary_path()).drop("ids"), "pieces")
    return pack(pieces, docs.count())
