"""Shards of near-equal bytes that keep equal texts together.

Groups of equal texts are indivisible.  Karmarkar-Karp differencing balances
them: starting from one partial partition per group, the two with the largest
spread between their fullest and emptiest shard are combined in opposite order,
until one is left.  Groups are dealt into blocks that are differenced in
parallel; each block leaves one partial partition, and these are combined in
the same way, level by level.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.llm.store import save
from framelake.sources.tables import read_table

#: Groups, and later partial partitions, that one task combines.
BLOCK = 10_000
#: Rows that one task numbers, on average.
NUMBERED = 100_000
SHARDS = 40


def difference(partials: np.ndarray) -> np.ndarray:
    """For each row (a partial partition's bytes by part) the shard that each of its parts goes to."""
    n, k = partials.shape
    order = np.argsort(-partials, axis=1, kind="stable")
    sums = list(np.take_along_axis(partials, order, axis=1))
    heap = [(int(x[-1] - x[0]), i) for i, x in enumerate(sums)]
    heapq.heapify(heap)
    merged: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        to = np.argsort(-both, kind="stable")
        merged.append((a, b, to))
        sums[a] = sums[b] = None
        sums.append(both[to])
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    places: dict[int, np.ndarray] = {len(sums) - 1: np.arange(k)}
    for i in range(len(merged) - 1, -1, -1):
        a, b, to = merged[i]
        own = np.empty(k, np.int64)
        own[to] = places.pop(n + i)
        places[a], places[b] = own, own[::-1]
    out = np.empty((n, k), np.int64)
    for i in range(n):
        out[i, order[i]] = places[i]
    return out


def _blocks(df: DataFrame, column: str) -> DataFrame:
    n = -(-max(1, df.count()) // BLOCK)
    return df.withColumn("block", F.pmod(F.xxhash64(column), F.lit(n)))


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """(item, shard) for ``groups`` (item bigint, bytes bigint), each item once.

    An item larger than an even share has a shard almost to itself; nothing
    else about the others changes.
    """

    def first(pdf: pd.DataFrame) -> pd.DataFrame:
        single = np.zeros((len(pdf), shards), np.int64)
        single[:, 0] = pdf["bytes"]
        return pdf[["item", "block", "bytes"]].assign(part=difference(single)[:, 0])

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, row = np.unique(pdf["node"], return_inverse=True)
        sums = np.zeros((len(nodes), shards), np.int64)
        sums[row, pdf["part"]] = pdf["bytes"]
        return pdf[["node", "part", "bytes", "block"]].assign(to=difference(sums)[row, pdf["part"]])

    placed = save(_blocks(groups, "item").groupBy("block").applyInPandas(first, "item bigint, block bigint, bytes bigint, part bigint"), "balance")
    while True:
        parts = placed.groupBy(F.col("block").alias("node"), "part").agg(F.sum("bytes").alias("bytes"))
        nodes = parts.select("node").distinct().count()
        if nodes <= 1:
            return placed.select("item", F.col("part").cast("int").alias("shard"))
        level = parts.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(-(-nodes // BLOCK))))
        level = save(level.groupBy("block").applyInPandas(combine, "node bigint, part bigint, bytes bigint, block bigint, to bigint"), "balance")
        up = level.select(F.col("node").alias("_node"), F.col("part").alias("_part"), F.col("block").alias("_block"), "to")
        placed = placed.join(up, (F.col("block") == F.col("_node")) & (F.col("part") == F.col("_part"))).select("item", F.col("_block").alias("block"), "bytes", F.col("to").alias("part"))


def number_rows(df: DataFrame, within: str, by: str, total: int) -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... inside each value of ``within``.

    Each value's rows are numbered in segments, so that one with most of the
    rows is no single task's work.
    """
    cut = df.withColumn("segment", F.pmod(F.xxhash64(by, F.lit(1)), F.lit(-(-max(1, total) // NUMBERED))))
    sizes = cut.groupBy(within, "segment").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(within).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(within, "segment", before.alias("before"))
    place = F.row_number().over(Window.partitionBy(within, "segment").orderBy(by)) - 1
    return cut.withColumn("place", place).join(starts, [within, "segment"]).withColumn("slot", F.col("before") + F.col("place")).drop("segment", "place", "before")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    A row's size is its text's UTF-8 bytes plus 16 for its record header.  A
    null text counts as empty.  Equal texts share a shard.  Repeated rows, and
    rows without a doc_id, get a slot each.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = save(docs.select(F.col("doc_id").cast("bigint"), (F.length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.crc32(text)).alias("item")), "sizes")
    placed = balance(rows.groupBy("item").agg(F.sum("size").alias("bytes")), shards)
    sharded = save(rows.join(placed, "item").drop("item"), "sharded")
    return number_rows(sharded, "shard", "doc_id", sharded.count())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    shards = shard_documents(read_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))
