"""Exact Jaccard join of word n-gram sets with a token-group matrix.

Two documents link if their sets of five-word shingles have a Jaccard similarity
of 0.8 or more.  Similar documents are put into groups.  The matrix holds which
shingles occur in which group; two groups are opened, that is their documents
compared, only if the matrix leaves room for a link between them.

No link is lost.  Linked sets share at least four fifths of the larger one, so
among the shingles with the smallest hashes, about half of each set, they still
share nearly half.  Only those enter the matrix, and of them only the ones
that another text has too, without as many of the most frequent ones as a set
can do without.  Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm import textarrays
from framelake.llm.components import components
from framelake.llm.store import save
from framelake.sources.tables import read_table

SHINGLE = 5
#: Shingles that one task compares for repeats, and that a group of documents has at most, about.
BUCKET, GROUP = 500_000, 200_000
GROUP_DOCUMENTS = 2000
#: Shingles in common up to which two groups are compared by the members that have them.
FEW = 16


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.  A text of fewer words has one, of all its words; an empty one none."""
    for first, last, data, offsets in textarrays.text_slices(texts):
        starts, ends, word = textarrays.word_borders(data, offsets)
        hashes = textarrays.word_hashes(textarrays.LOWER_ASCII[data], starts, ends)
        n = np.diff(word)
        counts = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
        to = np.cumsum(counts)
        begin = np.arange(counts.sum()) + np.repeat(word[:-1] - (to - counts), counts)
        windows = textarrays.window_hashes(hashes, begin, begin + np.repeat(np.minimum(n, SHINGLE), counts))
        for own in np.split(windows, to[:-1]):
            yield np.unique(own)


def _spare(n: np.ndarray) -> np.ndarray:
    """How many shingles beyond the necessary a set of ``n`` puts forward."""
    return (3 * n + 9) // 10


def described_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n, owner, first) of every row: its set's size, hash, and smallest shingles as 64-bit integers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, owners, firsts = [], [], []
            for own in shingle_sets(batch["text"]):
                n = len(own)
                sizes.append(n)
                owners.append(int(textarrays.mix(np.array([np.bitwise_xor.reduce(textarrays.mix(own)), np.sum(own, dtype=np.uint64) + np.uint64(n)])).sum(dtype=np.uint64).astype(np.int64)))
                firsts.append(own[: n - (4 * n + 4) // 5 + int(_spare(n))].tobytes())
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(owners, pa.int64()), pa.array(firsts, pa.binary())], ["doc_id", "n", "owner", "first"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, "doc_id bigint, n bigint, owner bigint, first binary")


def repeated_shingles(sets: DataFrame) -> DataFrame:
    """(owner, shingle, owners) of the shingles in ``first`` that several different sets put forward."""
    total = sets.agg(F.sum(F.octet_length("first"))).first()[0] or 0
    buckets = max(1, -(-total // (8 * BUCKET)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = dict(zip(batch["owner"].to_pylist(), batch["first"].to_pylist()))  # a set's copies in this batch count once
            shingles = np.frombuffer(b"".join(first.values()), np.uint64)
            owners = np.repeat(np.fromiter(first, np.int64, len(first)), [len(x) // 8 for x in first.values()])
            to = (shingles % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            found, at = np.unique(to[order], return_index=True)
            parts = [[x.tobytes() for x in np.split(y[order], at[1:])] for y in (shingles, owners)] if len(found) else [[], []]
            yield pa.record_batch([pa.array(found), pa.array(parts[0], pa.binary()), pa.array(parts[1], pa.binary())], ["bucket", "shingles", "owners"])

    def match(table: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        order = np.lexsort([owners, shingles])
        shingles, owners = shingles[order], owners[order]
        new = np.ones(len(owners), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
        shingles, owners = shingles[new], owners[new]
        _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        n = counts[inverse]
        return pa.table({"owner": owners[n > 1], "shingle": shingles[n > 1].astype(np.int64), "owners": n[n > 1]})

    dealt = sets.where("n > 0").select("owner", "first").mapInArrow(deal, "bucket bigint, shingles binary, owners binary")
    return dealt.groupBy("bucket").applyInArrow(match, "owner bigint, shingle bigint, owners bigint")


def group_sets(sets: DataFrame) -> DataFrame:
    """(owner, rep, n, shingles, grp) of the sets that can have links.

    ``rep`` is a document with the set, ``shingles`` its entries of the matrix.
    Sets that agree in their smallest repeated shingle are in one group, or in
    several of bounded size.
    """
    owners = sets.where("n > 0").groupBy("owner").agg(F.min("doc_id").alias("rep"), F.first("n").alias("n"))
    listed = repeated_shingles(sets).groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("found"))
    size = F.col("n")
    least = F.floor((3 * F.floor((4 * size + 4) / 5) + 9) / 10)  # what linked sets share at least of what they put forward
    room = (F.size("found") - least + 1).cast("int")
    kept = listed.join(owners, "owner").withColumn("room", room).where("room > 0")
    shingles = F.slice(F.col("found.shingle"), F.lit(1), F.col("room"))
    keyed = save(kept.select("owner", "rep", "n", shingles.alias("shingles"), F.array_min("found.shingle").alias("key")), "candidates")
    parts = keyed.groupBy("key").agg(F.ceil(F.greatest(F.sum("n") / GROUP, F.count(F.lit(1)) / GROUP_DOCUMENTS)).alias("parts"))
    return save(keyed.join(parts, "key").select("owner", "rep", "n", "shingles", F.xxhash64("key", F.pmod(F.xxhash64("owner"), "parts")).alias("grp")), "groups")


def _links(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Which sets of ``left`` link with which of ``right``."""
    out = np.zeros((len(left), len(right)), bool)
    union = np.unique(np.concatenate(right))
    # A set that shares less than four fifths with the whole group has no link in it.
    near = [i for i, x in enumerate(left) if 5 * np.isin(x, union, assume_unique=True).sum() >= 4 * len(x)]
    if not near:
        return out
    sizes = np.array([len(x) for x in right])
    common = np.zeros((len(near), len(right)), np.float32)
    step = max(1, (1 << 22) // (len(near) + len(right)))
    places = [[np.searchsorted(union, x[np.isin(x, union, assume_unique=True)]) for x in sets] for sets in ([left[i] for i in near], right)]
    for begin in range(0, len(union), step):
        width = min(step, len(union) - begin)
        blocks = []
        for sets in places:
            block = np.zeros((len(sets), width), np.float32)
            for row, x in enumerate(sets):
                lo, hi = np.searchsorted(x, [begin, begin + width])
                block[row, x[lo:hi] - begin] = 1
            blocks.append(block)
        common += blocks[0] @ blocks[1].T
    own = np.array([len(left[i]) for i in near])
    common = common.astype(np.int64)
    out[near] = 100 * common >= 80 * (own[:, None] + sizes[None, :] - common)
    return out


def find_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): pairs of owners that connect the same sets as all links together."""
    entries = save(groups.select("owner", "grp", F.explode("shingles").alias("shingle")), "entries")
    matrix = entries.select("grp", "shingle").distinct()
    meets = save(matrix.select("shingle", F.col("grp").alias("g")).join(matrix.select("shingle", F.col("grp").alias("h")), "shingle").where("g < h"), "meets")
    common = save(meets.groupBy("g", "h").agg(F.count(F.lit(1)).alias("common")), "common")
    members = groups.select("owner", "grp")

    def side(pairs: DataFrame, own: str) -> DataFrame:
        return pairs.withColumn("grp", F.col(own)).withColumn("first", F.lit(own == "g"))

    # Groups with little in common send only their members that have some of it.
    few = meets.join(common.where(F.col("common") <= FEW), ["g", "h"]).select("g", "h", "shingle")
    some = side(few, "g").unionByName(side(few, "h")).join(entries, ["grp", "shingle"]).select("g", "h", "first", "owner").distinct()
    many = common.where(F.col("common") > FEW).select("g", "h")
    several = groups.groupBy("grp").count().where("count > 1").select(F.col("grp").alias("g"), F.col("grp").alias("h"))
    every = side(many.unionByName(several), "g").unionByName(side(many, "h")).join(members, "grp").select("g", "h", "first", "owner")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([x.tobytes() for x in shingle_sets(batch["text"])], pa.binary())
            yield pa.record_batch([batch["owner"], own], ["owner", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("rep"), "text").join(groups.select("rep", "owner"), "rep").select("owner", "text")
    full = save(texts.mapInArrow(collect, "owner bigint, shingles binary"), "full-sets")

    def open_groups(table: pa.Table) -> pa.Table:
        owners = np.array(table["owner"].to_numpy())
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        first = np.array(table["first"].to_numpy(zero_copy_only=False), bool)
        a, b = np.flatnonzero(first), np.flatnonzero(~first)
        b = b if len(b) else a
        links = _links([sets[i] for i in a], [sets[i] for i in b])
        labels = owners.copy()
        while True:  # the smallest owner that each is connected with inside this pair of groups
            before = labels.copy()
            largest = np.iinfo(np.int64).max
            labels[a] = np.minimum(labels[a], np.where(links, labels[b][None, :], largest).min(axis=1))
            labels[b] = np.minimum(labels[b], np.where(links, labels[a][:, None], largest).min(axis=0))
            if (labels == before).all():
                break
        joined = labels != owners
        return pa.table({"a": owners[joined], "b": labels[joined]})

    return some.unionByName(every).join(full, "owner").groupBy("g", "h").applyInArrow(open_groups, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to.  A document
    without words has no links and is its own component, as are rows without a
    doc_id, whose component is null unless another document links.
    """
    sets = save(described_sets(docs), "sets")
    roots = components(find_links(docs, group_sets(sets)))
    owners = sets.where("n > 0").groupBy("owner").agg(F.min("doc_id").alias("rep"))
    rooted = save(owners.join(roots, F.col("owner") == F.col("node"), "left").select("owner", "rep", F.coalesce("root", "owner").alias("root")), "rooted")
    least = rooted.groupBy("root").agg(F.min("rep").alias("component_id"))
    named = rooted.join(least, "root").select("owner", "component_id")
    whole = sets.where("n > 0").join(named, "owner").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return whole.unionByName(sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents belong together because their wording is nearly the same."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
