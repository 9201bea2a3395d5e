"""Removal of long passages that occur more than once, found with suffix trees.

A passage of ``PASSAGE`` words repeats if two suffixes of the corpus agree in
their first ``PASSAGE`` words, that is, share a node of that depth in the suffix tree.  The
tree is built in parts.  A suffix's part is set by a prefix of variable length:
it runs to the end of the suffix's smallest ``SEED``-word seed within the passage
length, by hash.  Neighbouring suffixes mostly share that seed, so they travel
together as one run of words.  Suffixes whose seed occurs only once are leaves
and go nowhere.  A seed with more suffixes than one task should build a tree of
is heavy: the prefixes of its suffixes are lengthened to the whole passage, so
that they part by the words around the seed.

Each task builds the trees of its suffixes level by level: a node of depth 2d
is a pair of nodes of depth d.  Nodes of depth ``PASSAGE`` with two or more
suffixes are the repeats.  Words stand in the trees as ``CODE_BYTES``-byte hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm import textarrays
from framelake.llm.store import save
from framelake.sources.tables import read_table

PASSAGE = 35
SEED = 8
CODE_BYTES = 5
#: Seeds that one task counts, and suffixes in the trees that one task builds, about.
SEEDS, SUFFIXES = 500_000, 250_000


def suffix_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of ``texts``: first row, word hashes, first word of each text, and of each run its text, first word in it, suffixes, seed, and whether it may repeat in itself."""
    span = PASSAGE - SEED + 1
    for row, _, data, offsets in textarrays.text_slices(texts):
        starts, ends, first = textarrays.word_borders(data, offsets)
        if len(starts) < PASSAGE:
            continue  # no text of the slice has a whole passage
        words = textarrays.word_hashes(data, starts, ends)
        at = np.arange(len(words) - SEED + 1)
        seeds = textarrays.window_hashes(words, at, at + SEED)
        least, width = seeds, 1
        while 2 * width <= span:
            least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        whole = np.flatnonzero(owner[: len(least)] == owner[PASSAGE - 1 : PASSAGE - 1 + len(least)])
        new = np.ones(len(whole), bool)
        new[1:] = (least[whole[1:]] != least[whole[:-1]]) | (whole[1:] != whole[:-1] + 1)
        begin = np.flatnonzero(new)
        counts = np.diff(np.append(begin, len(whole)))
        begin = whole[begin]
        again = np.zeros(len(seeds) + 1, np.int64)
        for k in range(1, span):
            again[1 : len(seeds) - k + 1] |= seeds[:-k] == seeds[k:]
        again = np.cumsum(again)
        itself = (counts > span) | (again[np.minimum(begin + counts + span - 1, len(seeds))] > again[begin])
        yield row, words, first, owner[begin], begin - first[owner[begin]], counts, least[begin], itself


def _deal(to: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Buckets, and for each column the bytes that go to each."""
    order = np.argsort(to, kind="stable")
    found, at = np.unique(to[order], return_index=True)
    return found, [[x.tobytes() for x in np.split(y[order], at[1:])] if len(found) else [] for y in columns]


_DEALT = "bucket bigint, keys binary, owners binary, begins binary, suffixes binary"


def _deal_keys(keys: np.ndarray, owners: np.ndarray, begins: np.ndarray, suffixes: np.ndarray, itself: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places (text, first word) by the bucket of their key, each standing for a number of suffixes."""
    _, at, inverse, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    # What repeats here is known: it is marked by key 0 and spread out; one of each goes, twice, to its key's bucket.
    known = (n[inverse] > 1) | itself
    one = at[n > 1]
    more = np.concatenate([one, np.flatnonzero(itself & (n[inverse] == 1)), np.flatnonzero(~known)])
    every = np.concatenate([np.flatnonzero(known), one, more])
    spread = int(known.sum())
    sent = np.concatenate([np.zeros(spread, np.uint64), keys[every[spread:]]])
    total = np.bincount(inverse, suffixes, len(n)).astype(np.int64)
    stands = np.concatenate([np.zeros(spread + len(one), np.int64), total[inverse[more]]])
    to = np.concatenate([textarrays.mix(owners[known].astype(np.uint64)), sent[spread:]]) % np.uint64(buckets)
    found, parts = _deal(to.astype(np.int64), [sent, owners[every], begins[every].astype(np.int32), stands.astype(np.int32)])
    return pa.record_batch([pa.array(found), *(pa.array(x, pa.binary()) for x in parts)], ["bucket", "keys", "owners", "begins", "suffixes"])


def _places_of_repeats(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts and first words of keys that occur more than once, and all keys with their suffixes."""
    keys, owners, begins, suffixes = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("owners", np.int64), ("begins", np.int32), ("suffixes", np.int32)))
    own, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
    again = (n[inverse] > 1) | (keys == 0)
    return owners[again], begins[again], own, np.bincount(inverse, suffixes, len(own))


def repeated_runs(docs: DataFrame, buckets: int, most: int = SUFFIXES) -> DataFrame:
    """(doc_id, begin, heavy): the first words of runs whose seed occurs more than once.

    Seeds of more than ``most`` suffixes have a row of their own, in ``heavy``.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, _, _, owner, begin, counts, seeds, itself in suffix_runs(batch["text"]):
                yield _deal_keys(seeds, ids[row + owner].astype(np.int64), begin, counts, itself, buckets)

    def count(table: pa.Table) -> pa.Table:
        owners, begins, seeds, suffixes = _places_of_repeats(table)
        heavy = seeds[suffixes > most].view(np.int64)
        place, seed = np.arange(len(owners) + len(heavy)) >= len(owners), np.concatenate([np.zeros(len(owners), np.int64), heavy])
        owners, begins = np.append(owners, np.zeros(len(heavy), np.int64)), np.append(begins, np.zeros(len(heavy), np.int32))
        return pa.table({"doc_id": pa.array(owners, mask=place), "begin": pa.array(begins, mask=place), "heavy": pa.array(seed, mask=~place)})

    return docs.mapInArrow(send, _DEALT).groupBy("bucket").applyInArrow(count, "doc_id bigint, begin int, heavy bigint")


def _wanted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes, and of each run named in ``begins`` its doc_id, first word in the text and among the hashes, suffixes and seed."""
    for batch in batches:
        ids, wanted = batch["doc_id"].to_numpy(zero_copy_only=False), batch["begins"]
        for row, words, first, owner, begin, counts, seeds, _ in suffix_runs(batch["text"]):
            mine = wanted.slice(row, len(first) - 1)
            at = first[np.repeat(np.arange(len(mine)), mine.value_lengths().to_numpy())] + mine.flatten().to_numpy()
            start = first[owner] + begin
            chosen = np.isin(start, at)
            yield words, ids[row + owner[chosen]].astype(np.int64), begin[chosen], start[chosen], counts[chosen], seeds[chosen]


def repeats_of_heavy_seeds(texts: DataFrame, buckets: int, heavy: np.ndarray) -> DataFrame:
    """As ``repeated_suffixes``, for the runs whose seed is in ``heavy``: their suffixes are dealt by whole passage."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, owners, begin, start, counts, seeds in _wanted_runs(batches):
            chosen = np.isin(seeds, heavy)
            n = counts[chosen]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(start[chosen], n) + step
            passages = textarrays.window_hashes(words, at, at + PASSAGE)
            yield _deal_keys(passages, np.repeat(owners[chosen], n), np.repeat(begin[chosen], n) + step, np.ones(len(at), np.int64), np.zeros(len(at), bool), buckets)

    def join(table: pa.Table) -> pa.Table:
        owners, begins, _, _ = _places_of_repeats(table)
        order = np.lexsort((begins, owners))
        owners, begins = owners[order], begins[order]
        new = np.ones(len(owners), bool)
        # A place may be named twice, as known and as the one that was sent.
        new[1:] = (owners[1:] != owners[:-1]) | (begins[1:] > begins[:-1] + 1)
        at = np.flatnonzero(new)
        ends = np.append(at[1:], len(owners)) - 1
        flags = [b"\1" * n for n in (begins[ends] - begins[at] + 1).tolist()] if len(at) else []
        return pa.table({"doc_id": owners[at], "begin": begins[at], "repeats": pa.array(flags, pa.binary())})

    return texts.mapInArrow(send, _DEALT).groupBy("bucket").applyInArrow(join, "doc_id bigint, begin int, repeats binary")


def deep_nodes(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which words of the runs ``words`` (each as long as ``lengths`` says) begin a passage that begins elsewhere too."""
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
    node, depth = np.unique(words, return_inverse=True)[1], 1
    while depth < PASSAGE:
        step = min(depth, PASSAGE - depth)
        own = np.flatnonzero(left >= depth + step)
        pairs = node[own] * (len(words) + 1) + node[own + step]
        node = np.full(len(words), len(words))
        node[own], depth = np.unique(pairs, return_inverse=True)[1], depth + step
    suffixes = node < len(words)
    return suffixes & (np.bincount(node, minlength=len(words) + 1)[node] > 1)


def deal_runs(texts: DataFrame, buckets: int, heavy: np.ndarray) -> DataFrame:
    """The words and places of runs of ``texts`` (doc_id, text, begins), by the bucket of their seed, without seeds in ``heavy``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, owners, begin, start, counts, seeds in _wanted_runs(batches):
            if len(heavy):
                light = ~np.isin(seeds, heavy)
                owners, begin, start, counts, seeds = owners[light], begin[light], start[light], counts[light], seeds[light]
            lengths = counts + PASSAGE - 1
            # Runs of equal words are sent once, with all the places where they stand.
            _, one, same = np.unique(textarrays.window_hashes(words, start, start + lengths), return_index=True, return_inverse=True)
            to = (seeds % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(to[one], kind="stable")
            one, place = one[order], np.argsort(order)
            rank = place[same]
            found, cut = np.unique(to[one], return_index=True)
            source = np.arange(lengths[one].sum()) + np.repeat(start[one] - (np.cumsum(lengths[one]) - lengths[one]), lengths[one])
            codes = np.ascontiguousarray(words[source].view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES])
            ends = np.append(np.cumsum(lengths[one])[cut[1:] - 1], len(codes)) if len(found) else []
            _, places = _deal(to, [owners, begin.astype(np.int32), (rank - cut[np.searchsorted(found, to)]).astype(np.int32) if len(found) else rank])
            runs = [x.astype(np.int32).tobytes() for x in np.split(lengths[one], cut[1:])] if len(found) else []
            own = [codes[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)] if len(found) else []
            yield pa.record_batch([pa.array(found), *(pa.array(x, pa.binary()) for x in (own, runs, *places))], ["bucket", "codes", "lengths", "owners", "begins", "runs"])

    return texts.mapInArrow(send, "bucket bigint, codes binary, lengths binary, owners binary, begins binary, runs binary")


def repeated_suffixes(runs: DataFrame) -> DataFrame:
    """(doc_id, begin, repeats): for ``runs`` as dealt a byte per suffix, 1 if its passage repeats."""

    def build(table: pa.Table) -> pa.Table:
        raw = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(-1, CODE_BYTES)
        words = np.zeros((len(raw), 8), np.uint8)
        words[:, :CODE_BYTES] = raw
        parts = [np.frombuffer(x, np.int32) for x in table["lengths"].to_pylist()]
        lengths = np.concatenate(parts).astype(np.int64)
        shift = np.cumsum([0, *map(len, parts[:-1])])
        run = np.concatenate([np.frombuffer(x, np.int32) + k for x, k in zip(table["runs"].to_pylist(), shift)])
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        begins = np.frombuffer(b"".join(table["begins"].to_pylist()), np.int32)
        deep = deep_nodes(words.view(np.uint64)[:, 0], lengths).astype(np.uint8)
        to = np.cumsum(lengths)
        many = np.bincount(run, minlength=len(lengths)) > 1  # runs that stand in several places repeat as a whole
        flags = [(np.ones(n - PASSAGE + 1, np.uint8) if every else deep[end - n : end - PASSAGE + 1]).tobytes() for n, end, every in zip(lengths.tolist(), to.tolist(), many)]
        some = np.array([1 in x for x in flags])[run]
        return pa.table({"doc_id": owners[some], "begin": begins[some], "repeats": pa.array([flags[k] for k in run[some]], pa.binary())})

    return runs.groupBy("bucket").applyInArrow(build, "doc_id bigint, begin int, repeats binary")


def remove_repeats(docs: DataFrame, most: int = SUFFIXES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every doc_id of ``docs``.

    Every word of a repeated passage goes, at all its places.  Kept words are
    joined by one space.  A null text has no words.  doc_id must be unique; rows
    without one are left out.  Seeds of more than ``most`` suffixes are heavy.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = save(repeated_runs(docs, max(1, size // (100 * SEEDS)), most), "runs")
    # Few: each has more than ``most`` of the corpus's suffixes.
    heavy = found.where("heavy is not null").select("heavy").toArrow()["heavy"].to_numpy().view(np.uint64)
    runs = found.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("begin").alias("begins"))
    texts = save(docs.join(runs, "doc_id", "left"), "texts")
    pending = texts.where("begins is not null")
    suffixes = pending.agg(F.sum(F.size("begins"))).first()[0] or 0
    buckets = max(1, suffixes * PASSAGE // (2 * SUFFIXES))
    found = repeated_suffixes(deal_runs(pending, buckets, heavy))
    if len(heavy):
        found = found.unionByName(repeats_of_heavy_seeds(pending, buckets, heavy))
    marks = found.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "repeats")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, marked in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["marks"].to_pylist()):
                words = (text or b"").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for mark in marked or []:
                    at = mark["begin"] + np.flatnonzero(np.frombuffer(mark["repeats"], np.uint8))
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + PASSAGE, -1)
                covered = np.cumsum(edges[:-1]) > 0
                sizes.append(len(words))
                removed.append(int(covered.sum()))
                kept.append(b" ".join(w for w, gone in zip(words, covered.tolist()) if not gone) if removed[-1] else b" ".join(words))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    # Texts without candidates need no further shuffle.
    whole = texts.where("begins is null").select("doc_id", "text", F.lit(None).cast("array<struct<begin:int,repeats:binary>>").alias("marks"))
    return pending.select("doc_id", "text").join(marks, "doc_id", "left").unionByName(whole).mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere too."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
