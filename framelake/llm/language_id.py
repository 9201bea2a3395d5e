"""Language identification with bit-sliced Bloom filters of letter n-grams.

Every language has a Bloom filter of its typical n-grams.  The filters lie side
by side: a cell holds one bit per language, so the bitwise and of an n-gram's
few cells names all languages that have it.  64 languages share an array of cells,
and more take further arrays.  A text's share of n-grams in each
language's filter, less the share that the filter's fill would let through by
chance, decides.

An n-gram is ``GRAM`` UTF-8 bytes of lower-cased text in which each run of bytes
that belong to no letter is one blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framelake.llm import textarrays
from framelake.sources.tables import read_table

GRAM = 4
#: Labelled texts of each language that the filters are fitted on, about.
FIT_TEXTS = 5000
#: N-grams in a language's filter at most, cells for each, and cells an n-gram sets.
PROFILE = 20_000
CELLS_PER_GRAM = 16
PROBES = 3
#: Texts in which a smaller share of n-grams speaks for the best language are not clearly of any.
CLEAR = 0.2

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Filters(NamedTuple):
    languages: list[str]
    cells: np.ndarray  # for each 64 languages a row of unsigned 64-bit masks; their number is a power of two
    fill: np.ndarray  # by language, the chance that an n-gram outside its filter passes


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams as integers, and for each text the index of its first (one entry more than texts)."""
    letter = _LETTERS[data]
    # Texts are set apart by a blank each, and runs of other bytes shrink to one blank.
    low = np.insert(np.where(letter, textarrays.LOWER_ASCII[data], 0x20), offsets, 0x20)
    edge = offsets + np.arange(len(offsets))
    keep = np.ones(len(low), bool)
    keep[1:] = (low[1:] != 0x20) | (low[:-1] != 0x20)
    keep[edge] = True
    first = np.cumsum(keep)[edge] - 1
    low = low[keep].astype(np.uint64)
    grams = np.zeros(max(0, len(low) - GRAM + 1), np.uint64)
    for k in range(GRAM):
        grams |= low[k : k + len(grams)] << np.uint64(8 * k)
    return grams, np.minimum(first, len(grams))


def _cells_of(grams: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    h = textarrays.mix(grams + np.uint64(1))
    for k in range(PROBES):
        yield ((h >> np.uint64(21 * k)) & np.uint64(cells - 1)).astype(np.int64)


def fit(labelled: DataFrame, texts: int = FIT_TEXTS) -> Filters:
    """Filters from (doc_id, text, lang), using about ``texts`` rows of each language, chosen by doc_id.

    An n-gram belongs to each language in which it is at least half as frequent
    as in the language that has it most.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return Filters([], np.zeros((1, 1), np.uint64), np.zeros(0))
    share = F.element_at(F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], min(1.0, texts / row["n"])))), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                own = batch["text"].filter(pa.array(langs == lang))
                for _, _, data, offsets in textarrays.text_slices(own):
                    grams, n = np.unique(text_grams(data, offsets)[0], return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    found = chosen.select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rates = found.withColumn("rate", F.col("n") / F.sum("n").over(Window.partitionBy("lang"))).where("n > 1")
    typical = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where("2 * rate >= most")
    ranked = typical.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("place") <= PROFILE)
    profile = ranked.select("lang", "gram").toPandas()

    languages = sorted(row["lang"] for row in counts)
    largest = int(profile.groupby("lang").size().max()) if len(profile) else 1
    cells = np.zeros((-(-len(languages) // 64), 1 << (CELLS_PER_GRAM * largest - 1).bit_length()), np.uint64)
    own = {lang: grams.to_numpy().astype(np.uint64) for lang, grams in profile.groupby("lang")["gram"]}
    fill = np.zeros(len(languages))
    for k, lang in enumerate(languages):
        row, bit = cells[k // 64], np.uint64(k % 64)
        for at in _cells_of(own.get(lang, np.zeros(0, np.uint64)), len(row)):
            row[at] |= np.uint64(1) << bit
        fill[k] = np.mean((row >> bit) & np.uint64(1)) ** PROBES
    return Filters(languages, cells, fill)


def identify(filters: Filters, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the index of its language and the share of n-grams that speak for it, 0 to 1."""
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    if not filters.languages:
        return best, score
    for first, last, data, offsets in textarrays.text_slices(texts):
        grams, at = text_grams(data, offsets)
        shares = np.zeros((len(filters.languages), last - first))
        n = np.diff(at)
        for k, fill in enumerate(filters.fill):
            if k % 64 == 0:
                row, masks = filters.cells[k // 64], np.full(len(grams), ~np.uint64(0))
                for cells in _cells_of(grams, len(row)):
                    masks &= row[cells]
            hits = np.concatenate([[0], np.cumsum((masks >> np.uint64(k % 64)) & np.uint64(1))])
            shares[k] = ((hits[at[1:]] - hits[at[:-1]]) / np.maximum(n, 1) - fill) / (1 - fill)
        best[first:last] = np.argmax(shares, axis=0)
        score[first:last] = np.clip(np.max(shares, axis=0), 0, 1)
    return best, score


def predict(docs: DataFrame, filters: Filters) -> DataFrame:
    """``docs`` (doc_id, text and others) as (doc_id, lang_pred, score) for every row.

    ``und`` with score 0 is the answer for a text that is null or has no letter,
    and for all texts if no language was learned.
    """

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = identify(filters, batch["text"])
            told = np.array(batch["lettered"].to_numpy(zero_copy_only=False), bool)
            names = [filters.languages[k] if x else "und" for k, x in zip(best.tolist(), told)]
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(told, score, 0.0))], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if filters.languages else F.lit(False)
    return docs.select(F.col("doc_id").cast("bigint"), "text", lettered.alias("lettered")).mapInArrow(guess, "doc_id bigint, lang_pred string, score double")


def held_out() -> Column:
    """Whether a document is kept from fitting: a quarter of them, by doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    found = predict(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_clear(docs: DataFrame, filters: Filters, least: float = CLEAR) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is clearly in one of the learned languages."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(identify(filters, batch["text"])[1] >= least))

    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    return lettered.mapInArrow(choose, docs.schema) if filters.languages else lettered
