"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text is a mixture: a share of it, the class prior, is toxic too.  The
classifier minimises the non-negative positive-unlabelled risk: the loss of
toxic texts called clean, weighted by the prior, plus the loss of unlabelled
texts called toxic less the part that toxic ones among them must have in it.
Whenever that difference falls below zero, the model fits single texts, and a
step is taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelake.llm import textarrays
from framelake.llm.store import save
from framelake.sources.tables import read_table

#: Weights, one for each hash value of a word.
FEATURES = 1 << 18
#: Characters of a word's beginnings that are features besides the whole word, and of the n-grams in other scripts.
BEGINNINGS = (4, 5, 6)
GRAMS = (2, 3, 4)
#: Confirmed toxic and unlabelled texts that the classifier is fitted on, about.
FIT_TOXIC, FIT_UNLABELLED = 8000, 16_000
PART = 1000  # texts that are worked on at once
STEPS, RATE, DAMPING = 60, 0.02, 0.1
#: The share of the class prior that is called toxic among unlabelled texts; below 1, doubtful ones count as clean.
CALLED = 0.92

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), ord("'"), *range(0x80, 0x100)]] = False


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the parts of words that are features."""
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    index = np.searchsorted(characters, starts)
    characters = np.append(characters, np.full(max(*BEGINNINGS, *GRAMS), len(data)))
    begin, end = [starts], [ends]
    for k in BEGINNINGS:
        begin.append(starts)
        end.append(np.minimum(ends, characters[index + k]))
    # From Greek on, letters may follow each other without blanks, so words can begin anywhere.
    other = np.flatnonzero(data[characters[: -max(*BEGINNINGS, *GRAMS)]] >= 0xCD)
    if len(other):
        word_end = ends[np.searchsorted(starts, characters[other], "right") - 1]
        for k in GRAMS:
            begin.append(characters[other])
            end.append(np.minimum(word_end, characters[other + k]))
    return np.concatenate(begin), np.concatenate(end)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct features, in ascending order; none for an empty or null one.

    Those are its words and their beginnings, since insults are inflected and
    compounded, and in scripts other than Latin all n-grams of letters.
    """
    for _, _, data, offsets in textarrays.text_slices(texts):
        starts, ends, _ = textarrays.word_borders(data, offsets, _SEPARATORS)
        begin, end = _spans(data, starts, ends)
        owner = (np.searchsorted(offsets, begin, "right") - 1).astype(np.uint64)
        keys = np.unique(owner * np.uint64(FEATURES) + textarrays.word_hashes(textarrays.LOWER_ASCII[data], begin, end) % np.uint64(FEATURES))
        cuts = np.searchsorted(keys, np.arange(1, len(offsets) - 1, dtype=np.uint64) * np.uint64(FEATURES))
        yield from np.split((keys % np.uint64(FEATURES)).astype(np.int32), cuts)


def _margins(model: Model, features: list[np.ndarray]) -> np.ndarray:
    n = np.fromiter(map(len, features), np.int64, len(features))
    total = np.concatenate([[0.0], np.cumsum(model.weights[np.concatenate([*features, np.zeros(0, np.int32)]).astype(np.int64)])])
    to = np.cumsum(n)
    return (total[to] - total[to - n]) + model.bias


def _sums(features: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """For each feature the sum of the values of the texts that have it, some texts at a time to save memory."""
    total = np.zeros(FEATURES)
    for k in range(0, len(features), PART):
        part = features[k : k + PART]
        total += np.bincount(np.concatenate(part), np.repeat(values[k : k + PART], [len(x) for x in part]), FEATURES)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """A linear classifier of least non-negative risk under the logistic loss.

    Steps go over all texts, with momentum, and are shorter for common features.
    In the end the bias is moved so that about the prior's share of the
    unlabelled texts has a score of 0.5 or more.
    """
    if not toxic or not unlabelled:
        return Model(np.zeros(FEATURES), -3.0)
    prior = min(max(prior, 1e-3), 0.999)
    own, n, m = toxic + unlabelled, len(toxic), len(unlabelled)
    spread = prior * (1 - prior)
    rates = _sums(own, np.where(np.arange(n + m) < n, prior / n, 1 / m))
    pace, bias_pace = RATE / (spread * rates + DAMPING), RATE / spread
    weights, bias = np.zeros(FEATURES), float(np.log(prior / (1 - prior)))
    momentum, bias_momentum = np.zeros(FEATURES), 0.0
    for _ in range(STEPS):
        model = Model(weights, bias)
        margin = np.concatenate([_margins(model, own[k : k + PART]) for k in range(0, n + m, PART)])
        loss = np.logaddexp(0, margin)  # of being called clean
        if loss[n:].mean() >= prior * loss[:n].mean():
            slope = np.concatenate([np.full(n, -prior / n), _sigmoid(margin[n:]) / m])
        else:  # the clean part of the risk is below zero: back up
            slope = np.concatenate([prior * _sigmoid(margin[:n]) / n, -_sigmoid(margin[n:]) / m])
        momentum = 0.8 * momentum + _sums(own, slope) + 0.1 * DAMPING * weights
        bias_momentum = 0.8 * bias_momentum + slope.sum()
        weights, bias = weights - pace * momentum, bias - bias_pace * bias_momentum
    model = Model(weights, bias)
    among = np.concatenate([_margins(model, unlabelled[k : k + PART]) for k in range(0, m, PART)])
    return Model(weights, bias - float(np.quantile(among, 1 - CALLED * prior)))


def fit(docs: DataFrame, labels: DataFrame, toxic: int = FIT_TOXIC, unlabelled: int = FIT_UNLABELLED) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    About ``toxic`` texts labelled 1, and ``unlabelled`` ones of all whatever their
    label, are used, chosen by doc_id; only ids are shuffled for the choice, and the chosen
    ones find their texts in a scan.  The class prior is the toxic share of the
    labels.  Without either kind of text, the model calls everything clean.
    """
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    joined = docs.select("doc_id").join(marked, "doc_id", "left")
    counts = {row["toxic"]: row["n"] for row in joined.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    known = sum(n for kind, n in counts.items() if kind is not None)
    share = lambda seed, part: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < part * (1 << 20)
    confirmed = joined.where((F.col("toxic") == 1) & share("toxic", toxic / max(1, counts.get(1, 0)))).select("doc_id", F.lit(True).alias("confirmed"))
    mixture = joined.where(share("mixture", unlabelled / max(1, sum(counts.values())))).select("doc_id", F.lit(False).alias("confirmed"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in text_features(batch["text"])]
            yield pa.record_batch([batch["confirmed"], pa.array(found, pa.binary())], ["confirmed", "features"])

    chosen = save(confirmed.unionByName(mixture).distinct(), "fit-ids")
    # At most about ``toxic`` and ``unlabelled`` ids, however many documents there are.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "confirmed")
    rows = texts.mapInArrow(extract, "confirmed boolean, features binary").toArrow()
    kinds = {True: [], False: []}
    for confirmed, features in zip(rows["confirmed"].to_pylist(), rows["features"]):
        kinds[confirmed].append(np.frombuffer(features.as_buffer(), np.int32))
    return train(kinds[True], kinds[False], counts.get(1, 0) / max(1, known))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; toxic texts have 0.5 or more."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1024):
                part = batch.slice(k, 1024)
                yield pa.record_batch([part["doc_id"], pa.array(_sigmoid(_margins(model, list(text_features(part["text"])))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rate, "doc_id bigint, score double")


def held_out() -> Column:
    """Whether a document is kept from fitting: a fifth of them, by doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()), read_table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
