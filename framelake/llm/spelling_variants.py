"""Spelling variants: words one letter apart, and the commoner spelling of each.

Words are arranged in a trie by how often they use each of 16 groups of letters:
its first level parts them by the uses of one group, the next by those of another,
and so on.  Inserting, deleting or replacing one code point adds at most one use to a
group and takes at most one from another.  So a depth-first search that may spend
one surplus and one deficit on its way down meets every word one letter away, and
compares letters only at the leaves.

The trie's branches at ``BRANCHED`` levels are dealt to tasks.  A word is stored in one
branch and looked up in those that its surplus and deficit can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.store import save

#: Words count from this many letters and this many occurrences.
LETTERS, OCCURRENCES = 5, 3
#: A spelling is another one's form if it occurs this many times as often.
COMMONER = 2

#: The group of a letter is its code point modulo 16.  Levels go from the group that Latin letters use most to the one they use least.
LEVELS = (5, 14, 4, 1, 9, 15, 2, 3, 12, 8, 13, 7, 6, 0, 11, 10)
BRANCHED = 5
#: A node with fewer words is a leaf.
LEAF = 8
#: Distinct words that a task counts before it passes them on, and pairs that it compares at once.
COUNTED, COMPARED = 1_000_000, 1_000_000

_LEVEL = np.argsort(LEVELS)


def word_counts(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """(word, n): runs of Latin letters in the whole texts of ``docs``, with A-Z in lower case."""
    pattern = re.compile("[A-Za-zÀ-ÿ]{%d,}" % letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def summary() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > COUNTED:
                    yield summary()
                    seen.clear()
        yield summary()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in one array, each word's place in it, and its length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(lengths) - lengths, lengths


def group_uses(words: list[str]) -> np.ndarray:
    """How often each word (row) uses each group of letters (column, by level)."""
    codes, _, lengths = _letters(words)
    owner = np.repeat(np.arange(len(words)), lengths)
    return np.bincount(owner * 16 + _LEVEL[codes % 16], minlength=16 * len(words)).reshape(-1, 16)


def _steps() -> np.ndarray:
    """What a word may differ in at the branched levels, of each two opposite steps the one that begins with a surplus.

    The word on the other side of a step takes the opposite one, so one of them is enough.
    """
    steps = np.zeros((1 + BRANCHED + BRANCHED * (BRANCHED - 1) // 2, BRANCHED), np.int64)
    for k in range(BRANCHED):
        steps[1 + k, k] = 1
    for row, (i, j) in enumerate(combinations(range(BRANCHED), 2), 1 + BRANCHED):
        steps[row, i], steps[row, j] = 1, -1
    return steps


def _branches(uses: np.ndarray) -> np.ndarray:
    """One number for the uses at the branched levels."""
    return ((uses[..., :BRANCHED] % 4096) << (12 * np.arange(BRANCHED))).sum(axis=-1)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word for its own branch (stored) and for those it is to be looked up in."""
    steps = _steps()
    for batch in batches:
        reached = _branches(group_uses(batch["word"].to_pylist())[:, None, :BRANCHED] + steps)
        row = np.repeat(np.arange(len(batch)), len(steps))
        stored = np.tile(np.arange(len(steps)) == 0, len(batch))
        yield pa.record_batch([pa.array(reached.ravel()), batch["word"].take(pa.array(row)), batch["n"].take(pa.array(row)), pa.array(stored)], ["branch", "word", "n", "stored"])


def _agreeing(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """For each pair of places, how many code points agree from there on in the direction of ``step``."""
    out = np.zeros(len(a), np.int64)
    alive, k = np.flatnonzero(most > 0), 0
    while len(alive):
        alive = alive[codes[a[alive] + k * step] == codes[b[alive] + k * step]]
        k += 1
        out[alive] = k
        alive = alive[most[alive] > k]
    return out


def one_apart(words: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words[a] and words[b] differ by exactly one inserted, deleted or replaced code point."""
    codes, at, lengths = _letters(words)
    short, long = np.minimum(lengths[a], lengths[b]), np.maximum(lengths[a], lengths[b])
    head = _agreeing(codes, at[a], at[b], short, 1)
    tail = _agreeing(codes, at[a] + lengths[a] - 1, at[b] + lengths[b] - 1, short, -1)
    return (long - short <= 1) & (head < long) & (head + tail >= long - 1)


def search(words: list[str], stored: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (word, stored word) one letter apart, as indices into ``words``.

    All words go down the trie of the stored ones together: a node is visited once,
    by those that can still afford it.
    """
    uses = group_uses(words)
    order = stored[np.lexsort(uses[stored][:, ::-1].T)]
    trie = uses[order]
    stack = [(0, 0, len(order), np.arange(len(words)), np.zeros(len(words), bool), np.zeros(len(words), bool))]
    met: list[tuple[np.ndarray, np.ndarray]] = []
    n_met = 0
    while stack or met:
        if n_met > COMPARED or not stack:
            a, b = (np.concatenate(x) for x in zip(*met))
            near = one_apart(words, a, b)
            yield a[near], b[near]
            met, n_met = [], 0
            continue
        level, low, high, who, surplus, deficit = stack.pop()
        if level == 16 or high - low < LEAF:
            for word in range(low, high):  # a leaf's words may still differ on the levels below
                change = trie[word, level:] - uses[who, level:]
                fits = (np.maximum(change, 0).sum(axis=1) + surplus <= 1) & (np.maximum(-change, 0).sum(axis=1) + deficit <= 1)
                found = who[fits]
                met.append((found, np.full(len(found), order[word])))
                n_met += len(found)
            continue
        cuts = [low, *(np.flatnonzero(np.diff(trie[low:high, level])) + low + 1).tolist(), high]
        for low, high in zip(cuts, cuts[1:]):
            change = trie[low, level] - uses[who, level]
            fits = np.flatnonzero((change == 0) | ((change == 1) & ~surplus) | ((change == -1) & ~deficit))
            if len(fits):
                stack.append((level + 1, low, high, who[fits], surplus[fits] | (change[fits] == 1), deficit[fits] | (change[fits] == -1)))


def _neighbours(group: pa.Table) -> pa.Table:
    """For each word with neighbours in a branch: how many, and the commonest of them."""
    words, n, stored = group["word"].to_pylist(), group["n"].to_numpy(), group["stored"].to_numpy()
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    count = np.zeros(len(words), np.int64)
    best = np.full(len(words), -1)
    for a, b in search(words, np.flatnonzero(stored)):
        there = ~stored[a]  # the stored word does not look back for a word of another branch
        a, b = np.concatenate([a, b[there]]), np.concatenate([b, a[there]])
        np.add.at(count, a, 1)
        known = np.flatnonzero(best >= 0)
        a, b = np.concatenate([a, known]), np.concatenate([b, best[known]])
        first = np.lexsort((place[b], -n[b], a))
        first = first[np.flatnonzero(np.diff(a[first], prepend=-1))]
        best[a[first]] = b[first]
    own = np.flatnonzero(count)
    return pa.table({"word": group["word"].take(pa.array(own)), "n_near": count[own], "near": group["word"].take(pa.array(best[own])), "near_n": n[best[own]]})


def spelling_forms(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """(word, n, n_near, form, form_n) for every word of ``words`` (word, n), which must be distinct.

    ``n_near`` counts the words one letter away.  ``form`` is the commonest of them (the first in
    code-point order among equals) if it occurs ``commoner`` times as often as the word; else it is null.
    """
    dealt = words.select("word", "n").mapInArrow(_deal, "branch bigint, word string, n bigint, stored boolean")
    found = dealt.groupBy("branch").applyInArrow(_neighbours, "word string, n_near bigint, near string, near_n bigint")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= commoner * F.col("n")
    return words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form, ...) with ``root``: where following the forms from a word ends.

    Forms are commoner than their words, so there are no circles.  In each step
    words take over the root of their root, so that chains halve.
    """
    roots = save(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = save(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the whole texts of ``docs`` (text).

    Null and empty texts have no words.  Repeated rows count as often as they come.  Other
    columns are not read.
    """
    forms = save(spelling_forms(save(word_counts(docs), "words")), "forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
