"""Spelling variants against a comparison of all pairs of words, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from framelake.llm import spelling_variants


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(texts, letters=5, occurrences=3):
    import re

    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    n = {w: k for w, k in counts.items() if len(w) >= letters and k >= occurrences}
    near = {w: [v for v in n if differ_by_one(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = {"".join(rng.choices("abeÉé", k=rng.randint(4, 8))) for _ in range(400)}
    words |= {w[:k] + c + w[k + 1 :] for w in list(words)[:100] for k, c in [(rng.randrange(len(w)), rng.choice("abz"))]}
    common = sorted(words) * 3 + rng.choices(sorted(words), k=6000)
    long = "ab" * 5000
    chain = ["kettle"] * 40 + ["kettel", "kettlé"] * 3 + ["kettla"] * 20 + ["kettlab"] * 10 + ["kettlabs"] * 3
    rng.shuffle(common)
    return [" ".join(common[k : k + 50]) for k in range(0, len(common), 50)] + [None, "", "  ", "WORDS Words\twords,words", " ".join(chain), f"{long} {long} {long} {long}c {long}c {long}c", "one two"] * 2


def test_variants_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = sorted(map(tuple, spelling_variants.spelling_variants(docs).collect()), key=lambda r: r[0])
    assert got == expected(texts)


def test_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_search_meets_every_pair_once():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("aehq", k=rng.randint(1, 7))) for _ in range(500)})
    stored = np.arange(0, len(words), 2)
    found = Counter((int(a), int(b)) for x, y in spelling_variants.search(words, stored) for a, b in zip(x, y))
    assert set(found.values()) == {1}
    assert set(found) == {(a, b) for a in range(len(words)) for b in stored.tolist() if differ_by_one(words[a], words[b])}
