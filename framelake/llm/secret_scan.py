"""Secrets in text: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key characters with a digit in it, or whatever stands
after an assignment or a word such as "password".  The forest judges it by
its length and characters, how often the kind of character changes, how much of
it is made of dictionary words, where the text comes from, and the words next to
it.  It is trained from findings that people have labelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.store import save

#: Labelled findings that the forest is fitted on, about.
FIT_FINDINGS = 20_000
TREES, DEPTH, LEAF, CUTS = 30, 8, 5, 12

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{16,}")
#: What a value follows: a sign of assignment, or a key word with blanks.  First letters are spelt out, as a search for those is fast.
LABEL = re.compile(
    r"(?:[=:]+>?\s*(?:(?i:bearer|basic)\s+)?"
    r"|(?:P(?i:ass(?:word|wd|phrase|code)|wd)|p(?i:ass(?:word|wd|phrase|code)|wd)|S(?i:ecret)|s(?i:ecret)|T(?i:oken)|t(?i:oken)|K(?i:ey)|k(?i:ey)|B(?i:earer)|b(?i:earer))"
    r"[sS]?[\"')\]]*\s+(?:(?i:is)\s+)?(?![=:]))"
)
_QUOTED = re.compile(r"""(["'])((?:(?!\1)[^\n])+)\1""")
_VALUE = re.compile(r"\S+")
_PART = re.compile(r"""[^\s&;,=:"'<>]+""")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_KINDS = str.maketrans({**{c: "d" for c in "0123456789"}, **{chr(c): "l" for c in range(97, 123)}, **{chr(c): "u" for c in range(65, 91)}})
#: Characters looked at on each side for neighbouring words.
_BESIDE = 40


class Finding(NamedTuple):
    begin: int
    value: str
    before: tuple[str, ...]
    after: tuple[str, ...]


class Forest(NamedTuple):
    trees: list[list[tuple]]  # nodes (feature, cut, left, right) or (probability,)
    words: dict[str, float]  # log odds of neighbouring words and path parts
    dictionary: frozenset[str]


def _labelled(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of what follows each label: a quoted value, or all up to the next blank.

    Within such a value, as in an address with parameters, each further label
    gives the part up to the next separator, so long texts without blanks take
    no more than linear time.
    """
    covered = 0
    for m in LABEL.finditer(text):
        at = m.end()
        if quoted := _QUOTED.match(text, at):
            yield quoted.span(2)
        elif at < covered:
            if part := _PART.match(text, at):
                yield part.span()
        elif value := _VALUE.match(text, at):
            covered = value.end()
            yield value.span()


def find_candidates(text: str | None) -> list[Finding]:
    """Candidates of a whole text with the last two words before and the first after.

    They may overlap: a labelled value can have a long run in it.
    """
    text = text or ""
    spans = {m.span() for m in CANDIDATE.finditer(text) if _DIGIT.search(m.group())}
    out = []
    for start, end in sorted(spans.union(_labelled(text))):
        before = _WORD.findall(text[max(0, start - _BESIDE) : start].lower())[-2:]
        after = _WORD.findall(text[end : end + _BESIDE].lower())[:1]
        out.append(Finding(start, text[start:end], tuple(before), tuple(after)))
    return out


def _context(x: Finding, path: str | None) -> list[str]:
    return [*(f"<{w}" for w in x.before), *(f">{w}" for w in x.after), *(f"/{w}" for w in _WORD.findall((path or "").lower()))]


def describe(x: Finding, path: str | None, words: dict[str, float], dictionary: frozenset[str]) -> list[float]:
    """The features of a candidate."""
    value, n = x.value, len(x.value)
    kinds = value.translate(_KINDS)
    counts = Counter(value)
    digits, upper, lower = (kinds.count(k) / n for k in "dul")
    parts = [w for w in _WORD.findall(value.lower()) if len(w) > 2]
    odds = [words.get(w, 0.0) for w in _context(x, path)]
    return [
        n, digits, upper, lower, 1 - digits - upper - lower,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(len(w) for w in parts if w in dictionary) / n,
        max(odds, default=0.0), min(odds, default=0.0), sum(odds),
    ]


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    nodes: list[tuple] = []

    def split(rows: np.ndarray, depth: int) -> int:
        at = len(nodes)
        nodes.append((float(y[rows].mean()),))
        if depth == DEPTH or len(rows) < 2 * LEAF or y[rows].min() == y[rows].max():
            return at
        best = (np.inf, 0, 0.0)
        for feature in rng.choice(x.shape[1], max(1, round(x.shape[1] ** 0.5)), replace=False):
            column = x[rows, feature]
            for cut in np.unique(np.quantile(column, np.linspace(0, 1, CUTS))[:-1]):
                low = column <= cut
                k = int(low.sum())
                if LEAF <= k <= len(rows) - LEAF:
                    p, q = y[rows][low].mean(), y[rows][~low].mean()
                    best = min(best, (k * p * (1 - p) + (len(rows) - k) * q * (1 - q), int(feature), float(cut)))
        if best[0] < np.inf:
            low = x[rows, best[1]] <= best[2]
            nodes[at] = (best[1], best[2], split(rows[low], depth + 1), split(rows[~low], depth + 1))
        return at

    split(rng.integers(0, len(y), len(y)), 0)
    return nodes


def _meant(text: str, value: str | None) -> Finding | None:
    return max((x for x in find_candidates(text) if value is None or x.value == value), key=lambda x: len(x.value), default=None)


def fit(findings: DataFrame, size: int = FIT_FINDINGS) -> Forest:
    """A forest from labelled ``findings`` (text, path, secret): each text around one candidate, secret 0 or 1.

    If a text has more candidates, the column ``value`` says which one is meant;
    without that column, or where it is null, it is the longest.
    About ``size`` findings are used, chosen by hash.  Rows without a candidate or
    label are passed over.  Without any findings, nothing is called a secret.
    """
    value = F.col("value") if "value" in findings.columns else F.lit(None).cast("string").alias("value")
    findings = save(findings.where("secret is not null and text is not null").select("text", "path", "secret", value), "findings")
    share = min(1.0, size / max(1, findings.count()))
    rows = findings.where(F.pmod(F.xxhash64("text", "path"), F.lit(1 << 20)) < share * (1 << 20)).toArrow().to_pylist()
    rows.sort(key=lambda x: (x["text"], x["path"] or "", x["secret"], x["value"] or ""))
    known = [(found, row["path"], int(row["secret"])) for row in rows if (found := _meant(row["text"], row["value"]))]
    if not known:
        return Forest([[(0.0,)]], {}, frozenset())
    y = np.array([label for _, _, label in known], float)
    seen = {label: Counter(w for x, path, own in known if own == label for w in set(_context(x, path))) for label in (0, 1)}
    total = [max(1, int((y == label).sum())) for label in (0, 1)]
    words = {w: math.log((seen[1][w] + 1) / (total[1] + 2)) - math.log((seen[0][w] + 1) / (total[0] + 2)) for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= 5}
    dictionary = frozenset(w for x, _, _ in known for w in (*x.before, *x.after) if len(w) > 2)
    features = np.array([describe(x, path, words, dictionary) for x, path, _ in known])
    rng = np.random.default_rng(0)
    return Forest([_grow(features, y, rng) for _ in range(TREES)], words, dictionary)


def judge(forest: Forest, features: list[float]) -> float:
    """The chance that a candidate is a secret: the mean of all trees."""
    total = 0.0
    for tree in forest.trees:
        node = tree[0]
        while len(node) > 1:
            node = tree[node[2] if features[node[0]] <= node[1] else node[3]]
        total += node[0]
    return total / len(forest.trees)


def scan(docs: DataFrame, forest: Forest, path: str = "source") -> DataFrame:
    """(doc_id, begin, length, score, secret) for every candidate of every whole text of ``docs``.

    ``begin`` counts characters from 0.  The column ``path`` says where a text comes
    from.  Null texts have no candidates.  Repeated rows give repeated results.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, x.begin, len(x.value), judge(forest, describe(x, origin, forest.words, forest.dictionary)))
                for doc_id, text, origin in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "path")))
                for x in find_candidates(text)
            ]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "begin", "length", "score"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text", F.col(path).cast("string").alias("path")).mapInArrow(look, "doc_id bigint, begin bigint, length bigint, score double")
    return found.withColumn("secret", F.col("score") >= 0.5)
