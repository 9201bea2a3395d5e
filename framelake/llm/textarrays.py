"""Words and word windows of whole Arrow batches as numpy arrays.

A batch of texts is one run of bytes.  Word borders come from a table lookup
per byte, and 64-bit hashes of words and of word windows from running sums, so
no Python code runs per word.  Batches are taken in slices of about
``SLICE_BYTES``, each of whole texts, which bounds the memory of a task by its
longest text and not by its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) for slices of ``texts``.

    Nulls count as empty.  ``offsets`` has one entry more than the slice has
    rows and starts at 0.
    """
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, n)
        own = offsets[first : last + 1]
        yield first, last, data[own[0] : own[-1]], own - own[0]
        first = last


def word_borders(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one entry more than texts).

    ``cuts`` names bytes at which a new word begins without a separator.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False  # a word does not run on into the next text
    if cuts is not None:
        before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[offsets[offsets > 0] - 1] = False
    if cuts is not None:
        after[cuts - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2**64, at least ``n`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table


_INVERSE = pow(_STEP, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span, from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_STEP, len(values))[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _span_hashes(_BYTE_VALUES[data], starts, ends)


def window_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the word sequence words[start:end] for each span."""
    return _span_hashes(words, starts, ends)
