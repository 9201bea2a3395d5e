"""Token ids of whole texts, by a tokenizer that treats words apart.

Corpora repeat their words, so each task encodes every distinct word once and
puts the ids of a text together from those.  That is exact for the word-end BPE
used here: it lowers case, and never joins characters across white space or
across the border between a Latin letter and an ASCII sign.  Only a sign that
can begin a contraction or a special token stays with the letters after it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from framelake.llm import textarrays

#: Vocabulary file inside the tokenizer folder, and the id that ends a document.
VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: Distinct words a task remembers before it starts anew.
REMEMBERED = 300_000

#: Lower-case words that the vocabulary's normaliser leaves as they are.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")

_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_SIGN[:128] = ~(_LETTER | textarrays.WHITE_SPACE)[:128]


def _byte_letters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: itself if it is visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def _letter_borders(data: np.ndarray) -> np.ndarray:
    """Bytes before which a word can be cut: between a Latin letter and an ASCII sign."""
    left, right = data[:-1], data[1:]
    to_sign = _LETTER[left] & _SIGN[right] & (right != ord("|"))
    to_letter = _SIGN[left] & _LETTER[right] & (left != ord("|")) & (left != ord("'"))
    return np.flatnonzero(to_sign | to_letter) + 1


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordTokenizer:
    """Encodes the texts of Arrow arrays; null texts count as empty."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pool, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _plain_ids(self, word: str) -> list[int] | None:
        """The ids of a word of plain letters, straight from the vocabulary's model; None for others."""
        word = word.lower()
        if not _PLAIN.fullmatch(word):
            return None
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [x.id for x in self.model.tokenize(word)]

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        ids = [self._plain_ids(x) for x in texts]
        others = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(others, self.tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)):
            ids[i] = x.ids
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(ids))))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text its ids, then ``END_ID``, as unsigned 32-bit integers."""
        out: list[np.ndarray] = []
        for _, _, data, offsets in textarrays.text_slices(texts):
            if b"<|" not in data.tobytes():  # special tokens count only in their own case
                data = textarrays.LOWER_ASCII[data]
            starts, ends, first = textarrays.word_borders(data, offsets, cuts=_letter_borders(data))
            hashes, at, inverse = np.unique(textarrays.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self._forget()
            keys = hashes.tolist()
            new = [i for i, key in enumerate(keys) if key not in self.known]
            if new:
                raw = data.tobytes()
                self._learn([keys[i] for i in new], [raw[starts[i] : ends[i]].decode() for i in at[new]])
            word = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
            # One more "word" of one id ends every text.
            begin = np.insert(self.starts[word], first[1:], len(self.pool))
            length = np.insert(self.starts[word + 1] - self.starts[word], first[1:], 1)
            to = np.cumsum(length)
            source = np.arange(to[-1]) + np.repeat(begin - (to - length), length)
            ids = np.append(self.pool, np.uint32(END_ID))[source]
            out += np.split(ids, to[first[1:] + np.arange(len(first) - 1)][:-1])
        return out


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process for the vocabulary at ``path``."""
    return WordTokenizer(path)
