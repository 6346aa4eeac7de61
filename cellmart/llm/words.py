"""Vectorized word tokenization and n-gram hashing for a block of texts, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The two sets of separator bytes. Neither contains any byte of a multi-byte UTF-8 character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated word ids of several texts. Text ``n`` has the words ``ids[bounds[n] : bounds[n + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word ids, hashes are stable across blocks."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.ids]

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def find_word_offsets(text: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in a text."""
    translation_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(b"\0" + text.translate(translation_table) + b"\0", np.bool_)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[0::2], boundaries[1::2]


def split_words(texts: Sequence[bytes], separators: bytes) -> TokenizedTexts:
    """Split texts into words at the separator bytes, lowercasing ASCII letters."""
    joined = separators[:1].join(texts)
    starts, ends = find_word_offsets(joined, separators)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, separators).lower()),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_starts)
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of every complete n-gram of ``ngram_size`` words, in order of start position."""
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    return ngram_hashes
