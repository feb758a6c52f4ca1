"""Vectorised word hashes and shape statistics of one text, for use inside Python workers."""

from __future__ import annotations

import numpy as np
import xxhash

_CHUNK_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per white-space separated word of UTF-8 ``data``, in order."""
    return np.fromiter(map(xxhash.xxh64_intdigest, data.split()), np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; fewer words give one hash of the whole sequence."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + words[i:len(words) - size + 1 + i]
    return mixed(total)


# Bytes by kind: lower-case, upper-case, digit, white space, sentence marks, other ASCII, beyond ASCII.
_KIND = np.full(256, 5, np.uint8)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[9, 10, 11, 12, 13, 32]], _KIND[128:] = 0, 1, 2, 3, 6
_KIND[[ord(c) for c in ".,;:!?'\""]] = 4

SHAPE_NAMES = ("log_length", "word_length", "lower", "upper", "digit", "space", "marks", "symbols", "beyond_ascii",
               "distinct_words", "top_word", "same_as_last", "line_rate", "repeated_lines", "log_words")


def shape_features(data: bytes, words: np.ndarray, n_chars: float) -> np.ndarray:
    """Statistics of a text's form: sizes, shares of byte kinds, repeated words and lines.

    ``n_chars`` is the length the table states for the text; an empty text gives zeros.
    """
    out = np.zeros(len(SHAPE_NAMES), np.float32)
    if not len(words):
        return out
    kinds = np.zeros(7)
    for start in range(0, len(data), _CHUNK_BYTES):
        kinds += np.bincount(_KIND[np.frombuffer(data[start:start + _CHUNK_BYTES], np.uint8)], minlength=7)
    ordered = np.sort(words)
    runs = np.diff(np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))))
    lines = data.split(b"\n")
    out[0] = np.log1p(n_chars)
    out[1] = min(len(data) / len(words), 60)
    out[2:9] = kinds / len(data)
    out[9] = len(runs) / len(words) ** 0.85
    out[10] = runs.max() / len(words)
    out[11] = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0
    out[12] = min(len(lines) / len(words), 1)
    out[13] = 1 - len(set(lines)) / len(lines)
    out[14] = np.log1p(len(words))
    return out
