"""Words of a text and their hashes, computed on the text's bytes with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return. These separators are single bytes in UTF-8, so texts are
handled as bytes and never decoded.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
# With punctuation as separators too, words are runs of ASCII letters, digits and bytes of other scripts.
_PUNCTUATED = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Random values that stand for bytes; the fixed seed makes hashes comparable between tasks.
_BYTE_VALUES = np.random.default_rng(20240).integers(0, 2**64, 256, dtype=np.uint64)
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=256)
def _power_table(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    return _power_table(base, max(12, int(n).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of every slice ``values[start:end]``; equal slices give equal hashes wherever they stand."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    back = powers(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in a text's bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~(_PUNCTUATED if punctuation else _SEPARATOR)[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes | None, lower: bool = False, punctuation: bool = False) -> np.ndarray:
    """Hashes of the words of ``text`` in order.

    ``lower`` ignores the case of A to Z; ``punctuation`` separates words too.
    """
    data = np.frombuffer(text or b"", dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    starts, ends = word_spans(data, punctuation)
    return rolling(_BYTE_VALUES[_LOWER[data] if lower else data], starts, ends, BYTE_BASE)


def ngrams(words: np.ndarray, n: int, base: int = WORD_BASE) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; empty if there are fewer."""
    starts = np.arange(max(0, len(words) - n + 1))
    return rolling(words, starts, starts + n, base)


def shingle_set(text: bytes | None, n: int, lower: bool = True) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; a shorter text is one shingle, a wordless one none."""
    words = word_hashes(text, lower)
    return np.unique(ngrams(words, min(n, len(words)))) if len(words) else words
