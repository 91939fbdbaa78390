"""Word shingles as sets of 64-bit hashes, equal on every worker."""

from __future__ import annotations

from zlib import crc32

import numpy as np

SHINGLE_WORDS = 5
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
    dtype=np.uint64,
)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text, in lower case.

    Words are separated by white space. A text of one to four words is a single shingle; a
    null text or one without words has none.
    """
    words = (text or "").lower().encode("utf-8", errors="replace").split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words)) + np.uint64(1)
    if len(codes) < SHINGLE_WORDS:
        codes = np.concatenate([codes, np.zeros(SHINGLE_WORDS - len(codes), dtype=np.uint64)])
    n = len(codes) - SHINGLE_WORDS + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        mixed += codes[k : k + n] * multiplier
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)
