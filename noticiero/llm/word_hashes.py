"""Hashes of words and word shingles, computed with NumPy over the bytes of a text.

A word is a run of bytes other than space and 0x09-0x0D; A-Z count as a-z.  A
word's hash is a polynomial of its bytes modulo 2^64 with a final mix, so all
words of a text come from one running sum.  Equal words always get equal
hashes; two different ones collide with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PIECE = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for one piece of text."""
    up, down = (np.full(_PIECE + 1, x, dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut at white space, so that no piece but one huge word reaches _PIECE bytes."""
    start = 0
    while len(data) - start >= _PIECE:
        spaces = np.flatnonzero(_IS_SPACE[np.frombuffer(data, np.uint8, _PIECE, start)])
        if len(spaces):
            end = start + int(spaces[-1]) + 1
        else:
            end = start + _PIECE
            while end < len(data) and not _IS_SPACE[data[end]]:
                end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def _hash_piece(data: bytes) -> np.ndarray:
    if len(data) >= _PIECE and not _IS_SPACE[np.frombuffer(data, np.uint8)].any():
        return np.frombuffer(blake2b(data, digest_size=8).digest(), np.uint64)
    b = np.frombuffer(data, np.uint8)
    terms = b.astype(np.uint16) + np.uint16(1)  # so that a zero byte counts too
    space = np.ones(len(b) + 2, dtype=bool)
    np.take(_IS_SPACE, b, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers()
    sums = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum(np.multiply(terms, up[: len(b)], dtype=np.uint64), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """The hash of each word, in text order; empty for null."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    data = (text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text).lower()
    parts = [_hash_piece(p) for p in _pieces(data)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` words, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out += words[i : i + n]
    return mix(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles.

    A text with fewer than `size` words is one shingle of all of them; a text
    without words has none.
    """
    words = word_hashes(text)
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) + np.uint64(len(words))
    return np.unique(window_hashes(words, size))
