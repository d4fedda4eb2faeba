"""Words of a text as bytes: runs of ASCII letters and digits, in lower case, and of characters beyond ASCII."""

from __future__ import annotations

import string

import numpy as np

_WORD_BYTES = {*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)}
_FOLDED = bytes(c if (c := ord(chr(b).lower()) if b < 128 else b) in _WORD_BYTES else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLDED).split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_FOLDED), np.uint8) if text else np.zeros(0, np.uint8)
    inside = raw != 32
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    raw = raw[starts[0] :]
    starts = starts - starts[0]
    at = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    sums = np.add.reduceat(np.where(raw != 32, raw, 0) * _powers(int(at.max()) + 1)[at], starts)
    return (sums ^ (sums >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
