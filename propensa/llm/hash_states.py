"""SHA-256 of many messages at once, with states that can be kept and resumed.

A node of a hash tree is the digest of its children's digests, each written as 64
hexadecimal digits. That is exactly one block of SHA-256, so the state between two
children is complete in its eight words and can be stored in a table.

States have the shape (8, n) and digests, as hexadecimal text, (16, n); both hold
32-bit words, one column for each message.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, isqrt(p) + 1))]


def _cube_root(n: int) -> int:
    low, high = 0, 1 << (n.bit_length() // 3 + 1)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if middle**3 <= n else (low, middle)
    return low


#: Fractional parts of the square roots of 8 primes and of the cube roots of 64, 32 bits of each.
START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in PRIMES[:8]], np.uint32)[:, None]
ROUNDS = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in PRIMES], np.uint32)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x >> np.uint32(bits) | x << np.uint32(32 - bits)


def absorb(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """States after one more block of 16 words; one state or block may serve all columns."""
    words = list(block)
    a, b, c, d, e, f, g, h = state
    for k in range(64):
        if k > 15:
            x, y = words[k - 15], words[k - 2]
            words.append(words[k - 16] + (_turn(x, 7) ^ _turn(x, 18) ^ x >> np.uint32(3)) + words[k - 7] + (_turn(y, 17) ^ _turn(y, 19) ^ y >> np.uint32(10)))
        one = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ e & (f ^ g)) + (ROUNDS[k] + words[k])
        two = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return np.stack(np.broadcast_arrays(a, b, c, d, e, f, g, h)) + state


def finish(state: np.ndarray, blocks: np.ndarray | int) -> np.ndarray:
    """Digests of messages that consist of the ``blocks`` absorbed so far."""
    end = np.zeros((16, np.size(blocks)), np.uint32)
    end[0], end[15] = 1 << 31, np.asarray(blocks) * 512
    digest, halves = absorb(state, end), []
    for shift in (16, 0):
        half = np.zeros(digest.shape, np.uint32)
        for digit in (12, 8, 4, 0):
            value = digest >> np.uint32(shift + digit) & np.uint32(15)
            half = half << np.uint32(8) | value + np.where(value > 9, np.uint32(87), np.uint32(48))
        halves.append(half)
    return np.stack(halves, 1).reshape(16, -1)


def from_text(digests: bytes) -> np.ndarray:
    """Digests written one after the other."""
    return np.frombuffer(digests, ">u4").astype(np.uint32).reshape(-1, 16).T


def to_bytes(words: np.ndarray) -> list[bytes]:
    """Each column as bytes."""
    width, raw = 4 * len(words), words.T.astype(">u4").tobytes()
    return [raw[at : at + width] for at in range(0, len(raw), width)]
