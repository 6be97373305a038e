"""Vectorised word hashing over UTF-8 bytes.

A word is a run of bytes that a byte table maps to a value other than zero. Its hash is a
polynomial of those values modulo 2**64, taken from prefix sums, so a whole buffer is hashed by a
few array operations instead of a loop over words. Unless its comment says otherwise, a table folds A-Z to
a-z and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PIECE_BYTES = 1 << 18
GROUP_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WRAP = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_table(is_word_byte, fold: bool = True) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    table = np.array([values[b + 32 if fold and 65 <= b <= 90 else b] for b in range(256)], dtype=np.uint64)
    table[[b for b in range(256) if not is_word_byte(b)]] = 0
    return table


#: Words between ASCII white space.
SPACED = _byte_table(lambda b: b != 32 and not 9 <= b <= 13)
#: The same, with upper and lower case apart.
SPACED_AS_IS = _byte_table(lambda b: b != 32 and not 9 <= b <= 13, fold=False)
#: Runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = _byte_table(lambda b: b >= 128 or 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def _pieces(data: bytes) -> Iterator[tuple[int, int]]:
    """Bounds of pieces of about PIECE_BYTES that end at white space, so that no word is cut."""
    at, n = 0, len(data)
    while at < n:
        end = min(n, at + PIECE_BYTES)
        if end < n:
            cut = max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end))
            if cut < 0:
                later = [x for x in (data.find(b" ", end), data.find(b"\n", end)) if x >= 0]
                cut = min(later, default=n - 1)
            end = cut + 1
        yield at, end
        at = end


def hash_words(data: bytes, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of ``data``."""
    hashes, starts, ends = [], [], []
    for at, end in _pieces(data):
        values = table[np.frombuffer(data, np.uint8, end - at, at)]
        inside = np.zeros(len(values) + 2, dtype=np.int8)
        inside[1:-1] = values != 0
        edge = np.diff(inside)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        size = PIECE_BYTES if len(values) <= PIECE_BYTES else 1 << (len(values) - 1).bit_length()
        up, down = _powers(size)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def hash_word(word: bytes, table: np.ndarray = SPACED) -> int:
    """The hash that :func:`hash_words` gives to one word."""
    return int(hash_words(word, table)[0][0])


def grouped(texts: list[bytes | None], limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text is a range of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if size and size + n > limit:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)


def hash_texts(texts: list[bytes | None], table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text's words begin (one entry more than texts)."""
    hashes, starts, _ = hash_words(b"\n".join(t or b"" for t in texts), table)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return hashes, np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        total += hashes[i : len(hashes) - n + 1 + i] * np.uint64(pow(_BASE, i + 1, 1 << 64))
    return mix(total)
