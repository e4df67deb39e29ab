"""Word hashes and word shingles, computed for whole texts as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Stands as a word between documents that are searched together.
GAP = b" \x00 "
# Documents are searched together up to about this many bytes.
TOGETHER = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * _STEP
    return values ^ (values >> np.uint64(29))


class WordHasher:
    """64-bit hashes of all words of a text; A-Z hash like a-z.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the whole text, so no word is ever handled on its own.
    """

    def __init__(self, separators: bytes = WHITE_SPACE):
        values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
        values[65:91] = values[97:123]
        self.values = values
        self.inside = np.ones(256, dtype=bool)
        self.inside[list(separators)] = False
        self._grow(TOGETHER)

    def _grow(self, size: int) -> None:
        self.powers, self.inverses = (
            np.multiply.accumulate(np.full(size + 1, base, dtype=np.uint64))
            for base in (_BASE, pow(_BASE, -1, 1 << 64)))

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes, and the byte at which each word begins."""
        if len(data) > len(self.powers):
            self._grow(len(data))
        codes = np.frombuffer(data, dtype=np.uint8)
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = self.inside[codes]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(self.values[codes] * self.powers[:len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts]), starts


def encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def joined_documents(texts: list[str], hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of neighbouring texts in one array, for fewer array calls.

    Yields the first text's number, the hashes with one gap word after each
    text, and the word at which each text begins, with the total at the end.
    """
    first, size, parts = 0, 0, []
    for number, text in enumerate(texts, start=1):
        parts.append(encoded(text) + GAP)
        size += len(parts[-1])
        if size >= TOGETHER or number == len(texts):
            hashes, starts = hasher(b"".join(parts))
            yield first, hashes, np.searchsorted(starts, np.cumsum([0, *map(len, parts)]))
            first, size, parts = number, 0, []


def window_hashes(hashes: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """One hash for each window of words, over the given positions in it."""
    n = len(hashes) - positions[-1]
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, p in enumerate(positions, start=1):
        total += hashes[p:p + n] * np.uint64(pow(_BASE, k, 1 << 64))
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text's word hashes; a shorter text
    is one shingle of all its words, and a text without words has none."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    return np.unique(window_hashes(words, tuple(range(min(size, len(words))))))
