"""Cut texts into short chunks that byte-level BPE encodes independently.

The split pattern never lets a piece cross a single space that stands between
two non-space characters. So a text can be cut before each such space, and
a frequent chunk needs encoding only once in a worker process. Many texts together are
cut finer, wherever two neighbouring bytes tell that a piece ends; their short words are
kept in arrays and looked up many at a time.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# The split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A memo holds up to twice as many chunks, about 23 MB.
MEMO_CHUNKS = 50_000
# Longer chunks are encoded each time instead of being remembered.
MEMO_LENGTH = 64
# A table holds so many words of up to SHORT bytes and so many ids, at most about 53 MB.
TABLE_WORDS, TABLE_IDS = 1 << 20, 6_000_000
SHORT = 15
# Texts are cut together up to about this many bytes; longer ones are encoded on their own.
TOGETHER = 1_000_000
_LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE = range(1, 6)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class _UnsafeCut(Exception):
    """The text has neighbouring white space, so it is encoded in one go."""


def pack_ids(ids: Iterable[int]) -> bytes:
    """Ids as 32-bit integers in one bytes object, cheap to keep and join."""
    return array("i", ids).tobytes()


class RecentMemo(dict):
    """A memo of bounded size. When it is full, entries that were not used since it was
    last full are forgotten."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size
        self.older: dict = {}

    def find(self, key):
        """The value kept for a key that is not among the recent ones, or None."""
        value = self.older.get(key)
        if value is not None:
            self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value


class ChunkMemo(RecentMemo):
    """Packed ids of each chunk that follows a space, encoded on first use."""

    def __init__(self, encode: Callable[[str], bytes], size: int = MEMO_CHUNKS):
        super().__init__(size)
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self.find(chunk)
        if ids is not None:
            return ids
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _UnsafeCut
        ids = self.encode(" " + chunk)
        if len(chunk) <= MEMO_LENGTH:
            self.keep(chunk, ids)
        return ids

    def encode_text(self, text: str) -> np.ndarray:
        """All ids of a whole text."""
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _UnsafeCut
            ids = (self.encode(first) if first else b"") + b"".join([self[c] for c in rest])
        except _UnsafeCut:
            ids = self.encode(text)
        return np.frombuffer(ids, dtype=np.int32)


def _byte_kinds() -> np.ndarray:
    """The kind of each byte that is a character of its own; 0 for control characters and
    parts of longer characters."""
    kinds = np.zeros(256, dtype=np.int8)
    kinds[33:127] = _MARK
    kinds[48:58] = _DIGIT
    kinds[65:91] = kinds[97:123] = _LETTER
    kinds[39] = _APOSTROPHE
    kinds[[32, *range(9, 14)]] = _SPACE
    return kinds


def _piece_ends(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece always ends between two bytes, for all pairs of bytes."""
    a, b = kinds[:, None], kinds[None, :]
    ends = (a != b) & (a > 0) & (a < _APOSTROPHE) & (b > 0) & ~((a == _MARK) & (b == _APOSTROPHE))
    ends |= (a == _APOSTROPHE) & (b == _SPACE)
    # These two also depend on the byte before, see ``word_starts``.
    ends[128:] |= b == _SPACE
    ends[9:14] |= (b > 0) & (b < _SPACE)
    return ends.ravel()


_KINDS = _byte_kinds()
_PIECE_ENDS = _piece_ends(_KINDS)
# The last byte but one of white space characters outside ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places, besides 0, at which UTF-8 text can be cut so that every part has the
    pieces that it has in the whole. White space stays with what follows it, but for a
    single line break or tab."""
    at = np.flatnonzero(_PIECE_ENDS[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]]) + 1
    last, before = data[at - 1], data[at - 2]
    kind = _KINDS[before]
    return at[np.where(last >= 128, ~_WIDE_SPACE[before], (_KINDS[last] != _SPACE) | ((kind > 0) & (kind < _SPACE)))]


class WordTable:
    """Encodes texts word by word, with the ids of short words kept in arrays.

    A short word is its own key: its bytes and its length fill two 64-bit numbers.
    ``encode_many`` gives the packed ids of words; ``memo`` encodes very long texts.
    """

    def __init__(self, memo: ChunkMemo, encode_many: Callable[[list[str]], Iterable[bytes]]):
        self.memo, self.encode_many = memo, encode_many
        self.slots = np.full(2 * TABLE_WORDS, -1, dtype=np.int32)
        self.keys = np.empty((2, TABLE_WORDS), dtype=np.uint64)
        self.begins = np.zeros(TABLE_WORDS + 1, dtype=np.int32)
        self.ids = np.empty(TABLE_IDS, dtype=np.int32)
        self.n = 0

    def _slot(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        mixed = (low ^ (high * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of each word in the table, or -1."""
        found, slot, left = np.full(len(low), -1, dtype=np.int32), self._slot(low, high), np.arange(len(low))
        while len(left):
            entry = self.slots[slot]
            same = (entry >= 0) & (self.keys[0][entry] == low[left]) & (self.keys[1][entry] == high[left])
            found[left[same]] = entry[same]
            onward = (entry >= 0) & ~same
            left, slot = left[onward], (slot[onward] + 1) & (len(self.slots) - 1)
        return found

    def add(self, low: np.ndarray, high: np.ndarray, words: list[str]) -> None:
        """Encode and keep words that are not in the table; none may come twice."""
        first, self.n = self.n, self.n + len(words)
        self.keys[:, first:self.n] = low, high
        packed = list(self.encode_many(words))
        self.begins[first + 1:self.n + 1] = self.begins[first] + np.cumsum([len(p) // 4 for p in packed])
        self.ids[self.begins[first]:self.begins[self.n]] = np.frombuffer(b"".join(packed), dtype=np.int32)
        entry, slot = np.arange(first, self.n, dtype=np.int32), self._slot(low, high)
        while len(entry):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = entry[free]
            onward = self.slots[slot] != entry
            entry, slot = entry[onward], (slot[onward] + 1) & (len(self.slots) - 1)

    def encode_texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """All ids of each whole text."""
        held, size = [], 0
        for text in texts:
            data = text.encode("utf-8")
            if size + len(data) > TOGETHER:
                yield from self._encode_together(held)
                held, size = [], 0
            if len(data) > TOGETHER:
                yield self.memo.encode_text(text)
            else:
                held.append(data)
                size += len(data)
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = b"".join(texts)
        if not data:
            yield from (np.zeros(0, dtype=np.int32) for _ in texts)
            return
        text_starts = np.cumsum([0, *map(len, texts)])
        is_start = np.zeros(len(data) + 1, dtype=bool)
        is_start[word_starts(np.frombuffer(data, dtype=np.uint8))] = True
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        starts, sizes = starts[:-1], np.diff(starts)
        if self.n + len(starts) > TABLE_WORDS or self.begins[self.n] + len(data) > TABLE_IDS:
            self.slots[:] = -1
            self.n = 0

        short = sizes <= SHORT
        at, length = starts[short], sizes[short]
        # Three numbers can be read at every word, also at the last.
        numbers = np.frombuffer(data + bytes(24 - len(data) % 8), dtype=np.uint64)
        place, shift = at >> 3, (at & 7).astype(np.uint64) << np.uint64(3)
        one, two, three, back = numbers[place], numbers[place + 1], numbers[place + 2], np.uint64(63) - shift
        low = (one >> shift | two << np.uint64(1) << back) & _LOW_BYTES[np.minimum(length, 8)]
        high = (two >> shift | three << np.uint64(1) << back) & _LOW_BYTES[np.maximum(length - 8, 0)]
        high |= length.astype(np.uint64) << np.uint64(56)
        entry = self.find(low, high)
        new = np.flatnonzero(entry < 0)
        if len(new):
            new = new[np.lexsort((low[new], high[new]))]
            a, b = low[new], high[new]
            new = new[np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))]
            self.add(low[new], high[new], [data[i:i + n].decode("utf-8") for i, n in zip(at[new].tolist(), length[new].tolist())])
            missing = entry < 0
            entry[missing] = self.find(low[missing], high[missing])

        begins, counts = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        begins[short] = self.begins[entry]
        counts[short] = self.begins[entry + 1] - self.begins[entry]
        where = np.flatnonzero(~short)
        long = [data[i:i + n].decode("utf-8") for i, n in zip(starts[where].tolist(), sizes[where].tolist())]
        distinct = list(dict.fromkeys(long))
        ids_of = dict(zip(distinct, (np.frombuffer(p, dtype=np.int32) for p in self.encode_many(distinct))))
        counts[where] = [len(ids_of[word]) for word in long]
        upto = np.cumsum(counts)
        ids = self.ids[np.arange(upto[-1]) + np.repeat(begins - upto + counts, counts)]
        for end, word in zip(upto[where].tolist(), long):
            ids[end - len(ids_of[word]):end] = ids_of[word]
        bounds = np.append(0, upto)[np.searchsorted(starts, text_starts)].tolist()
        yield from (ids[start:end] for start, end in zip(bounds, bounds[1:]))


def list_array(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
