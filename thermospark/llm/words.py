"""Word hashes of whole Arrow text columns, computed with NumPy over the raw UTF-8 bytes.

A word is a run of letters, marks and digits of any script, compared without
case; of scripts that put no spaces between words, each character is one. No Python object is made for a word, so a task reads hundreds of
megabytes of text within seconds.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 256 << 10
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers."""
    x = x.astype(U64) + U64((seed * _BASE + 0x632BE59BD9B4E019) & (2**64 - 1))
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_SOLID = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_BYTE_VALUE = mix(np.arange(256), 1)
_CHUNK_BYTE = np.array([chr(b) not in " \t\n\v\f\r" for b in range(256)])
_FOLDED_VALUE = _BYTE_VALUE[[ord(chr(b).lower()) if b < 128 else b for b in range(256)]]


@cache
def _in_words() -> np.ndarray:
    """For every code point, whether it stands in words."""
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])


def unusual_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and code point of the characters that may be punctuation or a word of their own.

    That leaves out ASCII and the letters of Latin, Greek and Cyrillic.
    """
    at = np.flatnonzero((data == 0xC2) | (data >= 0xD6))
    size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    code = data[at].astype(np.int64) & (0x7F >> size)
    for i in (1, 2, 3):
        more = size > i
        code[more] = code[more] << 6 | (data[at[more] + i] & 0x3F)
    return at, size, code


@dataclass
class Words:
    """The words of a block of texts: their hashes, byte positions, and where each text's words begin."""

    hashes: np.ndarray  # one per word
    starts: np.ndarray  # first byte in ``data``
    ends: np.ndarray  # byte after the last
    first: np.ndarray  # words of text i: first[i] to first[i + 1]
    data: np.ndarray  # bytes of all texts, lower case
    offsets: np.ndarray  # bytes of text i: offsets[i] to offsets[i + 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column with about ``block_bytes`` each (a longer text stands alone), and their first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row, total = 0, np.concatenate([[0], np.cumsum(sizes)])
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(total, total[row] + block_bytes, side="right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and each text's offsets; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(max(n, 1), base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes words; keeps its table of powers between blocks.

    With ``chunks`` a word is anything between ASCII white space, and only A-Z count as a-z.
    """

    def __init__(self, chunks: bool = False) -> None:
        self.chunks = chunks
        self.inside = _CHUNK_BYTE if chunks else _WORD_BYTE
        self.value = _FOLDED_VALUE if chunks else _BYTE_VALUE
        self._grow(BLOCK_BYTES + (64 << 10))

    def _grow(self, n: int) -> None:
        self.up = powers(_BASE, n)
        self.down = powers(pow(_BASE, -1, 2**64), n)

    def __call__(self, texts: pa.Array, fold: bool = True) -> Words:
        """The words of ``texts``; without ``fold`` the bytes stay as given, and case counts in the hashes."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts) if fold and not self.chunks else texts)
        n = len(data)
        if n > len(self.up):
            self._grow(n)
        inside = self.inside[data]
        alone = []
        if not self.chunks:
            at, size, code = unusual_characters(data)
            if len(at):
                for i in range(4):
                    inside[at[size > i] + i] = _in_words()[code[size > i]]
                solid = np.zeros(len(at), bool)
                for low, high in _SOLID:
                    solid |= (code >= low) & (code <= high)
                alone = [at[solid], (at + size)[solid]]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        for border in alone:
            begin[border[border < n]] |= inside[border[border < n]]
            end[border[border > 0] - 1] |= inside[border[border > 0] - 1]
        edge = np.unique(offsets[(offsets > 0) & (offsets < n)])  # words never run from one text into the next
        begin[edge] |= inside[edge]
        end[edge - 1] |= inside[edge - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        sums = np.zeros(n + 1, U64)
        np.cumsum(self.value[data] * self.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and where each text's runs begin.

    A text with fewer words has one run of all its words; a text without words has none.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    last = np.repeat(first[1:], runs)
    padded = np.concatenate([h, np.zeros(size, U64)])
    out = np.zeros(len(at), U64)
    scale = powers(0xD6E8FEB86659FD93, size + 1)[1:]
    short = bool((count < size).any())
    for i in range(size):
        part = padded[at + i] * scale[i]
        out += np.where(at + i < last, part, U64(0)) if short else part
    return mix(out, 2), begin


class HashNumbers:
    """Numbers for 64-bit hashes: an open-addressing table that looks up whole arrays at a time."""

    def __init__(self, limit: int) -> None:
        self.keys = np.zeros(1 << (2 * limit).bit_length(), U64)
        self.numbers = np.zeros(len(self.keys), np.int32)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & (len(self.keys) - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number, or 0."""
        slot = (hashes & U64(len(self.keys) - 1)).astype(np.int64)
        keys = self.keys[slot]
        out = np.where(keys == hashes, self.numbers[slot], 0)
        open_ = np.flatnonzero((keys != hashes) & (keys != 0))
        slot = slot[open_]
        while len(open_):
            slot = self._next(slot)
            keys = self.keys[slot]
            hit = keys == hashes[open_]
            out[open_[hit]] = self.numbers[slot[hit]]
            rest = ~hit & (keys != 0)
            open_, slot = open_[rest], slot[rest]
        return out

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Store distinct new hashes."""
        slot = (hashes & U64(len(self.keys) - 1)).astype(np.int64)
        while len(hashes):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[free]
            put = self.keys[slot] == hashes
            self.numbers[slot[put]] = numbers[put]
            hashes, numbers, slot = hashes[~put], numbers[~put], self._next(slot[~put])
