"""Words of many texts at once: runs of characters other than space and the ASCII controls
tab to carriage return."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugeworks.llm.corpus import raw

WHITE = " \t\n\x0b\x0c\r"


@dataclass
class Words:
    """``codes`` number the words of all texts, in order, into ``distinct``; text i has
    ``codes[ends[i]:ends[i + 1]]``. ``at`` has the position of each word's first byte."""

    codes: np.ndarray
    distinct: pa.Array
    ends: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, in the order of the words."""
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct.cast(pa.binary()).to_pylist()),
                           np.uint64, len(self.distinct))
        return each[self.codes]

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(text: pa.Array, lower: bool = False) -> Words:
    """The words of a string array without nulls; ``lower`` puts A-Z in lower case."""
    data, bounds = raw(text)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    start = ~white
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    start[1:] &= white[:-1] | begins[1:-1]
    at = np.flatnonzero(start)
    if len(at) == 0:
        return Words(np.zeros(0, np.int64), pa.array([], pa.string()),
                     np.zeros(len(bounds), np.int64), at)
    # Each word with the white space behind it is one value; that space goes from the few
    # distinct values, not from every word.
    offsets = np.append(at, len(data)).astype(np.int32)
    cut = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))
    spaced = cut.dictionary_encode()
    bare = pc.ascii_trim(spaced.dictionary, characters=WHITE)
    distinct = (pc.ascii_lower(bare) if lower else bare).dictionary_encode()
    codes = distinct.indices.to_numpy(zero_copy_only=False)[
        spaced.indices.to_numpy(zero_copy_only=False)]
    return Words(codes, distinct.dictionary, np.searchsorted(at, bounds), at)


def window_hashes(hashes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words that lie in one text, and their first words."""
    total = len(hashes) - size + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    mixed = np.zeros(total, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[k:total + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    inside = np.zeros(len(hashes) + 1, np.int64)
    inside[ends[1:-1]] = 1  # a window may not reach over the next text's first word
    upto = np.cumsum(inside)
    first = np.flatnonzero(upto[:total] == upto[size - 1:size - 1 + total])
    return mixed[first], first
