"""Words of many texts at once, as arrays: positions and 64-bit hashes.

A block of texts stays one byte buffer, straight from Arrow; words are runs of
the bytes that a mask allows, with A-Z lower-cased. A word is known by the hash
of its bytes, so that counting and joining words moves eight bytes per word.
Two different words share a hash with probability about 2**-63.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Letters, digits and every byte of a non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
#: Everything but ASCII white space.
VISIBLE = np.ones(256, bool)
VISIBLE[9:14] = VISIBLE[32] = False

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the multiplier and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        if n > BLOCK_BYTES + 1:  # one very long text: not worth keeping
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of uint64 values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """Words of the texts first .. first + docs - 1 of a batch."""

    first: int
    data: np.ndarray      # the bytes of these texts, as they are
    text_at: np.ndarray   # where each text starts in data; docs + 1 values
    starts: np.ndarray    # where each word starts in data
    ends: np.ndarray
    hashes: np.ndarray    # uint64
    word_at: np.ndarray   # index of each text's first word; docs + 1 values

    @property
    def docs(self) -> int:
        return len(self.text_at) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.docs), self.counts)


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # glibc only


def release_unused() -> None:
    """Hands back what Arrow and the C library keep of earlier batches: a Python
    worker lives on between tasks, and its executor's memory is shared with others."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the start of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, starts) of runs of whole texts of about a block each."""
    data, at = text_buffers(texts)
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
        last = min(last, n)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last
    release_unused()


def word_blocks(texts: pa.Array, mask: np.ndarray = ALNUM, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a string array, a block of whole texts at a time."""
    for first, data, at in text_blocks(texts, block_bytes):
        n = len(data)
        inside = np.zeros(n + 1, bool)
        inside[:n] = mask[data]
        edge = np.zeros(n + 1, bool)
        edge[at] = True
        before = np.zeros(n + 1, bool)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (edge | ~before))
        ends = np.flatnonzero(before & (edge | ~inside))
        power, inverse = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * power[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(first, data, at, starts, ends, hashes, np.searchsorted(starts, at))
