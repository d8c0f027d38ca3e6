"""Hashes of word shingles for whole Arrow columns of text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; bounds the memory of a task.
CHUNK_BYTES = 1 << 21
DOC_BITS = 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that similar ones have unrelated bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(*ranges: tuple[int, int]) -> np.ndarray:
    """A random number for each byte of a word, the same for a letter in either case; 0 between words."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    values = mix(codes + np.uint64(1))
    kept = np.zeros(256, bool)
    for first, last in ranges:
        kept[first : last + 1] = True
    return np.where(kept, values, np.uint64(0))


_LETTERS = _letters((65, 90), (97, 122), (128, 255))
_LETTERS_AND_DIGITS = _letters((48, 57), (65, 90), (97, 122), (128, 255))


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    bases = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    bases[:, 0] = 1
    up, down = np.multiply.accumulate(bases, axis=1)
    return up, down


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about CHUNK_BYTES each."""
    ends = np.cumsum([0, *(x or 0 for x in pc.binary_length(texts).to_pylist())])
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + (1 << DOC_BITS), len(texts))
        yield first, last
        first = last


def word_hashes(texts: pa.Array, digits: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The text's place and the hash of every word, in order.

    Words are runs of digits, letters and non-ASCII characters, in lower case;
    without ``digits``, numbers are left out like punctuation.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = _LETTERS_AND_DIGITS if digits else _LETTERS
    codes = letters[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]]
    edges = edges - edges[0]
    up, down = _powers(1 << max(16, int(len(codes) + 1).bit_length()))

    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = codes != 0
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    joined = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(codes))]  # words do not cross texts
    first[joined] = inside[1:-1][joined]
    last[joined - 1] = inside[1:-1][joined - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)], dtype=np.uint64)])
    return np.searchsorted(edges, starts, side="right") - 1, mix((sums[ends] - sums[starts]) * down[starts])


def shingle_counts(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of word shingles of each text.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    Returns the text's place, the shingle's hash (44 bits) and its count, for each
    distinct shingle, sorted by text and hash.
    """
    text_of, words = word_hashes(texts)
    n = len(words)
    hashes, full = words.copy(), np.ones(n, bool)
    for j in range(1, min(width, n + 1)):
        same = np.zeros(n, bool)
        same[: n - j] = text_of[j:] == text_of[: n - j]
        hashes = hashes * np.uint64(_BASE)
        hashes[same] += words[j:][same[: n - j]]
        full &= same
    full[np.flatnonzero(np.diff(text_of, prepend=-1))] = True
    keys = (text_of[full].astype(np.uint64) << np.uint64(64 - DOC_BITS)) | (mix(hashes[full]) >> np.uint64(DOC_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(64 - DOC_BITS)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts
