"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  These separators are single bytes in
UTF-8, so words are found and hashed on the column's byte buffer without
building a Python string per word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = (9, 10, 11, 12, 13, 32)
LONG_WORD = 64

_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
#: For plain words: all of ASCII but letters and digits.
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """All words of a column: ``data[start[i]:end[i]]``; text t has words ``offsets[t]`` to ``offsets[t + 1]``.

    Every text is followed by one extra space in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def find_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, plain: bool = False) -> Words:
    """The words of a string column, on request with A-Z lower-cased, or cut at ASCII punctuation too (``plain``)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    kind = pa.large_binary()
    joined = pc.binary_join_element_wise(
        pc.fill_null(texts.cast(kind), b""), pa.scalar(b"", kind), pa.scalar(b" ", kind)
    )
    if not len(joined):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(1, np.int64))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    gap = (_IS_MARK if plain else _IS_SEPARATOR)[data]
    change = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        change = np.concatenate([[0], change])
    start, end = change[0::2], change[1::2]
    return Words(_LOWER[data] if lower else data, start, end, np.searchsorted(start, ends - ends[0]))


def hash_words(words: Words, prefix: int = 0) -> np.ndarray:
    """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
    length = words.end - words.start
    if prefix:
        length = np.minimum(length, prefix)
    order = np.argsort(-np.minimum(length, LONG_WORD + 1), kind="stable")
    start, size = words.start[order], length[order]
    state = np.zeros(len(order), np.uint64)
    longest = min(int(size.max(initial=0)), LONG_WORD)
    reach = np.searchsorted(-size, -np.arange(longest), side="left")
    for i, n in enumerate(reach):
        part = state[:n]
        part *= _BASE
        part += _BYTE_VALUE[words.data[start[:n] + i]]
    for i in np.flatnonzero(size > LONG_WORD):
        piece = words.data[start[i] : start[i] + size[i]].tobytes()
        state[i] = int.from_bytes(blake2b(piece, digest_size=8).digest(), "little")
    hashes = np.empty_like(state)
    hashes[order] = mix(state)
    return hashes


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring word hashes, across text borders too."""
    runs = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        runs *= _STEP
        runs += hashes[i : i + len(runs)]
    return mix(runs)


def slices(batches: Iterable[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each has at most about ``most`` bytes of text, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text].cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size) // most
        edges = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(piece)]]).tolist()
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``n`` words as sorted hashes; a shorter text is one run, an empty one none."""
    hashes = hash_words(words)
    runs, sets = hash_runs(hashes, n), []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if b - a >= n:
            one = np.sort(runs[a : b - n + 1])
            if len(one) > 1:
                keep = np.empty(len(one), bool)
                keep[0] = True
                np.not_equal(one[1:], one[:-1], out=keep[1:])
                one = one[keep]
        else:
            one = hash_runs(hashes[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0]
        sets.append(one)
    return sets
