"""Packing of tokenised documents into training windows of one length, by best-fit decreasing.

A document longer than a window is first cut into full windows.  What
remains of it, and every shorter document, goes longest first into the
open window with the least room that still holds it.  A segment tree over
the free capacities finds that window.  Documents are dealt into groups by
id, and each group is packed on its own: the few windows it leaves open are
a small share of it.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctguard.llm.words import SEPARATORS, Words, find_words, hash_words, slices

WINDOW = 2048
END_ID = 1
GROUP_DOCS = 2000
KNOWN_WORDS = 1_000_000
#: Latin letters that no normal form joins with a neighbour of this list.
LETTERS = "".join(chr(c) for c in (*range(65, 91), *range(97, 123), *range(192, 215), *range(216, 247), *range(248, 256)))


class OpenWindows:
    """Open windows by free capacity, under a segment tree of how many there are."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: dict[int, list[int]] = defaultdict(list)

    def _add(self, free: int, n: int) -> None:
        i = free + self.leaves
        while i:
            self.count[i] += n
            i >>= 1

    def put(self, window: int, free: int) -> None:
        self.at[free].append(window)
        self._add(free, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least free capacity of at least ``length``: (window, its capacity)."""
        i = length + self.leaves
        if not self.count[i]:
            while i > 1 and (i & 1 or not self.count[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.count[2 * i] else 2 * i + 1
        free = i - self.leaves
        self._add(free, -1)
        return self.at[free].pop(), free


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset there of each piece of at most ``size`` tokens."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, made = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_.tightest(length)
        if found is None:
            found, made = (made, size), made + 1
        window[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            open_.put(found[0], found[1] - length)
    return window, offset


def _part_borders() -> tuple[np.ndarray, np.ndarray]:
    """For two neighbouring bytes (first * 256 + second): does a part begin at the second, does one end before it?

    Letters, single digits and runs of marks are parts of their own.
    Apostrophes and bytes beyond ASCII stay with what is beside them, since
    what they belong to depends on it.
    """
    letter, digit, mark, joins, gap = range(5)
    kind = np.full(256, joins)
    kind[:128] = [letter if chr(b).isalpha() else digit if chr(b).isdigit() else mark for b in range(128)]
    kind[ord("'")], kind[list(SEPARATORS)] = joins, gap
    one, two = np.repeat(kind, 256), np.tile(kind, 256)
    apart = ((one != two) & (one != joins) & (two != joins)) | (one == gap) | (two == gap) | ((one == digit) & (two == digit))
    return apart & (two != gap), apart & (one != gap)


_BEGINS, _ENDS = _part_borders()


def find_parts(words: Words) -> Words:
    """The words cut further wherever ASCII letters, digits and marks meet."""
    data = words.data
    if len(data) < 2:
        return words
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    start, end = np.flatnonzero(_BEGINS[pairs]) + 1, np.flatnonzero(_ENDS[pairs]) + 1
    if len(start) < len(end):
        start = np.concatenate([[0], start])
    borders = np.concatenate([words.start, [len(data)]])[words.offsets]
    return Words(data, start, end, np.searchsorted(start, borders))


class WordTokenizer:
    """Token ids of whole texts; each distinct piece of a word is encoded once.

    For tokenizers whose tokens cross neither white space nor a border
    between ASCII letters, digits and marks.  Texts that hold one of the
    tokenizer's special tokens are cut at white space alone, so that these
    are found.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [str(t.content).lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.as_read = {ord(x): self._as_read(x) for x in LETTERS}
        self.plain = re.compile(f"[{LETTERS}]+").fullmatch
        self.forget()

    def _as_read(self, letter: str) -> str:
        """A letter as the tokenizer's model gets it, after normalising and cutting."""
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))[0][0]

    def _encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part; letters alone go straight to the model, since nothing in them is to be cut."""
        model = self.tokenizer.model
        ids = [[t.id for t in model.tokenize(x.translate(self.as_read))] if self.plain(x) else None for x in parts]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(rest, self.tokenizer.encode_batch([parts[i] for i in rest], add_special_tokens=False)):
            ids[i] = x.ids
        return ids

    def forget(self) -> None:
        self.slot: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _parts(self, texts: pa.Array) -> Words:
        words = find_words(texts, lower=True)
        data = words.data.tobytes()
        if any(token in data for token in self.special):
            return find_words(texts)
        return find_parts(words if self.ignores_case else find_words(texts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``END_ID``, and the texts' offsets among them."""
        parts = self._parts(texts)
        coded = pa.array(hash_words(parts)).dictionary_encode()
        place, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        # hashes are numbered in the order in which they first occur
        first = np.flatnonzero(np.diff(np.maximum.accumulate(place), prepend=-1)) if len(place) else place
        if len(self.slot) > KNOWN_WORDS:
            self.forget()
        new = [i for i, k in enumerate(names) if k not in self.slot]
        if new:
            at = first[new]
            data = parts.data.tobytes()
            ids = self._encode([data[a:b].decode() for a, b in zip(parts.start[at].tolist(), parts.end[at].tolist())])
            self.slot |= {names[i]: len(self.slot) + n for n, i in enumerate(new)}
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        slot = np.fromiter((self.slot[k] for k in names), np.int64, len(names))[place]
        size = self.ends[slot + 1] - self.ends[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.ends[slot] - total[:-1], size) + np.arange(total[-1])]
        ends = total[parts.offsets]
        return np.insert(ids, ends[1:], END_ID), ends + np.arange(len(ends))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the words it knows by then."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document's tokens are its ids and a final ``END_ID``; null and empty
    texts have only that.  ``start`` counts the tokens before the piece in
    its document, ``offset`` those before it in its sequence.  Every token
    lies in exactly one piece.  ids_crc32 is taken over the piece's ids as
    little-endian 32-bit numbers.  Each executor reads the tokenizer's
    file, which is at the same path everywhere.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCS))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in slices(batches, text, 2 << 20):
            ids, ends = tokenizer.encode(batch[text])
            size = np.diff(ends)
            pieces = -(-size // window)
            row = np.repeat(np.arange(len(size)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, size[row] - start)
            begin = ends[row] + start
            sums = [crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.record_batch({
                "doc_id": batch[key].take(pa.array(row)), "start": start, "length": length,
                "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": size[row],
            })

    def pack(table: pa.Table) -> pa.Table:
        place, offset = best_fit(table["length"].to_numpy(), window)
        group = table["_group"][0].as_py()
        return table.drop_columns("_group").append_column("sequence_id", pa.array(place + (group << 32))).append_column(
            "offset", pa.array(offset)
        )

    fields = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(tokenize, fields)
    group = F.pmod(F.xxhash64("doc_id", "doc_tokens"), F.lit(groups)).alias("_group")
    return pieces.select(group, "*").groupBy("_group").applyInArrow(pack, f"{fields}, sequence_id long, offset long")
