"""Removal of passages that an earlier document already has, by relative Lempel-Ziv parsing.

The corpus is its own reference: documents lie in blocks, and every block
is indexed by its seeds, the runs of ``seed_words`` neighbouring words.  A
seed's source is the place in the earliest document that has it.  A document
is parsed greedily from left to right into factors: a factor begins with the
next seed that has an earlier source and is extended for as long as the seeds
after it have theirs right behind.  The parse takes up again with the seed
after the factor's last one, which straddles the border, so no repeat is
missed there.  All words under factors are duplicate text.

Looking every seed up costs a shuffle of the whole corpus, so it happens
in two steps.  Each seed has an anchor, the smallest hash among the short
runs inside it; equal seeds have equal anchors.  Anchors number about a
quarter of the words, and only the seeds whose anchor also occurs in
another block are then looked up in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctguard.llm.tables import PACKET, in_blocks, joined, packets, text_bytes, unpack
from acctguard.llm.words import Words, find_words, hash_runs, hash_words

NO_ID = np.iinfo(np.int64).max
#: Text of one block: parsing takes about twenty times its memory.
PARSED_BYTES = 5 << 20
RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType()),
        T.StructField("factors", T.ArrayType(T.StructType(
            [T.StructField(n, T.LongType()) for n in ("start", "length", "source_id")]
        ))),
    ]
)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        x = np.minimum(x[:-step], x[step:])
        reach += step
    return x


def _seeds(texts: pa.ChunkedArray, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and each seed's hash, anchor, text number and first word."""
    words = find_words(texts)
    hashes = hash_words(words)
    short = (size + 1) // 2
    anchors = _sliding_min(hash_runs(hashes, short), size - short + 1) if len(hashes) >= size else hashes[:0]
    seeds = hash_runs(hashes, size)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    first = np.flatnonzero(row[: len(seeds)] == row[size - 1 :]) if len(seeds) else np.zeros(0, np.int64)
    return words, seeds[first], anchors[first], row[first], first


def _earliest(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys, each one's first place (id, word), and the number of every key among them."""
    distinct, number = np.unique(keys, return_inverse=True)
    least = np.full((len(distinct), 2), NO_ID)
    np.minimum.at(least[:, 0], number, places[:, 0])
    same = places[:, 0] == least[number, 0]
    np.minimum.at(least[:, 1], number[same], places[same, 1])
    return distinct, least, number


def _member(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among ``sorted_keys``, and where."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[place] == keys, place


def _kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    size = np.where(keep, words.end - words.start + 1, 0)
    total = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(words.start - total[:-1], size) + np.arange(total[-1])
    data = words.data[source]
    data[total[1:][keep] - 1] = 32
    ends = total[words.offsets]
    # the space after a text's last word goes
    last = ends[1:][ends[1:] > ends[:-1]] - 1
    data = np.delete(data, last)
    ends = ends - np.concatenate([[0], np.cumsum(ends[1:] > ends[:-1])])
    return pa.LargeStringArray.from_buffers(
        len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)
    ).cast(pa.string())


@dataclass
class Factors:
    """Copied stretches: text number, first word in all texts, number of words, and the source's id."""

    row: np.ndarray
    first: np.ndarray
    length: np.ndarray
    source: np.ndarray

    @classmethod
    def parse(cls, source: np.ndarray, row: np.ndarray, first: np.ndarray, size: int) -> Factors:
        """The greedy parse of copied seeds, given the place (id, word) where each was copied from."""
        follows = (first[1:] == first[:-1] + 1) & (row[1:] == row[:-1])
        follows &= (source[1:, 0] == source[:-1, 0]) & (source[1:, 1] == source[:-1, 1] + 1)
        begin = np.flatnonzero(np.concatenate([[True], ~follows])[: len(first)])
        return cls(row[begin], first[begin], np.diff(np.append(begin, len(first))) + size - 1, source[begin, 0])

    def covered(self, words: int) -> np.ndarray:
        """Which of all words lie under a factor."""
        step = np.zeros(words + 1, np.int64)
        np.add.at(step, self.first, 1)
        np.add.at(step, self.first + self.length, -1)
        return np.cumsum(step)[:-1] > 0

    def column(self, words: Words) -> pa.Array:
        """Each text's factors as (start, length, source_id)."""
        offsets = np.searchsorted(self.row, np.arange(len(words.counts) + 1)).astype(np.int32)
        fields = {"start": self.first - words.offsets[self.row], "length": self.length, "source_id": self.source}
        arrays = [pa.array(x, pa.int64()) for x in fields.values()]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(arrays, list(fields)))


def remove_repeated_passages(
    docs: DataFrame, seed_words: int = 13, key: str = "doc_id", text: str = "text", block_bytes: int = PARSED_BYTES
) -> DataFrame:
    """``docs`` with n_words, n_removed, kept_text and factors.

    A word goes if a run of ``seed_words`` words around it also starts in
    a document with a smaller ``key``.  The kept words, unchanged, are
    joined by one space; factors list the copied stretches, under which all
    removed words lie, with the earliest document that has them.  Null and empty texts have no words
    and an empty kept_text.  A null key counts as the largest, and rows
    with equal keys never count as each other's source.  All columns of
    ``docs`` stay, except that the four results replace any of the same
    name.
    """
    blocks = max(1, -(-text_bytes(docs, text) // block_bytes))
    kept = docs.drop(*[f.name for f in RESULT])
    dealt = in_blocks(kept, key, blocks)
    schema = T.StructType(list(kept.schema) + list(RESULT))
    kept_arrow_names = kept.columns

    def ids_of(table: pa.Table) -> np.ndarray:
        return table[key].cast(pa.int64()).fill_null(NO_ID).to_numpy()

    def places_of(table: pa.Table, words: Words, row: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.column_stack([ids_of(table)[row], first - words.offsets[row]])

    def ask_anchors(table: pa.Table) -> pa.Table:
        anchors = _seeds(table[text], seed_words)[2]
        return packets(table["_block"][0].as_py(), np.unique(anchors), None, blocks)

    def answer_anchors(table: pa.Table) -> pa.Table:
        asked = unpack(table["keys"], np.uint64)
        distinct, times = np.unique(joined(asked, np.uint64), return_counts=True)
        shared = [k[_member(k, distinct[times > 1])[0]].tobytes() for k in asked]
        return pa.table({"_block": table["_block"], "keys": pa.array(shared, pa.binary())})

    def ask_seeds(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return packets(0, np.zeros(0, np.uint64), None, blocks)
        words, seeds, anchors, row, first = _seeds(table[text], seed_words)
        asked, _ = _member(anchors, np.sort(joined(unpack(answers["keys"], np.uint64), np.uint64)))
        distinct, least, _ = _earliest(seeds[asked], places_of(table, words, row, first)[asked])
        return packets(table["_block"][0].as_py(), distinct, least, blocks)

    def answer_seeds(table: pa.Table) -> pa.Table:
        asked, places = unpack(table["keys"], np.uint64), unpack(table["vals"], np.int64)
        places = [x.reshape(-1, 2) for x in places]
        _, least, number = _earliest(joined(asked, np.uint64), np.concatenate(places))
        first = least[number]
        keys, vals, at = [], [], 0
        for k, own in zip(asked, places):
            other = first[at : at + len(k)]
            at += len(k)
            earlier = other[:, 0] < own[:, 0]
            keys.append(k[earlier].tobytes())
            vals.append(other[earlier].tobytes())
        return pa.table({"_block": table["_block"], "keys": pa.array(keys, pa.binary()), "vals": pa.array(vals, pa.binary())})

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, seeds, _, row, first = _seeds(table[text], seed_words)
        own = places_of(table, words, row, first)
        _, least, number = _earliest(seeds, own)
        source = least[number]
        keys = joined(unpack(answers["keys"], np.uint64), np.uint64)
        vals = joined(unpack(answers["vals"], np.int64), np.int64).reshape(-1, 2)
        order = np.argsort(keys)
        found, at = _member(seeds, keys[order])
        # what other blocks answer is earlier than all that this one has
        source[found] = vals[order][at[found]]
        copied = source[:, 0] < own[:, 0]
        factors = Factors.parse(source[copied], row[copied], first[copied], seed_words)
        keep = ~factors.covered(len(words.start))
        removed = np.concatenate([[0], np.cumsum(~keep)])[words.offsets]
        out = {name: table[name] for name in kept_arrow_names}
        out |= {
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "kept_text": _kept_texts(words, keep),
            "factors": factors.column(words),
        }
        return pa.table(out)

    reply = "_block int, keys binary"
    shared = dealt.groupBy("_block").applyInArrow(ask_anchors, PACKET).groupBy("_part").applyInArrow(answer_anchors, reply)
    asked = dealt.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(ask_seeds, PACKET)
    earlier = asked.groupBy("_part").applyInArrow(answer_seeds, f"{reply}, vals binary")
    return dealt.groupBy("_block").cogroup(earlier.groupBy("_block")).applyInArrow(parse, schema)


def passage_digest(docs: DataFrame, seed_words: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document after its repeated passages went."""
    found = remove_repeated_passages(docs.select("doc_id", "text"), seed_words)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
