"""Documents that hold benchmark items, found by greedy string tiling.

An item may stand in a document in several pieces and another order.
Documents and items that share seeds, short runs of words, are brought
together (an item shorter than a seed is one by itself); each such pair is tiled: the longest stretches that both have,
found by Karp-Rabin hashes of falling length, are marked without overlap.
The share of the item's words under tiles decides.

Most documents share no seed with any item.  A bitmap of the items' seeds,
whose size is fixed whatever the benchmark's, sorts these out while the
documents are scanned; the rest meet the items in ordinary joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.llm.tables import joined, stored, unpack
from acctguard.llm.words import find_words, hash_runs, hash_words, slices

SEED_WORDS = 5
#: Bits of the bitmap, as a power of two: 4 MB.
BITMAP_BITS = 25
#: Bits that ``bitmap_construct_agg`` keeps in one bucket.
BUCKET_BITS = 32768


def _probes(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the bitmap for each seed."""
    low = np.uint64((1 << BITMAP_BITS) - 1)
    return (seeds & low).astype(np.int64), ((seeds >> np.uint64(BITMAP_BITS)) & low).astype(np.int64)


def _seeds_of(texts: pa.Array, sizes: Sequence[int] | None) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each text's word hashes and its distinct seeds; lower case, ASCII punctuation left out.

    Seeds are all runs of ``sizes`` words; without ``sizes``, a text's own
    size is taken if it is shorter than ``SEED_WORDS``.
    """
    words = find_words(texts, lower=True, plain=True)
    hashes = hash_words(words)
    runs = {n: hash_runs(hashes, n) for n in sizes or range(1, SEED_WORDS + 1)}
    found, seeds = [], []
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        own = sizes or ([min(b - a, SEED_WORDS)] if b > a else [])
        found.append(hashes[a:b])
        seeds.append(np.unique(np.concatenate([runs[n][a : max(a, b - n + 1)] for n in own] or [hashes[:0]])))
    return found, seeds


def _with_seeds(table: DataFrame, key: str, text: str, bitmap: np.ndarray | None = None, sizes: Sequence[int] | None = None) -> DataFrame:
    """(key, words, seeds) of the rows that have a seed; with a bitmap, one that may be in it."""
    shared = None if bitmap is None else table.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words, seeds = _seeds_of(batch[text], sizes)
            if shared is not None:
                every, size = joined(seeds, np.uint64), np.array([len(s) for s in seeds])
                a, b = _probes(every)
                bits = shared.value
                hit = ((bits[a >> 3] >> (a & 7)) & (bits[b >> 3] >> (b & 7)) & 1).astype(bool)
                ends = np.concatenate([[0], np.cumsum(size)])
                seeds = [every[x:y][hit[x:y]] for x, y in zip(ends[:-1], ends[1:])]
            rows = np.flatnonzero([len(s) > 0 for s in seeds])
            yield pa.record_batch({
                key: batch[key].take(pa.array(rows)),
                "words": pa.array([words[i].tobytes() for i in rows], pa.binary()),
                "seeds": pa.array([seeds[i].view(np.int64) for i in rows], pa.list_(pa.int64())),
            })

    rows = table.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    return rows.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        run, f"{key} long, words binary, seeds array<long>"
    )


def _bitmap(items: DataFrame) -> np.ndarray:
    """The bitmap of all seeds; at most ``2 ** BITMAP_BITS`` bits reach the driver."""
    low = (1 << BITMAP_BITS) - 1
    seed = items.select(F.explode("seeds").alias("s"))
    bit = seed.select(F.explode(F.array(
        F.col("s").bitwiseAND(F.lit(low)), F.shiftrightunsigned("s", BITMAP_BITS).bitwiseAND(F.lit(low))
    )).alias("bit"))
    bits = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    buckets = bit.groupBy(F.floor(F.col("bit") / BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % BUCKET_BITS).alias("bits")
    )
    for row in buckets.toLocalIterator():
        at = row["bucket"] * BUCKET_BITS // 8
        bits[at : at + BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _longest_matches(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(length, start in a, start in b) of unmarked common stretches of at least ``length`` words, each at full length."""
    if min(len(a), len(b)) < length:
        return []

    def windows(x: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.concatenate([[0], np.cumsum(free)])
        at = np.flatnonzero(run[length:] - run[:-length] == length)
        return at, hash_runs(x, length)[at]

    at_a, hash_a = windows(a, free_a)
    at_b, hash_b = windows(b, free_b)
    order = np.argsort(hash_a, kind="stable")
    at_a, hash_a = at_a[order], hash_a[order]
    low, high = np.searchsorted(hash_a, hash_b, "left"), np.searchsorted(hash_a, hash_b, "right")
    starts = {(int(i), int(j)) for j, x, y in zip(at_b, low, high) for i in at_a[x:y]}
    found = []
    for i, j in starts:
        if (i - 1, j - 1) in starts:
            continue
        size = length
        while (i + size - length + 1, j + size - length + 1) in starts:
            size += 1
        found.append((size, i, j))
    return sorted(found, key=lambda m: (-m[0], m[2], m[1]))


def tiled_words(text: np.ndarray, item: np.ndarray, shortest: int = SEED_WORDS) -> int:
    """How many words of ``item`` greedy string tiling covers with stretches of ``text``."""
    shared = np.isin(text, item)
    free_a, free_b = shared.copy(), np.isin(item, text)
    length, covered = max(shortest, len(item)), 0
    while length >= shortest:
        for size, i, j in _longest_matches(text, item, free_a, free_b, length):
            if free_a[i : i + size].all() and free_b[j : j + size].all():
                free_a[i : i + size] = free_b[j : j + size] = False
                covered += size
            elif size > length:
                # part of it went to a longer tile: what is left comes up again at this length
                break
        else:
            length = length // 2 if length // 2 >= shortest or length == shortest else shortest
    return covered


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, item_id, item_words, tiled_words, coverage) for each document and item (item_id, text) that share a seed.

    Null ids and texts take no part, nor do items without words.  An item
    given twice is compared once if its rows are equal.
    """
    items = stored(_with_seeds(benchmark.dropDuplicates(["item_id", "text"]), "item_id", "text"), "items")
    size = F.least(F.octet_length("words") / 8, F.lit(SEED_WORDS)).cast("int")
    sizes = sorted(r[0] for r in items.select(size).distinct().collect())
    near = stored(_with_seeds(docs, key, text, _bitmap(items), sizes or [SEED_WORDS]).withColumnRenamed(key, "doc_id"), "near_items")
    of_items = items.select("item_id", F.explode("seeds").alias("seed"))
    pairs = near.select("doc_id", F.explode("seeds").alias("seed")).join(of_items, "seed").select("doc_id", "item_id").distinct()
    both = (
        pairs.join(near.select("doc_id", "words"), "doc_id")
        .join(items.select("item_id", F.col("words").alias("item")), "item_id")
    )

    def tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = unpack(batch["words"], np.uint64), unpack(batch["item"], np.uint64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "item_id": batch["item_id"],
                "item_words": pa.array([len(x) for x in parts], pa.int64()),
                "tiled_words": pa.array([tiled_words(t, x, min(SEED_WORDS, len(x))) for t, x in zip(texts, parts)], pa.int64()),
            })

    tiled = both.select("doc_id", "item_id", "words", "item").mapInArrow(
        tile, "doc_id long, item_id long, item_words long, tiled_words long"
    )
    return tiled.withColumn("coverage", F.col("tiled_words") / F.col("item_words"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5) -> DataFrame:
    """The rows of ``find_benchmark_items`` whose item is covered to ``least_coverage`` or more."""
    return find_benchmark_items(docs, benchmark).where(F.col("coverage") >= least_coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null doc_id stay."""
    found = contaminated_documents(docs, benchmark, least_coverage).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
