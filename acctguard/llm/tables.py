"""Stored intermediate tables, and blocks of documents that ask each other about shared keys.

Some questions need every document at once: which word sequences occur
elsewhere, and how often.  Documents are dealt into blocks by id.  Each
block sends its distinct keys (64-bit hashes) to the parts of the key
range, packed as one row per block and part; each part answers for its
keys.  A key that a third of all documents share is then one entry per
block, so no part grows with it, and answers go back to blocks rather
than to each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.session import stored

BLOCK_BYTES = 8 << 20


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts, with a few for each row."""
    return docs.select(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(16)).alias("b")).first()["b"] or 0


def in_blocks(docs: DataFrame, key: str, blocks: int) -> DataFrame:
    """``docs`` with a leading column ``_block`` that spreads ``key`` evenly over ``blocks``."""
    return docs.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_block"), "*")


def split_keys(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The parts of the key range that sorted ``keys`` fall into, each with its slice."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    edges = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]]) if len(part) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(part[a]), slice(int(a), int(b))


PACKET = "_part int, _block int, keys binary, vals binary"


def packets(block: int, keys: np.ndarray, vals: np.ndarray | None, parts: int) -> pa.Table:
    """One row for each part with the block's keys there, and their values."""
    rows = list(split_keys(keys, parts))
    return pa.table(
        {
            "_part": pa.array([p for p, _ in rows], pa.int32()),
            "_block": pa.array([block] * len(rows), pa.int32()),
            "keys": pa.array([keys[s].tobytes() for _, s in rows], pa.binary()),
            "vals": pa.array([b"" if vals is None else vals[s].tobytes() for _, s in rows], pa.binary()),
        }
    )


def unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """Packed arrays of one binary column."""
    return [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.zeros(0, kind) for x in column]


def joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)
