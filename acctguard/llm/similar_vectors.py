"""Near copies among embeddings, by iterative quantisation and multi-index Hamming tables.

Vectors are turned into binary codes: signs along axes that a learned
rotation chooses so that the codes lose as little as possible.  Each table
holds the vectors under one stretch of their code.  Alike vectors agree in
most bits and so fall together in at least one table with high
probability; those that do are compared with their original numbers.  A
bucket of many vectors is cut into pairs of chunks, so no task grows with
it.  A pair that falls together in several tables counts in the first.

Equal vectors are compared as one, which counts for as many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.llm.components import components
from acctguard.llm.nearest_vectors import usable_vectors
from acctguard.llm.tables import stored, unpack

CHUNK = 1000
TASK_ROWS = 20_000
#: Comparisons that take as long as moving one vector to a bucket.
MOVED = 500
#: Plans with so many tables are not considered.
MOST_TABLES = 1000


@dataclass
class Codes:
    """A centre, rotations onto code axes, and the cut of the code into tables of ``bits`` bits."""

    centre: np.ndarray
    axes: np.ndarray
    bits: int
    tables: int

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """Each vector's stretch of code for every table."""
        bits = ((unit - self.centre) @ self.axes > 0)[:, : self.bits * self.tables]
        return (bits.reshape(len(unit), self.tables, self.bits) @ (1 << np.arange(self.bits))).astype(np.int32)


def learn_rotation(unit: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """Axes whose signs quantise the centred vectors best, from a random start.

    Codes and rotation are improved in turn: the codes are the signs of the
    rotated vectors, the next rotation is the one nearest to these codes.
    """
    rotation = np.linalg.qr(rng.standard_normal((unit.shape[1], unit.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(unit.T @ np.where(unit @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def pairs_at(unit: np.ndarray, centre: np.ndarray, cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Made pairs at a cosine of ``cosine``: vectors of ``unit``, and each one's partner.

    Both partners have the same share of the common direction, as vectors of
    one collection do, so all their difference lies in what centring leaves.
    They differ in the direction in which two other vectors differ.
    """
    length = np.linalg.norm(centre)
    common = centre / length if length > 0 else centre
    shared = np.outer(unit @ common, common)
    own = unit - shared
    square = (own**2).sum(axis=1)
    apart = unit[rng.permutation(len(unit))] - unit[rng.permutation(len(unit))]
    apart -= np.outer(apart @ common, common)
    apart -= own * ((apart * own).sum(axis=1) / np.maximum(square, 1e-12))[:, None]
    size = np.linalg.norm(apart, axis=1)
    # the rest are so near the common direction that no partner is as far off
    usable = (square > (1 - cosine) / 2) & (size > 1e-9)
    own, shared, apart, size, square = own[usable], shared[usable], apart[usable], size[usable], square[usable]
    turn = 1 - (1 - cosine) / square
    other = own * turn[:, None] + apart * (np.sqrt(square * (1 - turn**2)) / size)[:, None]
    return unit[usable], shared + other


def plan_codes(sample: np.ndarray, rows: int, cosine: float, recall: float) -> Codes:
    """Codes for ``rows`` vectors such that a pair at the threshold meets in a table with probability ``recall``.

    How many bits such a pair shares depends on what centring leaves of the
    vectors, so it is measured on pairs made from the sample.  Tables have
    about one bucket per 64 vectors, or larger ones where these take less
    work in all: fewer bits need fewer tables.  With no bits at all, every
    vector is compared with every other.
    """
    most = int(np.clip(np.round(np.log2(max(rows, 1) / 64)), 2, 24))
    centre, rng = sample.mean(axis=0), np.random.default_rng(0)
    one, other = pairs_at(sample, centre, cosine, rng)
    axes = learn_rotation(sample - centre, rng)
    if not len(one):
        return Codes(centre, axes, 0, 1)
    # pairs differ in how many bits they share: the chance to meet is taken pair by pair
    agree = (((one - centre) @ axes > 0) == ((other - centre) @ axes > 0)).mean(axis=1)

    def tables_for(bits: int) -> int:
        wanted = 1
        while wanted < MOST_TABLES and (1 - (1 - agree**bits) ** wanted).mean() < recall:
            wanted += max(1, wanted // 16)
        return wanted

    def work(bits: int) -> float:
        bucket = rows / 2**bits
        return tables_for(bits) * (MOVED * np.ceil(bucket / CHUNK) + bucket) if tables_for(bits) < MOST_TABLES else np.inf

    bits = min(range(most, -1, -1), key=work)
    tables = tables_for(bits)
    turns = -(-bits * tables // sample.shape[1])
    return Codes(centre, np.hstack([axes] + [learn_rotation(sample - centre, rng) for _ in range(turns - 1)]), bits, tables)


def _numbers(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors scaled to length one, and their row numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    start = np.cumsum(lengths) - lengths
    found = values[start[rows][:, None] + np.arange(size)] if len(rows) else np.zeros((0, size))
    with np.errstate(all="ignore"):
        largest = np.abs(found).max(axis=1, initial=0)
        found = found / largest[:, None]
        found /= np.linalg.norm(found, axis=1)[:, None]
    good = np.isfinite(found).all(axis=1)
    return found[good], rows[good]


def _compare(
    unit: np.ndarray, ids: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, own: np.ndarray, crossing: bool, cosine: float
) -> tuple:
    """(id, links, smallest id it is joined to here) of the vectors with a link that no earlier table shows.

    A partner counts as often as it has ``copies``.  ``crossing``: only pairs of vectors from different chunks count.
    """
    a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
    if crossing:
        across = own[a] != own[b]
        a, b = a[across], b[across]
    new = np.ones(len(a), bool)
    for t in range(table):
        new &= keys[a, t] != keys[b, t]
    a, b = a[new], b[new]
    root = np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            break
        root = least
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    linked = links > 0
    return ids[linked], links[linked], ids[root[linked]]


def link_vectors(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.98, most_sampled: int = 20_000,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link at a cosine of ``cosine`` or more, in double precision.
    ``recall`` is the chance to find a pair right at this threshold; closer
    pairs are found more surely, equal vectors always.  The rotations are
    learned from at most ``most_sampled`` vectors, those of the smallest hashed
    ids; all vectors are indexed.  Vectors of different lengths don't link.
    Null or zero vectors, those that hold null or non-finite numbers, and rows
    with a null id link with nothing.  Of rows that repeat an id, the greatest
    vector counts for all.
    """
    rows = usable_vectors(vectors, key, vector).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    rows = stored(rows, "vectors")
    classes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    nothing = vectors.sparkSession.createDataFrame([], LINKS)
    found = reduce(DataFrame.unionByName, [_links(classes.where(F.size("vector") == n), n, cosine, recall, most_sampled) for n in sorted(sizes)], nothing)
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
    linked = stored(
        classes.join(counts, "vec_id", "left").select(
            "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
        ).where("n_links > 0"),
        "linked-vectors",
    )
    # both sides are stored, so that Spark can split the rows of a vector with very many copies
    members = rows.join(linked, "vector").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select(F.col(key).cast("long").alias("vec_id")).join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


LINKS = "vec_id long, links long, root long"


def _links(classes: DataFrame, size: int, cosine: float, recall: float, most_sampled: int) -> DataFrame:
    """(vec_id, links, root): links between different vectors of ``size`` numbers, by the table that shows them first."""
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_sampled).select("vector").toArrow()["vector"]
    unit, _ = _numbers(sample, size)
    codes = classes.sparkSession.sparkContext.broadcast(plan_codes(unit, classes.count(), cosine, recall))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, at = _numbers(batch["vector"], size)
            keys = codes.value.keys(unit)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(at)),
                "vector": batch["vector"].take(pa.array(at)),
                "copies": batch["copies"].take(pa.array(at)),
                "code": pa.array([k.tobytes() for k in keys], pa.binary()),
                "keys": pa.array(list(keys), pa.list_(pa.int32())),
            })

    kind = classes.schema["vector"].dataType.simpleString()
    coded = stored(classes.mapInArrow(encode, f"vec_id long, vector {kind}, copies long, code binary, keys array<int>"), "codes")
    held = coded.select("vec_id", F.posexplode("keys").alias("table", "bucket"))
    sizes = stored(held.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    places = (
        held.join(sizes.withColumn("chunks", chunks), ["table", "bucket"])
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("vec_id", "table", "own", (F.col("own") != F.col("other")).alias("crossing"), F.xxhash64("table", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("place"))
    )
    total = sizes.agg(F.sum(F.col("n") * chunks)).first()[0] or 0
    tasks = max(1, -(-total // TASK_ROWS))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("vec_id", "ascending")])
        place, ids = table["place"].to_numpy(), table["vec_id"].to_numpy()
        copies = table["copies"].to_numpy()
        unit, _ = _numbers(table["vector"], size)
        keys = np.concatenate(unpack(table["code"], np.int32)).reshape(len(ids), -1)
        number, own, crossing = (table[n].to_numpy() for n in ("table", "own", "crossing"))
        edges = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1, [len(place)]]).tolist()
        found = [
            _compare(unit[a:b], ids[a:b], copies[a:b], keys[a:b], int(number[a]), own[a:b], bool(crossing[a]), cosine)
            for a, b in zip(edges, edges[1:]) if b - a > 1
        ]
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "links", "root"), map(pa.array, columns))))

    return stored(
        places.join(coded.select("vec_id", "vector", "copies", "code"), "vec_id")
        .withColumn("task", F.pmod("place", F.lit(tasks)))
        .groupBy("task").applyInArrow(compare, LINKS),
        "vector-links",
    )
