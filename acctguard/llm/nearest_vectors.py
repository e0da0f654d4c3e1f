"""Approximate search for the largest inner products, through balanced posting lists.

The vectors are dealt into posting lists around centroids.  Centroids come
from splitting a sample into halves again and again, so that each stands for
equally many vectors.  A vector near the border of several lists is put into
each of them.  A query finds its nearest centroids by walking a graph that
links each centroid with its neighbours, and then searches the lists whose
centroids are hardly farther than the nearest.  How much farther is measured
on the sample, so that the wanted share of true neighbours is found.

An extra coordinate gives all vectors the same length, which turns the
largest inner product into the smallest distance.  Lists are spread evenly
over tasks: a long list takes several, short ones share one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctguard.llm.tables import stored

#: Vectors for which one centroid stands, on average.
LIST_ROWS = 250
#: Vectors and queries that one task compares at a time.
TASK_ROWS = 20_000
TASK_QUERIES = 20_000
#: Lists that may hold the same vector, and how much farther than its nearest centroid theirs may be.
MOST_COPIES = 3
BORDER = 1.05
#: Centroids that each one is linked with, and points that walk the graph together.
LINKS = 24
POINTS = 1000


def halved(points: np.ndarray, wanted: int) -> np.ndarray:
    """About ``wanted`` centroids, each the mean of equally many points; neighbours in the result lie near each other."""
    if wanted < 2 or len(points) < 4:
        return points.mean(axis=0, keepdims=True)
    one, other = points[0], points[np.argmax(((points - points[0]) ** 2).sum(axis=1))]
    for _ in range(4):
        side = points @ (other - one)
        far = side > np.median(side)
        if not far.any():
            break
        one, other = points[~far].mean(axis=0), points[far].mean(axis=0)
    order = np.argsort(points @ (other - one), kind="stable")
    middle = len(order) // 2
    return np.vstack([halved(points[order[:middle]], wanted // 2), halved(points[order[middle:]], wanted - wanted // 2)])


@dataclass
class CentroidGraph:
    """Centroids, each linked with its nearest and with some far ones."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        n = len(centroids)
        square = (centroids**2).sum(axis=1)
        near = [
            np.argsort(square - 2 * (centroids[i : i + 500] @ centroids.T), axis=1, kind="stable")[:, : LINKS + 1]
            for i in range(0, n, 500)
        ]
        # steps of growing length along the list of centroids: every centroid can be reached
        steps = np.arange(n)[:, None] + 2 ** np.arange(max(1, int(np.log2(n)) + 1))
        return cls(centroids, np.hstack([np.vstack(near), steps % n]))

    def nearest(self, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` nearest centroids found for each point and their distances, nearest first."""
        most = min(most, len(self.centroids))
        if len(points) > POINTS:
            found = [self.nearest(points[i : i + POINTS], most) for i in range(0, len(points), POINTS)]
            return tuple(np.vstack(x) for x in zip(*found))
        own = (points**2).sum(axis=1)[:, None]
        square = (self.centroids**2).sum(axis=1)
        row = np.arange(len(points))[:, None]
        start = np.unique(np.linspace(0, len(self.centroids) - 1, most).astype(int))
        found = np.tile(start, (len(points), 1))
        far = own + square[start] - 2 * (points @ self.centroids[start].T)
        seen = np.zeros((len(points), len(self.centroids)), bool)
        seen[:, start] = True
        walked = np.zeros(found.shape, bool)
        while not walked.all():
            # the nearest few centroids whose links have not been followed yet
            at = np.argsort(np.where(walked, np.inf, far), axis=1)[:, :4]
            follow = ~walked[row, at]
            walked[row, at] = True
            links = np.sort(np.where(follow[:, :, None], self.links[found[row, at]], found[:, :1, None]).reshape(len(points), -1), axis=1)
            new = ~seen[row, links]
            new[:, 1:] &= links[:, 1:] != links[:, :-1]
            seen[row, links] = True
            away = np.full(links.shape, np.inf)
            r, c = np.nonzero(new)
            away[r, c] = own[r, 0] + square[links[r, c]] - 2 * (points[r] * self.centroids[links[r, c]]).sum(axis=1)
            found, far, walked = (np.hstack(x) for x in ((found, links), (far, away), (walked, ~new)))
            best = np.argsort(far, axis=1, kind="stable")[:, :most]
            found, far, walked = found[row, best], far[row, best], walked[row, best]
        return found, np.sqrt(np.maximum(far, 0))


@dataclass
class ListIndex:
    """Which lists hold a vector, and which ones a query searches."""

    graph: CentroidGraph
    longest: float
    ratio: float = 1.0
    most_searched: int = 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with a coordinate more, all of length ``longest``."""
        room = self.longest**2 - (vectors**2).sum(axis=1)
        return np.hstack([vectors, np.sqrt(np.maximum(room, 0))[:, None]])

    def pointed(self, queries: np.ndarray) -> np.ndarray:
        """Queries scaled to ``longest``, which changes no ranking."""
        scale = self.longest / np.linalg.norm(queries, axis=1)
        return np.hstack([queries * scale[:, None], np.zeros((len(queries), 1))])

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lists, held): for each vector its nearest lists, and which of them hold it; the first always does."""
        lists, away = self.graph.nearest(self.lifted(vectors), MOST_COPIES)
        return lists, (away <= BORDER * away[:, :1]) | (np.arange(lists.shape[1]) == 0)

    def searched(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(lists, taken): the lists that each query searches.

        ``sizes`` tells how many vectors have each list as their first; as
        many lists are taken as hold ``least`` of them, however far.
        """
        points = self.pointed(queries)
        lists, away = self.graph.nearest(points, self.most_searched)
        if (sizes[lists].sum(axis=1) < least).any():
            lists, away = self.graph.nearest(points, len(sizes))
        before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
        return lists, (away <= self.ratio * away[:, :1]) | (before < least)


def fit_lists(sample: np.ndarray, rows: int, longest: float, k: int, recall: float) -> ListIndex:
    """Lists for ``rows`` vectors, searched so widely that a share of ``recall`` of true neighbours is found.

    For neighbours within the sample, the ratio between the distances to
    their nearest list and to the nearest list of all is measured.
    """
    index = ListIndex(None, longest)
    index.graph = CentroidGraph.build(halved(index.lifted(sample), int(min(rows / LIST_ROWS, len(sample) / 8)) or 1))
    centroids = index.graph.centroids
    queries = sample[:: max(1, len(sample) // 500)]
    score = queries @ sample.T
    score[np.arange(len(queries)), np.arange(0, len(sample), max(1, len(sample) // 500))] = -np.inf
    true = np.argsort(-score, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
    points = index.pointed(queries)
    away = np.sqrt(np.maximum(((points**2).sum(axis=1))[:, None] + (centroids**2).sum(axis=1) - 2 * points @ centroids.T, 0))
    lists, held = index.lists_of(sample)
    reach = np.where(held[true], away[np.arange(len(queries))[:, None, None], lists[true]], np.inf).min(axis=2)
    nearest = np.maximum(away.min(axis=1, keepdims=True), 1e-12)
    if reach.size:
        index.ratio = float(np.quantile(reach / nearest, recall, method="higher"))
    index.most_searched = int((away <= index.ratio * nearest).sum(axis=1).max(initial=1))
    return index


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its ``k`` best vectors but itself, ties to smaller ids."""
    rough = queries @ vectors.T
    rough[own[:, None] == ids] = -np.inf
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    least = np.partition(rough, -k, axis=1)[:, -k] - slack if len(ids) > k else np.full(len(own), -np.finfo(float).max)
    for query, line, bound in zip(queries, rough, least):
        at = np.flatnonzero(line >= max(bound, -np.finfo(float).max))
        # row by row, so that equal vectors get equal scores wherever they stand
        score = (vectors[at] * query).sum(axis=1)
        order = np.lexsort((ids[at], -score))[:k]
        yield ids[at][order], score[order]


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector) without vectors that are null, zero or hold null or non-finite numbers, and without null ids."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    return vectors.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).cast(f"array<{'float' if single else 'double'}>").alias("vector")
    )


def nearest_vectors(
    vectors: DataFrame, asks: Column, k: int = 20, recall: float = 0.97, most_sampled: int = 20_000,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found for each row where ``asks`` holds.

    Every other row is a candidate, whatever list it lies in; a query gets
    fewer than ``k`` rows only if there are fewer candidates.  Scores are
    taken in double precision on the given numbers, ties go to the smaller
    vec_id.  ``recall`` is the share of true neighbours to find.  Lists are
    planned from at most ``most_sampled`` vectors, those of the smallest
    hashed ids.

    Vectors that are null, empty or zero, hold null or non-finite numbers or
    have a null id take no part.  Vectors of different lengths are not
    compared.  Rows that repeat an id count once, with the greatest of their
    vectors.
    """
    rows = usable_vectors(vectors, key, vector)
    rows = stored(rows.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")
    asking = vectors.where(asks).select(F.col(key).cast("long").alias("vec_id")).distinct()
    sizes = [r[0] for r in rows.select(F.size("vector")).distinct().collect()]
    found = [
        _nearest_of_size(x, x.join(asking, "vec_id", "left_semi"), n, k, recall, most_sampled)
        for n in sorted(sizes) for x in [rows.where(F.size("vector") == n)]
    ]
    none = rows.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    return reduce(DataFrame.unionByName, found) if found else none


def _nearest_of_size(rows: DataFrame, queries: DataFrame, size: int, k: int, recall: float, most_sampled: int) -> DataFrame:
    spark = rows.sparkSession
    # of equal vectors, only the k + 1 smallest ids can be among the k best of any query
    alike = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= k + 1).drop("_n")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, longest = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(square))).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_sampled).select("vector").toArrow()["vector"]
    index = spark.sparkContext.broadcast(fit_lists(_matrix(sample, size), n, longest, k, recall))
    kind = rows.schema["vector"].dataType.simpleString()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, held = index.value.lists_of(_matrix(batch["vector"], size))
            row, place = np.nonzero(held)
            at = pa.array(row)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(at), "vector": batch["vector"].take(at),
                "list": pa.array(lists[row, place].astype(np.int32)), "first": pa.array(place == 0),
            })

    held = stored(candidates.mapInArrow(deal, f"vec_id long, vector {kind}, list int, first boolean"), "posting-lists")
    # one row for each centroid, of which there are at most an eighth of the sample
    counts = held.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("firsts")).toArrow()
    length, firsts = np.zeros((2, len(index.value.graph.centroids)), np.int64)
    length[counts["list"].to_numpy()], firsts[counts["list"].to_numpy()] = counts["n"].to_numpy(), counts["firsts"].to_numpy()
    ends = np.cumsum(length)
    plan = spark.sparkContext.broadcast((ends - length, np.maximum(ends - 1, 0), length, firsts))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, _, length, _ = plan.value
        for batch in batches:
            lists = batch["list"].to_numpy()
            spread = (batch["vec_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) / 2**31
            task = (start[lists] + (spread * length[lists]).astype(np.int64)) // TASK_ROWS
            yield pa.record_batch([pa.array(task), batch["vec_id"], batch["vector"], batch["list"]], ["task", "vec_id", "vector", "list"])

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, last, length, firsts = plan.value
        for batch in batches:
            lists, taken = index.value.searched(_matrix(batch["vector"], size), firsts, k + 1)
            row, place = np.nonzero(taken & (length[lists] > 0))
            hit = lists[row, place]
            tasks = last[hit] // TASK_ROWS - start[hit] // TASK_ROWS + 1
            step = np.arange(tasks.sum()) - np.repeat(np.cumsum(tasks) - tasks, tasks)
            row, hit = np.repeat(row, tasks), np.repeat(hit, tasks)
            task = start[hit] // TASK_ROWS + step
            order = np.lexsort((task, row))
            row, hit, task = row[order], hit[order], task[order]
            new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (task[1:] != task[:-1])])[: len(row)])
            yield pa.record_batch({
                "task": pa.array(task[new]), "vec_id": batch["vec_id"].take(pa.array(row[new])),
                "vector": batch["vector"].take(pa.array(row[new])),
                "lists": pa.ListArray.from_arrays(pa.array(np.append(new, len(hit)).astype(np.int32)), pa.array(hit.astype(np.int32))),
            })

    asked = stored(queries.mapInArrow(ask, f"task long, vec_id long, vector {kind}, lists array<int>"), "list-queries")
    # a task that many queries ask is run several times, for some of them each
    parts = asked.groupBy("task").agg(F.ceil(F.count(F.lit(1)) / TASK_QUERIES).cast("int").alias("parts"))
    asked = asked.join(parts, "task").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    shelves = held.mapInArrow(place, f"task long, vec_id long, vector {kind}, list int").join(parts, "task")
    shelves = shelves.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def search(shelf: pa.Table, asked: pa.Table) -> pa.Table:
        shelf = shelf.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        vectors, ids, lists = _matrix(shelf["vector"], size), shelf["vec_id"].to_numpy(), shelf["list"].to_numpy()
        queries, own = _matrix(asked["vector"], size), asked["vec_id"].to_numpy()
        wanted = asked["lists"].combine_chunks()
        row = np.repeat(np.arange(len(own)), wanted.value_lengths().to_numpy())
        wanted = wanted.flatten().to_numpy()
        order = np.argsort(wanted, kind="stable")
        row, wanted = row[order], wanted[order]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for one in np.unique(wanted):
            a, b = np.searchsorted(lists, [one, one + 1])
            c, d = np.searchsorted(wanted, [one, one + 1])
            step = max(1, 4_000_000 // max(1, b - a))
            for i in range(c, d if b > a else c, step):
                who = row[i : min(d, i + step)]
                for query, (found, score) in zip(own[who], _best(queries[who], own[who], vectors[a:b], ids[a:b], k)):
                    out.append((np.full(len(found), query), found, score))
        query, found, score = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        # a vector may lie in several of the lists
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
        query, found, score = query[new], found[new], score[new]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query_id": query[best], "vec_id": found[best], "score": score[best]})

    found = (
        shelves.groupBy("task", "part").cogroup(asked.groupBy("task", "part"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .repartition("query_id").dropDuplicates(["query_id", "vec_id"])
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
