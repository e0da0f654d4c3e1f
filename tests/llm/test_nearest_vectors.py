"""Nearest vectors against brute force, on made-up vectors of all lengths, with copies and unusable ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctguard.llm import nearest_vectors as search

FIELDS = "vec_id long, embedding array<double>, score string"


def _brute_force(rows: list[tuple], asks, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if asks(i):
            score = (vectors * np.array(v)).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


@pytest.mark.parametrize("common", [0.0, 3.0])
def test_most_true_neighbours_are_found_with_exact_scores(spark, monkeypatch, common):
    monkeypatch.setattr(search, "LIST_ROWS", 40)
    monkeypatch.setattr(search, "TASK_ROWS", 700)
    monkeypatch.setattr(search, "TASK_QUERIES", 30)
    rng = np.random.default_rng(4)
    own = rng.standard_normal((3000, 12)) * rng.uniform(0.2, 2, (3000, 1)) + common
    own[2000:] = own[7] + 0.01 * rng.standard_normal((1000, 12))  # a third lies close together
    own[100:400] = own[5]  # exact copies
    rows = [(i, v.tolist()) for i, v in enumerate(own)]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12), (9080, []), (None, [1.0] * 12), (9100, [float("inf")] * 12)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd + rows[:50]], FIELDS).repartition(5)
    found: dict[int, list] = {}
    for r in search.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    true = _brute_force(rows, lambda i: i % 20 == 0, 10)
    assert set(found) == set(true)
    hits = 0
    for i, best in found.items():
        assert [r for r, _, _ in best] == list(range(1, 11))
        assert best == sorted(best, key=lambda x: (-x[2], x[1])) and i not in [v for _, v, _ in best]
        assert all(s == float((own[v] * own[i]).sum()) for _, v, s in best)
        hits += len({v for _, v, _ in best} & {v for v, _ in true[i]})
    assert hits >= 0.93 * 10 * len(true)


def test_few_vectors_and_other_lengths_lose_no_candidate(spark):
    rows = [(i, [float(i % 5 + 1), 1.0]) for i in range(12)]
    other = [(20, [1.0, 2.0, 3.0]), (21, [3.0, 2.0, 1.0])]
    alone = [(40, [5.0])]
    found = search.nearest_vectors(spark.createDataFrame([(*r, "") for r in rows + other + alone], FIELDS), F.col("vec_id") % 20 == 0)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    expected = _brute_force(rows, lambda i: i == 0, 20) | _brute_force(other, lambda i: i == 20, 20)
    assert got == {(i, n + 1): x for i, best in expected.items() for n, x in enumerate(best)}
    assert search.nearest_vectors(spark.createDataFrame([], FIELDS), F.col("vec_id") > 0).count() == 0


def test_the_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(1)
    centroids, points = rng.standard_normal((3000, 8)), rng.standard_normal((1500, 8))
    found, away = search.CentroidGraph.build(centroids).nearest(points, 20)
    true = np.argsort(((points[:, None, :4] - centroids[None, :, :4]) ** 2).sum(axis=2) + ((points[:, None, 4:] - centroids[None, :, 4:]) ** 2).sum(axis=2), axis=1)[:, :5]
    assert np.mean([len(set(a[:5]) & set(b)) for a, b in zip(found, true)]) >= 4.9
    assert np.allclose(away, np.linalg.norm(points[:, None] - centroids[found], axis=2))
