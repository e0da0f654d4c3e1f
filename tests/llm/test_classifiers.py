"""Quality and toxicity models: exact sums over all labellings, and accuracy on labels they never saw."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctguard.llm import quality, queries, toxicity


def test_marginals_match_enumerating_all_labellings():
    rng = np.random.default_rng(6)
    counts = [1, 4, 2, 7]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    unary, moves = rng.normal(size=offsets[-1]), rng.normal(size=(2, 2))
    chance, expected = quality._marginals(unary, moves, offsets)
    good, moved = np.zeros(len(unary)), np.zeros((2, 2))
    for a, b in zip(offsets, offsets[1:]):
        labellings = np.array(list(itertools.product([0, 1], repeat=b - a)))
        weight = np.exp(labellings @ unary[a:b] + moves[labellings[:, :-1], labellings[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        good[a:b] = weight @ labellings
        for labels, w in zip(labellings, weight):
            np.add.at(moved, (labels[:-1], labels[1:]), w)
    assert np.allclose(chance, good) and np.allclose(expected, moved)


@pytest.mark.parametrize("scores, label, least", [(queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.8)])
def test_held_out_labels_are_predicted(spark, data_dir, scores, label, least):
    # smaller tables hold out too few bad texts to tell a share; in this one some 350 toxic texts are there to learn from
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).where(F.col(label).isNotNull())
    rows = scores(spark, tables).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    for value in (0, 1):
        of_kind = [r.predicted == value for r in rows if r[label] == value]
        assert of_kind and np.mean(of_kind) >= least


def test_odd_rows_get_scores(spark):
    texts = [(1, "fine words here"), (1, "fine words here"), (2, None), (3, ""), (None, "\n\n"), (4, "x " * 50_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in texts], "doc_id long, text string, score string")
    no_labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    by_quality = quality.score_quality(docs, quality.fit_quality(docs, no_labels)).collect()
    assert [r.score for r in by_quality] == [0.5] * len(texts)
    by_toxicity = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, no_labels)).collect()
    assert len(by_toxicity) == len(texts) and all(r.score < 0.01 for r in by_toxicity)
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), no_labels)).count() == 0
