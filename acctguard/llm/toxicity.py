"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only toxic documents are confirmed; the rest of the corpus is unlabelled
and holds toxic ones too.  A linear model over the presence of words and
word beginnings is fitted with the non-negative positive-unlabelled risk:
the unlabelled text counts as negative, less the share of that risk which
the toxic documents among it would cause, and this difference is kept from
falling below zero, where it would only reward overfitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctguard.llm.words import find_words, hash_words, slices

FEATURE_BITS = 20
BEGINNINGS = (5, 6)


@dataclass
class ToxicityModel:
    """Weights by feature number, the bias, and the share of toxic documents, which scores texts without a known feature."""

    weights: np.ndarray
    bias: float
    prior: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number) of every word and of its beginnings."""
    words = find_words(texts, lower=True, plain=True)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    size = words.end - words.start
    parts = [(row, hash_words(words))]
    parts += [(row[size > n], hash_words(words, n)[size > n] * np.uint64(n)) for n in BEGINNINGS]
    numbers = np.concatenate([h for _, h in parts]) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate([r for r, _ in parts]), numbers.astype(np.int64)


def _feature_sets(docs: DataFrame, text: str) -> list[np.ndarray]:
    """The distinct features of each of a bounded number of documents, on the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            row, numbers = _features(batch[text])
            both = np.unique((row << FEATURE_BITS) | numbers)
            ends = np.searchsorted(both, np.arange(batch.num_rows + 1) << FEATURE_BITS)
            numbers = (both & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            yield pa.record_batch({"f": pa.array([numbers[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    return [np.frombuffer(r["f"], np.int32) for r in docs.select(text).mapInArrow(run, "f binary").toLocalIterator()]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_non_negative(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk, by Adam.

    ``toxic`` and ``unlabelled`` are dense 0/1 feature matrices, ``prior``
    is the share of toxic documents among the unlabelled ones.
    """
    w = np.zeros(toxic.shape[1] + 1)
    p = np.hstack([toxic, np.ones((len(toxic), 1), toxic.dtype)])
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1), toxic.dtype)])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        zp, zu = p @ w, u @ w
        as_negative = prior * _sigmoid(zp) @ p / len(p)
        negative = _sigmoid(zu) @ u / len(u) - as_negative
        risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        positive = -prior * _sigmoid(-zp) @ p / len(p)
        grad = positive + negative if risk >= 0 else -negative
        grad = grad + decay * np.append(w[:-1], 0)
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    may_learn: Column | None = None,
    most_toxic: int = 2000,
    most_unlabelled: int = 6000,
    most_features: int = 2000,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit on at most ``most_toxic`` documents that ``labels`` (key, toxic) calls toxic and ``most_unlabelled`` others.

    Both samples are those of the smallest hashed ids, so they don't
    depend on the partitioning.  ``may_learn`` restricts the labels used.
    The class prior is the toxic share of these labels.  Without toxic
    examples every document scores 0.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull())
    if may_learn is not None:
        labels = labels.where(may_learn)
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    nothing = ToxicityModel(np.zeros(1 << FEATURE_BITS), -30.0, 0.0)
    if not share:
        return nothing

    def sample(ids: DataFrame, most: int) -> list[np.ndarray]:
        chosen = ids.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)
        return _feature_sets(docs.select(key, text).join(F.broadcast(chosen), key), text)

    toxic = sample(labels.where("toxic = 1").join(docs.select(key), key, "left_semi"), most_toxic)
    others = sample(docs.where(F.col(key).isNotNull()), most_unlabelled)
    if not toxic:
        return nothing
    size = 1 << FEATURE_BITS
    seen_toxic = np.bincount(np.concatenate(toxic), minlength=size) / len(toxic)
    seen = np.bincount(np.concatenate(others), minlength=size) / len(others)
    spread = np.sqrt(seen * (1 - seen) / len(toxic)) + 2 / len(toxic)
    chosen = np.sort(np.argsort(-np.abs(seen_toxic - seen) / spread, kind="stable")[:most_features])

    def dense(sets: list[np.ndarray]) -> np.ndarray:
        # of the weights' own kind: else each product would convert the whole matrix
        return np.array([np.isin(chosen, s) for s in sets], np.float64)

    prior = min(float(share), 0.95)
    found, bias = fit_non_negative(dense(toxic), dense(others), prior)
    weights = np.zeros(size)
    weights[chosen] = found
    return ToxicityModel(weights, bias, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for toxic text; it replaces one of that name.

    Every word of the whole text counts.  Nothing speaks for or against a
    text without any known feature, such as a null or empty one: its score
    is the share of toxic documents among the labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score)
    names = kept.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, prior = shared.value.weights, shared.value.bias, shared.value.prior
        for batch in slices(batches, text):
            row, numbers = _features(batch[text])
            known = weights[numbers] != 0
            both = np.unique((row[known] << FEATURE_BITS) | numbers[known])
            of = both >> FEATURE_BITS
            total = np.bincount(of, weights[both & ((1 << FEATURE_BITS) - 1)], minlength=batch.num_rows)
            judged = np.where(np.bincount(of, minlength=batch.num_rows) > 0, _sigmoid(total + bias), prior)
            yield pa.record_batch([batch[n] for n in names] + [pa.array(judged)], names + [score])

    return kept.mapInArrow(run, T.StructType(list(kept.schema) + [T.StructField(score, T.DoubleType())]))
