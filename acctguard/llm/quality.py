"""Document quality from line labels of a linear-chain conditional random field.

Every line of a text is good or bad.  What speaks for either are features
of the line and of its two neighbours: shares of capitals, digits and
symbols, repeated words, word and line length, each cut into bins.  The
chain adds weights for neighbouring labels.  Forward-backward gives each
line's probability of being good, and their mean, weighted by line length,
is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctguard.llm.words import find_words, hash_words, slices

BINS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.6])
FEATURES = 8
WIDTH = FEATURES * (len(BINS) + 1)


def _class(test) -> np.ndarray:
    return np.array([b < 128 and bool(test(chr(b))) for b in range(256)])


_KINDS = [
    _class(str.isupper),
    _class(str.isdigit),
    _class(lambda c: c in ".,;:'\"()?-"),
    _class(lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:'\"()?-"),
]


@dataclass
class LineModel:
    """Weights of the bins in the line before, the line itself and the next, a bias, and label transitions."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray


def _line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of all lines (lines x features), their lengths in bytes, and the texts' offsets among them.

    Every text has at least one line, be it empty.
    """
    kind = pa.large_binary()
    data = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), b""), pa.scalar(b"", kind), pa.scalar(b"\n", kind))
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    bytes_ = np.frombuffer(data.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    stop = np.flatnonzero(bytes_ == 10) + 1
    start = np.concatenate([[0], stop[:-1]])
    size = stop - start
    whole = np.maximum(size - 1, 1)
    columns = [np.add.reduceat(k[bytes_], start, dtype=np.int64) / whole for k in _KINDS]
    words = find_words(texts, lower=True)
    hashes = hash_words(words)
    # words lie in the same bytes as lines, since both follow each text with one separator
    of = np.searchsorted(stop, words.start, side="right")
    count = np.bincount(of, minlength=len(size))
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])) + 1
    columns.append(np.bincount(of[same], minlength=len(size)) / np.maximum(count, 1))
    lone = np.flatnonzero(words.end - words.start == 1)
    columns.append(np.bincount(of[lone], minlength=len(size)) / np.maximum(count, 1))
    columns.append(whole / np.maximum(count, 1) / 30)
    columns.append(count / 60)
    bins = np.searchsorted(BINS, np.stack(columns, axis=1), side="right").astype(np.uint8)
    return bins, size, np.searchsorted(stop, ends - ends[0], side="right")


def _places(bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the weights that apply to each line; lines beyond a text's ends have none (the last number)."""
    own = bins + np.arange(FEATURES) * (len(BINS) + 1)
    none = np.full_like(own[:1], 0) + 3 * WIDTH
    before, after = np.concatenate([none, own[:-1]]), np.concatenate([own[1:] + 2 * WIDTH, none])
    before[offsets[:-1]] = 3 * WIDTH
    after[offsets[1:] - 1] = 3 * WIDTH
    return np.hstack([before, own + WIDTH, after])


def _marginals(unary: np.ndarray, moves: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected counts of the four label moves, over all texts.

    ``unary`` speaks for good.  All texts advance together, longest first,
    so the loop is as long as the longest text.
    """
    count = np.diff(offsets)
    order = np.argsort(-count, kind="stable")
    start, count = offsets[:-1][order], count[order]
    reach = np.searchsorted(-count, -np.arange(count.max(initial=0)), side="left")
    score = np.stack([np.zeros_like(unary), unary], axis=1)
    ahead, back = score.copy(), np.zeros_like(score)
    for t, n in enumerate(reach[1:], 1):
        now = start[:n] + t
        ahead[now] += np.logaddexp(ahead[now - 1, :1] + moves[0], ahead[now - 1, 1:] + moves[1])
    expected = np.zeros((2, 2))
    total = np.logaddexp(ahead[offsets[1:] - 1, 0], ahead[offsets[1:] - 1, 1])[order]
    for t in range(len(reach) - 1, 0, -1):
        now = start[: reach[t]] + t
        after = score[now] + back[now]
        back[now - 1] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
        both = ahead[now - 1][:, :, None] + moves + after[:, None, :] - total[: reach[t], None, None]
        expected += np.exp(both).sum(axis=0)
    both = ahead + back
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50))), expected


def fit_lines(
    bins: np.ndarray, offsets: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3
) -> LineModel:
    """Fit the chain to texts whose lines all have their text's label ``good``, by Adam on the mean log-likelihood."""
    places, lines = _places(bins, offsets), np.repeat(good, np.diff(offsets)).astype(float)
    texts, w = len(good), np.zeros(3 * WIDTH + 2 + 4)
    moved = np.diff(offsets) - 1
    seen = np.diag([moved[good == 0].sum(), moved[good == 1].sum()])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        weights = np.append(w[: 3 * WIDTH], 0)
        chance, expected = _marginals(weights[places].sum(axis=1) + w[3 * WIDTH + 1], w[-4:].reshape(2, 2), offsets)
        miss = chance - lines
        grad = np.concatenate([
            np.bincount(places.ravel(), np.repeat(miss, places.shape[1]), minlength=3 * WIDTH + 1),
            [miss.sum()], (expected - seen).ravel(),
        ]) / texts + decay * w
        grad[3 * WIDTH] = 0
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return LineModel(np.append(w[: 3 * WIDTH], 0), float(w[3 * WIDTH + 1]), w[-4:].reshape(2, 2))


def fit_quality(
    docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, most_documents: int = 6000,
    key: str = "doc_id", text: str = "text",
) -> LineModel:
    """Fit on at most ``most_documents`` documents with a label in ``labels`` (key, quality).

    They are those of the smallest hashed ids.  ``may_learn`` restricts the
    labels used.  Without labels of both kinds the model knows nothing and
    scores every document 0.5.
    """
    labels = labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull())
    if may_learn is not None:
        labels = labels.where(may_learn)
    known = labels.groupBy(key).agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.join(docs.select(key), key, "left_semi").orderBy(F.xxhash64(key), key).limit(most_documents)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            bins, _, offsets = _line_features(batch[text])
            lines = [bins[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch({"quality": batch["quality"], "lines": pa.array(lines, pa.binary())})

    sample = docs.select(key, text).join(F.broadcast(chosen), key).select("quality", text)
    rows = sample.mapInArrow(run, "quality int, lines binary").collect()
    good = np.array([r["quality"] for r in rows])
    if len(set(good.tolist())) < 2:
        return LineModel(np.zeros(3 * WIDTH + 1), 0.0, np.zeros((2, 2)))
    lines = [np.frombuffer(r["lines"], np.uint8).reshape(-1, FEATURES) for r in rows]
    return fit_lines(np.concatenate(lines), np.concatenate([[0], np.cumsum([len(x) for x in lines])]), good)


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for good text; it replaces one of that name.

    All lines of the whole text count.  A null or empty text is one empty line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score)
    names = kept.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, text):
            bins, size, offsets = _line_features(batch[text])
            unary = model.weights[_places(bins, offsets)].sum(axis=1) + model.bias
            chance, _ = _marginals(unary, model.moves, offsets)
            mean = np.add.reduceat(chance * size, offsets[:-1]) / np.add.reduceat(size, offsets[:-1])
            yield pa.record_batch([batch[n] for n in names] + [pa.array(np.clip(mean, 0, 1))], names + [score])

    return kept.mapInArrow(run, T.StructType(list(kept.schema) + [T.StructField(score, T.DoubleType())]))
