"""Text quality by a generalised additive model with pairwise interactions.

Boosting goes round the features and adds a shallow tree of one feature at a time; all
trees of a feature add up to one lookup table over its bins.  The pairs of features that
explain most of what is left then get tables of their own.  A score is a sum of lookups.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.linear_models import sigmoid
from loanlens.llm.samples import label_sample
from loanlens.llm.token_arrays import text_blocks, word_bounds, word_hashes

FEATURES = [
    "log_words", "word_bytes", "upper_share", "symbol_share", "digit_share", "mark_share", "letterless_words",
    "distinct_words", "repeated_next_word", "words_per_line", "sentence_words",
]
SAMPLE_PER_LABEL = 6000
BINS = 32
PAIR_BINS = 8
ROUNDS = 120
PAIRS = 6
RATE = 0.1

_KIND = np.zeros(256, dtype=np.uint8)  # 1 upper case, 2 lower case or beyond ASCII, 3 digit, 4 sentence mark, 5 other sign
_KIND[0x21:0x7F] = 5
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("a") : ord("z") + 1] = 2
_KIND[0x80:] = 2


@dataclass
class AdditiveModel:
    """Bin edges and tables of the features, and tables of pairs over every fourth edge."""

    edges: list[np.ndarray]
    intercept: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.intercept + sum(self.tables[f][bins[:, f]] for f in range(features.shape[1]))
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return sigmoid(total)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, features[:, f], side="right") for f, edges in enumerate(self.edges)], axis=1)


def text_features(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of ``FEATURES`` per text, over the whole text; an empty or null text gives zeros."""
    out = np.zeros((len(column), len(FEATURES)))
    for first, last, data, offsets in text_blocks(column):
        starts, ends, at = word_bounds(data, offsets)
        count = np.diff(at)
        rows = np.flatnonzero(count)
        if not len(rows):
            continue
        kinds = _KIND[data]
        per_text = np.stack([_between(kinds == k, offsets) for k in range(1, 6)], axis=1)[rows]
        words, signs, letters = count[rows], per_text.sum(axis=1), np.maximum(per_text[:, 0] + per_text[:, 1], 1)
        hashes = word_hashes(data, starts)
        text = np.repeat(np.arange(last - first), count)
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        lettered = np.concatenate([[0], np.cumsum((kinds == 1) | (kinds == 2))])
        letterless = lettered[ends] == lettered[starts]
        ordered = np.lexsort((hashes, text))
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (np.diff(hashes[ordered]) != 0) | (np.diff(text[ordered]) != 0)
        stops = np.isin(data[ends - 1], [ord(c) for c in ".!?"])
        lines = _between(data == 10, offsets)[rows] + 1
        out[first + rows] = np.stack([
            np.log1p(words), signs / words, per_text[:, 0] / letters, per_text[:, 4] / signs, per_text[:, 2] / signs, per_text[:, 3] / signs,
            _between(letterless, at)[rows] / words, _between(new, at)[rows] / words**0.9, _between(same, at)[rows] / words,
            np.log1p(words / lines), np.log1p(words / (_between(stops, at)[rows] + 1)),
        ], axis=1)
    return out


def _between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text", rows_per_label: int = SAMPLE_PER_LABEL) -> AdditiveModel:
    """Fit on the features of ``rows_per_label`` documents at most of each label.

    ``labels`` has the id and a label, 1 for good and 0 for bad; nulls are left out.
    Documents are chosen by a hash of the id.  The score estimates the chance of label 1
    at the labels' shares among all labelled rows.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}

    @F.arrow_udf("array<double>")
    def measure(text: pa.Array) -> pa.Array:
        features = text_features(text)
        return pa.ListArray.from_arrays(np.arange(0, features.size + 1, len(FEATURES), dtype=np.int32), features.ravel())

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = label_sample(texts, known, rows_per_label).select("doc_id", "label", measure("text").alias("features")).toArrow().sort_by("doc_id")
    features = np.array(rows["features"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    positive = np.array(rows["label"].to_pylist(), dtype=float)
    weight = np.array([shares[int(y)] / max((positive == y).sum(), 1) for y in positive])
    return boost_tables(features, positive, weight / weight.mean() if len(weight) else weight)


def boost_tables(features: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> AdditiveModel:
    """Cyclic boosting of one-feature trees, then of two-feature trees for the best pairs."""
    count = features.shape[1]
    edges = [np.unique(np.quantile(features[:, f], np.arange(1, BINS) / BINS)) if len(features) else np.zeros(0) for f in range(count)]
    share = np.clip((positive * weight).sum() / max(weight.sum(), 1), 0.001, 0.999) if len(positive) else 0.5
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((count, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(positive)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(positive), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        return weight * (positive - p), weight * p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(count):
            gradient, curvature = slopes()
            step = RATE * _tree(np.bincount(bins[:, f], gradient, BINS), np.bincount(bins[:, f], curvature, BINS), 2)[0]
            model.tables[f] += step
            total += step[bins[:, f]]
    cells = {(a, b): (bins[:, a] * PAIR_BINS // BINS) * PAIR_BINS + bins[:, b] * PAIR_BINS // BINS for a, b in combinations(range(count), 2)}
    gradient, curvature = slopes()
    gains = {pair: _pair_tree(cell, gradient, curvature)[1] for pair, cell in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 2):
        for k, pair in enumerate(model.pairs):
            gradient, curvature = slopes()
            step = RATE * _pair_tree(cells[pair], gradient, curvature)[0]
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def _tree(gradient: np.ndarray, curvature: np.ndarray, splits: int) -> tuple[np.ndarray, float]:
    """Values per bin of a tree with up to ``splits`` levels over ordered bins, and its gain."""
    g, h = gradient.sum(), curvature.sum() + 1
    if splits and len(gradient) > 1:
        left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
        gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h) - g**2 / h
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-6:
            parts = [_tree(gradient[s], curvature[s], splits - 1) for s in (slice(None, cut), slice(cut, None))]
            return np.concatenate([parts[0][0], parts[1][0]]), parts[0][1] + parts[1][1]
    return np.full(len(gradient), g / h), g**2 / h


def _pair_tree(cell: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, float]:
    """Split one feature once and the other once in each half, in the better order."""
    g, h = (np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in (gradient, curvature))
    best = None
    for turn in (False, True):
        a, b = (g.T, h.T) if turn else (g, h)
        for cut in range(1, PAIR_BINS):
            parts = [_tree(a[s].sum(axis=0), b[s].sum(axis=0), 1) for s in (slice(None, cut), slice(cut, None))]
            gain = parts[0][1] + parts[1][1]
            if best is None or gain > best[1]:
                table = np.concatenate([np.tile(parts[0][0], (cut, 1)), np.tile(parts[1][0], (PAIR_BINS - cut, 1))])
                best = (table.T if turn else table), gain
    return best


def quality_score(spark: SparkSession, model: AdditiveModel, text: Column) -> Column:
    """Score (0 to 1) of every whole text; null and empty texts get that of all-zero features."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(text_features(text)))

    return score(text)
