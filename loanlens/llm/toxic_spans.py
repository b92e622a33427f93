"""Toxic spans of texts, tagged by a linear-chain conditional random field.

Each sentence is a chain of words in the state clean or toxic.  A word's own features are
its hash and those of its first bytes, so that inflected and compound forms share what is
learned.  Forward-backward marginals give the offending places and a score per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.linear_models import fit_logistic, sigmoid
from loanlens.llm.samples import label_sample
from loanlens.llm.token_arrays import BYTE_VALUES, mix64, powers_up_to, text_blocks, word_bounds, word_hashes

SAMPLE_PER_LABEL = 1500
BUCKET_BITS = 18
PREFIX_BYTES = (4, 5, 6, 7)
STEPS = 25

_NO_LETTER = np.ones(256, dtype=bool)
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
_ENDS_CHAIN = np.zeros(256, dtype=bool)
_ENDS_CHAIN[[ord(c) for c in ".!?\n"]] = True


@dataclass
class SpanModel:
    """Weights of word features for the toxic state, transition scores [from, to], and the document score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: tuple[np.ndarray, float]


@dataclass
class Chains:
    """Words of many texts: feature buckets, byte places, offsets per text, and the order of steps.

    ``order`` puts the first words of all chains first, longest chain first, then their
    second words, and so on; ``active`` is the number of chains at each step.
    """

    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    order: np.ndarray
    active: np.ndarray


def read_chains(data: np.ndarray, offsets: np.ndarray) -> Chains:
    starts, ends, at = word_bounds(data, offsets, _NO_LETTER)
    if not len(starts):
        return Chains(np.zeros((0, 1 + len(PREFIX_BYTES)), dtype=np.int64), starts, ends, at, starts, starts)
    columns = [word_hashes(data, starts, _NO_LETTER)]
    prefix = np.zeros(len(starts), dtype=np.uint64)
    factors = powers_up_to(max(PREFIX_BYTES))
    for k in range(max(PREFIX_BYTES)):
        inside = starts + k < ends
        prefix += np.where(inside, BYTE_VALUES[data[np.minimum(starts + k, ends - 1)]], np.uint64(0)) * factors[k]
        if k + 1 in PREFIX_BYTES:
            columns.append(mix64(prefix + np.uint64(k + 1)))
    features = (np.stack(columns, axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    marks = np.concatenate([[0], np.cumsum(_ENDS_CHAIN[data])])
    begins = np.ones(len(starts), dtype=bool)
    begins[1:] = marks[starts[1:]] > marks[ends[:-1]]
    begins[at[at < len(starts)]] = True
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, len(starts)))
    rank = np.empty(len(first), dtype=np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(first))
    place = np.arange(len(starts)) - np.repeat(first, sizes)
    active = np.bincount(place)
    order = np.empty(len(starts), dtype=np.int64)
    order[(np.cumsum(active) - active)[place] + np.repeat(rank, sizes)] = np.arange(len(starts))
    return Chains(features, starts, ends, at, order, active)


def toxic_marginals(chains: Chains, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each word to be toxic given its sentence, and the expected count of each move."""
    count = len(chains.order)
    if not count:
        return np.zeros(0), np.zeros((2, 2))
    own = sigmoid(model.weights[chains.features].sum(axis=1) + model.bias)[chains.order]
    (t00, t01), (t10, t11) = np.exp(model.moves)
    steps = np.concatenate([[0], np.cumsum(chains.active)])
    forward, backward = own.copy(), np.full(count, 0.5)
    for k in range(1, len(chains.active)):
        now = slice(steps[k], steps[k + 1])
        a, e = forward[steps[k - 1] : steps[k - 1] + chains.active[k]], own[now]
        toxic, clean = e * ((1 - a) * t01 + a * t11), (1 - e) * ((1 - a) * t00 + a * t10)
        forward[now] = toxic / (toxic + clean)
    for k in range(len(chains.active) - 1, 0, -1):
        now = slice(steps[k], steps[k + 1])
        toxic, clean = own[now] * backward[now], (1 - own[now]) * (1 - backward[now])
        to_toxic, to_clean = t10 * clean + t11 * toxic, t00 * clean + t01 * toxic
        backward[steps[k - 1] : steps[k - 1] + chains.active[k]] = to_toxic / (to_toxic + to_clean)
    toxic, clean = forward * backward, (1 - forward) * (1 - backward)
    marginals = np.empty(count)
    marginals[chains.order] = toxic / (toxic + clean)
    later = np.arange(chains.active[0], count)
    earlier = later - np.repeat(chains.active[:-1], chains.active[1:])
    a, e, b = forward[earlier], own[later], backward[later]
    both = np.stack([(1 - a) * t00 * (1 - e) * (1 - b), (1 - a) * t01 * e * b, a * t10 * (1 - e) * (1 - b), a * t11 * e * b])
    return marginals, (both / both.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _document_features(marginals: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Expected number of toxic words, its root per word, and the likeliest word, for each text."""
    counts = np.diff(at)
    out = np.zeros((len(counts), 3))
    rows = np.flatnonzero(counts)
    if len(rows):
        total = np.add.reduceat(marginals, at[:-1][rows])
        out[rows] = np.stack([np.log1p(total), np.sqrt(total / counts[rows]), np.maximum.reduceat(marginals, at[:-1][rows])], axis=1)
    return out


def words_of_toxic_texts(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label words from the labels of their texts.

    A word of a toxic text is toxic if one of its features stands in significantly more
    toxic texts than its share of all texts (likelihood ratio, corrected for the number of
    features) and in few others.
    """
    buckets = 1 << BUCKET_BITS
    seen = np.zeros((2, buckets))
    for f in range(features.shape[1]):
        pairs = np.unique(text * buckets + features[:, f])
        bucket, from_toxic = pairs % buckets, toxic[pairs // buckets]
        own = np.stack([np.bincount(bucket[~from_toxic], minlength=buckets), np.bincount(bucket[from_toxic], minlength=buckets)])
        seen += own
    clean_texts, toxic_texts = max((~toxic).sum(), 1), max(toxic.sum(), 1)
    share = toxic_texts / (toxic_texts + clean_texts)
    found = seen[1] / np.maximum(seen.sum(axis=0), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (seen[1] * np.log(found / share) + np.where(seen[0] > 0, seen[0] * np.log((1 - found) / (1 - share)), 0))
    rates = (seen[1] / toxic_texts) > 10 * (seen[0] / clean_texts)
    marked = rates & (ratio > 2 * np.log(max((seen.sum(axis=0) > 0).sum(), 2)))
    return toxic[text] & marked[features].any(axis=1)


def fit_span_model(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text", rows_per_label: int = SAMPLE_PER_LABEL) -> SpanModel:
    """Fit on ``rows_per_label`` documents at most of each label, chosen by a hash of the id.

    ``labels`` has the id and a label, 1 for toxic and 0 for clean; nulls are left out.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("text is not null")
    sample = label_sample(texts, known, rows_per_label).toArrow().sort_by("doc_id")
    toxic = np.array(sample["label"].to_pylist(), dtype=np.int64) == 1
    model = SpanModel(np.zeros(1 << BUCKET_BITS), -4.0, np.zeros((2, 2)), (np.zeros(3), -4.0))
    if toxic.all() or not toxic.any():
        return model
    parts = [read_chains(data, offsets) for _, _, data, offsets in text_blocks(sample["text"])]
    words = np.concatenate([np.diff(c.at) for c in parts])
    features = np.concatenate([c.features for c in parts])
    tagged = words_of_toxic_texts(features, np.repeat(np.arange(len(words)), words), toxic).astype(float)
    edges = np.concatenate([[0], np.cumsum([len(c.order) for c in parts])])
    _climb(model, parts, [tagged[a:b] for a, b in zip(edges, edges[1:], strict=False)])
    per_text = np.concatenate([_document_features(toxic_marginals(c, model)[0], c.at) for c in parts])
    weight = np.where(toxic, shares[1] / toxic.sum(), shares[0] / (~toxic).sum())
    model.document = fit_logistic(per_text, toxic.astype(float), weight)
    return model


def _climb(model: SpanModel, parts: list[Chains], tags: list[np.ndarray]) -> None:
    """Raise the likelihood of the tags by gradient steps with a scale for each parameter."""
    buckets = len(model.weights)
    total = sum(len(t) for t in tags)
    first, second = np.zeros(buckets + 5), np.zeros(buckets + 5)
    observed = np.zeros((2, 2))
    for chains, tag in zip(parts, tags, strict=True):
        own = tag[chains.order]
        later = np.arange(chains.active[0] if len(chains.active) else 0, len(own))
        earlier = later - np.repeat(chains.active[:-1], chains.active[1:])
        observed += np.bincount((2 * own[earlier] + own[later]).astype(int), minlength=4).reshape(2, 2)
    for step in range(1, STEPS + 1):
        gradient, expected = np.zeros(buckets + 5), np.zeros((2, 2))
        for chains, tag in zip(parts, tags, strict=True):
            marginals, moves = toxic_marginals(chains, model)
            miss = tag - marginals
            gradient[:buckets] += np.bincount(chains.features.ravel(), np.repeat(miss, chains.features.shape[1]), buckets)
            gradient[buckets] += miss.sum()
            expected += moves
        gradient[buckets + 1 :] = (observed - expected).ravel()
        gradient[:buckets] -= 0.02 * model.weights
        gradient /= total
        first = 0.8 * first + 0.2 * gradient
        second = 0.95 * second + 0.05 * gradient**2
        move = 0.3 * (first / (1 - 0.8**step)) / (np.sqrt(second / (1 - 0.95**step)) + 1e-7)
        model.weights = model.weights + move[:buckets]
        model.bias += move[buckets]
        model.moves = np.clip(model.moves + move[buckets + 1 :].reshape(2, 2), -4, 4)


def tag_toxic_spans(docs: DataFrame, model: SpanModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text and mark its toxic words: ``doc_id, score, spans``, one row per input row.

    ``score`` is 0 to 1.  ``spans`` has the first character and the one after the last of
    each run of words that are toxic with a chance of one half or more.  Null and empty
    texts have no spans and the score of a text without toxic words.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, begins, stops, sizes = [], [], [], []
            for _, _, data, offsets in text_blocks(batch.column(1)):
                chains = read_chains(data, offsets)
                marginals, _ = toxic_marginals(chains, shared.value)
                weights, intercept = shared.value.document
                scores.append(sigmoid(_document_features(marginals, chains.at) @ weights + intercept))
                for out, found in zip((begins, stops, sizes), _spans(data, offsets, chains, marginals >= 0.5), strict=True):
                    out.append(found)
            edges = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
            lists = [pa.ListArray.from_arrays(edges, np.concatenate([np.zeros(0, np.int32), *x]).astype(np.int32)) for x in (begins, stops)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores])), *lists], ["doc_id", "score", "begin", "stop"])

    tagged = texts.mapInArrow(tag, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double, begin array<int>, stop array<int>")
    return tagged.select("doc_id", "score", F.arrays_zip("begin", "stop").alias("spans"))


def _spans(data: np.ndarray, offsets: np.ndarray, chains: Chains, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character bounds of the runs of toxic words, and the number of runs of each text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(chains.at))
    linked = np.zeros(len(toxic) + 1, dtype=bool)
    linked[1:-1] = toxic[1:] & toxic[:-1] & (text[1:] == text[:-1])
    first, last = np.flatnonzero(toxic & ~linked[:-1]), np.flatnonzero(toxic & ~linked[1:])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    origin = chars[offsets[text[first]]]
    return chars[chains.starts[first]] - origin, chars[chains.ends[last]] - origin, np.bincount(text[first], minlength=len(offsets) - 1)
