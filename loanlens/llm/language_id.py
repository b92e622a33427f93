"""Language of a text: its family first, then the language within the family.

Both steps are linear support vector machines, one for each pair of classes, over hashed
runs of two and three bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.linear_models import fit_margins, sigmoid
from loanlens.llm.samples import label_sample
from loanlens.llm.token_arrays import FOLD, text_blocks

FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
BUCKETS = 4096
SAMPLE_PER_LANGUAGE = 1200
UNDETERMINED = "und"

# Bytes that can't be part of a letter count as a space.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_CODE = np.where(_LETTER[FOLD], FOLD, 0x20).astype(np.uint32)


@dataclass
class LanguageModel:
    """One column of ``weights`` for each pair of classes; ``pairs`` has the classes' numbers."""

    languages: list[str]
    families: list[str]
    family_of: np.ndarray
    pairs: list[tuple[bool, int, int]]
    weights: np.ndarray
    intercepts: np.ndarray


def language_family(language: str) -> str:
    """Family of a language code; one that isn't listed is a family of its own."""
    return next((name for name, members in FAMILIES.items() if language.split("-")[0].lower() in members), language)


def _gram_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([_CODE[data], np.full(2, 0x20, dtype=np.uint32)])
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(263) + codes[2:]
    scramble = np.uint32(2654435761)
    return (pairs[:-1] * scramble >> np.uint32(20)).astype(np.int64), (triples * scramble >> np.uint32(20)).astype(np.int64)


def _profiles(column: pa.ChunkedArray) -> np.ndarray:
    """Root of the share of each bucket in each text."""
    out = np.zeros((len(column), BUCKETS), dtype=np.float32)
    for first, last, data, offsets in text_blocks(column):
        for k in range(last - first):
            for grams in _gram_buckets(data[offsets[k] : offsets[k + 1]]):
                out[first + k] += np.bincount(grams, minlength=BUCKETS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def fit_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", rows_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``rows_per_language`` documents at most of each non-null language, chosen by a hash of the id."""
    named = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(language_column).alias("label")).where("text is not null")
    sample = label_sample(named, named, rows_per_language).toArrow().sort_by("doc_id")
    labels = np.array(sample["label"].to_pylist(), dtype=object)
    languages = sorted(set(labels))
    families = sorted({language_family(x) for x in languages})
    family_of = np.array([families.index(language_family(x)) for x in languages], dtype=np.int64)
    if not languages:
        return LanguageModel([], [], family_of, [], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0))
    profiles = _profiles(sample["text"])
    spread = profiles.std(axis=0) + 1e-4
    scaled = profiles / spread / np.sqrt(BUCKETS)
    language = np.array([languages.index(x) for x in labels])
    pairs, weights, intercepts = [], [], []
    contests = [(True, a, b) for a, b in combinations(range(len(families)), 2)]
    contests += [(False, a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]
    for of_families, a, b in contests:
        of = family_of[language] if of_families else language
        rows = (of == a) | (of == b)
        w, intercept = fit_margins(scaled[rows], of[rows] == a, penalty=1e-4)
        pairs.append((of_families, a, b))
        weights.append(w / spread / np.sqrt(BUCKETS))
        intercepts.append(intercept)
    stacked = np.stack(weights, axis=1) if weights else np.zeros((BUCKETS, 0))
    return LanguageModel(languages, families, family_of, pairs, stacked.astype(np.float32), np.array(intercepts))


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict every text's language: one row per input row, ``doc_id, lang_pred, score``.

    The family that wins most of its contests is chosen, then the language that wins most
    within it; margins break ties.  ``score`` (0 to 1) is the winner's least certain
    contest.  A text that is null or has no letter, and any text if the model has learned
    no language, is ``und`` with score 0.  Whole texts are read, of any length.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _predict(batch.column(1), shared.value)
            names = pa.array([*shared.value.languages, UNDETERMINED], pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(score)], ["doc_id", "lang_pred", "score"])

    return texts.mapInArrow(predict, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def _predict(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    best = np.full(len(column), len(model.languages))
    score = np.zeros(len(column))
    if not model.languages:
        return best, score
    for first, last, data, offsets in text_blocks(column):
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            continue
        pairs, triples = _gram_buckets(data)
        sums = np.empty((len(filled), len(model.pairs)))
        for c in range(len(model.pairs)):
            own = np.ascontiguousarray(model.weights[:, c])
            sums[:, c] = np.add.reduceat(own[pairs] + own[triples], offsets[filled], dtype=np.float64)
        margins = sums / (2 * np.diff(offsets)[filled])[:, None] + model.intercepts
        some_family, family_score = _winners(margins, model.pairs, True, len(model.families), np.ones((len(filled), len(model.families)), dtype=bool))
        winner, own_score = _winners(margins, model.pairs, False, len(model.languages), model.family_of[None, :] == some_family[:, None])
        letter = np.add.reduceat(_LETTER[FOLD[data]].astype(np.int64), offsets[filled]) > 0
        plain = np.add.reduceat((_LETTER[FOLD[data]] & (data < 0x80)).astype(np.int64), offsets[filled]) > 0
        for k in np.flatnonzero(letter & ~plain):
            letter[k] = any(c.isalpha() for c in column[first + int(filled[k])].as_py())
        best[first + filled[letter]] = winner[letter]
        score[first + filled[letter]] = np.minimum(family_score, own_score)[letter]
    return best, score


def _winners(margins: np.ndarray, pairs: list, of_families: bool, classes: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The allowed class with most wins in each row, and its least sure contest as a share of one."""
    wins = np.where(allowed, 0.0, -np.inf)
    least = np.full((len(margins), classes), 40.0)
    for c, (family, a, b) in enumerate(pairs):
        if family == of_families:
            margin = margins[:, c]
            wins[:, a] += (margin > 0) + 1e-3 * np.tanh(margin)
            wins[:, b] += (margin <= 0) - 1e-3 * np.tanh(margin)
            least[:, a] = np.minimum(least[:, a], margin)
            least[:, b] = np.minimum(least[:, b], -margin)
    best = wins.argmax(axis=1)
    return best, sigmoid(2 * least[np.arange(len(best)), best])
