"""Passages repeated across documents, found by hashing runs of sentences and their pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.token_arrays import mix64, odd_numbers, text_blocks, word_bounds, word_hashes
from loanlens.session import stage_table

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?,;:"]] = True

# Most words of a piece, a power of two.  With runs of 20 words, 8 is the most at which every passage of 50 words holds a whole run.
PIECE_WORDS = 8


def drop_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_sentences: int = 3, min_words: int = 20) -> DataFrame:
    """Remove what a repeated run of sentences or their pieces covers, but for its first place.

    One row per input row: ``doc_id, text, sentences, removed_sentences``, the last being
    the sentences removed in whole or in part.  A sentence ends at a line's end or after a
    word with one of ``.!?,;:`` at its end; clauses count as sentences.  Longer ones are
    cut into pieces of at most ``PIECE_WORDS`` words, at words whose hash is the smallest
    among their neighbours.  Equal passages are so cut at the same words, and one of 50
    words is found wherever it begins and ends, with or without punctuation.

    From each piece on, the shortest run of ``min_sentences`` pieces and ``min_words``
    words is hashed; so is the shortest run up to the end of whole sentences that are long
    enough.  Of equal runs, A-Z taken as a-z, the one with the smallest (id, place) is the
    first and stays.  Texts of which nothing is removed come back as they are; nulls
    stay null.  Rows that repeat an id share what is removed; rows without an id are not
    compared.  Other columns are not read.

    Runs are counted by their hashes alone, with map-side aggregation, so a passage that
    very many documents share is no hot key there.  Places are compared for repeated runs
    only.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                _, at, hashes, words, heads = _pieces(data, offsets)
                run, begin, stop = _run_hashes(hashes, words, heads, at, min_sentences, min_words)
                doc = np.searchsorted(at, begin, side="right") - 1
                ids = batch.column(0)[first:last].take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), ids, pa.array((begin - at[doc]).astype(np.int32)), pa.array((stop - at[doc]).astype(np.int32))], ["run", "doc_id", "begin", "stop"])

    spans = texts.where("doc_id is not null").mapInArrow(runs, f"run long, doc_id {id_type}, begin int, stop int")
    place = F.struct("doc_id", "begin")
    repeated = spans.groupBy("run").count().where("count > 1").select("run")
    places = stage_table(spans.join(repeated, "run", "left_semi"))
    later = places.join(places.groupBy("run").agg(F.min(place).alias("first_place")), "run").where(place != F.col("first_place"))
    cuts = later.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "stop")).alias("cuts"))
    columns = F.transform("cuts", lambda c: c["begin"]), F.transform("cuts", lambda c: c["stop"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _without_cuts(batch)

    return texts.join(cuts, "doc_id", "left").select("doc_id", "text", columns[0].alias("begins"), columns[1].alias("stops")).mapInArrow(
        cut, f"doc_id {id_type}, text string, sentences int, removed_sentences int"
    )


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each piece, offsets of each text's pieces, their hashes and word counts, and whether a sentence begins there."""
    starts, ends, at = word_bounds(data, offsets)
    if not len(starts):
        return starts, np.zeros(len(offsets), dtype=np.int64), np.zeros(0, dtype=np.uint64), starts, np.zeros(0, dtype=bool)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    after = _ENDS_SENTENCE[data[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1]])
    heads = np.concatenate([[True], after])
    heads[at[at < len(starts)]] = True
    hashes = word_hashes(data, starts)
    first = np.flatnonzero(heads | _smallest_nearby(hashes, np.cumsum(heads)))
    words = np.diff(np.append(first, len(starts)))
    place = np.arange(len(starts)) - np.repeat(first, words)
    return starts[first], np.searchsorted(first, at), mix64(np.add.reduceat(mix64(hashes + place.astype(np.uint64)), first)), words, heads[first]


def _smallest_nearby(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Mark the words with the smallest hash of any ``PIECE_WORDS`` words in a row of one sentence."""
    count = len(hashes) - PIECE_WORDS + 1
    if count < 1:
        return np.zeros(len(hashes), dtype=bool)
    least, step = hashes, 1
    while step < PIECE_WORDS:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.where(sentence[:count] == sentence[PIECE_WORDS - 1 :], least, np.uint64(0))
    highest, step = np.pad(least, PIECE_WORDS - 1), 1
    while step < PIECE_WORDS:
        highest = np.maximum(highest[:-step], highest[step:])
        step *= 2
    return highest == hashes


def _shortest_runs(words: np.ndarray, at: np.ndarray, min_count: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the shortest run from each part on that is long enough and within a text."""
    total = np.concatenate([[0], np.cumsum(words)])
    begin = np.arange(len(words))
    stop = np.maximum(np.searchsorted(total, total[:-1] + min_words), begin + min_count)
    fits = stop <= np.repeat(at[1:], np.diff(at))
    return begin[fits], stop[fits]


def _run_hashes(hashes: np.ndarray, words: np.ndarray, heads: np.ndarray, at: np.ndarray, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first piece and end of each run."""
    begin, stop = _shortest_runs(words, at, min_sentences, min_words)
    if len(begin):
        # Runs from each piece on can leave the last words of equal sentences out.
        first = np.append(np.flatnonzero(heads), len(words))
        _, ends = _shortest_runs(np.add.reduceat(words, first[:-1]), np.searchsorted(first, at), min_sentences, min_words)
        last = np.setdiff1d(first[ends], stop)
        total = np.concatenate([[0], np.cumsum(words)])
        begin = np.append(begin, np.minimum(np.searchsorted(total, total[last] - min_words, side="right") - 1, last - min_sentences))
        stop = np.append(stop, last)
    run = np.zeros(len(begin), dtype=np.uint64)
    factors = odd_numbers(int((stop - begin).max(initial=0)), 3)
    for k, factor in enumerate(factors):
        more = begin + k < stop
        run[more] += hashes[begin[more] + k] * factor
    return mix64(run), begin, stop


def _without_cuts(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column(1).to_pylist()
    counts = np.zeros(len(texts), dtype=np.int32)
    removed = np.zeros(len(texts), dtype=np.int32)
    for first, last, data, offsets in text_blocks(batch.column(1)):
        starts, at, _, _, heads = _pieces(data, offsets)
        sentence = np.cumsum(heads)
        counts[first:last] = np.diff(np.concatenate([[0], sentence])[at])
        for k in range(first, last):
            if batch.column(2)[k].is_valid:
                own = slice(at[k - first], at[k - first + 1])
                gone = np.zeros(own.stop - own.start, dtype=bool)
                for begin, stop in zip(batch.column(2)[k].as_py(), batch.column(3)[k].as_py(), strict=True):
                    gone[begin:stop] = True
                removed[k] = len(np.unique(sentence[own][gone]))
                low, high = offsets[k - first], offsets[k - first + 1]
                edges = np.concatenate([starts[own], [high]])
                kept = [data[low : edges[0]], *(data[edges[j] : edges[j + 1]] for j in np.flatnonzero(~gone))]
                texts[k] = b"".join(x.tobytes() for x in kept).decode()
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts), pa.array(removed)], ["doc_id", "text", "sentences", "removed_sentences"])
