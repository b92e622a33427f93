"""Best documents for each search item by exact integer term scores, found with ball trees.

A document is a sparse vector of the search terms it holds, an item one of term weights,
and the score their inner product.  Each block of documents is split into a tree of
balls; no document of a ball scores more than the ball's centre does, plus its radius
times the item's length.  Balls are opened best first until none can reach the tenth
place any more.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.token_arrays import text_blocks, word_bounds, word_hashes
from loanlens.session import cut_lineage

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
ENDS_TERM = np.ones(256, dtype=bool)
ENDS_TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

LEAF_ROWS = 16
BLOCK_CELLS = 4_000_000
MERGE_SALTS = 64

# Share of a value that exceeds the rounding errors of sums over all terms.
SLACK = 1e-9

SCORE_SCALE = 1_000_000_000
LENGTH_PERCENT = 75


class SearchItems(NamedTuple):
    """Ids, and each item's distinct terms and their repeats; terms are places in the sorted ``vocabulary`` of all items."""

    ids: pa.ChunkedArray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: np.ndarray


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rank all documents for every row of ``items`` (``item_id, text``) and keep the ``top`` highest.

    One row per item and place: ``item_id, rank, doc_id, score``.  Ties go to the smaller
    id, and documents with score 0 are left out.  Terms are compared with A-Z as a-z.  A
    term weighs the more the fewer documents hold it; its count in a document is damped
    and set against the document's length (:func:`term_weight`, :func:`term_shares`).  All
    scores are whole numbers.  An item's repeated terms count again.

    A document without terms, or with a null text, is no part of any statistic.  One
    without an id counts in the statistics but isn't returned.  Rows that repeat an id are
    ranked one by one, and so are repeated items.  Ids are whole numbers.  Other columns are
    not read.

    The items are the query set and are held by every task.  Each task returns ``top``
    documents per item at most, and those are merged in two steps.
    """
    queries = read_items(items)
    size = len(queries.vocabulary)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, lengths, at, terms, counts in _known_terms(batch.column(1), queries.vocabulary):
                lists = (pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(lengths), *lists], ["doc_id", "length", "terms", "counts"])

    found = cut_lineage(texts.mapInArrow(count_terms, "doc_id long, length long, terms array<int>, counts array<int>").where("length > 0"))
    docs_in_all, terms_in_all = found.agg(F.count("*"), F.sum("length")).first()
    holders = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(docs_in_all, holders.get(k, 0)) for k in range(size)], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.terms]
        for batch in batches:
            for first in range(0, batch.num_rows, rows := max(LEAF_ROWS, BLOCK_CELLS // max(1, size))):
                block = batch.slice(first, rows)
                tree = BallTree(_share_matrix(block, size, docs_in_all, terms_in_all), weights)
                ids = block.column(0).to_numpy()
                for terms, repeats, leaders in zip(queries.terms, queries.repeats, best, strict=True):
                    tree.search(terms, repeats, ids, leaders, top)
        item, score, doc_id = (pa.array([x[k] for x in ((n, score, -minus) for n, leaders in enumerate(best) for score, minus in leaders)], pa.int64()) for k in range(3))
        yield pa.RecordBatch.from_arrays([item, queries.ids.take(item).combine_chunks(), doc_id, score], ["item", "item_id", "doc_id", "score"])

    id_type = items.schema["item_id"].dataType.simpleString()
    leaders = found.where("doc_id is not null").mapInArrow(search, f"item long, item_id {id_type}, doc_id long, score long")
    best_first = [F.desc("score"), F.asc("doc_id")]
    salted = Window.partitionBy("item", F.pmod(F.hash("doc_id"), F.lit(MERGE_SALTS))).orderBy(*best_first)
    merged = leaders.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*best_first)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def read_items(items: DataFrame) -> SearchItems:
    """Bring the query set to Spark's driver as term places."""
    table = items.select("item_id", "text").toArrow()
    hashes = [words[at[k] : at[k + 1]] for first, last, words, at in _term_hashes(table["text"]) for k in range(last - first)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *hashes]))
    counted = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
    return SearchItems(table["item_id"], [terms for terms, _ in counted], [repeats for _, repeats in counted], vocabulary)


def term_weight(docs: int, holders: int) -> int:
    """Weight of a term that ``holders`` of ``docs`` documents hold."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holders + 1)))


def term_shares(counts: np.ndarray, lengths: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """What terms that occur ``counts`` times in documents of ``lengths`` terms add to the score, per unit of weight.

    ``docs`` documents hold ``terms`` terms in all.  Three quarters of a document's length,
    against the average one, count against it.
    """
    length_percent = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * docs // terms
    return SCORE_SCALE * counts // (1000 * counts + 8 * length_percent)


class BallTree:
    """A block of documents split into ever smaller balls.

    A ball's documents hold few of all terms, so only those count towards the length of an
    item that its radius is multiplied with.  Centres, radii and bounds are floating-point
    numbers; ``SLACK`` exceeds all that rounding can take off a bound.
    """

    def __init__(self, shares: np.ndarray, weights: np.ndarray):
        self.shares, self.weights = shares, weights
        points = shares.astype(np.float64)
        lengths = np.einsum("ij,ij->i", points, points)
        self.order = np.arange(len(shares))
        self.spans, self.children, centres, radii, held = [(0, len(shares))], [], [], [], []
        for begin, end in self.spans:
            rows = self.order[begin:end]
            inside = points[rows]
            centre = inside.mean(axis=0)
            apart = lengths[rows] - 2 * (inside @ centre) + centre @ centre
            centres.append(centre)
            held.append(centre > 0)
            radii.append(math.sqrt(max(0.0, apart.max()) + SLACK * lengths[rows].max()))
            if end - begin <= LEAF_ROWS:
                self.children.append(None)
                continue
            one = inside[apart.argmax()]
            other = inside[(lengths[rows] - 2 * (inside @ one)).argmax()]
            half = (end - begin) // 2
            self.order[begin:end] = rows[np.argpartition(inside @ (other - one), half)]
            self.children.append((len(self.spans), len(self.spans) + 1))
            self.spans += [(begin, begin + half), (begin + half, end)]
        # By term, since a search reads the columns of an item's terms.
        self.centres, self.held, self.radii = np.array(centres).T.copy(), np.array(held).T.copy(), np.array(radii)

    def search(self, terms: np.ndarray, repeats: np.ndarray, ids: np.ndarray, leaders: list[tuple[int, int]], top: int) -> int:
        """Add this block's documents to an item's ``leaders``, a heap of (score, -id); return how many were scored."""
        wanted = repeats * self.weights[terms]
        reach = self.radii * np.sqrt((wanted.astype(np.float64) ** 2) @ self.held[terms])
        bounds = ((wanted @ self.centres[terms] + reach) * (1 + SLACK) + SLACK).tolist()
        open_balls, scored = [(-bounds[0], 0)], 0
        while open_balls:
            bound, ball = heapq.heappop(open_balls)
            # An equal score can still win by its smaller id.
            if len(leaders) == top and -bound < leaders[0][0]:
                break
            if self.children[ball]:
                for child in self.children[ball]:
                    heapq.heappush(open_balls, (-bounds[child], child))
                continue
            rows = self.order[slice(*self.spans[ball])]
            scores = self.shares[rows[:, None], terms] @ wanted
            scored += len(rows)
            for k in np.flatnonzero(scores >= (leaders[0][0] if len(leaders) == top else 1)):
                found = int(scores[k]), -int(ids[rows[k]])
                if len(leaders) < top:
                    heapq.heappush(leaders, found)
                else:
                    heapq.heappushpop(leaders, found)
        return scored


def _term_hashes(column: pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, row after the last, hashes of all terms and each text's offsets among them, block by block."""
    for first, last, data, offsets in text_blocks(column):
        starts, _, at = word_bounds(data, offsets, ENDS_TERM)
        yield first, last, word_hashes(data, starts, ENDS_TERM), at


def _known_terms(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lengths of all texts, and which terms of the vocabulary each holds how often."""
    for first, last, hashes, at in _term_hashes(column):
        place = np.searchsorted(vocabulary, hashes)
        known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
        text = np.repeat(np.arange(last - first), np.diff(at))
        pairs, counts = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
        text, terms = np.divmod(pairs, max(1, len(vocabulary)))
        yield first, last, np.diff(at), np.searchsorted(text, np.arange(last - first + 1)), terms, counts


def _share_matrix(block: pa.RecordBatch, size: int, docs: int, terms: int) -> np.ndarray:
    """Term shares of a block's documents over the whole vocabulary."""
    counts = block.column(3).flatten().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(block.num_rows), pc.list_value_length(block.column(2)).to_numpy())
    matrix = np.zeros((block.num_rows, size), dtype=np.int64)
    matrix[row, block.column(2).flatten().to_numpy()] = term_shares(counts, block.column(1).to_numpy()[row], docs, terms)
    return matrix
