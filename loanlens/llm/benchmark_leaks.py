"""Benchmark passages in documents, found by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.token_arrays import shingle_hashes, text_blocks, word_bounds, word_hashes

BLOCK_CHARS = 20_000_000


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text", min_words: int = 5, min_coverage: float = 0.5,
) -> DataFrame:
    """Find the benchmark items that tiles of a document's text cover.

    One row per document and item found: ``doc_id, item_id, tiles, matched_words,
    item_words, coverage``.  A tile is a run of ``min_words`` words or more that stands in
    both texts, A-Z taken as a-z; tiles don't overlap in either text, and the longest are
    laid first, so a passage counts in whatever order its parts appear.  An item is found
    when tiles cover ``min_coverage`` of its words.  An item of fewer words must appear
    whole.  Null and wordless texts match nothing; repeated rows repeat their results.

    The benchmark is the query set.  It is cut into blocks of at most ``BLOCK_CHARS``
    characters, sent to the tasks one block at a time, and every document is compared
    with every block where it stands, without a shuffle.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * chars // BLOCK_CHARS
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, tiles int, matched_words int, item_words int, coverage double"
    found = None
    for block in range(blocks):
        queries = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        part = _search(texts, queries, schema, min_words, min_coverage)
        found = part if found is None else found.unionByName(part)
    return found


def _search(texts: DataFrame, queries: pa.Table, schema: str, min_words: int, min_coverage: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(_seeds(queries["text"], min_words))
    item_ids = queries["item_id"].combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, by_length = shared.value
        for batch in batches:
            rows = []
            for first, last, data, offsets in text_blocks(batch.column(1)):
                starts, _, at = word_bounds(data, offsets)
                words = word_hashes(data, starts)
                for length, seeds in by_length.items():
                    for (doc, item), matches in _shared_runs(words, at, length, seeds).items():
                        tiles = lay_tiles(matches, length)
                        covered = sum(size for _, _, size in tiles)
                        if covered >= min_coverage * sizes[item]:
                            rows.append((first + doc, item, len(tiles), covered, int(sizes[item])))
            if rows:
                doc, item, tiles, covered, size = map(np.array, zip(*rows, strict=True))
                columns = [batch.column(0).take(pa.array(doc)), item_ids.take(pa.array(item)), *(pa.array(x, pa.int32()) for x in (tiles, covered, size)), pa.array(covered / size)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "tiles", "matched_words", "item_words", "coverage"])

    return texts.mapInArrow(search, schema)


def _seeds(column: pa.ChunkedArray, min_words: int) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Word counts of the items, and by seed length the sorted seeds with their item and place."""
    sizes, parts = [np.zeros(0, dtype=np.int64)], defaultdict(list)
    for first, last, data, offsets in text_blocks(column):
        starts, _, at = word_bounds(data, offsets)
        words, counts = word_hashes(data, starts), np.diff(at)
        sizes.append(counts)
        for length in {min(min_words, int(n)) for n in np.unique(counts) if n}:
            seeds, runs = shingle_hashes(words, at, length)
            item = np.repeat(np.arange(last - first), np.diff(runs))
            own = np.minimum(counts[item], min_words) == length
            parts[length].append((seeds[own], item[own] + first, (np.arange(len(item)) - runs[item])[own]))
    by_length = {}
    for length, found in parts.items():
        seeds, item, place = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(seeds, kind="stable")
        by_length[length] = seeds[order], item[order], place[order]
    return np.concatenate(sizes), by_length


def _shared_runs(words: np.ndarray, at: np.ndarray, length: int, seeds: tuple) -> dict[tuple[int, int], list[tuple[int, int, int]]]:
    """Longest common runs of each document and item: (place in the document, place in the item, words)."""
    known, item_of, place_of = seeds
    rolling, runs = shingle_hashes(words, at, length)
    low = np.searchsorted(known, rolling)
    hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == rolling)
    if not len(hits):
        return {}
    doc = np.searchsorted(runs, hits, side="right") - 1
    enough = np.diff(at)[doc] >= length
    hits, doc = hits[enough], doc[enough]
    low = low[hits]
    repeats = np.searchsorted(known, rolling[hits], side="right") - low
    entry = np.arange(repeats.sum()) + np.repeat(low - np.cumsum(repeats) + repeats, repeats)
    doc, here = np.repeat(doc, repeats), np.repeat(hits - runs[doc], repeats)
    item, there = item_of[entry], place_of[entry]
    order = np.lexsort((here, here - there, item, doc))
    doc, here, item, there = doc[order], here[order], item[order], there[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(here - there) != 0) | (np.diff(here) != 1)
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(doc))) + length - 1
    out = defaultdict(list)
    for k, size in zip(begins, sizes, strict=True):
        out[int(doc[k]), int(item[k])].append((int(here[k]), int(there[k]), int(size)))
    return out


def lay_tiles(matches: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedily keep the longest matches whose words no earlier tile has marked in either text.

    A match that tiles cut is tried again with its free parts that are long enough.
    """
    tiles: list[tuple[int, int, int]] = []
    left = defaultdict(set)
    for here, there, size in matches:
        left[size].add((here, there))
    marked_here: set[int] = set()
    marked_there: set[int] = set()
    while left:
        size = max(left)
        for here, there in sorted(left.pop(size)):
            free = [here + k not in marked_here and there + k not in marked_there for k in range(size)]
            if all(free):
                tiles.append((here, there, size))
                marked_here.update(range(here, here + size))
                marked_there.update(range(there, there + size))
                continue
            begin = 0
            for k in range(size + 1):
                if k == size or not free[k]:
                    if k - begin >= least:
                        left[k - begin].add((here + begin, there + begin))
                    begin = k + 1
    return tiles
