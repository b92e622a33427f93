"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch cuts the hash range into buckets and keeps of each bucket's smallest shingle
hash only its leading-zero count and a few mantissa bits, 16 bits in all.  Registers are
banded; documents that share a band come into one group, inside which the share of equal
registers, corrected for chance collisions, estimates the similarity of a pair before
its full sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.token_arrays import mix64, odd_numbers, shingle_hashes, text_blocks, word_bounds, word_hashes
from loanlens.session import cut_lineage

BAND_ROWS = 6
MISSED_PAIRS = 1e-6
MANTISSA_BITS = 10
BLOCK_SHINGLES = 600_000


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``min_percent`` of their union or more.

    One row per document: ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is
    the smallest id that links reach, and ``kept`` marks the document that bears it.
    Words are compared with A-Z as a-z.  A text of fewer than ``shingle_words`` words is
    one shingle; a null or wordless text has none, links with nothing and is kept.  Rows
    that repeat an id count as one document if their texts agree; a null id is its own
    component (null) and is kept.  Other columns are not read.

    A pair at the threshold shares no band with a probability of one in a million; no
    other limit drops links.  Equal sets are joined by their fingerprints first, so exact
    copies never meet again.  Groups that share bands are compared in blocks of bounded
    size, each pair of blocks in its own task.
    """
    share = min_percent / 100
    bands = math.ceil(math.log(MISSED_PAIRS) / math.log(1 - share**BAND_ROWS))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets in _sets(batch.column(1), shingle_words):
                registers = np.stack([_registers(s, bands * BAND_ROWS) for s in sets])
                prints = np.array([_fingerprint(s) for s in sets], dtype=np.uint64).reshape(-1, 2)
                keys = pa.ListArray.from_arrays(np.arange(0, (last - first) * bands + 1, bands, dtype=np.int32), _band_keys(registers, bands).view(np.int64).ravel())
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(sizes), *(pa.array(prints[:, k].copy().view(np.int64)) for k in (0, 1)), keys], ["doc_id", "n_shingles", "print_a", "print_b", "bands"])

    sketches = cut_lineage(texts.mapInArrow(sketch, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"))
    same = ["n_shingles", "print_a", "print_b"]
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    firsts = filled.join(classes, same).where(F.col("doc_id") == F.col("first_id")).dropDuplicates(["doc_id", *same])

    keyed = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("other")).where("centre < other")
    groups = connected_components(keyed.join(shared, "band").select("doc_id", "centre"), "doc_id", "centre")
    links = _confirmed_links(texts, firsts, groups, shingle_words, min_percent, bands)
    linked = connected_components(links).withColumnsRenamed({"node": "first_id", "component": "reached"})
    result = sketches.select("doc_id", *same).join(classes, same, "left").join(linked, "first_id", "left")
    component = F.coalesce("reached", "first_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _confirmed_links(texts: DataFrame, firsts: DataFrame, groups: DataFrame, shingle_words: int, min_percent: int, bands: int) -> DataFrame:
    """Links that suffice to connect what is linked within each group: columns ``a, b``."""
    members = groups.withColumnsRenamed({"node": "doc_id", "component": "group_id"}).join(firsts.select("doc_id", "n_shingles"), "doc_id")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    members = members.join(members.groupBy("group_id").agg(blocks), "group_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = members.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "group_id", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")
    )
    task = ["group_id", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs_of_equal_keys(batches, task):
            ids = table["doc_id"].to_numpy()
            sets = [s for _, _, part in _sets(table["text"], shingle_words) for s in part]
            _, once = np.unique(ids, return_index=True)
            cross = table["low"][0].as_py() != table["high"][0].as_py()
            side = table["block"].to_numpy()[once] if cross else np.arange(len(once))
            pairs = _links_within(ids[once], [sets[k] for k in once], side, min_percent, bands * BAND_ROWS)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], ["a", "b"])

    placed = texts.join(dealt, "doc_id").repartition(*task).sortWithinPartitions(*task)
    return placed.select(*task, "block", "doc_id", "text").mapInArrow(compare, "a long, b long")


def _sets(column: pa.Array, shingle_words: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, block by block."""
    for first, last, data, offsets in text_blocks(column):
        starts, _, words = word_bounds(data, offsets)
        shingles, at = shingle_hashes(word_hashes(data, starts), words, shingle_words)
        yield first, last, [np.unique(shingles[at[k] : at[k + 1]]) for k in range(last - first)]


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole set."""
    return mix64(shingles + np.uint64(17)).sum(dtype=np.uint64), mix64(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)


_probe_orders: dict[int, np.ndarray] = {}


def _registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """The sketch of a sorted set: per bucket the smallest hash as zero count and mantissa.

    An empty bucket borrows from the filled one that comes first in its own fixed random
    order, so small sets agree in as large a share of registers as they overlap.
    """
    if not len(shingles):
        return np.zeros(count, dtype=np.uint16)
    scaled = (shingles >> np.uint64(32)) * np.uint64(count)
    bucket = (scaled >> np.uint64(32)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(bucket, prepend=-1))
    filled = bucket[smallest]
    rest = (scaled[smallest] & np.uint64(0xFFFFFFFF)).astype(np.float64) + 1
    floating = rest.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    packed = (floating - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    out = np.empty(count, dtype=np.uint16)
    out[filled] = packed
    if len(filled) < count:
        if count not in _probe_orders:
            _probe_orders[count] = np.argsort(np.argsort(mix64(np.arange(count * count, dtype=np.uint64)).reshape(count, count), axis=1), axis=1).astype(np.uint16)
        empty = np.ones(count, dtype=bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        out[empty] = packed[_probe_orders[count][np.ix_(empty, filled)].argmin(axis=1)]
    return out


def _band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    rows = registers.reshape(len(registers), bands, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    return mix64((rows * odd_numbers(BAND_ROWS, 7)).sum(axis=2, dtype=np.uint64) + odd_numbers(bands, 11))


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of equal registers less the share that would agree by chance.

    Two smallest hashes of different sets have equal zero counts in a third of all cases
    and then equal mantissas in one of ``2**MANTISSA_BITS``.
    """
    chance = 1 / 3 / 2**MANTISSA_BITS
    return np.maximum(0, ((others == one).mean(axis=1) - chance) / (1 - chance))


def _links_within(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, min_percent: int, count: int) -> list[tuple[int, int]]:
    """Links among documents of different ``side`` that connect all that are linked.

    A document is compared with those before it that it isn't connected with yet, the
    likeliest first.  The estimate rules out only pairs six standard errors too low.
    """
    share = min_percent / 100
    least = share - 6 * math.sqrt(share * (1 - share) / count)
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), dtype=bool)
    registers = np.stack([_registers(s, count) for s in sets])
    part = np.arange(len(ids))
    pairs = []
    for x in range(1, len(ids)):
        fits = (100 * np.minimum(sizes[:x], sizes[x]) >= min_percent * np.maximum(sizes[:x], sizes[x])) & (side[:x] != side[x])
        left = np.flatnonzero(fits & (part[:x] != part[x]))
        if not len(left):
            continue
        guess = estimated_similarity(registers[x], registers[left])
        left = left[np.argsort(-guess, kind="stable")][: int((guess >= least).sum())]
        own = flat[offsets[x] : offsets[x + 1]]
        marked[own] = True
        step = 2
        while len(left):
            some, left = left[:step], left[step:]
            step *= 4
            places = np.arange(sizes[some].sum()) + np.repeat(offsets[some] - np.cumsum(sizes[some]) + sizes[some], sizes[some])
            common = np.add.reduceat(marked[flat[places]].astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for y in some[100 * common >= min_percent * (sizes[some] + sizes[x] - common)]:
                if part[y] != part[x]:
                    part[part == part[x]] = part[y]
                    pairs.append((int(ids[x]), int(ids[y])))
            left = left[part[left] != part[x]]
        marked[own] = False
    return pairs


def _runs_of_equal_keys(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches into one table for each run of equal keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            changes[1:] |= column[1:] != column[:-1]
        edges = [0, *np.flatnonzero(changes), batch.num_rows]
        for begin, end in zip(edges, edges[1:], strict=False):
            if begin == end:
                continue
            key = [column[begin] for column in columns]
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)
