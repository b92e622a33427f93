"""Near-duplicate documents by 64-bit majority fingerprints that differ in few bits.

The search for close fingerprints follows the general pigeonhole principle.  The 64 bits
are cut into groups, and each group has its own number of differing bits to look for, -1
meaning that it isn't looked at.  If these numbers add up to the allowed distance less
the number of groups plus one, two close fingerprints agree well enough in one group at
least.  Which numbers cost least depends on how evenly the bits of a corpus are spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components, join_locally
from loanlens.session import stage_table

BITS = 64
LINK_BITS = 2
HASH_SEED = 42

# Distinct fingerprints that the bit groups and their thresholds are chosen on.
SAMPLE_PRINTS = 4096
GROUP_COUNTS = (2, 3, 4)

# A fingerprint has this many neighbours within one bit, itself included.  Looking through
# a bucket with more members costs more than naming all of them.
NEIGHBOURS = BITS + 1

WORDS_AT_ONCE = 50_000
SALTS = 16
HOT_SHARE = 1000


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in ``LINK_BITS`` bits or fewer.

    One row per input row: ``doc_id, fingerprint, component_id``.  A bit of the
    fingerprint is set if it is set in over half the XXH64 hashes of the text's
    ``shingle_words``-word shingles, repeats included; words are compared with A-Z as a-z.
    A text of fewer words is one shingle.  A null or wordless text has fingerprint zero
    and is linked like any other.  ``component_id`` is the smallest id that links reach.
    Rows that repeat an id are grouped by their own texts.  A row without an id links
    others but gives no component its name.  Other columns are not read.

    Links are looked for between distinct fingerprints only, so copies cost nothing.
    Every link counts: crowded buckets are searched by another exact way (see
    :func:`close_prints`).
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([majority_bits(text.as_py(), shingle_words) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    marked = stage_table(texts.mapInArrow(fingerprints, f"doc_id {id_type}, print long"))
    prints = stage_table(marked.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    links = join_locally(stage_table(close_prints(prints.select("print"))))
    linked = connected_components(links, keep=stage_table).withColumnRenamed("node", "print")
    members = prints.join(linked, "print")
    names = members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    named = prints.join(members.join(names, "component").select("print", "component", "least_id"), "print", "left")
    component = F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("least_id"))
    found = _look_up(marked, stage_table(named.select("print", "copies", component.alias("component_id"))))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def majority_bits(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, hashed in blocks so that a very long one needs little memory."""
    rest, tail = (text or "").encode().lower(), []
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    while rest:
        block = rest.split(None, WORDS_AT_ONCE)
        rest = block.pop() if len(block) > WORDS_AT_ONCE else b""
        words = tail + block
        if len(words) < shingle_words and not rest and not total:
            shingles = [b" ".join(words)] if words else []
        else:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[max(0, len(words) - shingle_words + 1) :]
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def close_prints(prints: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints within ``LINK_BITS`` bits: columns ``a, b``.

    Each fingerprint is filed under its own value of every searched bit group and looks
    there, and under the values up to the group's threshold away, for others; the whole
    distance is then checked.  In a bucket of more than ``NEIGHBOURS`` members nobody is
    compared.  They and whoever looks there name all values within one bit of their own
    instead: two fingerprints have a value in common exactly if they are two bits apart or
    less, and at most ``NEIGHBOURS`` can name the same one.
    """
    sample = np.array([r["print"] for r in prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE_PRINTS).collect()], dtype=np.int64).view(np.uint64)
    groups = cheapest_search(sample, prints.count())
    places = [_places_to_look(group, bits, threshold) for group, (bits, threshold) in enumerate(groups)]
    bucket = ["group", "value"]
    looks = stage_table(prints.select("print", F.inline(F.flatten(F.array(*places)))))
    sizes = looks.where("filed").groupBy(*bucket).agg(F.count("*").alias("members"))
    # A crowded bucket is dealt over several tasks.
    crowded = sizes.where(F.col("members") > NEIGHBOURS).select(*bucket, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = looks.withColumn("salt", F.pmod(F.hash("print"), F.lit(SALTS)))
    keys = [*bucket, "salt"]

    quiet = salted.join(crowded, keys, "left_anti")
    filed = quiet.where("filed").select(*bucket, F.col("print").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    compared = quiet.select(*bucket, F.col("print").alias("a")).join(filed, bucket).where((F.col("a") != F.col("b")) & (apart <= LINK_BITS)).select("a", "b")

    around = F.transform(F.array(F.lit(0), *(F.lit(_signed([k])) for k in range(BITS))), lambda f: F.col("print").bitwiseXOR(f))
    named = salted.join(crowded, keys, "left_semi").select("print").distinct().select("print", F.explode(around).alias("between"))
    met = named.groupBy("between").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return compared.unionByName(met.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b")).where("a != b"))


def _places_to_look(group: int, bits: list[int], threshold: int) -> Column:
    """A fingerprint's own value in a bit group, under which it is filed, and those up to ``threshold`` bits away."""
    own = F.col("print").bitwiseAND(F.lit(_signed(bits)))
    flips = F.array(*(F.lit(_signed(chosen)).cast("long") for e in range(threshold + 1) for chosen in combinations(bits, e)))
    return F.transform(flips, lambda flip: F.struct(F.lit(group).alias("group"), own.bitwiseXOR(flip).alias("value"), (flip == 0).alias("filed")))


def cheapest_search(sample: np.ndarray, count: int) -> list[tuple[list[int], int]]:
    """Bit groups to search and their thresholds, for ``count`` distinct fingerprints like those of ``sample``.

    Correlated bits come into one group, which leaves the groups different enough for
    unequal thresholds to pay.  Costs are places to look at and candidates expected there.
    """
    best = None
    for size in GROUP_COUNTS:
        groups = correlated_groups(sample, size)
        costs = [[0.0, *(_places(len(g), e) + count * _share_within(sample, g, e) for e in range(LINK_BITS + 1))] for g in groups]
        cost, thresholds = allocate_thresholds(costs, LINK_BITS - size + 1)
        if best is None or cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]
    return best[1]


def correlated_groups(sample: np.ndarray, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` groups of about equal size, each bit to those it varies with most."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float64)
    bits -= bits.mean(axis=0) if len(bits) else 0
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    likeness = np.abs(bits.T @ bits) / np.outer(spread, spread)
    np.fill_diagonal(likeness, 0)
    left, groups = list(range(BITS)), []
    for k in range(count):
        group = [left.pop(int(likeness[np.ix_(left, left)].sum(axis=1).argmax()))]
        while len(group) < (BITS * (k + 1)) // count - (BITS * k) // count:
            group.append(left.pop(int(likeness[np.ix_(left, group)].sum(axis=1).argmax())))
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one per group, that add up to ``total`` at the least cost.

    ``costs[g][e + 1]`` is the cost of threshold ``e`` in group ``g``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in costs:
        longer: dict[int, tuple[float, list[int]]] = {}
        for reached, (cost, chosen) in best.items():
            for e, more in enumerate(group, start=-1):
                if reached + e not in longer or cost + more < longer[reached + e][0]:
                    longer[reached + e] = cost + more, [*chosen, e]
        best = longer
    return best[total]


def _share_within(sample: np.ndarray, bits: list[int], threshold: int) -> float:
    """Share of fingerprints at most ``threshold`` bits of a group away from one; at least that of independent even bits."""
    part = sample & np.uint64(sum(1 << b for b in bits))
    pairs = sum(int((np.bitwise_count(part[k + 1 :] ^ part[k]) <= threshold).sum()) for k in range(len(part)))
    return max(pairs / max(1, math.comb(len(part), 2)), _places(len(bits), threshold) / 2 ** len(bits))


def _places(bits: int, threshold: int) -> int:
    return sum(math.comb(bits, e) for e in range(threshold + 1))


def _signed(bits) -> int:
    """The 64-bit integer with these bits set, as Spark's signed type holds it."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _look_up(rows: DataFrame, named: DataFrame) -> DataFrame:
    """Join each row to its fingerprint's component.

    Fingerprints with over a ``HOT_SHARE``-th of all rows number fewer than ``HOT_SHARE``
    and are broadcast, so no task gets all copies of one text.
    """
    limit = (named.agg(F.sum("copies")).first()[0] or 0) / HOT_SHARE
    hot = F.broadcast(named.where(F.col("copies") > limit))
    return rows.join(hot, "print").unionByName(rows.join(hot.select("print"), "print", "left_anti").join(named, "print"))
