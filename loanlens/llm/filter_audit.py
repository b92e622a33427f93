"""What each filter of a cleaning chain removes, under every order of the filters.

Every document fails a subset of the filters.  With the costs 0 for a failed and infinity
for a passed filter as one matrix, and each filter's place in each order as the other,
their min-plus product holds the step at which each subset is removed by each order.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.session import cut_lineage

MARKUP = "[#$%&*|]"
DUPLICATE = "E"
KEPT = np.inf


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails each filter that needs no other text.

    A: under 200 words.  B: under half of the words differ.  C: over 2% of the characters
    are A-Z.  D: holds a markup sign.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, ascii_uppercase, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(MARKUP),
    }


def audit_filters(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Effects of the filters A to D and E, the removal of repeated texts, in all orders.

    One row per part, order of the filters and step, zeros included: ``part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley`` (see :func:`order_effects`).  ``labels`` has ``doc_id, quality, toxic``; a
    document without a label counts as neither good nor toxic, and one with several as
    good or toxic if any label says so.

    A text is a repeat if a smaller id has the same one anywhere in the table; rows that
    repeat an id and its text are no repeats of each other, and rows without an id
    neither are nor make repeats.  A null text is an empty one and a null part an empty
    string.  Other columns are not read.

    Only digests, flags and ids are shuffled, never texts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    failures = text_failures(text)
    letters = F.concat(*(F.when(fails, name).otherwise("") for name, fails in failures.items()))
    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    rows = cut_lineage(docs.select(F.col(id_column).alias("doc_id"), part.alias("part"), F.sha2(text, 256).alias("digest"), letters.alias("fails")))
    # Both keys are needed: a text with very many copies has one first id only.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    repeats = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), DUPLICATE).otherwise("")
    marked = rows.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left").withColumn("fails", F.concat("fails", repeats))
    good, toxic = (F.sum(F.coalesce(c, F.lit(0))) for c in ("quality", "toxic"))
    return order_effects(marked.groupBy("part", "fails").agg(F.count("*").alias("docs"), good.alias("good"), toxic.alias("toxic")), [*failures, DUPLICATE])


def removal_steps(filters: list[str]) -> tuple[list[str], list[str], np.ndarray]:
    """All subsets of failed filters, all orders, and the step that removes each subset (rows) in each order (columns).

    Steps count from 1; a subset that no filter removes has infinity.
    """
    masks = np.array([[k >> f & 1 for f in range(len(filters))] for k in range(2 ** len(filters))], dtype=bool)
    orders = [*permutations(range(len(filters)))]
    places = np.argsort(orders, axis=1).T + 1
    cost = np.where(masks, 0, KEPT)
    steps = (cost[:, :, None] + places[None, :, :]).min(axis=1)
    return ["".join(np.array(filters)[m]) for m in masks], ["".join(filters[f] for f in order) for order in orders], steps


def order_effects(counts: DataFrame, filters: list[str]) -> DataFrame:
    """Turn counts per part and failed subset into the effects of every step of every order.

    ``counts`` has ``part, fails, docs, good, toxic``, ``fails`` being the letters of the
    failed filters in the order of ``filters``.  The filter at a step has removed
    ``removed`` documents there, with ``good_lost`` good and ``toxic_lost`` toxic ones; ``kept``
    are left after it; ``redundant`` fail it but were removed earlier; ``unique_fails``
    fail no other filter; ``shapley`` sums what the filter removes over all orders.
    """
    subsets, orders, steps = removal_steps(filters)
    removed_in_all = {(s, f): int(sum(row[k] == order.index(f) + 1 for k, order in enumerate(orders))) for s, row in zip(subsets, steps, strict=True) for f in filters}
    effects = [
        (subset, order, step, int(row[k] > step), int(row[k] == step), int(f in subset and row[k] < step), int(subset == f), removed_in_all[subset, f])
        for subset, row in zip(subsets, steps, strict=True)
        for k, order in enumerate(orders)
        for step, f in enumerate(order, start=1)
    ]
    schema = "fails string, filter_order string, step int, stays int, goes int, again int, alone int, share int"
    weights = F.broadcast(counts.sparkSession.createDataFrame(effects, schema))
    sums = {
        "kept": F.col("docs") * F.col("stays"), "removed": F.col("docs") * F.col("goes"), "redundant": F.col("docs") * F.col("again"),
        "unique_fails": F.col("docs") * F.col("alone"), "good_lost": F.col("good") * F.col("goes"), "toxic_lost": F.col("toxic") * F.col("goes"),
        "shapley": F.col("docs") * F.col("share"),
    }
    return counts.join(weights, "fails").groupBy("part", "filter_order", "step").agg(*(F.sum(c).cast("long").alias(name) for name, c in sums.items()))
