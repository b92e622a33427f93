"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b", keep: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """Give each node that has a link the smallest node it can reach: columns ``node, component``.

    Alternates "large star" and "small star" steps, which re-hang every node's neighbours
    onto the smallest of them until only stars are left; the number of rounds grows with
    the logarithm of a component's size.  Minima are aggregated before they are shuffled,
    so a node with very many links costs no task more than its share.  Links of a node
    with itself and null ends are left out.  ``keep`` stores each round's links.
    """
    edges = keep(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    while not _only_stars(edges):
        edges = keep(_small_star(_large_star(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def join_locally(links: DataFrame) -> DataFrame:
    """Replace the links ``a, b`` (whole numbers) of each task by ones from each node to the smallest it reaches within the task.

    What is connected stays so, by fewer links and shorter ways, so that
    :func:`connected_components` needs fewer rounds.  A task holds its own links in memory.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [*batches]
        if not held:
            return
        pairs = np.stack([np.concatenate([b.column(k).to_numpy() for b in held]) for k in (0, 1)])
        nodes, (a, b) = np.unique(pairs, return_inverse=True)
        least = np.arange(len(nodes))
        while (least[a] != least[b]).any():
            low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
            np.minimum.at(least, high, low)
            while (least[least] != least).any():
                least = least[least]
        hung = np.flatnonzero(least != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[least[hung]])], ["a", "b"])

    return links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null").mapInArrow(contract, "a long, b long")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other that hangs on none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(2).alias("part")).union(edges.select("v", F.lit(1)).distinct())
    return ends.groupBy("node").agg(F.sum("part").alias("parts")).where("parts > 2").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()
