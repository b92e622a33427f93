"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` documents of each label, the same ones in every run.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``; so has the result,
    with ``text``.  Ids are ranked by a hash without their texts, and ``rows`` bounds what
    is sent to the documents.  Null ids and labels are left out.
    """
    known = labels.select("doc_id", "label").where("label is not null and doc_id is not null")
    order = F.xxhash64("doc_id")
    counts = known.groupBy("label").agg(F.count("*").alias("n"))
    # A draw of three times the rows wanted leaves the window little to rank.
    drawn = known.join(counts, "label").where(F.pmod(order, F.lit(1_000_000)) * F.col("n") < F.lit(3_000_000 * rows))
    ranked = drawn.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id")))
    chosen = ranked.where(F.col("place") <= rows).select("doc_id", "label").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
