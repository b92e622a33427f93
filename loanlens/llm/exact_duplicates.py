"""Exact duplicates, found by comparing whole texts in salted stages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.  Texts of ASCII only take the faster ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def case_blind_digest(text: Column) -> Column:
    """SHA-256 that is equal exactly for texts that are equal after :func:`ascii_lower`.

    Reading the UTF-8 bytes as Latin-1 keeps ``lower`` from folding letters beyond A-Z
    together: it moves the first byte of a two-byte letter, whose length still tells it
    from the others.  This takes a small part of the time of ``translate``.
    """
    return F.sha2(F.lower(F.decode(text.cast("binary"), "ISO-8859-1")), 256)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS) -> DataFrame:
    """Find documents with equal texts, A-Z taken as a-z; of equal ones the largest id stays.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256`` (the digest
    of the normalised text).  A null text is an empty one.  Rows that repeat an id have
    one verdict; a null id gives way to any other and is kept only if a group has no id.
    Other columns are not read.

    Each task first merges its own copies, salted groups then merge across tasks, and the
    winners of the salts merge last; every one of these groups by the whole text besides
    its digest.  However many copies a text has, a task gets one row of it from each
    other task at most.  The way back to the documents joins digests only.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    keyed = texts.withColumn("digest", case_blind_digest(F.col("text")))
    salted = keyed.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")
    )
    winners = (
        salted.groupBy("digest", ascii_lower(F.col("text")).alias("content"))
        .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .select("digest", "keep_id", "group_size", F.sha2("content", 256).alias("text_sha256"))
    )
    return keyed.select("doc_id", "digest").join(winners, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
