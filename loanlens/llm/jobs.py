"""The corpus operators applied to a folder of Parquet tables.

Each job reads ``documents`` (doc_id, text, lang, source) and, where it learns or compares,
``labels`` or ``benchmark``, over all rows and whole texts.  Models are fitted only on
documents outside a held-out fifth, so that their results can be judged on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.benchmark_leaks import benchmark_leaks
from loanlens.llm.exact_duplicates import exact_duplicates
from loanlens.llm.filter_audit import audit_filters
from loanlens.llm.fingerprint_groups import fingerprint_groups
from loanlens.llm.language_id import fit_language_model, identify_languages
from loanlens.llm.lexical_search import search_documents
from loanlens.llm.licence_scan import fit_licence_model, scan_licences
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.quality_gam import AdditiveModel, fit_quality_model, quality_score
from loanlens.llm.repeated_spans import drop_repeated_spans
from loanlens.llm.source_mix import mix_sources
from loanlens.llm.toxic_spans import fit_span_model, tag_toxic_spans
from loanlens.sources.tables import read_table

MIN_QUALITY = 0.3


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all ids, on which no model is fitted."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents: one row per notice."""
    docs = read_table(spark, folder, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, class and toxic spans of every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_span_model(docs.where(~is_held_out()), read_table(spark, folder, "labels").where(~is_held_out()), "toxic")
    scored = tag_toxic_spans(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 percent of shared five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), min_percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_spans(read_table(spark, folder, "documents"))


def trained_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> AdditiveModel:
    return fit_quality_model(docs.where(~is_held_out()), read_table(spark, folder, "labels").where(~is_held_out()), "quality")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(spark, trained_quality_model(spark, docs, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def length_preference(text: Column) -> Column:
    """Inclusion weight that grows with the root of the text's length, from 0.5 up to 1,000 bytes to 2 from 16,000 on."""
    return F.least(F.greatest(F.sqrt(F.octet_length(text) / 4000), F.lit(0.5)), F.lit(2.0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 1, 2 and 3 in turn; longer ones are likelier."""
    return mix_sources(read_table(spark, folder, "documents"), preference=length_preference(F.col("text"))).select("doc_id", "size", "source_size", "target", "taken", "copies")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain: one row per document and item."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_language_model(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Majority-bit fingerprint of every document and the group of those at most two bits apart."""
    return fingerprint_groups(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
